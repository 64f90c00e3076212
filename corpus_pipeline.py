"""Turn the table ``documents`` into sharded training text.

``STAGES`` are applied in order; each is written as Parquet before the next one reads it,
so a stage that fails can be run again from its predecessor's result. Every stage takes
the session, the documents so far and the folder with the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.decontamination import benchmark_matches
from claimlens.llm.hilbert import hilbert_shards
from claimlens.llm.jobs import SHARDS, TOXIC, document_dimensions, toxicity_model
from claimlens.llm.mixing import mixed_documents
from claimlens.llm.rows import packed, unpacked
from claimlens.llm.simhash import representatives
from claimlens.llm.toxicity import score_toxicity
from claimlens.session import work_dir


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Reject documents that the toxicity classifier scores at 0.7 or more."""
    scored = score_toxicity(packed(documents, text=F.col("text")), toxicity_model(spark, folder))
    return unpacked(scored.filter(F.col("toxicity") < TOXIC), documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return representatives(documents)


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Reject documents that repeat ten words in a row of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = benchmark_matches(packed(documents, text=F.col("text")), benchmark)
    return unpacked(found.filter(F.size("matches.spans") == 0), documents.columns)


def mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Take each source up to its target share of all words; small sources repeat, large ones are cut."""
    return mixed_documents(documents)


def shard(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into shards along a Hilbert curve over their metadata, and lay them out in that order.

    Each file then holds few sources, languages and lengths, so readers can skip most files.
    """
    files = max(SHARDS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sharded = hilbert_shards(documents, document_dimensions(), SHARDS)
    return sharded.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; intermediate results go to the session's shared folder."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    path = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, folder).write.parquet(f"{path}/{number}")
        documents = spark.read.parquet(f"{path}/{number}")
    return documents
