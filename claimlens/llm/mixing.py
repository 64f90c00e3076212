"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of documents in a reproducible shuffled order, served in
proportion to its target. A document's virtual finish time is the number of its
source's words up to and including it, divided by the source's target: a source
with twice the target finishes twice the words in the same virtual time. Sorting
all queues by finish time and cutting at the total budget gives the mix. A
source smaller than its target is queued again, up to ``max_repeats`` times.

Only (source, order key, size) is sorted. Within a source the mix is always a
prefix of the queue, so the decision is one cut per source, joined to the
documents by source: texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.ranking import running_total
from claimlens.llm.rows import packed, unpacked
from claimlens.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of whitespace-separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """One row per source with its ``target`` share of all words.

    ``sizes`` has (source, source_size), one row per source. Sources in code-point
    order, null last, take the ``weights`` in turn. A target above ``max_repeats``
    times its source's size is cut to it and the excess shared among the others by
    weight. Ordered by size per weight, the cut sources come first, so the common
    level of the others is the first one that its own source can bear.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    limit = F.col("source_size") * float(max_repeats)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    borne = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("turn", "level"))
    shared = (sizes.withColumn("weight", weight).withColumn("limit", limit)
              .withColumn("turn", F.row_number().over(by_limit)).withColumn("level", level)
              .withColumn("common", F.min(borne).over(everything)["level"]))
    target = F.least(F.col("limit"), F.coalesce(F.col("common") * F.col("weight"), F.col("limit")))
    return shared.select("source", "source_size", target.alias("target"))


def mix_sources(documents: DataFrame, *, weights: Sequence[float] = WEIGHTS, max_repeats: int = 3,
                source: str = "source", text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes the document.

    A null source is a source of its own. Null and empty texts have size 0; they cost
    nothing and follow their place in the queue, and stay once where a whole source has
    no words. Rows equal in key and text share one place in the queue, hence one
    decision. An empty table gives an empty result. Reruns over the same rows agree.
    """
    spark = documents.sparkSession
    place = F.xxhash64(F.lit("place"), F.col(key), F.col(text))
    folder = work_dir(spark, "mixing")
    (documents.select(F.col(source).cast("string").alias("source"), place.alias("place"),
                      word_count(F.col(text)).alias("size"))
     .write.parquet(f"{folder}/queue"))
    queue = spark.read.parquet(f"{folder}/queue")
    sizes = queue.groupBy("source").agg(F.sum("size").alias("source_size"))
    (source_targets(sizes, weights, max_repeats)
     .withColumn("id", F.xxhash64(F.col("source").isNull(), F.col("source")))
     .write.parquet(f"{folder}/targets"))
    targets = spark.read.parquet(f"{folder}/targets")

    served = (queue.filter("size > 0").join(targets, queue.source.eqNullSafe(targets.source))
              .select("id", "place", "size", "source_size", "target",
                      F.shiftright("place", 52).alias("slice")))
    queued = running_total(served, ["id"], "slice", ["place"], "size", "words")
    repeats = F.greatest(F.ceil(F.col("target") / F.col("source_size")), F.lit(1))
    finish = (F.col("repeat") * F.col("source_size") + F.col("words")) / F.col("target")
    entries = (queued.withColumn("repeat", F.explode(F.sequence(F.lit(0), repeats.cast("int") - 1)))
               .withColumn("finish", finish)
               # a source leaves the queue once its target is reached
               .filter(F.col("finish") - F.col("size") / F.col("target") < 1)
               .select("id", "repeat", "place", "size", "finish",
                       F.least(F.floor(F.col("finish") * SLICES), F.lit(SLICES)).alias("slice")))
    budget = targets.agg(F.sum("target").alias("budget"))
    mixed = (running_total(entries, [], "slice", ["finish"], "size", "total")
             .join(F.broadcast(budget), F.col("total") <= F.col("budget") + 0.5))  # one row
    (mixed.groupBy("id").agg(F.max(F.struct("repeat", "place")).alias("cut"))
     .join(targets, "id", "right")
     .select(F.col("source").alias("_source"), "source_size", "target", "cut")
     .write.parquet(f"{folder}/cuts"))
    cuts = spark.read.parquet(f"{folder}/cuts")

    copies = (F.when(F.col("source_size") == 0, 1).when(F.col("cut").isNull(), 0)
              .otherwise(F.col("cut.repeat") + (F.col("place") <= F.col("cut.place")).cast("int")))
    rows = packed(documents, place=place, size=word_count(F.col(text)), source=F.col(source).cast("string"))
    return unpacked(rows.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left"), documents.columns,
                    size=F.col("size"), source_size=F.col("source_size"), target=F.col("target"),
                    copies=copies.cast("int"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as :func:`mix_sources` takes it, with the input's columns."""
    rows = packed(documents, **{name: F.col(options.pop(name, column))
                                for name, column in (("key", "doc_id"), ("text", "text"), ("source", "source"))})
    mixed = mix_sources(rows, key="key", **options)
    return unpacked(mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))), documents.columns)
