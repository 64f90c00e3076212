"""Runnable jobs over a folder with the tables ``documents``, ``benchmark``, ``labels`` and ``pages``.

Each takes ``(spark, folder)`` and returns a DataFrame with one row per document
or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.byte_pairs import Vocabulary
from claimlens.llm.collocations import collocations
from claimlens.llm.decontamination import benchmark_matches, hit_words
from claimlens.llm.hilbert import hilbert_shards
from claimlens.llm.language import identify_languages, learn_languages
from claimlens.llm.language_model import score_texts, train
from claimlens.llm.mixing import mix_sources
from claimlens.llm.quality_rules import MEASURES, measures, quality_verdicts
from claimlens.llm.simhash import near_duplicates
from claimlens.llm.substring_dedup import remove_repeats
from claimlens.llm.toxicity import learn_toxicity, score_toxicity
from claimlens.llm.warc import read_archives, resolve_revisits, write_archives
from claimlens.session import work_dir

SHARDS = 24
#: Texts scored this high or higher count as toxic.
TOXIC = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold from 0 that a document id falls into; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _held_out(folds: int, fold: int) -> Column:
    return F.coalesce(_fold(folds) == fold, F.lit(False)).alias("held_out")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at weights 5, 2 and 1 in turn."""
    mixed = mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot along a Hilbert curve over source, language and length."""
    documents = _table(spark, folder, "documents")
    body = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", "lang", "source", "n_chars", (F.octet_length(body) + 8).cast("long").alias("size"),
                            F.crc32(body.cast("binary")).alias("text_crc32"))
    sharded = hilbert_shards(rows, document_dimensions(), SHARDS)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"), "curve")


def document_dimensions() -> list:
    """The metadata that document files are pruned by: source, language and length (in quarter powers of 2)."""
    return [F.col("source"), F.col("lang"), F.floor(4 * F.log2(F.greatest("n_chars", F.lit(0)) + 1.0))]


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as deduplicated WARC archives, read them back and say how each page is held."""
    path = f"{work_dir(spark, 'warc')}/archives"
    write_archives(_table(spark, folder, "pages"), path)
    held = resolve_revisits(read_archives(spark, path))
    return held.select(F.col("page").cast("long").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
                       "record_type", F.when(F.col("record_type") == "revisit", F.col("response_page").cast("long")).alias("refers_to"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats ten words in a row of a benchmark item, and which items."""
    found = benchmark_matches(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    matches = F.col("matches")
    return found.select("doc_id", matches["n_words"].cast("long").alias("n_words"), hit_words(matches).alias("n_hit"),
                        F.size(matches["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(matches["items"], ","), 256).alias("items_sha256"),
                        (F.size(matches["spans"]) > 0).alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of what speaks against each document, and whether the cascade of quality rules keeps it."""
    judged = quality_verdicts(_table(spark, folder, "documents").select("doc_id", "text"))
    judged = judged.withColumn("m", measures(F.col("text")))
    failed = (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))
    return judged.select("doc_id", *(F.col(f"m.{m}").alias(m) for m in MEASURES), failed.alias("base_failed"),
                         F.col("rejected_by").isNull().alias("kept"), "rejected_by")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates that it belongs to."""
    grouped = near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from the documents of two folds in three."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = learn_languages(documents.filter(_fold(3) != 1))
    found = identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out(3, 1), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def toxicity_model(spark: SparkSession, folder: str):
    """The toxicity classifier, learned from the labels of two folds in three."""
    return learn_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels").filter(_fold(3) != 1))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, and whether it is high enough to reject the document."""
    scored = score_toxicity(_table(spark, folder, "documents").select("doc_id", "text"), toxicity_model(spark, folder))
    return scored.select("doc_id", _held_out(3, 1), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model of the documents of six folds in seven."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = train(documents.filter(F.coalesce(_fold(7) != 2, F.lit(True))))
    lm = F.col("lm")
    return score_texts(documents, model).select(
        "doc_id", _held_out(7, 2), lm["n_tokens"].alias("n_tokens"), lm["n_known"].alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        lm["base_score"].alias("base_score"), lm["score"].alias("score"), F.pow(F.lit(10.0), -lm["score"] / lm["n_tokens"]).alias("perplexity"))


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 100 bytes or more of earlier text, and a digest of what is left."""
    cleaned = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("repeats.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                          F.size("repeats.spans").cast("long").alias("n_spans"), F.sha2("repeats.kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most unexpectedly often."""
    return collocations(_table(spark, folder, "documents").select("text", "lang"))


def document_tokens(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """How many byte-level BPE tokens each document takes, with digests of the ids and of the text decoded from them.

    Without ``rank_file`` the vocabulary is ``byte_bpe_50k.tiktoken`` of the folder TOKENIZER_DIR.
    """
    vocabulary = Vocabulary(spark, rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = _table(spark, folder, "documents").select("doc_id", vocabulary.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(vocabulary.decode(F.col("ids")), 256).alias("decoded_sha256"))
