"""Ordered sequencing of events within a key, safe for hot keys.

Numbering the transitions of a claim (row number, previous and next time,
rank, the claim's first and last time) is a window over the claim. A plain
``Window.partitionBy(claim)`` sorts every row of a claim in one task, and one
bulk or test claim can own a large share of the whole log. So every claim is
cut into chunks of time, whatever its size:

1. A window over ``(key, chunk)`` numbers rows locally.
2. A small per-chunk table (row count, first and last time) gives each chunk
   its offset and its neighbours' boundary times through a window over the
   key, whose size is the number of chunks, not rows.

Because equal times always fall in the same chunk, ranks and tie orders are
the same as those of a single window over the key. Rows with a NULL time form
the first chunk, as NULL times sort first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a time chunk. Most claims live in one or two; set it so that the largest
# claim's rows of one chunk fit a task.
DEFAULT_CHUNK_SECONDS = 30 * 86_400
# Chunk id of NULL times; sorts before every real chunk.
_NULL_CHUNK = -(2 ** 62)

SEQ = "_seq"            # 1-based row number by (time, tie-breakers)
PREV = "_prev"          # time of the preceding row
NEXT = "_next"          # time of the following row
RANK = "_rank"          # rank by time alone: 1 + rows with an earlier time, NULL earliest
KEY_MIN = "_key_min"    # earliest time of the key
KEY_MAX = "_key_max"    # latest time of the key
KEY_ROWS = "_key_rows"  # rows of the key
HELPER_COLUMNS = (SEQ, PREV, NEXT, RANK, KEY_MIN, KEY_MAX, KEY_ROWS)
PREV_VALUE = "_prev_value"  # what the preceding row has in the column named by ``carry``


def _asc(col: str) -> Column:
    return F.col(col).asc_nulls_first()


def chunked(df: DataFrame, key: str, time: str, chunk_seconds: int) -> DataFrame:
    """``df`` with ``_kk`` (the key as a one-field struct) and ``_chunk`` (the time's chunk)."""
    chunk = F.floor(F.unix_micros(F.col(time)) / F.lit(int(chunk_seconds) * 1_000_000))
    return (df.withColumn("_kk", F.struct(F.col(key).alias("k")))
            .withColumn("_chunk", F.coalesce(chunk, F.lit(_NULL_CHUNK)).cast("long")))


def sequence_within(df: DataFrame, key: str, time: str, tiebreak: Sequence[str] = (), *,
                    carry: str | None = None, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add the sequencing columns of :data:`HELPER_COLUMNS` to ``df``.

    Rows are ordered within ``key`` (NULL keys form one group) by ``time``
    ascending with NULL first, then by ``tiebreak`` columns ascending with
    NULL first. Rows equal in all of these take consecutive places in an
    arbitrary order. With ``carry`` the preceding row's value of that column
    follows as :data:`PREV_VALUE`.
    """
    rows = chunked(df, key, time, chunk_seconds)
    carried = F.col(carry) if carry else F.lit(None).cast("string")

    # Per-chunk boundaries and offsets: one row per (key, chunk).
    chunks = rows.groupBy("_kk", "_chunk").agg(
        F.count(F.lit(1)).alias("_cn"),
        F.min(time).alias("_cmin"),
        F.max(time).alias("_cmax"),
        F.max_by(F.struct(carried.alias("v")), F.struct(time, *tiebreak)).alias("_clast"),
    )
    by_chunk = Window.partitionBy("_kk").orderBy("_chunk")
    whole_key = Window.partitionBy("_kk")
    chunks = chunks.select(
        "_kk", "_chunk", "_cn",
        F.coalesce(F.sum("_cn").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.lag("_cmax").over(by_chunk).alias("_prev_last"),
        F.lead("_cmin").over(by_chunk).alias("_next_first"),
        F.lag("_clast.v").over(by_chunk).alias("_prev_last_value"),
        F.min("_cmin").over(whole_key).alias(KEY_MIN),
        F.max("_cmax").over(whole_key).alias(KEY_MAX),
        F.sum("_cn").over(whole_key).alias(KEY_ROWS),
    )

    local = Window.partitionBy("_kk", "_chunk").orderBy(_asc(time), *[_asc(c) for c in tiebreak])
    same_time = Window.partitionBy("_kk", "_chunk", time)
    numbered = rows.select(
        "*",
        F.row_number().over(local).alias("_lrn"),
        F.lag(time).over(local).alias("_lprev"),
        F.lead(time).over(local).alias("_lnext"),
        F.lag(carried).over(local).alias("_lvalue"),
    ).withColumn("_lrank", F.min("_lrn").over(same_time))

    joined = numbered.join(chunks, ["_kk", "_chunk"], "inner")
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col("_off") + F.col("_lrn")).cast("int").alias(SEQ),
        F.when(F.col("_lrn") == 1, F.col("_prev_last")).otherwise(F.col("_lprev")).alias(PREV),
        F.when(F.col("_lrn") == F.col("_cn"), F.col("_next_first")).otherwise(F.col("_lnext")).alias(NEXT),
        (F.col("_off") + F.col("_lrank")).cast("int").alias(RANK),
        F.col(KEY_MIN), F.col(KEY_MAX), F.col(KEY_ROWS).cast("long").alias(KEY_ROWS),
        *([F.when(F.col("_lrn") == 1, F.col("_prev_last_value")).otherwise(F.col("_lvalue")).alias(PREV_VALUE)] if carry else []),
    )


def min_over_later(df: DataFrame, key: str, time: str, value: str, out: str, *,
                   chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add ``out``: the least ``value`` among rows of the same key with a strictly later time.

    Rows with a NULL time neither receive nor contribute a value. Time runs
    backwards in both windows, so that each keeps one running minimum.
    """
    rows = chunked(df.filter(F.col(time).isNotNull()), key, time, chunk_seconds)
    rows = rows.withColumn("_t", -F.unix_micros(F.col(time)))
    later = Window.partitionBy("_kk", "_chunk").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_later_local", F.min(value).over(later))
    after = (Window.partitionBy("_kk").orderBy(F.desc("_chunk"))
             .rowsBetween(Window.unboundedPreceding, -1))
    chunks = (rows.groupBy("_kk", "_chunk").agg(F.min(value).alias("_least"))
              .select("_kk", "_chunk", F.min("_least").over(after).alias("_later_chunks")))
    return rows.join(chunks, ["_kk", "_chunk"]).select(
        *[F.col(f"`{c}`") for c in df.columns], F.least("_later_local", "_later_chunks").alias(out))
