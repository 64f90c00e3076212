"""Idempotent merges of landed batches into keyed tables.

Without a transactional table format, a merge is made safe under replays and
restarts by writing each batch's contribution to its own partition
(``batch=<id>``) with dynamic partition overwrite: writing the same batch again
replaces exactly what it wrote before. ``compact`` folds all batches so far into
a base that holds every key once:

* :class:`DedupLedger` keeps one row per distinct business key with the
  earliest landing time and the number of copies (sums and minimums, so the
  result is independent of batch boundaries and row order);
* :class:`KeyedSnapshots` keeps, per key, the rows written by the latest
  batch that touched the key (an upsert).

A base counts only once Spark has marked it as complete, and readers then take
it and the batches after it. So a stop during compaction loses nothing, and a
batch that is already in the base is not merged again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.operators.selection import ChosenKeys

BATCH = "batch"


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in store.listStatus(folder)] if store.exists(folder) else []


class BatchedTable:
    """A table of batch partitions and the newest complete base that earlier ones were folded into."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def base(self) -> int | None:
        """The last batch in the newest complete base."""
        found = [int(n) for n in _names(self.spark, f"{self.path}/bases") if "_SUCCESS" in _names(self.spark, f"{self.path}/bases/{n}")]
        return max(found, default=None)

    def last_batch(self) -> int | None:
        """The highest batch id written so far, or None."""
        written = [int(n.split("=")[1]) for n in _names(self.spark, f"{self.path}/batches") if n.startswith(f"{BATCH}=")]
        base = self.base()
        return max(written if base is None else [*written, base], default=None)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write (or rewrite) one batch, unless it is in the base already."""
        base = self.base()
        if base is None or batch_id > base:
            (rows.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH).parquet(f"{self.path}/batches"))

    def parts(self) -> DataFrame:
        """The base's rows and those of later batches, with their batch id."""
        base, last = self.base(), self.last_batch()
        if last is None:
            raise FileNotFoundError(self.path)
        folded = None if base is None else self.spark.read.parquet(f"{self.path}/bases/{base}").withColumn(BATCH, F.lit(base).cast("long"))
        if last == base:
            return folded
        later = self.spark.read.parquet(f"{self.path}/batches").withColumn(BATCH, F.col(BATCH).cast("long"))
        return later if folded is None else folded.unionByName(later.filter(F.col(BATCH) > base))

    def read(self) -> DataFrame:
        """The merged table."""
        raise NotImplementedError

    def compact(self) -> None:
        """Fold everything written so far into a new base, each key once."""
        last = self.last_batch()
        if last is not None and last != self.base():
            self.read().write.mode("overwrite").parquet(f"{self.path}/bases/{last}")


class DedupLedger(BatchedTable):
    """A table holding each distinct business row once, with first landing time and copies."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], landed_at: str):
        super().__init__(spark, path)
        self.keys, self.landed_at = list(keys), landed_at

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one landed batch; merging the same batch id again changes nothing."""
        self.write_batch(batch.groupBy(*self.keys).agg(
            F.min(self.landed_at).alias("first_ingested_at"),
            F.count(F.lit(1)).alias("copies")), batch_id)

    def read(self) -> DataFrame:
        return self.parts().groupBy(*self.keys).agg(
            F.min("first_ingested_at").alias("first_ingested_at"),
            F.sum("copies").cast("long").alias("copies"))


class KeyedSnapshots(BatchedTable):
    """Per key, the rows written by the latest batch that touched the key."""

    def __init__(self, spark: SparkSession, path: str, key):
        super().__init__(spark, path)
        self.keys = [key] if isinstance(key, str) else list(key)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the rows of every key present in ``rows``; idempotent per batch id."""
        self.write_batch(rows, batch_id)

    def read(self, chosen: ChosenKeys | None = None) -> DataFrame:
        """The merged table, or only its rows of chosen values of a key column."""
        parts = self.parts() if chosen is None else chosen.rows(self.parts())
        if self.base() == self.last_batch():
            return parts.drop(BATCH)
        newest = Window.partitionBy(*self.keys)
        return (parts.withColumn("_newest", F.max(BATCH).over(newest))
                .filter(F.col(BATCH) == F.col("_newest")).drop("_newest", BATCH))
