"""Selecting the rows of chosen keys from large tables without shuffling the other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.session import work_dir

# Hashes of up to this many keys are sent to every task (some 100 MB); beyond it, a join alone selects the rows.
MOST_SENT = 4_000_000


class ChosenKeys:
    """The distinct non-null values of a one-column table, stored once for any number of selections.

    Tasks first drop rows whose key has the hash of no chosen key, as they read them. Only
    the others are shuffled to the join that compares the keys themselves.
    """

    def __init__(self, keys: DataFrame):
        self.column, = keys.columns
        path = f"{work_dir(keys.sparkSession, 'chosen-keys')}/keys"
        keys.filter(F.col(self.column).isNotNull()).distinct().write.parquet(path)
        self.keys = keys.sparkSession.read.parquet(path)
        self.sent = self.keys.count() <= MOST_SENT

    def rows(self, table: DataFrame) -> DataFrame:
        """The rows of ``table`` that have a chosen key in the column of the same name."""
        if self.sent:
            hashes = self.keys.select(F.xxhash64(self.column).alias("_hash"))
            table = table.join(F.broadcast(hashes), F.xxhash64(self.column) == F.col("_hash"), "left_semi")
        return table.join(self.keys, self.column, "left_semi")
