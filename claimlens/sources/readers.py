"""Scans of the landing tables.

Every reader binds columns by name, never by position, and casts each one to
its declared type. Parquet files carry their own types, so a cast is usually a
no-op and Catalyst prunes it; CSV files are read as text with a header and
converted with ``try_cast`` (bad text becomes NULL) unless ``strict`` is set,
in which case a bad value raises.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.schemas import CLAIMS, LANDING_COLUMNS, PAYOUTS, SCHEMAS, STATUS_LOG


class MissingColumnError(ValueError):
    """A declared column is absent from a landing table."""


def _convert(col: Column, target: T.DataType, strict: bool) -> Column:
    return col.cast(target) if strict else col.try_cast(target)


def conform(df: DataFrame, schema: T.StructType, *, strict: bool = False,
            require_landing: bool = False, keep_extra: bool = False) -> DataFrame:
    """Select the declared columns by name and give them their declared types.

    A missing declared column raises :class:`MissingColumnError`, except the
    landing-time column when ``require_landing`` is false, which is then left
    out. With ``keep_extra`` the remaining columns follow unchanged.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            if field.name in LANDING_COLUMNS and not require_landing:
                continue
            raise MissingColumnError(f"column {field.name!r} is missing")
        col = F.col(f"`{field.name}`")
        if present[field.name] != field.dataType:
            col = _convert(col, field.dataType, strict)
        cols.append(col.alias(field.name))
    if keep_extra:
        declared = {f.name for f in schema.fields}
        cols.extend(F.col(f"`{n}`") for n in df.columns if n not in declared)
    return df.select(*cols)


# Text keeps its spaces, and a quote inside a quoted field is doubled.
CSV_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "quote": '"', "escape": '"'}


def _read(spark: SparkSession, path: str, fmt: str | None, infer_schema: bool, multi_line: bool) -> DataFrame:
    fmt = fmt or ("csv" if path.lower().rstrip("/").endswith(".csv") else "parquet")
    if fmt == "csv":
        reader = spark.read.options(header=True, multiLine=multi_line, **CSV_TEXT)
        if infer_schema:
            reader = reader.option("inferSchema", True)
        return reader.csv(path)
    return spark.read.format(fmt).load(path)


def read_table(spark: SparkSession, name: str, path: str, *, fmt: str | None = None,
               strict: bool = False, infer_schema: bool = False,
               require_landing: bool = False, multi_line: bool = False) -> DataFrame:
    """Read one landing table from ``path`` (Parquet, or CSV with a header).

    With ``infer_schema`` (CSV only) column types are inferred and extra
    columns are kept, as a schema-on-read loader would; this costs one more
    pass over the file. Fields that span lines need ``multi_line``; a file is
    then read by one task, while others are split.
    """
    raw = _read(spark, path, fmt, infer_schema, multi_line)
    return conform(raw, SCHEMAS[name], strict=strict,
                   require_landing=require_landing, keep_extra=infer_schema)


def read_claims(spark: SparkSession, path: str, **kw) -> DataFrame:
    """Claims: one row per claim version as exported."""
    return read_table(spark, CLAIMS, path, **kw)


def read_status_log(spark: SparkSession, path: str, **kw) -> DataFrame:
    """Workflow status transitions."""
    return read_table(spark, STATUS_LOG, path, **kw)


def read_payouts(spark: SparkSession, path: str, **kw) -> DataFrame:
    """Payout transactions, one row per status a payment passes."""
    return read_table(spark, PAYOUTS, path, **kw)


def table_path(folder: str, name: str) -> str:
    """Path of a table inside a folder of Parquet files named after tables."""
    return os.path.join(folder, f"{name}.parquet")


class LandingTables(Mapping):
    """The three landing tables of a folder, each read (and its schema checked) on first use."""

    def __init__(self, spark: SparkSession, folder: str, *, with_landing: bool = True):
        self.spark, self.folder, self.with_landing = spark, folder, with_landing
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in (CLAIMS, STATUS_LOG, PAYOUTS):
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, name, table_path(self.folder, name),
                                            require_landing=self.with_landing and name != CLAIMS)
        return self._frames[name]

    def __iter__(self):
        return iter((CLAIMS, STATUS_LOG, PAYOUTS))

    def __len__(self) -> int:
        return 3


def load_raw(spark: SparkSession, folder: str, *, with_landing: bool = True) -> LandingTables:
    """The three landing tables of ``folder`` as conformed DataFrames by name, read lazily."""
    return LandingTables(spark, folder, with_landing=with_landing)


def register_views(datasets: dict[str, DataFrame]) -> list[str]:
    """Make every dataset queryable by name from Spark SQL (session-scoped)."""
    for name, df in datasets.items():
        df.createOrReplaceTempView(name)
    return sorted(datasets)
