"""Shard a table along a Hilbert curve over several metadata columns.

Each metadata column is quantised to a few bits at equal depth, so that every
step holds about as many rows. The quantised columns are the coordinates of a
cell on a Hilbert curve, where neighbours in order are neighbours in every
dimension. Cutting the ordered rows into runs gives files whose ranges are
narrow in all the columns at once, so a reader can skip files by any of them.

Everything is built from DataFrame functions. The curve and the place of each
cell come from one table of row counts; a row then only needs its number among
the rows of its own slice of a cell. Neither a crowded cell nor the whole table
is sorted in one task, and each row is shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.rows import packed, unpacked
from claimlens.session import work_dir

BITS = 5
SLICES = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Position on the Hilbert curve of the cell at ``coordinates``, each of ``bits`` bits.

    From the highest bit down, the curve's turns are undone (a set bit inverts the lower
    bits of the first axis, a clear one exchanges them with the axis at hand). The Gray
    code of the result, read bit by bit across the axes, is the position.
    """
    axes = range(len(coordinates))
    turns = [F.struct(F.lit(1 << b).cast("long").alias("bit"), F.lit(a).alias("axis"))
             for b in range(bits - 1, -1, -1) for a in axes]

    def undo(point: Column, turn: Column) -> Column:
        low, own = turn["bit"] - 1, F.get(point, turn["axis"])
        differing = F.get(point, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        change = F.when(own.bitwiseAND(turn["bit"]) != 0, low).otherwise(differing)
        partner = F.when(own.bitwiseAND(turn["bit"]) != 0, F.lit(0)).otherwise(turn["axis"])
        return F.transform(point, lambda x, a: F.when((a == 0) | (a == partner), x.bitwiseXOR(change)).otherwise(x))

    straight = F.aggregate(F.array(*turns), F.array(*(c.cast("long") for c in coordinates)), undo)
    gray = _let(straight, lambda p: F.array(*(_xor(p, a + 1) for a in axes)))
    inverted = _let(gray, lambda g: F.transform(g, lambda x: x.bitwiseXOR(_higher_parity(F.element_at(g, -1), bits))))
    start = F.struct(inverted.alias("point"), F.lit(0).cast("long").alias("code"))
    return F.aggregate(F.array(*turns), start, lambda s, turn: F.struct(s["point"].alias("point"), (
        s["code"] * 2 + (F.get(s["point"], turn["axis"]).bitwiseAND(turn["bit"]) != 0).cast("long")).alias("code")),
        lambda s: s["code"])


def _xor(point: Column, n: int) -> Column:
    """XOR of the first ``n`` coordinates."""
    return F.aggregate(F.slice(point, 1, n), F.lit(0).cast("long"), lambda t, x: t.bitwiseXOR(x))


def _higher_parity(value: Column, bits: int) -> Column:
    """For each bit position, whether an odd number of the bits above it are set."""
    out = F.lit(0).cast("long")
    for shift in range(1, bits):
        out = out.bitwiseXOR(F.shiftright(value, shift))
    return out


def _steps(cells: DataFrame, dimension: str, bits: int) -> DataFrame:
    """Each distinct value of a dimension with its step, from its rank by rows (null first)."""
    values = cells.groupBy(F.col("cell")[dimension].alias("value")).agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy(F.asc_nulls_first("value"))) - F.col("n") / 2
    return values.select(F.struct("value").alias(f"value_{dimension}"),
                         F.floor(before / F.sum("n").over(Window.partitionBy()) * (1 << bits)).alias(dimension))


def hilbert_shards(documents: DataFrame, dimensions: Sequence[Column], shards: int, *, bits: int = BITS,
                   key: str = "doc_id") -> DataFrame:
    """Add ``curve``, ``shard`` (from 0) and ``slot`` (from 0, without gaps in a shard).

    Shards' row counts differ by one at most. ``dimensions`` are metadata expressions;
    pass numbers of many distinct values coarsened, since each distinct combination is a
    row of the table of counts. Nulls take a dimension's first step, repeated rows get
    slots of their own, and an empty table gives an empty result.
    """
    spark = documents.sparkSession
    names = [f"d{i}" for i in range(len(dimensions))]
    place = F.xxhash64(F.lit("slot"), F.col(key), *dimensions)
    rows = packed(documents, cell=F.struct(*(d.alias(n) for n, d in zip(names, dimensions))),
                  slice=F.pmod(place, F.lit(SLICES)).cast("int"), place=place)
    folder = work_dir(spark, "hilbert")
    rows.groupBy("cell", "slice").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    total = counts.agg(F.sum("n")).first()[0] or 0

    cells = counts.groupBy("cell").agg(F.sum("n").alias("n"))
    placed = cells
    for name in names:
        placed = placed.join(_steps(cells, name, bits), F.struct(F.col("cell")[name].alias("value")) == F.col(f"value_{name}"))
    placed.select("cell", "n", hilbert_index([F.col(n) for n in names], bits).alias("curve")).write.parquet(f"{folder}/cells")
    placed = spark.read.parquet(f"{folder}/cells")
    along = placed.groupBy("curve").agg(F.sum("n").alias("on_curve"))  # at most 2 ** (bits * dimensions) rows
    along = along.select("curve", (F.sum("on_curve").over(Window.orderBy("curve")) - F.col("on_curve")).alias("curve_start"))
    in_curve = F.sum("n").over(Window.partitionBy("curve").orderBy("cell")) - F.col("n")
    cell_starts = (placed.withColumn("in_curve", in_curve).join(along, "curve")
                   .select("cell", "curve", (F.col("curve_start") + F.col("in_curve")).alias("cell_start")))
    in_cell = F.sum("n").over(Window.partitionBy("cell").orderBy("slice")) - F.col("n")
    (counts.withColumn("in_cell", in_cell).join(cell_starts, "cell")
     .select("cell", "slice", "curve", (F.col("cell_start") + F.col("in_cell")).alias("start"))
     .write.parquet(f"{folder}/starts"))
    starts = spark.read.parquet(f"{folder}/starts")

    number = F.row_number().over(Window.partitionBy("cell", "slice").orderBy("place")) - 1
    ranked = (rows.join(starts, ["cell", "slice"]).withColumn("rank", F.col("start") + number)
              .withColumn("shard", F.floor(F.col("rank") * shards / F.lit(max(total, 1)))))
    first = F.ceil(F.col("shard") * F.lit(total) / F.lit(shards))
    return unpacked(ranked, documents.columns, curve=F.col("curve"), shard=F.col("shard").cast("int"),
                    slot=(F.col("rank") - first).cast("long"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard, its rows in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
