"""Sorted arrays that tasks write to the shared folder and map into memory.

A table that every task needs to search but that grows with the data cannot be
broadcast. It is cut into parts by the first bits of a hash; one task writes each
part, and tasks that search it read only the pages they touch.
"""

from __future__ import annotations

import re
import tempfile
import uuid

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession

from claimlens.session import work_dir


def shared_parts(spark: SparkSession, name: str) -> tuple[int, str]:
    """How many bits of a hash number its part, and a fresh folder that all tasks share.

    The number of parts, which bounds what a task holds, follows ``spark.sql.shuffle.partitions``.
    """
    bits = max(1, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(work_dir(spark, name))
    qualified = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return bits, re.sub("^file:/+", "file:///", qualified)


def dealt_order(hashes: np.ndarray) -> np.ndarray:
    """An order of 64-bit hashes by their first bits, as many as their places leave room for.

    Plain values sort many times faster than places do, so each hash's last bits make way for its place.
    """
    places = np.uint64((1 << len(hashes).bit_length()) - 1)
    return (np.sort(hashes & ~places | np.arange(len(hashes), dtype=np.uint64)) & places).astype(np.int64)


def hash_order(hashes: np.ndarray) -> np.ndarray:
    """The stable order of 64-bit hashes."""
    order = dealt_order(hashes)
    found = hashes[order]
    if (found[1:] < found[:-1]).any():  # a few differ in their last bits only
        order = order[np.argsort(found, kind="stable")]
    return order


def summed(keys: np.ndarray, counts: np.ndarray, order: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, where each first stands, and the sum of its counts (last axis).

    ``order`` is the keys' stable order, if known.
    """
    if order is None:
        order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], order[first], np.add.reduceat(counts.take(order, axis=-1), first, axis=-1) if len(first) else counts


def write_array(folder: str, name: str, values: np.ndarray) -> None:
    """Put an array into the shared folder; a repeated task replaces its file by an equal one."""
    store, path = fs.FileSystem.from_uri(folder)
    attempt = f"{path}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(attempt) as out:
        out.write(np.ascontiguousarray(values).data)
    store.move(attempt, f"{path}/{name}")


def mapped_array(folder: str, name: str, dtype) -> np.ndarray:
    """An array of the shared folder, mapped into memory (from an unnamed local copy if the store has no local path)."""
    store, path = fs.FileSystem.from_uri(folder)
    found = store.get_file_info(f"{path}/{name}")
    if not found.size:  # no such part, or nothing in it
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(found.path, dtype, "r")
    copy = tempfile.TemporaryFile()
    with store.open_input_stream(found.path) as source:
        while data := source.read(1 << 24):
            copy.write(data)
    return np.memmap(copy, dtype, "r")
