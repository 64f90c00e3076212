import numpy as np
import pytest

from claimlens.llm.arrays import hash_order
from claimlens.llm.hashed_counts import find_counts, row_hashes, write_counts


@pytest.mark.parametrize("entries, highest", [(1, 3), (50, 1 << 40), (20_000, 3), (20_000, 1000)])
def test_finds_what_was_stored_and_nothing_else(tmp_path, entries, highest):
    rng = np.random.default_rng(entries)
    keys = np.unique(rng.integers(0, 1 << 61, entries, dtype=np.uint64) | np.uint64(5 << 61))  # part 5 of 8
    counts = rng.integers(0, highest, (2, len(keys)))
    write_counts(tmp_path.as_uri(), "part", keys, counts, 3)
    assert (find_counts(tmp_path.as_uri(), "part", keys, 2, 3) == counts).all()
    others = np.setdiff1d(rng.integers(0, 1 << 61, 1000, dtype=np.uint64) | np.uint64(5 << 61), keys)
    assert not find_counts(tmp_path.as_uri(), "part", others, 2, 3).any()


def test_parts_without_entries_or_files_hold_nothing(tmp_path):
    write_counts(tmp_path.as_uri(), "empty", np.zeros(0, np.uint64), np.zeros((2, 0), np.int64), 3)
    for name in ("empty", "missing"):
        assert not find_counts(tmp_path.as_uri(), name, np.arange(5, dtype=np.uint64), 2, 3).any()


def test_entries_take_few_bytes(tmp_path):
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 100_000, dtype=np.uint64))
    write_counts(tmp_path.as_uri(), "part", keys, np.ones((5, len(keys)), np.int64), 1)
    assert (tmp_path / "part").stat().st_size < 6 * len(keys)


def test_row_hashes_depend_on_the_order_of_columns():
    rows = np.array([[1, 2, 1], [2, 1, 2], [3, 3, 3]])
    first, second, third = row_hashes(rows).tolist()
    assert first == third != second


@pytest.mark.parametrize("spread", [10, 1 << 20, 1 << 62])
def test_hash_order_is_the_stable_order(spread):
    hashes = np.random.default_rng(2).integers(0, spread, 5000, dtype=np.uint64)
    assert (hash_order(hashes) == np.argsort(hashes, kind="stable")).all()
    assert hash_order(hashes[:0]).tolist() == []
