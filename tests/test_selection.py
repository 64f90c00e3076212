"""Selecting the rows of chosen keys."""

import pytest

from claimlens.operators import selection
from claimlens.operators.selection import ChosenKeys
from claimlens.plans.merge import KeyedSnapshots
from claimlens.session import work_dir


@pytest.mark.parametrize("most_sent", [selection.MOST_SENT, 0])
def test_only_rows_of_chosen_keys(spark, monkeypatch, most_sent):
    monkeypatch.setattr(selection, "MOST_SENT", most_sent)
    table = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    chosen = ChosenKeys(spark.createDataFrame([("a",), ("a",), (None,), ("c",)], "k string"))
    assert sorted(r["v"] for r in chosen.rows(table).collect()) == [1, 2]
    assert ChosenKeys(table.select("k").limit(0)).rows(table).count() == 0


def test_other_rows_are_dropped_before_the_shuffle(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = ChosenKeys(spark.range(3)).rows(spark.range(100))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 3
        # innermost operators come last
        assert plan.index("SortMergeJoin") < plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_snapshots_of_chosen_keys(spark):
    table = KeyedSnapshots(spark, work_dir(spark, "t-chosen"), "k")
    table.upsert(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), 1)
    table.upsert(spark.createDataFrame([("a", 2), ("c", 2)], "k string, v int"), 2)
    chosen = ChosenKeys(spark.createDataFrame([("a",), ("b",)], "k string"))
    expected = [("a", 2), ("b", 1)]
    assert sorted(map(tuple, table.read(chosen).collect())) == expected
    table.compact()
    assert sorted(map(tuple, table.read(chosen).collect())) == expected
