"""Join operators: the size check decides the broadcast, and every path
returns the same rows."""

from pyspark.sql import functions as F

from martforge.operators.joins import not_in, pair_with_pinned, single_value_lookup, sized_broadcast
from martforge.plans import order_features
from martforge.sources.tables import SCHEMAS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sized_broadcast_only_under_the_limit(spark):
    dim = spark.range(3).withColumnRenamed("id", "k")
    assert sized_broadcast(dim, max_rows=2) is dim
    assert sized_broadcast(dim, max_rows=3) is not dim
    facts = spark.range(100).select((F.col("id") % 3).alias("k"))
    assert "BroadcastHashJoin" in plan(facts.join(sized_broadcast(dim, 3), "k"))


def test_pinned_pairs_same_rows_with_or_without_broadcast(spark):
    pinned = spark.createDataFrame([(1, "a"), (1, "b")], "p long, tag string")
    rows = spark.range(5).withColumnRenamed("id", "r")
    small = sorted(map(tuple, pair_with_pinned(pinned, rows).collect()))
    large = sorted(map(tuple, pair_with_pinned(pinned, rows, max_pinned_rows=1).collect()))
    assert small == large and len(small) == 10
    assert pair_with_pinned(pinned, rows).columns == ["p", "tag", "r"]


def test_not_in_empty_right_keeps_everything_including_null_keys(spark):
    left = spark.createDataFrame([(1,), (None,)], "k long")
    right = spark.createDataFrame([], "k long")
    assert not_in(left, right, "k").count() == 2


def test_single_value_lookup_ignores_repeats_nobody_asks_for(spark):
    left = spark.createDataFrame([(1,), (None,), (3,)], "k long")
    right = spark.createDataFrame([(1, "x"), (2, "y"), (2, "z")], "k long, v string")
    got = dict(map(tuple, single_value_lookup(left, right, "k", ["v"]).collect()))
    assert got == {1: "x", None: None, 3: None}


def sorts_orders(df) -> bool:
    return "SortMergeJoin" in plan(df)


def tables(spark):
    return [spark.createDataFrame([], SCHEMAS[name]) for name in ("shop_orders", "shop_members")]


def test_tenure_does_not_sort_the_orders(spark):
    assert not sorts_orders(order_features.member_tenure_months(*tables(spark)))
