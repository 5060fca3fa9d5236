"""The range-partitioned running aggregates equal a brute-force computation on
small generated tables full of ties, NULL keys and one hot key."""

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martforge.operators.sequence import position_in_order, running_aggregates

ROW = st.tuples(st.one_of(st.none(), st.integers(0, 3)),      # partition key, hot 0 via sampled_from below
                st.one_of(st.none(), st.integers(0, 5)),      # sort key with many ties
                st.one_of(st.none(), st.integers(-50, 50)))   # measured value


def brute_force(rows, partitioned):
    pdf = pd.DataFrame(rows, columns=["k", "o", "v"])
    pdf["_idx"] = range(len(pdf))
    results = {}
    groups = pdf.groupby(pdf["k"].astype("object").where(pdf["k"].notna(), "null"), dropna=False) \
        if partitioned else [(None, pdf)]
    for _, g in groups:
        g = g.assign(_o=g["o"].astype("float64").fillna(-1e9)).sort_values(["_o", "_idx"])
        seen = []
        for _, r in g.iterrows():
            seen.append(r["v"])
            vals = [v for v in seen if pd.notna(v)]
            results[r["_idx"]] = (len(seen), len(vals), sum(vals) if vals else None,
                                  max(vals) if vals else None, min(vals) if vals else None)
    return results


@settings(max_examples=12, deadline=None)
@given(rows=st.lists(ROW, min_size=0, max_size=60), partitioned=st.booleans(), buckets=st.integers(1, 5))
def test_running_aggregates_match_brute_force(spark, rows, partitioned, buckets):
    rows = [(0 if i % 3 == 0 else k, o, v) for i, (k, o, v) in enumerate(rows)]  # make key 0 hot
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "idx long, k int, o int, v long")
    measures = {"n": ("count", F.lit(1)), "c": ("count", F.col("v")), "s": ("sum", F.col("v")),
                "mx": ("max", F.col("v")), "mn": ("min", F.col("v"))}
    out = running_aggregates(df, [F.col("o").asc_nulls_first(), F.col("idx").asc()], measures,
                             ["k"] if partitioned else [], buckets=buckets)
    got = {r.idx: (r.n, r.c, r.s, r.mx, r.mn) for r in out.collect()}
    expected = brute_force(rows, partitioned)
    assert got == expected


def test_copies_of_one_row_get_distinct_consecutive_positions(spark):
    df = spark.createDataFrame([(1, 5)] * 40 + [(2, 5)] * 3, "k int, o int")
    out = position_in_order(df, ["o"], "pos", buckets=4).collect()
    assert sorted(r.pos for r in out) == list(range(1, 44))
    per_key = position_in_order(df, ["o"], "pos", partition_by=["k"], buckets=4).collect()
    assert sorted(r.pos for r in per_key if r.k == 1) == list(range(1, 41))
