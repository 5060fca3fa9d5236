"""Column expressions on awkward made-up values: decomposed accents, short
and empty text, letter case, leap days and NULLs."""

import datetime as dt
import unicodedata
from decimal import Decimal

from pyspark.sql import functions as F

from martforge.functions import bands, dates, money, text

NFD_CAFE = unicodedata.normalize("NFD", "Café")   # 'e' followed by a combining accent


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_mask_span_counts_code_points_and_guards_short_text(spark):
    got = values(spark, [("Seoul",), ("ab",), ("a",), ("",), (None,), (NFD_CAFE,)], "s string",
                 text.mask_span(F.col("s"), 2, 3, "***"))
    assert got[:5] == ["S***l", "a***", "a", "", None]
    assert got[5] == "C***" + NFD_CAFE[4:]


def test_mask_span_guards_position_and_length(spark):
    assert values(spark, [("abcdef",)], "s string", text.mask_span(F.col("s"), 0, 3, "***")) == ["abcdef"]
    assert values(spark, [("abcdef",), ("a",)], "s string", text.mask_span(F.col("s"), 3, -1, "***")) == ["ab***", "a"]


def test_position_ignores_case_and_reports_stored_positions(spark):
    got = values(spark, [("SAEoul",), ("xİae",), ("none",), (None,)], "s string",
                 text.position_ignoring_case(F.col("s"), "ae"))
    assert got == [2, 3, 0, None]


def test_equality_ignores_case_only(spark):
    got = values(spark, [("NorthVale",), (" northvale",), ("northvale",), (None,), (NFD_CAFE,)], "s string",
                 text.equals_ignoring_case(F.col("s"), "northvale"))
    assert got == [True, False, True, None, False]
    nfc = values(spark, [(NFD_CAFE,)], "s string", text.equals_ignoring_case(F.col("s"), "café"))
    assert nfc == [False]


def test_like_matches_whole_value(spark):
    got = values(spark, [("Daegu",), ("DAEJEON",), ("ae",), ("a_e",), (None,)], "s string",
                 text.like_ignoring_case(F.col("s"), "%ae%"))
    assert got == [True, True, True, False, None]


def test_date_helpers(spark):
    rows = [(dt.date(2020, 1, 5),), (dt.date(2020, 11, 1),), (dt.date(2020, 2, 29),), (None,)]
    assert values(spark, rows, "d date", dates.date_key(F.col("d"))) == ["202015", "2020111", "2020229", None]
    assert values(spark, rows, "d date", dates.date_key(F.col("d"), padded=True))[:2] == ["20200105", "20201101"]
    in_2020 = values(spark, rows + [(dt.date(2021, 1, 1),), (dt.date(2019, 12, 31),)], "d date",
                     dates.in_years(F.col("d"), 2020))
    assert in_2020 == [True, True, True, None, False, False]
    assert values(spark, [(201110, 201009)], "a int, b int", dates.period_diff(F.col("a"), F.col("b"))) == [13]
    feats = spark.createDataFrame([(dt.date(2021, 9, 28),)], "d date").select(
        *[e.alias(n) for n, e in dates.calendar_features(F.col("d")).items()]).first()
    assert (feats.day_of_week, feats.weekday, feats.day_of_year, feats.day_name, feats.quarter) == \
        (3, 1, 271, "Tuesday", 3)


def test_bands_and_tiers(spark):
    ages = [(None,), (0,), (19,), (20,), (29,), (59,), (60,), (999,)]
    assert values(spark, ages, "a int", bands.age_band(F.col("a"))) == [
        "60_plus", "under_20", "under_20", "20s", "20s", "50s", "60_plus", "60_plus"]
    assert values(spark, ages[:1], "a int", bands.age_band(F.col("a"), unknown_label="unknown")) == ["unknown"]
    segs = values(spark, [(20,), (30,), (40,), (50,), (10,), (None,)], "b int", bands.age_segment(F.col("b")))
    assert segs == ["2030", "2030", "4050", "4050", "OTHER", "OTHER"]
    tiers = values(spark, [(Decimal("1000000000"), 3), (Decimal("1000000000"), 2), (None, 5), (Decimal("0"), 0),
                           (None, None)], "a decimal(38,2), f long",
                   bands.value_tier(F.col("a"), F.col("f")))
    assert tiers == ["1_VVIP", "2_VIP", "5_BRONZE", "6_POTENTIAL", "6_POTENTIAL"]


def test_money_is_exact(spark):
    df = spark.createDataFrame([(Decimal("12.35"),), (Decimal("-0.05"),), (None,)], "m decimal(18,2)")
    row = df.select(money.fee(F.col("m")).alias("f")).collect()
    assert [r.f for r in row] == [Decimal("1.235"), Decimal("-0.005"), None]
    assert dict(df.select(money.fee(F.col("m")).alias("f")).dtypes)["f"] == "decimal(20,3)"
    ratios = values(spark, [(1, 0), (None, 2), (3, 4)], "a int, b int", money.ratio(F.col("a"), F.col("b")))
    assert ratios == [None, None, 0.75]
    assert values(spark, [(Decimal("0"), Decimal("5"))], "a decimal(38,2), b decimal(38,2)",
                  money.growth(F.col("b"), F.col("a"))) == [None]


def test_sql_rules_agree_with_column_rules(spark):
    import duckdb
    amounts = [None, 0, 99_999_999, 100_000_000, 300_000_000, 499_999_999, 500_000_000, 1_000_000_000]
    freqs = [None, 0, 1, 2, 3]
    ages = [None, -1, 0, 19, 20, 29, 30, 39, 40, 49, 50, 59, 60, 999]
    pairs = [(a, f) for a in amounts for f in freqs]
    tiers = spark.createDataFrame(pairs, "a long, f long").select(
        "a", "f", bands.value_tier(F.col("a"), F.col("f")).alias("t")).collect()
    con = duckdb.connect()
    for r in tiers:
        a = "NULL" if r.a is None else r.a
        f = "NULL" if r.f is None else r.f
        assert con.execute(f"SELECT {bands.value_tier_sql(str(a), str(f))}").fetchone()[0] == r.t
    for age in ages:
        band = values(spark, [(age,)], "a int", bands.age_band(F.col("a")))[0]
        seg = values(spark, [(age,)], "a int", bands.age_segment(F.col("a")))[0]
        lit = "NULL" if age is None else str(age)
        assert con.execute(f"SELECT {bands.age_band_sql(lit)}").fetchone()[0] == band
        assert con.execute(f"SELECT {bands.age_segment_sql(lit)}").fetchone()[0] == seg
