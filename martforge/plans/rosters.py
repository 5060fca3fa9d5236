"""Campaign roster comparisons: set operations over whole rows and key-based
matches over member numbers.

Whole-row operations compare rows by position with NULL equal to NULL and text
exactly as stored.  Key-based operations follow join semantics, where a NULL
key matches nothing - so ``NOT IN`` and an anti join differ as soon as the
second roster holds a NULL number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.operators.joins import not_in
from martforge.sources.tables import read_table


def roster_union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of either roster, each distinct row once."""
    return a.union(b).distinct()


def roster_union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every row of ``a`` followed by every row of ``b``."""
    return a.union(b)


def roster_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both rosters (NULL-safe whole-row match)."""
    return a.intersect(b)


def roster_except(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that ``b`` does not contain."""
    return a.subtract(b)


def roster_key_match(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every pair of rows with equal non-NULL member number, with both tags."""
    return a.select("mem_no", F.col("tag").alias("tag_a")).join(
        b.select("mem_no", F.col("tag").alias("tag_b")), "mem_no", "inner")


def roster_not_in(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` with ``mem_no NOT IN (b.mem_no)``, standard NULL semantics."""
    return not_in(a, b, "mem_no")


def roster_anti_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` with no row of ``b`` sharing their (non-NULL) number;
    rows with a NULL number are always kept."""
    return a.join(b.select("mem_no").where(F.col("mem_no").isNotNull()).distinct(), "mem_no", "left_anti")


def roster_running_count(roster: DataFrame) -> DataFrame:
    """Each row with ``total``: the non-NULL member numbers at or below its own.

    Rows with equal numbers share one total (NULL rows get 0).  Counts are taken
    per number first, then summed per block of 65,536 numbers; running totals over
    the blocks and inside each block add up to the result, so no task holds the
    whole roster.
    """
    per_number = roster.groupBy("mem_no").agg(F.count("mem_no").alias("_n")).where("_n > 0").withColumn(
        "_block", F.shiftright("mem_no", 16))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = per_number.groupBy("_block").agg(F.sum("_n").alias("_rows")).select(
        "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    in_block = Window.partitionBy("_block").orderBy("mem_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_number.join(blocks, "_block").select(
        "mem_no", (F.sum("_n").over(in_block) + F.col("_before")).alias("total"))
    return roster.join(totals, "mem_no", "left").select(
        "mem_no", "tag", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"))


def _rosters(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "roster_a"), read_table(spark, root, "roster_b")


def run_roster_union_distinct(spark: SparkSession, root: str) -> DataFrame:
    return roster_union_distinct(*_rosters(spark, root))


def run_roster_union_all(spark: SparkSession, root: str) -> DataFrame:
    return roster_union_all(*_rosters(spark, root))


def run_roster_intersect(spark: SparkSession, root: str) -> DataFrame:
    return roster_intersect(*_rosters(spark, root))


def run_roster_except(spark: SparkSession, root: str) -> DataFrame:
    return roster_except(*_rosters(spark, root))


def run_roster_key_match(spark: SparkSession, root: str) -> DataFrame:
    return roster_key_match(*_rosters(spark, root))


def run_roster_not_in(spark: SparkSession, root: str) -> DataFrame:
    return roster_not_in(*_rosters(spark, root))


def run_roster_anti_join(spark: SparkSession, root: str) -> DataFrame:
    return roster_anti_join(*_rosters(spark, root))


def run_roster_running_count(spark: SparkSession, root: str) -> DataFrame:
    return roster_running_count(read_table(spark, root, "roster_b"))


ROSTER_UNION_DISTINCT_SQL = "SELECT * FROM roster_a UNION SELECT * FROM roster_b"

ROSTER_UNION_ALL_SQL = "SELECT * FROM roster_a UNION ALL SELECT * FROM roster_b"

ROSTER_INTERSECT_SQL = "SELECT * FROM roster_a INTERSECT SELECT * FROM roster_b"

ROSTER_EXCEPT_SQL = "SELECT * FROM roster_a EXCEPT SELECT * FROM roster_b"

ROSTER_KEY_MATCH_SQL = """
SELECT a.mem_no, a.tag AS tag_a, b.tag AS tag_b FROM roster_a a INNER JOIN roster_b b ON a.mem_no = b.mem_no
"""

ROSTER_NOT_IN_SQL = "SELECT * FROM roster_a WHERE mem_no NOT IN (SELECT mem_no FROM roster_b)"

ROSTER_ANTI_JOIN_SQL = """
SELECT a.* FROM roster_a a LEFT JOIN roster_b b ON a.mem_no = b.mem_no WHERE b.mem_no IS NULL
"""

ROSTER_RUNNING_COUNT_SQL = """
SELECT mem_no, tag, COUNT(mem_no) OVER (ORDER BY mem_no ASC NULLS FIRST) AS total FROM roster_b
"""
