"""Data quality of the raw sources: column profiles, key uniqueness and
orphaned references.

The source databases declare no keys, so these jobs measure what the analyses
assume: one row per member, order or product, and references that resolve.
Each table is profiled in one aggregation pass; every figure is exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.sources.tables import DEALER_TABLES, RETAIL_TABLES, read_table

SOURCE_TABLES = RETAIL_TABLES + DEALER_TABLES

#: Undeclared one-to-many links as (child table, column, parent table, column).
SOURCE_LINKS = (
    ("shop_orders", "mem_no", "shop_members", "mem_no"),
    ("roster_a", "mem_no", "shop_members", "mem_no"),
    ("roster_b", "mem_no", "shop_members", "mem_no"),
    ("car_orders", "mem_no", "car_members", "mem_no"),
    ("car_orders", "store_cd", "car_stores", "store_cd"),
    ("car_order_lines", "order_no", "car_orders", "order_no"),
    ("car_order_lines", "prod_cd", "car_products", "prod_cd"),
)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column: type, position, rows, NULLs and exact distinct
    non-NULL values (text compared exactly as stored).

    Each column is counted per value on its own: the scan reads only that column,
    and no row is copied to count the distinct values of several columns at once.
    """
    parts = []
    for name, df in tables.items():
        for position, field in enumerate(df.schema.fields, 1):
            values = df.groupBy(F.col(field.name).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            nulls = F.sum(F.when(F.col("value").isNull(), F.col("rows")))
            parts.append(values.agg(
                F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"), F.lit(position).alias("position"),
                F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
                F.coalesce(nulls, F.lit(0)).alias("null_count"), F.count("value").alias("distinct_count")))
    return _union(parts)


def key_uniqueness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table, for its first column: filled and distinct values, NULLs,
    fully repeated rows, and whether the column is a key.

    Rows are first counted per distinct whole row (NULLs equal), which
    collapses copies map-side; every figure then comes from that table.
    """
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        filled = F.col(key).isNotNull()
        parts.append(rows.agg(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
            F.coalesce(F.sum(F.when(filled, F.col("_copies"))), F.lit(0)).cast("bigint").alias("key_values"),
            F.count_distinct(key).alias("distinct_keys"),
            F.coalesce(F.sum(F.when(~filled, F.col("_copies"))), F.lit(0)).cast("bigint").alias("null_keys"),
            (F.coalesce(F.sum("_copies"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows")))
    checked = _union(parts)
    return checked.withColumn("passed", (F.col("key_values") == F.col("distinct_keys")) & (F.col("null_keys") == 0))


def orphan_references(links: Sequence[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """Per link ``child.column -> parent.column``: child rows, NULL references,
    rows whose reference names no parent, and distinct such references.

    Child references are counted per value and parents reduced to distinct
    values before the join, so a hot reference (the walk-in card) is one row.
    """
    parts = []
    for child_name, child, column, _parent_name, parent, parent_column in links:
        refs = child.groupBy(F.col(column).alias("_ref")).agg(F.count(F.lit(1)).alias("_rows"))
        known = parent.select(F.col(parent_column).alias("_ref")).where(F.col("_ref").isNotNull()) \
            .distinct().withColumn("_known", F.lit(True))
        joined = refs.join(known, "_ref", "left")
        orphan = F.col("_ref").isNotNull() & F.col("_known").isNull()
        parts.append(joined.agg(
            F.lit(f"{child_name}.{column}").alias("link"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint")
            .alias("null_refs"),
            F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.when(orphan, F.lit(1))).alias("orphan_keys")))
    return _union(parts)


def _sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in SOURCE_TABLES}


def run_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return column_profile(_sources(spark, root))


def run_key_uniqueness_check(spark: SparkSession, root: str) -> DataFrame:
    return key_uniqueness(_sources(spark, root))


def run_orphan_key_check(spark: SparkSession, root: str) -> DataFrame:
    tables = _sources(spark, root)
    return orphan_references([(c, tables[c], cc, p, tables[p], pc) for c, cc, p, pc in SOURCE_LINKS])


def _profile_sql(table: str, columns: Sequence[tuple[str, str]]) -> str:
    rows = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{t}' AS data_type, {i + 1} AS position, "
            f"COUNT(*) AS row_count, COUNT(*) - COUNT({c}) AS null_count, COUNT(DISTINCT {c}) AS distinct_count "
            f"FROM {table}" for i, (c, t) in enumerate(columns)]
    return "\nUNION ALL\n".join(rows)


def _key_sql(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{key}' AS key_column, COUNT({key}) AS key_values, "
            f"COUNT(DISTINCT {key}) AS distinct_keys, COUNT(*) - COUNT({key}) AS null_keys, "
            f"COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows, "
            f"COUNT({key}) = COUNT(DISTINCT {key}) AND COUNT(*) = COUNT({key}) AS passed FROM {table}")


def _orphan_sql(child: str, column: str, parent: str, parent_column: str) -> str:
    orphan = f"{column} IS NOT NULL AND {column} NOT IN (SELECT {parent_column} FROM {parent} " \
             f"WHERE {parent_column} IS NOT NULL)"
    return (f"SELECT '{child}.{column}' AS link, COUNT(*) AS child_rows, COUNT(*) - COUNT({column}) AS null_refs, "
            f"COUNT(*) FILTER (WHERE {orphan}) AS orphan_rows, "
            f"COUNT(DISTINCT {column}) FILTER (WHERE {orphan}) AS orphan_keys FROM {child}")


_COLUMNS = {
    "shop_members": (("mem_no", "bigint"), ("gender", "string"), ("ageband", "int"), ("addr", "string"),
                     ("join_date", "date")),
    "shop_orders": (("order_no", "bigint"), ("mem_no", "bigint"), ("order_date", "date"), ("shop_code", "int"),
                    ("channel_code", "int"), ("sales_amt", "decimal(18,2)")),
    "roster_a": (("mem_no", "bigint"), ("tag", "string")),
    "roster_b": (("mem_no", "bigint"), ("tag", "string")),
    "car_members": (("mem_no", "bigint"), ("gender", "string"), ("age", "int"), ("addr", "string"),
                    ("join_date", "date")),
    "car_orders": (("order_no", "bigint"), ("mem_no", "bigint"), ("order_date", "date"), ("store_cd", "int")),
    "car_order_lines": (("order_no", "bigint"), ("prod_cd", "bigint"), ("quantity", "int")),
    "car_stores": (("store_cd", "int"), ("store_addr", "string")),
    "car_products": (("prod_cd", "bigint"), ("brand", "string"), ("type", "string"), ("model", "string"),
                     ("price", "decimal(18,2)")),
}

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t, cols) for t, cols in _COLUMNS.items())

KEY_UNIQUENESS_CHECK_SQL = "\nUNION ALL\n".join(_key_sql(t, cols[0][0]) for t, cols in _COLUMNS.items())

ORPHAN_KEY_CHECK_SQL = "\nUNION ALL\n".join(_orphan_sql(*link) for link in SOURCE_LINKS)
