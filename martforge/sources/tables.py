"""Declared schemas of the two source databases and their readers.

The retail chain delivers a member register (``shop_members``), its orders
(``shop_orders``) and two campaign rosters (``roster_a``, ``roster_b``).  The car
dealer delivers customers, orders, order lines, stores and a product catalogue
(``car_*``).  Nothing is declared as a key and every column may be null.

Tables are read with their declared schema rather than an inferred one: on a
large folder of files this skips schema inference and guarantees the column
types every analysis relies on (money as ``decimal(18,2)``, dates as ``date``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

#: Declared schema (Spark DDL) of every source table.
SCHEMAS: dict[str, str] = {
    "shop_members": "mem_no BIGINT, gender STRING, ageband INT, addr STRING, join_date DATE",
    "shop_orders": ("order_no BIGINT, mem_no BIGINT, order_date DATE, shop_code INT, "
                    "channel_code INT, sales_amt DECIMAL(18,2)"),
    "roster_a": "mem_no BIGINT, tag STRING",
    "roster_b": "mem_no BIGINT, tag STRING",
    "car_members": "mem_no BIGINT, gender STRING, age INT, addr STRING, join_date DATE",
    "car_orders": "order_no BIGINT, mem_no BIGINT, order_date DATE, store_cd INT",
    "car_order_lines": "order_no BIGINT, prod_cd BIGINT, quantity INT",
    "car_stores": "store_cd INT, store_addr STRING",
    "car_products": "prod_cd BIGINT, brand STRING, type STRING, model STRING, price DECIMAL(18,2)",
}

RETAIL_TABLES = ("shop_members", "shop_orders", "roster_a", "roster_b")
DEALER_TABLES = ("car_members", "car_orders", "car_order_lines", "car_stores", "car_products")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class RetailTables:
    """The retail chain's tables: register, orders and campaign rosters."""

    members: DataFrame
    orders: DataFrame
    roster_a: DataFrame
    roster_b: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "RetailTables":
        return cls(*(read_table(spark, root, name) for name in RETAIL_TABLES))


@dataclass(frozen=True)
class DealerTables:
    """The car dealer's tables: customers, orders, lines, stores, products."""

    members: DataFrame
    orders: DataFrame
    lines: DataFrame
    stores: DataFrame
    products: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "DealerTables":
        return cls(*(read_table(spark, root, name) for name in DEALER_TABLES))
