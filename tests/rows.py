"""Small made-up tables for unit tests (invented rows, not real members or
orders), with the NULLs, repeats and misses the analyses must handle."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from martforge.sources.tables import SCHEMAS


def _d(text):
    return dt.date.fromisoformat(text) if text else None


def _m(value):
    return Decimal(value) if value is not None else None


MEMBERS = [
    (1, "man", 40, "seoul", _d("2019-01-10")),
    (2, "woman", 30, "daegu", _d("2019-02-11")),
    (3, "man", 20, "Seoul", _d("2019-03-12")),
    (4, "woman", 10, "busan", _d("2019-04-13")),
    (5, "man", None, "DAEJEON", _d("2019-05-14")),
    (6, "woman", 60, "seoul", _d("2019-06-15")),
    (7, None, 50, None, _d("2019-07-16")),
]

ORDERS = [
    (1, 1, _d("2019-12-31"), 10, 1, _m("50000")),
    (2, 1, _d("2020-01-01"), 30, 1, _m("60000")),
    (3, 1, _d("2020-01-01"), 31, 2, _m("40000")),
    (5, 2, _d("2020-12-31"), 29, 2, _m("100000")),
    (6, 3, _d("2020-05-05"), 30, None, None),
    (7, 99, _d("2020-07-07"), 40, 1, _m("10000")),
    (8, 4, _d("2021-01-01"), 30, 3, _m("99999")),
]

ROSTER_A = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "n")]
ROSTER_B = [(2, "b"), (3, "z"), (4, "d"), (None, "n")]

DEALER_MEMBERS = [
    (1, "man", 45, "seoul", _d("2019-01-10")),
    (2, "woman", 30, "daegu", _d("2019-02-11")),
    (3, "man", 29, "seoul", _d("2019-03-12")),
    (4, "woman", 19, "busan", _d("2019-04-13")),
    (5, "man", None, "daejeon", _d("2019-05-14")),
    (6, "woman", 60, "seoul", _d("2019-06-15")),
    (7, None, 50, None, _d("2019-07-16")),
]

DEALER_ORDERS = [
    (1, 1, _d("2020-01-01"), 10),
    (2, 1, _d("2021-01-01"), 10),
    (3, 2, _d("2020-06-01"), 10),
    (4, 3, _d("2020-12-31"), 20),
    (6, 4, _d("2021-03-01"), 20),
    (7, 5, _d("2020-06-01"), 30),
    (8, 5, _d("2021-06-01"), 30),
    (9, 7, _d("2021-07-01"), 30),
    (10, 99, _d("2019-12-31"), 10),
]

DEALER_LINES = [(1, 101, 2), (1, 102, 1), (2, 102, 2), (2, 103, 1), (3, 102, 1), (3, 103, 5), (4, 101, 3),
                (6, 101, 1), (7, 202, 1), (8, 202, 1), (8, 201, 1), (10, 201, 1)]

DEALER_STORES = [(10, "seoul"), (20, "busan"), (30, "seoul")]

DEALER_PRODUCTS = [
    (101, "A", "sedan", "A1", _m("100000000")),
    (102, "A", "suv", "A2", _m("250000000")),
    (103, "A", "suv", "A3", _m("50000000")),
    (201, "B", "sedan", "B1", _m("20000000")),
    (202, "B", "coupe", "B2", _m("0")),
]


def frame(spark: SparkSession, table: str, rows) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[table])


def retail(spark: SparkSession) -> dict[str, DataFrame]:
    return {"members": frame(spark, "shop_members", MEMBERS), "orders": frame(spark, "shop_orders", ORDERS),
            "roster_a": frame(spark, "roster_a", ROSTER_A), "roster_b": frame(spark, "roster_b", ROSTER_B)}


def dealer(spark: SparkSession) -> dict[str, DataFrame]:
    return {"members": frame(spark, "car_members", DEALER_MEMBERS),
            "orders": frame(spark, "car_orders", DEALER_ORDERS),
            "lines": frame(spark, "car_order_lines", DEALER_LINES),
            "stores": frame(spark, "car_stores", DEALER_STORES),
            "products": frame(spark, "car_products", DEALER_PRODUCTS)}
