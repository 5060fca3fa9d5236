"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("shop_members", "shop_orders", "roster_a", "roster_b", "car_members", "car_orders",
          "car_order_lines", "car_stores", "car_products")


def data_dir(name: str) -> str:
    """A folder of test tables (``sf0.001``, ``sf0.01``, ``odd``...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.date() if value.time() == dt.time() else value
    return value


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def diff(spark_rows, duck_rows_) -> tuple[collections.Counter, collections.Counter]:
    a = collections.Counter(normalise(spark_rows))
    b = collections.Counter(normalise(duck_rows_))
    return a - b, b - a


def assert_same(df, sql: str, root: str, ordered: bool = False) -> None:
    """Assert that ``df`` and ``sql`` give the same columns and the same rows
    (as a multiset, or in order when ``ordered``)."""
    cols, expected = duck_rows(sql, root)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert normalise(got) == normalise(expected)
        return
    extra, missing = diff(got, expected)
    assert not extra and not missing, (
        f"{len(got)} vs {len(expected)} rows; extra {list(extra.items())[:5]}; missing {list(missing.items())[:5]}")
