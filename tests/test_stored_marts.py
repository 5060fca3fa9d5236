"""Stored marts: write once, refuse silent replacement, read back equal; the
dealer study stores the mart once and every result equals its own job."""

import time
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.plans import  dealer_mart, member_mart
from martforge.sources.storage import SHUFFLE_CLEANUP_CONF, MartExistsError, MartStore, freeze
from martforge.sources.tables import DealerTables
from tests.compare import data_dir, diff
from tests.rows import dealer


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_store_refuses_to_replace_without_overwrite(spark, scratch):
    store = MartStore(spark, f"{scratch}/store-refuse")
    df = spark.range(3)
    store.write(df, "t")
    with pytest.raises(MartExistsError):
        store.write(df, "t")
    assert store.write(spark.range(5), "t", overwrite=True).count() == 5


def test_reader_takes_the_newest_complete_version(spark, scratch):
    store = MartStore(spark, f"{scratch}/store-versions")
    for n in (2, 4, 3):
        store.write(spark.range(n), "t", overwrite=True)
    assert len(store.versions("t")) == 3
    assert store.read("t").count() == 3
    assert not store.exists("missing")


def test_snapshot_is_released(spark, scratch):
    store = MartStore(spark, f"{scratch}/store-snap")
    frozen = store.snapshot(spark.range(4), "frozen_numbers")
    assert spark.table("frozen_numbers").count() == 4 and frozen.count() == 4
    store.release()
    assert not spark.catalog.tableExists("frozen_numbers")
    store.release("never_made")


def test_frozen_tables_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before, setting = shuffled(), spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    frozen = freeze(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count())
    end = time.time() + 10
    while shuffled() - before and time.time() < end:
        time.sleep(0.2)
    assert not shuffled() - before
    assert frozen.count() == 7 and spark.conf.get(SHUFFLE_CLEANUP_CONF, None) == setting


def test_member_mart_round_trip(spark):
    root = data_dir("odd")
    stored = member_mart.run_member_mart_build(spark, root)
    computed = member_mart.member_mart(spark.read.parquet(f"{root}/shop_members.parquet"),
                                       spark.read.parquet(f"{root}/shop_orders.parquet"), 2020)
    extra, missing = diff(rows(stored), rows(computed))
    assert not extra and not missing
    with pytest.raises(MartExistsError):
        member_mart.build_member_mart(spark, root, 2020)


def test_sales_mart_reconciles_with_its_sources(spark):
    frames = dealer(spark)
    tables = DealerTables(*(frames[name] for name in ("members", "orders", "lines", "stores", "products")))
    checks = ["orders_passed", "lines_passed", "sales_passed"]
    mart = dealer_mart.mart_from_tables(tables)
    found = dealer_mart.reconcile_sales_mart(mart, tables).first()
    assert (found.source_orders, found.source_lines, found.source_sales) == (9, 12, Decimal("1940000000.00"))
    assert [found[c] for c in checks] == [True, True, True]

    lost = dealer_mart.reconcile_sales_mart(mart.where("order_no <> 4"), tables)
    assert tuple(lost.select(*checks).first()) == (False, False, False)
    # a product listed twice doubles its lines and their revenue in the mart, not in the sources
    twice = replace(tables, products=tables.products.union(tables.products.where("prod_cd = 101")))
    repeated = dealer_mart.reconcile_sales_mart(dealer_mart.mart_from_tables(twice), twice).first()
    assert [repeated[c] for c in checks] == [True, False, False]
    assert repeated.source_sales == found.source_sales and repeated.mart_lines == found.source_lines + 3
