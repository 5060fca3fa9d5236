"""Streaming jobs: resumed runs over a growing feed count each order once and
end equal to the batch answer."""

import os

from pyspark.sql import functions as F

from martforge.plans import member_mart
from martforge.sources.tables import read_table
from martforge.streaming import orders as streams
from tests.compare import data_dir, diff


def rows(df):
    return [tuple(r) for r in df.collect()]


def feed_parts(spark, scratch, name):
    """Split the odd order table into three files in order-number order, as
    the feed delivers them (late-keyed orders arrive with later numbers); the
    second file re-delivers the last rows of the first."""
    orders = read_table(spark, data_dir("odd"), "shop_orders")
    low, high = orders.agg(F.min("order_no"), F.max("order_no")).first()
    cut1, cut2 = low + (high - low) // 3, low + 2 * (high - low) // 3
    a = orders.where(F.col("order_no") <= cut1)
    b = orders.where((F.col("order_no") > cut1) & (F.col("order_no") <= cut2))
    c = orders.where(F.col("order_no") > cut2)
    b = b.union(a.where(F.col("order_no") > cut1 - 300))
    folder = os.path.join(scratch, name, "feed")
    return orders, folder, [a, b, c]


def add_part(df, folder, i):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def run_in_steps(spark, scratch, name, job):
    orders, folder, parts = feed_parts(spark, scratch, name)
    table = os.path.join(scratch, name, "table")
    checkpoint = os.path.join(scratch, name, "checkpoint")
    for i, part in enumerate(parts):
        add_part(part, folder, i)
        stream = spark.readStream.schema(orders.schema).option("recursiveFileLookup", "true").parquet(folder)
        job(stream, table, checkpoint)
    return orders, table


def test_dedup_resumes_without_loss_or_repeats(spark, scratch):
    orders, table = run_in_steps(spark, scratch, "dedup", streams.dedup_orders)
    out = spark.read.parquet(table)
    extra, missing = diff(rows(out), rows(orders.distinct()))
    assert not extra and not missing
    assert out.count() == out.select("order_no").distinct().count()


def test_member_spend_counts_each_order_once(spark, scratch):
    orders, table = run_in_steps(spark, scratch, "spend", streams.maintain_member_spend)
    current = streams.current_rows(spark, table, ["mem_no", "order_year"], ["tot_amt", "order_counts"])
    expected = member_mart.member_year_spend(orders.distinct())
    extra, missing = diff(rows(current), rows(expected))
    assert not extra and not missing


def test_daily_channel_sales_include_late_orders(spark, scratch):
    orders, table = run_in_steps(spark, scratch, "daily", streams.maintain_daily_channel_sales)
    current = streams.current_rows(spark, table, ["order_date", "channel_code"], ["orders", "tot_amt"])
    expected = (orders.distinct().where(F.col("order_date").isNotNull())
                .groupBy("order_date", "channel_code")
                .agg(F.count("order_no").alias("orders"), F.sum("sales_amt").alias("tot_amt")))
    extra, missing = diff(rows(current), rows(expected))
    assert not extra and not missing


def test_registered_job_rerun_adds_nothing(spark):
    root = data_dir("odd")
    first = streams.run_streaming_order_dedup(spark, root).count()
    again = streams.run_streaming_order_dedup(spark, root)
    assert again.count() == first == again.select("order_no").distinct().count()


def test_compaction_keeps_the_current_table(spark, scratch):
    orders, folder, parts = feed_parts(spark, scratch, "compact")
    table = os.path.join(scratch, "compact", "table")
    checkpoint = os.path.join(scratch, "compact", "checkpoint")
    keys, values = ["mem_no", "order_year"], ["tot_amt", "order_counts"]
    through = None
    for i, part in enumerate(parts):
        add_part(part, folder, i)
        stream = spark.readStream.schema(orders.schema).option("recursiveFileLookup", "true").parquet(folder)
        streams.maintain_member_spend(stream, table, checkpoint)
        if i == 1:
            before = rows(streams.current_rows(spark, table, keys, values))
            through = streams.compact_updates(spark, table, keys, values)
            assert through is not None
            extra, missing = diff(rows(streams.current_rows(spark, table, keys, values)), before)
            assert not extra and not missing
    current = streams.current_rows(spark, table, keys, values)
    scan = [line for line in current._jdf.queryExecution().executedPlan().toString().splitlines()
            if "PartitionFilters" in line][0]
    assert f">= {through})" in scan.split("PartitionFilters")[1].split("]")[0]
    extra, missing = diff(rows(current), rows(member_mart.member_year_spend(orders.distinct())))
    assert not extra and not missing
