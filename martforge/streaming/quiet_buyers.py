"""Alerts for buyers who have gone quiet, kept current from the order stream.

The stream's state is the set of days on which each buyer ordered, which the calendar
bounds.  When an order arrives, however late, its buyer's silences are written anew, so
an order that falls into a silence withdraws or moves the alert.  The last silence of
every buyer is open: it turns into an alert once the feed has moved on far enough, without
anything being written for that buyer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge.streaming import orders as feeds

QUIET_DAYS = 180


def long_silences(days: Column, quiet_days: int) -> Column:
    """Order days that no other day follows within ``quiet_days``, each with the next order day or NULL."""
    ordered = F.array_sort(days)
    steps = F.arrays_zip(ordered.alias("quiet_since"), F.slice(F.array_append(ordered, F.lit(None).cast("date")), F.lit(2), F.size(days)).alias("returned_on"))
    return F.filter(steps, lambda s: s["returned_on"].isNull() | (s["returned_on"] > F.date_add(s["quiet_since"], quiet_days)))


def silence_updates(stream: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """All ``silences`` of each buyer; rows without buyer or date are left out."""
    days = stream.where("mem_no is not null and order_date is not null").groupBy("mem_no").agg(F.collect_set("order_date").alias("days"))
    return days.select("mem_no", long_silences(F.col("days"), quiet_days).alias("silences"))


def maintain_silences(stream: DataFrame, table_path: str, checkpoint: str, every: str | None = None,
                      quiet_days: int = QUIET_DAYS) -> StreamingQuery | None:
    """Keep the table of silences at ``table_path`` current; after a stop the next run resumes from its checkpoint."""
    return feeds.append_updates(silence_updates(stream, quiet_days), table_path, checkpoint, every)


def current_alerts(spark: SparkSession, table_path: str, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """One row per buyer and silence whose alert date the feed has reached."""
    silences = feeds.current_rows(spark, table_path, ["mem_no"], ["silences"]).select("mem_no", F.inline("silences"))
    # every buyer's last order day starts an open silence, so the last of all is among them
    end = silences.agg(F.max("quiet_since")).scalar()
    return (silences.select("mem_no", "quiet_since", F.date_add("quiet_since", quiet_days).alias("alert_date"), "returned_on")
            .where(F.col("alert_date") <= end))


def run_quiet_buyer_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Bring the alerts for retail buyers quiet for 180 days up to date and return them."""
    table, checkpoint = feeds.job_paths(spark, root, "quiet_buyers")
    maintain_silences(feeds.order_feed(spark, root), table, checkpoint)
    return current_alerts(spark, table)


QUIET_BUYER_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT mem_no, order_date FROM shop_orders WHERE mem_no IS NOT NULL AND order_date IS NOT NULL),
n AS (SELECT mem_no, order_date AS quiet_since, CAST(order_date + 180 AS DATE) AS alert_date,
             LEAD(order_date) OVER (PARTITION BY mem_no ORDER BY order_date) AS returned_on FROM d)
SELECT * FROM n WHERE (returned_on IS NULL OR returned_on > alert_date) AND alert_date <= (SELECT MAX(order_date) FROM d)
"""
