"""Streaming jobs over the retail order feed.

The feed re-delivers rows (exact copies arrive near the original) and delivers
some orders up to 90 days after later-dated ones.  Every job counts an order
number once, however late it arrives (no watermark drops rows), and survives
restarts through its checkpoint (offsets, state and sink commits all live
there).  By default a job runs with an ``availableNow`` trigger: it processes
whatever the feed holds and stops, so a scheduler can run it repeatedly and
each run resumes where the last one stopped; pass ``every`` to keep it running
with a micro-batch at that interval instead.

* :func:`dedup_orders` appends each order once to a Parquet table.  The set of
  order numbers already seen is streaming state, kept durable in the
  checkpoint; no watermark drops late rows.
* :func:`maintain_member_spend` and :func:`maintain_daily_channel_sales` keep
  aggregates current.  Each micro-batch appends the new values of the keys it
  changed to its own batch folder.  A replayed batch carries the same values
  (the state is restored from the last committed version), so appending it
  again cannot change the current table: the latest row per key, see
  :func:`current_rows`.  :func:`compact_updates` folds the log into its latest
  batch so that readers skip the older batch folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge.sources.storage import MartStore
from martforge.sources.tables import SCHEMAS, table_path

BATCH_COLUMN = "batch_id"


def order_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The order files arriving in ``folder`` as a stream, with the declared
    order schema; ``file_glob`` restricts which file names are read."""
    reader = spark.readStream.schema(SCHEMAS["shop_orders"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _start(writer, every: str | None) -> StreamingQuery | None:
    """Start the query.  With ``every`` unset, process what the feed holds now,
    wait, and return nothing; otherwise run a micro-batch every ``every`` (for
    example ``"5 minutes"``) and return the running query."""
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return None


def dedup_orders(stream: DataFrame, table_path: str, checkpoint: str,
                 every: str | None = None) -> StreamingQuery | None:
    """Append every order number once to the Parquet table at ``table_path``."""
    writer = (stream.dropDuplicates(["order_no"])
              .writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return _start(writer, every)


def append_updates(updates: DataFrame, table_path: str, checkpoint: str,
                    every: str | None) -> StreamingQuery | None:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id))
         .write.mode("append").parquet(f"{table_path}/{BATCH_COLUMN}={batch_id}"))
    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _start(writer, every)


COMPACTIONS = "_compactions"


def _compacted_through(spark: SparkSession, table_path: str) -> int | None:
    """The newest batch that a compaction folded the whole table into, if any."""
    try:
        marks = spark.read.parquet(f"{table_path}/{COMPACTIONS}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return marks.agg(F.max("through")).first()[0]


def _latest(updates: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH_COLUMN))
    return updates.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def current_rows(spark: SparkSession, table_path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current table of an aggregate kept by batch folders: per key, the
    values written by the latest batch.  After a compaction only the batch
    folders from the compacted one on are read (a partition filter)."""
    updates = spark.read.parquet(table_path)
    through = _compacted_through(spark, table_path)
    if through is not None:
        updates = updates.where(F.col(BATCH_COLUMN) >= through)
    return _latest(updates, keys, values)


def compact_updates(spark: SparkSession, table_path: str, keys: Sequence[str], values: Sequence[str]) -> int | None:
    """Fold the table into its last batch folder but one, so readers can skip all
    earlier ones; returns that batch number (None with fewer than two batches).

    The newest batch may still be being written; the one before it is complete.
    The current rows are appended to that batch's folder - for keys that
    batch changed they repeat its values, so nothing a reader sees changes -
    and the batch number is recorded in an append-only marker.  Nothing is
    deleted, and the running stream may keep appending new batches meanwhile.
    """
    updates = spark.read.parquet(table_path)
    newest = updates.agg(F.max(BATCH_COLUMN)).first()[0]
    through = updates.where(F.col(BATCH_COLUMN) < newest).agg(F.max(BATCH_COLUMN)).first()[0]
    if through is None:
        return None
    known = _compacted_through(spark, table_path)
    if known is not None:
        updates = updates.where(F.col(BATCH_COLUMN) >= known)
    current = _latest(updates.where(F.col(BATCH_COLUMN) <= through), keys, values)
    (current.withColumn(BATCH_COLUMN, F.lit(through))
     .write.mode("append").parquet(f"{table_path}/{BATCH_COLUMN}={through}"))
    (spark.createDataFrame([(int(through),)], "through long")
     .write.mode("append").parquet(f"{table_path}/{COMPACTIONS}"))
    return int(through)


def member_spend_updates(stream: DataFrame) -> DataFrame:
    """Yearly spend and distinct orders per buyer over distinct dated orders."""
    return (stream.dropDuplicates(["order_no"]).where(F.col("order_date").isNotNull())
            .groupBy("mem_no", F.year("order_date").alias("order_year"))
            .agg(F.sum("sales_amt").alias("tot_amt"), F.count("order_no").alias("order_counts")))


def daily_channel_updates(stream: DataFrame) -> DataFrame:
    """Distinct orders and spend per day and channel.

    No watermark: an order counts however late it arrives.  The state is the
    set of order numbers already counted (as in :func:`dedup_orders`) plus one
    running total per (day, channel), which the calendar bounds.
    """
    return (stream.dropDuplicates(["order_no"]).where(F.col("order_date").isNotNull())
            .groupBy("order_date", "channel_code")
            .agg(F.count("order_no").alias("orders"), F.sum("sales_amt").alias("tot_amt")))


def maintain_member_spend(stream: DataFrame, table_path: str, checkpoint: str,
                          every: str | None = None) -> StreamingQuery | None:
    return append_updates(member_spend_updates(stream), table_path, checkpoint, every)


def maintain_daily_channel_sales(stream: DataFrame, table_path: str, checkpoint: str,
                                 every: str | None = None) -> StreamingQuery | None:
    return append_updates(daily_channel_updates(stream), table_path, checkpoint, every)


def order_feed(spark: SparkSession, root: str) -> DataFrame:
    """The order feed of a folder of source tables: the files of its
    ``shop_orders`` table, which may be a folder of files or a single file."""
    table = table_path(root, "shop_orders")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isDirectory(path):
        return order_stream(spark, table)
    return order_stream(spark, root, file_glob=path.getName())


def job_paths(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    store = MartStore.for_source(spark, root)
    return store.path(f"streams/{name}/table"), store.path(f"streams/{name}/checkpoint")


def run_streaming_order_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Bring the deduplicated order table up to date and return it."""
    table, checkpoint = job_paths(spark, root, "order_dedup")
    dedup_orders(order_feed(spark, root), table, checkpoint)
    return spark.read.schema(SCHEMAS["shop_orders"]).parquet(table)


def run_streaming_member_spend(spark: SparkSession, root: str) -> DataFrame:
    table, checkpoint = job_paths(spark, root, "member_spend")
    maintain_member_spend(order_feed(spark, root), table, checkpoint)
    return current_rows(spark, table, ["mem_no", "order_year"], ["tot_amt", "order_counts"])


def run_streaming_daily_channel_sales(spark: SparkSession, root: str) -> DataFrame:
    table, checkpoint = job_paths(spark, root, "daily_channel_sales")
    maintain_daily_channel_sales(order_feed(spark, root), table, checkpoint)
    return current_rows(spark, table, ["order_date", "channel_code"], ["orders", "tot_amt"])


STREAMING_ORDER_DEDUP_SQL = "SELECT DISTINCT * FROM shop_orders"

STREAMING_MEMBER_SPEND_SQL = """
SELECT mem_no, CAST(year(order_date) AS INT) AS order_year, CAST(SUM(sales_amt) AS DECIMAL(28,2)) AS tot_amt,
       COUNT(*) AS order_counts
FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_date IS NOT NULL GROUP BY mem_no, year(order_date)
"""

STREAMING_DAILY_CHANNEL_SALES_SQL = """
SELECT order_date, channel_code, COUNT(*) AS orders, CAST(SUM(sales_amt) AS DECIMAL(28,2)) AS tot_amt
FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_date IS NOT NULL GROUP BY order_date, channel_code
"""
