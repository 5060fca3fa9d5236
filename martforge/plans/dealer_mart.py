"""The dealer sales mart: orders flattened to order-line grain.

Every order keeps at least one row: it is joined to each matching customer,
each of its lines, its store and each line's product, and a side with no match
contributes NULLs.  Matches multiply rows, so a customer registered twice or a
product listed twice repeats lines (and their revenue) - the mart keeps what
the sources say and the checks in :mod:`martforge.plans.data_quality` measure
it.  Lines naming no order do not appear.

Join order matters at scale: the store and product tables are bounded
dimensions and are broadcast (behind a row-count check) after the two
shuffles that touch the large tables - orders with their lines on
``order_no``, then the still narrow result with customers on ``mem_no`` - so
no shuffle carries product, store or address text it does not need.  Distinct-buyer analyses need neither lines nor
products, since those joins only repeat rows; :func:`order_buyers` gives them
the same (order, buyer) facts without the two largest joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.bands import age_band_sql
from martforge.operators.joins import BROADCAST_ROW_LIMIT, sized_broadcast
from martforge.sources.storage import MartStore
from martforge.sources.tables import DealerTables

#: Columns of the sales mart, in order.
MART_COLUMNS = ("order_no", "mem_no", "order_date", "store_cd", "store_addr", "gender", "age",
                "addr", "join_date", "prod_cd", "quantity", "brand", "type", "model", "price",
                "sales_amt")

#: Name of the stored sales mart.
SALES_MART_TABLE = "car_mart"

#: The stored mart is sorted by order date within each file: most analyses
#: read one or two years, and date-clustered row groups let the scan skip the rest.
MART_CLUSTERING = ("order_date",)


def sales_mart(orders: DataFrame, members: DataFrame, lines: DataFrame, stores: DataFrame,
               products: DataFrame, dimension_row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Flatten dealer orders, customers, lines, stores and products.

    ``sales_amt = price * quantity`` (NULL if either is NULL), exact decimal.
    """
    store_dim = sized_broadcast(stores.select("store_cd", "store_addr"), dimension_row_limit)
    product_dim = sized_broadcast(products.select("prod_cd", "brand", "type", "model", "price"),
                                  dimension_row_limit)
    buyers = members.select("mem_no", "gender", "age", "addr", "join_date")
    flat = (orders.select("order_no", "mem_no", "order_date", "store_cd")
            .join(lines.select("order_no", "prod_cd", "quantity"), "order_no", "left")
            .join(buyers, "mem_no", "left")
            .join(product_dim, "prod_cd", "left")
            .join(store_dim, "store_cd", "left"))
    return flat.select(*[c for c in MART_COLUMNS if c != "sales_amt"],
                       (F.col("price") * F.col("quantity")).alias("sales_amt"))


def order_lines(tables: DealerTables) -> DataFrame:
    """The sales mart without its register and store columns: ``order_no``,
    ``mem_no``, ``order_date`` and ``sales_amt``, once for each order line.

    Per-buyer totals start from these rows, so that they are summed before the
    shuffle on ``mem_no`` and a buyer with very many orders needs no task of its own.
    """
    product_dim = sized_broadcast(tables.products.select("prod_cd", "price"))
    return (tables.orders.select("order_no", "mem_no", "order_date")
            .join(tables.lines.select("order_no", "prod_cd", "quantity"), "order_no", "left")
            .join(product_dim, "prod_cd", "left")
            .select("order_no", "mem_no", "order_date", (F.col("price") * F.col("quantity")).alias("sales_amt")))


def per_registration(per_buyer: DataFrame, members: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``per_buyer`` with ``columns`` multiplied by the buyer's number of register rows.

    That is what the mart's join with the register does to sums and line counts.
    Buyers that the register doesn't know keep their values.
    """
    rows = members.groupBy("mem_no").agg(F.count(F.lit(1)).alias("_registered"))
    times = F.coalesce("_registered", F.lit(1))
    joined = per_buyer.join(rows, "mem_no", "left")
    return joined.select(*[(F.col(c) * times).cast(per_buyer.schema[c].dataType).alias(c) if c in columns else F.col(c)
                           for c in per_buyer.columns])


def product_lines(tables: DealerTables) -> DataFrame:
    """Order lines with ``order_date``, ``brand`` and ``model``, whose ``quantity`` and ``sales_amt`` add up as in the sales mart.

    The mart repeats a line for each register row of its buyer.  Here each order carries
    that number to its lines, and amounts are multiplied by it.  So only orders are
    shuffled by customer, and lines once, by order number.
    """
    registered = tables.members.groupBy("mem_no").agg(F.count(F.lit(1)).alias("_registered"))
    orders = tables.orders.select("order_no", "mem_no", "order_date").join(registered, "mem_no", "left").select(
        "order_no", "order_date", F.coalesce("_registered", F.lit(1)).alias("_times"))
    product_dim = sized_broadcast(tables.products.select("prod_cd", "brand", "model", "price"))
    quantity = F.col("quantity") * F.col("_times")
    return (orders.join(tables.lines.select("order_no", "prod_cd", "quantity"), "order_no", "left").join(product_dim, "prod_cd", "left")
            .select("order_date", "brand", "model", quantity.alias("quantity"), (F.col("price") * quantity).alias("sales_amt")))


def order_buyers(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Orders with their buyers' profile: ``order_no, mem_no, order_date,
    store_cd, gender, age``.

    Holds exactly the distinct (order, buyer) facts of the sales mart, for
    analyses that count distinct buyers or orders: the line, store and product
    joins of the mart only repeat these rows.
    """
    return (orders.select("order_no", "mem_no", "order_date", "store_cd")
            .join(members.select("mem_no", "gender", "age"), "mem_no", "left")
            .select("order_no", "mem_no", "order_date", "store_cd", "gender", "age"))


def store_orders(orders: DataFrame, stores: DataFrame,
                 dimension_row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Orders with their store's address: the distinct (store, order) facts of the mart."""
    return orders.select("order_no", "order_date", "store_cd").join(
        sized_broadcast(stores.select("store_cd", "store_addr"), dimension_row_limit), "store_cd", "left")


def mart_from_tables(tables: DealerTables) -> DataFrame:
    return sales_mart(tables.orders, tables.members, tables.lines, tables.stores, tables.products)


def build_sales_mart(spark: SparkSession, root: str, overwrite: bool = False) -> DataFrame:
    """Build the sales mart from the tables in ``root`` and store it; returns
    the stored table.  Refuses to replace a stored mart unless ``overwrite``."""
    store = MartStore.for_source(spark, root)
    return store.write(mart_from_tables(DealerTables.load(spark, root)), SALES_MART_TABLE, overwrite,
                       cluster_by=MART_CLUSTERING)


def stored_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """The stored sales mart of ``root``, built first if it does not exist yet."""
    store = MartStore.for_source(spark, root)
    if not store.exists(SALES_MART_TABLE):
        return build_sales_mart(spark, root)
    return store.read(SALES_MART_TABLE)


def reconcile_sales_mart(mart: DataFrame, tables: DealerTables) -> DataFrame:
    """One row that compares a sales mart with its sources, with a ``*_passed``
    flag per check: every order is there, every line of an order is attached
    once, and the revenue of known products is right.

    Each source line counts once, however often its product, customer or store is
    repeated, so repeats that multiply the mart's lines and revenue show as failed
    checks.  A failed check is a result, not an error.
    """
    def total(amount: F.Column) -> F.Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)")

    is_line = F.col("prod_cd").isNotNull() | F.col("quantity").isNotNull()
    prices = sized_broadcast(tables.products.select("prod_cd", "price").dropDuplicates(["prod_cd"]))
    lines = (tables.lines.where(is_line).join(tables.orders.select("order_no"), "order_no", "left_semi")
             .join(prices, "prod_cd", "left")
             .agg(F.count(F.lit(1)).alias("source_lines"), total(F.col("price") * F.col("quantity")).alias("source_sales")))
    found = mart.agg(F.count_distinct("order_no").alias("mart_orders"), F.count_if(is_line).alias("mart_lines"),
                     total(F.col("sales_amt")).alias("mart_sales"))
    # all sides are single rows
    sides = tables.orders.agg(F.count_distinct("order_no").alias("source_orders")).crossJoin(lines).crossJoin(found)
    return sides.select(*[c for what in ("orders", "lines", "sales") for c in (
        f"source_{what}", f"mart_{what}", (F.col(f"source_{what}") == F.col(f"mart_{what}")).alias(f"{what}_passed"))])


def run_sales_mart_build(spark: SparkSession, root: str, overwrite: bool = True) -> DataFrame:
    """Build and store the dealer sales mart."""
    return build_sales_mart(spark, root, overwrite)


def run_sales_mart_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Compare the stored sales mart with its source tables."""
    return reconcile_sales_mart(stored_sales_mart(spark, root), DealerTables.load(spark, root))


SALES_MART_SQL = """
SELECT o.order_no, o.mem_no, o.order_date, o.store_cd, s.store_addr, m.gender, m.age, m.addr, m.join_date,
       l.prod_cd, l.quantity, p.brand, p.type, p.model, p.price,
       CAST(p.price * l.quantity AS DECIMAL(29,2)) AS sales_amt
FROM car_orders o
LEFT JOIN car_members m ON o.mem_no = m.mem_no
LEFT JOIN car_order_lines l ON o.order_no = l.order_no
LEFT JOIN car_stores s ON o.store_cd = s.store_cd
LEFT JOIN car_products p ON l.prod_cd = p.prod_cd
"""

SALES_MART_RECONCILE_SQL = f"""
WITH mart AS ({SALES_MART_SQL}),
p AS (SELECT DISTINCT ON (prod_cd) prod_cd, price FROM car_products),
l AS (SELECT l.*, p.price FROM car_order_lines l LEFT JOIN p USING (prod_cd)
      WHERE order_no IN (SELECT order_no FROM car_orders) AND (prod_cd IS NOT NULL OR quantity IS NOT NULL)),
f AS (SELECT (SELECT COUNT(DISTINCT order_no) FROM car_orders) AS source_orders,
             (SELECT COUNT(DISTINCT order_no) FROM mart) AS mart_orders, (SELECT COUNT(*) FROM l) AS source_lines,
             (SELECT COUNT(*) FROM mart WHERE prod_cd IS NOT NULL OR quantity IS NOT NULL) AS mart_lines,
             (SELECT CAST(COALESCE(SUM(price * quantity), 0) AS DECIMAL(38,2)) FROM l) AS source_sales,
             (SELECT CAST(COALESCE(SUM(sales_amt), 0) AS DECIMAL(38,2)) FROM mart) AS mart_sales)
SELECT source_orders, mart_orders, source_orders = mart_orders AS orders_passed,
       source_lines, mart_lines, source_lines = mart_lines AS lines_passed,
       source_sales, mart_sales, source_sales = mart_sales AS sales_passed
FROM f
"""

#: The sales mart with the dealer age band, as a common table expression.
PROFILE_CTE_SQL = f"""
mart AS ({SALES_MART_SQL}),
profile AS (SELECT *, {age_band_sql("age")} AS ageband FROM mart)
"""
