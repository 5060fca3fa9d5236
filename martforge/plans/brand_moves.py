"""Which car brands customers stay with, which they move to, and which models they buy together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.money import ratio
from martforge.functions.text import label
from martforge.operators.grouping import without_copies
from martforge.operators.joins import sized_broadcast
from martforge.sources.tables import DealerTables

#: Order numbers that differ only in their last 16 bits form a block.
BLOCK_BITS = 16


def ordered_items(orders: DataFrame, lines: DataFrame, products: DataFrame, item: Column) -> DataFrame:
    """Every order with at least one ``item`` and its distinct ``items``, sorted.

    ``item`` is a value of the product catalogue; lines without one add nothing.  Copies
    of an order or a product count once.
    """
    catalogue = products.select("prod_cd", item.alias("item")).where("item is not null").dropDuplicates(["prod_cd"])
    items = (lines.select("order_no", "prod_cd").join(sized_broadcast(catalogue), "prod_cd").groupBy("order_no")
             .agg(F.array_sort(F.collect_set("item")).alias("items")))
    return without_copies(orders, "order_no").join(items, "order_no")


def next_orders(orders: DataFrame, value: str) -> DataFrame:
    """``orders`` with ``following``: the ``value`` of the same customer's next order by date and number, else NULL.

    Orders are paired inside blocks of one customer, day and range of order numbers.  The
    last of a block is paired with the first of the customer's next block, for which one
    row per block is enough.  So a fleet buyer's orders are spread over many tasks.
    """
    block = ["mem_no", "order_date", "_block"]
    keyed = orders.withColumn("_block", F.shiftright("order_no", BLOCK_BITS))
    heads = keyed.groupBy(*block).agg(F.min_by(value, "order_no").alias("_head"))
    over_blocks = Window.partitionBy("mem_no").orderBy("order_date", "_block")
    after = heads.select(*block, F.lead("_head").over(over_blocks).alias("_after"))
    in_block = Window.partitionBy(*block).orderBy("order_no")
    return keyed.join(after, block).select(*orders.columns, F.coalesce(F.lead(value).over(in_block), "_after").alias("following"))


def brand_switching(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Moves from each brand of an order to each brand of the customer's next order, with shares per ``from_brand``.

    Orders without customer, date or brand are passed over.
    """
    known = ordered_items(orders.where("mem_no is not null and order_date is not null"), lines, products, label(F.col("brand")))
    steps = next_orders(known.select("mem_no", "order_date", "order_no", "items"), "items").where("following is not null")
    # equal steps are counted before they are taken apart
    moves = (steps.groupBy("items", "following").agg(F.count(F.lit(1)).alias("n"))
             .select(F.explode("items").alias("from_brand"), "following", "n")
             .select("from_brand", F.explode("following").alias("to_brand"), "n")
             .groupBy("from_brand", "to_brand").agg(F.sum("n").alias("moves")))
    every = F.sum("moves").over(Window.partitionBy("from_brand"))
    return moves.select("from_brand", "to_brand", "moves", ratio(F.col("moves"), every).alias("share"))


def models_bought_together(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every two models that stand in one order: ``orders`` with both, their ``support`` and ``lift``.

    ``support`` is the share of all orders with a model.  ``lift`` compares the orders
    with what chance would give: above 1 the models are bought together more often.
    """
    model = F.when(F.col("brand").isNotNull() & F.col("model").isNotNull(),
                   F.struct(label(F.col("brand")).alias("brand"), label(F.col("model")).alias("model")))
    # most orders hold one of few sets of models, so each set is taken apart once
    sets = ordered_items(orders.select("order_no"), lines, products, model).groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    total = sets.agg(F.sum("n")).scalar()
    single = sets.select(F.explode("items").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n"))
    pairs = (sets.where(F.size("items") > 1).select("items", "n", F.posexplode("items").alias("place", "a"))
             .select("a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("b"), "n")
             .groupBy("a", "b").agg(F.sum("n").alias("orders")))
    counted = (pairs.join(single.select(F.col("item").alias("a"), F.col("n").alias("n_a")), "a")
               .join(single.select(F.col("item").alias("b"), F.col("n").alias("n_b")), "b"))
    expected = F.col("n_a").cast("double") * F.col("n_b").cast("double")
    return counted.select(
        F.col("a.brand").alias("brand_a"), F.col("a.model").alias("model_a"), F.col("b.brand").alias("brand_b"),
        F.col("b.model").alias("model_b"), "orders", ratio(F.col("orders"), total).alias("support"),
        (F.col("orders").cast("double") * total / expected).alias("lift"))


def run_brand_switching(spark: SparkSession, root: str) -> DataFrame:
    """How often dealer customers stay with a brand or move to another."""
    tables = DealerTables.load(spark, root)
    return brand_switching(tables.orders, tables.lines, tables.products)


def run_models_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """How often dealer customers buy two models in the same order, and how that compares with chance."""
    tables = DealerTables.load(spark, root)
    return models_bought_together(tables.orders, tables.lines, tables.products)


BRAND_SWITCHING_SQL = """
WITH p AS (SELECT DISTINCT prod_cd, lower(trim(brand)) AS brand FROM car_products WHERE brand IS NOT NULL),
b AS (SELECT DISTINCT order_no, brand FROM car_order_lines JOIN p USING (prod_cd)),
o AS (SELECT DISTINCT order_no, mem_no, order_date FROM car_orders
      WHERE mem_no IS NOT NULL AND order_date IS NOT NULL AND order_no IN (SELECT order_no FROM b)),
s AS (SELECT order_no, LEAD(order_no) OVER (PARTITION BY mem_no ORDER BY order_date, order_no) AS next_no FROM o),
m AS (SELECT x.brand AS from_brand, y.brand AS to_brand, COUNT(*) AS moves
      FROM s JOIN b x ON x.order_no = s.order_no JOIN b y ON y.order_no = s.next_no GROUP BY ALL)
SELECT from_brand, to_brand, moves, CAST(moves AS DOUBLE) / SUM(moves) OVER (PARTITION BY from_brand) AS share FROM m
"""

MODELS_BOUGHT_TOGETHER_SQL = """
WITH p AS (SELECT DISTINCT prod_cd, lower(trim(brand)) AS brand, lower(trim(model)) AS model FROM car_products
           WHERE brand IS NOT NULL AND model IS NOT NULL),
b AS (SELECT DISTINCT order_no, brand, model FROM car_order_lines JOIN p USING (prod_cd)
      WHERE order_no IN (SELECT order_no FROM car_orders)),
t AS (SELECT COUNT(DISTINCT order_no) AS n FROM b),
c AS (SELECT brand, model, COUNT(*) AS n FROM b GROUP BY brand, model),
m AS (SELECT x.brand AS brand_a, x.model AS model_a, y.brand AS brand_b, y.model AS model_b, COUNT(*) AS orders
      FROM b x JOIN b y ON x.order_no = y.order_no AND (x.brand, x.model) < (y.brand, y.model) GROUP BY ALL)
SELECT brand_a, model_a, brand_b, model_b, orders, CAST(orders AS DOUBLE) / t.n AS support,
       CAST(orders AS DOUBLE) * t.n / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM m JOIN c ca ON ca.brand = brand_a AND ca.model = model_a JOIN c cb ON cb.brand = brand_b AND cb.model = model_b, t
"""
