"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.sources.storage import freeze


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of the same orderable type; direction, repeats and
    links from a node to itself make no difference.  Returns ``node`` and
    ``component``; nodes without a link are not listed.

    Every pass hands the neighbours of each node to the smallest of them
    (alternately the larger and the smaller neighbours), until each component is
    a star around its smallest node.  The passes needed grow with the logarithm
    of a component's diameter, and each is a grouped minimum joined back, so a
    node with very many neighbours needs no task of its own.
    """
    a, b = links.columns
    stars = freeze(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("hub"))
                   .where("node <> hub").distinct(), "links")
    state = _fingerprint(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("hub").alias("node"), F.col("node").alias("hub")))
        least = both.groupBy("node").agg(F.min("hub").alias("least")).withColumn("least", F.least("least", "node"))
        larger = stars.select(F.col("hub").alias("node"), F.col("node").alias("other"))
        spread = (larger.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("hub"))
                  .distinct())
        lowest = spread.groupBy("node").agg(F.min("hub").alias("least"))
        drawn = (spread.join(lowest, "node")
                 .select(F.when(F.col("hub") == F.col("least"), F.col("node")).otherwise(F.col("hub")).alias("node"),
                         F.col("least").alias("hub"))
                 .where("node <> hub").distinct())
        stars = freeze(drawn, "links")
        previous, state = state, _fingerprint(stars)
        if state == previous:
            break
    return (stars.select("node", F.col("hub").alias("component"))
            .unionByName(stars.select(F.col("hub").alias("node"), F.col("hub").alias("component")).distinct()))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "hub"))).first())
