"""Connected components of a link table, by alternating star contraction.

Each round replaces links by links to smaller neighbours until every node
links straight to the smallest node of its component.  The smallest neighbour
comes from a combining aggregate and goes back by a join, which adaptive
execution may split, so a node with very many links never fills one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvcube.llm.tables import saved


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest of the node and its neighbours."""
    if large:
        links = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = links.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
    joined = links.join(least.withColumnRenamed("high", "node"), F.col("high") == F.col("node"))
    if large:
        moved = joined.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.explode(F.array("low", "high")).alias("high"), F.col("least").alias("low"))
    return moved.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(high, low)`` with high > low; root is its component's smallest node."""
    links, before = saved(links.select("high", "low").where("high > low").distinct(), "links"), None
    while True:
        links = saved(_star(_star(links, large=True), large=False), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)
