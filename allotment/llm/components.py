"""Connected components of a graph held as rows of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allotment.session import checkpointed


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _point_to_least(links: DataFrame, upwards: bool) -> DataFrame:
    """Link each node's neighbours to the least of them.

    Upwards, larger neighbours are linked to the least node around; otherwise
    smaller neighbours and the node itself are. Least nodes are aggregated, then
    joined back, so a node with very many neighbours is summed in parts.
    """
    sides = links.select("a", "b")
    if upwards:
        sides = sides.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = sides.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = sides.join(least, "a")
    if upwards:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) of every node that is not itself the least.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and links of a node to itself do not
    matter. Links alternate between pointing upwards and downwards until each node links to its component's
    least node alone, which takes a number of passes that grows with the logarithm of the graph's size.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = checkpointed(links)
    before, now = None, _state(links)
    while now != before and now[0]:
        links = checkpointed(_point_to_least(_point_to_least(links, True), False))
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
