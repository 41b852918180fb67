"""Pegging: which weeks' component deliveries build each allocated order.

Allocated units are numbered over all orders in shipping order, received units of a
component over its weeks; the n-th allocated unit takes the n-th received one. An
order is thus an interval of unit numbers and takes what overlaps it.

The running sum over all orders uses contiguous chunks (see :mod:`allotment.operators.queue`),
so no task sorts all of them. Deliveries are summed up by week first. Each chunk is
given the few delivery weeks that overlap it, and its orders only look at those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from allotment.operators.queue import chunk_offsets, number_queue, split_queues

SHIPPING_ORDER = ["priority", "week", "order_id", "customer_name", "quantity", "allocated_qty"]


def delivery_spans(supply: DataFrame, components: Sequence[str]) -> DataFrame:
    """component, supply_week and the received units ``begin`` (exclusive) to ``end`` that the week brings."""
    weekly = supply.where(F.col("product_type").isin(*components)).groupBy(
        F.col("product_type").alias("component"), F.col("week").alias("supply_week")
    )
    units = weekly.agg(F.sum("quantity").cast("bigint").alias("units")).where("units > 0")
    end = F.sum("units").over(Window.partitionBy("component").orderBy("supply_week"))
    return units.select("component", "supply_week", (end - F.col("units")).alias("begin"), end.alias("end"))


def peg_orders(report: DataFrame, supply: DataFrame, components: Sequence[str], chunks: int | None = None) -> DataFrame:
    """One row per allocated order row, component and delivery week that gives it ``units``."""
    order = [F.col(c).asc() for c in SHIPPING_ORDER]
    ranged = split_queues(report.where("allocated_qty > 0").select(*SHIPPING_ORDER), [], order, chunks)
    offsets = chunk_offsets(ranged, [], "allocated_qty")
    spans = delivery_spans(supply, components)
    all_spans = spans.agg(F.collect_list(F.struct(*spans.columns))).scalar()
    chunk_end = F.col("units_ahead") + F.col("chunk_units")
    near = F.filter("deliveries", lambda d: (d["begin"] < chunk_end) & (d["end"] > F.col("units_ahead")))
    offsets = offsets.withColumn("deliveries", all_spans).withColumn("deliveries", near)
    rows = number_queue(ranged, offsets, [], order, "allocated_qty")
    before, after = F.col("units_before"), F.col("units_before") + F.col("allocated_qty")
    taken = F.filter("deliveries", lambda d: (d["begin"] < after) & (d["end"] > before))
    return rows.select("*", F.explode(taken).alias("d")).select(
        "priority",
        "week",
        "order_id",
        "customer_name",
        "d.component",
        "d.supply_week",
        (F.least(F.col("d.end"), after) - F.greatest(F.col("d.begin"), before)).cast("bigint").alias("units"),
    )
