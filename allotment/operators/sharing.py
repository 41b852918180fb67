"""Other ways to share a tier's units: without losses to rounding, or order by order.

Both hand out exactly what the tier waterfall gives a tier. Ranks within a tier come from range-partitioned
queues (see :mod:`allotment.operators.queue`), so no task sorts a whole tier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allotment.functions.quantities import order_status, poured
from allotment.operators.allocation import REPORT_COLUMNS, customer_queues, fifo_order
from allotment.operators.queue import chunk_offsets, number_queue, split_queues
from allotment.sources.master import with_tiers


def ranked(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``rows`` with their ``position`` (from 1) within a group, in the given order."""
    ranged = split_queues(rows.withColumn("one", F.lit(1)), [group], order)
    numbered = number_queue(ranged, chunk_offsets(ranged, [group], "one"), [group], order, "one")
    return numbered.drop("one", "units_before")


def report_of_pools(orders: DataFrame, pools: DataFrame) -> DataFrame:
    """The allocation report when each customer's ``pool`` is poured into its orders, oldest first.

    ``pools`` has one row per customer: customer_name, market_segment, priority, pool. Orders of others are left out.
    """
    queued = orders.select("week", "order_id", "customer_name", "delivery_date", "quantity")
    ranged, offsets = customer_queues(queued, None)
    info = offsets.join(pools.select("customer_name", "market_segment", "priority", "pool"), "customer_name")
    rows = number_queue(ranged, info, ["customer_name"], fifo_order(), "quantity")
    allocated = poured(F.col("quantity"), F.col("pool"), F.col("units_before")).cast("bigint")
    return with_status(rows.withColumn("allocated_qty", allocated))


def with_status(rows: DataFrame) -> DataFrame:
    """Report columns of order rows with their allocated_qty."""
    return rows.withColumn("status", order_status(F.col("quantity"), F.col("allocated_qty"))).select(*REPORT_COLUMNS)


def largest_remainder_pools(customers: DataFrame, tiers: DataFrame) -> DataFrame:
    """Each customer's ``pool``: the whole part of its exact share, and one more unit for the largest remainders.

    A share is the tier's allocated units times the customer's part of the tier's demand. Ties go to the lesser name.
    """
    shared = customers.join(tiers.select("priority", "demand", "allocated"), "priority")
    product = F.col("units").cast("decimal(19,0)") * F.col("allocated").cast("decimal(19,0)")
    demand = F.greatest(F.col("demand"), F.lit(1)).cast("decimal(19,0)")
    shares = shared.withColumn("remainder", (product % demand).cast("bigint")).withColumn(
        "whole", ((product - F.col("remainder")) / demand).cast("bigint")
    )
    left = shares.groupBy("priority").agg((F.max("allocated") - F.sum("whole")).cast("bigint").alias("left_over"))
    places = ranked(shares, "priority", [F.col("remainder").desc(), F.col("customer_name").asc()]).join(left, "priority")
    extra = (F.col("position") <= F.col("left_over")).cast("bigint")
    return places.withColumn("pool", F.col("whole") + extra).drop("whole", "remainder", "position", "left_over")


def fair_levels(enriched: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per tier that cannot be filled: the ``level`` up to which each order is served, and the units ``left_over``.

    Read from the number of orders of each size, which is one row per tier and different quantity.
    """
    sizes = enriched.groupBy("priority", "quantity").agg(F.count(F.lit(1)).alias("n"))
    ahead = Window.partitionBy("priority").orderBy("quantity").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.partitionBy("priority").orderBy("quantity").rowsBetween(0, Window.unboundedFollowing)
    steps = sizes.select(
        "priority",
        "quantity",
        F.coalesce(F.sum(F.col("quantity") * F.col("n")).over(ahead), F.lit(0)).alias("below"),
        F.sum("n").over(onward).alias("larger"),
    ).join(tiers.where("allocated < demand").select("priority", "allocated"), "priority")
    # The first size that cannot be given to all orders at least as large bounds the level.
    short = steps.where(F.col("below") + F.col("quantity") * F.col("larger") > F.col("allocated"))
    first = short.groupBy("priority").agg(F.min(F.struct("quantity", "below", "larger", "allocated")).alias("s"))
    return first.select(
        "priority",
        F.expr("(s.allocated - s.below) div s.larger").alias("level"),
        F.expr("(s.allocated - s.below) % s.larger").alias("left_over"),
    )


def max_min_fair_report(orders: DataFrame, master: DataFrame, tiers: DataFrame) -> DataFrame:
    """The allocation report when all orders of a tier are served up to one common level.

    Units left over go one each to orders above the level, in the order of week, id, customer, date and quantity.
    Customers and levels are looked up in memory: order rows are never sorted by customer or dealt out by tier, where
    one of either can have a large part of them.
    """
    enriched = with_tiers(orders, master.hint("shuffle_hash"))
    levelled = enriched.join(F.broadcast(fair_levels(enriched, tiers)), "priority", "left")
    given = F.least("quantity", F.coalesce("level", "quantity")).cast("bigint")
    rows = levelled.withColumn("allocated_qty", given)
    waiting = F.coalesce((F.col("left_over") > 0) & (F.col("quantity") > F.col("level")), F.lit(False))
    order = [
        F.col("week").asc(),
        F.col("order_id").asc(),
        F.col("customer_name").asc(),
        F.col("delivery_date").asc_nulls_last(),
        F.col("quantity").asc(),
    ]
    lifted = ranked(rows.where(waiting), "priority", order)
    extra = (F.col("position") <= F.col("left_over")).cast("bigint")
    lifted = lifted.withColumn("allocated_qty", F.col("allocated_qty") + extra).drop("position")
    return with_status(rows.where(~waiting).unionByName(lifted))
