"""Replaying the allocation week by week, as a planner would have run it with the rows known then.

Run k uses the order and delivery rows whose week is at most the k-th balance
week. Rerunning the whole allocation once per week would multiply the work by
the number of weeks; the replay instead uses that the orders of run k are a
*prefix* of every customer's queue (the week is the first queue key), so the
queue's prefix sums are the same in every run:

* cap(k), tier demand and the tier waterfall come from running sums over a
  (tier x run) table;
* each customer's pool in run k is floor(units known by week k x rate of its
  tier in run k), on a (customer x run) grid starting at its first order week;
* an order with positive units is Full in run k exactly when its inclusive
  prefix sum is within that run's pool; zero-unit orders are always Full.

Counting, per (customer, run), the orders whose prefix sum is within the pool
is an as-of lookup. It is done with the same range-chunked running totals as
the allocation (:mod:`allotment.operators.queue`): pool values are merged into
the customer's sorted stream of prefix sums, and the running count of orders
ahead of each pool value is the answer. No order is paired with every run.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allotment.functions.quantities import fill_rate, pro_rata_pool
from allotment.operators.allocation import fifo_order
from allotment.operators.queue import chunk_offsets, number_queue, split_queues
from allotment.session import checkpointed, dealt
from allotment.sources.master import with_tiers

_ORDER_KEY = ["order_id", "customer_name", "week", "delivery_date", "quantity"]


def _running(c: str, part: list[str], order: str) -> Column:
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(c).over(w)


class Replay:
    """The week-by-week replay of one set of orders and the full balance.

    ``orders`` holds typed order rows; ``balance`` is the weekly balance (week,
    supply_1, supply_2, demand) of all rows, whose weeks are the runs. Tiers are
    looked up in the clean ``master`` for each customer and week, so that no
    frequent customer's order rows meet in one task. Without a master the order
    rows must have their priority.
    """

    def __init__(
        self, orders: DataFrame, balance: DataFrame, chunks: int | None = None, master: DataFrame | None = None
    ) -> None:
        self.orders = orders
        self.balance = balance
        self.master = master
        self.chunks = chunks

    def _split(self, rows: DataFrame, order: list[Column]) -> DataFrame:
        return split_queues(rows, ["customer_name"], order, self.chunks)

    @cached_property
    def runs(self) -> DataFrame:
        """k, week and cap of every run."""
        by_week = Window.orderBy("week")
        balance = checkpointed(self.balance)
        first_demand = balance.agg(F.min_by("demand", "week")).scalar()
        numbered = balance.select(
            "week",
            F.row_number().over(by_week).alias("k"),
            F.sum("supply_1").over(by_week.rowsBetween(Window.unboundedPreceding, 0)).alias("s1"),
            F.sum("supply_2").over(by_week.rowsBetween(Window.unboundedPreceding, 0)).alias("s2"),
            F.sum("demand").over(by_week.rowsBetween(Window.unboundedPreceding, 0)).alias("d"),
        )
        return numbered.select(
            "k", "week", F.least("s1", "s2", 2 * F.col("d") - first_demand).cast("bigint").alias("cap")
        )

    @cached_property
    def n_runs(self) -> Column:
        return self.runs.agg(F.count(F.lit(1))).scalar().cast("int")

    @property
    def _own_tier(self) -> list[str]:
        return ["priority"] if self.master is None else []

    @cached_property
    def queue(self) -> DataFrame:
        """The order rows cut into chunks of their customers' queues; all order-level work reads them here."""
        return self._split(self.orders.select(*_ORDER_KEY, *self._own_tier), fifo_order())

    @cached_property
    def customer_runs(self) -> DataFrame:
        """Per (priority, customer_name, k): units, rows and zero-unit rows known by run k, computed once."""
        weekly = self.queue.groupBy(*self._own_tier, "customer_name", "week").agg(
            F.sum("quantity").alias("units"),
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("quantity") == 0, F.lit(1))).alias("zero_rows"),
        )
        if self.master is not None:
            weekly = with_tiers(weekly, self.master).drop("market_segment")
        indexed = weekly.join(self.runs.select("week", "k"), "week")
        first = indexed.groupBy("priority", "customer_name").agg(F.min("k").alias("first_k"))
        grid = first.select(
            "priority", "customer_name", F.explode(F.sequence("first_k", self.n_runs)).alias("k")
        )
        filled = grid.join(indexed.drop("week"), ["priority", "customer_name", "k"], "left")
        part = ["priority", "customer_name"]
        known = filled.select(
            "priority",
            "customer_name",
            "k",
            _running(F.coalesce("units", F.lit(0)), part, "k").cast("bigint").alias("units"),
            _running(F.coalesce("rows", F.lit(0)), part, "k").cast("bigint").alias("rows"),
            _running(F.coalesce("zero_rows", F.lit(0)), part, "k").cast("bigint").alias("zero_rows"),
        )
        return checkpointed(known)

    @cached_property
    def tier_runs(self) -> DataFrame:
        """Per (k, priority): orders, demand, allocated (tier take) and fill_rate of run k."""
        tiers = self.customer_runs.groupBy("k", "priority").agg(
            F.sum("rows").cast("bigint").alias("orders"), F.sum("units").cast("bigint").alias("demand")
        )
        ahead = F.coalesce(
            F.sum("demand").over(
                Window.partitionBy("k").orderBy("priority").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        )
        taken = tiers.join(self.runs.select("k", "cap"), "k").withColumn(
            "taken", F.least(F.col("demand"), F.greatest(F.col("cap") - ahead, F.lit(0))).cast("bigint")
        )
        return taken.withColumn("fill_rate", fill_rate(F.col("taken"), F.col("demand")))

    @cached_property
    def pools(self) -> DataFrame:
        """Per (priority, customer_name, k): the customer's pool in run k."""
        rates = self.tier_runs.select("k", "priority", "fill_rate")
        return self.customer_runs.join(rates, ["k", "priority"]).withColumn(
            "pool", pro_rata_pool(F.col("units"), F.col("fill_rate"))
        )

    @cached_property
    def inclusive_prefix(self) -> DataFrame:
        """Every order row with ``incl`` = its units plus the units ahead of it in its customer's queue."""
        offsets = chunk_offsets(self.queue, ["customer_name"], "quantity")
        rows = number_queue(self.queue, offsets, ["customer_name"], fifo_order(), "quantity")
        return rows.withColumn("incl", (F.col("units_before") + F.col("quantity")).cast("bigint"))

    def full_positive_orders(self) -> DataFrame:
        """Per (priority, customer_name, k): orders with positive units that are Full in run k."""
        orders = self.inclusive_prefix.where(F.col("quantity") > 0).select(
            "customer_name", F.col("incl").alias("key"), F.lit(0).alias("kind"), F.lit(1).alias("hit"),
            F.lit(None).cast("int").alias("k"), F.lit(None).cast("int").alias("priority"),
        )
        probes = self.pools.select(
            "customer_name", F.col("pool").alias("key"), F.lit(1).alias("kind"), F.lit(0).alias("hit"), "k", "priority"
        )
        merged = orders.unionByName(probes)
        order = [F.col("key").asc(), F.col("kind").asc()]
        ranged = self._split(merged, order)
        offsets = chunk_offsets(ranged, ["customer_name"], "hit")
        counted = number_queue(ranged, offsets, ["customer_name"], order, "hit")
        return counted.where(F.col("kind") == 1).select(
            "priority", "customer_name", "k", F.col("units_before").alias("full_positive")
        )

    def as_of_week(self) -> DataFrame:
        """as_of_week, priority, orders, demand, allocated, full_orders per run and tier present in it."""
        per_customer = self.pools.join(self.full_positive_orders(), ["priority", "customer_name", "k"])
        per_tier = per_customer.groupBy("k", "priority").agg(
            F.sum("rows").cast("bigint").alias("orders"),
            F.sum("units").cast("bigint").alias("demand"),
            F.sum("pool").cast("bigint").alias("allocated"),
            F.sum(F.col("full_positive") + F.col("zero_rows")).cast("bigint").alias("full_orders"),
        )
        return per_tier.join(self.runs.select("k", F.col("week").alias("as_of_week")), "k").select(
            "as_of_week", "priority", "orders", "demand", "allocated", "full_orders"
        )

    def promise_weeks(self) -> DataFrame:
        """Per distinct order row: copies, the first run from which it stays Full, and the weeks it waited."""
        orders = dealt(self.inclusive_prefix, *_ORDER_KEY).groupBy(*_ORDER_KEY).agg(
            F.count(F.lit(1)).cast("bigint").alias("copies"), F.max("incl").alias("incl")
        )
        later = Window.partitionBy("priority", "customer_name").orderBy(F.col("k").desc())
        steady = self.pools.select(
            "customer_name", "k", F.min("pool").over(later.rowsBetween(Window.unboundedPreceding, 0)).alias("floor")
        )
        probes = orders.where(F.col("quantity") > 0).select(
            *_ORDER_KEY, "copies", F.col("incl").alias("key"), F.lit(1).alias("kind"), F.lit(0).alias("hit")
        )
        steps = steady.select(
            *[F.lit(None).cast(t).alias(c) for c, t in (("order_id", "string"), ("week", "string"), ("delivery_date", "date"), ("quantity", "bigint"), ("copies", "bigint"))],
            "customer_name",
            F.col("floor").alias("key"),
            F.lit(0).alias("kind"),
            F.lit(1).alias("hit"),
        )
        merged = probes.unionByName(steps)
        order = [F.col("key").desc(), F.col("kind").asc()]
        ranged = self._split(merged, order)
        offsets = chunk_offsets(ranged, ["customer_name"], "hit")
        counted = number_queue(ranged, offsets, ["customer_name"], order, "hit").where(F.col("kind") == 1)
        week_k = self.runs.select("week", F.col("k").alias("week_k"))
        positive = counted.join(week_k, "week").select(
            *_ORDER_KEY,
            "copies",
            "week_k",
            F.when(
                F.col("units_before") > 0,
                F.greatest(F.col("week_k"), self.n_runs - F.col("units_before") + 1),
            ).alias("promise_k"),
        )
        zero = orders.where(F.col("quantity") == 0).join(week_k, "week").select(
            *_ORDER_KEY, "copies", "week_k", F.col("week_k").alias("promise_k")
        )
        labels = self.runs.select(F.col("k").alias("promise_k"), F.col("week").alias("promise_week"))
        return positive.unionByName(zero).join(labels, "promise_k", "left").select(
            *_ORDER_KEY,
            "copies",
            "promise_week",
            (F.col("promise_k") - F.col("week_k")).cast("bigint").alias("weeks_waiting"),
        )
