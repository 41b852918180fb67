"""Order allocation: strict priority between tiers, pro rata within a tier, oldest first per customer.

The steps, all on Spark:

1. ``cap`` = min(total of each component, final overlap lookahead target),
   from the week-level balance (a scalar subquery).
2. Tier demand (all products) and the waterfall over tiers give each tier's
   ``fill_rate`` = allocated / demand.
3. Each customer's pool = floor(customer units * rate), in doubles; the units
   lost to flooring stay unallocated.
4. The pool is poured into the customer's orders in queue order
   (week, order_id, delivery_date nulls last, quantity):
   allocated = min(quantity, max(pool - units of earlier orders, 0)).

Only horizon totals matter, not when supply arrives. Customer and tier tables
are aggregated from per-chunk summaries of the range-partitioned orders (see
:mod:`allotment.operators.queue`), so the order rows are scanned for the
partition sampling, shuffled once by range and once by (chunk, customer), and
no task ever holds more than one chunk of a hot customer's queue.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allotment.functions.quantities import order_status, poured, pro_rata_pool
from allotment.operators.queue import CHUNK, chunk_offsets, number_queue, split_queues
from allotment.operators.waterfall import allocation_cap, tier_allocation
from allotment.operators.weekly import CHIP, COMPONENTS, weekly_balance
from allotment.session import checkpointed
from allotment.sources.master import with_tiers

REPORT_COLUMNS = [
    "week",
    "order_id",
    "customer_name",
    "market_segment",
    "priority",
    "quantity",
    "allocated_qty",
    "status",
]


def fifo_order(ties: Sequence[str] = ()) -> list[Column]:
    """Queue order of a customer's orders: oldest week first, then id, date (nulls last), quantity and ``ties``."""
    return [
        F.col("week").asc(),
        F.col("order_id").asc(),
        F.col("delivery_date").asc_nulls_last(),
        F.col("quantity").asc(),
        *[F.col(c).asc() for c in ties],
    ]


def customer_queues(orders: DataFrame, chunks: int | None, ties: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Range-chunked order queues per customer and their per-chunk offsets."""
    ranged = split_queues(orders, ["customer_name"], fifo_order(ties), chunks)
    return ranged, chunk_offsets(ranged, ["customer_name"], "quantity")


def order_totals(orders: DataFrame) -> DataFrame:
    """``rows`` and summed ``quantity`` of the orders per customer, week and product."""
    return orders.groupBy("customer_name", "week", "product_type").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("quantity").cast("bigint").alias("quantity")
    )


def customer_totals(totals: DataFrame, master: DataFrame) -> DataFrame:
    """customer_name, rows, units with the customer's priority and market_segment, from :func:`order_totals`."""
    per_customer = totals.groupBy("customer_name").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    return with_tiers(per_customer, master)


def tier_totals(customers: DataFrame, cap: Column) -> DataFrame:
    """priority, customers, orders, demand, allocated, fill_rate from one row per customer."""
    tiers = customers.groupBy("priority").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("rows").cast("bigint").alias("orders"),
        F.sum("units").cast("bigint").alias("demand"),
    )
    return tier_allocation(tiers, cap)


def customer_pools(customers: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per customer: its tier's fill_rate and its ``pool`` of units."""
    rated = customers.join(tiers.select("priority", "fill_rate"), "priority")
    return rated.withColumn("pool", pro_rata_pool(F.col("units"), F.col("fill_rate")))


class Allocation:
    """One allocation run with its intermediate tables.

    ``orders`` are typed order rows (week, delivery_date, order_id,
    customer_name, product_type, quantity), ``supply`` typed delivery rows
    (week, delivery_date, product_type, quantity) and ``master`` the clean
    customer master (customer_name, priority, market_segment). Tier- and
    customer-level results read the orders once, as totals that are kept in the
    shared checkpoint folder; only :meth:`order_rows` range-partitions the order rows.

    ``ties`` names further order columns: they decide between orders that are equal in
    the whole queue order, and the report shows them first.
    """

    def __init__(
        self,
        orders: DataFrame,
        supply: DataFrame,
        master: DataFrame,
        components: Sequence[str] = COMPONENTS,
        product: str = CHIP,
        chunks: int | None = None,
        ties: Sequence[str] = (),
    ) -> None:
        self.orders = orders
        self.supply = supply
        self.master = master
        self.components = tuple(components)
        self.product = product
        self.chunks = chunks
        self.ties = tuple(ties)
        self.report_columns = [*ties, *REPORT_COLUMNS]

    def changed(self, supply: DataFrame | None = None, master: DataFrame | None = None) -> Allocation:
        """The allocation of the same orders, whose totals are shared, with another supply or master."""
        other = Allocation(
            self.orders,
            self.supply if supply is None else supply,
            self.master if master is None else master,
            self.components,
            self.product,
            self.chunks,
            self.ties,
        )
        other.totals = self.totals
        return other

    @cached_property
    def totals(self) -> DataFrame:
        """:func:`order_totals`, computed once for everything derived from it."""
        return checkpointed(order_totals(self.orders))

    @cached_property
    def balance(self) -> DataFrame:
        """The week-level balance, for jobs that need nothing else of the orders."""
        return weekly_balance(self.supply, self.orders, self.components, self.product)

    @cached_property
    def cap(self) -> Column:
        return allocation_cap(weekly_balance(self.supply, self.totals, self.components, self.product))

    @cached_property
    def customers(self) -> DataFrame:
        """customer_name, rows, units, priority, market_segment: one row per ordering customer."""
        return customer_totals(self.totals, self.master)

    @cached_property
    def tiers(self) -> DataFrame:
        return tier_totals(self.customers, self.cap)

    @cached_property
    def pools(self) -> DataFrame:
        return customer_pools(self.customers, self.tiers)

    def order_rows(self) -> DataFrame:
        """Every order row with priority, market_segment, position, units_before, pool, allocated_qty, status.

        The chunked queue is checkpointed, so the weekly balance of this run is read
        from it instead of scanning the orders again. The per-chunk table (at most
        chunks + customers rows) carries each customer's whole-queue totals, so
        tier rates come from its first-chunk rows and join back by priority.
        """
        ranged, offsets = customer_queues(self.orders, self.chunks, self.ties)
        queued = ranged.drop(CHUNK)
        cap = allocation_cap(weekly_balance(self.supply, queued, self.components, self.product))
        tiered = with_tiers(offsets, self.master)
        first_chunks = tiered.where(F.col("rows_ahead") == 0).select(
            "customer_name", F.col("group_rows").alias("rows"), F.col("group_units").alias("units"), "priority"
        )
        rates = tier_totals(first_chunks, cap).select("priority", "fill_rate")
        info = tiered.join(rates, "priority").withColumn(
            "pool", pro_rata_pool(F.col("group_units"), F.col("fill_rate"))
        )
        rows = number_queue(ranged, info, ["customer_name"], fifo_order(self.ties), "quantity")
        allocated = poured(F.col("quantity"), F.col("pool"), F.col("units_before"))
        return rows.withColumn("allocated_qty", allocated.cast("bigint")).withColumn(
            "status", order_status(F.col("quantity"), F.col("allocated_qty"))
        )

    def report(self) -> DataFrame:
        """The allocation report: one row per order row."""
        return self.order_rows().select(*self.report_columns)

    def customer_outcomes(self) -> DataFrame:
        """priority, customer_name, market_segment, orders, ordered, allocated: one row per customer.

        Read from the customer table (see :meth:`allocated_by_customer`), not the order rows.
        """
        return self.pools.select(
            "priority",
            "customer_name",
            "market_segment",
            F.col("rows").alias("orders"),
            F.col("units").alias("ordered"),
            F.col("pool").alias("allocated"),
        )

    def allocated_by_customer(self) -> DataFrame:
        """priority, customer_name, allocated per customer.

        Pouring a pool into orders hands out exactly ``min(pool, units)`` units,
        and the pool never exceeds the units, so a customer's summed allocation
        equals its pool; this reads the customer table, not the order rows.
        """
        return self.pools.select("priority", "customer_name", F.col("pool").alias("allocated"))


def allocate_orders(
    orders: DataFrame,
    supply: DataFrame,
    master: DataFrame,
    components: Sequence[str] = COMPONENTS,
    product: str = CHIP,
    chunks: int | None = None,
) -> DataFrame:
    """The allocation report for typed orders, typed supply and a clean master."""
    return Allocation(orders, supply, master, components, product, chunks).report()
