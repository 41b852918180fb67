"""Allocation jobs over the newest finished extracts and the clean customer master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from allotment.functions.quantities import FULL, PARTIAL, fill_rate
from allotment.operators.allocation import customer_queues
from allotment.operators.allocation import fifo_order as queue_order
from allotment.operators.commit import OVERLAP, commit_curve
from allotment.operators.grid import dense_grid
from allotment.operators.queue import number_queue
from allotment.operators.waterfall import weekly_waterfall
from allotment.operators.weekly import COMPONENTS
from allotment.plans.inputs import ERP_INPUTS_SQL, ErpRun
from allotment.session import checkpointed
from allotment.sources.master import with_tiers


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order rows with priority and market_segment; unknown customers get 99 / Unknown."""
    return ErpRun(spark, data_dir).enriched


def allocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units allocated to every order row, with its status (Full, Partial, Unfulfilled)."""
    return ErpRun(spark, data_dir).base.report()


def tier_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered units per (priority, week), all products counted."""
    return ErpRun(spark, data_dir).tier_weeks


def tier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tier: customers, order rows, demand, units taken in the waterfall and fill rate."""
    return ErpRun(spark, data_dir).base.tiers.select(
        "priority", "customers", "orders", "demand", "allocated", "fill_rate"
    )


def customer_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: order rows, units, pro-rata pool, units allocated and its one partial order."""
    rows = ErpRun(spark, data_dir).base.order_rows()
    return rows.groupBy("priority", "customer_name").agg(
        F.first("market_segment").alias("market_segment"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.max("pool").cast("bigint").alias("pool"),
        F.sum("allocated_qty").cast("bigint").alias("allocated"),
        F.max(F.when(F.col("status") == PARTIAL, F.col("order_id"))).alias("partial_order"),
    )


def fifo_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue position and units ahead of every order row within its customer."""
    run = ErpRun(spark, data_dir)
    ranged, offsets = customer_queues(run.orders, None)
    rows = number_queue(ranged, with_tiers(offsets, run.master), ["customer_name"], queue_order(), "quantity")
    return rows.select(
        "priority", "customer_name", "week", "order_id", "delivery_date", "quantity", "position", "units_before"
    )


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ErpRun(spark, data_dir).base.report()


def order_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and units of Full, Partial and Unfulfilled orders per tier and segment."""
    return _report(spark, data_dir).groupBy("priority", "market_segment", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("ordered"),
        F.sum("allocated_qty").cast("bigint").alias("allocated"),
    )


def segment_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill rate of each market segment over all its customers and tiers (from customer-level totals)."""
    per_customer = ErpRun(spark, data_dir).base.customer_outcomes()
    seg = per_customer.groupBy("market_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("ordered").cast("bigint").alias("ordered"),
        F.sum("allocated").cast("bigint").alias("allocated"),
    )
    return seg.withColumn("fill_rate", fill_rate(F.col("allocated"), F.col("ordered")))


def top_shortfall_customers(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The customers left with the most unallocated units (a top-k report over customer-level totals)."""
    per_customer = ErpRun(spark, data_dir).base.customer_outcomes().select(
        "priority", "customer_name", "ordered", (F.col("ordered") - F.col("allocated")).cast("bigint").alias("shortfall")
    )
    ranked = per_customer.where(F.col("shortfall") > 0).orderBy(
        F.col("shortfall").desc(), F.col("priority").asc(), F.col("customer_name").asc()
    ).limit(top)
    order = Window.orderBy(F.col("shortfall").desc(), F.col("priority").asc(), F.col("customer_name").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "priority", "customer_name", "ordered", "shortfall"
    )


def backlog_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfilled order units by order week, with the running open backlog."""
    open_rows = _report(spark, data_dir).where(F.col("status") != FULL)
    weekly = open_rows.groupBy("week").agg(
        F.count(F.lit(1)).cast("bigint").alias("open_orders"),
        F.count(F.when(F.col("status") == PARTIAL, F.lit(1))).cast("bigint").alias("partial_orders"),
        F.sum(F.col("quantity") - F.col("allocated_qty")).cast("bigint").alias("unfilled"),
    )
    running = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weekly.withColumn("unfilled_cum", F.sum("unfilled").over(running).cast("bigint"))


def partial_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders filled only in part, with the units still missing."""
    rows = _report(spark, data_dir).where(F.col("status") == PARTIAL)
    return rows.select(
        "week",
        "order_id",
        "customer_name",
        "priority",
        "quantity",
        "allocated_qty",
        (F.col("quantity") - F.col("allocated_qty")).cast("bigint").alias("missing"),
    )


def past_due_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """How orders dated before the first component delivery fare in the allocation."""
    run = ErpRun(spark, data_dir)
    first_supply = (
        run.supply.where(F.col("product_type").isin(*COMPONENTS)).agg(F.min("week")).scalar()
    )
    early = run.base.report().where(F.col("week") < first_supply)
    return early.groupBy("week", "priority").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("ordered"),
        F.sum("allocated_qty").cast("bigint").alias("allocated"),
        F.count(F.when(F.col("status") == FULL, F.lit(1))).cast("bigint").alias("full_orders"),
    )


def weekly_tier_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocated and ordered units per order week and tier, with the tier's running allocation."""
    weekly = _report(spark, data_dir).groupBy("week", "priority").agg(
        F.sum("quantity").cast("bigint").alias("ordered"),
        F.sum("allocated_qty").cast("bigint").alias("allocated"),
    )
    running = Window.partitionBy("priority").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weekly.withColumn("allocated_cum", F.sum("allocated").over(running).cast("bigint"))


def tier_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week by week, how the cumulative overlap commit flows through the tiers in priority order."""
    run = ErpRun(spark, data_dir)
    commit = commit_curve(run.base.balance, OVERLAP).select("week", "commit_cum")
    tier_weeks = checkpointed(run.tier_weeks)
    tiers = tier_weeks.select("priority").distinct()
    grid = dense_grid(tiers, commit.select("week"), "priority", "week")
    demand = grid.join(tier_weeks, ["priority", "week"], "left").join(commit, "week")
    running = Window.partitionBy("priority").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_cum = demand.withColumn(
        "tier_demand_cum", F.coalesce(F.sum("quantity").over(running), F.lit(0)).cast("bigint")
    )
    return weekly_waterfall(with_cum).select("priority", "week", "tier_demand_cum", "allocated_cum", "remaining_cum")


# DuckDB statements of the same results over the raw tables, used as independent checks.

ENRICH_ORDERS_SQL = ERP_INPUTS_SQL + "SELECT * FROM enriched"

ALLOCATION_REPORT_SQL = ERP_INPUTS_SQL + "SELECT * FROM report"

TIER_WEEKLY_DEMAND_SQL = ERP_INPUTS_SQL + """
SELECT priority, week, sum(quantity)::BIGINT AS quantity FROM enriched GROUP BY priority, week"""

TIER_TOTALS_SQL = ERP_INPUTS_SQL + """
SELECT priority, customers, orders, demand, allocated, fill_rate FROM tier_rates"""

CUSTOMER_POOLS_SQL = ERP_INPUTS_SQL + """
SELECT p.priority, p.customer_name, p.market_segment, p.orders, p.units, p.pool,
       r.allocated, r.partial_order
FROM pools p JOIN (
  SELECT priority, customer_name, sum(allocated_qty)::BIGINT AS allocated,
         max(CASE WHEN status = 'Partial' THEN order_id END) AS partial_order
  FROM report GROUP BY priority, customer_name) r USING (priority, customer_name)"""

FIFO_ORDER_SQL = ERP_INPUTS_SQL + """
SELECT priority, customer_name, week, order_id, delivery_date, quantity, position::BIGINT AS position, units_before
FROM queue"""

ORDER_STATUS_SUMMARY_SQL = ERP_INPUTS_SQL + """
SELECT priority, market_segment, status, count(*)::BIGINT AS orders, sum(quantity)::BIGINT AS ordered,
       sum(allocated_qty)::BIGINT AS allocated
FROM report GROUP BY priority, market_segment, status"""

SEGMENT_FILL_SQL = ERP_INPUTS_SQL + """
SELECT market_segment, count(DISTINCT customer_name)::BIGINT AS customers, sum(quantity)::BIGINT AS ordered,
       sum(allocated_qty)::BIGINT AS allocated,
       CASE WHEN sum(quantity) > 0 THEN sum(allocated_qty)::DOUBLE / sum(quantity) ELSE 1.0 END AS fill_rate
FROM report GROUP BY market_segment"""

TOP_SHORTFALL_CUSTOMERS_SQL = ERP_INPUTS_SQL + """
SELECT (row_number() OVER (ORDER BY shortfall DESC, priority, customer_name))::INT AS rank,
       priority, customer_name, ordered, shortfall
FROM (SELECT priority, customer_name, sum(quantity)::BIGINT AS ordered,
             sum(quantity - allocated_qty)::BIGINT AS shortfall
      FROM report GROUP BY priority, customer_name)
WHERE shortfall > 0
ORDER BY shortfall DESC, priority, customer_name LIMIT 20"""

BACKLOG_BY_WEEK_SQL = ERP_INPUTS_SQL + """
SELECT week, open_orders, partial_orders, unfilled,
       sum(unfilled) OVER (ORDER BY week ROWS UNBOUNDED PRECEDING)::BIGINT AS unfilled_cum
FROM (SELECT week, count(*)::BIGINT AS open_orders, count(*) FILTER (WHERE status = 'Partial')::BIGINT AS partial_orders,
             sum(quantity - allocated_qty)::BIGINT AS unfilled
      FROM report WHERE status <> 'Full' GROUP BY week)"""

PARTIAL_ORDERS_SQL = ERP_INPUTS_SQL + """
SELECT week, order_id, customer_name, priority, quantity, allocated_qty, (quantity - allocated_qty)::BIGINT AS missing
FROM report WHERE status = 'Partial'"""

PAST_DUE_ORDERS_SQL = ERP_INPUTS_SQL + """
SELECT week, priority, count(*)::BIGINT AS orders, sum(quantity)::BIGINT AS ordered,
       sum(allocated_qty)::BIGINT AS allocated, count(*) FILTER (WHERE status = 'Full')::BIGINT AS full_orders
FROM report
WHERE week < (SELECT min(week) FROM supply WHERE product_type IN ('Subcomponent_1', 'Subcomponent_2'))
GROUP BY week, priority"""

WEEKLY_TIER_ALLOCATION_SQL = ERP_INPUTS_SQL + """
SELECT week, priority, ordered, allocated,
       sum(allocated) OVER (PARTITION BY priority ORDER BY week ROWS UNBOUNDED PRECEDING)::BIGINT AS allocated_cum
FROM (SELECT week, priority, sum(quantity)::BIGINT AS ordered, sum(allocated_qty)::BIGINT AS allocated
      FROM report GROUP BY week, priority)"""

TIER_WATERFALL_SQL = ERP_INPUTS_SQL + """,
commit_overlap AS (
  SELECT week, least(sum(supply_1) OVER r, sum(supply_2) OVER r, sum(target) OVER r) AS commit_cum
  FROM (SELECT *, demand + coalesce(lead(demand) OVER (ORDER BY week), 0) AS target FROM balance)
  WINDOW r AS (ORDER BY week ROWS UNBOUNDED PRECEDING)),
grid AS (SELECT t.priority, c.week, c.commit_cum FROM (SELECT DISTINCT priority FROM enriched) t, commit_overlap c),
cum AS (
  SELECT g.priority, g.week, g.commit_cum,
         sum(coalesce(d.q, 0)) OVER (PARTITION BY g.priority ORDER BY g.week ROWS UNBOUNDED PRECEDING) AS tdc
  FROM grid g LEFT JOIN (SELECT priority, week, sum(quantity) AS q FROM enriched GROUP BY ALL) d USING (priority, week)),
avail AS (
  SELECT *, greatest(commit_cum - coalesce(sum(tdc) OVER (PARTITION BY week ORDER BY priority
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS available
  FROM cum)
SELECT priority, week, tdc::BIGINT AS tier_demand_cum, least(tdc, available)::BIGINT AS allocated_cum,
       (available - least(tdc, available))::BIGINT AS remaining_cum
FROM avail"""


def open_backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfilled units by how long their orders have waited, per tier.

    Age is counted in balance weeks from the order's week to the newest balance
    week (0 for orders of the newest week). Shows whether old orders are being
    served before new ones and which tiers carry the oldest backlog.
    """
    run = ErpRun(spark, data_dir)
    numbered = run.base.balance.select("week", F.row_number().over(Window.orderBy("week")).alias("t"))
    last = numbered.agg(F.max("t")).scalar()
    open_rows = run.base.report().where(F.col("status") != FULL).join(numbered, "week")
    return open_rows.groupBy("priority", (last - F.col("t")).cast("int").alias("age_weeks")).agg(
        F.count(F.lit(1)).cast("bigint").alias("open_orders"),
        F.sum(F.col("quantity") - F.col("allocated_qty")).cast("bigint").alias("unfilled"),
    )


OPEN_BACKLOG_AGING_SQL = ERP_INPUTS_SQL + """,
numbered AS (SELECT week, row_number() OVER (ORDER BY week) AS t FROM balance)
SELECT r.priority, ((SELECT max(t) FROM numbered) - n.t)::INT AS age_weeks, count(*)::BIGINT AS open_orders,
       sum(r.quantity - r.allocated_qty)::BIGINT AS unfilled
FROM report r JOIN numbered n USING (week) WHERE r.status <> 'Full' GROUP BY ALL"""
