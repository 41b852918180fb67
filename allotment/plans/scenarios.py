"""What-if runs of the allocation: scaled supply, a customer moved between tiers, supply needed per tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from allotment.functions.quantities import UNKNOWN_SEGMENT
from allotment.operators.allocation import Allocation
from allotment.operators.weekly import COMPONENTS
from allotment.plans.inputs import ERP_INPUTS_SQL, ErpRun, erp_inputs_sql
from allotment.session import checkpointed


def scaled_supply(supply: DataFrame, factors: dict[str, float]) -> DataFrame:
    """Stand-in supply: each listed product's quantity becomes floor(quantity * factor), in doubles."""
    q = F.col("quantity")
    for product, factor in factors.items():
        if factor < 0:
            raise ValueError(f"supply factor for {product} must be >= 0, got {factor}")
        q = F.when(
            F.col("product_type") == product, F.floor(F.col("quantity").cast("double") * F.lit(float(factor)))
        ).otherwise(q)
    return supply.withColumn("quantity", q.cast("bigint"))


def _tier_allocated(allocation: Allocation, name: str) -> DataFrame:
    return allocation.allocated_by_customer().groupBy("priority").agg(F.sum("allocated").cast("bigint").alias(name))


def what_if_supply(
    spark: SparkSession, data_dir: str, factor_1: float = 1.1, factor_2: float = 1.0
) -> DataFrame:
    """Tier allocation with each component's supply scaled, beside the base run."""
    run = ErpRun(spark, data_dir)
    first, second = COMPONENTS
    stand_in = run.base.changed(supply=scaled_supply(run.supply, {first: factor_1, second: factor_2}))
    demand = run.base.tiers.select("priority", "demand")
    joined = demand.join(_tier_allocated(run.base, "base_allocated"), "priority", "left").join(
        _tier_allocated(stand_in, "what_if_allocated"), "priority", "left"
    )
    base = F.coalesce("base_allocated", F.lit(0)).cast("bigint")
    what_if = F.coalesce("what_if_allocated", F.lit(0)).cast("bigint")
    return joined.select(
        "priority", "demand", base.alias("base_allocated"), what_if.alias("what_if_allocated"), (what_if - base).alias("delta")
    )


def moved_master(master: DataFrame, customer: str, new_priority: int) -> DataFrame:
    """The master with one customer's priority replaced, or the customer added with segment Unknown."""
    moved = master.withColumn(
        "priority",
        F.when(F.col("customer_name") == F.lit(customer), F.lit(new_priority)).otherwise(F.col("priority")).cast("int"),
    )
    added = master.sparkSession.createDataFrame(
        [(customer, new_priority, UNKNOWN_SEGMENT)], "customer_name string, priority int, market_segment string"
    ).join(master, "customer_name", "left_anti")
    return moved.unionByName(added)


def most_short_customer(run: ErpRun) -> str:
    """The customer with the most unallocated units in the base run (ties: priority, then name)."""
    short = run.base.pools.select(
        "customer_name", "priority", (F.col("units") - F.col("pool")).alias("shortfall")
    ).orderBy(F.col("shortfall").desc(), "priority", "customer_name")
    top = short.select("customer_name").take(1)
    if not top:
        raise ValueError("no orders to move")
    return top[0].customer_name


def tier_move_scenario(
    spark: SparkSession,
    data_dir: str,
    customer: str | None = None,
    new_priority: int = 1,
) -> DataFrame:
    """How customers' allocations shift when one customer moves to another tier.

    Without a named customer, the one left with the most unallocated units is
    moved (by default to tier 1).
    """
    run = ErpRun(spark, data_dir)
    who = customer if customer is not None else most_short_customer(run)
    scenario = run.base.changed(master=moved_master(run.master, who, new_priority))
    base = run.base.allocated_by_customer().withColumnRenamed("allocated", "base_allocated")
    after = scenario.allocated_by_customer().select("customer_name", F.col("allocated").alias("scenario_allocated"))
    both = base.join(after, "customer_name", "left")
    scen = F.coalesce("scenario_allocated", F.lit(0)).cast("bigint")
    return both.select(
        "priority",
        "customer_name",
        F.col("base_allocated").cast("bigint").alias("base_allocated"),
        scen.alias("scenario_allocated"),
        (scen - F.col("base_allocated")).cast("bigint").alias("delta"),
    ).where((F.col("delta") != 0) | (F.col("customer_name") == F.lit(who)))


def shortfall_to_fill_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra units of each component needed to fill every order of a tier and all better tiers."""
    run = ErpRun(spark, data_dir)
    totals = checkpointed(run.base.balance).agg(
        F.coalesce(F.sum("supply_1"), F.lit(0)).alias("t1"),
        F.coalesce(F.sum("supply_2"), F.lit(0)).alias("t2"),
        F.coalesce(2 * F.sum("demand") - F.min_by("demand", "week"), F.lit(0)).alias("lookahead"),
    )
    t1, t2, lookahead = (totals.select(c).scalar() for c in ("t1", "t2", "lookahead"))
    through = Window.orderBy("priority").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    needed = run.base.tiers.select("priority", F.sum("demand").over(through).cast("bigint").alias("needed"))
    feasible = F.col("needed") <= lookahead
    return needed.select(
        "priority",
        "needed",
        feasible.alias("feasible"),
        F.when(feasible, F.greatest(F.col("needed") - t1, F.lit(0))).cast("bigint").alias("extra_1"),
        F.when(feasible, F.greatest(F.col("needed") - t2, F.lit(0))).cast("bigint").alias("extra_2"),
    )


# DuckDB statements of the same results, used as independent checks.
_TIER_SUMS = "SELECT priority, sum(allocated_qty) AS a FROM report GROUP BY priority"
WHAT_IF_SUPPLY_SQL = f"""
SELECT t.priority, t.demand, coalesce(b.a, 0)::BIGINT AS base_allocated, coalesce(w.a, 0)::BIGINT AS what_if_allocated,
       (coalesce(w.a, 0) - coalesce(b.a, 0))::BIGINT AS delta
FROM ({ERP_INPUTS_SQL} SELECT priority, demand FROM tier_rates) t
LEFT JOIN ({ERP_INPUTS_SQL} {_TIER_SUMS}) b USING (priority)
LEFT JOIN ({erp_inputs_sql(1, 1.1, 1.0)} {_TIER_SUMS}) w USING (priority)"""

SHORTFALL_TO_FILL_TIERS_SQL = ERP_INPUTS_SQL + """,
tot AS (SELECT sum(supply_1) AS t1, sum(supply_2) AS t2, 2 * sum(demand) - arg_min(demand, week) AS l FROM balance),
need AS (SELECT priority, sum(demand) OVER (ORDER BY priority ROWS UNBOUNDED PRECEDING) AS needed FROM tier_rates)
SELECT priority, needed::BIGINT AS needed, needed <= l AS feasible,
       CASE WHEN needed <= l THEN greatest(needed - t1, 0) END::BIGINT AS extra_1,
       CASE WHEN needed <= l THEN greatest(needed - t2, 0) END::BIGINT AS extra_2
FROM need, tot"""


def allocation_as_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The allocation replayed for every balance week with only the rows known up to it, per tier."""
    from allotment.operators.replay import Replay

    run = ErpRun(spark, data_dir)
    return Replay(run.orders, run.base.balance, master=run.master).as_of_week()


def promise_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, the first replay week from which it stays fully allocated, and how long it waited."""
    from allotment.operators.replay import Replay

    run = ErpRun(spark, data_dir)
    return Replay(run.orders, run.base.balance, master=run.master).promise_weeks()


_REPLAY_SQL = ERP_INPUTS_SQL + """,
runs AS (SELECT week AS as_of FROM balance),
r_orders AS (SELECT r.as_of, e.* FROM runs r JOIN enriched e ON e.week <= r.as_of),
r_cap AS (
  SELECT r.as_of, least(sum(b.supply_1), sum(b.supply_2), 2 * sum(b.demand) - arg_min(b.demand, b.week)) AS cap
  FROM runs r JOIN balance b ON b.week <= r.as_of GROUP BY r.as_of),
r_tiers AS (SELECT as_of, priority, sum(quantity) AS demand FROM r_orders GROUP BY ALL),
r_rates AS (
  SELECT as_of, priority, CASE WHEN demand > 0 THEN taken::DOUBLE / demand ELSE 1.0 END AS fill_rate
  FROM (SELECT t.*, least(demand, greatest(c.cap - coalesce(sum(demand) OVER (PARTITION BY t.as_of ORDER BY priority
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0)) AS taken
        FROM r_tiers t JOIN r_cap c USING (as_of))),
r_pools AS (
  SELECT o.as_of, o.priority, o.customer_name, floor(sum(o.quantity)::DOUBLE * any_value(r.fill_rate))::BIGINT AS pool
  FROM r_orders o JOIN r_rates r USING (as_of, priority) GROUP BY ALL),
r_queue AS (
  SELECT o.*, p.pool,
         coalesce(sum(o.quantity) OVER (PARTITION BY o.as_of, o.priority, o.customer_name
           ORDER BY o.week, o.order_id, o.delivery_date NULLS LAST, o.quantity
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM r_orders o JOIN r_pools p USING (as_of, priority, customer_name)),
r_report AS (SELECT *, least(quantity, greatest(pool - before, 0)) AS alloc FROM r_queue)
"""

# DuckDB brute force: every run recomputed from scratch.
ALLOCATION_AS_OF_WEEK_SQL = _REPLAY_SQL + """
SELECT as_of AS as_of_week, priority, count(*)::BIGINT AS orders, sum(quantity)::BIGINT AS demand,
       sum(alloc)::BIGINT AS allocated, count(*) FILTER (WHERE alloc = quantity)::BIGINT AS full_orders
FROM r_report GROUP BY as_of, priority"""

PROMISE_WEEK_SQL = _REPLAY_SQL + """,
r_full AS (
  SELECT as_of, order_id, customer_name, week, delivery_date, quantity, count(*) AS copies,
         bool_and(alloc = quantity) AS is_full
  FROM r_report GROUP BY ALL),
per_order AS (
  SELECT order_id, customer_name, week, delivery_date, quantity, any_value(copies) AS copies,
         max(as_of) FILTER (WHERE NOT is_full) AS last_bad, arg_max(is_full, as_of) AS full_at_end
  FROM r_full GROUP BY order_id, customer_name, week, delivery_date, quantity),
promised AS (
  SELECT *, CASE WHEN NOT full_at_end THEN NULL
                 WHEN last_bad IS NULL THEN week
                 ELSE (SELECT min(b.week) FROM balance b WHERE b.week > last_bad) END AS promise_week
  FROM per_order)
SELECT order_id, customer_name, week, delivery_date, quantity, copies::BIGINT AS copies, promise_week,
       CASE WHEN promise_week IS NULL THEN NULL
            ELSE (SELECT count(*) FROM balance b WHERE b.week >= p.week AND b.week < p.promise_week) END::BIGINT
         AS weeks_waiting
FROM promised p"""
