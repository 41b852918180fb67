"""Weekly supply, demand, balance and commit jobs over the newest finished ERP extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from allotment.operators.commit import (
    OVERLAP,
    SHIFTED,
    commit_curves,
    commit_summary,
    component_summary,
    lookahead_target,
)
from allotment.operators.weekly import COMPONENTS, weekly_totals
from allotment.plans.inputs import ERP_INPUTS_SQL, ErpRun
from allotment.session import checkpointed

# Labels of the bottleneck in the component-gap view.
FIRST_LEADS = "Subcomponent_1"
SECOND_LEADS = "Subcomponent_2"
EVEN = "even"


def _balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ErpRun(spark, data_dir).base.balance


def weekly_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received units per (week, product_type) of the newest supply extract, every product included."""
    return weekly_totals(ErpRun(spark, data_dir).supply)


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered units per (week, product_type) of the newest demand extract; product text is exact."""
    return weekly_totals(ErpRun(spark, data_dir).orders)


def weekly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """week, supply_1, supply_2, demand on every week holding a supply or order row, zero-filled."""
    return _balance(spark, data_dir)


def next_week_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each balance week's chip demand beside the demand of the next week that has any row."""
    balance = _balance(spark, data_dir)
    nxt = F.lead("demand", 1, 0).over(Window.orderBy("week")).cast("bigint")
    return balance.select("week", "demand", nxt.alias("next_demand"))


def commit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative promise per week under both lookahead rules (overlap and shifted)."""
    return commit_curves(_balance(spark, data_dir))


def erp_commit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly clear-to-build summary of the chip and its two components."""
    balance = _balance(spark, data_dir)
    return commit_summary(balance, supply_a="supply_1", supply_b="supply_2")


def erp_component_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standing of Subcomponent_1 against the cumulative shifted lookahead target."""
    return component_summary(_balance(spark, data_dir), component="supply_1")


def component_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which component is ahead in cumulative receipts each week, and by how much."""
    balance = _balance(spark, data_dir)
    running = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cums = balance.select(
        "week",
        F.sum("supply_1").over(running).cast("bigint").alias("supply_1_cum"),
        F.sum("supply_2").over(running).cast("bigint").alias("supply_2_cum"),
    )
    gap = F.col("supply_1_cum") - F.col("supply_2_cum")
    return cums.select(
        "*",
        gap.cast("bigint").alias("gap"),
        F.when(gap > 0, F.lit(FIRST_LEADS)).when(gap < 0, F.lit(SECOND_LEADS)).otherwise(F.lit(EVEN)).alias("leader"),
    )


def component_order_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra units of each component to order for each week, so that supply never falls behind the lookahead target.

    Extra units stay available, so by any week the plan needs the greatest gap between target and supply so far;
    what that adds to the week before is due in the week itself and no earlier.
    """
    target = _balance(spark, data_dir).select("week", "supply_1", "supply_2", lookahead_target(SHIFTED).alias("target"))
    units = F.create_map(F.lit(COMPONENTS[0]), F.col("supply_1"), F.lit(COMPONENTS[1]), F.col("supply_2"))
    by_week = Window.partitionBy("component").orderBy("week")
    so_far = by_week.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        target.select("week", "target", F.explode(units).alias("component", "supply"))
        .withColumn("supply_cum", F.sum("supply").over(so_far).cast("bigint"))
        .withColumn("target_cum", F.sum("target").over(so_far).cast("bigint"))
        .withColumn("gap", F.greatest(F.col("target_cum") - F.col("supply_cum"), F.lit(0)))
        .withColumn("extra_cum", F.max("gap").over(so_far).cast("bigint"))
        .withColumn("extra_units", F.col("extra_cum") - F.lag("extra_cum", 1, 0).over(by_week))
        .select("component", "week", "supply_cum", "target_cum", "extra_units", "extra_cum")
    )


def constraint_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each bottleneck label holds across the weeks of the ERP commit summary.

    Runs of one label are found as islands: the row number over all weeks minus
    the row number within the label is constant along a run.
    """
    summary = erp_commit_summary(spark, data_dir)
    by_week = Window.orderBy("week")
    within = Window.partitionBy("primary_constraint").orderBy("week")
    islands = summary.select(
        "week",
        "primary_constraint",
        "is_short",
        (F.row_number().over(by_week) - F.row_number().over(within)).alias("island"),
    )
    runs = islands.groupBy("primary_constraint", "island").agg(F.count(F.lit(1)).alias("run"))
    longest = runs.groupBy("primary_constraint").agg(F.max("run").cast("bigint").alias("longest_run"))
    stats = islands.groupBy("primary_constraint").agg(
        F.count(F.lit(1)).cast("bigint").alias("weeks"),
        F.sum(F.col("is_short").cast("int")).cast("bigint").alias("short_weeks"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
    )
    return stats.join(longest, "primary_constraint").select(
        "primary_constraint", "weeks", "short_weeks", "first_week", "last_week", "longest_run"
    )


def horizon_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: component totals, chip demand, both caps, the allocation's totals and stranded units.

    The allocation's totals come from customer-level pools, which equal the
    summed order allocations, so no order-level work is needed.
    """
    run = ErpRun(spark, data_dir)
    balance = checkpointed(run.base.balance)
    curves = commit_curves(balance)
    last_week = balance.agg(F.max("week")).scalar()
    caps = curves.where(F.col("week") == last_week).groupBy().agg(
        F.max(F.when(F.col("mode") == OVERLAP, F.col("commit_cum"))).alias("cap_overlap"),
        F.max(F.when(F.col("mode") == SHIFTED, F.col("commit_cum"))).alias("cap_shifted"),
    )
    totals = balance.agg(
        F.coalesce(F.sum("supply_1"), F.lit(0)).cast("bigint").alias("supply_1"),
        F.coalesce(F.sum("supply_2"), F.lit(0)).cast("bigint").alias("supply_2"),
        F.coalesce(F.sum("demand"), F.lit(0)).cast("bigint").alias("demand"),
    )
    report = run.base.customer_outcomes().agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("ordered"), F.lit(0)).cast("bigint").alias("ordered"),
        F.coalesce(F.sum("allocated"), F.lit(0)).cast("bigint").alias("allocated"),
    )
    cap_overlap = F.coalesce(caps.select("cap_overlap").scalar(), F.lit(0)).cast("bigint")
    cap_shifted = F.coalesce(caps.select("cap_shifted").scalar(), F.lit(0)).cast("bigint")
    row = report.select(
        totals.select("supply_1").scalar().alias("supply_1"),
        totals.select("supply_2").scalar().alias("supply_2"),
        totals.select("demand").scalar().alias("demand"),
        cap_overlap.alias("cap_overlap"),
        cap_shifted.alias("cap_shifted"),
        "orders",
        "ordered",
        "allocated",
    )
    return row.withColumn(
        "stranded", F.greatest(F.col("cap_overlap") - F.col("allocated"), F.lit(0)).cast("bigint")
    )


# DuckDB statements of the same results, used as independent checks.


def summary_sql(balance: str, a: str, b: str, d: str) -> str:
    """SQL of the commit summary over a CTE ``balance`` with components ``a``, ``b`` and demand ``d``."""
    return f""",
s0 AS (
  SELECT week, {a}::BIGINT AS supply_a, {b}::BIGINT AS supply_b, {d}::BIGINT AS demand,
         (coalesce(lead({d}) OVER w, 0) + CASE WHEN row_number() OVER w = 1 THEN {d} ELSE 0 END)::BIGINT AS demand_prior
  FROM {balance} WINDOW w AS (ORDER BY week)),
s1 AS (
  SELECT *, sum(supply_a) OVER r AS a_cum, sum(supply_b) OVER r AS b_cum, sum(demand_prior) OVER r AS prior_cum,
         sum(demand) OVER r AS demand_cum
  FROM s0 WINDOW r AS (ORDER BY week ROWS UNBOUNDED PRECEDING)),
s2 AS (SELECT *, least(a_cum, b_cum, prior_cum) AS commit_cum FROM s1),
summary AS (
  SELECT week, supply_a, supply_b, demand, demand_prior,
         (commit_cum - coalesce(lag(commit_cum) OVER (ORDER BY week), 0))::BIGINT AS commit_qty,
         demand_cum::BIGINT AS demand_cum, commit_cum::BIGINT AS commit_cum,
         (commit_cum - demand_cum)::BIGINT AS backlog,
         CASE WHEN commit_cum = prior_cum THEN '-' WHEN a_cum <= b_cum THEN 'Supply A' ELSE 'Supply B' END
           AS primary_constraint,
         (commit_cum - demand_cum) < 0 AS is_short,
         prior_cum::BIGINT AS target_cum, a_cum::BIGINT AS a_cum
  FROM s2)
"""


def curves_sql(balance: str, a: str, b: str, d: str) -> str:
    """SQL of both commit curves over a CTE ``balance``."""
    return f""",
cc AS (SELECT week, {a} AS s1, {b} AS s2, {d} AS d, coalesce(lead({d}) OVER (ORDER BY week), 0) AS nxt,
              row_number() OVER (ORDER BY week) AS t FROM {balance}),
modes AS (SELECT 'overlap' AS mode, week, s1, s2, d + nxt AS target FROM cc
          UNION ALL SELECT 'shifted', week, s1, s2, nxt + CASE WHEN t = 1 THEN d ELSE 0 END FROM cc),
curves AS (
  SELECT mode, week, target::BIGINT AS target, sum(target) OVER r::BIGINT AS target_cum,
         sum(s1) OVER r::BIGINT AS supply_1_cum, sum(s2) OVER r::BIGINT AS supply_2_cum,
         least(sum(s1) OVER r, sum(s2) OVER r, sum(target) OVER r)::BIGINT AS commit_cum
  FROM modes WINDOW r AS (PARTITION BY mode ORDER BY week ROWS UNBOUNDED PRECEDING))
"""


WEEKLY_SUPPLY_SQL = ERP_INPUTS_SQL + """
SELECT week, product_type, sum(quantity)::BIGINT AS quantity FROM supply GROUP BY week, product_type"""

WEEKLY_DEMAND_SQL = ERP_INPUTS_SQL + """
SELECT week, product_type, sum(quantity)::BIGINT AS quantity FROM orders GROUP BY week, product_type"""

WEEKLY_BALANCE_SQL = ERP_INPUTS_SQL + "SELECT * FROM balance"

NEXT_WEEK_DEMAND_SQL = ERP_INPUTS_SQL + """
SELECT week, demand, coalesce(lead(demand) OVER (ORDER BY week), 0)::BIGINT AS next_demand FROM balance"""

COMMIT_CURVE_SQL = ERP_INPUTS_SQL + curves_sql("balance", "supply_1", "supply_2", "demand") + "SELECT * FROM curves"

ERP_COMMIT_SUMMARY_SQL = (
    ERP_INPUTS_SQL
    + summary_sql("balance", "supply_1", "supply_2", "demand")
    + """SELECT week, supply_a, supply_b, demand, demand_prior, commit_qty, demand_cum, commit_cum, backlog,
       primary_constraint, is_short FROM summary"""
)

ERP_COMPONENT_SUMMARY_SQL = (
    ERP_INPUTS_SQL
    + summary_sql("balance", "supply_1", "supply_2", "demand")
    + """SELECT week, target_cum, a_cum AS supply_cum, (a_cum - target_cum)::BIGINT AS standing,
       (a_cum - target_cum) < 0 AS is_short FROM summary"""
)

COMPONENT_GAP_SQL = ERP_INPUTS_SQL + """
SELECT week, c1 AS supply_1_cum, c2 AS supply_2_cum, (c1 - c2)::BIGINT AS gap,
       CASE WHEN c1 > c2 THEN 'Subcomponent_1' WHEN c1 < c2 THEN 'Subcomponent_2' ELSE 'even' END AS leader
FROM (SELECT week, sum(supply_1) OVER r::BIGINT AS c1, sum(supply_2) OVER r::BIGINT AS c2
      FROM balance WINDOW r AS (ORDER BY week ROWS UNBOUNDED PRECEDING))"""

COMPONENT_ORDER_PLAN_SQL = (
    ERP_INPUTS_SQL
    + curves_sql("balance", "supply_1", "supply_2", "demand")
    + """, gaps AS (
  SELECT 'Subcomponent_1' AS component, week, supply_1_cum AS supply_cum, target_cum FROM curves WHERE mode = 'shifted'
  UNION ALL SELECT 'Subcomponent_2', week, supply_2_cum, target_cum FROM curves WHERE mode = 'shifted'),
needed AS (
  SELECT *, (SELECT greatest(max(e.target_cum - e.supply_cum), 0) FROM gaps e
             WHERE e.component = gaps.component AND e.week <= gaps.week) AS extra_cum
  FROM gaps)
SELECT component, week, supply_cum, target_cum,
       (extra_cum - coalesce(lag(extra_cum) OVER (PARTITION BY component ORDER BY week), 0))::BIGINT AS extra_units,
       extra_cum::BIGINT AS extra_cum
FROM needed"""
)

CONSTRAINT_PROFILE_SQL = (
    ERP_INPUTS_SQL
    + summary_sql("balance", "supply_1", "supply_2", "demand")
    + """,
isl AS (SELECT week, primary_constraint, is_short,
               row_number() OVER (ORDER BY week) - row_number() OVER (PARTITION BY primary_constraint ORDER BY week) AS island
        FROM summary)
SELECT primary_constraint, count(*)::BIGINT AS weeks, count(*) FILTER (WHERE is_short)::BIGINT AS short_weeks,
       min(week) AS first_week, max(week) AS last_week,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM isl i2 WHERE i2.primary_constraint = isl.primary_constraint
                            GROUP BY island))::BIGINT AS longest_run
FROM isl GROUP BY primary_constraint"""
)

HORIZON_TOTALS_SQL = (
    ERP_INPUTS_SQL
    + curves_sql("balance", "supply_1", "supply_2", "demand")
    + """SELECT
  (SELECT sum(supply_1) FROM balance)::BIGINT AS supply_1,
  (SELECT sum(supply_2) FROM balance)::BIGINT AS supply_2,
  (SELECT sum(demand) FROM balance)::BIGINT AS demand,
  (SELECT commit_cum FROM curves WHERE mode = 'overlap' ORDER BY week DESC LIMIT 1) AS cap_overlap,
  (SELECT commit_cum FROM curves WHERE mode = 'shifted' ORDER BY week DESC LIMIT 1) AS cap_shifted,
  (SELECT count(*) FROM report)::BIGINT AS orders,
  (SELECT sum(quantity) FROM report)::BIGINT AS ordered,
  (SELECT sum(allocated_qty) FROM report)::BIGINT AS allocated,
  greatest((SELECT commit_cum FROM curves WHERE mode = 'overlap' ORDER BY week DESC LIMIT 1)
           - (SELECT sum(allocated_qty) FROM report), 0)::BIGINT AS stranded"""
)
