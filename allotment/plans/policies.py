"""Allocation under other rules, its upkeep from run to run, and order totals at every level."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from allotment.operators.name_match import similar_names
from allotment.operators.sharing import largest_remainder_pools, max_min_fair_report, report_of_pools
from allotment.operators.upkeep import CHANGE_COLUMNS, StoredReport
from allotment.plans.inputs import ERP_INPUTS_SQL, ErpRun, erp_inputs_sql
from allotment.session import job_folder
from allotment.sources.extracts import DEMAND, SUPPLY, finished_extracts
from allotment.sources.master import normalized_name, with_tiers
from allotment.sources.sinks import write_version


def largest_remainder_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The allocation report without units lost to rounding: they go to the customers with the largest remainders."""
    base = ErpRun(spark, data_dir).base
    return report_of_pools(base.orders, largest_remainder_pools(base.customers, base.tiers))


def max_min_fair_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The allocation report when small orders of a tier are filled and large ones share the rest evenly."""
    base = ErpRun(spark, data_dir).base
    return max_min_fair_report(base.orders, base.master, base.tiers)


def write_policy_report(
    spark: SparkSession, data_dir: str, out_root: str, policy: Callable[[SparkSession, str], DataFrame]
) -> str:
    """Write the report of one of the rules above as a new version, which replaces the last one for readers."""
    return write_version(policy(spark, data_dir), f"{out_root.rstrip('/')}/{policy.__name__}")


def incremental_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows that changed when a stored report moves from the previous extracts to the newest ones."""
    stored = StoredReport(spark, job_folder(spark, "stored-report"))
    if all(len(finished_extracts(spark, data_dir, table)) > 1 for table in (DEMAND, SUPPLY)):
        stored.update(ErpRun(spark, data_dir, recency=2).base)
    return stored.update(ErpRun(spark, data_dir).base)


def fuzzy_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master customers whose names are at most two characters from that of an unknown order customer."""
    run = ErpRun(spark, data_dir)
    ordered = run.orders.groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("bigint").alias("units")
    )
    unknown = ordered.join(run.master, "customer_name", "left_anti").withColumn("key", normalized_name(F.col("customer_name")))
    known = run.master.select(
        normalized_name(F.col("customer_name")).alias("right_key"), F.col("customer_name").alias("candidate"), "priority"
    )
    pairs = similar_names(unknown, known.withColumnRenamed("right_key", "key"))
    found = unknown.withColumnRenamed("key", "left_key").join(pairs, "left_key").join(known, "right_key")
    own = Window.partitionBy("customer_name")
    closest = F.min("distance").over(own)
    ties = F.count(F.when(F.col("distance") == F.col("closest"), 1)).over(own)
    best = (F.col("distance") == F.col("closest")) & (ties == 1)
    return found.withColumn("closest", closest).select(
        "customer_name", "candidate", "distance", "priority", "orders", "units", best.alias("is_best")
    )


DIMENSIONS = ["week", "priority", "market_segment", "product_type"]


def order_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, customers and units for every combination of week, tier, segment and product, up to the grand total."""
    run = ErpRun(spark, data_dir)
    # Each customer's orders of a week and product become one row before all sixteen groupings see them.
    rows = with_tiers(run.base.totals, run.master)
    # A grouping's number has a bit set for each dimension that is summed up, the first dimension in the highest.
    names = {}
    for size in range(len(DIMENSIONS) + 1):
        for kept in combinations(DIMENSIONS, size):
            summed = sum(8 >> k for k, name in enumerate(DIMENSIONS) if name not in kept)
            names[summed] = ",".join(kept) or "all"
    level = F.element_at(F.array(*[F.lit(names[k]) for k in range(16)]), F.col("grouping").cast("int") + 1)
    totals = rows.cube(*DIMENSIONS).agg(
        F.grouping_id().alias("grouping"),
        F.sum("rows").cast("bigint").alias("orders"),
        F.countDistinct("customer_name").alias("customers"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    return totals.select(level.alias("level"), *DIMENSIONS, "orders", "customers", "units")


ORDER_SUBTOTALS_SQL = ERP_INPUTS_SQL + """
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(week) = 0 THEN 'week' END,
         CASE WHEN grouping(priority) = 0 THEN 'priority' END,
         CASE WHEN grouping(market_segment) = 0 THEN 'market_segment' END,
         CASE WHEN grouping(product_type) = 0 THEN 'product_type' END), ''), 'all') AS level,
       week, priority, market_segment, product_type, count(*)::BIGINT AS orders,
       count(DISTINCT customer_name)::BIGINT AS customers, sum(quantity)::BIGINT AS units
FROM enriched GROUP BY CUBE (week, priority, market_segment, product_type) HAVING count(*) > 0"""

LARGEST_REMAINDER_ALLOCATION_SQL = ERP_INPUTS_SQL + """,
shares AS (
  SELECT p.priority, p.customer_name, p.units::HUGEINT * t.allocated // greatest(t.demand, 1) AS whole,
         p.units::HUGEINT * t.allocated % greatest(t.demand, 1) AS remainder, t.allocated
  FROM pools p JOIN tier_rates t USING (priority)),
exact AS (
  SELECT priority, customer_name, whole + (row_number() OVER (PARTITION BY priority ORDER BY remainder DESC, customer_name)
         <= allocated - sum(whole) OVER (PARTITION BY priority))::INT AS pool
  FROM shares),
filled AS (
  SELECT q.* EXCLUDE (pool), least(q.quantity, greatest(e.pool - q.units_before, 0))::BIGINT AS allocated_qty
  FROM queue q JOIN exact e USING (priority, customer_name))
SELECT week, order_id, customer_name, market_segment, priority, quantity, allocated_qty,
       CASE WHEN allocated_qty = quantity THEN 'Full' WHEN allocated_qty = 0 THEN 'Unfulfilled' ELSE 'Partial' END AS status
FROM filled"""

INCREMENTAL_ALLOCATION_SQL = f"""WITH newer AS ({ERP_INPUTS_SQL} SELECT * FROM report),
older AS ({erp_inputs_sql(2)} SELECT * FROM report),
both_reports AS (SELECT *, 1 AS n FROM newer UNION ALL SELECT *, -1 FROM older)
SELECT {', '.join(CHANGE_COLUMNS[:8])}, CASE WHEN sum(n) > 0 THEN 'insert' ELSE 'delete' END AS change,
       abs(sum(n))::BIGINT AS copies
FROM both_reports GROUP BY {', '.join(CHANGE_COLUMNS[:8])} HAVING sum(n) <> 0"""
