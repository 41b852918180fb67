"""What moved between the previous and the newest finished extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotment.plans.inputs import ErpRun, erp_inputs_sql


def previous_run(spark: SparkSession, data_dir: str) -> ErpRun:
    """Inputs of the run before the newest one: the second newest finished extract of each table."""
    return ErpRun(spark, data_dir, recency=2)


def _side_by_side(old: DataFrame, new: DataFrame, keys: list[str], value: str) -> DataFrame:
    return old.withColumnRenamed(value, "old").join(new.withColumnRenamed(value, "new"), keys, "full_outer")


def order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids added, removed or changed in units between the previous and the newest demand extract."""
    old = previous_run(spark, data_dir).orders.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    new = ErpRun(spark, data_dir).orders.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    both = _side_by_side(old, new, ["order_id"], "units")
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(F.col("old") != F.col("new"), F.lit("changed"))
    )
    return both.select(
        "order_id",
        change.alias("change"),
        F.col("old").cast("bigint").alias("old_units"),
        F.col("new").cast("bigint").alias("new_units"),
    ).where(F.col("change").isNotNull())


def supply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly component supply that differs between the previous and the newest supply extract."""

    def weekly(run: ErpRun) -> DataFrame:
        return run.supply.groupBy("week", "product_type").agg(F.sum("quantity").alias("units"))

    both = _side_by_side(weekly(previous_run(spark, data_dir)), weekly(ErpRun(spark, data_dir)), ["week", "product_type"], "units")
    old = F.coalesce("old", F.lit(0)).cast("bigint")
    new = F.coalesce("new", F.lit(0)).cast("bigint")
    return both.select(
        "week", "product_type", old.alias("old_units"), new.alias("new_units"), (new - old).alias("delta")
    ).where(F.col("delta") != 0)


def allocation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order id, how its allocated units changed between the previous and the newest run."""

    def per_order(run: ErpRun) -> DataFrame:
        return run.base.report().groupBy("order_id").agg(F.sum("allocated_qty").alias("units"))

    both = _side_by_side(per_order(previous_run(spark, data_dir)), per_order(ErpRun(spark, data_dir)), ["order_id"], "units")
    delta = F.coalesce("new", F.lit(0)) - F.coalesce("old", F.lit(0))
    return both.select(
        "order_id",
        F.col("old").cast("bigint").alias("old_allocated"),
        F.col("new").cast("bigint").alias("new_allocated"),
        delta.cast("bigint").alias("delta"),
    ).where(F.col("old").isNull() | F.col("new").isNull() | (F.col("old") != F.col("new")))


def customer_allocation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose total allocation differs between the previous and the newest run."""

    def per_customer(run: ErpRun) -> DataFrame:
        return run.base.customer_outcomes().select("customer_name", "ordered", "allocated")

    old = per_customer(previous_run(spark, data_dir)).select(
        "customer_name", F.col("ordered").alias("old_ordered"), F.col("allocated").alias("old_allocated")
    )
    new = per_customer(ErpRun(spark, data_dir)).select(
        "customer_name", F.col("ordered").alias("new_ordered"), F.col("allocated").alias("new_allocated")
    )
    both = old.join(new, "customer_name", "full_outer")
    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return both.select(
        "customer_name",
        z("old_ordered").alias("old_ordered"),
        z("new_ordered").alias("new_ordered"),
        z("old_allocated").alias("old_allocated"),
        z("new_allocated").alias("new_allocated"),
        (z("new_allocated") - z("old_allocated")).alias("delta"),
    ).where(F.col("delta") != 0)


# DuckDB statements of the same results, used as independent checks.
def _runs_sql(body: str) -> tuple[str, str]:
    return f"({erp_inputs_sql(2)} {body})", f"({erp_inputs_sql(1)} {body})"


_OLD_UNITS, _NEW_UNITS = _runs_sql("SELECT order_id, sum(quantity) AS u FROM orders GROUP BY order_id")
ORDER_CHANGES_SQL = f"""
SELECT coalesce(n.order_id, o.order_id) AS order_id,
       CASE WHEN o.u IS NULL THEN 'added' WHEN n.u IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.u::BIGINT AS old_units, n.u::BIGINT AS new_units
FROM {_OLD_UNITS} o FULL JOIN {_NEW_UNITS} n ON o.order_id = n.order_id
WHERE o.u IS NULL OR n.u IS NULL OR o.u <> n.u"""

_OLD_WEEKS, _NEW_WEEKS = _runs_sql("SELECT week, product_type, sum(quantity) AS u FROM supply GROUP BY ALL")
SUPPLY_CHANGES_SQL = f"""
SELECT coalesce(n.week, o.week) AS week, coalesce(n.product_type, o.product_type) AS product_type,
       coalesce(o.u, 0)::BIGINT AS old_units, coalesce(n.u, 0)::BIGINT AS new_units,
       (coalesce(n.u, 0) - coalesce(o.u, 0))::BIGINT AS delta
FROM {_OLD_WEEKS} o FULL JOIN {_NEW_WEEKS} n ON o.week = n.week AND o.product_type IS NOT DISTINCT FROM n.product_type
WHERE coalesce(n.u, 0) <> coalesce(o.u, 0)"""

_OLD_ALLOC, _NEW_ALLOC = _runs_sql("SELECT order_id, sum(allocated_qty) AS a FROM report GROUP BY order_id")
ALLOCATION_DRIFT_SQL = f"""
SELECT coalesce(n.order_id, o.order_id) AS order_id, o.a::BIGINT AS old_allocated, n.a::BIGINT AS new_allocated,
       (coalesce(n.a, 0) - coalesce(o.a, 0))::BIGINT AS delta
FROM {_OLD_ALLOC} o FULL JOIN {_NEW_ALLOC} n ON o.order_id = n.order_id
WHERE o.a IS NULL OR n.a IS NULL OR o.a <> n.a"""

_OLD_CUST, _NEW_CUST = _runs_sql(
    "SELECT customer_name, sum(quantity) AS q, sum(allocated_qty) AS a FROM report GROUP BY customer_name"
)
CUSTOMER_ALLOCATION_DRIFT_SQL = f"""
SELECT coalesce(n.customer_name, o.customer_name) AS customer_name,
       coalesce(o.q, 0)::BIGINT AS old_ordered, coalesce(n.q, 0)::BIGINT AS new_ordered,
       coalesce(o.a, 0)::BIGINT AS old_allocated, coalesce(n.a, 0)::BIGINT AS new_allocated,
       (coalesce(n.a, 0) - coalesce(o.a, 0))::BIGINT AS delta
FROM {_OLD_CUST} o FULL JOIN {_NEW_CUST} n ON o.customer_name = n.customer_name
WHERE coalesce(n.a, 0) <> coalesce(o.a, 0)"""
