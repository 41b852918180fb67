"""Approximate statistics of the order book: distinct customers, order-size quantiles, heavy customers.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch,
both merged from per-partition partial aggregates, so no group is ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotment.plans.inputs import ErpRun
from allotment.sources.master import with_tiers

# Relative standard deviation of the distinct-count sketch (about 1% error).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most orders / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# A heavy customer orders at least this share of all units.
HEAVY_SHARE = 0.01


def approx_customers_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct ordering customers per (week, priority)."""
    run = ErpRun(spark, data_dir)
    customers = with_tiers(run.orders.select("customer_name", "week").distinct(), run.master)
    return customers.groupBy("week", "priority").agg(
        F.approx_count_distinct("customer_name", DISTINCT_RSD).cast("double").alias("customers")
    )


def approx_order_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order size per tier."""
    enriched = ErpRun(spark, data_dir).enriched
    q = F.percentile_approx("quantity", list(QUANTILES), QUANTILE_ACCURACY)
    per_tier = enriched.groupBy("priority").agg(F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("q"))
    return per_tier.select(
        "priority",
        "orders",
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ordering at least one percent of all units, with their volume and share.

    Per-customer sums are an ordinary partial aggregation (combined on the map
    side, so a hot customer costs one row per partition), which makes the
    volumes exact; the threshold is a scalar subquery over the same rows.
    """
    orders = ErpRun(spark, data_dir).orders
    total = orders.agg(F.sum("quantity").cast("double")).scalar()
    per_customer = orders.groupBy("customer_name").agg(F.sum("quantity").cast("double").alias("units"))
    return per_customer.where(F.col("units") >= F.lit(HEAVY_SHARE) * total).select(
        "customer_name", "units", F.try_divide("units", total).alias("share")
    )
