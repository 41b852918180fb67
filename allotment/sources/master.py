"""The customer master: one clean row per customer.

Exact repeated rows count once. A customer whose remaining rows disagree on
priority or segment (nulls included) is *conflicting*: it is left out of the
clean master and its raw rows are quarantined, so every job treats it like a
customer that the master does not know (priority 99, segment ``Unknown``).
Customer names are compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allotment.functions.quantities import UNKNOWN_PRIORITY, UNKNOWN_SEGMENT

CONFLICTING_CUSTOMER = "conflicting_customer"

# Leading and trailing white space of any kind (Unicode-aware).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_edges(text: Column) -> Column:
    """Text without white space at either end."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def normalized_name(name: Column) -> Column:
    """A customer name without surrounding white space, lower-cased."""
    return F.lower(strip_edges(name))


def unique_spellings(master: DataFrame) -> DataFrame:
    """``key`` and ``candidate``: the master name of each normalized name that only one customer has."""
    names = master.groupBy(normalized_name(F.col("customer_name")).alias("key")).agg(
        F.count(F.lit(1)).alias("n"), F.min("customer_name").alias("candidate")
    )
    return names.where(F.col("n") == 1).drop("n")


def _versions(tiers_raw: DataFrame) -> DataFrame:
    """Per customer: 1 when all its rows agree on (priority, segment), else 2; and that row.

    The least and greatest (priority, segment) pair of a customer are equal,
    nulls included, exactly when its rows agree, so one aggregation decides it.
    """
    pair = F.struct("Priority", "Segment")
    per_customer = tiers_raw.groupBy("Customer").agg(F.min(pair).alias("lo"), F.max(pair).alias("hi"))
    return per_customer.select(
        "Customer",
        F.when(F.col("lo").eqNullSafe(F.col("hi")), F.lit(1)).otherwise(F.lit(2)).alias("versions"),
        F.col("lo.Priority").alias("Priority"),
        F.col("lo.Segment").alias("Segment"),
    )


def clean_customer_tiers(tiers_raw: DataFrame) -> DataFrame:
    """customer_name, priority, market_segment: one row per non-conflicting customer."""
    return (
        _versions(tiers_raw)
        .where(F.col("versions") == 1)
        .select(
            F.col("Customer").alias("customer_name"),
            F.coalesce(F.col("Priority"), F.lit(UNKNOWN_PRIORITY)).cast("int").alias("priority"),
            F.coalesce(F.col("Segment"), F.lit(UNKNOWN_SEGMENT)).alias("market_segment"),
        )
    )


def conflicting_rows(tiers_raw: DataFrame) -> DataFrame:
    """Every raw row (repeats included) of a conflicting customer, with ``reason``."""
    conflicting = _versions(tiers_raw).where(F.col("versions") > 1).select("Customer")
    return tiers_raw.join(conflicting, "Customer", "left_semi").withColumn(
        "reason", F.lit(CONFLICTING_CUSTOMER)
    )


def with_tiers(orders: DataFrame, master: DataFrame) -> DataFrame:
    """Attach priority and market_segment by exact customer name; unknown customers get 99 / Unknown.

    A left join against the one-row-per-customer master: no order row is lost or
    multiplied. Spark chooses the strategy; with adaptive execution a small
    master is broadcast after its size is measured, and a hot customer's
    partition is split by the skew-join handling.
    """
    return orders.join(master, "customer_name", "left").select(
        *[c for c in orders.columns],
        F.coalesce(F.col("priority"), F.lit(UNKNOWN_PRIORITY)).cast("int").alias("priority"),
        F.coalesce(F.col("market_segment"), F.lit(UNKNOWN_SEGMENT)).alias("market_segment"),
    )
