"""Validated ingest of order and delivery extracts.

Every raw row of the chosen extract is classified once: either it becomes a
typed row, or it is set aside with the first rule it breaks. Nothing is dropped
silently, so raw = valid + quarantined always holds.

Order rows need a customer, a well-formed week label and a finite, non-negative
quantity; delivery rows need the week and quantity rules. Quantities are
truncated toward zero. Delivery-date text that is not a real date becomes null
but does not make the row invalid. Exact repeats stay separate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allotment.functions.calendar import is_week_label, parse_delivery_date
from allotment.functions.quantities import is_unusable, truncate_quantity

# Rejection reasons, in the order the rules are checked.
NULL_CUSTOMER = "null_customer"
NULL_WEEK = "null_week"
BAD_WEEK = "bad_week"
NULL_QUANTITY = "null_quantity"
NEGATIVE_QUANTITY = "negative_quantity"
BAD_QUANTITY = "bad_quantity"

ORDER_COLUMNS = ["week", "delivery_date", "order_id", "customer_name", "product_type", "quantity"]
SUPPLY_COLUMNS = ["week", "delivery_date", "product_type", "quantity"]


def _week_and_quantity_rules(c: Column | None = None) -> Column:
    chain = c if c is not None else F
    return (
        chain.when(F.col("week").isNull(), F.lit(NULL_WEEK))
        .when(~is_week_label(F.col("week")), F.lit(BAD_WEEK))
        .when(F.col("quantity").isNull(), F.lit(NULL_QUANTITY))
        .when(F.col("quantity") < 0, F.lit(NEGATIVE_QUANTITY))
        .when(is_unusable(F.col("quantity")), F.lit(BAD_QUANTITY))
    )


def demand_reason() -> Column:
    """First failed rule of a raw order row, null when the row is valid."""
    first = F.when(F.col("Customer").isNull(), F.lit(NULL_CUSTOMER))
    return _week_and_quantity_rules(first)


def supply_reason() -> Column:
    """First failed rule of a raw delivery row, null when the row is valid."""
    return _week_and_quantity_rules()


def classify_demand(raw: DataFrame) -> DataFrame:
    """Raw order rows with a ``reason`` column (null for valid rows)."""
    return raw.withColumn("reason", demand_reason())


def classify_supply(raw: DataFrame) -> DataFrame:
    """Raw delivery rows with a ``reason`` column (null for valid rows)."""
    return raw.withColumn("reason", supply_reason())


def typed_order_columns() -> list[Column]:
    """week, delivery_date, order_id, customer_name, product_type and quantity of raw order rows."""
    return [
        F.col("week"),
        parse_delivery_date(F.col("delivery_date")).alias("delivery_date"),
        F.col("order_id"),
        F.col("Customer").alias("customer_name"),
        F.col("product_type"),
        truncate_quantity(F.col("quantity")).alias("quantity"),
    ]


def typed_orders(raw: DataFrame) -> DataFrame:
    """Valid order rows with typed columns."""
    return raw.where(demand_reason().isNull()).select(*typed_order_columns())


def typed_supply(raw: DataFrame) -> DataFrame:
    """Valid delivery rows as week, delivery_date, product_type, quantity."""
    return (
        raw.where(supply_reason().isNull())
        .select(
            "week",
            parse_delivery_date(F.col("delivery_date")).alias("delivery_date"),
            "product_type",
            truncate_quantity(F.col("quantity")).alias("quantity"),
        )
    )


def rejected(classified: DataFrame) -> DataFrame:
    """The rows a classification set aside, raw columns plus ``reason``."""
    return classified.where(F.col("reason").isNotNull())
