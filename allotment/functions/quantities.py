"""Quantity rules of the allocation: truncation, fill rates, pools and order status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL = "Full"
PARTIAL = "Partial"
UNFULFILLED = "Unfulfilled"

# Tier and segment given to customers that the clean master does not know.
UNKNOWN_PRIORITY = 99
UNKNOWN_SEGMENT = "Unknown"


# Above this, doubles no longer tell neighbouring whole numbers apart.
LARGEST_QUANTITY = 2.0**53

# A plain decimal number; casts would also read words like NaN and suffixes like 5f.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parsed_quantity(text: Column) -> Column:
    """The number a text states, null when it is none."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def is_unusable(q: Column) -> Column:
    """True for quantities no order can have: infinite, not a number (greater than any in Spark) or beyond exact units."""
    return q > LARGEST_QUANTITY


def truncate_quantity(q: Column) -> Column:
    """Whole units, truncated toward zero (a cast from double truncates)."""
    return q.cast("bigint")


def fill_rate(allocated: Column, demand: Column) -> Column:
    """Share of the demand that was allocated, as a double; 1.0 when nothing was demanded."""
    return F.when(demand > 0, allocated.cast("double") / demand.cast("double")).otherwise(F.lit(1.0))


def pro_rata_pool(units: Column, rate: Column) -> Column:
    """A customer's share of its tier's allocation: ``floor(units * rate)`` in doubles.

    The rate is computed first and the product is floored, so a customer can be
    left one unit short of an exact integer split; those units stay unallocated.
    """
    return F.floor(units.cast("double") * rate).cast("bigint")


def poured(quantity: Column, pool: Column, units_before: Column) -> Column:
    """Units an order receives when a pool is poured into orders in queue order."""
    return F.least(quantity, F.greatest(pool - units_before, F.lit(0).cast("bigint")))


def order_status(quantity: Column, allocated: Column) -> Column:
    """``Full`` is tested first, so a zero-unit order is always ``Full``."""
    return (
        F.when(allocated == quantity, F.lit(FULL))
        .when(allocated == 0, F.lit(UNFULFILLED))
        .otherwise(F.lit(PARTIAL))
    )
