"""The tier waterfall: tiers take from the commit in strict priority order.

Going through tiers in ascending priority, each takes
``min(its demand, what is left)``. With non-negative demand and commit this is
the closed form ``min(d_p, max(C - demand of better tiers, 0))``, a running sum
over the tiers. The tables here have one row per tier (or per tier and week),
so ordering them in one task is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allotment.functions.quantities import fill_rate

def _tiers_ahead() -> Window:
    return Window.orderBy("priority").rowsBetween(Window.unboundedPreceding, -1)


def allocation_cap(balance: DataFrame) -> Column:
    """Units the allocation may hand out: min(total supply_1, total supply_2, 2*sum(D) - D(first week)).

    The third term is the final point of the overlap lookahead target. Returned
    as a scalar subquery over the week-level balance (exactly one row), so it is
    evaluated once and inlined as a constant.
    """
    total = balance.agg(
        F.coalesce(
            F.least(
                F.sum("supply_1"),
                F.sum("supply_2"),
                2 * F.sum("demand") - F.min_by("demand", "week"),
            ),
            F.lit(0),
        )
        .cast("bigint")
        .alias("cap")
    )
    return total.scalar()


def tier_allocation(tier_demand: DataFrame, cap: Column) -> DataFrame:
    """Adds ``allocated`` and ``fill_rate`` to one row per priority with its ``demand``."""
    ahead = F.coalesce(F.sum("demand").over(_tiers_ahead()), F.lit(0))
    allocated = F.least(F.col("demand"), F.greatest(cap - ahead, F.lit(0))).cast("bigint")
    return tier_demand.withColumn("allocated", allocated).withColumn(
        "fill_rate", fill_rate(F.col("allocated"), F.col("demand"))
    )


def weekly_waterfall(grid: DataFrame) -> DataFrame:
    """Per (priority, week) of a dense grid with ``tier_demand_cum`` and the week's ``commit_cum``.

    Adds ``allocated_cum`` and ``remaining_cum``. A lower tier's allocation can
    fall from one week to the next when a better tier's later orders claim
    the units.
    """
    ahead = F.coalesce(
        F.sum("tier_demand_cum").over(
            Window.partitionBy("week").orderBy("priority").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    available = F.greatest(F.col("commit_cum") - ahead, F.lit(0))
    allocated = F.least(F.col("tier_demand_cum"), available)
    return grid.withColumn("allocated_cum", allocated.cast("bigint")).withColumn(
        "remaining_cum", (available - allocated).cast("bigint")
    )
