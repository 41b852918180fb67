"""Weekly totals and the weekly balance of component supply against product demand.

All week-level tables are aggregated first (partial aggregation before the
shuffle), so what follows them works on one row per observed week.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHIP = "Advanced_Chip"
COMPONENTS = ("Subcomponent_1", "Subcomponent_2")


def weekly_totals(rows: DataFrame) -> DataFrame:
    """Summed quantity per (week, product_type); product text is exact and null is its own group."""
    return rows.groupBy("week", "product_type").agg(F.sum("quantity").cast("bigint").alias("quantity"))


def _units_of(product: str) -> F.Column:
    return F.sum(F.when(F.col("product_type") == product, F.col("quantity")).otherwise(F.lit(0)))


def weekly_balance(
    supply: DataFrame,
    orders: DataFrame,
    components: Sequence[str] = COMPONENTS,
    product: str = CHIP,
) -> DataFrame:
    """week, supply_1, supply_2, demand: one row per week holding any supply or order row.

    Weeks come from rows of any product, so a week with only another product's
    rows is kept with zeros; a component with no rows at all is a column of
    zeros. Calendar weeks without rows are not added. Both sides are unioned
    before one aggregation, which is the only shuffle.
    """
    first, second = components
    s = supply.select("week", "product_type", "quantity", F.lit(True).alias("is_supply"))
    d = orders.select("week", "product_type", "quantity", F.lit(False).alias("is_supply"))

    def side(is_supply: bool, product_name: str) -> F.Column:
        hit = (F.col("is_supply") == F.lit(is_supply)) & (F.col("product_type") == product_name)
        return F.sum(F.when(hit, F.col("quantity")).otherwise(F.lit(0))).cast("bigint")

    return s.unionByName(d).groupBy("week").agg(
        side(True, first).alias("supply_1"),
        side(True, second).alias("supply_2"),
        side(False, product).alias("demand"),
    )


def planning_balance(events: DataFrame) -> DataFrame:
    """week, a, b, c, other from typed planning events (product text exact)."""
    return events.groupBy("week").agg(
        _units_of("A").cast("bigint").alias("a"),
        _units_of("B").cast("bigint").alias("b"),
        _units_of("C").cast("bigint").alias("c"),
        F.sum(
            F.when(F.col("product_type").isin("A", "B", "C"), F.lit(0)).otherwise(F.col("quantity"))
        )
        .cast("bigint")
        .alias("other"),
    )
