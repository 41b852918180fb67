"""Dense (key, week) grids for week-by-week views that must show weeks without rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_grid(keys: DataFrame, weeks: DataFrame, key: str, week: str = "week") -> DataFrame:
    """Every (key, week) pair of a small key table and the observed weeks.

    The weeks are numbered 1..n (a week-level table), each key row generates the
    numbers 1..n with ``sequence``/``explode``, and the numbers are mapped back
    to week labels by an equi-join. The output is exactly the grid the caller
    asks for; nothing larger is built on the way.
    """
    numbered = weeks.select(week).distinct().withColumn("_t", F.row_number().over(Window.orderBy(week)))
    n = numbered.agg(F.count(F.lit(1))).scalar()
    exploded = keys.select(key, F.explode(F.sequence(F.lit(1), n.cast("int"))).alias("_t"))
    return exploded.join(numbered, "_t").drop("_t")
