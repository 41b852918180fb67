"""Short-term forecast of chip demand per tier, to feed the lookahead target.

Each tier's weekly chip demand is laid on the dense grid of observed weeks
(zero where the tier ordered nothing). The forecast for the next ``horizon``
weeks is Holt-style: the mean of the last ``window`` weeks plus the average
weekly change over that window times the steps ahead, floored at zero. All of
it is window functions over a (tier x week) table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from allotment.functions.calendar import iso_week_label
from allotment.operators.grid import dense_grid
from allotment.operators.weekly import CHIP
from allotment.plans.inputs import ErpRun
from allotment.sources.master import with_tiers


def week_monday(week: F.Column) -> F.Column:
    """Monday of an ISO week label ``YYYY-Www``."""
    year = F.substring(week, 1, 4)
    n = F.substring(week, 7, 2).cast("int")
    jan4 = F.to_date(F.concat(year, F.lit("-01-04")))
    week1_monday = F.date_sub(jan4, (F.dayofweek(jan4) + 5) % 7)
    return F.date_add(week1_monday, (n - 1) * 7)


def forecast_tiers(series: DataFrame, horizon: int = 4, window: int = 4) -> DataFrame:
    """Forecast from a dense (priority, week, demand) series; one row per (priority, step)."""
    w = Window.partitionBy("priority").orderBy("week")
    recent = series.withColumn("_rn", F.row_number().over(w.orderBy(F.col("week").desc())))
    tail = recent.where(F.col("_rn") <= window)
    fit = tail.groupBy("priority").agg(
        F.avg("demand").alias("level"),
        F.max_by("demand", "week").alias("last"),
        F.min_by("demand", "week").alias("first"),
        F.count(F.lit(1)).alias("n"),
        F.max("week").alias("last_week"),
    )
    slope = F.when(F.col("n") > 1, (F.col("last") - F.col("first")) / (F.col("n") - 1)).otherwise(F.lit(0.0))
    steps = fit.select(
        "priority", "last_week", "n", F.col("level"), slope.alias("trend"), F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    )
    return steps.select(
        "priority",
        "step",
        iso_week_label(F.date_add(week_monday(F.col("last_week")), F.col("step") * 7)).alias("week"),
        F.greatest(F.col("level") + F.col("trend") * (F.col("step") + (F.col("n") - 1) / 2.0), F.lit(0.0)).alias(
            "forecast"
        ),
    )


def demand_forecast(spark: SparkSession, data_dir: str, horizon: int = 4, window: int = 4) -> DataFrame:
    """Chip demand forecast per tier for the weeks after the newest observed week."""
    run = ErpRun(spark, data_dir)
    chip = run.orders.where(F.col("product_type") == CHIP)
    per_customer = chip.groupBy("customer_name", "week").agg(F.sum("quantity").alias("quantity"))
    weekly = with_tiers(per_customer, run.master).groupBy("priority", "week").agg(F.sum("quantity").alias("demand"))
    grid = dense_grid(weekly.select("priority").distinct(), run.base.balance.select("week"), "priority")
    series = grid.join(weekly, ["priority", "week"], "left").select(
        "priority", "week", F.coalesce("demand", F.lit(0)).cast("double").alias("demand")
    )
    return forecast_tiers(series, horizon, window)
