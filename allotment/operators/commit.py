"""The clear-to-build commit curve and the weekly commit summary.

One finished unit needs one unit of each component, so the cumulative number of
units that can be promised by a week is the least of the two cumulative
component supplies and the cumulative *lookahead target*. The project uses two
lookahead rules:

``overlap``  target(t) = D(t) + D(t+1), with D(n+1) = 0. Every week but the
             first is counted twice in the running sum; the allocation cap uses
             this rule.
``shifted``  target(1) = D(1) + D(2) (D(1) when there is one week),
             target(t) = D(t+1) for 1 < t < n, and 0 in the last week, so the
             running target ends at total demand; the summaries use this rule.

"Next week" is the next *observed* week (row), not the next calendar week.

Inputs are week-level tables (one row per observed week), so the windows here
order a table whose size is bounded by the planning horizon; they are the
only unpartitioned windows in the package and never see order-level rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OVERLAP = "overlap"
SHIFTED = "shifted"
MODES = (OVERLAP, SHIFTED)

# Bottleneck labels of the summary: met target, first component, second component.
MET = "-"
SUPPLY_A = "Supply A"
SUPPLY_B = "Supply B"

def _by_week() -> Window:
    return Window.orderBy("week")


def _running() -> Window:
    return _by_week().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running(c: str | Column) -> Column:
    """Running sum through the current week."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).over(_running()).cast("bigint")


def next_demand(demand: str = "demand") -> Column:
    """Demand of the next observed week, 0 on the last one."""
    return F.lead(F.col(demand), 1, 0).over(_by_week()).cast("bigint")


def lookahead_target(mode: str, demand: str = "demand") -> Column:
    """This week's lookahead target under ``mode``."""
    if mode == OVERLAP:
        return (F.col(demand) + next_demand(demand)).cast("bigint")
    if mode == SHIFTED:
        first_row = F.row_number().over(_by_week()) == 1
        return (next_demand(demand) + F.when(first_row, F.col(demand)).otherwise(F.lit(0))).cast("bigint")
    raise ValueError(f"unknown lookahead mode {mode!r}; expected one of {MODES}")


def commit_curve(
    balance: DataFrame,
    mode: str,
    supply_1: str = "supply_1",
    supply_2: str = "supply_2",
    demand: str = "demand",
) -> DataFrame:
    """mode, week, target, target_cum, supply_1_cum, supply_2_cum, commit_cum for one lookahead rule."""
    with_target = balance.select(
        "week", supply_1, supply_2, lookahead_target(mode, demand).alias("target")
    )
    return with_target.select(
        F.lit(mode).alias("mode"),
        "week",
        "target",
        running("target").alias("target_cum"),
        running(supply_1).alias("supply_1_cum"),
        running(supply_2).alias("supply_2_cum"),
    ).withColumn("commit_cum", F.least("supply_1_cum", "supply_2_cum", "target_cum"))


def commit_curves(balance: DataFrame, **names: str) -> DataFrame:
    """Both lookahead rules, two rows per week."""
    overlap, shifted = (commit_curve(balance, m, **names) for m in MODES)
    return overlap.unionByName(shifted)


def commit_summary(
    balance: DataFrame,
    supply_a: str = "supply_a",
    supply_b: str = "supply_b",
    demand: str = "demand",
) -> DataFrame:
    """The weekly clear-to-build summary under the shifted lookahead rule.

    Columns: week, supply_a, supply_b, demand, demand_prior, commit_qty,
    demand_cum, commit_cum, backlog, primary_constraint, is_short.
    ``backlog`` is commit less actual demand (negative means short);
    ``primary_constraint`` is ``-`` when the target is met, else the component
    with the lower cumulative supply, the first one on a tie.
    """
    base = balance.select(
        "week",
        F.col(supply_a).cast("bigint").alias("supply_a"),
        F.col(supply_b).cast("bigint").alias("supply_b"),
        F.col(demand).cast("bigint").alias("demand"),
    ).withColumn("demand_prior", lookahead_target(SHIFTED))
    cums = base.select(
        "*",
        running("supply_a").alias("a_cum"),
        running("supply_b").alias("b_cum"),
        running("demand_prior").alias("prior_cum"),
        running("demand").alias("demand_cum"),
    ).withColumn("commit_cum", F.least("a_cum", "b_cum", "prior_cum"))
    return cums.select(
        "week",
        "supply_a",
        "supply_b",
        "demand",
        "demand_prior",
        (F.col("commit_cum") - F.lag("commit_cum", 1, 0).over(_by_week())).cast("bigint").alias("commit_qty"),
        "demand_cum",
        "commit_cum",
        (F.col("commit_cum") - F.col("demand_cum")).cast("bigint").alias("backlog"),
        F.when(F.col("commit_cum") == F.col("prior_cum"), F.lit(MET))
        .when(F.col("a_cum") <= F.col("b_cum"), F.lit(SUPPLY_A))
        .otherwise(F.lit(SUPPLY_B))
        .alias("primary_constraint"),
        ((F.col("commit_cum") - F.col("demand_cum")) < 0).alias("is_short"),
    )


def shortage_changes(daily: DataFrame) -> DataFrame:
    """component, day, alert, balance: the days on which a component turns ``short`` or has ``recovered``.

    ``daily`` has the units ``a``, ``b`` (components) and ``c`` (demand) of each day. A component is short while
    its units so far are fewer than the demand so far; before the first day it isn't.
    """
    gaps = F.create_map(F.lit("A"), F.col("a") - F.col("c"), F.lit("B"), F.col("b") - F.col("c"))
    by_day = Window.partitionBy("component").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (
        daily.select("day", F.explode(gaps).alias("component", "gap"))
        .withColumn("balance", F.sum("gap").over(so_far).cast("bigint"))
        .withColumn("short", F.col("balance") < 0)
        .withColumn("was_short", F.lag("short", 1, False).over(by_day))
    )
    alert = F.when(F.col("short"), F.lit("short")).otherwise(F.lit("recovered"))
    return days.where("short != was_short").select("component", "day", alert.alias("alert"), "balance")


def component_summary(
    balance: DataFrame, component: str = "supply_a", demand: str = "demand"
) -> DataFrame:
    """week, target_cum, supply_cum, standing, is_short: one component against the shifted target."""
    base = balance.select(
        "week",
        F.col(component).cast("bigint").alias("_supply"),
        lookahead_target(SHIFTED, demand).alias("_target"),
    )
    return base.select(
        "week",
        running("_target").alias("target_cum"),
        running("_supply").alias("supply_cum"),
    ).select(
        "week",
        "target_cum",
        "supply_cum",
        (F.col("supply_cum") - F.col("target_cum")).cast("bigint").alias("standing"),
        ((F.col("supply_cum") - F.col("target_cum")) < 0).alias("is_short"),
    )
