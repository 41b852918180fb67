"""Approximate statistics stay within their error bounds; the forecast follows level and trend."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from allotment.plans import sketches
from allotment.plans.forecast import forecast_tiers, week_monday
from allotment.plans.inputs import ErpRun


def test_distinct_customers_within_five_percent(spark, sf001):
    exact = {
        (r.week, r.priority): r.n
        for r in ErpRun(spark, sf001).enriched.groupBy("week", "priority").agg(F.count_distinct("customer_name").alias("n")).collect()
    }
    approx = {(r.week, r.priority): r.customers for r in sketches.approx_customers_per_week(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_are_observed_values_near_their_rank(spark, sf001):
    enriched = ErpRun(spark, sf001).enriched
    values = {}
    for r in enriched.select("priority", "quantity").collect():
        values.setdefault(r.priority, []).append(r.quantity)
    for row in sketches.approx_order_size_quantiles(spark, sf001).collect():
        qs = sorted(values[row.priority])
        n = len(qs)
        assert row.orders == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(qs) if v == got]
            tolerance = max(1, 0.01 * n)
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= tolerance


def test_heavy_customers(spark, sf001):
    orders = ErpRun(spark, sf001).orders
    total = orders.agg(F.sum("quantity")).first()[0]
    exact = {r.customer_name: r.u for r in orders.groupBy("customer_name").agg(F.sum("quantity").alias("u")).collect()}
    got = {r.customer_name: r for r in sketches.approx_heavy_customers(spark, sf001).collect()}
    assert {c for c, u in exact.items() if u >= 0.01 * total} <= got.keys()
    assert all(exact[c] >= 0.009 * total and abs(r.units - exact[c]) <= 0.001 * total for c, r in got.items())


def test_forecast_follows_level_and_trend(spark):
    weeks = [f"2026-W{w:02d}" for w in range(1, 9)]
    # Made-up series: tier 1 is flat at 50, tier 2 grows by 10 a week.
    rows = [(1, w, 50.0) for w in weeks] + [(2, w, 10.0 * i) for i, w in enumerate(weeks, start=1)]
    series = spark.createDataFrame(rows, "priority int, week string, demand double")
    got = {(r.priority, r.step): (r.week, r.forecast) for r in forecast_tiers(series, horizon=2, window=4).collect()}
    assert got[(1, 1)] == ("2026-W09", 50.0) and got[(1, 2)] == ("2026-W10", 50.0)
    assert math.isclose(got[(2, 1)][1], 90.0) and math.isclose(got[(2, 2)][1], 100.0)


def test_week_monday_crosses_year_end(spark):
    df = spark.createDataFrame([("2026-W01",), ("2026-W53",), ("2025-W52",)], "w string")
    got = [str(r.d) for r in df.select(week_monday(F.col("w")).alias("d")).collect()]
    assert got == ["2025-12-29", "2026-12-28", "2025-12-22"]
