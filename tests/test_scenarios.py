"""What-if runs equal a plain allocation of changed tables; the forecast works on a short history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from allotment.plans import allocation
from allotment.plans.forecast import demand_forecast
from allotment.plans.scenarios import tier_move_scenario
from tests.tables import FIXTURE_ORDERS, FIXTURE_SUPPLY, FIXTURE_TIERS, write_tables


def allocated(spark, folder):
    totals = allocation.allocation_report(spark, folder).groupBy("customer_name").agg(F.sum("allocated_qty"))
    return dict(map(tuple, totals.collect()))


@pytest.mark.parametrize("customer,tier", [("Beta", 1), ("Delta", 1), ("Alpha", 5), ("Gamma", 2)])
def test_moving_a_customer_equals_an_allocation_with_its_new_tier(spark, tmp_path, customer, tier):
    supply = [(*row[:3], row[3] // 2) for row in FIXTURE_SUPPLY]
    base = write_tables(spark, str(tmp_path / "base"), FIXTURE_ORDERS, supply, FIXTURE_TIERS)
    tiers = [t for t in FIXTURE_TIERS if t[0] != customer] + [(customer, tier, "Cloud")]
    moved = write_tables(spark, str(tmp_path / "moved"), FIXTURE_ORDERS, supply, tiers)
    before, after = allocated(spark, base), allocated(spark, moved)
    expected = {c: (before[c], after[c]) for c in before if before[c] != after[c] or c == customer}
    rows = tier_move_scenario(spark, base, customer, tier).collect()
    assert {r.customer_name: (r.base_allocated, r.scenario_allocated) for r in rows} == expected
    assert all(r.delta == r.scenario_allocated - r.base_allocated for r in rows)
    assert (len(expected) == 1) == (customer == "Gamma")


def test_forecast_of_two_weeks_goes_on_with_their_trend(spark, tmp_path):
    orders = [(f"2026-W0{w}", None, f"O-{w}", "Alpha", "Advanced_Chip", 10 * w) for w in (1, 2)]
    folder = write_tables(spark, str(tmp_path / "t"), orders, tiers=FIXTURE_TIERS)
    rows = demand_forecast(spark, folder, horizon=2).orderBy("step").collect()
    assert [(r.priority, r.week, r.forecast) for r in rows] == [(1, "2026-W03", 30.0), (1, "2026-W04", 40.0)]
