"""The hand-worked case: every number below was worked out by hand from the allocation rules."""

from __future__ import annotations

import pytest

from allotment.plans import allocation, weekly
from tests.tables import FIXTURE_ORDERS, FIXTURE_SUPPLY, FIXTURE_TIERS, fixture_events, write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        spark,
        str(tmp_path_factory.mktemp("fixture")),
        orders=FIXTURE_ORDERS,
        supply=FIXTURE_SUPPLY,
        tiers=FIXTURE_TIERS,
        events=fixture_events(),
    )


def test_allocation_report(spark, folder):
    got = {r.order_id: (r.priority, r.allocated_qty, r.status) for r in allocation.allocation_report(spark, folder).collect()}
    assert got == {
        "O-01": (1, 10, "Full"),
        "O-02": (2, 20, "Full"),
        "O-04": (2, 6, "Partial"),
        "O-03": (2, 10, "Full"),
        "O-05": (1, 20, "Full"),
        "O-06": (2, 8, "Partial"),
        "O-07": (99, 0, "Unfulfilled"),
    }


def test_tier_totals_and_pools(spark, folder):
    tiers = {r.priority: (r.demand, r.allocated) for r in allocation.tier_totals(spark, folder).collect()}
    assert tiers == {1: (30, 30), 2: (70, 45), 99: (5, 0)}
    pools = {r.customer_name: (r.pool, r.allocated, r.partial_order) for r in allocation.customer_pools(spark, folder).collect()}
    assert pools == {"Alpha": (30, 30, None), "Beta": (28, 28, "O-06"), "Gamma": (16, 16, "O-04"), "Delta": (0, 0, None)}


def test_commit_curves(spark, folder):
    curves = weekly.commit_curve(spark, folder).collect()
    by = {(r.mode, r.week): r for r in curves}
    weeks = ["2026-W01", "2026-W02", "2026-W04", "2026-W05"]
    assert [by[("overlap", w)].target_cum for w in weeks] == [55, 130, 180, 180]
    assert [by[("shifted", w)].target_cum for w in weeks] == [55, 105, 105, 105]
    assert [by[("shifted", w)].commit_cum for w in weeks] == [55, 60, 65, 75]
    assert len(curves) == 8


@pytest.mark.parametrize("job", [weekly.erp_commit_summary])
def test_commit_summary(spark, folder, job):
    rows = sorted(job(spark, folder).collect(), key=lambda r: r.week)
    assert [r.demand_cum for r in rows] == [30, 55, 105, 105]
    assert [r.commit_cum for r in rows] == [55, 60, 65, 75]
    assert [r.commit_qty for r in rows] == [55, 5, 5, 10]
    assert [r.backlog for r in rows] == [25, 5, -40, -30]
    assert [r.primary_constraint for r in rows] == ["-", "Supply B", "Supply A", "Supply B"]
    assert [r.is_short for r in rows] == [False, False, True, True]


def test_component_standing(spark, folder):
    rows = sorted(weekly.erp_component_summary(spark, folder).collect(), key=lambda r: r.week)
    assert [r.standing for r in rows] == [5, -40, -40, -20]


def test_tier_waterfall_can_fall(spark, folder):
    rows = allocation.tier_waterfall(spark, folder).collect()
    by = {(r.priority, r.week): r.allocated_cum for r in rows}
    weeks = ["2026-W01", "2026-W02", "2026-W04", "2026-W05"]
    assert [by[(1, w)] for w in weeks] == [10, 10, 30, 30]
    assert [by[(2, w)] for w in weeks] == [20, 45, 35, 45]
    assert [by[(99, w)] for w in weeks] == [0, 0, 0, 0]


def test_fifo_positions(spark, folder):
    rows = {r.order_id: (r.position, r.units_before) for r in allocation.fifo_order(spark, folder).collect()}
    assert rows["O-03"] == (1, 0) and rows["O-04"] == (2, 10)
    assert rows["O-02"] == (1, 0) and rows["O-06"] == (2, 20)


def test_horizon_totals(spark, folder):
    row = weekly.horizon_totals(spark, folder).collect()[0]
    assert (row.supply_1, row.supply_2, row.demand) == (85, 75, 105)
    assert (row.cap_overlap, row.cap_shifted, row.allocated, row.stranded) == (75, 75, 74, 1)
