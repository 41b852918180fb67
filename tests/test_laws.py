"""Invariants the jobs promise, checked on the sample tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from allotment.plans import allocation, ingest, scenarios, weekly


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    import os

    from tests.conftest import data_root

    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_commit_curve_never_falls_and_shifted_ends_at_demand(spark, folder):
    rows = weekly.commit_curve(spark, folder).collect()
    by_mode = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.week):
        by_mode[r.mode].append(r)
    for curve in by_mode.values():
        assert all(a.commit_cum <= b.commit_cum for a, b in zip(curve, curve[1:]))
    total = sum(r.demand for r in weekly.weekly_balance(spark, folder).collect())
    assert by_mode["shifted"][-1].target_cum == total


def test_waterfall_ends_at_tier_totals(spark, folder):
    tiers = {r.priority: r.allocated for r in allocation.tier_totals(spark, folder).collect()}
    last = {}
    for r in sorted(allocation.tier_waterfall(spark, folder).collect(), key=lambda r: r.week):
        last[r.priority] = r.allocated_cum
    assert last == tiers


def test_at_most_one_partly_filled_tier(spark, folder):
    tiers = sorted(allocation.tier_totals(spark, folder).collect(), key=lambda r: r.priority)
    partial = [t for t in tiers if 0 < t.fill_rate < 1]
    assert len(partial) <= 1
    if partial:
        after = [t for t in tiers if t.priority > partial[0].priority]
        assert all(t.allocated == 0 or t.demand == 0 for t in after)


def test_pools_are_poured_exactly(spark, folder):
    for r in allocation.customer_pools(spark, folder).collect():
        assert r.allocated == r.pool <= r.units


def test_weekly_allocation_within_tier_totals(spark, folder):
    tiers = {r.priority: r.allocated for r in allocation.tier_totals(spark, folder).collect()}
    last = {}
    for r in sorted(allocation.weekly_tier_allocation(spark, folder).collect(), key=lambda r: r.week):
        last[r.priority] = r.allocated_cum
    assert all(last[p] <= tiers[p] for p in last)


def test_raw_rows_are_valid_or_quarantined(spark, folder):
    for r in ingest.ingest_reconciliation(spark, folder).collect():
        assert r.raw == r.valid + r.quarantined


def test_unit_factors_change_nothing(spark, folder):
    rows = scenarios.what_if_supply(spark, folder, factor_1=1.0, factor_2=1.0).collect()
    assert rows and all(r.delta == 0 for r in rows)


def test_horizon_allocation_within_cap(spark, folder):
    row = weekly.horizon_totals(spark, folder).collect()[0]
    assert row.allocated <= row.cap_overlap
    assert row.stranded == max(row.cap_overlap - row.allocated, 0)
