"""Small cases: lookahead modes, float truncation, ties, missing inputs, ISO years, dates, validation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from allotment.functions.calendar import iso_week_label, parse_delivery_date
from allotment.plans import allocation, ingest, weekly
from allotment.sources.extracts import latest_extract
from tests.tables import FIXTURE_ORDERS, FIXTURE_SUPPLY, FIXTURE_TIERS, write_tables


def folder_with(spark, tmp_path, **tables):
    return write_tables(spark, str(tmp_path), **tables)


def report(spark, folder):
    return {r.order_id: (r.allocated_qty, r.status) for r in allocation.allocation_report(spark, folder).collect()}


def test_lookahead_modes_differ_with_ample_supply(spark, tmp_path):
    supply = [(w, d, p, q * 10) for w, d, p, q in FIXTURE_SUPPLY]
    f = folder_with(spark, tmp_path, orders=FIXTURE_ORDERS, supply=supply, tiers=FIXTURE_TIERS)
    by = {(r.mode, r.week): r.commit_cum for r in weekly.commit_curve(spark, f).collect()}
    weeks = ["2026-W01", "2026-W02", "2026-W04", "2026-W05"]
    assert [by[("overlap", w)] for w in weeks] == [55, 130, 180, 180]
    assert [by[("shifted", w)] for w in weeks] == [55, 105, 105, 105]
    assert {s for _, s in report(spark, f).values()} == {"Full"}


def test_pool_is_floored_in_doubles(spark, tmp_path):
    # 22 * (15 / 22) is 14.999... in doubles, so the pool is 14.
    f = folder_with(
        spark,
        tmp_path,
        orders=[("2026-W01", "2026-01-01", "O-1", "Alpha", "Advanced_Chip", 22)],
        supply=[("2026-W01", "1/1/26", "Subcomponent_1", 15), ("2026-W01", "1/1/26", "Subcomponent_2", 15)],
        tiers=[("Alpha", 1, "Cloud")],
    )
    assert report(spark, f) == {"O-1": (14, "Partial")}


def test_single_week(spark, tmp_path):
    f = folder_with(
        spark,
        tmp_path,
        orders=[("2026-W01", "2026-01-01", "O-1", "Alpha", "Advanced_Chip", 10)],
        supply=[("2026-W01", "1/1/26", "Subcomponent_1", 50), ("2026-W01", "1/1/26", "Subcomponent_2", 50)],
        tiers=[("Alpha", 1, "Cloud")],
    )
    by = {r.mode: (r.target_cum, r.commit_cum) for r in weekly.commit_curve(spark, f).collect()}
    assert by == {"overlap": (10, 10), "shifted": (10, 10)}
    assert weekly.erp_commit_summary(spark, f).collect()[0].primary_constraint == "-"


def test_component_tie_names_first_component(spark, tmp_path):
    f = folder_with(
        spark,
        tmp_path,
        orders=[("2026-W01", "2026-01-01", "O-1", "Alpha", "Advanced_Chip", 10)],
        supply=[("2026-W01", "1/1/26", "Subcomponent_1", 5), ("2026-W01", "1/1/26", "Subcomponent_2", 5)],
        tiers=[("Alpha", 1, "Cloud")],
    )
    assert weekly.erp_commit_summary(spark, f).collect()[0].primary_constraint == "Supply A"


def test_missing_component_commits_nothing(spark, tmp_path):
    supply = [r for r in FIXTURE_SUPPLY if r[2] == "Subcomponent_1"]
    f = folder_with(spark, tmp_path, orders=FIXTURE_ORDERS, supply=supply, tiers=FIXTURE_TIERS)
    assert {s for _, s in report(spark, f).values()} == {"Unfulfilled"}
    assert {r.supply_2 for r in weekly.weekly_balance(spark, f).collect()} == {0}


def test_zero_quantity_is_full(spark, tmp_path):
    orders = [*FIXTURE_ORDERS, ("2026-W04", "2026-01-21", "O-08", "Delta", "Advanced_Chip", 0)]
    f = folder_with(spark, tmp_path, orders=orders, supply=FIXTURE_SUPPLY, tiers=FIXTURE_TIERS)
    got = report(spark, f)
    assert got["O-08"] == (0, "Full") and got["O-07"] == (0, "Unfulfilled")


def test_iso_week_year_and_date_formats(spark):
    df = spark.createDataFrame(
        [("2025-12-29",), ("2027-01-01",), ("1995-01-01",), ("1/5/26",), ("TBD",), ("2026-02-30",), ("00/00/00",), (None,)],
        "s string",
    )
    rows = df.select(parse_delivery_date(F.col("s")).alias("d")).select("d", iso_week_label(F.col("d")).alias("w")).collect()
    assert [r.w for r in rows[:3]] == ["2026-W01", "2026-W53", "1994-W52"]
    assert rows[3].d == dt.date(2026, 1, 5)
    assert [r.d for r in rows[4:]] == [None, None, None, None]


def test_invalid_rows_are_quarantined_not_lost(spark, tmp_path):
    # Made-up dirty rows: null customer, lower-case week, null and negative quantity.
    orders = [
        *FIXTURE_ORDERS,
        ("2026-W01", "2026-01-01", "X-1", None, "Advanced_Chip", 5),
        ("2026-w01", "2026-01-01", "X-2", "Alpha", "Advanced_Chip", 5),
        (None, "2026-01-01", "X-3", "Alpha", "Advanced_Chip", 5),
        ("2026-W01", "2026-01-01", "X-4", "Alpha", "Advanced_Chip", None),
        ("2026-W01", "2026-01-01", "X-5", "Alpha", "Advanced_Chip", -1),
        ("2026-W01", "TBD", "X-6", "Alpha", "Advanced_Chip", 2.5),
    ]
    tiers = [*FIXTURE_TIERS, ("Gamma", 2, "Auto"), ("Delta", 3, "Retail"), ("Delta", 4, "Retail")]
    f = folder_with(spark, tmp_path, orders=orders, supply=FIXTURE_SUPPLY, tiers=tiers)
    reasons = {(r.source_table, r.reason): r.rows for r in ingest.quarantine_report(spark, f).collect()}
    assert reasons == {
        ("order_book", "null_customer"): 1,
        ("order_book", "bad_week"): 1,
        ("order_book", "null_week"): 1,
        ("order_book", "null_quantity"): 1,
        ("order_book", "negative_quantity"): 1,
        ("customer_tiers", "conflicting_customer"): 2,
    }
    rec = {r.source_table: r for r in ingest.ingest_reconciliation(spark, f).collect()}
    assert rec["order_book"].raw == rec["order_book"].valid + rec["order_book"].quarantined == 13
    kept = {r.order_id: r for r in ingest.ingest_demand_extract(spark, f).collect()}
    assert kept["X-6"].quantity == 2 and kept["X-6"].delivery_date is None
    master = {r.customer_name: r.priority for r in ingest.refresh_customer_tiers(spark, f).collect()}
    assert master == {"Alpha": 1, "Beta": 2, "Gamma": 2}


def test_latest_extract_by_stamp_not_modification_time(spark, tmp_path):
    t = dt.datetime(2026, 1, 1)
    runs = [
        ("demand_data_20260102_000000.csv", "demand_data", t, True),
        ("demand_data_20260101_000000.csv", "demand_data", t + dt.timedelta(days=5), True),
        ("demand_data_20260103_000000.csv", "demand_data", t, False),
        ("supply_data_20260101_000000.csv", "supply_data", t, False),
    ]
    f = folder_with(spark, tmp_path, runs=runs)
    assert latest_extract(spark, f, "demand_data") == "demand_data_20260102_000000.csv"
    with pytest.raises(FileNotFoundError):
        latest_extract(spark, f, "supply_data")
    with pytest.raises(FileNotFoundError):
        ingest.latest_snapshot(spark, f)


def test_no_orders_gives_empty_report_with_schema(spark, tmp_path):
    f = folder_with(spark, tmp_path, supply=FIXTURE_SUPPLY, tiers=FIXTURE_TIERS)
    df = allocation.allocation_report(spark, f)
    assert df.count() == 0
    assert df.columns == [
        "week", "order_id", "customer_name", "market_segment", "priority", "quantity", "allocated_qty", "status"
    ]
