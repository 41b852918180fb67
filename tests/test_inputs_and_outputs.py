"""Jobs on changed, partial and awkward inputs, and outputs of runs that stop half way."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from allotment.functions.calendar import is_week_label
from allotment.operators.pegging import peg_orders
from allotment.plans import allocation, changes, ingest, jobs
from allotment.plans import orders as order_jobs
from allotment.plans.inputs import CsvRun, ErpRun
from allotment.sources.snapshots import CSV_OPTIONS, snapshot_names, write_snapshots
from allotment.streaming import orders as order_streams
from allotment.streaming import planning as planning_streams
from tests.conftest import rows_of_spark
from tests.tables import FIXTURE_ORDERS, FIXTURE_SUPPLY, FIXTURE_TIERS, default_runs, fixture_events, write_tables


def test_allocation_reads_replaced_orders_in_the_same_session(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "t"), FIXTURE_ORDERS, FIXTURE_SUPPLY, FIXTURE_TIERS)
    assert allocation.allocation_report(spark, folder).count() == len(FIXTURE_ORDERS)
    write_tables(spark, folder, FIXTURE_ORDERS[:2], FIXTURE_SUPPLY, FIXTURE_TIERS)
    spark.catalog.refreshByPath(folder)
    assert allocation.allocation_report(spark, folder).count() == 2
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_streams_read_tables_of_part_files(spark, tmp_path):
    folder = write_tables(
        spark, str(tmp_path / "t"), FIXTURE_ORDERS, FIXTURE_SUPPLY, FIXTURE_TIERS, fixture_events()
    )
    for name in ("order_book", "planning_events"):
        rows = spark.read.parquet(f"{folder}/{name}.parquet").checkpoint()
        rows.repartition(3).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    assert order_streams.stream_order_intake(spark, folder).count() == len(FIXTURE_ORDERS)
    assert rows_of_spark(order_streams.stream_tier_demand(spark, folder)) == rows_of_spark(
        allocation.tier_weekly_demand(spark, folder)
    )
    assert order_streams.stream_late_rows(spark, folder).agg(F.sum("rows")).first()[0] == len(FIXTURE_ORDERS)
    assert planning_streams.stream_planning_balance(spark, folder).count() == 4


def test_extract_finished_late_is_merged(spark, tmp_path):
    old, new = "demand_data_20260101_060000.csv", "demand_data_20260105_060000.csv"
    orders = [(f, *o) for f, part in ((old, FIXTURE_ORDERS[:5]), (new, FIXTURE_ORDERS[3:])) for o in part]
    at = dt.datetime(2026, 1, 5)

    def tables(finished):
        runs = [(old, "demand_data", at, finished), (new, "demand_data", at, True)]
        return write_tables(spark, str(tmp_path / f"t-{finished}"), orders, runs=runs)

    root = str(tmp_path / "registry")
    assert jobs.merge_orders_into(spark, tables(False), root).count() == 4
    merged = rows_of_spark(jobs.merge_orders_into(spark, tables(True), root))
    assert merged == rows_of_spark(ingest.merge_orders(spark, tables(True)))


def test_names_survive_csv_and_bad_numbers_are_set_aside(spark, tmp_path):
    names = ['Best "Buy", Inc', " Edge ", "Back\\slash"]
    master = spark.createDataFrame([(n, "1", "Cloud, big") for n in names], "Customer string, Priority string, Segment string")
    master.write.options(**CSV_OPTIONS).csv(str(tmp_path / "tiers.csv"))
    orders = [("2026-W01", "2026-01-01", f"O-{k}", n, "Advanced_Chip", "2") for k, n in enumerate(names)]
    wrong = ["n/a", "NaN", "Infinity", "5f", "1e300", "-1"]
    orders += [("2026-W01", "2026-01-01", f"O-9{k}", names[0], "Advanced_Chip", q) for k, q in enumerate(wrong)]
    supply = [("2026-W01", "1/1/26", f"Subcomponent_{k}", "9") for k in (1, 2)]
    columns = "week string, delivery_date string, order_id string, Customer string, product_type string, quantity string"
    write_snapshots(
        {
            "demand_data": spark.createDataFrame(orders, columns),
            "supply_data": spark.createDataFrame(supply, "week string, delivery_date string, product_type string, quantity string"),
        },
        str(tmp_path / "in"),
        "20260105_060000",
    )
    report = jobs.allocate_from_snapshots(spark, str(tmp_path / "in"), str(tmp_path / "tiers.csv"))
    assert {(r.customer_name, r.market_segment, r.allocated_qty) for r in report.collect()} == {
        (n, "Cloud, big", 2) for n in names
    }
    rejected = ingest.quarantined_rows(CsvRun(spark, str(tmp_path / "in"), str(tmp_path / "tiers.csv"))).collect()
    assert sorted(json.loads(r.row)["quantity"] for r in rejected) == sorted(wrong)
    folder = write_tables(
        spark, str(tmp_path / "t"), [(*o[:5], 2) for o in orders[:3]], [(*s[:3], 9) for s in supply], [(n, 1, "x") for n in names]
    )
    path = jobs.run_allocation(spark, folder, str(tmp_path / "out"))
    assert {r.customer_name for r in spark.read.options(**CSV_OPTIONS).csv(path).collect()} == set(names)


def test_unusable_quantities_of_tables_are_set_aside(spark, tmp_path):
    sizes = [5, float("nan"), float("inf"), 1e300]
    orders = [("2026-W01", None, f"O-{k}", "Alpha", "Advanced_Chip", q) for k, q in enumerate(sizes)]
    supply = [("2026-W01", None, f"Subcomponent_{k}", q) for k in (1, 2) for q in (9, float("nan"))]
    folder = write_tables(spark, str(tmp_path), orders, supply, [("Alpha", 1, "x")])
    assert [(r.order_id, r.allocated_qty) for r in allocation.allocation_report(spark, folder).collect()] == [("O-0", 5)]
    counts = {(r.source_table, r.reason): r.rows for r in ingest.quarantine_report(spark, folder).collect()}
    assert counts == {("order_book", "bad_quantity"): 3, ("component_receipts", "bad_quantity"): 2}


def test_unfinished_csv_folders_are_skipped(spark, tmp_path):
    for stamp, finished in (("20260101_000000", True), ("20260102_000000", False)):
        folder = tmp_path / f"demand_data_{stamp}.csv"
        folder.mkdir()
        (folder / "part-0.csv").write_text("week\n")
        if finished:
            (folder / "_SUCCESS").write_text("")
    (tmp_path / "demand_data_20251231_000000.csv").write_text("week\n")
    names = snapshot_names(spark, str(tmp_path), "demand_data")
    assert names == ["demand_data_20260101_000000.csv", "demand_data_20251231_000000.csv"]


def test_half_published_snapshots_are_not_read(spark, tmp_path):
    rows, out = spark.range(2).selectExpr("CAST(id AS string) AS week"), str(tmp_path)
    write_snapshots({"demand_data": rows, "supply_data": rows}, out, "20260101_000000", "parquet")
    broken = rows.select(F.raise_error(F.lit("stopped")).alias("week"))
    with pytest.raises(Exception, match="stopped"):
        write_snapshots({"demand_data": rows, "supply_data": broken}, out, "20260102_000000", "parquet")
    assert os.path.exists(f"{out}/demand_data_20260102_000000")
    assert snapshot_names(spark, out, "demand_data") == ["demand_data_20260101_000000"]


def test_jobs_need_only_the_tables_they_read(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "t"), FIXTURE_ORDERS, tiers=FIXTURE_TIERS, runs=default_runs()[:1])
    assert ingest.ingest_demand_extract(spark, folder).count() == len(FIXTURE_ORDERS)
    with pytest.raises(FileNotFoundError):
        ingest.ingest_supply_extract(spark, folder)
    with pytest.raises(FileNotFoundError):
        changes.order_changes(spark, folder)
    os.rename(f"{folder}/extract_runs.parquet", f"{folder}/elsewhere")
    assert ingest.refresh_customer_tiers(spark, folder).count() == 3


def test_week_label_with_line_break_is_invalid(spark):
    labels = spark.createDataFrame([("2026-W07",), ("2026-W07\n",)], "week string")
    assert [r[0] for r in labels.select(is_week_label(F.col("week"))).collect()] == [True, False]


def test_gap_between_extracts_ignores_clock_changes(spark, tmp_path):
    at = dt.datetime(2026, 3, 8)
    runs = [("demand_data_20260308_040000.csv", "demand_data", at, True), ("supply_data_20260308_010000.csv", "supply_data", at, True)]
    folder = write_tables(spark, str(tmp_path / "t"), runs=runs)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert ingest.snapshot_pairing_check(spark, folder).first()["gap_minutes"] == 180
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_order_history_is_the_same_in_any_order_of_extracts(spark, tmp_path):
    stamps = ["20260101_060000", "20260102_060000", "20260103_060000", "20260104_060000"]
    held = {"O-1": "1101", "O-2": "0110", "O-3": "1111"}
    orders = [
        (f"demand_data_{stamp}.csv", "2026-W01", None, order, "Alpha", None, 1)
        for k, stamp in enumerate(stamps)
        for order, days in held.items()
        if days[k] == "1"
    ]
    at = dt.datetime(2026, 1, 5)

    def tables(finished):
        runs = [(f"demand_data_{s}.csv", "demand_data", at, k in finished) for k, s in enumerate(stamps)]
        return write_tables(spark, str(tmp_path / f"t-{len(finished)}"), orders, runs=runs)

    root = str(tmp_path / "history")
    for finished in ({0, 3}, {0, 2, 3}, {0, 1, 2, 3}, {0, 1, 2, 3}):
        folder = tables(finished)
        stored = rows_of_spark(jobs.update_order_history(spark, folder, root))
        assert stored == rows_of_spark(order_jobs.order_history(spark, folder))
    assert len(jobs.table_versions(spark, root)) == 4
    assert {(r[2], r[6], r[7]) for r in stored} == {
        ("O-1", stamps[0], stamps[2]), ("O-1", stamps[3], None), ("O-2", stamps[1], stamps[3]), ("O-3", stamps[0], None)
    }


def test_repair_accounts_for_every_raw_row(spark, sf0001, tmp_path):
    written = jobs.repair_orders(spark, sf0001, str(tmp_path))
    copies = spark.read.parquet(written["orders"]).agg(F.sum("copies")).first()[0]
    assert copies + spark.read.parquet(written["quarantine"]).count() == ErpRun(spark, sf0001).raw_orders.count()


def test_planning_events_are_kept_or_set_aside(spark, sf001, tmp_path):
    written = jobs.run_planning_ingest(spark, sf001, str(tmp_path))
    counts = [spark.read.parquet(path).count() for path in written.values()]
    assert min(counts) > 0
    assert sum(counts) == spark.read.parquet(f"{sf001}/planning_events.parquet").count()


def test_pegging_is_the_same_with_any_number_of_chunks(spark, sf0001):
    run = ErpRun(spark, sf0001)
    report = run.base.report().checkpoint()
    one, many = (rows_of_spark(peg_orders(report, run.supply, run.base.components, n)) for n in (1, 7))
    assert one and one == many
