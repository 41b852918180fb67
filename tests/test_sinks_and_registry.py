"""Outputs: snapshots appear only when complete, versioned tables, and the order registry upserts."""

from __future__ import annotations

import os

import pytest

from allotment.operators.registry import REGISTRY_COLUMNS, extract_summary, registry_from_extracts, upsert
from allotment.plans import ingest, jobs
from allotment.plans.ingest import ORDER_BOOK_COLUMNS
from allotment.sources import extracts
from allotment.sources.sinks import current_version, read_current, write_version
from allotment.sources.snapshots import CSV_OPTIONS, latest_snapshot_path, snapshot_names
from tests.conftest import rows_of_spark


def test_publish_snapshot_writes_complete_folders(spark, sf0001, tmp_path):
    out = str(tmp_path / "published")
    os.makedirs(out)
    result = {r.table_name: r for r in jobs.publish_snapshot_to(spark, sf0001, out).collect()}
    demand, supply = result["demand_data"], result["supply_data"]
    assert demand.folder[len("demand_data_"):] == supply.folder[len("supply_data_"):]
    assert os.path.exists(os.path.join(out, demand.folder, "_SUCCESS"))
    assert demand.rows == ingest.ingest_demand_extract(spark, sf0001).count()
    assert not [n for n in os.listdir(out) if n.startswith("_staging")]


def test_incomplete_snapshot_folders_are_ignored(spark, tmp_path):
    folder = tmp_path / "snaps"
    (folder / "demand_data_20260101_000000").mkdir(parents=True)
    (folder / "demand_data_20260101_000000" / "_SUCCESS").write_text("")
    (folder / "demand_data_20260102_000000").mkdir()
    assert snapshot_names(spark, str(folder), "demand_data") == ["demand_data_20260101_000000"]
    with pytest.raises(FileNotFoundError):
        latest_snapshot_path(spark, str(folder), "supply_data")


def test_versioned_table_reads_newest_complete_version(spark, tmp_path):
    root = str(tmp_path / "t")
    write_version(spark.range(3), root, "0001")
    write_version(spark.range(5), root, "0002")
    os.makedirs(os.path.join(root, "v=0003"))
    assert current_version(spark, root).endswith("v=0002")
    assert read_current(spark, root).count() == 5


def test_csv_snapshots_round_trip_into_allocation(spark, sf0001, tmp_path):
    out = str(tmp_path / "csv")
    os.makedirs(out)
    jobs.publish_snapshot_to(spark, sf0001, out, fmt="csv")
    tiers = str(tmp_path / "tiers.csv")
    spark.read.parquet(f"{sf0001}/customer_tiers.parquet").coalesce(1).write.options(**CSV_OPTIONS).csv(tiers)
    # Published rows are already typed; re-reading them as raw extracts must reproduce the allocation.
    from allotment.plans.allocation import allocation_report

    expected = rows_of_spark(allocation_report(spark, sf0001))
    got = rows_of_spark(jobs.allocate_from_snapshots(spark, out, tiers))
    assert got == expected


def test_registry_upserts_equal_one_pass_and_are_idempotent(spark, sf0001, tmp_path):
    raw = extracts.finished_rows(spark, sf0001, "demand_data")
    expected = rows_of_spark(registry_from_extracts(raw, ORDER_BOOK_COLUMNS).select(*REGISTRY_COLUMNS))
    registry = spark.createDataFrame([], "order_id string, first_seen string, last_seen string, extracts int, rows_in_last int")
    stamps = sorted(r.stamp for r in raw.select("stamp").distinct().collect())
    for stamp in stamps:
        summary = extract_summary(raw.where(raw.stamp == stamp), ORDER_BOOK_COLUMNS)
        registry = upsert(registry, summary, stamp)
    assert rows_of_spark(registry) == expected
    again = upsert(registry, extract_summary(raw.where(raw.stamp == stamps[-1]), ORDER_BOOK_COLUMNS), stamps[-1])
    assert rows_of_spark(again) == expected


def test_stored_registry_resumes_without_double_counting(spark, sf0001, tmp_path):
    root = str(tmp_path / "registry")
    first = rows_of_spark(jobs.merge_orders_into(spark, sf0001, root))
    versions = jobs.table_versions(spark, root)
    second = rows_of_spark(jobs.merge_orders_into(spark, sf0001, root))
    assert first == second == rows_of_spark(ingest.merge_orders(spark, sf0001))
    assert jobs.table_versions(spark, root) == versions


def test_report_is_written_in_report_order(spark, sf0001, tmp_path):
    folder = jobs.run_allocation(spark, sf0001, str(tmp_path / "out"), fmt="parquet")
    parts = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    rows = [r for part in parts for r in spark.read.parquet(os.path.join(folder, part)).collect()]
    keys = [(r.week, r.priority, r.customer_name) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == ingest.ingest_demand_extract(spark, sf0001).count()
