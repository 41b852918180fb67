"""Several order systems in one allocation, and a whole planning day published at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from allotment.operators.allocation import Allocation
from allotment.operators.commit import commit_summary
from allotment.plans import allocation, jobs, weekly
from allotment.plans.inputs import CsvRun, ErpRun, PooledRun
from allotment.sources.sinks import current_version, list_names, read_current
from allotment.sources.snapshots import DEMAND_COLUMNS, SUPPLY_COLUMNS, write_snapshot
from tests.conftest import rows_of_spark

STAMP = "20260302_070540"


def split_systems(spark, source: str, folder: str) -> dict[str, ErpRun]:
    """The newest extracts of ``source`` dealt out to a table folder and a folder of CSV extracts."""
    tables, extracts = f"{folder}/tables", f"{folder}/extracts"
    run = ErpRun(spark, source)
    for name, rows, table, columns in [
        ("order_book", run.raw_orders, "demand_data", DEMAND_COLUMNS),
        ("component_receipts", run.raw_supply, "supply_data", SUPPLY_COLUMNS),
    ]:
        in_csv = F.pmod(F.xxhash64(*columns), F.lit(3)) == 0
        rows.where(~in_csv).write.parquet(f"{tables}/{name}.parquet")
        write_snapshot(rows.where(in_csv).select(columns), extracts, table, STAMP)
    for name in ("extract_runs", "customer_tiers"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    master = spark.read.parquet(f"{source}/customer_tiers.parquet").limit(5)
    write_snapshot(master, extracts, "master", STAMP)
    return {"tables": ErpRun(spark, tables), "extracts": CsvRun(spark, extracts, f"{extracts}/master_{STAMP}")}


def test_pooled_systems_allocate_like_one(spark, sf0001, tmp_path):
    systems = split_systems(spark, sf0001, str(tmp_path))
    pooled = PooledRun(systems).base.report()
    whole = allocation.allocation_report(spark, sf0001)
    assert pooled.columns == ["source_table", *whole.columns]
    assert {r.source_table for r in pooled.select("source_table").distinct().collect()} == set(systems)
    assert rows_of_spark(pooled.drop("source_table")) == rows_of_spark(whole)
    root = str(tmp_path / "out")
    for _ in range(2):
        jobs.run_combined_allocation(systems, root, "parquet")
    assert read_current(spark, f"{root}/allocation_report").count() == whole.count()


def test_equal_orders_are_filled_by_system_name(spark):
    order = ("2026-W01", "A-1", "Acme", "Advanced_Chip", 4)
    orders = spark.createDataFrame(
        [(*order, "b"), (*order, "a"), (*order, "c")],
        "week string, order_id string, customer_name string, product_type string, quantity bigint, source_table string",
    ).withColumn("delivery_date", F.lit(None).cast("date"))
    supply = spark.createDataFrame(
        [("2026-W01", "Subcomponent_1", 6), ("2026-W01", "Subcomponent_2", 9)],
        "week string, product_type string, quantity bigint",
    )
    master = spark.createDataFrame([("Acme", 1, "X")], "customer_name string, priority int, market_segment string")
    report = Allocation(orders, supply, master, ties=["source_table"]).report()
    assert {r.source_table: r.allocated_qty for r in report.collect()} == {"a": 4, "b": 2, "c": 0}


def test_a_system_without_files_adds_nothing(spark, sf0001, tmp_path):
    nowhere = str(tmp_path / "none")
    empty = CsvRun(spark, nowhere, f"{nowhere}/master.csv")
    report = PooledRun({"tables": ErpRun(spark, sf0001), "extracts": empty}).base.report()
    assert rows_of_spark(report.drop("source_table")) == rows_of_spark(allocation.allocation_report(spark, sf0001))
    with pytest.raises(FileNotFoundError):
        PooledRun({"extracts": empty}).base.report()


def test_planning_day_is_published_whole_or_not_at_all(spark, sf0001, tmp_path, monkeypatch):
    root = str(tmp_path)
    first = rows_of_spark(jobs.run_planning_day(spark, sf0001, root))
    published = current_version(spark, root)

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "create_marker", stopped)
        with pytest.raises(RuntimeError):
            jobs.run_planning_day(spark, sf0001, root)
    assert len(list_names(spark, root)) == 2
    assert current_version(spark, root) == published
    assert rows_of_spark(jobs.run_planning_day(spark, sf0001, root)) == first
    assert current_version(spark, root) > published
    tables = {n for n in os.listdir(published) if not n.startswith((".", "_"))}
    assert tables == {r[0] for r in first} | {"manifest"}


def test_with_the_planned_units_no_week_is_short(spark, sf0001):
    plan = weekly.component_order_plan(spark, sf0001)
    extra = plan.select("week", F.col("component").alias("product_type"), F.col("extra_units").alias("quantity"))
    assert extra.where("quantity > 0").count() > 0
    run = ErpRun(spark, sf0001)
    supplied = run.supply.select("week", "product_type", "quantity").unionByName(extra)
    balance = run.allocation(supply=supplied).balance
    summary = commit_summary(balance, "supply_1", "supply_2")
    assert summary.where("is_short OR primary_constraint != '-'").count() == 0
