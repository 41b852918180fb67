"""Streaming jobs end where the batch jobs are, whatever the arrival order, batch sizes or restarts."""

from __future__ import annotations

import os
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from allotment.plans import allocation
from allotment.sources.sinks import read_current
from allotment.streaming import orders as order_streams
from allotment.streaming import planning as planning_streams
from tests.conftest import rows_of_spark


def split_table(src_dir: str, dst_dir: str, name: str, parts: int, seed: int = 7) -> list[str]:
    """Copy one table into ``parts`` files named ``<name>_<i>.parquet`` with rows shuffled."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    table = table.take(order)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"{name}_{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def feed(sf0001, tmp_path):
    src = str(tmp_path / "feed")
    os.makedirs(src)
    for name in ("extract_runs", "customer_tiers"):
        pq.write_table(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), os.path.join(src, f"{name}.parquet"))
    return src


def test_shortage_alerts_are_raised_once_across_restarts(spark, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    os.makedirs(feed)

    def deliver(number, *events):
        """Made-up events of January 2026: (day, product, units)."""
        rows = {
            "delivery_date": pa.array([datetime(2026, 1, d, 12) if d else None for d, _, _ in events], pa.timestamp("us")),
            "product_type": [p for _, p, _ in events],
            "quantity": [float(q) for _, _, q in events],
        }
        pq.write_table(pa.table(rows), os.path.join(feed, f"planning_events_{number}.parquet"))

    def alerts():
        root = planning_streams.run_shortage_alerts(spark, feed, out, max_files_per_trigger=1)["alerts"]
        rows = read_current(spark, root).where("component = 'A'").orderBy("day").collect()
        return [(r.day.day, r.alert, r.balance, r.first_batch, r.holds) for r in rows]

    deliver(0, (1, "B", 99), (2, "C", 5), (4, "A", 6), (None, "A", 7), (3, "A", -1))
    raised = [(2, "short", -5, 0, True), (4, "recovered", 1, 0, True)]
    assert alerts() == raised
    assert alerts() == raised
    deliver(1, (6, "C", 3))
    assert alerts() == [*raised, (6, "short", -2, 1, True)]
    # Late units for the first day undo the first two alerts; a later order brings one of them back.
    deliver(2, (1, "A", 5))
    assert alerts() == [(2, "short", -5, 0, False), (4, "recovered", 1, 0, False), (6, "short", -2, 1, False)]
    deliver(3, (2, "C", 1))
    assert alerts()[0] == (2, "short", -1, 0, True)
    quarantine = order_streams.read_batch_versions(spark, f"{out}/quarantine")
    assert sorted(r.reason for r in quarantine.collect()) == ["negative_quantity", "null_time"]


def test_order_intake_counts_copies_once(spark, sf0001, feed, tmp_path):
    split_table(sf0001, feed, "order_book", 3)
    out = str(tmp_path / "out")
    root = order_streams.run_order_intake(spark, feed, out, max_files_per_trigger=1)
    order_streams.run_order_intake(spark, feed, out, max_files_per_trigger=1)
    raw = spark.read.parquet(os.path.join(sf0001, "order_book.parquet"))
    expected = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    assert rows_of_spark(order_streams.current_intake(spark, root)) == rows_of_spark(expected)


def test_tier_demand_stream_matches_batch(spark, sf0001, feed, tmp_path):
    split_table(sf0001, feed, "order_book", 3)
    roots = order_streams.run_tier_demand(spark, feed, str(tmp_path / "out"), max_files_per_trigger=1)
    assert rows_of_spark(read_current(spark, roots["demand"])) == rows_of_spark(
        allocation.tier_weekly_demand(spark, sf0001)
    )


def test_late_rows_against_earlier_batches(spark, tmp_path):
    feed = str(tmp_path / "feed")
    os.makedirs(feed)
    schema = "source_file string, week string, delivery_date string, order_id string, Customer string, product_type string, quantity double"
    # Made-up order rows arriving in three files: the third brings an older week.
    batches = [
        [("f", "2026-W03", None, "A", "C1", "Advanced_Chip", 1.0)],
        [("f", "2026-W05", None, "B", "C1", "Advanced_Chip", 1.0), ("f", "2026-w01", None, "X", "C1", "Advanced_Chip", 1.0)],
        [("f", "2026-W04", None, "C", "C1", "Advanced_Chip", 1.0), ("f", "2026-W06", None, "D", "C1", "Advanced_Chip", 1.0)],
    ]
    columns = [c.split()[0] for c in schema.split(", ")]
    arrow_schema = pa.schema([(c, pa.float64() if c == "quantity" else pa.string()) for c in columns])
    # The file source takes files oldest first; distinct modification times fix the arrival order.
    for i, rows in enumerate(batches):
        table = pa.Table.from_pylist([dict(zip(columns, r)) for r in rows], schema=arrow_schema)
        path = os.path.join(feed, f"order_book_{i}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    root = order_streams.run_late_rows(spark, feed, str(tmp_path / "out"), max_files_per_trigger=1)
    log = sorted(order_streams.read_batch_versions(spark, root).collect(), key=lambda r: r.batch_id)
    assert [(r.rows, r.late_rows, r.high_water) for r in log] == [(1, 0, "2026-W03"), (1, 0, "2026-W05"), (2, 1, "2026-W06")]
