"""No task holds more rows than its share: neither a frequent customer's or a tier's, nor those of merged partitions.

All orders and names are made up.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from allotment.operators.allocation import Allocation, customer_queues
from allotment.operators.queue import CHUNK
from allotment.operators.replay import Replay
from allotment.operators.sharing import max_min_fair_report
from allotment.operators.upkeep import StoredReport, customer_facts, orders_to_allocate
from allotment.sources.repair import merged_orders, repaired_rows
from allotment.streaming.orders import current_intake, run_order_intake
from tests.tables import ORDER_BOOK_SCHEMA, write_tables

ORDERS = "week string, delivery_date date, order_id string, customer_name string, product_type string, quantity long"
RAW = [("2026-W01", "2026-01-01", f"O-{k}", "Alpha", "Advanced_Chip", 1 + k % 9) for k in range(400)]


def plan_of(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


def partitions_in_use(df) -> int:
    return df.select(F.spark_partition_id().alias("p")).distinct().count()


@pytest.fixture()
def orders(spark):
    """The orders of one customer, and a single one of another."""
    rows = [(w, None, o, c, p, q) for w, _, o, c, p, q in RAW]
    return spark.createDataFrame([*rows, ("2026-W02", None, "O-x", "Beta", "Advanced_Chip", 4)], ORDERS)


@pytest.fixture()
def master(spark):
    return spark.createDataFrame([("Alpha", 1, "S"), ("Beta", 2, "S")], "customer_name string, priority int, market_segment string")


@pytest.fixture()
def supply(spark):
    rows = [("2026-W01", None, f"Subcomponent_{k}", 700) for k in (1, 2)]
    return spark.createDataFrame(rows, "week string, delivery_date date, product_type string, quantity long")


def test_repaired_orders_are_merged_in_all_partitions(spark, master):
    raw = spark.createDataFrame([("f", *r[:5], float(r[5])) for r in RAW], ORDER_BOOK_SCHEMA)
    repaired = repaired_rows(raw, master)
    assert not re.search(r"SortMergeJoin.*LeftOuter", plan_of(repaired))
    merged = merged_orders(repaired)
    assert partitions_in_use(merged) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert merged.agg(F.sum("copies")).first()[0] == len(RAW)


def test_one_batch_of_orders_is_shuffled_once(spark, tmp_path):
    feed = write_tables(spark, str(tmp_path / "feed"), orders=[*RAW, RAW[0]])
    root = run_order_intake(spark, feed, str(tmp_path / "out"))
    taken = current_intake(spark, root)
    assert "Exchange" not in plan_of(taken)
    assert {r.order_id: r.copies for r in taken.collect()} == {r[2]: 1 + (r is RAW[0]) for r in RAW}


def test_fair_shares_sort_no_orders_by_customer_or_tier(spark, orders, master):
    tiers = spark.createDataFrame([(1, 2000, 700), (2, 4, 0)], "priority int, demand long, allocated long")
    assert not re.search(r"SortMergeJoin.*LeftOuter", plan_of(max_min_fair_report(orders, master, tiers)))


def test_orders_are_picked_only_if_that_spares_many(spark, orders, master, supply, tmp_path):
    run = Allocation(orders, supply, master)
    facts = customer_facts(run)
    assert orders_to_allocate(run, facts, facts) is run.orders
    few = orders_to_allocate(run, facts, facts.where("customer_name = 'Beta'"))
    assert [r.order_id for r in few.collect()] == ["O-x"]
    assert orders_to_allocate(run, facts, facts.limit(0)).count() == 0
    assert StoredReport(spark, str(tmp_path)).update(run).count() == 401
    assert not (tmp_path / "changes").exists()


def test_replay_looks_tiers_up_without_the_order_rows(spark, orders, master, supply):
    run = Allocation(orders, supply, master)
    replay = Replay(run.orders, run.balance, master=master)
    assert "priority" not in replay.queue.columns
    assert replay.promise_weeks().count() == 401


def test_a_frequent_customer_is_spread_over_many_chunks(spark, orders):
    ranged, _ = customer_queues(orders, None)
    chunks = ranged.where("customer_name = 'Alpha'").select(CHUNK).distinct().count()
    assert chunks > int(spark.conf.get("spark.sql.shuffle.partitions"))
