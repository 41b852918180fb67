"""Other allocation rules, name matching and the stored report against plain loops. All names and orders are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from allotment.operators.allocation import Allocation
from allotment.operators.name_match import similar_names
from allotment.operators.sharing import max_min_fair_report
from allotment.operators.upkeep import StoredReport
from allotment.plans import policies

ORDERS = "week string, delivery_date date, order_id string, customer_name string, product_type string, quantity long"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_are_those_of_all_pairs(spark):
    rng = random.Random(4)
    names = ["", "a", "ab", "xyz", "aaaaaaaaaaaa", "aaaaaaaaaaaaaa", "abababababab", "ñandú systems 01", "ñandu systems 01"]
    names += [f"{rng.choice(['vor', 'tel', 'ka'])}{rng.choice(['zo', 'lum'])} devices 00{rng.randrange(400):03d}" for _ in range(150)]
    names += ["".join(rng.choices("abc", k=rng.randrange(9))) for _ in range(60)]
    changed = []
    for name in names:
        text = list(name)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text) + 1)
            text[at : at + rng.randrange(2)] = rng.choices("abz0 ", k=rng.randrange(2))
        changed.append("".join(text))
    left, right = (spark.createDataFrame([(n,) for n in x], "key string") for x in (changed, names))
    found = {(r.left_key, r.right_key): r.distance for r in similar_names(left, right).collect()}
    assert found == {(a, b): d for a in changed for b in names if (d := edits(a, b)) <= 2}
    assert similar_names(left.where("false"), right).count() == 0


def order_rows(rng, n):
    customers = [f"C{k}" for k in range(9)]
    return [
        (f"2026-W{rng.randrange(1, 5):02d}", None, f"O-{rng.randrange(n)}", rng.choice(customers), "Advanced_Chip", rng.choice([0, 1, 3, 7, 40]))
        for _ in range(n)
    ]


@pytest.mark.parametrize("units", [0, 1, 57, 400, 10_000])
def test_no_order_gains_at_the_cost_of_a_smaller_one(spark, units):
    rows = order_rows(random.Random(units), 120)
    demand = sum(r[-1] for r in rows)
    orders = spark.createDataFrame(rows, ORDERS)
    master = spark.createDataFrame([(f"C{k}", 1, "S") for k in range(9)], "customer_name string, priority int, market_segment string")
    given = min(units, demand)
    tiers = spark.createDataFrame([(1, demand, given)], "priority int, demand long, allocated long")
    found = max_min_fair_report(orders, master, tiers).collect()

    level = max((x for x in range(41) if sum(min(r[-1], x) for r in rows) <= given), default=0)
    expected, left = [], given - sum(min(r[-1], level) for r in rows)
    for week, _, order_id, name, _, quantity in sorted(rows, key=lambda r: (r[0], r[2], r[3], r[5])):
        extra = int(left > 0 and quantity > level)
        left -= extra
        expected.append((week, order_id, name, quantity, min(quantity, level) + extra))
    assert Counter((r.week, r.order_id, r.customer_name, r.quantity, r.allocated_qty) for r in found) == Counter(expected)
    assert sum(r.allocated_qty for r in found) == given


def test_stored_report_follows_changes(spark, tmp_path):
    rng = random.Random(8)
    rows = order_rows(rng, 80)
    master = spark.createDataFrame([(f"C{k}", k // 3, "S") for k in range(9)], "customer_name string, priority int, market_segment string")
    supply = [("2026-W01", None, f"Subcomponent_{k}", 350) for k in (1, 2)]
    supply = spark.createDataFrame(supply, "week string, delivery_date date, product_type string, quantity long")

    def run(orders):
        return Allocation(spark.createDataFrame(orders, ORDERS), supply, master)

    def full(allocation):
        return Counter(tuple(r) for r in allocation.report().collect())

    stored = StoredReport(spark, str(tmp_path))
    first = run(rows)
    assert sum(r.copies for r in stored.update(first).collect()) == len(rows)
    before = full(first)
    assert Counter(tuple(r) for r in stored.report().collect()) == before

    # An order of the last tier moves: no other customer's rows are written again.
    last = next(k for k, r in enumerate(rows) if r[3] == "C8" and r[-1])
    later = [*rows[:last], ("2026-W09", *rows[last][1:]), *rows[last + 1 :]]
    second = run(later)
    changes = stored.update(second).collect()
    after = full(second)
    assert Counter(tuple(r) for r in stored.report().collect()) == after
    assert Counter({tuple(r)[:8]: r.copies for r in changes if r.change == "insert"}) == after - before
    assert Counter({tuple(r)[:8]: r.copies for r in changes if r.change == "delete"}) == before - after
    newest = sorted(os.listdir(tmp_path / "rows"))[-1]
    assert {r.customer_name for r in spark.read.parquet(str(tmp_path / "rows" / newest)).collect()} == {"C8"}

    # A repeated run, and one that follows a stop before the index was written, change nothing twice.
    assert stored.update(second).count() == 0
    spark.createDataFrame([("left over",)], "customer_name string").write.parquet(str(tmp_path / "rows" / "v=29990101_000000"))
    assert stored.update(run(later)).count() == 0
    assert Counter(tuple(r) for r in stored.report().collect()) == after
    without = run([r for r in later if r[3] != "C0"])
    stored.update(without)
    assert Counter(tuple(r) for r in stored.report().collect()) == full(without)


def test_fuzzy_match_on_sample_tables(spark, sf001):
    found = policies.fuzzy_customer_match(spark, sf001)
    rows = found.collect()
    assert rows and all(r.distance <= 2 and r.orders > 0 for r in rows)
    best = Counter(r.customer_name for r in rows if r.is_best)
    assert max(best.values()) == 1
    assert found.where(F.col("customer_name") == F.col("candidate")).count() == 0
