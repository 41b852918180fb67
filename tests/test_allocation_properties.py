"""Property tests: the Spark allocation equals a row-at-a-time loop and obeys its invariants."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from allotment.operators.allocation import Allocation
from tests.loop_model import allocate

ORDER_SCHEMA = "week string, delivery_date date, order_id string, customer_name string, product_type string, quantity bigint"
SUPPLY_SCHEMA = "week string, delivery_date date, product_type string, quantity bigint"
MASTER_SCHEMA = "customer_name string, priority int, market_segment string"

weeks = st.sampled_from(["2026-W01", "2026-W02", "2026-W03", "2026-W05"])
customers = st.sampled_from(["Ann", "Bob", "Cid", "Dee", "Eve"])
dates = st.one_of(st.none(), st.dates(dt.date(2026, 1, 1), dt.date(2026, 2, 1)))
order_rows = st.lists(
    st.tuples(
        weeks,
        dates,
        st.sampled_from(["ORD-1", "ORD-2", "ORD-3", "ord-1", "ORD-10"]),
        customers,
        st.sampled_from(["Advanced_Chip", "Advanced_Chip", "Edge_Module"]),
        st.integers(0, 40),
    ),
    max_size=25,
)
supply_rows = st.lists(
    st.tuples(weeks, st.sampled_from(["Subcomponent_1", "Subcomponent_2", "Subcomponent_3"]), st.integers(0, 120)),
    max_size=10,
)
masters = st.dictionaries(customers, st.tuples(st.integers(1, 4), st.sampled_from(["Cloud", "Auto"])), max_size=4)


def spark_allocation(spark, orders, supply, master, chunks):
    o = spark.createDataFrame(orders, ORDER_SCHEMA)
    s = spark.createDataFrame([(w, None, p, q) for w, p, q in supply], SUPPLY_SCHEMA)
    m = spark.createDataFrame([(c, p, seg) for c, (p, seg) in master.items()], MASTER_SCHEMA)
    return Allocation(o, s, m, chunks=chunks)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders=order_rows, supply=supply_rows, master=masters, chunks=st.sampled_from([1, 3, 7]))
def test_matches_loop_model(spark, orders, supply, master, chunks):
    expected = Counter(allocate(orders, supply, master))
    run = spark_allocation(spark, orders, supply, master, chunks)
    got = Counter(tuple(r) for r in run.report().collect())
    assert got == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders=order_rows, supply=supply_rows, master=masters)
def test_invariants(spark, orders, supply, master):
    run = spark_allocation(spark, orders, supply, master, 4)
    rows = run.order_rows().collect()
    assert all(0 <= r.allocated_qty <= r.quantity for r in rows)
    tiers = {r.priority: r for r in run.tiers.collect()}
    partial_rate_seen = False
    for p in sorted(tiers):
        t = tiers[p]
        if partial_rate_seen:
            assert t.allocated == 0 or t.demand == 0
        if 0 < t.fill_rate < 1:
            partial_rate_seen = True
    per_customer = Counter()
    for r in rows:
        per_customer[r.customer_name] += r.allocated_qty
    for c in run.pools.collect():
        assert per_customer[c.customer_name] == c.pool <= c.units
    partials = Counter(r.customer_name for r in rows if r.status == "Partial")
    assert all(n <= 1 for n in partials.values())
    assert sum(r.allocated_qty for r in rows) <= sum(t.allocated for t in tiers.values())


def test_replay_does_not_depend_on_chunking(spark, sf0001):
    from allotment.operators.replay import Replay
    from allotment.plans.inputs import ErpRun

    run = ErpRun(spark, sf0001)
    one = Replay(run.enriched, run.base.balance, chunks=1)
    many = Replay(run.enriched, run.base.balance, chunks=9)
    assert Counter(tuple(r) for r in one.as_of_week().collect()) == Counter(tuple(r) for r in many.as_of_week().collect())
    assert Counter(tuple(r) for r in one.promise_weeks().collect()) == Counter(
        tuple(r) for r in many.promise_weeks().collect()
    )
