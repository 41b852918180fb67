"""Both lookahead rules and the weekly summary against a plain-Python statement of them."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from allotment.operators.commit import commit_curves, commit_summary

BALANCE_SCHEMA = "week string, supply_1 bigint, supply_2 bigint, demand bigint"


def model(rows):
    """rows: (week, s1, s2, d) sorted by week. Returns curves {(mode, week): commit_cum} and the summary."""
    n = len(rows)
    d = [r[3] for r in rows]
    targets = {
        "overlap": [d[t] + (d[t + 1] if t + 1 < n else 0) for t in range(n)],
        "shifted": [(d[0] + (d[1] if n > 1 else 0)) if t == 0 else (d[t + 1] if t + 1 < n else 0) for t in range(n)],
    }
    curves = {}
    for mode, target in targets.items():
        a = b = c = 0
        for t, r in enumerate(rows):
            a, b, c = a + r[1], b + r[2], c + target[t]
            curves[(mode, r[0])] = min(a, b, c)
    summary = {}
    a = b = c = dc = prev = 0
    for t, r in enumerate(rows):
        a, b, c, dc = a + r[1], b + r[2], c + targets["shifted"][t], dc + r[3]
        commit = min(a, b, c)
        label = "-" if commit == c else ("Supply A" if a <= b else "Supply B")
        summary[r[0]] = (commit - prev, commit, commit - dc, label)
        prev = commit
    return curves, summary


balances = st.lists(
    st.tuples(st.integers(0, 60), st.integers(0, 60), st.integers(0, 60)), min_size=1, max_size=9
).map(lambda xs: [(f"2026-W{i + 1:02d}", *x) for i, x in enumerate(xs)])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=balances)
def test_curves_and_summary_match_model(spark, rows):
    curves, summary = model(rows)
    df = spark.createDataFrame(rows, BALANCE_SCHEMA)
    got_curves = {(r.mode, r.week): r.commit_cum for r in commit_curves(df).collect()}
    assert got_curves == curves
    got = {
        r.week: (r.commit_qty, r.commit_cum, r.backlog, r.primary_constraint)
        for r in commit_summary(df, supply_a="supply_1", supply_b="supply_2").collect()
    }
    assert got == summary
