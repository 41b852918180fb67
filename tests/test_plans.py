"""Physical-plan checks: no Python in the hot path, pushed-down extract filters, range-chunked queues."""

from __future__ import annotations

import re

from allotment.plans import allocation
from allotment.plans.inputs import ErpRun


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_allocation_runs_on_jvm_only(spark, sf0001):
    text = plan_text(allocation.allocation_report(spark, sf0001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_extract_filter_reaches_the_scan(spark, sf0001):
    run = ErpRun(spark, sf0001)
    text = plan_text(run.orders)
    assert f"EqualTo(source_file,{run.demand_file})" in text
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan_text(run.orders.select("week", "quantity")))[1]
    assert "order_id" not in read and "delivery_date" not in read


def test_queues_are_range_chunked_not_one_task_per_customer(spark, sf0001):
    text = plan_text(allocation.allocation_report(spark, sf0001))
    assert "hashpartitioning(_chunk" in text
    # No window over order rows is partitioned by the customer alone.
    windows = re.findall(r"windowspecdefinition\(([^)]*)", text)
    assert not [w for w in windows if w.startswith("customer_name#") and "order_id#" in w]


def test_tier_jobs_skip_the_order_queues(spark, sf0001):
    text = plan_text(allocation.tier_totals(spark, sf0001))
    assert "rangepartitioning" not in text
