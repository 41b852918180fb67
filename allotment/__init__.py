"""Clear-to-build planning and order allocation on Apache Spark.

The package answers three planning questions from component deliveries,
customer orders and a customer master:

* how many finished units can be promised each week (the commit curve),
* which component holds the build back and how large the backlog is,
* how many units each order receives: strict priority between tiers,
  pro rata between the customers of a tier, oldest order first within a
  customer.

Everything is expressed with DataFrame joins, aggregations and window
functions so that the work is partitioned and shuffled by Spark.

Sub-packages:

``functions``  column expressions (ISO weeks, date parsing, fill rules)
``sources``    extract catalog, validated ingest, customer master, sinks
``operators``  weekly balance, commit curve, waterfall, allocation, audits
``plans``      end-to-end jobs over a folder of input tables
``streaming``  Structured Streaming versions of the weekly jobs
"""

from allotment.functions.calendar import iso_week_label, parse_delivery_date
from allotment.operators.allocation import allocate_orders
from allotment.operators.commit import commit_curve, commit_summary

__all__ = [
    "allocate_orders",
    "commit_curve",
    "iso_week_label",
    "parse_delivery_date",
]
