"""Small raw tables written by the tests themselves (all names and values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

DEMAND_FILE = "demand_data_20260105_060000.csv"
SUPPLY_FILE = "supply_data_20260105_050000.csv"

ORDER_BOOK_SCHEMA = (
    "source_file string, week string, delivery_date string, order_id string, Customer string, "
    "product_type string, quantity double"
)
RECEIPTS_SCHEMA = "source_file string, week string, delivery_date string, product_type string, quantity double"
TIERS_SCHEMA = "Customer string, Priority int, Segment string"
EVENTS_SCHEMA = "delivery_date timestamp_ntz, product_type string, quantity double"
RUNS_SCHEMA = "file_name string, table_name string, modified_at timestamp_ntz, finished boolean"


def default_runs():
    t = dt.datetime(2026, 1, 5, 7, 0, 0)
    return [(DEMAND_FILE, "demand_data", t, True), (SUPPLY_FILE, "supply_data", t, True)]


def write_tables(spark, folder, orders=(), supply=(), tiers=(), events=(), runs=None):
    """Write the five raw tables into ``folder``.

    ``orders`` rows are (week, delivery_date, order_id, Customer, product_type, quantity) and
    ``supply`` rows (week, delivery_date, product_type, quantity), both placed in the default
    extract files unless a row starts with its own source_file.
    """
    os.makedirs(folder, exist_ok=True)

    def with_file(rows, default, width):
        return [r if len(r) == width + 1 else (default, *r) for r in rows]

    tables = {
        "order_book": (with_file(orders, DEMAND_FILE, 6), ORDER_BOOK_SCHEMA),
        "component_receipts": (with_file(supply, SUPPLY_FILE, 4), RECEIPTS_SCHEMA),
        "customer_tiers": (list(tiers), TIERS_SCHEMA),
        "planning_events": (list(events), EVENTS_SCHEMA),
        "extract_runs": (list(runs if runs is not None else default_runs()), RUNS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        if name in ("order_book", "component_receipts"):
            rows = [(*r[:-1], None if r[-1] is None else float(r[-1])) for r in rows]
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


# The hand-worked case: a calendar gap (W03), a supply-only week (W05), all three
# bottleneck labels, a shared tier with a stranded unit, FIFO by id within a week,
# and a customer (Delta) missing from the master.
FIXTURE_TIERS = [("Alpha", 1, "Cloud"), ("Beta", 2, "Auto"), ("Gamma", 2, "Auto")]
FIXTURE_ORDERS = [
    ("2026-W01", "2026-01-01", "O-01", "Alpha", "Advanced_Chip", 10),
    ("2026-W01", "2026-01-02", "O-02", "Beta", "Advanced_Chip", 20),
    ("2026-W02", "2026-01-05", "O-04", "Gamma", "Advanced_Chip", 15),
    ("2026-W02", "2026-01-06", "O-03", "Gamma", "Advanced_Chip", 10),
    ("2026-W04", "2026-01-19", "O-05", "Alpha", "Advanced_Chip", 20),
    ("2026-W04", "2026-01-20", "O-06", "Beta", "Advanced_Chip", 25),
    ("2026-W04", "2026-01-21", "O-07", "Delta", "Advanced_Chip", 5),
]
FIXTURE_SUPPLY = [
    ("2026-W01", "1/1/26", "Subcomponent_1", 60),
    ("2026-W01", "1/1/26", "Subcomponent_2", 55),
    ("2026-W02", "1/5/26", "Subcomponent_1", 5),
    ("2026-W02", "1/5/26", "Subcomponent_2", 5),
    ("2026-W04", "1/19/26", "Subcomponent_2", 10),
    ("2026-W05", "1/26/26", "Subcomponent_1", 20),
    ("2026-W05", "1/26/26", "Subcomponent_2", 5),
]


def fixture_events():
    """The hand-worked case as a dated planning feed (A, B supply; C demand)."""
    out = []
    for week, date, _, _, _, q in FIXTURE_ORDERS:
        out.append((dt.datetime.fromisoformat(date + "T10:00:00"), "C", float(q)))
    for week, date, product, q in FIXTURE_SUPPLY:
        m, d, y = (int(x) for x in date.split("/"))
        out.append((dt.datetime(2000 + y, m, d, 9), "A" if product.endswith("1") else "B", float(q)))
    return out
