"""Jobs that write their results: snapshots, the validated tables, the report, the order registry.

Every output is written so that a reader never takes a half-written result
as finished (see :mod:`allotment.sources.sinks`), and a rerun after a stop
replaces rather than appends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotment.operators.allocation import Allocation
from allotment.operators.commit import commit_summary, component_summary
from allotment.operators.history import merge_versions, order_versions, validity_periods
from allotment.operators.registry import REGISTRY_COLUMNS, extract_summary, upsert
from allotment.plans import planning, weekly
from allotment.plans.ingest import ORDER_BOOK_COLUMNS, QUARANTINE_REPORT_SQL, quarantined_rows
from allotment.plans.inputs import ERP_INPUTS_SQL, CsvRun, ErpRun, PooledRun
from allotment.plans.orders import typed_with_stamp
from allotment.session import checkpointed, job_folder
from allotment.sources import extracts
from allotment.sources.extracts import DEMAND, SUPPLY
from allotment.sources.ingest import ORDER_COLUMNS, rejected
from allotment.sources.repair import merged_orders, repaired_rows
from allotment.sources.sinks import (
    SUCCESS,
    create_marker,
    is_complete,
    list_names,
    new_version,
    read_current,
    run_stamp,
    write_version,
)
from allotment.sources.snapshots import (
    CSV_OPTIONS,
    write_snapshots,
)
from allotment.sources.tables import PLANNING_EVENTS, read_table


def publish_snapshot_to(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the validated newest demand and supply rows as ``demand_data_<stamp>`` and ``supply_data_<stamp>``.

    Both folders share one run stamp, use the extract column layout (so they
    can be read back as extracts), and readers see both or neither. Returns
    table_name, folder, rows (rows counted from what was written).
    """
    run = ErpRun(spark, data_dir)
    stamp = run_stamp()
    written = []
    demand = run.orders.withColumnRenamed("customer_name", "Customer")
    for table, path in write_snapshots({DEMAND: demand, SUPPLY: run.supply}, out_dir, stamp, fmt).items():
        count = spark.read.format(fmt).options(**CSV_OPTIONS if fmt == "csv" else {}).load(path).count()
        written.append((table, path.rsplit("/", 1)[-1], count))
    return spark.createDataFrame(written, "table_name string, folder string, rows bigint")


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the validated newest extracts into a fresh folder of the shared work folder."""
    return publish_snapshot_to(spark, data_dir, job_folder(spark, "published"))


def run_ingest(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, str]:
    """Write the typed orders, typed supply, clean master and quarantined rows as new table versions."""
    run = ErpRun(spark, data_dir)
    root = out_root.rstrip("/")
    return {
        "orders": write_version(run.orders, f"{root}/orders"),
        "supply": write_version(run.supply, f"{root}/supply"),
        "customer_tiers": write_version(run.master, f"{root}/customer_tiers"),
        "quarantine": write_version(quarantined_rows(run), f"{root}/quarantine"),
    }


def sorted_report(allocation: Allocation) -> DataFrame:
    """The report ordered by week, priority, customer_name, then queue position (a range shuffle)."""
    rows = allocation.order_rows()
    return rows.orderBy("week", "priority", "customer_name", "position").select(*allocation.report_columns)


def run_allocation(spark: SparkSession, data_dir: str, out_root: str, fmt: str = "csv") -> str:
    """Write the ordered allocation report of the newest extracts as a new version (CSV with header by default).

    Raw rows that validation rejects are written as a new version of ``quarantine`` beside it.
    """
    return write_allocation(ErpRun(spark, data_dir), out_root, fmt)


def run_allocation_from_snapshots(
    spark: SparkSession, snapshot_dir: str, master_csv: str, out_root: str, fmt: str = "csv"
) -> str:
    """Like :func:`run_allocation`, for the newest CSV extracts of a folder and a customer master CSV."""
    return write_allocation(CsvRun(spark, snapshot_dir, master_csv), out_root, fmt)


def write_allocation(run: ErpRun, out_root: str, fmt: str) -> str:
    """Write the rejected rows and the ordered report of a run as new versions; returns the report's folder."""
    root = out_root.rstrip("/")
    write_version(quarantined_rows(run), f"{root}/quarantine")
    options = CSV_OPTIONS if fmt == "csv" else None
    return write_version(sorted_report(run.base), f"{root}/allocation_report", fmt=fmt, options=options)


def allocate_from_snapshots(spark: SparkSession, snapshot_dir: str, master_csv: str) -> DataFrame:
    """The allocation report from the newest CSV extracts of a folder and a customer master CSV."""
    return CsvRun(spark, snapshot_dir, master_csv).base.report()


def run_combined_allocation(systems: dict[str, ErpRun], out_root: str, fmt: str = "csv") -> str:
    """Like :func:`run_allocation`, for the orders and supply of several order systems in one allocation.

    A tier is then served alike whichever system took the order; ``source_table`` names that system.
    """
    return write_allocation(PooledRun(systems), out_root, fmt)


# The quantity that the manifest of a planning day adds up, for each published table that has one.
DAY_UNITS = {
    "ingest_demand_extract": "quantity",
    "ingest_supply_extract": "quantity",
    "erp_commit_summary": "commit_qty",
    "allocation_report": "allocated_qty",
}


def run_planning_day(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Validate, summarise and allocate one choice of extracts, and publish all tables as one version.

    The version holds a folder for each table and counts as complete only once the last is written, so readers
    (:func:`allotment.sources.sinks.current_version`) see all tables of a run or those of the run before.
    Returns the manifest, which is published too: table_name, rows, units, demand_file, supply_file.
    """
    run = ErpRun(spark, data_dir)
    balance = checkpointed(run.base.balance)
    tables = {
        "ingest_demand_extract": run.orders,
        "ingest_supply_extract": run.supply,
        "refresh_customer_tiers": run.master,
        "quarantine": quarantined_rows(run),
        "erp_commit_summary": commit_summary(balance, "supply_1", "supply_2"),
        "erp_component_summary": component_summary(balance, "supply_1"),
        "allocation_report": sorted_report(run.base),
    }
    folder = f"{out_root.rstrip('/')}/v={new_version()}"
    manifest = None
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}")
        units = F.coalesce(F.sum(DAY_UNITS[name]), F.lit(0)) if name in DAY_UNITS else F.lit(None)
        line = spark.read.parquet(f"{folder}/{name}").agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            units.cast("bigint").alias("units"),
            F.lit(run.demand_file).alias("demand_file"),
            F.lit(run.supply_file).alias("supply_file"),
        )
        manifest = line if manifest is None else manifest.unionByName(line)
    manifest.write.parquet(f"{folder}/manifest")
    create_marker(spark, f"{folder}/{SUCCESS}")
    return spark.read.parquet(f"{folder}/manifest")


def daily_planning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a whole planning day into a fresh folder of the shared work folder; returns its manifest."""
    return run_planning_day(spark, data_dir, job_folder(spark, "planning-day"))


def repair_orders(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, str]:
    """Write the repaired orders of the newest extract, and the rows beyond repair, as new table versions."""
    run = ErpRun(spark, data_dir)
    rows = checkpointed(repaired_rows(run.raw_orders, run.master))
    root = out_root.rstrip("/")
    return {
        "quarantine": write_version(rejected(rows), f"{root}/repair_quarantine"),
        "orders": write_version(merged_orders(rows), f"{root}/repaired_orders"),
    }


def run_planning_ingest(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, str]:
    """Write the typed planning events, ordered by week and product, and the rejected ones as new table versions."""
    events = read_table(spark, data_dir, PLANNING_EVENTS).withColumn("reason", planning.event_reason())
    valid = planning.ingest_planning_events(spark, data_dir).orderBy("week", "product_type")
    root = out_root.rstrip("/")
    return {
        "quarantine": write_version(rejected(events), f"{root}/planning_quarantine"),
        "events": write_version(valid, f"{root}/planning_events"),
    }


def apply_extracts(
    spark: SparkSession,
    data_dir: str,
    table_root: str,
    schema: str,
    merge: Callable[[DataFrame, DataFrame, str], DataFrame],
) -> tuple[DataFrame, set[str]]:
    """Merge every finished demand extract not yet applied into a stored table; returns it and all applied stamps.

    ``merge`` takes the table, the extract's raw rows with their ``stamp``, and the stamp. Each applied extract
    becomes a new version of the table, named by its number and the extract's stamp. The stamps in those names
    tell which extracts are merged, so a restart counts none twice, and an extract that finishes after a newer
    one is still merged.
    """
    root = table_root.rstrip("/")
    complete = [v for v in table_versions(spark, root) if is_complete(spark, f"{root}/{v}")]
    applied = {extracts.stamp_text(v) for v in complete}
    table = read_current(spark, root) if complete else spark.createDataFrame([], schema)
    files = extracts.finished_stamps(spark, data_dir, DEMAND)
    for number, stamp in enumerate(sorted(files.keys() - applied), len(complete) + 1):
        raw = extracts.extract_rows(spark, data_dir, DEMAND, files[stamp]).withColumn("stamp", F.lit(stamp))
        write_version(merge(table, raw, stamp), root, version=f"{number:06d}-{stamp}")
        table = read_current(spark, root)
    return table, applied | files.keys()


def merge_orders_into(spark: SparkSession, data_dir: str, registry_root: str) -> DataFrame:
    """Upsert every finished demand extract not yet applied into the stored order registry.

    Returns the registry with ``is_current``.
    """

    def merge(registry: DataFrame, raw: DataFrame, stamp: str) -> DataFrame:
        return upsert(registry, extract_summary(raw, ORDER_BOOK_COLUMNS), stamp).select(*REGISTRY_COLUMNS)

    schema = "order_id string, first_seen string, last_seen string, extracts int, rows_in_last int"
    registry, stamps = apply_extracts(spark, data_dir, registry_root, schema, merge)
    return registry.withColumn("is_current", F.col("last_seen") == F.lit(max(stamps, default=None)))


def update_order_history(spark: SparkSession, data_dir: str, history_root: str) -> DataFrame:
    """Add every finished demand extract not yet applied to the stored order versions; returns their periods."""

    def merge(versions: DataFrame, raw: DataFrame, stamp: str) -> DataFrame:
        return merge_versions(versions, order_versions(typed_with_stamp(raw), ORDER_COLUMNS), ORDER_COLUMNS)

    schema = (
        "week string, delivery_date date, order_id string, customer_name string, product_type string, "
        "quantity bigint, seen array<string>"
    )
    versions, stamps = apply_extracts(spark, data_dir, history_root, schema, merge)
    return validity_periods(versions, list(stamps), ORDER_COLUMNS)


def table_versions(spark: SparkSession, table_root: str) -> list[str]:
    return sorted(n for n in list_names(spark, table_root) if n.startswith("v="))


def run_summaries(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, str]:
    """Write the weekly summary tables (planning feed and ERP extracts) as new table versions."""
    root = out_root.rstrip("/")
    tables = {
        "commit_summary": planning.commit_summary(spark, data_dir),
        "component_summary": planning.component_summary(spark, data_dir),
        "erp_commit_summary": weekly.erp_commit_summary(spark, data_dir),
        "erp_component_summary": weekly.erp_component_summary(spark, data_dir),
    }
    return {name: write_version(df.orderBy("week"), f"{root}/{name}") for name, df in tables.items()}


# DuckDB statement of the manifest, used as an independent check.
DAILY_PLANNING_RUN_SQL = (
    ERP_INPUTS_SQL
    + weekly.summary_sql("balance", "supply_1", "supply_2", "demand")
    + f""", published AS (
  SELECT 'ingest_demand_extract' AS table_name, count(*) AS rows, coalesce(sum(quantity), 0) AS units FROM orders
  UNION ALL SELECT 'ingest_supply_extract', count(*), coalesce(sum(quantity), 0) FROM supply
  UNION ALL SELECT 'refresh_customer_tiers', count(*), NULL FROM master
  UNION ALL SELECT 'quarantine', coalesce(sum(rows), 0), NULL FROM ({QUARANTINE_REPORT_SQL})
  UNION ALL SELECT 'erp_commit_summary', count(*), coalesce(sum(commit_qty), 0) FROM summary
  UNION ALL SELECT 'erp_component_summary', count(*), NULL FROM summary
  UNION ALL SELECT 'allocation_report', count(*), coalesce(sum(allocated_qty), 0) FROM report)
SELECT table_name, rows::BIGINT AS rows, units::BIGINT AS units, (SELECT file_name FROM demand_file) AS demand_file,
       (SELECT file_name FROM supply_file) AS supply_file
FROM published"""
)
