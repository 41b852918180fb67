"""Extract snapshots as files: find the newest one, read CSV extracts, write new snapshots.

Extract files are named ``<table>_<yyyyMMdd_HHmmss>`` (``.csv`` files, or
folders written by Spark). The newest one is chosen by the stamp in its name,
never by file times, which copying changes. A folder counts only when its
``_SUCCESS`` marker shows that the job writing it finished.

CSV extracts are read with a header, every column as text, and brought to the
shape of the raw tables (``source_file`` plus the extract's columns, quantity
as double, and its text), so the same validation as for the raw tables applies.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from allotment.functions.quantities import parsed_quantity
from allotment.functions.stamps import STAMP_REGEX
from allotment.sources.sinks import (
    create_marker,
    exists,
    is_complete,
    is_file,
    list_names,
    remove_marker,
    write_folder_atomically,
)

DEMAND_COLUMNS = ["week", "delivery_date", "order_id", "Customer", "product_type", "quantity"]
SUPPLY_COLUMNS = ["week", "delivery_date", "product_type", "quantity"]
TIER_COLUMNS = ["Customer", "Priority", "Segment"]
QUANTITY_TEXT = "quantity_text"

# Marks a run stamp whose snapshots are being put in place; readers skip it while the mark is there.
PENDING = "_pending_"

# CSV files keep text exactly: quotes inside a quoted field are doubled, and white space is never trimmed.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def snapshot_names(spark: SparkSession, directory: str, table_name: str) -> list[str]:
    """Complete snapshots of a table in a folder, newest stamp first."""
    pattern = re.compile(rf"^{re.escape(table_name)}_{STAMP_REGEX}(\.csv)?$")
    found = []
    names = list_names(spark, directory)
    for name in names:
        m = pattern.match(name)
        if not m or f"{PENDING}{m.group(1)}" in names:
            continue
        path = f"{directory.rstrip('/')}/{name}"
        if is_complete(spark, path) or name.endswith(".csv") and is_file(spark, path):
            found.append((m.group(1), name))
    return [name for _, name in sorted(found, reverse=True)]


def latest_snapshot_path(spark: SparkSession, directory: str, table_name: str) -> str:
    """Path of the newest complete snapshot; ``FileNotFoundError`` when there is none."""
    names = snapshot_names(spark, directory, table_name)
    if not names:
        raise FileNotFoundError(f"no snapshot {table_name}_* in {directory}")
    return f"{directory.rstrip('/')}/{names[0]}"


def _read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    raw = spark.read.options(**CSV_OPTIONS).csv(path)
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    return raw.select(*columns)


def _quantity() -> list[Column]:
    """The quantity as a number, and its text for rows that are set aside."""
    return [parsed_quantity(F.col("quantity")).alias("quantity"), F.col("quantity").alias(QUANTITY_TEXT)]


def read_demand_csv(spark: SparkSession, path: str) -> DataFrame:
    """A demand CSV extract shaped like ``order_book`` rows."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    rows = _read_csv(spark, path, DEMAND_COLUMNS)
    return rows.select(
        F.lit(name).alias("source_file"), *DEMAND_COLUMNS[:-1], *_quantity()
    )


def read_supply_csv(spark: SparkSession, path: str) -> DataFrame:
    """A supply CSV extract shaped like ``component_receipts`` rows."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    rows = _read_csv(spark, path, SUPPLY_COLUMNS)
    return rows.select(
        F.lit(name).alias("source_file"), *SUPPLY_COLUMNS[:-1], *_quantity()
    )


def read_customer_tiers_csv(spark: SparkSession, path: str) -> DataFrame:
    """The customer master CSV shaped like ``customer_tiers`` rows."""
    rows = _read_csv(spark, path, TIER_COLUMNS)
    return rows.select("Customer", F.col("Priority").try_cast("int").alias("Priority"), "Segment")


def write_snapshot(df: DataFrame, directory: str, table_name: str, stamp: str, fmt: str = "csv") -> str:
    """Write rows as snapshot ``<table>_<stamp>`` (a folder), complete before it becomes visible."""
    options = CSV_OPTIONS if fmt == "csv" else {}
    if exists(df.sparkSession, f"{directory.rstrip('/')}/{table_name}_{stamp}"):
        raise FileExistsError(f"snapshot {table_name}_{stamp} already exists in {directory}")
    return write_folder_atomically(df, directory, f"{table_name}_{stamp}", fmt, options)


def write_snapshots(tables: dict[str, DataFrame], directory: str, stamp: str, fmt: str = "csv") -> dict[str, str]:
    """Write several tables as snapshots of one run; returns their paths. Readers see all of them or none.

    A mark made before the first snapshot is removed after the last, so what a stopped run leaves is never read.
    """
    spark = next(iter(tables.values())).sparkSession
    mark = f"{directory.rstrip('/')}/{PENDING}{stamp}"
    create_marker(spark, mark)
    paths = {name: write_snapshot(df, directory, name, stamp, fmt) for name, df in tables.items()}
    remove_marker(spark, mark)
    return paths
