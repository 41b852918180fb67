"""The extract catalog: which order and delivery extract files exist and which one a job reads.

Order and delivery data arrive as full extracts (never deltas). Several extracts
sit side by side in the raw tables, told apart by ``source_file``; the catalog
table lists every file with a ``finished`` flag. A job reads the newest
*finished* extract, ranked by the run stamp in its file name, never by the
file's modification time (copies change modification times).

The chosen file name is resolved on the driver from the catalog, which holds one
row per extract file, so that the raw tables are read with a literal
``source_file = '<name>'`` filter: Spark pushes it into the Parquet scan and,
when the raw tables are partitioned by ``source_file``, prunes every other
extract without reading it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from allotment.functions.stamps import stamp_of, stamp_text
from allotment.sources.tables import (
    COMPONENT_RECEIPTS,
    EXTRACT_RUNS,
    ORDER_BOOK,
    read_table,
)

DEMAND = "demand_data"
SUPPLY = "supply_data"

# Raw table holding the rows of each kind of extract.
RAW_TABLE_OF = {DEMAND: ORDER_BOOK, SUPPLY: COMPONENT_RECEIPTS}


def extract_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with each file's run stamp: file_name, table_name, modified_at, finished, stamp."""
    runs = read_table(spark, data_dir, EXTRACT_RUNS)
    return runs.select("file_name", "table_name", "modified_at", "finished").withColumn(
        "stamp", stamp_of(F.col("file_name"))
    )


def ranked_finished(catalog: DataFrame) -> DataFrame:
    """Finished extracts with ``recency`` 1 for the newest stamp of each table, 2 for the one before, ..."""
    w = Window.partitionBy("table_name").orderBy(F.col("stamp").desc_nulls_last(), F.col("file_name").desc())
    return catalog.where(F.col("finished")).withColumn("recency", F.row_number().over(w))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per table_name: the newest finished extract file.

    Raises ``FileNotFoundError`` when a table of the catalog has no finished file.
    """
    catalog = extract_catalog(spark, data_dir)
    chosen = ranked_finished(catalog).where(F.col("recency") == 1).select("table_name", "file_name")
    known = {r.table_name for r in catalog.select("table_name").distinct().collect()}
    found = {r.table_name for r in chosen.select("table_name").collect()}
    missing = sorted(t for t in known - found if t is not None)
    if missing:
        raise FileNotFoundError(f"no finished extract for {', '.join(missing)}")
    return chosen


def finished_by_table(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """For every table of the catalog, its finished extract files, newest stamp first (one catalog read)."""
    rows = ranked_finished(extract_catalog(spark, data_dir)).select("table_name", "file_name", "recency").collect()
    found: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r.table_name, r.recency)):
        found.setdefault(r.table_name, []).append(r.file_name)
    return found


def finished_extracts(spark: SparkSession, data_dir: str, table_name: str) -> list[str]:
    """File names of the finished extracts of one table, newest stamp first."""
    return finished_by_table(spark, data_dir).get(table_name, [])


def finished_stamps(spark: SparkSession, data_dir: str, table_name: str) -> dict[str, str]:
    """The finished extract file of each run stamp of a table; files without a stamp are left out."""
    stamped = {stamp_text(f): f for f in finished_extracts(spark, data_dir, table_name)}
    stamped.pop(None, None)
    return stamped


def latest_extract(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """The newest finished extract of a table; ``FileNotFoundError`` when there is none."""
    files = finished_extracts(spark, data_dir, table_name)
    if not files:
        raise FileNotFoundError(f"no finished extract for {table_name}")
    return files[0]


def previous_extract(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """The finished extract just before the newest one; ``FileNotFoundError`` when there is none."""
    files = finished_extracts(spark, data_dir, table_name)
    if len(files) < 2:
        raise FileNotFoundError(f"no previous finished extract for {table_name}")
    return files[1]


def extract_rows(spark: SparkSession, data_dir: str, table_name: str, file_name: str) -> DataFrame:
    """Raw rows of one extract file (the filter is pushed into the scan)."""
    raw = read_table(spark, data_dir, RAW_TABLE_OF[table_name])
    return raw.where(F.col("source_file") == F.lit(file_name))


def finished_rows(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Raw rows of every finished extract of a table, with the file's ``stamp``.

    The finished file names become a literal ``IN`` list pushed into the scan;
    the stamp is read from each row's own ``source_file``.
    """
    files = finished_extracts(spark, data_dir, table_name)
    raw = read_table(spark, data_dir, RAW_TABLE_OF[table_name])
    return raw.where(F.col("source_file").isin(files)).withColumn("stamp", stamp_of(F.col("source_file")))
