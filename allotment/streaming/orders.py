"""Streaming jobs over order extract rows.

``order intake`` keeps one copy of each distinct raw row with its copy count.
Each micro-batch writes the counts of its own rows as a version named by the
batch, and readers add them up. No state is kept between batches, and a
replayed batch replaces its version, so it is never counted twice.

``tier demand`` counts only valid rows of the newest finished demand extract
(resolved from the catalog when the stream starts) and looks the customer up
in the clean master, a static table joined to each micro-batch.

``late rows`` compares every batch with the greatest valid week of the
batches before it: a row whose week is earlier arrived late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotment.functions.calendar import is_week_label
from allotment.plans.ingest import ORDER_BOOK_COLUMNS
from allotment.plans.inputs import ErpRun
from allotment.session import dealt, job_folder
from allotment.sources.ingest import demand_reason, typed_orders
from allotment.sources.master import with_tiers
from allotment.sources.sinks import is_complete, list_names, read_current, write_version
from allotment.sources.tables import ORDER_BOOK
from allotment.streaming.feeds import batch_version, run_available, table_stream


def read_batch_versions(spark: SparkSession, root: str) -> DataFrame | None:
    """All complete batch versions of a table, with the version name as ``_version``."""
    names = sorted(n for n in list_names(spark, root) if n.startswith("v=") and is_complete(spark, f"{root}/{n}"))
    if not names:
        return None
    paths = [f"{root.rstrip('/')}/{n}" for n in names]
    rows = spark.read.option("basePath", root).parquet(*paths)
    return rows.withColumn("_version", F.lpad(F.col("v").cast("string"), len(batch_version(0)), "0")).drop("v")


def run_order_intake(
    spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> str:
    """Stream order rows into the distinct-row table; returns its root.

    Few rows repeat, so they are dealt out first and counted once, instead of also being held for a count in each task
    that reads them. All text columns together decide where a row goes.
    """
    root = f"{out_dir.rstrip('/')}/intake"
    rows = table_stream(spark, data_dir, ORDER_BOOK, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        counted = dealt(batch, *[c for c in ORDER_BOOK_COLUMNS if c != "quantity"]).groupBy(*ORDER_BOOK_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        write_version(counted, root, batch_version(batch_id))

    run_available(rows, write, f"{out_dir.rstrip('/')}/_checkpoints/intake", output_mode="append")
    return root


def current_intake(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct raw row, its copies in all batches; a single batch already has each row once."""
    versions = read_batch_versions(spark, root)
    if versions is None:
        return spark.createDataFrame([], read_table_schema_with_copies())
    if sum(is_complete(spark, f"{root}/{name}") for name in list_names(spark, root)) == 1:
        return versions.select(*ORDER_BOOK_COLUMNS, "copies")
    return versions.groupBy(*ORDER_BOOK_COLUMNS).agg(F.sum("copies").alias("copies"))


def read_table_schema_with_copies() -> str:
    return (
        "source_file string, week string, delivery_date string, order_id string, Customer string, "
        "product_type string, quantity double, copies bigint"
    )


def stream_order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw order rows with their copy counts, taken in as a stream."""
    out = job_folder(spark, "order_intake")
    return current_intake(spark, run_order_intake(spark, data_dir, out))


def run_tier_demand(
    spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> dict[str, str]:
    """Stream ordered units per (priority, week) of the newest finished demand extract."""
    out = out_dir.rstrip("/")
    roots = {"demand": f"{out}/tier_demand", "quarantine": f"{out}/quarantine"}
    run = ErpRun(spark, data_dir)
    rows = table_stream(spark, data_dir, ORDER_BOOK, max_files_per_trigger).where(
        F.col("source_file") == F.lit(run.demand_file)
    )
    tiered = with_tiers(typed_orders(rows), run.master)
    per_tier = tiered.groupBy("priority", "week").agg(F.sum("quantity").cast("bigint").alias("quantity"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, roots["demand"], batch_version(batch_id))

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, roots["quarantine"], batch_version(batch_id))

    run_available(per_tier, write, f"{out}/_checkpoints/tier_demand", output_mode="complete")
    invalid = rows.withColumn("reason", demand_reason()).where(F.col("reason").isNotNull())
    run_available(invalid, quarantine, f"{out}/_checkpoints/quarantine", output_mode="append")
    return roots


def stream_tier_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running ordered units per tier and week, fed as a stream; final state equals the batch job."""
    roots = run_tier_demand(spark, data_dir, job_folder(spark, "tier_demand_stream"))
    return read_current(spark, roots["demand"])


def run_late_rows(
    spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> str:
    """Stream order rows and log, per batch, how many arrived behind the high-water week."""
    root = f"{out_dir.rstrip('/')}/late_rows"
    rows = table_stream(spark, data_dir, ORDER_BOOK, max_files_per_trigger).where(is_week_label(F.col("week")))

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        names = sorted(n for n in list_names(session, root) if n.startswith("v=") and n[2:] < batch_version(batch_id))
        last = next((n for n in reversed(names) if is_complete(session, f"{root}/{n}")), None)
        high_water = session.read.parquet(f"{root}/{last}").first()["high_water"] if last else None
        hw = F.lit(high_water).cast("string")
        stats = batch.agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count(F.when(hw.isNotNull() & (F.col("week") < hw), F.lit(1))).cast("bigint").alias("late_rows"),
            F.max("week").alias("batch_max_week"),
        ).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            "rows",
            "late_rows",
            hw.alias("high_water_before"),
            F.greatest(hw, F.col("batch_max_week")).alias("high_water"),
        )
        write_version(stats, root, batch_version(batch_id))

    run_available(rows, write, f"{out_dir.rstrip('/')}/_checkpoints/late_rows", output_mode="append")
    return root


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch: rows, rows later than the high-water week of earlier batches, and that week."""
    root = run_late_rows(spark, data_dir, job_folder(spark, "late_rows"))
    versions = read_batch_versions(spark, root)
    return versions.drop("_version")
