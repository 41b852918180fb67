"""Streaming views of the dated planning feed.

Valid events are aggregated per week in Spark's state store (one row per
week, so the state stays small however long the feed runs). After every
micro-batch the complete weekly balance is handed to the same operators as
the batch jobs, and the results replace the previous version of each output.
Invalid events (no time; no, a negative or an unusable quantity) are appended to a
quarantine table by a second query on the same feed.

Shortage alerts are kept the same way from daily totals. Late events can move or
undo an alert, so the table remembers every alert ever raised, the batch that first
raised it and whether it still holds. A batch tells planners only what it raised
first, and one that is run again after a stop raises the same alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotment.operators.commit import commit_summary, shortage_changes
from allotment.operators.weekly import planning_balance
from allotment.plans.planning import event_reason, typed_events
from allotment.session import job_folder
from allotment.sources.sinks import read_current, version_before, write_version
from allotment.sources.tables import PLANNING_EVENTS
from allotment.streaming.feeds import batch_version, run_available, table_stream


def run_planning_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> dict[str, str]:
    """Keep ``balance``, ``summary`` and ``shortages`` current from the planning feed.

    Returns the roots of the versioned output tables.
    """
    out = out_dir.rstrip("/")
    roots = {name: f"{out}/{name}" for name in ("balance", "summary", "shortages", "quarantine")}
    events = table_stream(spark, data_dir, PLANNING_EVENTS, max_files_per_trigger)
    weekly = planning_balance(typed_events(events))

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        balance_path = write_version(batch, roots["balance"], version)
        balance = batch.sparkSession.read.parquet(balance_path)
        summary = commit_summary(balance, supply_a="a", supply_b="b", demand="c")
        summary_path = write_version(summary, roots["summary"], version)
        short = batch.sparkSession.read.parquet(summary_path).where(F.col("is_short"))
        write_version(short.select("week", "backlog", "primary_constraint"), roots["shortages"], version)

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, roots["quarantine"], batch_version(batch_id))

    run_available(weekly, publish, f"{out}/_checkpoints/weekly", output_mode="complete")
    run_available(invalid_events(events), quarantine, f"{out}/_checkpoints/quarantine", output_mode="append")
    return roots


def invalid_events(events: DataFrame) -> DataFrame:
    return events.withColumn("reason", event_reason()).where(F.col("reason").isNotNull())


def run_shortage_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> dict[str, str]:
    """Keep ``alerts`` current from the planning feed: component, day, alert, balance, first_batch, holds.

    The alerts to send after batch n are those with ``first_batch`` n; one that late events undo stays with
    ``holds`` false, and isn't raised again should it return. Returns the roots of the versioned output tables.
    """
    out = out_dir.rstrip("/")
    roots = {name: f"{out}/{name}" for name in ("alerts", "quarantine")}
    events = table_stream(spark, data_dir, PLANNING_EVENTS, max_files_per_trigger)
    days = typed_events(events, "delivery_date").withColumn("week", F.to_date("delivery_date"))
    daily = planning_balance(days).withColumnRenamed("week", "day")

    def publish(batch: DataFrame, batch_id: int) -> None:
        version, session = batch_version(batch_id), batch.sparkSession
        now = shortage_changes(batch).withColumn("holds", F.lit(True))
        before = version_before(session, roots["alerts"], version)
        if before:
            known = session.read.parquet(before).select("component", "day", "alert", "first_batch", "balance")
            known = known.withColumnRenamed("balance", "last_balance")
            now = now.join(known, ["component", "day", "alert"], "full").withColumn(
                "balance", F.coalesce("balance", "last_balance")
            )
        else:
            now = now.withColumn("first_batch", F.lit(None).cast("bigint"))
        alerts = now.select(
            "component",
            "day",
            "alert",
            "balance",
            F.coalesce("first_batch", F.lit(batch_id).cast("bigint")).alias("first_batch"),
            F.coalesce("holds", F.lit(False)).alias("holds"),
        )
        write_version(alerts, roots["alerts"], version)

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, roots["quarantine"], batch_version(batch_id))

    run_available(daily, publish, f"{out}/_checkpoints/alerts", output_mode="complete")
    run_available(invalid_events(events), quarantine, f"{out}/_checkpoints/quarantine", output_mode="append")
    return roots


def stream_shortage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a component fell behind demand or caught up, as of the last batch."""
    roots = run_shortage_alerts(spark, data_dir, job_folder(spark, "shortage_alerts"))
    return read_current(spark, roots["alerts"]).where("holds").select("component", "day", "alert", "balance")


def _final(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    roots = run_planning_stream(spark, data_dir, job_folder(spark, "planning_stream"))
    return read_current(spark, roots[table])


def stream_planning_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly A, B, C and other units of the planning feed, kept by a streaming aggregation."""
    return _final(spark, data_dir, "balance").select("week", "a", "b", "c", "other")


def stream_commit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commit summary of the planning feed, replaced after every micro-batch."""
    return _final(spark, data_dir, "summary")


def stream_shortage_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planning weeks whose cumulative commit is behind cumulative demand, as of the last batch."""
    return _final(spark, data_dir, "shortages")


# DuckDB statement of the alerts, used as an independent check.
STREAM_SHORTAGE_ALERTS_SQL = """WITH
events AS (SELECT delivery_date::DATE AS day, product_type, trunc(quantity)::BIGINT AS quantity
           FROM planning_events WHERE delivery_date IS NOT NULL AND quantity >= 0),
balances AS (
  SELECT component, day, (SELECT coalesce(sum(CASE product_type WHEN component THEN quantity WHEN 'C' THEN -quantity END), 0)
                          FROM events e WHERE e.day <= d.day)::BIGINT AS balance
  FROM (SELECT DISTINCT day FROM events) d, (VALUES ('A'), ('B')) c(component))
SELECT component, day, CASE WHEN balance < 0 THEN 'short' ELSE 'recovered' END AS alert, balance
FROM balances
QUALIFY (balance < 0) != coalesce(lag(balance < 0) OVER (PARTITION BY component ORDER BY day), false)"""
