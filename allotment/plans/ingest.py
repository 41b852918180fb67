"""Extract selection, validated ingest, the customer master and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotment.functions.calendar import iso_week_label, parse_delivery_date
from allotment.functions.quantities import truncate_quantity
from allotment.functions.stamps import stamp_of, stamp_timestamp
from allotment.plans.inputs import ERP_INPUTS_SQL, ErpRun, latest_file_sql
from allotment.sources import extracts
from allotment.sources.extracts import DEMAND, SUPPLY
from allotment.sources.ingest import rejected
from allotment.sources.master import conflicting_rows, normalized_name, unique_spellings
from allotment.sources.snapshots import QUANTITY_TEXT
from allotment.sources.tables import COMPONENT_RECEIPTS, CUSTOMER_TIERS, ORDER_BOOK, read_table

ORDER_BOOK_COLUMNS = ["source_file", "week", "delivery_date", "order_id", "Customer", "product_type", "quantity"]
RECEIPT_COLUMNS = ["source_file", "week", "delivery_date", "product_type", "quantity"]


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """table_name, file_name: the newest finished extract per table (by the stamp in its name)."""
    return extracts.latest_snapshot(spark, data_dir)


def ingest_demand_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order rows of the newest finished demand extract; invalid rows are left out."""
    return ErpRun(spark, data_dir).orders


def ingest_supply_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed delivery rows of the newest finished supply extract; invalid rows are left out."""
    return ErpRun(spark, data_dir).supply


def refresh_customer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean customer master: one row per non-conflicting customer."""
    return ErpRun(spark, data_dir).master


def quarantined_rows(run: ErpRun) -> DataFrame:
    """Every rejected raw row as (source_table, reason, row), the row kept as JSON text."""

    def tagged(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
        if QUANTITY_TEXT in df.columns:  # rows of CSV files keep what they said
            df = df.withColumn("quantity", F.coalesce(QUANTITY_TEXT, F.col("quantity").cast("string")))
        return df.select(
            F.lit(table).alias("source_table"),
            "reason",
            F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row"),
        )

    return (
        tagged(rejected(run.classified_orders), ORDER_BOOK, ORDER_BOOK_COLUMNS)
        .unionByName(tagged(rejected(run.classified_supply), COMPONENT_RECEIPTS, RECEIPT_COLUMNS))
        .unionByName(tagged(conflicting_rows(run.tiers_raw), CUSTOMER_TIERS, ["Customer", "Priority", "Segment"]))
    )


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw rows per (source_table, reason), repeats counted."""
    rows = quarantined_rows(ErpRun(spark, data_dir))
    return rows.groupBy("source_table", "reason").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw = valid + quarantined for each chosen extract, with the units of the valid rows."""
    run = ErpRun(spark, data_dir)

    def counts(classified: DataFrame, table: str, file_name: str) -> DataFrame:
        valid = F.col("reason").isNull()
        return classified.agg(
            F.count(F.lit(1)).cast("bigint").alias("raw"),
            F.count(F.when(valid, F.lit(1))).cast("bigint").alias("valid"),
            F.count(F.when(~valid, F.lit(1))).cast("bigint").alias("quarantined"),
            F.coalesce(F.sum(F.when(valid, truncate_quantity(F.col("quantity")))), F.lit(0))
            .cast("bigint")
            .alias("units"),
        ).select(F.lit(table).alias("source_table"), F.lit(file_name).alias("file_name"), "*")

    return counts(run.classified_orders, ORDER_BOOK, run.demand_file).unionByName(
        counts(run.classified_supply, COMPONENT_RECEIPTS, run.supply_file)
    )


def snapshot_pairing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the chosen supply and demand extracts come from the same extract run day."""
    chosen = extracts.latest_snapshot(spark, data_dir)
    pair = chosen.groupBy().agg(
        F.max(F.when(F.col("table_name") == SUPPLY, F.col("file_name"))).alias("supply_file"),
        F.max(F.when(F.col("table_name") == DEMAND, F.col("file_name"))).alias("demand_file"),
    )
    stamped = pair.select(
        "supply_file",
        "demand_file",
        stamp_timestamp(stamp_of(F.col("supply_file"))).alias("supply_stamp"),
        stamp_timestamp(stamp_of(F.col("demand_file"))).alias("demand_stamp"),
    )
    # Stamps have no time zone; their difference must not depend on the session's.
    gap = F.expr("CAST(CAST(supply_stamp - demand_stamp AS INTERVAL MINUTE) AS BIGINT)")
    return stamped.select(
        "*",
        F.abs(gap).alias("gap_minutes"),
        (F.to_date("supply_stamp") == F.to_date("demand_stamp")).alias("same_day"),
    )


def _row_copies(raw: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct raw row (nulls equal) with its ``copies``."""
    return raw.groupBy(*columns).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids on two or more raw rows of the newest demand extract: exact repeats or clashes."""
    run = ErpRun(spark, data_dir)
    copies = _row_copies(run.raw_orders, ORDER_BOOK_COLUMNS)
    per_id = copies.groupBy("order_id").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.count_distinct("Customer").cast("bigint").alias("customers"),
    )
    return per_id.where(F.col("rows") >= 2).withColumn(
        "kind", F.when(F.col("distinct_rows") == 1, F.lit("repeat")).otherwise(F.lit("clash"))
    )


def extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract file: rows, distinct and repeated rows, finished flag, and whether jobs read it."""
    catalog = extracts.extract_catalog(spark, data_dir)
    chosen = extracts.ranked_finished(catalog).where(F.col("recency") == 1).select(
        "file_name", F.lit(True).alias("selected")
    )

    def profile(table: str, columns: list[str]) -> DataFrame:
        copies = _row_copies(read_table(spark, data_dir, table), columns)
        return copies.groupBy(F.col("source_file").alias("file_name")).agg(
            F.sum("copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        ).withColumn("table_name", F.lit(DEMAND if table == ORDER_BOOK else SUPPLY))

    profiles = profile(ORDER_BOOK, ORDER_BOOK_COLUMNS).unionByName(profile(COMPONENT_RECEIPTS, RECEIPT_COLUMNS))
    audited = catalog.join(profiles, ["file_name", "table_name"], "left").join(chosen, "file_name", "left")
    return audited.select(
        "file_name",
        "table_name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).cast("bigint").alias("repeated_rows"),
        "finished",
        F.coalesce("selected", F.lit(False)).alias("selected"),
    )


def week_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose recorded week label differs from the ISO week of their delivery date."""
    run = ErpRun(spark, data_dir)

    def mismatches(raw: DataFrame, table: str) -> DataFrame:
        dated = raw.select("week", parse_delivery_date(F.col("delivery_date")).alias("d")).where(
            F.col("week").isNotNull() & F.col("d").isNotNull()
        )
        labelled = dated.select(F.lit(table).alias("source_table"), "week", iso_week_label(F.col("d")).alias("derived_week"))
        return labelled.where(F.col("week") != F.col("derived_week"))

    rows = mismatches(run.raw_orders, ORDER_BOOK).unionByName(mismatches(run.raw_supply, COMPONENT_RECEIPTS))
    return rows.groupBy("source_table", "week", "derived_week").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def unmatched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order customers missing from the clean master, their volume and the master name they likely mean."""
    run = ErpRun(spark, data_dir)
    volume = run.orders.groupBy("customer_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
    ).join(run.master, "customer_name", "left_anti")
    keyed = volume.withColumn("key", normalized_name(F.col("customer_name")))
    return keyed.join(unique_spellings(run.master), "key", "left").select("customer_name", "orders", "units", "candidate")


def merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order registry after applying every finished demand extract: first and last seen per order id."""
    from allotment.operators.registry import registry_from_extracts

    raw = extracts.finished_rows(spark, data_dir, DEMAND)
    latest_stamp = stamp_of(F.lit(extracts.latest_extract(spark, data_dir, DEMAND)))
    return registry_from_extracts(raw, ORDER_BOOK_COLUMNS).withColumn(
        "is_current", F.col("last_seen") == latest_stamp
    )


# DuckDB statements of the same results, used as independent checks.
_STAMP = "regexp_extract(file_name, '(\\d{8}_\\d{6})', 1)"

LATEST_SNAPSHOT_SQL = f"""
SELECT table_name, arg_max(file_name, {_STAMP} || '|' || file_name) AS file_name
FROM extract_runs WHERE finished GROUP BY table_name"""

INGEST_DEMAND_EXTRACT_SQL = ERP_INPUTS_SQL + "SELECT * FROM orders"

INGEST_SUPPLY_EXTRACT_SQL = ERP_INPUTS_SQL + "SELECT * FROM supply"

REFRESH_CUSTOMER_TIERS_SQL = ERP_INPUTS_SQL + "SELECT * FROM master"

_REASONS_SQL = """,
order_reasons AS (
  SELECT CASE WHEN Customer IS NULL THEN 'null_customer' WHEN week IS NULL THEN 'null_week'
              WHEN NOT regexp_full_match(week, '\\d{4}-W\\d{2}') THEN 'bad_week'
              WHEN quantity IS NULL THEN 'null_quantity' WHEN quantity < 0 THEN 'negative_quantity' END AS reason,
         quantity
  FROM raw_orders),
supply_reasons AS (
  SELECT CASE WHEN week IS NULL THEN 'null_week'
              WHEN NOT regexp_full_match(week, '\\d{4}-W\\d{2}') THEN 'bad_week'
              WHEN quantity IS NULL THEN 'null_quantity' WHEN quantity < 0 THEN 'negative_quantity' END AS reason,
         quantity
  FROM raw_supply)
"""

QUARANTINE_REPORT_SQL = ERP_INPUTS_SQL + _REASONS_SQL + """
SELECT 'order_book' AS source_table, reason, count(*)::BIGINT AS rows FROM order_reasons WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'component_receipts', reason, count(*)::BIGINT FROM supply_reasons WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'customer_tiers', 'conflicting_customer', count(*)::BIGINT FROM customer_tiers
WHERE Customer IN (SELECT Customer FROM master_versions WHERE n > 1)
HAVING count(*) > 0"""

INGEST_RECONCILIATION_SQL = ERP_INPUTS_SQL + _REASONS_SQL + """
SELECT 'order_book' AS source_table, (SELECT file_name FROM demand_file) AS file_name, count(*)::BIGINT AS raw,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS valid, count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS quarantined,
       coalesce(sum(trunc(quantity)) FILTER (WHERE reason IS NULL), 0)::BIGINT AS units
FROM order_reasons
UNION ALL
SELECT 'component_receipts', (SELECT file_name FROM supply_file), count(*)::BIGINT,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT, count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT,
       coalesce(sum(trunc(quantity)) FILTER (WHERE reason IS NULL), 0)::BIGINT
FROM supply_reasons"""

SNAPSHOT_PAIRING_CHECK_SQL = f"""WITH
s AS ({latest_file_sql('supply_data')}),
d AS ({latest_file_sql('demand_data')}),
p AS (SELECT s.file_name AS supply_file, d.file_name AS demand_file,
             strptime(regexp_extract(s.file_name, '(\\d{{8}}_\\d{{6}})', 1), '%Y%m%d_%H%M%S') AS supply_stamp,
             strptime(regexp_extract(d.file_name, '(\\d{{8}}_\\d{{6}})', 1), '%Y%m%d_%H%M%S') AS demand_stamp
      FROM s, d)
SELECT *, floor(abs(epoch(supply_stamp) - epoch(demand_stamp)) / 60)::BIGINT AS gap_minutes,
       supply_stamp::DATE = demand_stamp::DATE AS same_day
FROM p"""

DUPLICATE_ORDER_IDS_SQL = ERP_INPUTS_SQL + """
SELECT order_id, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       count(DISTINCT Customer)::BIGINT AS customers,
       CASE WHEN count(*) = 1 THEN 'repeat' ELSE 'clash' END AS kind
FROM (SELECT source_file, week, delivery_date, order_id, Customer, product_type, quantity, count(*) AS copies
      FROM raw_orders GROUP BY ALL)
GROUP BY order_id HAVING sum(copies) >= 2"""

EXTRACT_AUDIT_SQL = f"""WITH
prof AS (
  SELECT source_file, sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows FROM
    (SELECT source_file, week, delivery_date, order_id, Customer, product_type, quantity, count(*) AS c
     FROM order_book GROUP BY ALL) GROUP BY source_file
  UNION ALL
  SELECT source_file, sum(c)::BIGINT, count(*)::BIGINT FROM
    (SELECT source_file, week, delivery_date, product_type, quantity, count(*) AS c
     FROM component_receipts GROUP BY ALL) GROUP BY source_file),
chosen AS (SELECT arg_max(file_name, {_STAMP} || '|' || file_name) AS file_name
           FROM extract_runs WHERE finished GROUP BY table_name)
SELECT r.file_name, r.table_name, coalesce(p.rows, 0)::BIGINT AS rows,
       coalesce(p.distinct_rows, 0)::BIGINT AS distinct_rows,
       (coalesce(p.rows, 0) - coalesce(p.distinct_rows, 0))::BIGINT AS repeated_rows,
       r.finished, r.file_name IN (SELECT file_name FROM chosen) AS selected
FROM extract_runs r LEFT JOIN prof p ON p.source_file = r.file_name"""

WEEK_LABEL_AUDIT_SQL = ERP_INPUTS_SQL + """,
dated AS (
  SELECT 'order_book' AS source_table, week,
         coalesce(try_strptime(delivery_date, '%Y-%m-%d'), try_strptime(delivery_date, '%m/%d/%y'))::DATE AS d
  FROM raw_orders
  UNION ALL
  SELECT 'component_receipts', week,
         coalesce(try_strptime(delivery_date, '%Y-%m-%d'), try_strptime(delivery_date, '%m/%d/%y'))::DATE
  FROM raw_supply)
SELECT source_table, week, strftime(d, '%G-W%V') AS derived_week, count(*)::BIGINT AS rows
FROM dated WHERE week IS NOT NULL AND d IS NOT NULL AND week <> strftime(d, '%G-W%V')
GROUP BY ALL"""

MERGE_ORDERS_SQL = f"""WITH
fin AS (SELECT file_name, {_STAMP} AS stamp FROM extract_runs WHERE table_name = 'demand_data' AND finished),
per AS (
  SELECT order_id, stamp, count(*) AS n FROM
    (SELECT DISTINCT o.*, f.stamp FROM order_book o JOIN fin f ON o.source_file = f.file_name)
  GROUP BY order_id, stamp)
SELECT order_id, min(stamp) AS first_seen, max(stamp) AS last_seen, count(*)::INT AS extracts,
       arg_max(n, stamp)::INT AS rows_in_last, max(stamp) = (SELECT max(stamp) FROM fin) AS is_current
FROM per GROUP BY order_id"""

UNMATCHED_CUSTOMERS_SQL = ERP_INPUTS_SQL + """,
norm AS (SELECT lower(regexp_replace(customer_name, '^\\s+|\\s+$', '', 'g')) AS key, count(*) AS n,
                min(customer_name) AS name FROM master GROUP BY 1)
SELECT o.customer_name, count(*)::BIGINT AS orders, sum(o.quantity)::BIGINT AS units,
       any_value(CASE WHEN n.n = 1 THEN n.name END) AS candidate
FROM orders o LEFT JOIN norm n ON n.key = lower(regexp_replace(o.customer_name, '^\\s+|\\s+$', '', 'g'))
WHERE o.customer_name NOT IN (SELECT customer_name FROM master)
GROUP BY o.customer_name"""
