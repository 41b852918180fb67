"""Order-level records: history of the order book, its repair, and the deliveries behind each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotment.operators.history import order_versions, validity_periods
from allotment.operators.pegging import peg_orders
from allotment.plans.inputs import ERP_INPUTS_SQL, ErpRun
from allotment.sources import extracts
from allotment.sources.extracts import DEMAND
from allotment.sources.ingest import ORDER_COLUMNS, demand_reason, typed_order_columns
from allotment.sources.repair import merged_orders, repaired_rows


def typed_with_stamp(raw: DataFrame) -> DataFrame:
    """Valid rows of one or more demand extracts as typed orders, each with its extract's ``stamp``."""
    return raw.where(demand_reason().isNull()).select(*typed_order_columns(), "stamp")


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order over all finished demand extracts, with the period it was in force."""
    rows = extracts.finished_rows(spark, data_dir, DEMAND).where(F.col("stamp").isNotNull())
    stamps = extracts.finished_stamps(spark, data_dir, DEMAND)
    return validity_periods(order_versions(typed_with_stamp(rows), ORDER_COLUMNS), list(stamps), ORDER_COLUMNS)


def repair_order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest demand extract with spellings mapped, missing weeks derived and repeats merged into one row."""
    run = ErpRun(spark, data_dir)
    return merged_orders(repaired_rows(run.raw_orders, run.master))


def order_supply_pegging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component delivery weeks that build each allocated order, with their units."""
    run = ErpRun(spark, data_dir)
    return peg_orders(run.base.report(), run.supply, run.base.components)


# DuckDB statements of the same results, used as independent checks.
_DATE = "coalesce(try_strptime(delivery_date, '%Y-%m-%d'), try_strptime(delivery_date, '%m/%d/%y'))::DATE"

ORDER_HISTORY_SQL = f"""WITH
files AS (
  SELECT *, row_number() OVER (ORDER BY stamp) AS n, lead(stamp) OVER (ORDER BY stamp) AS following
  FROM (SELECT file_name, regexp_extract(file_name, '(\\d{{8}}_\\d{{6}})', 1) AS stamp
        FROM extract_runs WHERE table_name = 'demand_data' AND finished)),
held AS (
  SELECT DISTINCT week, {_DATE} AS delivery_date, order_id, Customer AS customer_name, product_type,
         trunc(quantity)::BIGINT AS quantity, n
  FROM order_book JOIN files ON source_file = file_name
  WHERE Customer IS NOT NULL AND regexp_full_match(week, '\\d{{4}}-W\\d{{2}}') AND quantity >= 0),
runs AS (
  SELECT *, n - row_number() OVER (
    PARTITION BY week, delivery_date, order_id, customer_name, product_type, quantity ORDER BY n) AS run
  FROM held),
spans AS (SELECT * EXCLUDE (n, run), min(n) AS first, max(n) AS last FROM runs GROUP BY 1, 2, 3, 4, 5, 6, run)
SELECT s.* EXCLUDE (first, last), a.stamp AS valid_from, b.following AS valid_to
FROM spans s JOIN files a ON a.n = first JOIN files b ON b.n = last"""

REPAIR_ORDER_BOOK_SQL = ERP_INPUTS_SQL.rstrip() + f""",
spelled AS (
  SELECT lower(regexp_replace(customer_name, '^\\s+|\\s+$', '', 'g')) AS key, min(customer_name) AS intended
  FROM master GROUP BY 1 HAVING count(*) = 1),
repaired AS (
  SELECT r.week AS old_week, r.order_id AS old_id, r.Customer AS old_name, r.product_type AS old_product, r.quantity,
         CASE WHEN regexp_full_match(upper(r.week), '\\d{{4}}-W\\d{{2}}') THEN upper(r.week)
              ELSE strftime({_DATE}, '%G-W%V') END AS week,
         {_DATE} AS delivery_date, upper(r.order_id) AS order_id,
         CASE WHEN m.customer_name IS NULL THEN coalesce(s.intended, r.Customer) ELSE r.Customer END AS customer_name,
         regexp_replace(r.product_type, '^\\s+|\\s+$', '', 'g') AS product_type
  FROM raw_orders r LEFT JOIN master m ON m.customer_name = r.Customer
  LEFT JOIN spelled s ON s.key = lower(regexp_replace(r.Customer, '^\\s+|\\s+$', '', 'g')))
SELECT week, delivery_date, order_id, customer_name, product_type, trunc(quantity)::BIGINT AS quantity,
       count(*) AS copies,
       count(*) FILTER (WHERE old_week IS DISTINCT FROM week OR old_id IS DISTINCT FROM order_id
         OR old_name IS DISTINCT FROM customer_name OR old_product IS DISTINCT FROM product_type) AS altered
FROM repaired WHERE week IS NOT NULL AND customer_name IS NOT NULL AND quantity >= 0
GROUP BY 1, 2, 3, 4, 5, 6"""

ORDER_SUPPLY_PEGGING_SQL = ERP_INPUTS_SQL.rstrip() + """,
shipped AS (
  SELECT *, sum(allocated_qty) OVER (
    ORDER BY priority, week, order_id, customer_name, quantity, allocated_qty ROWS UNBOUNDED PRECEDING) AS upto
  FROM report WHERE allocated_qty > 0),
received AS (
  SELECT product_type AS component, week AS supply_week, sum(quantity) AS units,
         sum(sum(quantity)) OVER (PARTITION BY product_type ORDER BY week) AS upto
  FROM supply WHERE product_type IN ('Subcomponent_1', 'Subcomponent_2') GROUP BY 1, 2)
SELECT priority, week, order_id, customer_name, component, supply_week,
       (least(s.upto, r.upto) - greatest(s.upto - allocated_qty, r.upto - units))::BIGINT AS units
FROM shipped s JOIN received r ON s.upto - allocated_qty < r.upto AND s.upto > r.upto - units"""
