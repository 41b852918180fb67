"""Reading the input tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_BOOK = "order_book"
COMPONENT_RECEIPTS = "component_receipts"
CUSTOMER_TIERS = "customer_tiers"
PLANNING_EVENTS = "planning_events"
EXTRACT_RUNS = "extract_runs"


# Column layout of the input tables. Declaring it skips schema inference, which
# costs a footer-reading job per read; other tables are read with inference.
TABLE_SCHEMAS = {
    ORDER_BOOK: (
        "source_file string, week string, delivery_date string, order_id string, Customer string, "
        "product_type string, quantity double"
    ),
    COMPONENT_RECEIPTS: "source_file string, week string, delivery_date string, product_type string, quantity double",
    CUSTOMER_TIERS: "Customer string, Priority int, Segment string",
    PLANNING_EVENTS: "delivery_date timestamp_ntz, product_type string, quantity double",
    EXTRACT_RUNS: "file_name string, table_name string, modified_at timestamp_ntz, finished boolean",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one table; filters and projections applied later reach the Parquet reader."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
