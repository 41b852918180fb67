"""Repair of raw order rows: spellings mapped, missing weeks derived, repeats merged.

Order ids and week labels are put in upper case, a missing or malformed week is taken
from the delivery date, product names lose white space at their edges, and a customer
that the clean master lacks gets the one master name that differs only in case or edge
white space. Rows that still break a rule of the ingest are set aside with it as reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allotment.functions.calendar import is_week_label, iso_week_label, parse_delivery_date
from allotment.functions.quantities import truncate_quantity
from allotment.session import dealt
from allotment.sources.ingest import ORDER_COLUMNS, demand_reason
from allotment.sources.master import normalized_name, strip_edges, unique_spellings


def intended_names(customers: DataFrame, master: DataFrame) -> DataFrame:
    """``Customer`` and ``intended`` master name of the customers that are only spelled differently there."""
    unknown = customers.select("Customer").distinct().join(
        master.select(F.col("customer_name").alias("Customer")), "Customer", "left_anti"
    )
    keyed = unknown.withColumn("key", normalized_name(F.col("Customer")))
    return keyed.join(unique_spellings(master), "key").select("Customer", F.col("candidate").alias("intended"))


def repaired_rows(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Every raw order row with its repaired columns, whether text was ``altered``, and a ``reason`` if beyond repair.

    Names are looked up once per customer; only the respelled ones are joined to the order rows. The join keeps the
    respelled names in memory and never sorts the order rows, however many of them one customer has.
    """
    label = F.upper("week")
    week = F.when(is_week_label(label), label).when(F.col("date").isNotNull(), iso_week_label(F.col("date")))
    repaired = raw.join(intended_names(raw, master).hint("shuffle_hash"), "Customer", "left").withColumn(
        "date", parse_delivery_date(F.col("delivery_date"))
    ).select(
        F.struct("order_id", "week", "Customer", "product_type").alias("before"),
        F.upper("order_id").alias("order_id"),
        week.alias("week"),
        F.coalesce("intended", "Customer").alias("Customer"),
        strip_edges(F.col("product_type")).alias("product_type"),
        F.col("date").alias("delivery_date"),
        "quantity",
    )
    after = F.struct("order_id", "week", "Customer", "product_type")
    return repaired.withColumn("altered", ~F.col("before").eqNullSafe(after)).withColumn("reason", demand_reason())


def merged_orders(repaired: DataFrame) -> DataFrame:
    """One row per distinct repaired order with its ``copies`` and how many of them were ``altered``.

    Few orders repeat, so counting them before they are dealt out would only hold all rows of a task in memory.
    """
    kept = repaired.where(F.col("reason").isNull()).withColumnRenamed("Customer", "customer_name")
    whole = kept.withColumn("quantity", truncate_quantity(F.col("quantity")))
    return dealt(whole, *ORDER_COLUMNS).groupBy(*ORDER_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.count(F.when(F.col("altered"), 1)).alias("altered")
    )
