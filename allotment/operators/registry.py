"""An order registry kept by upserting full demand extracts in run order.

Per order id the registry holds the first and last run stamp in which it
appeared, how many extracts held it, and how many different rows carried it in
the last one (above 1 flags an id shared by different orders).

Applying extracts one at a time with :func:`upsert` gives the same table as
:func:`registry_from_extracts` over all of them at once, and applying an
extract that is already in the registry changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGISTRY_COLUMNS = ["order_id", "first_seen", "last_seen", "extracts", "rows_in_last"]


def extract_summary(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per (order_id, stamp): the number of different raw rows (all columns, nulls equal)."""
    distinct_rows = raw.select(*columns, "stamp").distinct()
    return distinct_rows.groupBy("order_id", "stamp").agg(F.count(F.lit(1)).cast("int").alias("rows"))


def registry_from_extracts(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The registry over raw rows of several extracts, each row carrying its file's ``stamp``."""
    per_extract = extract_summary(raw, columns)
    return per_extract.groupBy("order_id").agg(
        F.min("stamp").alias("first_seen"),
        F.max("stamp").alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("extracts"),
        F.max_by("rows", "stamp").cast("int").alias("rows_in_last"),
    )


def upsert(registry: DataFrame, summary: DataFrame, stamp: str) -> DataFrame:
    """Merge one extract's :func:`extract_summary` (all rows of run ``stamp``) into the registry.

    Extracts may be merged in any order, each of them once. An id whose first or last run is ``stamp`` has
    already been merged and keeps its entry; the caller keeps account of the runs in between.
    """
    new = summary.select("order_id", F.col("rows").alias("new_rows"))
    merged = registry.join(new, "order_id", "full_outer")
    added = F.col("new_rows").isNotNull() & ~F.coalesce(
        (F.col("first_seen") == F.lit(stamp)) | (F.col("last_seen") == F.lit(stamp)), F.lit(False)
    )
    latest = F.col("last_seen").isNull() | (F.col("last_seen") < F.lit(stamp))
    return merged.select(
        "order_id",
        F.when(added, F.least("first_seen", F.lit(stamp))).otherwise(F.col("first_seen")).alias("first_seen"),
        F.when(added, F.greatest("last_seen", F.lit(stamp))).otherwise(F.col("last_seen")).alias("last_seen"),
        (F.coalesce("extracts", F.lit(0)) + F.when(added, 1).otherwise(0)).cast("int").alias("extracts"),
        F.when(added & latest, F.col("new_rows")).otherwise(F.col("rows_in_last")).cast("int").alias("rows_in_last"),
    )
