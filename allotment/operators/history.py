"""Order versions over time: which extracts held each version, and so when it was in force.

A version is one distinct typed order row. For each the stamps of the extracts that
held it are kept, which can be merged extract by extract in any order, and merging an
extract again changes nothing. Periods follow from those stamps and the list of all
merged extracts, so an extract that is merged late also splits periods that it interrupts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_versions(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of each distinct row (nulls equal) and ``seen``, the ascending stamps of the extracts holding it."""
    return rows.groupBy(*columns).agg(F.array_sort(F.collect_set("stamp")).alias("seen"))


def merge_versions(stored: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The versions of two sets of extracts as one table."""
    stamps = F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen"))))
    return stored.unionByName(new).groupBy(*columns).agg(stamps.alias("seen"))


def validity_periods(versions: DataFrame, stamps: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per version and unbroken run of extracts holding it, with ``valid_from`` and ``valid_to``.

    ``stamps`` are those of all merged extracts. ``valid_to`` is the first extract without the version, null if
    the latest one still holds it.
    """
    known = F.array(*[F.lit(s) for s in sorted(stamps)]).cast("array<string>")
    places = versions.withColumn("places", F.transform("seen", lambda s: F.array_position(known, s).cast("int")))
    firsts = F.filter("places", lambda p: ~F.array_contains(F.col("places"), p - 1))
    lasts = F.filter("places", lambda p: ~F.array_contains(F.col("places"), p + 1))
    runs = F.zip_with(firsts, lasts, lambda a, b: F.struct(a.alias("first"), b.alias("last")))
    return places.select(*columns, F.explode(runs).alias("run")).select(
        *columns, F.get(known, F.col("run.first") - 1).alias("valid_from"), F.get(known, F.col("run.last")).alias("valid_to")
    )
