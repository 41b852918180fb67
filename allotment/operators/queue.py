"""Skew-safe running totals along per-group queues.

The allocation pours each customer's pool into that customer's orders in queue
order, which needs, for every order row, the units of the orders ahead of it.
A window partitioned by customer would sort each customer's queue in a single
task; a customer holding a third of all rows would then hold up the whole job.

Instead the queues are cut into contiguous *chunks* by range partitioning on
(group, queue order): Spark samples the key distribution and splits the global
order into ``chunks`` ranges of similar size, so a hot group is spread over
many chunks while small groups share one. The running totals are then built in
two levels:

1. per (chunk, group): row and unit counts, a partial aggregation that reduces
   each chunk to one row per group it touches; a window over the chunks of a
   group (at most ``chunks`` rows per group) turns them into the rows and units
   of the group lying in earlier chunks;
2. per row: a window partitioned by (chunk, group), whose partitions are
   bounded by the chunk size, adds the offset of its chunk.

Rows tied on the whole queue key always fall into the same chunk and may take
their consecutive positions in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allotment.session import checkpointed, dealt, shuffle_partitions

CHUNK = "_chunk"


def split_queues(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column], chunks: int | None = None
) -> DataFrame:
    """Range-partition rows on (group, queue order) into contiguous ranges, tagged ``_chunk``.

    With ``chunks`` the number of ranges is fixed. Without it there are twice as
    many as the session's shuffle partitions (``spark.sql.shuffle.partitions``), so
    that a few chunks of hot groups can meet in one task without filling its
    memory; raise that setting for larger order books.

    The per-chunk offsets and the rows must see the same range boundaries.
    Two separately planned range exchanges would each sample the data and
    could draw different boundaries, so the chunked rows are written to the
    shared checkpoint folder and both branches read them there. Every run has
    its own rows, and lost executors take none of them along.
    """
    keys = [F.col(g).asc_nulls_last() for g in group] + list(order)
    parted = rows.repartitionByRange(chunks or 2 * shuffle_partitions(rows.sparkSession), *keys)
    ranged = parted.withColumn(CHUNK, F.spark_partition_id())
    return checkpointed(ranged)


def chunk_offsets(ranged: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Per (chunk, group): ``chunk_rows``, ``chunk_units``, the ``rows_ahead``/``units_ahead`` in earlier
    chunks, and the whole group's ``group_rows``/``group_units`` (same window partitioning)."""
    per_chunk = ranged.groupBy(CHUNK, *group).agg(
        F.count(F.lit(1)).alias("chunk_rows"),
        F.sum(value).cast("bigint").alias("chunk_units"),
    )
    earlier = Window.partitionBy(*group).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    return per_chunk.select(
        "*",
        F.coalesce(F.sum("chunk_rows").over(earlier), F.lit(0)).cast("bigint").alias("rows_ahead"),
        F.coalesce(F.sum("chunk_units").over(earlier), F.lit(0)).cast("bigint").alias("units_ahead"),
        F.sum("chunk_rows").over(whole).cast("bigint").alias("group_rows"),
        F.sum("chunk_units").over(whole).cast("bigint").alias("group_units"),
    )


def number_queue(
    ranged: DataFrame,
    offsets: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    value: str,
) -> DataFrame:
    """Every row with ``position`` (1, 2, ... within its group) and ``units_before``.

    ``offsets`` is :func:`chunk_offsets`, optionally with more per-group columns
    (they are carried to every row of the group). Rows are hash-partitioned on
    (chunk, group) before the in-chunk window, so its partitions are bounded by
    the chunk size whatever join strategy follows; the offsets are joined on
    the same keys afterwards.
    """
    keys = [CHUNK, *group]
    w = Window.partitionBy(*keys).orderBy(*order)
    ahead_in_chunk = w.rowsBetween(Window.unboundedPreceding, -1)
    local = dealt(ranged, *keys).select(
        "*",
        F.row_number().over(w).alias("_in_chunk"),
        F.coalesce(F.sum(value).over(ahead_in_chunk), F.lit(0)).alias("_units_in_chunk"),
    )
    joined = local.join(offsets.drop("chunk_rows", "chunk_units", "group_rows", "group_units"), keys)
    return joined.select(
        "*",
        (F.col("rows_ahead") + F.col("_in_chunk")).cast("bigint").alias("position"),
        (F.col("units_ahead") + F.col("_units_in_chunk")).cast("bigint").alias("units_before"),
    ).drop(CHUNK, "rows_ahead", "units_ahead", "_in_chunk", "_units_in_chunk")
