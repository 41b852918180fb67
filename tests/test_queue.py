"""The chunked queue spreads a hot customer over many tasks and keeps exact running totals."""

from __future__ import annotations

from pyspark.sql import functions as F

from allotment.operators.queue import CHUNK, chunk_offsets, number_queue, split_queues


def make_rows(spark):
    # Made-up queue: customer "hot" holds 9,000 of 9,300 rows, with repeated keys and ties.
    hot = spark.range(9000).select(
        F.lit("hot").alias("customer_name"),
        (F.col("id") % 40).cast("int").alias("week"),
        (F.col("id") % 700).cast("string").alias("order_id"),
        (F.col("id") % 5).cast("bigint").alias("quantity"),
    )
    cold = spark.range(300).select(
        F.concat(F.lit("c"), (F.col("id") % 30).cast("string")).alias("customer_name"),
        (F.col("id") % 7).cast("int").alias("week"),
        F.col("id").cast("string").alias("order_id"),
        F.lit(3).cast("bigint").alias("quantity"),
    )
    return hot.unionByName(cold)


def queue_order():
    return [F.col("week").asc(), F.col("order_id").asc(), F.col("quantity").asc()]


def numbered(rows, chunks):
    ranged = split_queues(rows, ["customer_name"], queue_order(), chunks)
    offsets = chunk_offsets(ranged, ["customer_name"], "quantity")
    return ranged, number_queue(ranged, offsets, ["customer_name"], queue_order(), "quantity")


def test_hot_customer_spans_many_chunks(spark):
    ranged, _ = numbered(make_rows(spark), 12)
    chunks_of_hot = ranged.where(F.col("customer_name") == "hot").select(CHUNK).distinct().count()
    assert chunks_of_hot >= 8
    biggest = ranged.groupBy(CHUNK).count().agg(F.max("count")).first()[0]
    assert biggest < 9000 / 4


def test_running_totals_do_not_depend_on_chunks(spark):
    rows = make_rows(spark)
    key = ["customer_name", "week", "order_id", "quantity", "position", "units_before"]
    one = sorted(tuple(r) for r in numbered(rows, 1)[1].select(*key).collect())
    many = sorted(tuple(r) for r in numbered(rows, 12)[1].select(*key).collect())
    assert one == many
    # Positions run 1..n without gaps and units_before is the sum of the units ahead.
    hot = sorted((r for r in one if r[0] == "hot"), key=lambda r: r[4])
    assert [r[4] for r in hot] == list(range(1, 9001))
    running = 0
    for r in hot:
        assert r[5] == running
        running += r[3]
