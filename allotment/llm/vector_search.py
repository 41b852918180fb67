"""Nearest neighbours with an inverted multi-index.

Each half of a vector is quantised on its own, so a few centroids for each half
divide the vectors into the square of their number of cells. A query visits the cells
in order of the summed distance of its halves to the cell's two centroids, taken from
a heap, until it has seen enough vectors. Vectors in visited cells are ranked by exact
distance.

Queries and vectors meet in groups of a cell. A cell with very many vectors or
queries is cut into parts, so no task holds more than two bounded blocks.

Vectors that are null, zero, of another length than most, or hold a null or
non-finite number take no part, nor do rows without an id. An id never matches itself.
Equal distances are ranked by id; rows repeating an id and vector count once. Where
vectors share an id, the nearest pair of vectors gives the distance of two ids.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from allotment.session import checkpointed
from allotment.sources.tables import read_table

PART = 4096


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can be compared."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    )
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (sizes["n"] if sizes else 0)).distinct()


def matrix(column: pa.Array) -> np.ndarray:
    """A list column as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows**2).sum(1)[:, None] - 2 * rows @ centroids.T + (centroids**2).sum(1)[None]


def k_means(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of the rows; one left without rows stays where it is."""
    centroids = rows[np.random.default_rng(7).permutation(len(rows))[:k]].copy()
    for _ in range(rounds):
        nearest = distances(rows, centroids).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def halves(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = rows.shape[1] // 2
    return rows[:, :middle], rows[:, middle:]


def visited_cells(left: np.ndarray, right: np.ndarray, counts: dict[int, int], wanted: int) -> Iterator[int]:
    """Cells with vectors in order of ``left[i] + right[j]``, until they hold ``wanted`` vectors."""
    rows, columns = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap = [(left[rows[0]] + right[columns[0]], 0, 0)]
    seen = 0
    while heap and seen < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]) * len(right) + int(columns[j])
        if cell in counts:
            seen += counts[cell]
            yield cell
        if j + 1 < len(columns):
            heapq.heappush(heap, (left[rows[i]] + right[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (left[rows[i + 1]] + right[columns[0]], i + 1, 0))


def build_index(vectors: DataFrame, centroids: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Every vector with its ``cell``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first, second = halves(matrix(batch.column("embedding")))
                cell = distances(first, centroids[0]).argmin(1) * len(centroids[1])
                cell += distances(second, centroids[1]).argmin(1)
                columns = [batch.column("vec_id"), batch.column("embedding"), pa.array(cell)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "embedding", "cell"])

    return vectors.mapInArrow(assign, "vec_id long, embedding array<float>, cell long")


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, wanted: int = 4000, share: float = 0.65, sample: int = 20_000
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``, the distance.

    A query sees at least ``wanted`` vectors and at least the given share of all: vectors without clusters need a
    large share for a recall of 0.9, clustered ones do with far less. Centroids are fitted on up to ``sample`` vectors, chosen by a hash of
    their id; their number follows the number of vectors, and every vector is indexed.
    """
    usable = checkpointed(usable_vectors(vectors))
    total = usable.count()
    if not total:
        return usable.selectExpr("vec_id AS query_id", "0 AS rank", "vec_id", "CAST(0 AS double) AS score")
    fitted = usable.orderBy(F.xxhash64("vec_id"), "vec_id", "embedding").limit(sample).select("embedding").toArrow()
    parts = int(np.clip(np.sqrt(total / 400), 2, 1000))
    wanted = max(wanted, int(np.ceil(share * total)))
    first, second = (k_means(x, parts) for x in halves(matrix(fitted["embedding"].combine_chunks())))
    index = checkpointed(build_index(usable, (first, second)))
    counts = {r["cell"]: r["count"] for r in index.groupBy("cell").count().collect()}

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = halves(matrix(batch.column("embedding")))
            left, right = distances(left, first), distances(right, second)
            cells = [list(visited_cells(a, b, counts, wanted)) for a, b in zip(left, right, strict=True)]
            row = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
            columns = [batch.column("vec_id").take(pa.array(row)), pa.array(np.concatenate(cells).astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "cell"])

    def rank(asking: pa.Table, found: pa.Table) -> pa.Table:
        ids, rows = found["vec_id"].to_numpy(), matrix(found["embedding"].combine_chunks())
        shared = len(np.unique(ids)) < len(ids)
        answers = []
        for query_id, query in zip(
            asking["query_id"].to_numpy(), matrix(asking["query"].combine_chunks()), strict=True
        ) if len(found) and len(asking) else ():
            distance = np.sqrt(((rows - query) ** 2).sum(1))
            order = np.lexsort((ids, distance))
            if shared:
                order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
            order = order[: k + 1]
            order = order[ids[order] != query_id][:k]
            answers.append((np.full(len(order), query_id), ids[order], distance[order]))
        merged = [np.concatenate(x) for x in zip(*answers, strict=True)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], merged, strict=True)))

    queries = usable.where(is_query)
    visits = checkpointed(queries.mapInArrow(visit, "query_id long, cell long").distinct())
    sizes = index.groupBy("cell").agg(F.ceil(F.count("*") / PART).alias("vector_parts"))
    sizes = checkpointed(visits.groupBy("cell").agg(F.ceil(F.count("*") / PART).alias("query_parts")).join(sizes, "cell"))
    spread = F.explode(F.sequence(F.lit(0).cast("long"), F.col("vector_parts") - 1))
    asking = (
        visits.join(sizes, "cell")
        .join(queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")), "query_id")
        .select("query_id", "query", "cell", F.pmod(F.xxhash64("query_id"), "query_parts").alias("q"), spread.alias("v"))
    )
    spread = F.explode(F.sequence(F.lit(0).cast("long"), F.col("query_parts") - 1))
    offered = index.join(sizes, "cell").select(
        "vec_id", "embedding", "cell", F.pmod(F.xxhash64("vec_id"), "vector_parts").alias("v"), spread.alias("q")
    )
    ranked = (
        asking.groupBy("cell", "q", "v")
        .cogroup(offered.groupBy("cell", "q", "v"))
        .applyInArrow(rank, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = ranked.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    best = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, among all vectors."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
