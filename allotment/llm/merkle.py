"""Merkle proofs for every row of a dataset.

Rows are the leaves of one hash tree for each source: three consecutive nodes are
hashed into one until a single node, the subroot, is left. The subroots are the leaves
of a last tree of the same kind, whose top is the root. A proof holds the hashes next
to a leaf's path, so that anyone with the root can tell whether a single row is unchanged.

Each leaf has a rank in its source. Ranks are cut into blocks of 729 leaves; within a
block, the ranks' base-3 digits are grouped away one after another, each time nesting
the children's structs in their parent. The tops of the blocks are leaves of the next
pass, which holds a 729th of the rows. On the way down, the nested structs are
transformed into one proof for each leaf and exploded.

Null and repeated rows are leaves like any other; equal rows have consecutive places,
in any order. An empty table gives no proofs. Rows of a source are ranked in chunks,
so a source may hold any share of the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from allotment.operators.queue import chunk_offsets, number_queue, split_queues
from allotment.session import checkpointed
from allotment.sources.tables import read_table

ARITY = 3
DIGITS = 6
BLOCK = ARITY**DIGITS
PROOF = "array<struct<before:string,after:string>>"


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_hash(*values: Column) -> Column:
    """The hash of a row's values: each its length in UTF-8 bytes, a colon and the value, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return sha256(F.concat(*parts))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's hash and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: sha256(F.concat(step["before"], node, step["after"])))


def proof_hash(proof: Column) -> Column:
    """The hash of all sibling hashes of a proof, from the leaf's to those of the root's children."""
    return sha256(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))


def _ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their ``rank`` (from 0) within ``tree`` and the ``size`` of the tree."""
    ranged = split_queues(rows.withColumn("one", F.lit(1)), ["tree"], order)
    offsets = chunk_offsets(ranged, ["tree"], "one").withColumn("size", F.col("group_rows"))
    placed = number_queue(ranged, offsets, ["tree"], order, "one")
    return placed.withColumn("rank", F.col("position") - 1).drop("one", "position", "units_before")


def _digit(k: int) -> Column:
    return F.expr(f"rank div {ARITY**k} % {ARITY}").cast("int")


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """One row for each block of ``nodes`` (tree, rank, size, hash, row) with its top ``node``."""
    digits = [f"d{k}" for k in range(DIGITS)]
    keys = ["tree", "block", "size"]
    rolled = nodes.select(
        "tree",
        F.expr(f"rank div {BLOCK}").alias("block"),
        "size",
        *[_digit(k).alias(d) for k, d in enumerate(digits)],
        F.struct("hash", "row").alias("node"),
    ).repartition("tree", "block")
    for k, digit in enumerate(digits):
        rolled = rolled.groupBy(*keys, *digits[k + 1 :]).agg(
            F.sort_array(F.collect_list(F.struct(digit, "node"))).alias("children")
        )
        joined = sha256(F.array_join(F.col("children.node.hash"), ""))
        # A tree that has one node left is finished; its top only passes through.
        top = F.when(F.col("size") > ARITY**k, joined).otherwise(F.col("children")[0]["node"]["hash"])
        node = F.struct(top.alias("hash"), F.col("children.node").alias("children"))
        rolled = rolled.select(*keys, *digits[k + 1 :], node.alias("node"))
    return rolled


def _opened(node: Column, above: Column, level: int) -> Column:
    """All leaves under a nested node, each with its ``row`` and its ``proof``, which ends with ``above``."""
    if not level:
        return F.array(F.struct(node["row"].alias("row"), above.alias("proof")))
    children = node["children"]
    hashes = F.transform(children, lambda child: child["hash"])

    def below(child: Column, place: Column) -> Column:
        before = F.array_join(F.slice(hashes, 1, place), "")
        after = F.array_join(F.slice(hashes, place + 2, ARITY), "")
        step = F.array(F.struct(before.alias("before"), after.alias("after")))
        merged = F.col("size") > ARITY ** (level - 1)
        return _opened(child, F.when(merged, F.concat(step, above)).otherwise(above), level - 1)

    return F.flatten(F.transform(children, below))


def _proofs(nodes: DataFrame, beyond: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``row``, ``proof``, ``subroot`` and ``root`` of ``nodes``.

    ``beyond`` gives these columns for the single nodes that are left of the trees.
    """
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        return beyond(nodes)
    blocks = checkpointed(_rolled_up(nodes))
    tops = blocks.select(
        "tree",
        F.col("block").alias("rank"),
        F.ceil(F.col("size") / BLOCK).alias("size"),
        "node.hash",
        F.struct("tree", "block").alias("row"),
    )
    above = _proofs(tops, beyond).select("row.tree", "row.block", "proof", "subroot", "root")
    # A block meets the proof of its top by grouping: each key has one row of either kind.
    met = blocks.unionByName(above, allowMissingColumns=True).groupBy("tree", "block")
    columns = [c for c in (*blocks.columns, *above.columns) if c not in ("tree", "block")]
    whole = met.agg(*[F.any_value(c, F.lit(True)).alias(c) for c in columns])
    leaves = F.explode(_opened(F.col("node"), F.col("proof"), DIGITS)).alias("leaf")
    return whole.select(leaves, "subroot", "root").select("leaf.row", "leaf.proof", "subroot", "root")


def merkle_proofs(leaves: DataFrame, source: str, order: str) -> DataFrame:
    """``leaves`` with each one's ``proof``, ``subroot`` and ``root``.

    ``leaves`` has the column ``leaf`` with the hash of each row. Trees are made for each value of the text column
    ``source`` (null first, then by bytes), with leaves in ascending ``order``. ``proof`` lists, from the leaf
    upwards, the joined hashes ``before`` and ``after`` the path. Columns of ``leaves`` with these names are replaced.
    """
    leaves = leaves.drop("proof", "subroot", "root")
    tree = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    rows = checkpointed(leaves.select(tree.alias("tree"), F.col(order).alias("place"), "leaf", F.struct("*").alias("row")))
    ranked = _ranked(rows, [F.col("place").asc(), F.col("leaf").asc()])

    def root_of_sources(tops: DataFrame) -> DataFrame:
        subroots = tops.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "hash", "row")
        nodes = checkpointed(_ranked(subroots, [F.col("place").asc()]))
        nodes = nodes.withColumn("row", F.struct("row", F.col("hash").alias("subroot")))

        def top(single: DataFrame) -> DataFrame:
            empty = F.array().cast(PROOF).alias("proof")
            return single.select("row", empty, F.lit(None).cast("string").alias("subroot"), F.col("hash").alias("root"))

        return _proofs(nodes, top).select("row.row", "proof", "row.subroot", "root")

    nodes = checkpointed(ranked.select("tree", "rank", "size", F.col("leaf").alias("hash"), "row"))
    return _proofs(nodes, root_of_sources).select("row.*", "proof", "subroot", "root")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs of all documents, checked against a copy of the table that lost the line breaks of half its texts.

    ``folded_root`` is what the copy's row and the original proof lead to; the row is ``verified`` if that is the root.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    columns = [F.col(c) for c in fields]
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copied = F.when(damaged, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        leaf_hash(*columns, F.col("text")).alias("leaf"),
        leaf_hash(*columns, copied).alias("copied_leaf"),
    )
    proofs = merkle_proofs(leaves, "source", "doc_id")
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_hash(F.col("proof")).alias("proof_sha256"),
        folded(F.col("copied_leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
