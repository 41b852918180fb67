"""Names that differ in few characters, found without comparing every name with every other.

A name is cut into its overlapping runs of three characters. An edit changes three of them at most, so of two names
within two edits, the seven rarest runs of one share a run with the seven rarest of the other. Only names that meet
in such a run are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allotment.session import checkpointed

GRAM = 3


def _grams(names: DataFrame) -> DataFrame:
    """``key`` and its different ``grams``, with both ends of the name marked."""
    padded = F.concat(F.lit("\x02" * (GRAM - 1)), F.col("key"), F.lit("\x03" * (GRAM - 1)))
    cut = F.transform(F.sequence(F.lit(1), F.length("key") + GRAM - 1), lambda i: F.substring(padded, i, F.lit(GRAM)))
    return names.select("key", F.array_distinct(cut).alias("grams"))


def _tokens(grams: DataFrame, frequency: DataFrame, edits: int, own: str, other: str) -> DataFrame:
    """``key`` and the ``token`` of each of its rarest grams.

    Edits can change all grams of a name that has few. Such a name also meets every name that few edits can make of it.
    """
    changed = GRAM * edits
    each = grams.select("key", F.explode("grams").alias("gram")).join(frequency, "gram", "left")
    rarest = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram")))
    rare = each.groupBy("key").agg(F.slice(rarest, 1, changed + 1).alias("rare")).select("key", F.explode("rare.gram").alias("token"))
    few = grams.where(F.size("grams") <= changed).select("key", F.lit(own).alias("token"))
    near = grams.where(F.size("grams") <= 2 * changed).select("key", F.lit(other).alias("token"))
    return rare.union(few).union(near)


def similar_names(left: DataFrame, right: DataFrame, edits: int = 2) -> DataFrame:
    """``left_key``, ``right_key`` and ``distance`` of all pairs of names at most ``edits`` characters apart.

    Both tables have one text column ``key`` without nulls; repeated keys count once.
    """
    left, right = (checkpointed(_grams(names.select("key").distinct())) for names in (left, right))
    frequency = right.select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    frequency = checkpointed(frequency)
    asked = _tokens(left, frequency, edits, "few left", "few right").withColumnRenamed("key", "left_key")
    known = _tokens(right, frequency, edits, "few right", "few left").withColumnRenamed("key", "right_key")
    near = F.abs(F.length("left_key") - F.length("right_key")) <= edits
    pairs = asked.join(known, "token").where(near).select("left_key", "right_key").distinct()
    return pairs.withColumn("distance", F.levenshtein("left_key", "right_key", edits)).where("distance >= 0")
