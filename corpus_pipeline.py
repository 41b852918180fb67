"""From raw documents to packed training sequences.

Toxic documents, documents whose language cannot be told, near copies and
documents with benchmark passages go; what is left is packed. Each stage is
written as Parquet and read again by the next, so a lost executor costs no more
than the stage it worked on.

Every row is judged on its own, whether its id is missing or repeated: the first
stage numbers the rows that it writes, and later stages go by that number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from allotment.llm.decontamination import benchmark_overlaps
from allotment.llm.language import in_known_language, language_model
from allotment.llm.packing import pack_documents
from allotment.llm.simhash import near_duplicate_groups
from allotment.llm.toxicity import toxicity_model, without_toxic
from allotment.session import checkpointed, job_folder
from allotment.sources.tables import read_table


ROW = "corpus_row"


def row_key(docs: DataFrame) -> Column:
    """The row's number, or a hash of its id and text where rows have none yet."""
    return F.col(ROW) if ROW in docs.columns else F.xxhash64("doc_id", "text")


def by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the row's key as ``doc_id``."""
    return docs.withColumn("doc_id", row_key(docs))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is not a rejected ``doc_id``."""
    keys = rejected.select(F.col("doc_id").alias("rejected_row")).distinct()
    return docs.join(keys, row_key(docs) == F.col("rejected_row"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject, with their rows numbered.

    Without labelled documents of both kinds, none is rejected.
    """
    model = toxicity_model(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return without_toxic(docs, model).withColumn(ROW, F.monotonically_increasing_id())


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the classifier knows; only texts without a letter are in none."""
    return in_known_language(docs, language_model(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies."""
    ids = docs.select(row_key(docs).alias("row"), F.col("doc_id").alias("id")).dropDuplicates(["row"])
    groups = near_duplicate_groups(by_row(docs)).withColumnRenamed("doc_id", "row")
    members = checkpointed(groups.join(ids, "row").select("component_id", "row", "id"))
    least = F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("least")
    copied = members.groupBy("component_id").agg(least, F.count("*").alias("n")).where("n > 1")
    return without(docs, members.join(copied, "component_id").where("row != least.row").selectExpr("row AS doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without(docs, benchmark_overlaps(by_row(docs), read_table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences, with the number of its row."""
    if ROW not in docs.columns:
        return pack_documents(docs)
    ids = docs.select(ROW, "doc_id")
    return pack_documents(by_row(docs)).withColumnRenamed("doc_id", ROW).join(ids, ROW)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_language),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    folder = job_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
