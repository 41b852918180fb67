"""Language of a text by a string kernel.

Two texts are as similar as the character n-grams they share: the kernel counts
n-grams of several lengths present in both, over the geometric mean of how many
each has. A Nyström approximation describes a text by its kernel values with a
few landmark texts, and one ridge regression for each language separates it from
the rest. Texts are scored in blocks by matrix products.

Null texts and texts without any letter have the language ``und`` and score 0.
Repeated rows get equal results; extra columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from allotment.llm.text import blocks, passages, strings, text_column, with_text_value
from allotment.llm.toxicity import held_out
from allotment.sources.tables import read_table

UNDETERMINED = "und"
NGRAMS = (1, 2, 3)
BUCKETS = 4096
ROWS = 512


class Model(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def presence(texts: list[str]) -> np.ndarray:
    """A row for each text that marks the hashed n-grams it has, scaled to length one."""
    marks = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(marks, texts, strict=True):
        for start in range(0, max(1, len(text)), 1 << 20):
            part = text[start : start + (1 << 20) + max(NGRAMS)].lower()
            letters = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
            for n in NGRAMS:
                h = np.full(max(0, len(letters) - n + 1), n, np.uint32)
                for k in range(n):
                    h = (h ^ letters[k : k + len(h)]) * np.uint32(0x9E3779B1)
                row[h >> np.uint32(20)] = 1
    return marks / np.sqrt(np.maximum(marks.sum(1, keepdims=True), 1))


def train(texts: list[str], languages: list[str], landmarks: int = 192, ridge: float = 0.1) -> Model:
    """Fit one regression for each language on labelled texts."""
    names = sorted(set(languages))
    marks = np.vstack([presence(texts[i : i + ROWS]) for i in range(0, len(texts), ROWS)])
    chosen = marks[np.random.default_rng(7).permutation(len(texts))[:landmarks]]
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    described = (marks @ chosen.T) @ root
    truth = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    solved = np.linalg.solve(described.T @ described + ridge * np.eye(described.shape[1]), described.T @ truth)
    return Model(names, chosen, (root @ solved).astype(np.float32))


def labelled_sample(documents: DataFrame, per_language: int = 600, max_chars: int = 20_000) -> pa.Table:
    """``text`` and ``lang`` of up to ``per_language`` documents of each language, chosen by a hash of their id.

    Of a text longer than ``max_chars``, passages of that length in all are used, which bounds what the driver holds.
    Each language is ranked in 16 parts first, so no task sees more than the best of these.
    """
    usable = documents.where("lang IS NOT NULL AND doc_id IS NOT NULL AND text IS NOT NULL")
    chosen = usable.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(16)).alias("part"))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).drop("n")
    texts = usable.select("doc_id", passages(F.col("text"), max_chars).alias("text"))
    joined = texts.join(F.broadcast(chosen.select("doc_id", "lang").distinct()), "doc_id")
    return joined.orderBy(F.xxhash64("doc_id"), "text", "lang").select("text", "lang").toArrow()


def language_model(documents: DataFrame) -> Model | None:
    """The model fitted on documents that are not held out; None if none of them has a language."""
    sample = labelled_sample(documents.where(~held_out()))
    return train(sample["text"].to_pylist(), sample["lang"].to_pylist()) if len(sample) else None


def text_languages(texts: pa.Array, model: Model | None) -> tuple[pa.Array, pa.Array]:
    """The language of each text and its score; without a model, all are undetermined."""
    names, scores = [np.zeros(0, object)], [np.zeros(0)]
    for first, last in blocks(texts) if model else ():
        for start in range(first, last, ROWS):
            part = texts.slice(start, min(ROWS, last - start))
            known = pc.match_substring_regex(part, r"\pL").to_numpy(zero_copy_only=False)
            margin = (presence(strings(part)) @ model.landmarks.T) @ model.weights
            score = np.clip((margin.max(1).astype(np.float64) + 1) / 2, 0, 1)
            names.append(np.where(known, np.array(model.languages, object)[margin.argmax(1)], UNDETERMINED))
            scores.append(np.where(known, score, 0.0))
    if model is None:
        return pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))
    return pa.array(np.concatenate(names), pa.string()), pa.array(np.concatenate(scores))


def predict_language(documents: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column("doc_id"), *text_languages(text_column(batch, "text"), model)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def in_known_language(documents: DataFrame, model: Model | None, wanted: list[str] | None = None) -> DataFrame:
    """The rows in one of the ``wanted`` languages, or in any that the model knows; predicted and filtered in one pass.

    Only texts without a letter are in no language. Without a model, all texts with a letter stay.
    """
    if model is None:
        return documents.where(F.col("text").rlike(r"\pL"))
    told = with_text_value(documents, "predicted_language", lambda texts: text_languages(texts, model)[0], StringType())
    return told.where(F.col("predicted_language").isin(wanted or model.languages)).select(*documents.columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``."""
    documents = read_table(spark, data_dir, "documents")
    found = predict_language(documents, language_model(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
