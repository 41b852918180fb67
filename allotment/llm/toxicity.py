"""Toxic documents, found by a convolutional text classifier.

A word is the sum of hashed embeddings: one for the word itself and one for
each of its character n-grams, so new spellings of known insults still score.
Filters of several widths slide over the words, the strongest response of each
filter over the whole text is kept (so one insult in a long text counts as much
as in a short one), and a linear layer turns the responses into a logit. The
network is trained with numpy on a bounded sample of labelled documents.

The logit from which a text counts as toxic is set for each language on
labelled documents kept out of training. The language is guessed from function
words in the text itself, so a score depends on nothing but the text.

Null and empty texts score like a text without any word. A score depends on the text
alone, so repeated rows get equal scores. Without labelled documents of both kinds there
is nothing to learn, and every text scores 0. Extra columns of the input are ignored by :func:`score_toxicity`.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from allotment.llm.text import blocks, hash_words, passages, split_words, strings, text_column, with_text_value, word_pieces
from allotment.sources.tables import read_table

# Frequent function words that tell the calibrated languages apart.
FUNCTION_WORDS = {
    "en": ["the", "of", "and", "to", "is", "was", "that", "with", "for", "are", "from", "this", "by"],
    "fr": ["le", "les", "des", "et", "est", "dans", "une", "pour", "avec", "du", "au", "que", "pas"],
    "de": ["der", "die", "und", "das", "ist", "den", "von", "zu", "mit", "ein", "nicht", "sich", "im"],
    "es": ["el", "los", "las", "y", "con", "por", "para", "del", "su", "una", "no", "es", "como"],
}
LANGUAGES = [*FUNCTION_WORDS, "other"]
WIDTHS = (1, 2, 3)
PIECE_SIZES = (4, 6)
BUCKETS = 1 << 16
MARGIN = max(WIDTHS)


class Block(NamedTuple):
    """Texts as the network reads them; word number 0 is the padding that separates texts."""

    codes: np.ndarray
    starts: np.ndarray
    features: list[tuple[np.ndarray, np.ndarray]]
    n_words: int
    language: np.ndarray


class Model(NamedTuple):
    embeddings: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    constant: float
    thresholds: np.ndarray


def read_block(texts: pa.Array) -> Block:
    words = split_words(texts)
    n = len(texts)
    lengths = np.diff(words.offsets)
    starts = words.offsets[:-1] + MARGIN * np.arange(n)
    codes = np.zeros(len(words.codes) + MARGIN * n, np.int32)
    document = np.repeat(np.arange(n), lengths)
    codes[np.arange(len(words.codes)) + MARGIN * document] = words.codes + 1
    whole = hash_words(words.vocabulary), np.arange(len(words.vocabulary))
    features = [
        ((hashes % np.uint64(BUCKETS)).astype(np.int32), owners + 1)
        for hashes, owners in (whole, *word_pieces(words.vocabulary, PIECE_SIZES))
        if len(owners)
    ]
    numbers = {w: k for k, language in enumerate(FUNCTION_WORDS) for w in FUNCTION_WORDS[language]}
    spoken = np.array([numbers.get(w, len(numbers)) for w in strings(words.vocabulary)], np.int64)
    counts = np.zeros((n, len(FUNCTION_WORDS)), np.int64)
    if len(spoken):
        said = spoken[words.codes]
        told = said < len(FUNCTION_WORDS)
        np.add.at(counts, (document[told], said[told]), 1)
    language = np.where(counts.max(1) > 0, counts.argmax(1), len(FUNCTION_WORDS))
    return Block(codes, starts, features, len(words.vocabulary) + 1, language)


def _word_vectors(block: Block, embeddings: np.ndarray) -> np.ndarray:
    vectors = np.zeros((block.n_words, embeddings.shape[1]), np.float32)
    for features, owners in block.features:
        first = np.flatnonzero(np.diff(owners, prepend=0))
        vectors[owners[first]] += np.add.reduceat(embeddings[features], first)
    return vectors


def _responses(block: Block, vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One filter bank's response at every word: ``weights`` is (width, embedding, filters).

    Places from which a filter would reach the next text respond less than any other.
    """
    total = (vectors @ weights[0])[block.codes]
    for step in range(1, len(weights)):
        total[:-step] += (vectors @ weights[step])[block.codes[step:]]
    stops = np.append(block.starts[1:], len(total))
    for step in range(1, len(weights)):
        total[stops - step] = -np.inf
    return total


def logits(block: Block, model: Model) -> np.ndarray:
    vectors = _word_vectors(block, model.embeddings)
    pooled = [np.maximum.reduceat(_responses(block, vectors, w), block.starts) for w in model.filters]
    return np.maximum(np.hstack(pooled) + model.bias, 0) @ model.output + model.constant


def train(texts: list[str], toxic: np.ndarray, dimension: int = 8, filters: int = 8, steps: int = 350) -> Model:
    """Fit the network on four fifths of the texts, in about ``steps`` batches, and the thresholds on the rest."""
    rng = np.random.default_rng(7)
    toxic = np.asarray(toxic, np.float32)
    order = rng.permutation(len(texts))
    calibration, training = order[::5], np.delete(order, np.arange(0, len(order), 5))
    batches = [training[i : i + 64] for i in range(0, len(training), 64)]
    batches = [(read_block(pa.array([texts[i] for i in b], pa.large_string())), toxic[b]) for b in batches]
    total = filters * len(WIDTHS)
    embeddings = rng.normal(0, 0.05, (BUCKETS, dimension)).astype(np.float32)
    banks = [rng.normal(0, 0.3, (w, dimension, filters)).astype(np.float32) for w in WIDTHS]
    bias, output = np.zeros(total, np.float32), np.abs(rng.normal(0, 0.5, total)).astype(np.float32)
    output[::4] *= -1
    constant = np.zeros(1, np.float32)
    seen = [np.full_like(x, 1e-4) for x in (embeddings, *banks, bias, output, constant)]

    def step(array: np.ndarray, squares: np.ndarray, gradient: np.ndarray, rate: float, rows=slice(None)) -> None:
        squares[rows] += gradient**2
        array[rows] -= rate * gradient / np.sqrt(squares[rows])

    for _ in range(min(30, -(-steps // max(1, len(batches))))):
        for k in rng.permutation(len(batches)):
            block, truth = batches[k]
            vectors = _word_vectors(block, embeddings)
            pooled, places = [], []
            for weights in banks:
                response = _responses(block, vectors, weights)
                stops = [*block.starts[1:], len(response)]
                at = np.array([a + response[a:b].argmax(0) for a, b in zip(block.starts, stops, strict=True)])
                places.append(at)
                pooled.append(np.take_along_axis(response, at, 0))
            hidden = np.maximum(np.hstack(pooled) + bias, 0)
            error = 1 / (1 + np.exp(-np.clip(hidden @ output + constant, -30, 30))) - truth
            error /= len(truth)
            back = np.outer(error, output) * (hidden > 0)
            word_gradient = np.zeros_like(vectors)
            bank_gradients = []
            for n, (weights, at) in enumerate(zip(banks, places, strict=True)):
                part = back[:, n * filters : (n + 1) * filters]
                gradient = np.zeros_like(weights)
                for j in range(len(weights)):
                    code = block.codes[np.minimum(at + j, len(block.codes) - 1)]
                    gradient[j] = np.einsum("nf,nfd->df", part, vectors[code])
                    np.add.at(word_gradient, code, part[:, :, None] * weights[j].T[None])
                bank_gradients.append(gradient)
            word_gradient[0] = 0
            moved = np.abs(word_gradient).sum(1) > 0
            used = [(features[moved[owners]], owners[moved[owners]]) for features, owners in block.features]
            rows, inverse = np.unique(np.concatenate([f for f, _ in used]), return_inverse=True)
            summed = np.zeros((len(rows), dimension), np.float32)
            np.add.at(summed, inverse, word_gradient[np.concatenate([o for _, o in used])])
            step(embeddings, seen[0], summed, 0.05, rows)
            for weights, squares, gradient in zip(banks, seen[1:], bank_gradients, strict=False):
                step(weights, squares, gradient, 0.02)
            step(bias, seen[-3], back.sum(0), 0.02)
            step(output, seen[-2], hidden.T @ error, 0.02)
            step(constant, seen[-1], error.sum(keepdims=True), 0.02)
    model = Model(embeddings, banks, bias, output, float(constant[0]), np.zeros(len(LANGUAGES), np.float32))
    if not len(calibration):
        return model
    block = read_block(pa.array([texts[i] for i in calibration], pa.large_string()))
    return model._replace(thresholds=calibrate(logits(block, model), toxic[calibration], block.language))


def calibrate(values: np.ndarray, toxic: np.ndarray, language: np.ndarray, least: int = 20) -> np.ndarray:
    """The logit that separates each language's documents with the fewest errors, in the middle of its gap.

    A language with fewer than ``least`` documents of either kind takes the threshold of all.
    """

    def split(v: np.ndarray, t: np.ndarray) -> float:
        order = np.argsort(v)
        v, t = v[order], t[order]
        errors = np.concatenate([[0], np.cumsum(t)]) + np.concatenate([np.cumsum((1 - t)[::-1])[::-1], [0]])
        best = np.flatnonzero(errors == errors.min())
        cut = int(best[len(best) // 2])
        low, high = v[max(cut - 1, 0)], v[min(cut, len(v) - 1)]
        return float((low + high) / 2)

    both = 0 < toxic.sum() < len(toxic)
    thresholds = np.full(len(LANGUAGES), split(values, toxic) if both else 0.0, np.float32)
    for k in range(len(LANGUAGES)):
        mine = language == k
        if min(toxic[mine].sum(), (1 - toxic[mine]).sum()) >= least:
            thresholds[k] = split(values[mine], toxic[mine])
    return thresholds


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_documents: int = 5000, max_chars: int = 20_000
) -> tuple[list[str], np.ndarray]:
    """Texts and labels of up to ``max_documents`` labelled documents, as many toxic as not where there are enough.

    The documents are chosen by a hash of their id. Of a text longer than ``max_chars``, passages of that length
    in all are used, which bounds what the driver holds; scores cover whole texts.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic").distinct()
    half = max_documents // 2
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(half)
        chosen = part if chosen is None else chosen.union(part)
    texts = documents.select("doc_id", passages(F.col("text"), max_chars).alias("text")).where("text IS NOT NULL")
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "toxic", "text").toArrow()
    return rows.column("text").to_pylist(), rows.column("toxic").to_numpy().astype(np.float32)


def text_scores(texts: pa.Array, model: Model | None) -> pa.Array:
    """The toxicity of each text, 0 to 1 and toxic from 0.5; without a model, all are 0."""
    if model is None:
        return pa.array(np.zeros(len(texts)))
    margins = [np.zeros(0)]
    for start, stop in blocks(texts):
        block = read_block(texts.slice(start, stop - start))
        margins.append(logits(block, model) - model.thresholds[block.language])
    return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(margins).astype(np.float64), -30, 30))))


def score_toxicity(documents: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, toxic from 0.5) of every row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_scores(text_column(batch, "text"), model)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def without_toxic(documents: DataFrame, model: Model | None) -> DataFrame:
    """The rows that do not count as toxic, scored and filtered in one pass."""
    scored = with_text_value(documents, "toxicity_score", lambda texts: text_scores(texts, model), DoubleType())
    return scored.where("toxicity_score < 0.5").select(*documents.columns)


def held_out(column: str = "doc_id") -> F.Column:
    """True for the fifth of the documents, by checksum of their id, that no classifier learns from."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0


def toxicity_model(documents: DataFrame, labels: DataFrame, max_documents: int = 5000) -> Model | None:
    """The classifier fitted on the labelled documents that are not held out; None unless some are toxic and some not."""
    texts, toxic = labelled_sample(documents, labels.where(~held_out()), max_documents)
    return train(texts, toxic) if 0 < toxic.sum() < len(toxic) else None


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity_model(documents, read_table(spark, data_dir, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
