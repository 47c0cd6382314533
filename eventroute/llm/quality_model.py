"""Quality scores from random-indexing word vectors and a small network.

Every word has a fixed random index vector with a few ones and minus ones.  A word's own vector is
the sum of the index vectors of the words around it, over all documents, so words in like company
get like vectors.  Whole words share a fixed number of rows by hash, which bounds the table however
large the vocabulary is.

A document is the mean, the spread and the mean step of its word vectors.  A two-layer network
turns that into a score, and a temperature fitted on labels that the network has not seen makes the
score a probability.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventroute.llm.texts import held_out, per_text, read_texts, sample_ids, short_batches, training_labels
from eventroute.sources.tables import read_table

ROWS = 16384
WIDTH = 32
ONES = 2
REACH = 2
SEED = 7
WORDS_AT_ONCE = 1 << 17

# Labelled documents that the network learns from at most.
MOST_LABELLED = 12000
HIDDEN = 32
ROUNDS = 60
GOOD_FROM = 0.3

_TOKENS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")


def word_rows(text: str) -> np.ndarray:
    """The table row of every word and every run of signs, in order."""
    tokens = _TOKENS.findall(text.encode("utf-8", "surrogatepass"))
    return np.fromiter(map(crc32, tokens), dtype=np.int64, count=len(tokens)) % (ROWS - 1) + 1


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the few entries of each row's index vector.  Row 0, the edge of a text, has none."""
    rng = np.random.default_rng(SEED)
    signs = rng.choice([-1.0, 1.0], size=(ROWS, ONES))
    signs[0] = 0
    return rng.integers(0, WIDTH, size=(ROWS, ONES)), signs


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector of every table row, summed over the ``text`` of all of ``docs``.

    Each task sums its own texts first and hands on at most one vector a row.
    """
    places, signs = index_vectors()
    short_batches()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(ROWS * WIDTH)

        def add(rows: np.ndarray) -> None:
            for step in range(1, REACH + 1):
                for word, near in ((rows[step:], rows[:-step]), (rows[:-step], rows[step:])):
                    for k in range(ONES):
                        at = word * WIDTH + places[near, k]
                        sums[:] += np.bincount(at, weights=signs[near, k], minlength=ROWS * WIDTH)

        edge = np.zeros(REACH, dtype=np.int64)
        waiting: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for value in batch.column(0):
                rows = word_rows(value.as_py() or "")
                waiting += [rows, edge]
                size += len(rows)
                if size >= WORDS_AT_ONCE:
                    add(np.concatenate(waiting))
                    waiting, size = [], 0
        if waiting:
            add(np.concatenate(waiting))
        table = sums.reshape(ROWS, WIDTH)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch(
            [pa.array(used, type=pa.int64()), pa.array(list(table[used]), type=pa.list_(pa.float64()))], names=["place", "sums"]
        )

    parts = docs.select("text").mapInArrow(gather, "place long, sums array<double>")
    totals = parts.groupBy("place").agg(*(F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(WIDTH))).collect()
    table = np.zeros((ROWS, WIDTH))
    for row in totals:
        table[row[0]] = row[1:]
    lengths = np.linalg.norm(table, axis=1, keepdims=True)
    table = np.divide(table, lengths, out=np.zeros_like(table), where=lengths > 0)
    return (table - table[lengths[:, 0] > 0].mean(axis=0)).astype(np.float32) if totals else table.astype(np.float32)


def document_vector(text: str, vectors: np.ndarray) -> np.ndarray:
    """Mean, standard deviation and mean absolute step of the text's word vectors; zeros without words."""
    rows = word_rows(text)
    if not len(rows):
        return np.zeros(3 * WIDTH)
    total, squares, steps = np.zeros((3, WIDTH))
    for at in range(0, len(rows), WORDS_AT_ONCE):
        part = vectors[rows[at : at + WORDS_AT_ONCE + 1]]
        steps += np.abs(np.diff(part, axis=0)).sum(axis=0)
        part = part[:WORDS_AT_ONCE]
        total += part.sum(axis=0)
        squares += (part * part).sum(axis=0)
    mean = total / len(rows)
    return np.concatenate([mean, np.sqrt(np.maximum(squares / len(rows) - mean**2, 0)), steps / max(len(rows) - 1, 1)])


@dataclass(frozen=True)
class Network:
    """Two layers over standardised inputs; ``temperature`` divides the output before the logistic function."""

    center: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return np.tanh((inputs - self.center) / self.scale @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -500, 500)))


def fit_network(inputs: np.ndarray, labels: np.ndarray) -> Network:
    """Train on four fifths of the rows with Adam, then fit the temperature on the rest."""
    rng = np.random.default_rng(SEED)
    order = rng.permutation(len(inputs))
    spare, own = np.split(order, [len(order) // 5])
    center, scale = inputs[own].mean(axis=0), inputs[own].std(axis=0) + 1e-4
    x, y = (inputs[own] - center) / scale, labels[own]
    weights = [
        rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
        rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), np.zeros(1),
    ]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(ROUNDS):
        for at in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            step += 1
            inner = np.tanh(x[at] @ weights[0] + weights[1])
            off = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -50, 50))) - y[at]) / len(at)
            back = np.outer(off, weights[2]) * (1 - inner**2)
            slopes = [x[at].T @ back + 1e-4 * weights[0], back.sum(axis=0), inner.T @ off + 1e-4 * weights[2], off.sum(keepdims=True)]
            for w, slope, (first, second) in zip(weights, slopes, moments, strict=True):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                w -= 0.003 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    plain = Network(center, scale, *weights[:3], float(weights[3][0]))
    if not len(spare):
        return plain
    z, target = plain.logits(inputs[spare]), labels[spare]
    losses = {t: float(np.mean(np.logaddexp(0, z / t) - target * z / t)) for t in np.geomspace(0.25, 16, 61)}
    return Network(center, scale, *weights[:3], float(weights[3][0]), float(min(losses, key=losses.__getitem__)))


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: Network | None
    share_good: float

    def score(self, text: str) -> float:
        """0 to 1; without a trained network the share of good labels."""
        if self.network is None:
            return self.share_good
        return float(self.network.probabilities(document_vector(text, self.vectors)[None])[0])


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model to ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    Word vectors come from all texts; the network learns from at most ``MOST_LABELLED`` labelled
    documents, none of the held-out fold.
    """
    vectors = word_vectors(docs)
    # A bounded number of ids, so every task can hold them.
    known = F.broadcast(sample_ids(training_labels(labels, "quality"), MOST_LABELLED))
    pooled = per_text(lambda: lambda text: document_vector(text, vectors), "array<double>", pa.list_(pa.float64()))
    rows = docs.select("doc_id", "text").join(known, "doc_id").select("label", pooled(F.col("text")).alias("vector")).collect()
    good = np.array([row.label for row in rows], dtype=float)
    if not 0 < good.sum() < len(good):
        return QualityModel(vectors, None, float(good.mean()) if len(good) else 0.5)
    return QualityModel(vectors, fit_network(np.array([row.vector for row in rows]), good), float(good.mean()))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of each text; a null one counts as empty."""

    def make() -> Callable[[str], float]:
        return model.score

    return per_text(make, "double", pa.float64())(text)


def score_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and predicted (1 from 0.3 on)."""
    docs = read_texts(spark, base, "documents", "doc_id", "text")
    model = train_quality(docs, read_table(spark, base, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
