"""Toxicity scores learned from confirmed toxic documents and unlabelled ones.

Only positive labels are used.  The other side of the training set is a plain sample of documents,
of which a known share, the class prior, is toxic as well.  The risk of calling unlabelled text
harmless is corrected by that share; the corrected part cannot be negative in truth, so when it
falls below zero the step goes the other way, which keeps the model from fitting the few positives
by heart (non-negative positive-unlabelled learning).

Features are words and word beginnings, so that inflected and compound forms count too, and short
runs of characters in scripts that put no spaces between words.  The ones
kept are all those that, by the sample, make a text more likely toxic than not, and not by chance.
Every distinct text counts once, so the words of a much copied one weigh no more than others.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventroute.llm.texts import held_out, per_text, read_texts, sample_ids, store, training_labels
from eventroute.sources.tables import read_table

# Bounds of the training sample, in distinct texts.
MOST_TOXIC = 3000
MOST_UNLABELLED = 9000
# A feature this surprising comes up by chance in fewer than one of 20,000.
LEAST_SURPRISE = 10.0
BEGINNINGS = (4, 5, 6)
# Bytes from which on a word is kept as a digest.
LONG_WORD = 20
RUNS = (2, 3)
TOXIC_FROM = 0.5

STEPS = 600
STEP_SIZE = 0.05
SHRINKAGE = 1e-5

_LETTERS = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256))


def text_features(text: str) -> set[bytes]:
    """Distinct words of the text in lower case, marked by a trailing dot, and their beginnings.

    Words too long to be kept stand as digests.  Those in scripts of three or more bytes a character
    are whole phrases as a rule, so all their runs of two and three characters are features too.
    """
    words = set(text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split())
    long = {word for word in words if len(word) >= LONG_WORD}
    found = {word + b"." for word in words - long}
    for size in BEGINNINGS:
        found.update({word[:size] for word in words if len(word) >= size})
    for word in long:
        found.add(b"#" + blake2b(word, digest_size=8).digest())
        letters = word.decode("utf-8", "surrogatepass") if not word.isascii() else ""
        if 2 * len(letters) < len(word) and letters:
            for size in RUNS:
                runs = {letters[i : i + size] for i in range(len(letters) - size + 1)}
                found.update(b"~" + run.encode("utf-8", "surrogatepass") for run in runs)
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the presence of features: ``weights`` by feature, and ``bias``."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: str) -> float:
        """0 to 1; an empty text has what the bias alone gives."""
        total = self.bias + sum(map(self.weights.__getitem__, self.weights.keys() & text_features(text)))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


@dataclass(frozen=True)
class Presence:
    """Which texts have which features, as the places of the ones in a matrix of texts by features."""

    text: np.ndarray
    feature: np.ndarray
    n_texts: int
    n_features: int

    @classmethod
    def of(cls, found: list[np.ndarray], n_features: int) -> Presence:
        text = np.repeat(np.arange(len(found)), [len(features) for features in found])
        return cls(text, np.concatenate(found).astype(np.intp), len(found), n_features)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """For each text the sum of its features' weights."""
        return np.bincount(self.text, weights[self.feature], self.n_texts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each feature the sum of its texts' values, and that of all texts last."""
        return np.append(np.bincount(self.feature, values[self.text], self.n_features), values.sum())


def fit_non_negative(toxic: Presence, unlabelled: Presence, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias with the least corrected risk, by full-batch Adam steps."""
    w = np.zeros(toxic.n_features + 1)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        says_p, says_u = (1 / (1 + np.exp(-np.clip(side.sums(w[:-1]) + w[-1], -50, 50))) for side in (toxic, unlabelled))
        slope_p = toxic.totals(says_p * (1 - says_p)) / toxic.n_texts
        slope_u = unlabelled.totals(says_u * (1 - says_u)) / unlabelled.n_texts
        harmless_risk = says_u.mean() - prior * says_p.mean()
        slope = -prior * slope_p + slope_u - prior * slope_p if harmless_risk >= 0 else prior * slope_p - slope_u
        slope = slope + SHRINKAGE * w
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= STEP_SIZE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def distinct_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, print, label) of one document for each distinct text outside the held-out fold.

    The label is the largest that any document with the text has, null if none has one.
    """
    prints = docs.filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", text_print(F.col("text")))
    known = prints.join(training_labels(labels, "toxic"), "doc_id", "left")
    return known.groupBy("print").agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))


def text_print(text: Column) -> Column:
    """What tells one text from another, in 32 characters; a null text counts as empty."""
    return F.md5(F.coalesce(text, F.lit(""))).alias("print")


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model to ``docs`` (doc_id, text) and the confirmed ones of ``labels`` (doc_id, toxic).

    Documents of the held-out fold are never used.  The prior is the share of toxic ones among
    the distinct labelled texts.  Without any toxic text the model calls every text harmless.
    """
    texts = store(distinct_texts(docs, labels), "toxicity-texts")
    prior = texts.agg(F.avg("label")).first()[0] or 0.0
    toxic = sample_ids(texts.filter("label = 1").select("doc_id", "print"), MOST_TOXIC)
    unlabelled = sample_ids(texts.select("doc_id", "print"), MOST_UNLABELLED)
    # At most MOST_TOXIC + MOST_UNLABELLED rows, so every task can hold them.
    sides = toxic.withColumn("confirmed", F.lit(1)).unionByName(unlabelled.withColumn("confirmed", F.lit(0)))
    sides = sides.groupBy("doc_id", "print").agg(F.max("confirmed").alias("toxic"), F.max(1 - F.col("confirmed")).alias("unlabelled"))

    features = per_text(lambda: lambda text: list(text_features(text)), "array<binary>", pa.list_(pa.binary()))
    sample = store(
        docs.select("doc_id", "text", text_print(F.col("text"))).join(F.broadcast(sides), ["doc_id", "print"])
        .dropDuplicates(["print"])
        .select("toxic", "unlabelled", features(F.col("text")).alias("features")),
        "toxicity-sample",
    )
    sizes = sample.agg(F.sum("toxic"), F.sum("unlabelled")).first()
    if not prior or not sizes[0] or not sizes[1]:
        return ToxicityModel({}, -10.0)
    # How far the counts speak against chance, as the log of a likelihood ratio.
    n, expected = F.col("t") + F.col("u"), sizes[0] / (sizes[0] + sizes[1])
    surprise = F.col("t") * F.log(F.col("t") / (n * expected)) + F.when(
        F.col("u") > 0, F.col("u") * F.log(F.col("u") / (n * (1 - expected)))
    ).otherwise(0)
    telling = (
        sample.select("toxic", "unlabelled", F.explode("features").alias("feature"))
        .groupBy("feature").agg(F.sum("toxic").alias("t"), F.sum("unlabelled").alias("u"))
        .filter(prior * F.col("t") / sizes[0] >= 0.5 * F.col("u") / sizes[1]).filter(surprise >= LEAST_SURPRISE)
    )
    kept = sorted(bytes(row.feature) for row in telling.select("feature").collect())
    place = {feature: k for k, feature in enumerate(kept)}

    def places(found: list[bytes]) -> bytes:
        return np.array(sorted(place[feature] for feature in found if feature in place), dtype=np.int32).tobytes()

    rows = sample.select("toxic", "unlabelled", per_text(lambda: places, "binary", pa.binary())(F.col("features")).alias("places")).collect()

    def presence(side: str) -> Presence:
        return Presence.of([np.frombuffer(row.places, dtype=np.int32) for row in rows if row[side]], len(kept))

    weights, bias = fit_non_negative(presence("toxic"), presence("unlabelled"), float(prior))
    return ToxicityModel(dict(zip(kept, weights.tolist(), strict=True)), bias)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of each text; a null one counts as empty."""
    return per_text(lambda: model.score, "double", pa.float64())(text)


def score_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (1 from 0.5 on)."""
    docs = read_texts(spark, base, "documents", "doc_id", "text")
    model = train_toxicity(docs, read_table(spark, base, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def keep_harmless(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text the model trained on them calls harmless, with all columns."""
    model = train_toxicity(docs, labels)
    rows = docs.select(F.struct("*").alias("row"))
    return rows.filter(toxicity_score(F.col("row.text"), model) < TOXIC_FROM).select("row.*")
