"""Quality rules: reject texts whose make-up is far from that of any language.

Each text gives two histograms: its characters by class (vowel and consonant letters, capitals,
digits, spaces, punctuation, symbols, letters beyond ASCII) and its words by common word (with one
bin for all other words).  The references are the median histograms of the texts of each language,
over the whole table: as long as most texts of a language are sound, the others don't move the
norm, however odd they are.  Every distinct text counts once and only if it passes the base rules,
so a text does not become the norm by being copied.  Languages with few texts share one reference.

A text is rejected when its Jensen-Shannon distance to the nearest reference is too large in either
histogram.  Short texts say little about a distribution, so each histogram has a length under which
it decides nothing.

Before that come the base rules: at least 50 words, and no more than half of them in repeated
three-word runs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventroute.llm.texts import per_text, read_texts, store

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

COMMON_WORDS = {
    "en": "the of and to a in is that for it as was with be by on not he this are or his from at which but have an",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec elle",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus le ya o",
}
CHARACTER_CLASSES = {
    "vowel": b"aeiou",
    "consonant": b"bcdfghjklmnpqrstvwxyz",
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\n\r\x0b\x0c",
    "punctuation": b".,;:'\"?!()-",
    "symbol": b"#*$%&|<>@^_`~=+/\\[]{}",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}
# Distances above which a text is rejected, and the least text that each histogram needs.
MOST_CLASS_DISTANCE = 0.21
MOST_WORD_DISTANCE = 0.4
LEAST_CLASS_CHARS = 200
LEAST_COMMON_WORDS = 100
# A language needs so many distinct texts, and so large a share of all, for a reference of its own.
LEAST_TEXTS = 20
LEAST_SHARE = 0.001
MEDIAN_ACCURACY = 1000

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"

_LISTED = sorted({w.encode() for words in COMMON_WORDS.values() for w in words.split()})
_CLASS_OF_BYTE = np.zeros((256, len(CHARACTER_CLASSES)))
for _k, _members in enumerate(CHARACTER_CLASSES.values()):
    _CLASS_OF_BYTE[list(_members), _k] = 1
_PLAIN = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def histograms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the text's characters by class and of its words by common word, others last."""
    raw = text.encode("utf-8", "surrogatepass")
    classes = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) @ _CLASS_OF_BYTE
    words = Counter(raw.translate(_PLAIN).split())
    common = [words[w] for w in _LISTED]
    return classes, np.array([*common, words.total() - sum(common)], dtype=float)


def _entropy(shares: np.ndarray) -> np.ndarray:
    return -np.sum(shares * np.log2(np.maximum(shares, 1e-300)), axis=-1)


def jensen_shannon(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Distance of a histogram to each row of ``references``: 0 for equal shares, 1 for disjoint ones."""
    shares = counts / counts.sum()
    divergence = _entropy((shares + references) / 2) - (_entropy(shares) + _entropy(references)) / 2
    return np.sqrt(np.maximum(divergence, 0))


def repeated_run_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a run of ``size`` words found twice or more, the first find included."""
    runs = list(zip(*(words[k:] for k in range(size)), strict=False))
    if len(set(runs)) == len(runs):
        return 0
    times = Counter(runs)
    covered, end = 0, 0
    for at, run in enumerate(runs):
        if times[run] > 1:
            covered += at + size - max(at, end)
            end = at + size
    return covered


def base_counts(text: str) -> dict[str, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated runs of a text."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text) - (len(raw) - len(raw.translate(None, SPACES))),
        "n_symbols": len(raw) - len(raw.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_run_words(words),
    }


def fails_base_rules(found: dict[str, int]) -> bool:
    """Whether a text with these ``base_counts`` is too short or repeats itself too much."""
    return found["n_words"] < LEAST_WORDS or 100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"]


def language_references(docs: DataFrame) -> np.ndarray:
    """Median histograms of each language, one row each, over its distinct texts that pass the base rules.

    Documents without a language count as one more language.  Languages with too few texts (see
    ``LEAST_TEXTS`` and ``LEAST_SHARE``) are put together, with the medians of their medians; their
    reference counts if it stands for enough texts or is the only one.  So the driver gets a bounded
    number of rows, and a few odd texts with a language of their own set no norm.
    """

    def make() -> Callable[[str], list[float] | None]:
        def shares(text: str) -> list[float] | None:
            classes, common = histograms(text)
            if common.sum() < LEAST_WORDS or not classes.sum() or fails_base_rules(base_counts(text)):
                return None
            return [*(classes / classes.sum()), *(common / common.sum())]

        return shares

    shares = per_text(make, "array<double>", pa.list_(pa.float64()))
    width = len(CHARACTER_CLASSES) + len(_LISTED) + 1
    names = [f"s{k}" for k in range(width)]
    texts = docs.select(F.col("lang").alias("language"), F.md5("text").alias("print"), shares(F.col("text")).alias("shares"))
    texts = texts.filter(F.col("shares").isNotNull()).distinct()
    medians = store(
        texts.groupBy("language").agg(
            F.count("*").alias("texts"), *(F.percentile_approx(F.col("shares")[k], 0.5, MEDIAN_ACCURACY).alias(name) for k, name in enumerate(names))
        ),
        "language-medians",
    )
    least = max(LEAST_TEXTS, LEAST_SHARE * (medians.agg(F.sum("texts")).first()[0] or 0))
    own = medians.filter(F.col("texts") >= least).orderBy("language").collect()
    others = medians.filter(F.col("texts") < least).agg(
        F.sum("texts").alias("texts"), *(F.percentile_approx(name, 0.5, MEDIAN_ACCURACY).alias(name) for name in names)
    ).first()
    if others.texts and (others.texts >= least or not own):
        own.append(others)
    rows = np.array([[row[name] for name in names] for row in own], dtype=float).reshape(-1, width)
    # Medians of shares do not add up to one by themselves.
    parts = np.split(rows, [len(CHARACTER_CLASSES)], axis=1)
    return np.concatenate([part / np.maximum(part.sum(axis=1, keepdims=True), 1e-300) for part in parts], axis=1)


def quality_report(text: Column, references: np.ndarray) -> Column:
    """Counts, distances and verdict of each text, as a struct.

    A distance is null where the text is too short for it or no reference exists.
    """

    class_references = references[:, : len(CHARACTER_CLASSES)]
    word_references = references[:, len(CHARACTER_CLASSES) :]

    def make() -> Callable[[str], dict]:
        def report(value: str) -> dict:
            found = base_counts(value)
            classes, common = histograms(value)
            failed = fails_base_rules(found)
            by_class = by_word = None
            if len(references) and classes.sum() >= LEAST_CLASS_CHARS:
                by_class = float(jensen_shannon(classes, class_references).min())
            if len(references) and common.sum() >= LEAST_COMMON_WORDS:
                by_word = float(jensen_shannon(common, word_references).min())
            far = (by_class or 0) > MOST_CLASS_DISTANCE or (by_word or 0) > MOST_WORD_DISTANCE
            return found | {"base_failed": failed, "kept": not failed and not far, "class_distance": by_class, "word_distance": by_word}

        return report

    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    flags, distances = ["base_failed", "kept"], ["class_distance", "word_distance"]
    returns = ", ".join([f"{c} long" for c in counts] + [f"{c} boolean" for c in flags] + [f"{c} double" for c in distances])
    kind = pa.struct([(c, pa.int64()) for c in counts] + [(c, pa.bool_()) for c in flags] + [(c, pa.float64()) for c in distances])
    return per_text(make, returns, kind)(text)


def judge_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's doc_id with its counts, distances and verdict; a null text counts as empty."""
    docs = read_texts(spark, base, "documents", "doc_id", "text", "lang")
    report = quality_report(F.col("text"), language_references(docs))
    return docs.select("doc_id", report.alias("report")).select("doc_id", "report.*")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"))
    report = quality_report(F.col("row.text"), language_references(docs))
    return rows.filter(report["kept"]).select("row.*")
