"""Shared pieces of the text jobs: table readers, per-text functions and the labelled fold."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventroute.operators.spread import spread
from eventroute.session import fresh_dir
from eventroute.sources.tables import read_table

HELD_OUT_FOLDS = 5
TEXTS_AT_ONCE = 256
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_texts(spark: SparkSession, base: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a text table, dealt over enough tasks for work on whole texts."""
    return spread(read_table(spark, base, table).select(*columns))


def short_batches() -> None:
    """Hand texts to Python a few hundred at a time: Spark's usual 10,000 whole texts fill an executor."""
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_AT_ONCE))


class Remembered(dict[str, bytes]):
    """Results of a function for keys met of late; a lookup computes what is missing.

    Keys are kept in two generations of at most ``most`` each.  When the young one is full it
    replaces the old one, and keys that are met again move on, so frequent keys always stay.
    Keys longer than ``longest`` are computed anew each time.
    """

    def __init__(self, compute: Callable[[str], bytes], most: int, longest: int = 64) -> None:
        super().__init__()
        self.compute, self.most, self.longest = compute, most, longest
        self.old: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        self._keep(key, value)
        return value

    def _keep(self, key: str, value: bytes) -> None:
        if len(key) <= self.longest:
            if len(self) >= self.most:
                self.old = dict(self)
                self.clear()
            self[key] = value

    def joined_all(self, lists: list[list[str]], compute_all: Callable[[list[str]], Iterable[bytes]]) -> list[bytes]:
        """``joined`` for each list of keys; what is missing in any of them is computed all at once."""
        found = [list(map(self.get, keys)) for keys in lists]
        gaps = [[i for i, value in enumerate(values) if value is None] for values in found]
        missing = {keys[i] for keys, places in zip(lists, gaps, strict=True) for i in places}
        known = {key: self.old[key] for key in missing & self.old.keys()}
        new = list(missing - known.keys())
        known.update(zip(new, compute_all(new), strict=True))
        for key, value in known.items():
            self._keep(key, value)
        for keys, values, places in zip(lists, found, gaps, strict=True):
            for i in places:
                values[i] = known[keys[i]]
        return list(map(b"".join, found))

    def joined(self, keys: list[str]) -> bytes:
        """The results for all keys, one after the other."""
        return b"".join(map(self.__getitem__, keys))


def per_text(make: Callable[[], Callable[[str], Any]], returns: str, kind: pa.DataType) -> Callable[[Column], Column]:
    """A column function that applies ``make()`` to every text, a null one counting as empty.

    ``make`` runs once per task, so that what it loads or remembers is shared by the
    task's texts.  ``returns`` and ``kind`` are the result type for Spark and for Arrow.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        each = make()
        for batch in batches:
            yield pa.array((each(value.as_py() or "") for value in batch), type=kind)

    short_batches()
    return F.arrow_udf(apply, returns)


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no model learns from; a null id is one of them."""
    return F.pmod(F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)), F.lit(HELD_OUT_FOLDS)) == 0


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) of the rows that models may learn from.

    Rows without id or label are left out; of several labels for one id the largest counts.
    """
    usable = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    return usable.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def sample_ids(ids: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of (doc_id, ...), the same ones in every run."""
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps then start from files that outlive any executor.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
