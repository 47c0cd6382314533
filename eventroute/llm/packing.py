"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents are cut into pieces of at most one sequence.  Where a piece goes depends on its length
alone, so the plan is made from the number of pieces of each length, which is at most one count a
token of a sequence, however many documents there are:

1. From the longest length down, the gap that it leaves is looked up among the sums of one, two and
   three other lengths.  A combination that fills the gap exactly is used as often as all its
   lengths are available.
2. What is left goes, longest first, into the open sequence with the smallest gap that holds it.

The plan is a list of patterns (lengths, times).  Pieces of one length are numbered, and the number
says which pattern, which copy of it and which place in it a piece takes.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventroute.llm.texts import Remembered, per_text, read_texts, store

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Chunks of text, and as many parts of them, whose ids a Python worker remembers.
REMEMBERED = 250_000
# Pieces of one length are numbered in this many independent runs.
RUNS = 64


# Chunks of plain Latin letters, digits, signs and line ends need no normaliser but lower case, and
# split as follows.  These are the tokenizer's own parts, stated for such characters.
PLAIN_CHUNK = re.compile("[\\t\\n\\r -~À-ÖØ-öø-ÿ]*")
PLAIN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
# The model knows bytes by signs: visible Latin-1 characters stand for themselves, the other bytes,
# in order, for the characters from 256 on.
_UNSEEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SIGNS = {byte: 256 + k for k, byte in enumerate(_UNSEEN_BYTES)}


class ChunkEncoder:
    """Encodes texts with a tokenizer, each chunk between spaces only once.

    For lower-casing tokenizers whose tokens never hold white space and that split as
    ``PLAIN_PARTS`` does.  Any other than a plain chunk takes the same steps as in the tokenizer's
    own ``encode``: normaliser, pre-tokeniser, then the model for each part.
    """

    def __init__(self, tokenizer_json: str, remembered: int = REMEMBERED) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.chunks = Remembered(self._encode_chunk, remembered)
        self.plain_parts = Remembered(self._encode_plain_part, remembered)

    def encode(self, text: str) -> bytes:
        """Ids of the text without special tokens, as little-endian unsigned 32-bit integers."""
        return self.chunks.joined(text.split(" "))

    def _encode_chunk(self, chunk: str) -> bytes:
        if PLAIN_CHUNK.fullmatch(chunk):
            lower = chunk.lower()
            return self.plain_parts[lower] if chunk.isalpha() else self.plain_parts.joined(PLAIN_PARTS.findall(lower))
        normal = self.tokenizer.normalizer.normalize_str(chunk)
        return b"".join(self._ids(part) for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def _encode_plain_part(self, part: str) -> bytes:
        return self._ids(part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_SIGNS))

    def _ids(self, part: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(part)]).tobytes()


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, remembered: int) -> ChunkEncoder:
    """One encoder a Python worker, whose memory serves all of the worker's tasks."""
    return ChunkEncoder(tokenizer_json, remembered)


def token_ids(text: Column, tokenizer_json: str, end_id: int = END_ID, remembered: int = REMEMBERED) -> Column:
    """Ids of each text and then ``end_id``, as little-endian unsigned 32-bit integers.

    ``tokenizer_json`` is the content of a lower-casing tokenizer file of the kind that
    ``ChunkEncoder`` takes.  ``remembered`` trades a worker's memory for speed.
    """

    def make() -> Callable[[str], bytes]:
        encoder, end = _encoder(tokenizer_json, remembered), array("I", [end_id]).tobytes()
        return lambda value: encoder.encode(value) + end

    return per_text(make, "binary", pa.binary())(text)


def cut_pieces(documents: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids) for (doc_id, ids): each document in pieces of ``capacity`` tokens."""
    tokens = (F.octet_length("ids") / 4).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(tokens - 1, F.lit(0)), F.lit(capacity).cast("long"))
    return documents.select("doc_id", "ids", F.posexplode(starts).alias("piece", "start")).select(
        "doc_id", "piece", "start",
        F.least(tokens - F.col("start"), F.lit(capacity)).alias("length"),
        F.substring("ids", (4 * F.col("start") + 1).cast("int"), F.lit(4 * capacity)).alias("ids"),
    )


class _Available:
    """How many pieces of each length are left, with bit sets that index the sums of two lengths.

    Bit k of ``lengths`` is set while a piece of length k is left, and bit capacity - k of
    ``mirrored``.  Shifted against each other, the two show every pair with a given sum at once.
    """

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity, self.left = capacity, [0] * (capacity + 1)
        self.lengths = self.mirrored = 0
        for length, n in counts.items():
            self.take(length, -n)

    def take(self, length: int, n: int) -> None:
        before, after = self.left[length] > 0, self.left[length] > n
        self.left[length] -= n
        if before != after:
            self.lengths ^= 1 << length
            self.mirrored ^= 1 << (self.capacity - length)

    def pair(self, total: int) -> tuple[int, ...] | None:
        """Two lengths with that sum, as unlike as there are."""
        pairs = self.lengths & (self.mirrored >> (self.capacity - total))
        if total % 2 == 0 and self.left[total // 2] == 1:
            pairs &= ~(1 << (total // 2))
        longer = pairs.bit_length() - 1
        return (longer, total - longer) if pairs else None

    def fill(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three lengths with that sum, as few as possible."""
        if self.left[gap]:
            return (gap,)
        if found := self.pair(gap):
            return found
        firsts = self.lengths & ((1 << gap) - 1)
        while firsts:
            first = firsts.bit_length() - 1
            firsts ^= 1 << first
            self.take(first, 1)
            found = self.pair(gap - first)
            self.take(first, -1)
            if found:
                return (first, *found)
        return None


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths, times) that hold ``counts[length]`` pieces of every length."""
    have = _Available(counts, capacity)
    plan: list[tuple[tuple[int, ...], int]] = []
    rest: dict[int, int] = {}
    for length in range(capacity, 0, -1):
        while have.left[length]:
            have.take(length, 1)
            filled = have.fill(capacity - length) if length < capacity else ()
            have.take(length, -1)
            if filled is None:
                rest[length] = have.left[length]
                have.take(length, have.left[length])
                break
            pattern = (length, *filled)
            use = Counter(pattern)
            times = min(have.left[k] // n for k, n in use.items())
            for k, n in use.items():
                have.take(k, n * times)
            plan.append((pattern, times))
    return plan + _best_fit(rest, capacity)


def _best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, with equal sequences handled together."""
    open_at: dict[int, Counter] = {}
    gaps: list[int] = []

    def put(pattern: tuple[int, ...], times: int) -> None:
        gap = capacity - sum(pattern)
        if gap not in open_at:
            open_at[gap] = Counter()
            insort(gaps, gap)
        open_at[gap][pattern] += times

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = capacity // length
                if left >= each:
                    put((length,) * each, left // each)
                if left % each:
                    put((length,) * (left % each), 1)
                break
            gap = gaps[at]
            pattern, there = open_at[gap].popitem()
            if not open_at[gap]:
                del open_at[gap], gaps[at]
            fits = min(gap // length, left)
            times = min(there, left // fits)
            put(pattern + (length,) * fits, times)
            if there > times:
                put(pattern, there - times)
            left -= fits * times
    return [item for patterns in open_at.values() for item in patterns.items()]


def _places(spark: SparkSession, plan: list[tuple[tuple[int, ...], int]]) -> DataFrame:
    """(length, first, last, sequence, offset): where pieces number first..last of a length go."""
    used: Counter = Counter()
    rows, sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], used[length] + times - 1, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return spark.createDataFrame(rows, "length long, first long, last long, sequence long, offset long")


def _numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``number``: 0, 1, 2, ... among the pieces of the same length.

    A length that very many pieces have is numbered in runs, each of which starts where the one
    before it ends.
    """
    runs = pieces.withColumn("run", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RUNS)))
    sizes = runs.groupBy("length", "run").count()
    before = Window.partitionBy("length").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("run_start"))
    within = Window.partitionBy("length", "run").orderBy("doc_id", "piece", "ids_crc32")
    numbered = runs.withColumn("place", F.row_number().over(within) - 1).join(starts, ["length", "run"])
    return numbered.withColumn("number", F.col("run_start") + F.col("place")).drop("run", "place", "run_start")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, each sequence filled from 0 without gaps.

    ``pieces`` is a stored table with doc_id, piece, length (1 to ``capacity``) and ids_crc32.
    The driver sees one count for each length; the plan, sent to all tasks, has a few ranges of
    numbers for each length, whatever the number of pieces.
    """
    spark = pieces.sparkSession
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = F.broadcast(_places(spark, plan_packing(counts, capacity)).groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct("first", "last", "sequence", "offset"))).alias("ranges")
    ))
    found = F.filter("ranges", lambda r: (r["first"] <= F.col("number")) & (F.col("number") <= r["last"]))[0]
    return _numbered(pieces).join(places, "length").withColumn("range", found).select(
        *pieces.columns,
        (F.col("range.sequence") + F.col("number") - F.col("range.first")).alias("sequence_id"),
        F.col("range.offset").alias("offset"),
    )


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The content of a tokenizer file; ``folder`` defaults to the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_texts(
    docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS, remembered: int = REMEMBERED
) -> DataFrame:
    """Tokenise and pack the ``text`` of every row of ``docs``.

    Returns one row a piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    A null text counts as empty and still takes its end id.  Rows with the same doc_id are packed
    each on its own.
    """
    ids = docs.select("doc_id", token_ids(F.col("text"), tokenizer_json, remembered=remembered).alias("ids"))
    pieces = cut_pieces(ids, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(store(pieces, "pieces"), capacity)


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_texts(read_texts(spark, base, "documents", "doc_id", "text"), read_tokenizer())
