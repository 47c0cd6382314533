"""Byte-level BPE encoding and decoding with a rank queue.

Encoding a part of text merges the adjacent pair with the lowest rank, the leftmost of equals,
until no pair has a rank.  The symbols are a linked list over the bytes.  Every rank has a bucket
of positions where its pair was seen, and a bitmap of two levels says which buckets hold any, so
the next rank is found with two find-first-set steps.  Positions whose pair has changed since are
skipped when their turn comes.  The time grows with the length of the part and the logarithm of a
bucket, so a part of a million letters is no trouble.

Many short parts share one queue, with borders between them that no pair crosses: a rank is then
found once for all parts that have it.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventroute.llm.texts import Remembered, read_texts, short_batches

RANK_FILE = "byte_bpe_50k.tiktoken"
# Splits a text into the parts that are encoded each on its own.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The bitmap's words have 256 bits.
WORD_SHIFT, WORD_MASK = 8, 255
BITS = [1 << k for k in range(256)]
BORDER = -1
# Parts share a queue until they have so many bytes; longer queues no longer fit the processor's cache.
BYTES_AT_ONCE = 16_000
# Chunks between spaces, and parts, that a Python worker remembers.
REMEMBERED_CHUNKS = 450_000
REMEMBERED_PARTS = 50_000
WIDE_SPACE = re.compile(r" \s|\s ")
# A chunk of Latin letters, and signs after them, is a part for the letters and one for the signs.
PLAIN_CHUNK = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def parse_ranks(content: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> str:
    """The content of a rank file; ``folder`` defaults to the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="ascii") as file:
        return file.read()


class RankQueue:
    """Merges parts by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        # A border is a symbol of its own, below all ranks.
        self.byte_ranks = [ranks.get(bytes([byte]), BORDER) for byte in range(256)]
        # Empty between calls.
        self.buckets: list[list[int] | None] = [None] * (max(ranks.values(), default=0) + 1)
        self.words = [0] * ((len(self.buckets) >> WORD_SHIFT) + 1)
        self.pair_ranks = {(token[0], token[1]): rank for token, rank in ranks.items() if len(token) == 2}

    def merge(self, parts: list[bytes]) -> list[bytes]:
        """The ids of every part, as 32-bit integers."""
        merged, group, size = [], [], 0
        for part in parts:
            group.append(part)
            size += len(part)
            if size >= BYTES_AT_ONCE:
                merged += self._merge_group(group)
                group, size = [], 0
        return merged + self._merge_group(group)

    def _merge_group(self, parts: list[bytes]) -> list[bytes]:
        text = b"\0".join([b"", *parts, b""])
        ids = self._merge_between(text, np.cumsum([0, *(len(part) + 1 for part in parts)]).tolist())
        found = np.array(ids, dtype=np.int32)
        ends, data = (4 * np.flatnonzero(found == BORDER)).tolist(), found.tobytes()
        return [data[start + 4 : end] for start, end in zip(ends, ends[1:], strict=False)]

    def _merge_between(self, text: bytes, borders: list[int]) -> list[int]:
        """The ids of all parts between the borders, which come as ids too.

        The queue lives in local variables, as method calls would cost more than the merges.
        """
        size, find = len(text), self.ranks.get
        symbol = list(map(self.byte_ranks.__getitem__, text))
        # The symbol at i covers text[i:after[i]]; before[i] is where the one to its left starts.
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        # Rank of the pair that starts with the symbol at i, None if it has none.
        pairs = list(map(self.pair_ranks.get, zip(text, text[1:], strict=False)))
        pairs.append(None)
        for border in borders:
            symbol[border] = BORDER
            pairs[border] = pairs[border - 1] = None
        buckets, words, summary = self.buckets, self.words, 0
        for i, rank in enumerate(pairs):
            if rank is not None:
                if buckets[rank]:
                    buckets[rank].append(i)
                else:
                    buckets[rank] = [i]
                    words[rank >> WORD_SHIFT] |= BITS[rank & WORD_MASK]
                    summary |= BITS[rank >> WORD_SHIFT]
        while summary:
            word = (summary & -summary).bit_length() - 1
            bits = words[word]
            rank = (word << WORD_SHIFT) + (bits & -bits).bit_length() - 1
            words[word] = bits = bits & (bits - 1)
            if not bits:
                summary &= summary - 1
            bucket, buckets[rank] = buckets[rank], None
            if len(bucket) > 1:
                bucket.sort()
            least = rank
            for place, i in enumerate(bucket):
                if pairs[i] != rank:
                    continue  # the pair has changed since it was put here
                middle = after[i]
                end = after[i] = after[middle]
                before[end] = i
                symbol[i] = rank
                pairs[middle] = None
                if symbol[end] != BORDER:
                    pairs[i] = new = find(text[i : after[end]])
                    if new is not None:
                        if buckets[new]:
                            buckets[new].append(i)
                        else:
                            buckets[new] = [i]
                            words[new >> WORD_SHIFT] |= BITS[new & WORD_MASK]
                            summary |= BITS[new >> WORD_SHIFT]
                        if new < least:
                            least = new
                else:
                    pairs[i] = None
                left = before[i]
                if symbol[left] != BORDER:
                    pairs[left] = new = find(text[left:end])
                    if new is not None:
                        if buckets[new]:
                            buckets[new].append(left)
                        else:
                            buckets[new] = [left]
                            words[new >> WORD_SHIFT] |= BITS[new & WORD_MASK]
                            summary |= BITS[new >> WORD_SHIFT]
                        if new < least:
                            least = new
                if least < rank:
                    # A lower rank has come up and goes first; the rest of this bucket waits.
                    if rest := bucket[place + 1 :]:
                        buckets[rank] = rest
                        words[word] |= BITS[rank & WORD_MASK]
                        summary |= BITS[word]
                    break
        ids, i = [], 0
        while i < size:
            ids.append(symbol[i])
            i = after[i]
        return ids


class BytePairEncoder:
    """Encodes texts and remembers the ids of short chunks and parts.

    A single space between other characters always begins a part, so a text may be taken chunk by
    chunk there; only texts with a space next to more white space are split as a whole.
    """

    def __init__(self, rank_file: str, pattern: str = PARTS) -> None:
        self.ranks = parse_ranks(rank_file)
        self.tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.queue = RankQueue(self.ranks)
        self.split = regex.compile(pattern).findall
        self.parts = Remembered(lambda part: self._merge_new([part])[0], REMEMBERED_PARTS)
        self.chunks = Remembered(lambda chunk: self.parts.joined(self._chunk_parts(chunk)), REMEMBERED_CHUNKS)

    def encode(self, text: str) -> bytes:
        """The ids of the text as 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; what is new in any of them is merged together."""
        begins, chunks = [], []
        for text in texts:
            first, *rest = [text] if WIDE_SPACE.search(text) else text.split(" ")
            begins.append(self.split(first))
            chunks.append(rest)
        starts = self.parts.joined_all(begins, self._merge_new)
        return [start + rest for start, rest in zip(starts, self.chunks.joined_all(chunks, self._encode_chunks), strict=True)]

    def _chunk_parts(self, chunk: str) -> list[str]:
        """The parts of a chunk and the space before it."""
        plain = PLAIN_CHUNK.fullmatch(chunk)
        if plain is None:
            return self.split(" " + chunk)
        letters, signs = plain.groups()
        return [" " + letters, signs] if signs else [" " + letters]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        return self.parts.joined_all(list(map(self._chunk_parts, chunks)), self._merge_new)

    def _merge_new(self, parts: list[str]) -> list[bytes]:
        """The ids of parts; one that is a token as a whole needs no merges."""
        data = [part.encode("utf-8", "surrogatepass") for part in parts]
        merged = iter(self.queue.merge([part for part in data if part not in self.ranks]))
        return [array("i", [self.ranks[part]]).tobytes() if part in self.ranks else next(merged) for part in data]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _encoder(rank_file: str) -> BytePairEncoder:
    """One encoder a Python worker, whose memory serves all of the worker's tasks."""
    return BytePairEncoder(rank_file)


def encode_text(text: Column, rank_file: str) -> Column:
    """The ids of each text, without special tokens; a null text has none.

    ``rank_file`` is the content of the file, so executors need no access to it.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(rank_file)
        for batch in batches:
            ids = encoder.encode_all([value.as_py() or "" for value in batch])
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))

    short_batches()
    return F.arrow_udf(encode, "array<int>")(text)


def decode_ids(ids: Column, rank_file: str) -> Column:
    """The bytes that a list of ids stands for; none for a null list."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(rank_file)
        for batch in batches:
            yield pa.array((encoder.decode(value.values.to_numpy().tolist() if value.is_valid else []) for value in batch), type=pa.binary())

    short_batches()
    return F.arrow_udf(decode, "binary")(ids)


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """Digest of every document's ids and of the bytes they decode to.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by spaces) and decoded_sha256.
    """
    rank_file = read_ranks()
    docs = read_texts(spark, base, "documents", "doc_id", "text")
    encoded = docs.select("doc_id", encode_text(F.col("text"), rank_file).alias("ids"))
    decoded = encoded.withColumn("decoded", decode_ids(F.col("ids"), rank_file))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
