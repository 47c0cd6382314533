"""SimHash fingerprints of whole texts over word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from eventroute.llm.texts import per_text

HASH_SEED = 42
HASHES_PER_COUNT = 1 << 16


def text_words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8 bytes: A-Z in lower case, split at ASCII white space only."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of every run of ``size`` words joined by spaces, repeats included.

    Fewer words than ``size`` make one shingle of the whole sequence; no words make none.
    """
    if not words:
        return np.empty(0, dtype=np.uint64)
    digest = xxhash.xxh64_intdigest
    joined = b" ".join(words)
    if len(words) <= size:
        return np.array([digest(joined, HASH_SEED)], dtype=np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    return np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), dtype=np.uint64)


def simhash(text: str | None, size: int) -> int:
    """The 64-bit fingerprint: a bit is 1 where over half the shingle hashes have it set."""
    hashes = shingle_hashes(text_words(text), size)
    if not len(hashes):
        return 0
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), HASHES_PER_COUNT):
        octets = hashes[at : at + HASHES_PER_COUNT].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash_column(text: Column, size: int) -> Column:
    """The fingerprint of each text as a signed 64-bit integer."""
    return per_text(lambda: lambda value: simhash(value, size), "long", pa.int64())(text)
