"""Shared pieces of the jobs on embedding vectors: which rows count, pages of vectors, exact distances."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Components of this size or more would overflow 64-bit squared distances.
COMPONENT_BOUND = 1 << 17


def is_usable(vector: Column, length: int) -> Column:
    """True for a vector of ``length`` components, all of them finite numbers within the bound."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x) < COMPONENT_BOUND, F.lit(False)))
    return F.coalesce((F.size(vector) == length) & fits, F.lit(False))


def floor_scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Every component as the integer floor(scale * x)."""
    return np.floor(vectors.astype(np.float64) * scale).astype(np.int64)


def matrix_of(column: pa.Array, length: int) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)


def pages_of(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of a task in tables of ``rows`` rows; the last one may be shorter."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            taken = batch.slice(0, rows - sum(b.num_rows for b in held))
            held.append(taken)
            batch = batch.slice(taken.num_rows)
            if sum(b.num_rows for b in held) == rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def pack_arrays(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def unpack_arrays(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data), allow_pickle=False) as arrays:
        return {name: arrays[name] for name in arrays.files}


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances between the rows of two integer matrices."""
    largest = max(np.abs(points).max(initial=0), np.abs(others).max(initial=0))
    # Doubles hold every sum below 2**53 exactly and multiply much faster than integers.
    kind = np.float64 if 4 * points.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    a, b = points.astype(kind), others.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)[None, :]).astype(np.int64)


def sums_by_key(partial: DataFrame, keys: list[str], width: int) -> dict[tuple[int, ...], tuple[int, list[int]]]:
    """Rows and component sums of every key, added up over all tasks.

    ``partial`` has the keys, ``rows`` and ``sums`` (``width`` numbers) and few distinct keys: one
    for each centroid, whatever the number of vectors.
    """
    added = partial.groupBy(*keys).agg(F.sum("rows").alias("rows"), *(F.sum(F.col("sums")[i]) for i in range(width)))
    return {tuple(row[: len(keys)]): (row["rows"], list(row[len(keys) + 1 :])) for row in added.collect()}
