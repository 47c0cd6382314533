"""Vectors as short codes: one codebook for each of several equal parts of the dimensions.

Codebooks are fitted by Lloyd's rounds over cover trees.  A page of vectors holds one tree for
each part.  A node covers a run of the page's points: all lie within its radius of its first
point, and its children cover them with smaller radii.  Sums over a run come from running totals.
In a round the codebook's entries compete for a node as a whole: by the triangle inequality

* an entry that is farther from the first point than the nearest one by more than two radii can
  win none of the node's points and is dropped for all that is below;
* if only one entry is left, the whole run goes to it, without a look at its points.

Only points of small nodes that several entries still compete for are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventroute.llm.texts import read_texts, store
from eventroute.llm.vectors import (
    floor_scaled,
    is_usable,
    matrix_of,
    pack_arrays,
    pages_of,
    squared_distances,
    sums_by_key,
    unpack_arrays,
)
from eventroute.operators.joins import dimension_join

PARTS, ENTRIES, ROUNDS, LENGTH, SCALE = 4, 256, 4, 64, 1024
PAGE_ROWS = 4096
# Nodes of at most this many points have no children; the radius shrinks by this factor a level.
LEAF_POINTS = 12
SHRINK = 0.7
# Added to radii, so that rounding in a square root never decides a point.
SLACK = 1e-6


class CoverTree(NamedTuple):
    """Points in tree order and the nodes, each a run [start, end) of them.

    ``order`` has the places of the points in the page; the children of a node are the nodes
    [child, child_end), none for a leaf.
    """

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    child_end: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        order = np.arange(len(points))
        values = points.astype(np.float64)
        nodes: list[list[float]] = []

        def add(start: int, end: int) -> None:
            gaps = values[order[start:end]] - values[order[start]]
            nodes.append([start, end, float(np.sqrt((gaps * gaps).sum(axis=1).max())), 0, 0])

        add(0, len(points))
        at = 0
        while at < len(nodes):
            start, end, radius = int(nodes[at][0]), int(nodes[at][1]), nodes[at][2]
            if end - start > LEAF_POINTS and radius > 0:
                nodes[at][3] = len(nodes)
                reach = (radius * SHRINK) ** 2
                rest = order[start:end].copy()
                while len(rest):
                    # The first child keeps the node's own first point.
                    gaps = values[rest] - values[rest[0]]
                    near = (gaps * gaps).sum(axis=1) <= reach
                    taken = rest[near]
                    order[start : start + len(taken)] = taken
                    add(start, start + len(taken))
                    start += len(taken)
                    rest = rest[~near]
                nodes[at][4] = len(nodes)
            at += 1
        start, end, radius, child, child_end = np.array(nodes).T
        runs = [column.astype(np.int32) for column in (order, start, end)]
        return cls(points[order].astype(np.int32), *runs, radius, child.astype(np.int32), child_end.astype(np.int32))

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
        """The nearest entry of every point in tree order, the lower index on a tie.

        Also returns the runs (start, end, entry) that were given away whole.
        """
        winner = np.empty(len(self.points), dtype=np.int64)
        runs: list[tuple[int, int, int]] = []
        nodes, rivals = np.array([0]), np.ones((1, len(entries)), dtype=bool)
        while len(nodes):
            gaps = np.sqrt(squared_distances(self.points[self.start[nodes]], entries))
            gaps[~rivals] = np.inf
            best = gaps.argmin(axis=1)
            radius = self.radius[nodes]
            reach = gaps.min(axis=1) + 2 * radius + SLACK
            rivals = gaps <= reach[:, None]
            # Points of a node without extent are all alike, so their nearest entry is that of the first.
            whole = (rivals.sum(axis=1) == 1) | (radius == 0)
            for node, entry in zip(nodes[whole].tolist(), best[whole].tolist(), strict=True):
                winner[self.start[node] : self.end[node]] = entry
                runs.append((self.start[node], self.end[node], entry))
            leaf = ~whole & (self.child[nodes] == 0)
            self._compare(nodes[leaf], rivals[leaf], entries, winner)
            inner = ~whole & ~leaf
            counts = (self.child_end - self.child)[nodes[inner]]
            first = np.repeat(self.child[nodes[inner]] - np.cumsum(counts) + counts, counts)
            nodes, rivals = first + np.arange(counts.sum()), np.repeat(rivals[inner], counts, axis=0)
        return winner, runs

    def _compare(self, nodes: np.ndarray, rivals: np.ndarray, entries: np.ndarray, winner: np.ndarray) -> None:
        """Give every point of the leaves to the nearest of the leaf's rivals."""
        counts = (self.end - self.start)[nodes]
        places = np.repeat(self.start[nodes] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        gaps = squared_distances(self.points[places], entries)
        gaps[~np.repeat(rivals, counts, axis=0)] = np.iinfo(np.int64).max
        winner[places] = gaps.argmin(axis=1)

    def sums(self, winner: np.ndarray, runs: list[tuple[int, int, int]], entries: int) -> np.ndarray:
        """Componentwise sums of the points of every entry; runs are taken from running totals."""
        totals = np.concatenate([np.zeros((1, self.points.shape[1]), np.int64), np.cumsum(self.points, axis=0, dtype=np.int64)])
        added = np.zeros((entries, self.points.shape[1]), dtype=np.int64)
        single = np.ones(len(winner), dtype=bool)
        for start, end, entry in runs:
            added[entry] += totals[end] - totals[start]
            single[start:end] = False
        np.add.at(added, winner[single], self.points[single])
        return added


def plant_trees(vectors: DataFrame, parts: int, length: int, scale: int) -> DataFrame:
    """Pages (``rows``, ``trees``) of the rows (vec_id, label, embedding), stored."""
    kept = vectors.select(F.struct("vec_id", "label").alias("about"), "embedding")

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in pages_of(batches, PAGE_ROWS):
            about = page["about"].combine_chunks()
            matrix = floor_scaled(matrix_of(page["embedding"].combine_chunks(), length), scale)
            trees = [pack_arrays(**CoverTree.build(part)._asdict()) for part in np.split(matrix, parts, axis=1)]
            offsets = pa.array([0, len(about)], type=pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, about), pa.array([trees])], ["rows", "trees"])

    about_type = kept.schema["about"].dataType.simpleString()
    return store(kept.mapInArrow(plant, f"rows array<{about_type}>, trees array<binary>"), "cover-trees")


def next_codebooks(pages: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round over all parts; ``codebooks`` has the axes part, entry, component."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros((parts, entries), dtype=np.int64)
        sums = np.zeros((parts, entries, width), dtype=np.int64)
        for batch in batches:
            for trees in batch["trees"]:
                for part, data in enumerate(trees.as_py()):
                    tree = CoverTree(**unpack_arrays(data))
                    winner, runs = tree.nearest(codebooks[part])
                    rows[part] += np.bincount(winner, minlength=entries)
                    sums[part] += tree.sums(winner, runs, entries)
        part, entry = np.nonzero(rows)
        columns = [part, entry, rows[part, entry]]
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, columns), pa.array(sums[part, entry].tolist(), type=pa.list_(pa.int64()))],
            ["part", "entry", "rows", "sums"],
        )

    partial = pages.select("trees").mapInArrow(add_up, "part long, entry long, rows long, sums array<long>")
    moved = codebooks.copy()
    for (part, entry), (rows, sums) in sums_by_key(partial, ["part", "entry"], width).items():
        moved[part, entry] = [total // rows for total in sums]
    return moved


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
    length: int = LENGTH, scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of the rows (vec_id, label, embedding), and the codebooks by part, entry and component.

    Vectors that are null, of another length or hold null, non-finite or huge components (see
    ``COMPONENT_BOUND``) are left out.  Repeated rows count as often as they come; rows without an
    id are coded too, but start an entry only if too few others are there.  Other columns are
    ignored.  With fewer vectors than ``entries`` the codebooks are as short.  Returns (vec_id,
    label, code, error), the error being the squared distance to what the code stands for, and no
    rows for an empty table.
    """
    usable = vectors.select("vec_id", "label", "embedding").filter(is_usable(F.col("embedding"), length))
    pages = plant_trees(usable, parts, length, scale)
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).collect()
    start = floor_scaled(np.array([row.embedding for row in first], dtype=np.float64).reshape(-1, length), scale)
    codebooks = start.reshape(len(start), parts, length // parts).swapaxes(0, 1)
    for _ in range(rounds if len(start) else 0):
        codebooks = next_codebooks(pages, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees in zip(batch["rows"], batch["trees"], strict=True):
                codes = np.empty((len(rows), parts), dtype=np.uint8 if entries <= 256 else np.uint32)
                error = np.zeros(len(rows), dtype=np.int64)
                for part, data in enumerate(trees.as_py()):
                    tree = CoverTree(**unpack_arrays(data))
                    winner, _ = tree.nearest(codebooks[part])
                    gaps = tree.points - codebooks[part][winner]
                    codes[tree.order, part] = winner
                    error[tree.order] += (gaps * gaps).sum(axis=1)
                about = rows.values
                columns = [about.field("vec_id"), about.field("label"), pa.array(codes.tolist(), type=pa.list_(pa.int32())), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    kinds = {name: usable.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code array<int>, error long"
    return pages.mapInArrow(encode, schema), codebooks


def label_codes(spark: SparkSession, base: str) -> DataFrame:
    """Code and error of every usable embedding, with the error summed over its label.

    Returns vec_id, code (two hex digits a part), error, label_error (rows without a label are
    summed together) and codebooks_sha256 (of all components as decimal integers, joined by commas).
    """
    found, codebooks = compress_vectors(read_texts(spark, base, "embeddings", "vec_id", "label", "embedding"))
    found = store(found, "vector-codes")
    sums = found.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    digits = F.transform("code", lambda index: F.lower(F.lpad(F.hex(index), 2, "0")))
    return dimension_join(found, sums, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.concat_ws("", digits).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
