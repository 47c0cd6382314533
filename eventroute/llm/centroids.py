"""k-means over integer vectors through dictionaries of subvectors.

Vectors are cut into blocks of a few dimensions.  A page of vectors keeps, for every block, the
distinct subvectors that occur in it and one code per vector, without loss.  In each round the
squared distances of the distinct subvectors to the centroids are computed once; a vector's
distance is the sum of the entries that its codes name, and a cluster's sum is that of the
subvectors weighted by how often the cluster uses them.

Pages are made once and stored, so a lost executor costs no more than the reading of its pages.
Only one row per centroid leaves the tasks in a round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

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

CLUSTERS, ROUNDS, LENGTH, SCALE, SEED = 40, 5, 64, 256, 2
BLOCK = 2
# At most 65,536, as codes have 16 bits.
PAGE_ROWS = 16_384


class Page:
    """Vectors as codes into one dictionary of distinct subvectors per block."""

    def __init__(self, codes: np.ndarray, parts: list[np.ndarray]) -> None:
        self.codes, self.parts = codes, parts

    @classmethod
    def encode(cls, vectors: np.ndarray, block: int = BLOCK) -> Page:
        codes, parts = [], []
        for at in range(0, vectors.shape[1], block):
            distinct, code = np.unique(vectors[:, at : at + block], axis=0, return_inverse=True)
            parts.append(distinct)
            codes.append(code.reshape(-1).astype(np.uint16))
        return cls(np.array(codes), parts)

    def to_bytes(self) -> bytes:
        return pack_arrays(codes=self.codes, **{f"part{i}": part.astype(np.int32) for i, part in enumerate(self.parts)})

    @classmethod
    def from_bytes(cls, data: bytes) -> Page:
        arrays = unpack_arrays(data)
        return cls(arrays["codes"], [arrays[f"part{i}"].astype(np.int64) for i in range(len(arrays) - 1)])

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of every vector's nearest centroid, the smaller number on a tie."""
        total = np.zeros((self.codes.shape[1], len(centroids)), dtype=np.int64)
        at = 0
        for code, part in zip(self.codes, self.parts, strict=True):
            total += squared_distances(part, centroids[:, at : at + part.shape[1]])[code]
            at += part.shape[1]
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """Componentwise sums of the vectors of every cluster."""
        added = []
        for code, part in zip(self.codes, self.parts, strict=True):
            uses = np.bincount(cluster * len(part) + code, minlength=clusters * len(part)).reshape(clusters, -1)
            added.append(uses @ part)
        return np.concatenate(added, axis=1)


def encode_pages(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """Pages (``ids``, ``page``) of the rows (vec_id, embedding), stored."""
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pages_of(batches, PAGE_ROWS):
            ids = rows["vec_id"].combine_chunks()
            matrix = matrix_of(rows["embedding"].combine_chunks(), length)
            page = Page.encode(floor_scaled(matrix, scale)).to_bytes()
            offsets = pa.array([0, len(ids)], type=pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, ids), pa.array([page])], ["ids", "page"])

    return store(vectors.mapInArrow(encode, f"ids array<{kind}>, page binary"), "vector-pages")


def first_centroids(vectors: DataFrame, clusters: int, scale: int, seed: int) -> np.ndarray:
    """The vectors whose salted ids have the smallest SHA-256, in that order; rows without an id come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "embedding").select("embedding").limit(clusters).collect()
    return floor_scaled(np.array([row.embedding for row in rows], dtype=np.float64), scale)


def next_centroids(pages: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """One round: every vector to its nearest centroid, then every used centroid to floor(sum / count)."""
    clusters, length = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = np.zeros(clusters, dtype=np.int64), np.zeros((clusters, length), dtype=np.int64)
        for batch in batches:
            for data in batch["page"]:
                page = Page.from_bytes(data.as_py())
                cluster, _ = page.nearest(centroids)
                rows += np.bincount(cluster, minlength=clusters)
                sums += page.sums(cluster, clusters)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(clusters)), pa.array(rows), pa.array(sums.tolist(), type=pa.list_(pa.int64()))],
            ["cluster", "rows", "sums"],
        )

    partial = pages.select("page").mapInArrow(add_up, "cluster long, rows long, sums array<long>")
    moved = centroids.copy()
    for (cluster,), (rows, sums) in sums_by_key(partial.filter("rows > 0"), ["cluster"], length).items():
        moved[cluster] = [total // rows for total in sums]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, length: int = LENGTH,
    scale: int = SCALE, seed: int = SEED,
) -> tuple[DataFrame, np.ndarray]:
    """Clusters of the rows (vec_id, embedding), and the final centroids.

    Vectors that are null, of another length or hold null, non-finite or huge components (see
    ``COMPONENT_BOUND``) are left out.  Repeated rows count as often as they come, rows without
    an id are clustered like others, and other columns are ignored.  With fewer vectors than
    ``clusters`` every vector starts one.  Returns (vec_id, cluster, distance), the distance
    squared, and no rows for an empty table.
    """
    usable = vectors.select("vec_id", "embedding").filter(is_usable(F.col("embedding"), length))
    pages = encode_pages(usable, length, scale)
    centroids = first_centroids(usable, clusters, scale, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = next_centroids(pages, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data in zip(batch["ids"], batch["page"], strict=True):
                cluster, distance = Page.from_bytes(data.as_py()).nearest(centroids)
                columns = [ids.values, pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return pages.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), centroids


def label_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Cluster of every usable embedding, with the inertia of the cluster and of all.

    Returns vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 (of the final
    centroid's components as decimal integers, joined by commas).
    """
    found, centroids = cluster_vectors(read_texts(spark, base, "embeddings", "vec_id", "embedding"))
    found = store(found, "clusters")
    inertia = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
    rows = [(k, total, sum(inertia.values()), digests[k]) for k, total in inertia.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per centroid, so it fits every task.
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
