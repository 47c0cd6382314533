"""Jobs on embedding vectors against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from eventroute.llm import centroids, near_vectors, vector_codes, vector_graph
from eventroute.llm.vectors import squared_distances

LENGTH = 8
COLUMNS = "vec_id long, embedding array<float>, label int, cluster string, code int, distance long, rows long"


def made_up_rows(count: int, seed: int) -> list[tuple]:
    """Vectors around a few points, with repeats, ties and unusable ones."""
    rng = random.Random(seed)
    middles = [[rng.gauss(0, 1) for _ in range(LENGTH)] for _ in range(4)]
    vectors = [[x + rng.gauss(0, 0.05) for x in rng.choice(middles)] for _ in range(count)]
    vectors += [vectors[0], vectors[0], [0.0] * LENGTH, [-0.5] * LENGTH, [0.5] * LENGTH]
    vectors += [None, [], [1.0], [None] * LENGTH, [float("nan")] * LENGTH, [float("inf")] + [0.0] * (LENGTH - 1), [3e38] * LENGTH]
    rows = [(i, v, None if i % 7 == 0 else i % 3, "c", None, i, None) for i, v in enumerate(vectors)]
    return [*rows, rows[1], (None, vectors[2], 1, None, None, None, None)]


def usable(rows: list[tuple]) -> list[tuple]:
    return [r for r in rows if r[1] is not None and len(r[1]) == LENGTH and all(x is not None and abs(x) < 1e5 for x in r[1])]


def integers(rows: list[tuple], scale: int) -> np.ndarray:
    return np.floor(np.array([r[1] for r in rows], dtype=np.float32).astype(np.float64) * scale).astype(np.int64)


def lloyd(points: np.ndarray, start: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    middles = start.copy()
    for last in [False] * rounds + [True]:
        gaps = ((points[:, None] - middles[None]) ** 2).sum(axis=2)
        nearest = gaps.argmin(axis=1)
        if last:
            return middles, nearest, gaps.min(axis=1)
        for k in set(nearest.tolist()):
            middles[k] = points[nearest == k].sum(axis=0) // (nearest == k).sum()
    raise AssertionError


@pytest.mark.parametrize("count", [300, 3])
def test_clusters_equal_plain_rounds(spark, count):
    rows = made_up_rows(count, seed=count)
    found, middles = centroids.cluster_vectors(spark.createDataFrame(rows, COLUMNS).repartition(3), 12, 3, LENGTH)
    kept = usable(rows)
    kept.sort(key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    points = integers(kept, 256)
    wanted, nearest, gaps = lloyd(points, points[:12], 3)
    assert middles.tolist() == wanted.tolist()
    got = sorted(map(tuple, found.collect()), key=repr)
    assert got == sorted(zip([r[0] for r in kept], nearest.tolist(), gaps.tolist(), strict=True), key=repr)


@pytest.mark.parametrize("count", [300, 3])
def test_codes_equal_plain_rounds(spark, count):
    rows = made_up_rows(count, seed=count)
    found, codebooks = vector_codes.compress_vectors(spark.createDataFrame(rows, COLUMNS).repartition(3), 2, 16, 3, LENGTH)
    kept = sorted(usable(rows), key=lambda r: (r[0] is None, r[0], r[1]))
    codes, error = [], 0
    for part, points in enumerate(np.split(integers(kept, 1024), 2, axis=1)):
        wanted, nearest, gaps = lloyd(points, points[:16], 3)
        assert codebooks[part].tolist() == wanted.tolist()
        codes.append(nearest.tolist())
        error = error + gaps
    wanted_rows = [(r[0], r[2], list(code), e) for r, code, e in zip(kept, zip(*codes, strict=True), error.tolist(), strict=True)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(wanted_rows, key=repr)


def test_no_vectors_give_no_rows(spark):
    for rows in ([], [(1, None, 1, None, None, None, None)]):
        vectors = spark.createDataFrame(rows, COLUMNS)
        assert centroids.cluster_vectors(vectors)[0].count() == 0
        assert vector_codes.compress_vectors(vectors)[0].count() == 0


def test_cover_tree_gives_runs_away_whole():
    rng = np.random.default_rng(1)
    groups = [rng.integers(-5, 5, (400, 4)) + middle for middle in (0, 1000, 5000)]
    tree = vector_codes.CoverTree.build(np.concatenate(groups))
    entries = np.array([[0] * 4, [1000] * 4, [5000] * 4, [5000] * 4])
    winner, runs = tree.nearest(entries)
    assert sorted(winner.tolist()) == [0] * 400 + [1] * 400 + [2] * 400
    assert len(runs) < 100 and sum(end - start for start, end, _ in runs) >= 800
    sums = tree.sums(winner, runs, 4)
    assert sums[:3].tolist() == [group.sum(axis=0).tolist() for group in groups] and not sums[3].any()


def test_distances_of_large_integers_are_exact():
    points = np.array([[1 << 27, -(1 << 27) + 1]])
    assert squared_distances(points, -points).tolist() == [[4 * ((1 << 54) + ((1 << 27) - 1) ** 2)]]


def plain_links(rows: list[tuple], least: float) -> dict[int, tuple]:
    """Links and components of every row number by comparing all pairs."""
    fits = [r[1] is not None and r[2] is not None and len(r[1]) > 0 and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1]) for r in rows]
    units = [vector_graph.unit_rows(np.array([r[1]], dtype=np.float32))[0] if fit else None for r, fit in zip(rows, fits, strict=True)]
    near = {
        i: [j for j in range(len(rows)) if i != j and fits[i] and fits[j] and rows[i][2] == rows[j][2]
            and len(units[i]) == len(units[j]) and units[i] @ units[j] >= least]
        for i in range(len(rows))
    }
    wanted = {}
    for i, row in enumerate(rows):
        reached, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - reached
            reached |= new
            todo += new
        least_id = min((rows[j][0] for j in reached if rows[j][0] is not None), default=None)
        wanted[i] = (row[0], len(near[i]), least_id, row[0] == least_id)
    return wanted


@pytest.mark.parametrize("shard_nodes", [4096, 60])
def test_near_vectors_equal_all_pairs(spark, shard_nodes):
    rng = random.Random(5)
    rows = made_up_rows(300, seed=9)
    middles = [[rng.gauss(0, 1) for _ in range(LENGTH)] for _ in range(40)]
    for _ in range(400):
        rows.append((len(rows) + 10, [x + rng.gauss(0, 0.1) for x in rng.choice(middles)], 1, None, None, None, None))
    found = near_vectors.link_vectors(spark.createDataFrame(rows, COLUMNS).repartition(3), 0.98, shard_nodes)
    wanted = plain_links(rows, 0.98)
    assert sum(links for _, links, _, _ in wanted.values()) > 1000
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(wanted.values(), key=repr)


def test_no_near_vectors_among_none(spark):
    assert near_vectors.link_vectors(spark.createDataFrame([], COLUMNS)).count() == 0
    rows = [(4, None, 1, None, None, None, None), (None, [1.0], None, None, None, None, None)]
    found = near_vectors.link_vectors(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(map(tuple, found), key=repr) == [(4, 0, 4, True), (None, 0, None, True)]


def test_graph_search_finds_a_group_from_afar():
    rng = np.random.default_rng(3)
    group = rng.normal(size=64) + rng.normal(size=(200, 64)) * 0.1
    units = vector_graph.unit_rows(np.concatenate([rng.normal(size=(2000, 64)), group]))
    start, to, _ = vector_graph.robust_graph(units, 16)
    assert np.bincount(start).max() < 200
    queries = units[-200:]
    one, other = vector_graph.range_search(units, start, to, queries, np.arange(2000, 2200), vector_graph.shard_centre(units), 0.95, 32)
    assert sorted(zip(one, other, strict=True)) == list(zip(*np.nonzero(queries @ units.T >= 0.95), strict=True))
