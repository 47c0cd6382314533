"""Neighbour graphs over the unit vectors of one shard: building and searching, a block of rows at a time."""

from __future__ import annotations

import numpy as np

ROWS_AT_ONCE = 128
PAIRS_AT_ONCE = 1 << 17
# A candidate is dropped if a kept neighbour is closer to it than the node by this factor.
ALPHA = 1.2
FAR_NEIGHBOURS = 4
EXPANDED_AT_ONCE = 4
# Cosines this much below the range are verified too, so that rounding loses no pair.
SLACK = 1e-9


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one, in double precision; huge and tiny rows are scaled first."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def shard_centre(units: np.ndarray) -> int:
    """The medoid: the vector nearest to the mean."""
    return int((units @ units.mean(axis=0)).argmax())


def robust_graph(units: np.ndarray, degree: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges (start, to, cosine) of a pruned graph over all rows.

    A node takes its nearest candidate, drops the candidates that this one leads to, and so on.
    Some far nodes are added, so that a search can cross the shard, and every node also keeps the
    nearest ``degree`` of those that chose it, or chose it first.
    """
    count = len(units)
    pool = min(3 * degree, count - 1)
    if pool < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    starts, ends = [], []
    for at in range(0, count, ROWS_AT_ONCE):
        rows = np.arange(at, min(at + ROWS_AT_ONCE, count))
        cosines = units[rows] @ units.T
        cosines[np.arange(len(rows)), rows] = -np.inf
        near = np.argpartition(-cosines, pool - 1, axis=1)[:, :pool]
        close = np.take_along_axis(cosines, near, axis=1)
        order = np.argsort(-close, axis=1)
        near, close = np.take_along_axis(near, order, axis=1), np.take_along_axis(close, order, axis=1)
        members = units[near]
        between = 2 - 2 * (members @ members.transpose(0, 2, 1))
        gap = 2 - 2 * close
        free, place = np.ones(near.shape, dtype=bool), np.arange(len(rows))
        for _ in range(min(degree, pool)):
            best = free.argmax(axis=1)
            left = free[place, best]
            starts.append(rows[left])
            ends.append(near[place, best][left])
            free &= ALPHA * ALPHA * between[place, best] > gap
            free[place, best] = False
            if not free.any():
                break
    far = np.random.default_rng(count).integers(0, count, (FAR_NEIGHBOURS, count))
    start, to = np.concatenate([*starts, *np.tile(np.arange(count), (FAR_NEIGHBOURS, 1))]), np.concatenate([*ends, *far])
    start, to = np.divmod(np.unique(start * count + to), count)
    start, to = start[start != to], to[start != to]
    cosine = np.concatenate([(units[start[a : a + PAIRS_AT_ONCE]] * units[to[a : a + PAIRS_AT_ONCE]]).sum(axis=1)
                             for a in range(0, max(len(start), 1), PAIRS_AT_ONCE)])
    order = np.lexsort((-cosine, to))
    rank = np.arange(len(to)) - np.searchsorted(to[order], to[order])
    # A node's nearest neighbour always keeps it, however many others chose that one: no node is lost.
    chosen = np.lexsort((-cosine, start))
    chosen = chosen[np.unique(start[chosen], return_index=True)[1]]
    back = np.union1d(order[rank < degree], chosen)
    edges = np.concatenate([start * count + to, to[back] * count + start[back]])
    edges, first = np.unique(edges, return_index=True)
    return edges // count, edges % count, np.concatenate([cosine, cosine[back]])[first]


def _lists(start: np.ndarray, to: np.ndarray, count: int) -> np.ndarray:
    """Neighbours of every node in a row, filled up with the node itself."""
    order = np.argsort(start, kind="stable")
    start, to = start[order], to[order]
    place = np.arange(len(start)) - np.searchsorted(start, start)
    lists = np.repeat(np.arange(count)[:, None], place.max(initial=0) + 1, axis=1)
    lists[start, place] = to
    return lists


def range_search(
    units: np.ndarray, start: np.ndarray, to: np.ndarray, queries: np.ndarray, entries: np.ndarray, medoid: int,
    least: float, width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) with a cosine of at least ``least`` that a search of the graph finds.

    A search keeps the ``width`` best nodes and follows their lists, beginning at the medoid and the
    query's entry, until it has followed all.  Then it follows every node within range that it has
    met, however many there are.
    """
    lists = _lists(start, to, len(units))
    found = [_search_some(units, lists, queries[at : at + ROWS_AT_ONCE], entries[at : at + ROWS_AT_ONCE], medoid, least - SLACK, width)
             for at in range(0, len(queries), ROWS_AT_ONCE)]
    one = np.concatenate([pairs[0] + i * ROWS_AT_ONCE for i, pairs in enumerate(found)])
    other = np.concatenate([pairs[1] for pairs in found])
    exact = np.concatenate([(queries[one[a : a + PAIRS_AT_ONCE]] * units[other[a : a + PAIRS_AT_ONCE]]).sum(axis=1)
                            for a in range(0, max(len(one), 1), PAIRS_AT_ONCE)])
    return one[exact >= least], other[exact >= least]


def _search_some(
    units: np.ndarray, lists: np.ndarray, queries: np.ndarray, entries: np.ndarray, medoid: int, least: float, width: int
) -> tuple[np.ndarray, np.ndarray]:
    rows, count = len(queries), len(units)
    seen, turn = np.zeros(rows * count, dtype=bool), np.empty(rows * count, dtype=np.int64)

    def fresh(places: np.ndarray) -> np.ndarray:
        """True for places met for the first time."""
        number = np.arange(len(places))
        turn[places] = number
        new = ~seen[places] & (turn[places] == number)
        seen[places] = True
        return new

    line = np.arange(rows)
    kept = np.stack([entries, np.full(rows, medoid)], axis=1)
    score = np.einsum("qd,qkd->qk", queries, units[kept])
    score[~fresh((line[:, None] * count + kept).ravel()).reshape(kept.shape)] = -np.inf
    followed = np.zeros(kept.shape, dtype=bool)
    hits = [(line[:, None] * count + kept)[score >= least]]
    while True:
        open_score = np.where(followed, -np.inf, score)
        step = min(EXPANDED_AT_ONCE, open_score.shape[1])
        best = np.argpartition(-open_score, step - 1, axis=1)[:, :step]
        usable = np.take_along_axis(open_score, best, axis=1) > -np.inf
        if not usable.any():
            break
        np.put_along_axis(followed, best, True, axis=1)
        going = np.flatnonzero(usable.any(axis=1))
        new = lists[np.take_along_axis(kept, best, axis=1)[going]].reshape(len(going), -1)
        # Where a query has fewer nodes to follow, its entry, long seen, stands in for their lists.
        new = np.where(np.repeat(usable[going], lists.shape[1], axis=1), new, entries[going][:, None])
        places = going[:, None] * count + new
        cosine = np.full(new.shape, -np.inf)
        at = np.nonzero(fresh(places.ravel()).reshape(new.shape))
        cosine[at] = (queries[going[at[0]]] * units[new[at]]).sum(axis=1)
        hits.append(places[cosine >= least])
        grown = np.full((rows, new.shape[1]), -np.inf)
        grown[going] = cosine
        more = np.zeros((rows, new.shape[1]), dtype=np.int64)
        more[going] = new
        score, kept = np.concatenate([score, grown], axis=1), np.concatenate([kept, more], axis=1)
        followed = np.concatenate([followed, np.zeros(more.shape, dtype=bool)], axis=1)
        if score.shape[1] > width:
            stay = np.argpartition(-score, width - 1, axis=1)[:, :width]
            score, kept, followed = (np.take_along_axis(x, stay, axis=1) for x in (score, kept, followed))
    edge = np.concatenate(hits)
    inside = [edge]
    while len(edge):
        near, edge = edge, []
        for a in range(0, len(near), PAIRS_AT_ONCE // lists.shape[1] + 1):
            some = near[a : a + PAIRS_AT_ONCE // lists.shape[1] + 1]
            places = ((some // count * count)[:, None] + lists[some % count]).ravel()
            places = places[fresh(places)]
            close = (queries[places // count] * units[places % count]).sum(axis=1) >= least
            edge.append(places[close])
        edge = np.concatenate(edge)
        inside.append(edge)
    return np.divmod(np.concatenate(inside), count)


def spanning_roots(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ends of the pairs, each with the smallest end that pairs connect it to."""
    ends, place = np.unique(np.concatenate([one, other]), return_inverse=True)
    a, b = place[: len(one)], place[len(one) :]
    root = np.arange(len(ends))
    while True:
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            return ends, ends[root]
