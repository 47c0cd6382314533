"""Near-duplicate vectors: a flat neighbour graph, searched from every vector.

Equal vectors are one node.  Nodes are cut into cluster shards of bounded size: a node lives in
the shard of its nearest centre and is a guest in shards whose border it is close to.

* Each shard builds a graph of its own: a node keeps near neighbours that a robust pruning
  leaves, a few far ones, and the nearest of those that chose it.  The lists that a node got in
  several shards are united.
* Every node then searches its home shard: greedily from the shard's medoid, and outwards from
  what it finds within range until nothing new comes.  Where the united lists lead into another
  shard, the search goes on there, one row for each node and shard.
* Pairs found are verified by their exact cosine.  Each shard reports a node's number of links and
  a spanning forest, never the pairs.
* A sample is held against all vectors; the search is repeated more widely if it missed too many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventroute.llm.components import connected_components
from eventroute.llm.texts import read_texts, sample_ids, store
from eventroute.llm.vector_graph import range_search, robust_graph, shard_centre, spanning_roots, unit_rows
from eventroute.operators.ordered import top_k_per_group

LEAST_COSINE = 0.98
# A shard with more nodes is cut into this many.
SHARD_NODES, CENTRES = 4096, 4
# Nodes this close to the plane between two centres are guests on its other side.
BORDER = 0.08
DEGREE = 16
# The search is widened until this share of the links of so many nodes is found.
LEAST_RECALL, AUDITED_NODES = 0.98, 256

# What a search reports, for Spark and for Arrow.
FOUND = "node long, links long, root long, onward array<struct<shard string, entry long>>"
FOUND_TABLE = pa.schema([
    ("node", pa.int64()), ("links", pa.int64()), ("root", pa.int64()),
    ("onward", pa.list_(pa.struct([("shard", pa.string()), ("entry", pa.int64())]))),
])


def is_direction(vector: Column) -> Column:
    """True for a vector of finite components that are not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors of an Arrow column of equally long lists."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return unit_rows(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1))


def distinct_nodes(vectors: DataFrame) -> DataFrame:
    """(node, shard, embedding, copies, first) of the distinct comparable vectors of every label, stored.

    ``first`` is the smallest vec_id of a node's copies.  The first shards are the labels, apart
    for vectors of different lengths.
    """
    usable = vectors.filter(F.col("label").isNotNull() & is_direction(F.col("embedding")))
    groups = usable.groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    shard = F.concat_ws("/", F.col("label").cast("string"), F.size("embedding").cast("string"))
    return store(groups.select(F.monotonically_increasing_id().alias("node"), shard.alias("shard"), "label", "embedding", "copies", "first"), "vector-nodes")


def _children(node: pa.Array, embedding: pa.Array, centres: pa.Array, home: pa.Array) -> pa.Array:
    """The nearest centre of every vector, then for nodes at home those beyond a near border."""
    units = _matrix(embedding)
    middles = _matrix(centres.flatten()).reshape(len(units), -1, units.shape[1])
    cosines = np.einsum("nd,ncd->nc", units, middles)
    # Alike centres share their vectors evenly, so that a shard always gets smaller.
    tied = cosines >= cosines.max(axis=1, keepdims=True) - 1e-9
    turn = node.to_numpy(zero_copy_only=False) % tied.sum(axis=1)
    nearest = (tied & (np.cumsum(tied, axis=1) == turn[:, None] + 1)).argmax(axis=1)
    rows = np.arange(len(units))
    apart = np.linalg.norm(middles - middles[rows, nearest][:, None], axis=2)
    guests = (cosines[rows, nearest][:, None] - cosines <= BORDER * apart) & home.to_numpy(zero_copy_only=False)[:, None]
    guests[rows, nearest] = False
    return pa.array([[first, *np.flatnonzero(more).tolist()] for first, more in zip(nearest.tolist(), guests, strict=True)], type=pa.list_(pa.int32()))


def cut_shards(nodes: DataFrame, most: int = SHARD_NODES) -> DataFrame:
    """(node, embedding, shard, home), a row for each shard that a node lives in or visits.

    Shards with more than ``most`` rows are cut around sampled centres until none is left.  Only a
    node at home gets new guest rows, so their number grows with the levels, not with a power of it.
    """
    placed = nodes.select("node", "embedding", "shard", F.lit(True).alias("home"))
    level = 0
    while True:
        large = placed.groupBy("shard").count().filter(F.col("count") > most).select("shard")
        if large.isEmpty():
            return placed
        chance = F.xxhash64("node", F.lit(level))
        sampled = top_k_per_group(
            placed.filter("home").join(large, "shard", "left_semi"), ["shard"], [chance], CENTRES, "rank", salt_by=chance
        )
        centres = sampled.groupBy("shard").agg(F.collect_list("embedding").alias("centres"))
        known = placed.join(centres, "shard", "left")
        cut = known.filter(F.col("centres").isNotNull()).select(
            "node", "embedding", "shard", "home",
            F.posexplode(F.arrow_udf(_children, "array<int>")("node", "embedding", "centres", "home")).alias("place", "child"),
        )
        placed = store(
            known.filter(F.col("centres").isNull()).select("node", "embedding", "shard", "home").unionByName(
                cut.select("node", "embedding", F.concat_ws("/", "shard", F.col("child").cast("string")).alias("shard"),
                           (F.col("home") & (F.col("place") == 0)).alias("home"))
            ),
            "vector-shards",
        )
        level += 1


def build_graph(nodes: DataFrame, placed: DataFrame, degree: int) -> DataFrame:
    """(shard, node, embedding, copies, near): every node at home, with its united neighbour lists, stored.

    ``near`` has the neighbours' node, home shard and cosine.  Guests lead into other shards; so that
    they crowd out no way within the shard, the nodes at home also get a graph of their own.
    """

    def build(shard: pa.Table) -> pa.Table:
        home = shard.filter(shard["home"])
        tables = []
        for members in [shard, home] if home.num_rows < shard.num_rows else [shard]:
            node = members["node"].to_numpy()
            start, to, cosine = robust_graph(_matrix(members["embedding"]), degree)
            tables.append(pa.table({"node": node[start], "to": node[to], "cosine": cosine}))
        return pa.concat_tables(tables)

    lists = placed.groupBy("shard").applyInArrow(build, "node long, to long, cosine double")
    homes = placed.filter("home").select("node", "shard")
    united = lists.groupBy("node", "to").agg(F.max("cosine").alias("cosine")).join(homes.select(F.col("node").alias("to"), F.col("shard").alias("at")), "to")
    near = united.groupBy("node").agg(F.collect_list(F.struct("to", "at", "cosine")).alias("near"))
    return store(homes.join(nodes.drop("shard"), "node").join(near, "node", "left").select("shard", "node", "embedding", "copies", "near"), "vector-graph")


def _search_shard(least: float, width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The search of one shard's block for the visits to it."""
    def search(block: pa.Table, visits: pa.Table) -> pa.Table:
        if not block.num_rows or not visits.num_rows:
            return FOUND_TABLE.empty_table()
        shard = block["shard"][0].as_py()
        block = block.sort_by("node")
        node, copies, units = block["node"].to_numpy(), block["copies"].to_numpy(), _matrix(block["embedding"])
        near = block["near"].combine_chunks()
        start = np.repeat(np.arange(len(node)), near.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        to, at, cosine = (near.flatten().field(i) for i in range(3))
        to, cosine, here = to.to_numpy(), cosine.to_numpy(), np.asarray(pc.equal(at, shard).to_numpy(zero_copy_only=False), dtype=bool)
        query, entry = visits["query"].to_numpy(), visits["entry"].to_numpy()
        one, other = range_search(
            units, start[here], np.searchsorted(node, to[here]), _matrix(visits["vector"]), np.searchsorted(node, entry),
            shard_centre(units), least, width,
        )
        # Neighbours in other shards can be in range of the query if they are within twice the range of what it found.
        away = ~here & (cosine >= 2 * least * least - 1)
        onward = onward_visits(one, other, start[away], to[away], at.filter(pa.array(away)).to_pylist(), len(node))
        links = one[query[one] != node[other]], other[query[one] != node[other]]
        counts = np.bincount(links[0], weights=copies[links[1]], minlength=len(query)).astype(np.int64)
        linked, roots = spanning_roots(query[links[0]], node[links[1]])
        extra = len(linked)
        return pa.table(
            {
                "node": np.concatenate([query, linked]),
                "links": np.concatenate([counts, np.zeros(extra, dtype=np.int64)]),
                "root": np.concatenate([query, roots]),
                "onward": [onward.get(i) for i in range(len(query))] + [None] * extra,
            },
            schema=FOUND_TABLE,
        )

    return search


def onward_visits(
    one: np.ndarray, other: np.ndarray, start: np.ndarray, to: np.ndarray, at: list[str], nodes: int
) -> dict[int, list[dict[str, object]]]:
    """For every query the other shards that its finds have neighbours in, with one of these as entry."""
    if not len(start):
        return {}
    names, shard = np.unique(np.array(at), return_inverse=True)
    # One edge for each node and shard will do.
    first = np.unique(start * len(names) + shard, return_index=True)[1]
    start, to, shard = start[first], to[first], shard[first]
    begin = np.searchsorted(start, np.arange(nodes + 1))
    counts = (begin[1:] - begin[:-1])[other]
    edge = np.repeat(begin[other] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    pair, where = np.unique(np.repeat(one, counts) * len(names) + shard[edge], return_index=True)
    visits: dict[int, list[dict[str, object]]] = {}
    for query, name, entry in zip((pair // len(names)).tolist(), names[pair % len(names)].tolist(), to[edge[where]].tolist(), strict=True):
        visits.setdefault(query, []).append({"shard": name, "entry": entry})
    return visits


def search_graph(graph: DataFrame, least: float, width: int, most: int) -> DataFrame:
    """(node, links, root) rows of all searches; links add up by node, roots join linked nodes.

    Each round searches one shard per row of visits.  A shard with more than ``most`` visits is
    copied for several tasks that share them.
    """
    visits = graph.select("shard", "node", F.col("node").alias("entry"))
    done, found = visits.select("shard", "node"), []
    vectors = graph.select("node", "embedding")
    while True:
        slices = visits.groupBy("shard").agg(F.ceil(F.count("*") / most).cast("int").alias("slices"))
        blocks = graph.join(slices, "shard").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        asked = visits.join(slices, "shard").withColumn("slice", F.pmod(F.xxhash64("node"), F.col("slices")).cast("int"))
        asked = asked.join(vectors, "node").select(
            F.col("shard").alias("at"), F.col("slice").alias("part"), F.col("node").alias("query"), "entry", F.col("embedding").alias("vector")
        )
        searched = blocks.groupBy("shard", "slice").cogroup(asked.groupBy("at", "part"))
        result = store(searched.applyInArrow(_search_shard(least, width), FOUND), "vector-links")
        found.append(result.select("node", "links", "root"))
        onward = result.select("node", F.inline("onward")).groupBy("shard", "node").agg(F.min("entry").alias("entry"))
        visits = store(onward.join(done, ["shard", "node"], "left_anti"), "vector-visits")
        if visits.isEmpty():
            break
        done = done.unionByName(visits.select("shard", "node"))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every


def audit_recall(nodes: DataFrame, links: DataFrame, least: float, sample: int = AUDITED_NODES) -> float:
    """Share of the links of at most ``sample`` nodes that ``links`` has, by comparison with all vectors."""
    chosen = sample_ids(nodes.withColumnRenamed("node", "doc_id"), sample).select("doc_id", "label", "embedding").collect()
    numbers = {row.doc_id: i for i, row in enumerate(chosen)}
    groups: dict[tuple[object, int], tuple[list[int], np.ndarray]] = {}
    for key in {(row.label, len(row.embedding)) for row in chosen}:
        members = [row for row in chosen if (row.label, len(row.embedding)) == key]
        groups[key] = [numbers[row.doc_id] for row in members], unit_rows(np.array([row.embedding for row in members]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(len(chosen), dtype=np.int64)
            keys = list(zip(batch["label"].to_pylist(), pc.list_value_length(batch["embedding"]).to_pylist(), strict=True))
            for key, (places, units) in groups.items():
                rows = np.flatnonzero([k == key for k in keys])
                if len(rows):
                    close = _matrix(batch["embedding"].take(pa.array(rows))) @ units.T >= least
                    total[places] += batch["copies"].to_numpy()[rows] @ close
            yield pa.RecordBatch.from_arrays([pa.array(total.sum(keepdims=True))], ["links"])

    true = nodes.select("label", "embedding", "copies").mapInArrow(count, "links long").agg(F.sum("links")).first()[0] or 0
    # A sampled node meets its own copies too.
    own = nodes.filter(F.col("node").isin(list(numbers))).agg(F.sum("copies")).first()[0] or 0
    got = links.filter(F.col("node").isin(list(numbers))).agg(F.sum("links")).first()[0] or 0
    return got / (true - own) if true > own else 1.0


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE, shard_nodes: int = SHARD_NODES) -> DataFrame:
    """Every row of (vec_id, embedding, label) with its links: vec_id, n_links, component_id, kept.

    Two vectors are linked if their labels are equal and not null and their cosine is at least
    ``least``.  Vectors that are null, zero or hold null or non-finite components, and vectors of
    different lengths, link with nothing.  Repeated rows are vectors of their own and link with
    each other.  ``component_id`` is the smallest vec_id that links reach, the own one included;
    it is null only where none of these rows has an id.  Other columns are ignored.
    """
    vectors = vectors.select("vec_id", "label", "embedding")
    nodes = distinct_nodes(vectors)
    placed = cut_shards(nodes, shard_nodes)
    degree = DEGREE
    while True:
        searched = search_graph(build_graph(nodes, placed, degree), least, 2 * degree, shard_nodes)
        counted = store(searched.groupBy("node").agg(F.sum("links").alias("links")), "link-counts")
        if audit_recall(nodes, counted, least) >= LEAST_RECALL or degree >= shard_nodes:
            break
        degree *= 2
    parts = connected_components(searched.filter("node != root").select("node", "root"))
    about = nodes.join(counted, "node").join(parts.withColumnRenamed("node", "part"), F.col("node") == F.col("part"), "left").select(
        "label", "embedding", "first", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")
    ).filter("n_links > 0")
    about = store(about, "linked-vectors")
    least_ids = about.groupBy("component").agg(F.min("first").alias("component_id"))
    named = about.join(least_ids, "component").select("label", "embedding", "n_links", "component_id")
    return vectors.join(named, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def label_near_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links and component of every embedding, as ``link_vectors`` gives them."""
    return link_vectors(read_texts(spark, base, "embeddings", "vec_id", "embedding", "label"))
