"""Near-duplicate texts: SimHash fingerprints that differ in a few bits.

Fingerprints are embedded by the number of set bits in each two-bit segment.  The Manhattan
distance of two such count vectors is never more than the number of differing bits, so a range
join on a grid over the counts finds every close pair:

* The 32 segments are dealt to ``most + 4`` blocks.  Counts that differ by at most ``most`` in all
  are equal in at least four of them.
* Each choice of four blocks is a grid, and their counts name a cell in it.  A fingerprint lies in
  one cell of every grid, and close ones meet in some cell.
* Pairs that meet in a cell are held against the Manhattan distance, then against the bits.

Four blocks hold half of all counts if ``most`` is 4, so distinct texts seldom meet by chance.

Counts are kept as a thermometer code (0, 1, 2 as 00, 01, 11), in which one ``bit_count`` gives
the Manhattan distance.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventroute.llm.components import connected_components
from eventroute.llm.fingerprints import simhash_column
from eventroute.llm.texts import read_texts, store

SHINGLE_WORDS = 4
MOST_BITS = 4
SEGMENTS = 32
EQUAL_BLOCKS = 4
LOW_BITS = 0x5555555555555555


def segment_counts(fingerprint: Column) -> Column:
    """Set bits of every two-bit segment, each count in thermometer code at its segment's place."""
    shifted = F.shiftrightunsigned(fingerprint, 1)
    some = fingerprint.bitwiseOR(shifted).bitwiseAND(F.lit(LOW_BITS))
    both = fingerprint.bitwiseAND(shifted).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def block_masks(most: int) -> list[int]:
    """The bits of each block of segments."""
    blocks = most + EQUAL_BLOCKS
    edges = [SEGMENTS * k // blocks for k in range(blocks + 1)]
    return [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(edges, edges[1:], strict=False)]


def _cell(counts: Column, grid: Column) -> Column:
    """The fingerprint's cell in the grid of the blocks whose bits ``grid`` has."""
    return F.xxhash64(grid, counts.bitwiseAND(grid))


def _first_grid(difference: Column, masks: list[int]) -> Column:
    """The grid of the first four blocks in which ``difference`` has no bit set; null if there are fewer."""
    equal = sum((F.when(difference.bitwiseAND(F.lit(_signed(m))) == 0, 1 << b).otherwise(0) for b, m in enumerate(masks)), F.lit(0))
    grids = []
    for found in range(1 << len(masks)):
        first = [m for b, m in enumerate(masks) if found >> b & 1][:EQUAL_BLOCKS]
        grids.append(F.lit(_signed(sum(first)) if len(first) == EQUAL_BLOCKS else None).cast("long"))
    return F.get(F.array(*grids), equal)


def close_pairs(fingerprints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Pairs (one, other) of distinct fingerprints that differ in at most ``most`` bits, ``one`` being lower.

    ``fingerprints`` has one column of distinct signed 64-bit integers.  Each pair comes once,
    from the first cell in which it meets.  The join is an ordinary equality join on the cell, so
    Spark can split a crowded cell among tasks.
    """
    masks = block_masks(most)
    grids = [F.lit(_signed(sum(chosen))).cast("long") for chosen in combinations(masks, EQUAL_BLOCKS)]
    nodes = fingerprints.toDF("print").withColumn("counts", segment_counts(F.col("print")))
    placed = nodes.select("print", F.explode(F.array(*(_cell(F.col("counts"), grid) for grid in grids))).alias("cell"))
    one, other = F.col("one.print"), F.col("other.print")
    difference = segment_counts(one).bitwiseXOR(segment_counts(other))
    near = (
        (F.col("one.cell") == F.col("other.cell")) & (one < other)
        & (F.bit_count(difference) <= most) & (F.bit_count(one.bitwiseXOR(other)) <= most)
        & (F.col("one.cell") == _cell(segment_counts(one), _first_grid(difference, masks)))
    )
    # Spark does not foresee how many cells a fingerprint lies in, and would broadcast them all.
    return placed.alias("one").hint("merge").join(placed.alias("other"), near).select(one.alias("one"), other.alias("other"))


def near_copy_groups(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """(print, component) for every distinct fingerprint of the column ``print``.

    Equal fingerprints are one node, so copies never make pairs.  A component is named by its
    lowest fingerprint.
    """
    nodes = store(prints.select("print").distinct(), "fingerprints")
    parts = connected_components(close_pairs(nodes, most))
    return nodes.join(parts, nodes.print == parts.node, "left").select(
        "print", F.coalesce("component", "print").alias("component")
    )


def label_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-copy group of every document.

    A null text counts as empty; empty texts have fingerprint zero and are linked like any other.
    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that links
    reach, the own one included (null if none of them has an id).
    """
    docs = read_texts(spark, base, "documents", "doc_id", "text")
    prints = store(docs.select("doc_id", simhash_column(F.col("text"), SHINGLE_WORDS).alias("print")), "simhash")
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first")).join(near_copy_groups(prints), "print")
    # Written first, so that Spark may split a large group among the tasks of the join.
    names = store(firsts.groupBy("component").agg(F.min("first").alias("component_id")), "group-names")
    named = firsts.join(names, "component")
    return prints.join(named.select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """``docs`` with one row of each near-copy group: the one with the smallest doc_id.

    Among rows with that id the smallest text hash decides, and of rows that agree in both any one
    stays.  Rows without an id come last.  All columns are kept, whatever their names.
    """
    doc_id, text = F.col("row.doc_id"), F.col("row.text")
    key = F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), F.xxhash64(text).alias("text_hash"))
    rows = docs.select(F.struct("*").alias("row")).withColumn("key", key)
    prints = store(rows.select("key", simhash_column(text, shingle_words).alias("print")), "simhash")
    stay = prints.join(near_copy_groups(prints, most), "print").groupBy("component").agg(F.min("key").alias("stays"))
    return rows.join(stay, F.col("key") == F.col("stays"), "left_semi").dropDuplicates(["key"]).select("row.*")
