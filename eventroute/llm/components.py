"""Connected components of a link table, found by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventroute.llm.texts import store


def _largest_to_smallest(links: DataFrame) -> DataFrame:
    """Links (high, low) after every node has passed its higher neighbours to its lowest one."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    lowest = both.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("node"), F.least("high", "least").alias("least")
    )
    passed = both.join(lowest, F.col("high") == F.col("node")).filter(F.col("low") > F.col("node"))
    return passed.select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Links (high, low) after every node has linked its lower neighbours to the lowest of them."""
    lowest = links.groupBy("high").agg(F.min("low").alias("least")).select(F.col("high").alias("node"), "least")
    joined = links.join(lowest, F.col("high") == F.col("node"))
    passed = joined.filter(F.col("low") > F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return passed.unionByName(lowest.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; a component is named by its lowest node.

    ``links`` has two columns of one type, in any order and direction, with repeats and
    self-links allowed.  Each round shortens all paths to the lowest node and keeps one row
    per link, so neither a group's pairs nor its members are ever gathered in one place.
    Rows with a null end are no links.  The result of each round is written to the shared
    checkpoint folder.
    """
    one, other = links.columns
    links = links.filter(F.col(one) != F.col(other)).select(
        F.greatest(one, other).alias("high"), F.least(one, other).alias("low")
    ).distinct()
    before = None
    while True:
        links = store(_smaller_to_smallest(_largest_to_smallest(links)), "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("high", "low").cast("long"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
