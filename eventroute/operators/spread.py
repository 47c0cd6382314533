"""Spread a narrow input over the cluster before CPU-heavy per-row work.

Parsing JSON costs far more per byte than reading it.  A large table is
read by many tasks anyway, but one stored as a single file with one row
group is read by a single task, and everything up to the next shuffle runs
there.  ``spread`` adds a round-robin repartition only when the input has
fewer partitions than the cluster can run at once; otherwise the plan is
left untouched, so big inputs pay no extra shuffle.

Rows that are persisted are another case: a task holds a whole partition in
memory and every later pass reads it back whole.  ``spread_by_size`` deals them
into parts of a bounded size, so a larger input has more parts, not larger ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Bytes of text and binary values in one part of rows that are persisted.
PART_BYTES = 64 * 1024 * 1024


def cluster_parallelism(df: DataFrame) -> int:
    spark = df.sparkSession
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread(df: DataFrame) -> DataFrame:
    """``df`` repartitioned to the cluster's parallelism if it has fewer partitions."""
    if df.isStreaming:
        return df
    want = cluster_parallelism(df)
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def spread_by_size(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly into parts of about ``PART_BYTES`` at most, and one for each core at least.

    The size is summed up in a pass of its own, which costs little beside parsing the same rows.
    """
    wide = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, (StringType, BinaryType))]
    size = df.agg(F.sum(sum(wide, F.lit(0).cast("long")))).first()[0] or 0
    return df.repartition(max(cluster_parallelism(df), -(-size // PART_BYTES)))
