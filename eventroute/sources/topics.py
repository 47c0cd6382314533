"""Topic-table selection, bounded reads, publishing and committed positions.

A topic table has Kafka's record columns (``key, value, topic, partition,
offset, timestamp, timestampType``).  The same selections translate to Kafka
source options: a prefix pattern to ``subscribePattern``, a bounded read to
``startingOffsets``/``endingOffsets``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventroute.operators.joins import dimension_join

# Line numbers that one task puts in order when landing files are published.
SLICE_LINES = 1_000_000


def topic_pattern(prefix: str | Sequence[str]) -> str:
    """Regex selecting topics whose whole name is ``prefix`` followed by anything, any case.

    ``prefix`` is used unescaped, as a regular expression; a list of prefixes
    becomes an alternation of them.
    """
    if isinstance(prefix, str):
        body = f"{prefix}.*"
    else:
        body = "|".join(f"(?:{p}).*" for p in prefix)
    return f"(?i)^(?:{body})$"


def select_topics(messages: DataFrame, prefix: str | Sequence[str]) -> DataFrame:
    """Records of every topic matching ``topic_pattern(prefix)``."""
    return messages.filter(F.col("topic").rlike(topic_pattern(prefix)))


def bounded_read(messages: DataFrame, topic: str) -> DataFrame:
    """All stored records of one topic (exact name), key and value decoded as text.

    Invalid UTF-8 byte sequences become U+FFFD; NULL stays NULL.
    """
    return messages.filter(F.col("topic") == topic).select(
        "partition",
        "offset",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
        "timestamp",
    )


def _print_partition(rows) -> None:
    import sys

    for r in rows:
        print(f"{r['topic']}/{r['partition']}@{r['offset']} {r['timestamp']} key={r['key']} value={r['value']}",
              file=sys.stderr)


def print_records(messages: DataFrame) -> None:
    """Print every record, decoded, from the tasks that read it (to their standard error)."""
    decoded = messages.select(
        "topic", "partition", "offset", "timestamp",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
    )
    decoded.foreachPartition(_print_partition)


def latest_commits(commits: DataFrame, group_id: str | None = None) -> DataFrame:
    """The latest commit per (group_id, topic, partition): newest time, then largest offset."""
    if group_id is not None:
        commits = commits.filter(F.col("group_id") == group_id)
    rank = F.struct("committed_at", "committed_offset")
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by(F.struct("committed_offset", "committed_at"), rank).alias("c")
    ).select("group_id", "topic", "partition", "c.committed_offset", "c.committed_at")


def partition_ends(messages: DataFrame) -> DataFrame:
    """``end_offset`` (largest stored offset + 1) per (topic, partition)."""
    return messages.groupBy("topic", "partition").agg(
        (F.max("offset") + F.lit(1)).alias("end_offset")
    )


def read_from_commits(messages: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Records at or after ``group_id``'s committed position in their partition.

    Partitions without a commit start at their first stored offset.  The
    positions form one row per partition, so they are joined as a dimension.
    """
    starts = latest_commits(commits, group_id).select(
        "topic", "partition", F.col("committed_offset").alias("_start")
    )
    joined = dimension_join(messages, starts, ["topic", "partition"], "left")
    return joined.filter(
        F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))
    ).drop("_start")


def next_commits(processed: DataFrame, group_id: str) -> DataFrame:
    """Commit rows for the positions after ``processed``: largest offset + 1 per partition."""
    return processed.groupBy("topic", "partition").agg(
        (F.max("offset") + F.lit(1)).alias("committed_offset")
    ).select(
        F.lit(group_id).alias("group_id"),
        "topic",
        "partition",
        "committed_offset",
        F.current_timestamp().alias("committed_at"),
        F.lit(None).cast("string").alias("metadata"),
    )


def lines_as_records(lines: DataFrame, topic: str, slice_lines: int = SLICE_LINES) -> DataFrame:
    """Landing lines as records of one topic under the constant key ``key``.

    A constant key sends every record to one partition, so offsets are the
    0-based position of the line in (path, line_no) order.  Lines are numbered
    within slices of ``slice_lines`` line numbers, and the counts of the slices
    (one row each) are summed up over slices and files, so no task ever orders
    a whole large file.  Lines without a number come first in their file.
    """
    sliced = lines.withColumn("_slice", F.coalesce(F.floor(F.col("line_no") / slice_lines), F.lit(-1)))
    per_slice = sliced.groupBy("path", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("path", "_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_slice.select(
        "path", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_slice_start")
    )
    within = Window.partitionBy("path", "_slice").orderBy("line_no")
    ranked = sliced.withColumn("_i", F.row_number().over(within) - F.lit(1))
    placed = ranked.join(starts, ["path", "_slice"], "left")
    return placed.select(
        "path",
        "line_no",
        F.lit("key").cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        (F.col("_slice_start") + F.col("_i")).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestampType"),
    )
