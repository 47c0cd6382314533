"""The routed-record warehouse: Parquet partitioned by destination ``table`` and ``date``.

Each stored row is one accepted delivery: its position (``topic``,
``partition``, ``offset``), record ``timestamp``, the routed record as JSON
text (``record``) and the two partition columns.  Keeping the record as JSON
text makes batches with drifting field types safe to append; typed views are
derived on read (``operators.schema``).

``date`` is ``dd-MM-yyyy`` text, which does not sort as a date; use
``read_date_range`` to select a period by calendar date with partition pruning.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventroute.functions.dates import partition_text_to_date
from eventroute.schemas import REJECTS_SCHEMA, WAREHOUSE_SCHEMA

ROW_COLUMNS = ["topic", "partition", "offset", "timestamp", "record", "table", "date"]
PARTITION_COLUMNS = ["table", "date"]
REJECT_COLUMNS = ["topic", "partition", "offset", "timestamp", "value", "error_reason"]


def sink_columns(routed: DataFrame, columns: Iterable[str] = ROW_COLUMNS) -> DataFrame:
    """What the sinks write of routed rows: ``columns``, the reason, and ``value`` of rejected rows only.

    Persist this rather than the rows with all that routing has parsed.
    """
    body = F.when(F.col("error_reason").isNotNull(), F.col("value")).alias("value")
    return routed.select(*columns, "error_reason", body)


def arrange_files(rows: DataFrame, files: str = "one") -> DataFrame:
    """Arrange rows into write tasks.

    ``files="one"``: every (table, date) partition goes to exactly one task,
    so a batch writes one file per touched partition.  ``files="balanced"``:
    an adaptive rebalance by the same columns, which splits an oversized
    partition into several files instead of sending it through one task.
    """
    if files == "one":
        return rows.repartition(*PARTITION_COLUMNS)
    if files == "balanced":
        return rows.hint("rebalance", *PARTITION_COLUMNS)
    raise ValueError(f"files must be 'one' or 'balanced', not {files!r}")


def append_routed(routed: DataFrame, path: str, files: str = "balanced") -> None:
    """Append accepted rows of ``routed`` (error_reason NULL) to the warehouse."""
    rows = routed.filter(F.col("error_reason").isNull()).select(*ROW_COLUMNS)
    arrange_files(rows, files).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(path)


def batch_tag(writer: str, batch_id: int) -> str:
    """Partition value naming one batch of one writer (stream checkpoint or load)."""
    return f"{writer}-{batch_id}"


def _batch_folder(path: str, writer: str, batch_id: int) -> str:
    return f"{path}/batch={quote(batch_tag(writer, batch_id), safe='')}"


def overwrite_batch(
    routed: DataFrame, path: str, batch_id: int, writer: str, files: str = "balanced"
) -> None:
    """Write one stream batch idempotently under ``batch/table/date``.

    Each batch has a folder of its own, which is replaced as a whole: a batch
    replayed after a failure leaves nothing of its first run, also when the
    mapping has changed in between and records now go elsewhere.  The folder
    carries the writer, because batch ids start again at 0 for every new
    checkpoint: two streams sharing a warehouse never replace each other's
    batches.
    """
    rows = routed.filter(F.col("error_reason").isNull()).select(*ROW_COLUMNS)
    _replace(arrange_files(rows, files), _batch_folder(path, writer, batch_id), PARTITION_COLUMNS)


def overwrite_rejects(routed: DataFrame, path: str, batch_id: int, writer: str) -> None:
    """Write one stream batch's rejected rows under ``batch/error_reason``, replacing an earlier run."""
    rows = routed.filter(F.col("error_reason").isNotNull()).select(*REJECT_COLUMNS)
    _replace(rows.hint("rebalance", "error_reason"), _batch_folder(path, writer, batch_id), ["error_reason"])


def _replace(rows: DataFrame, folder: str, partitions: Iterable[str]) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partitions).parquet(folder)


def create_warehouse(spark: SparkSession, path: str) -> None:
    """Make an empty warehouse, so that it can be read before anything is written to it."""
    empty = spark.createDataFrame([], WAREHOUSE_SCHEMA)
    empty.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(path)


def append_rejects(routed: DataFrame, path: str, extra: list[str] | None = None) -> None:
    """Append rejected rows with their raw value and reason, partitioned by reason."""
    cols = REJECT_COLUMNS + (extra or [])
    rows = routed.filter(F.col("error_reason").isNotNull()).select(*cols)
    rows.hint("rebalance", "error_reason").write.mode("append").partitionBy("error_reason").parquet(path)


def read_warehouse(spark: SparkSession, path: str) -> DataFrame:
    """The warehouse as a DataFrame; partition values are read as text, never re-typed."""
    return spark.read.schema(WAREHOUSE_SCHEMA).parquet(path)


def read_date_range(
    spark: SparkSession, path: str, table: str, first: str, last: str
) -> DataFrame:
    """Rows of one table whose partition date lies in [first, last] (ISO dates).

    The filter on the parsed partition value is evaluated on partition
    metadata, so only matching folders are listed and read.
    """
    wh = read_warehouse(spark, path)
    d = partition_text_to_date("date")
    return wh.filter(
        (F.col("table") == table)
        & (d >= F.lit(first).cast("date"))
        & (d <= F.lit(last).cast("date"))
    )


def partition_files(wh: DataFrame) -> DataFrame:
    """Per (table, date) partition of a warehouse read: ``file_count`` and ``row_count``."""
    per_file = wh.select("table", "date", F.input_file_name().alias("_file"))
    counts = per_file.groupBy("table", "date", "_file").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy("table", "date").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("_n").alias("row_count")
    )


def compact_partitions(spark: SparkSession, path: str, out_path: str) -> None:
    """Rewrite the warehouse at ``path`` into ``out_path`` with one file per partition.

    Rows are unchanged; the new copy is published by switching readers to
    ``out_path`` (see ``operators.cells.publish``), so no reader ever sees a
    partition twice or half written.
    """
    wh = read_warehouse(spark, path)
    arrange_files(wh, "one").write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(out_path)
