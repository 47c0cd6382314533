"""Plain text landing files: one row per line, blanks and repeats kept."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` with its file, split on ``\\n`` only.

    Splitting on ``\\n`` alone keeps a trailing carriage return as part of its
    line, so files with Windows line ends read back exactly.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.input_file_name().alias("file"), F.col("value")
    )


def _guard_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number a task's lines and double a byte-order mark that would begin a file: readers drop the first."""
    previous, start = None, 0
    for batch in batches:
        begins = batch["_file"] != batch["_file"].shift(fill_value=previous)
        marked = begins & batch["value"].str.startswith(BYTE_ORDER_MARK, na=False)
        value = batch["value"].mask(marked, BYTE_ORDER_MARK + batch["value"])
        yield pd.DataFrame({"_file": batch["_file"], "_row": range(start, start + len(batch)), "value": value})
        if len(batch):
            previous, start = batch["_file"].iloc[-1], start + len(batch)


def write_lines(lines: DataFrame, path: str, by: str = "path") -> None:
    """Write ``value`` lines as text files, one folder per distinct ``by`` value, in line order.

    Lines are dealt out by ranges of (``by``, line_no), so many tasks share a large file; the
    files of a folder, taken by name, hold its lines in order.  ``read_lines`` returns every line as
    it was, also one with a byte-order mark at the start of a file.
    """
    (
        lines.withColumn("_file", F.abs(F.xxhash64(by)).cast("string"))
        .repartitionByRange("_file", "line_no")
        .sortWithinPartitions("_file", "line_no")
        .select("_file", "value")
        .mapInPandas(_guard_starts, "_file string, _row long, value string")
        .sortWithinPartitions("_file", "_row")
        .select("_file", "value")
        .write.mode("overwrite")
        .partitionBy("_file")
        .option("lineSep", "\n")
        .text(path)
    )
