"""Keyed, versioned cells: ``(row_key, family, qualifier)`` -> value history.

A cell table holds every write: ``value``, ``version`` (batch or load time;
larger is newer), ``seq`` (write order inside a version) and ``writer``.  A
read resolves the history: the newest version wins, ``seq`` breaking ties.
Writers never update in place; they add rows, so concurrent jobs sharing a
table never replace each other's data.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventroute.operators.joins import dimension_join
from eventroute.operators.ordered import top_k_per_group
from eventroute.schemas import CELL_TABLE_SCHEMA

CELL = ["row_key", "family", "qualifier"]
CELL_TABLE_COLUMNS = ["row_key", "family", "qualifier", "value", "version", "seq", "writer"]

# Where routed records live in a cell row: family ``cf``, qualifier ``z``.
RECORD_FAMILY, RECORD_QUALIFIER = "cf", "z"
# Random row keys are ``rowkey1`` .. ``rowkey<RANDOM_KEYS>``.
RANDOM_KEY_PREFIX, RANDOM_KEYS = "rowkey", 100


def newest_first() -> list[Column]:
    return [F.col("version").desc(), F.col("seq").desc()]


def current_cells(cells: DataFrame) -> DataFrame:
    """The winning write of every cell plus ``versions``, the cell's number of writes.

    One group-by with map-side partial aggregation: a cell written a billion
    times costs one running maximum per task, not a sort.
    """
    win = F.struct("version", "seq")
    return cells.groupBy(*CELL).agg(
        F.max_by(F.struct("value", "version", "seq", "writer"), win).alias("w"),
        F.count(F.lit(1)).alias("versions"),
    ).select(*CELL, "w.value", "w.version", "w.seq", "w.writer", "versions")


def newest_versions(cells: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` newest writes of every cell, with ``rank`` 1 for the newest."""
    order = newest_first()
    salt = F.xxhash64("seq")
    return top_k_per_group(cells, CELL, order, n, "rank", salt_by=salt)


def get_versions(cells: DataFrame, keys: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` newest writes of each cell whose row key is in ``keys.row_key``."""
    wanted = dimension_join(cells, keys.select("row_key").distinct(), "row_key", "left_semi")
    return newest_versions(wanted, n)


def write_collisions(cells: DataFrame) -> DataFrame:
    """Per (row_key, writer): writes, those still current, and those hidden by later writes."""
    winners = current_cells(cells).select(*CELL, F.col("seq").alias("_win_seq"))
    flagged = cells.join(winners, CELL, "left").withColumn(
        "_current", (F.col("seq") == F.col("_win_seq")).cast("bigint")
    )
    return flagged.groupBy("row_key", "writer").agg(
        F.count(F.lit(1)).alias("writes"),
        F.sum("_current").alias("current"),
    ).withColumn("hidden", F.col("writes") - F.col("current"))


def random_row_key(seed: int | None = None) -> Column:
    """``rowkey1`` .. ``rowkey100``, drawn uniformly per row, independent of content.

    With a seed the draw is repeatable for the same input partitioning, so a
    retried task writes the same keys.
    """
    r = F.rand(seed) if seed is not None else F.rand()
    return F.concat(F.lit(RANDOM_KEY_PREFIX), (F.floor(r * RANDOM_KEYS) + 1).cast("int").cast("string"))


def hash_row_key(value: Column, buckets: int = RANDOM_KEYS) -> Column:
    """A repeatable bucket key ``rowkey<n>`` from a value's MD5."""
    n = F.conv(F.substring(F.md5(value), 1, 8), 16, 10).cast("bigint") % buckets + 1
    return F.concat(F.lit(RANDOM_KEY_PREFIX), n.cast("string"))


def records_as_cells(
    df: DataFrame,
    value: str,
    version: Column,
    writer: str,
    row_key: Column | None = None,
    seq: Column | None = None,
) -> DataFrame:
    """One ``cf:z`` cell write per row of ``df`` holding ``value``."""
    return df.select(
        (row_key if row_key is not None else random_row_key()).alias("row_key"),
        F.lit(RECORD_FAMILY).alias("family"),
        F.lit(RECORD_QUALIFIER).alias("qualifier"),
        F.col(value).alias("value"),
        version.cast("bigint").alias("version"),
        (seq if seq is not None else F.monotonically_increasing_id()).alias("seq"),
        F.lit(writer).alias("writer"),
    )


def replace_cells(cells: DataFrame, path: str, writer: str, version: int) -> None:
    """Write one batch of cells, the ``version`` of ``writer``, in place of an earlier run of it.

    The table has a folder for every writer and version.  It is replaced as a whole, so a batch that
    runs again leaves none of its first cells, also when it has none to write this time.  Other
    writers' cells are never touched.
    """
    folder = f"{path}/writer={quote(writer, safe='')}/version={version}"
    cells.select(*(c for c in CELL_TABLE_COLUMNS if c not in ("writer", "version"))).write.mode("overwrite").parquet(folder)


def create_cells(spark: SparkSession, path: str) -> None:
    """Make an empty cell table, so that it can be read before anything is written to it."""
    spark.createDataFrame([], CELL_TABLE_SCHEMA).write.mode("append").partitionBy("writer", "version").parquet(path)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CELL_TABLE_SCHEMA).parquet(path).select(*CELL_TABLE_COLUMNS)


def write_ranges(cells: DataFrame, path: str, files: int) -> None:
    """Write a cell table as at most ``files`` files, each with a row-key range of its own.

    Ranges are cut at sampled quantiles of the rows, so they hold about as many rows each, but a row
    key is never split.  Within a file cells are sorted and a Bloom filter tells which keys it lacks.
    ``path/cells`` has the cells and ``path/ranges`` a row per file (see ``file_ranges``).
    """
    sorted_cells = cells.repartitionByRange(files, "row_key").sortWithinPartitions(*CELL, F.col("version").desc(), F.col("seq").desc())
    sorted_cells.write.option("parquet.bloom.filter.enabled#row_key", "true").parquet(path + "/cells")
    spark = cells.sparkSession
    file_ranges(spark.read.schema(cells.schema).parquet(path + "/cells")).coalesce(1).write.parquet(path + "/ranges")


def file_ranges(cells: DataFrame) -> DataFrame:
    """(file, first_key, last_key, row_keys, cells) of every file that ``cells`` is read from."""
    keys = cells.groupBy(F.col("_metadata.file_path").alias("file"), "row_key").agg(F.count("*").alias("cells"))
    return keys.groupBy("file").agg(
        F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key"),
        F.count("*").alias("row_keys"), F.sum("cells").alias("cells"),
    )


def read_keys(spark: SparkSession, path: str, keys: list[str], n: int = 1) -> DataFrame:
    """Up to ``n`` newest writes of each cell of a few row keys, from a table written by ``write_ranges``.

    Only files whose range holds a wanted key are opened.
    """
    ranges = spark.read.parquet(path + "/ranges")
    wanted = spark.createDataFrame([(key,) for key in set(keys)], "wanted string")
    holding = ranges.join(F.broadcast(wanted), F.col("wanted").between(F.col("first_key"), F.col("last_key")), "left_semi")
    files = [row.file for row in holding.select("file").collect()]
    schema = spark.read.parquet(path + "/cells").schema
    found = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    return newest_versions(found.filter(F.col("row_key").isin(list(set(keys)))), n)
