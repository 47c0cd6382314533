"""The destination mapping: device type -> destination table, kept as versioned cells.

The mapping is a cell table ``(row_key, family, qualifier, value, version, kind)``
where ``row_key`` is the device type and cell ``cf:table`` holds the destination.
A newer version hides older ones; a ``Delete`` tombstone hides every version up
to its own and, at an equal version, wins over a ``Put``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventroute.functions.dates import epoch_millis_to_timestamp

FAMILY = "cf"
QUALIFIER = "table"
PUT, DELETE = "Put", "Delete"

# The entries a fresh mapping is seeded with: device type, destination table.
SEED_ENTRIES = [("apacheag", "web"), ("syslog", "network")]

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version", "kind"]


def destination_cells(cells: DataFrame) -> DataFrame:
    """Only the cells that name a destination: family ``cf``, qualifier ``table``, exactly."""
    return cells.filter((F.col("family") == FAMILY) & (F.col("qualifier") == QUALIFIER))


def current_mapping(cells: DataFrame) -> DataFrame:
    """``(device_type, table, version)`` for every device type with a live destination.

    The newest cell per device type wins, a Delete beating a Put at an equal
    version; a winning Delete or empty value means "no destination".  One
    partial-aggregated group-by, so the mapping table's size never reaches the
    Spark driver.
    """
    ranked = destination_cells(cells).select(
        "row_key",
        F.struct(
            F.col("version"), (F.col("kind") == DELETE).cast("int").alias("tombstone")
        ).alias("rank"),
        F.struct("value", "kind", "version").alias("cell"),
    )
    newest = ranked.groupBy("row_key").agg(F.max_by("cell", "rank").alias("cell"))
    return newest.filter(
        (F.col("cell.kind") == PUT) & (F.col("cell.value") != "")
    ).select(
        F.col("row_key").alias("device_type"),
        F.col("cell.value").alias("table"),
        F.col("cell.version").alias("version"),
    )


def mapping_periods(cells: DataFrame) -> DataFrame:
    """Each destination cell as a validity period ``[valid_from, valid_to)``.

    Per device type, cells in version order (a Put before a Delete at equal
    versions) each start a period that ends at the next cell's version; the
    last period is open.  ``table`` is NULL for a Delete or an empty value.
    """
    w = Window.partitionBy("row_key").orderBy(
        "version", (F.col("kind") == DELETE).cast("int")
    )
    return destination_cells(cells).select(
        F.col("row_key").alias("device_type"),
        epoch_millis_to_timestamp("version").alias("valid_from"),
        epoch_millis_to_timestamp(F.lead("version").over(w)).alias("valid_to"),
        F.when((F.col("kind") == PUT) & (F.col("value") != ""), F.col("value")).alias("table"),
    )


def entries_as_cells(
    spark: SparkSession, entries: Iterable[tuple[str, str]], version: F.Column
) -> DataFrame:
    """Put cells for ``entries`` at ``version``; later duplicates of a device type win."""
    rows = [(dt, tbl, i) for i, (dt, tbl) in enumerate(entries)]
    df = spark.createDataFrame(rows, "row_key string, value string, ord int")
    last = Window.partitionBy("row_key").orderBy(F.col("ord").desc())
    df = df.withColumn("_n", F.row_number().over(last)).filter("_n = 1")
    return df.select(
        "row_key",
        F.lit(FAMILY).alias("family"),
        F.lit(QUALIFIER).alias("qualifier"),
        "value",
        version.cast("bigint").alias("version"),
        F.lit(PUT).alias("kind"),
    )


def put_entries(
    spark: SparkSession, mapping_path: str, entries: Iterable[tuple[str, str]]
) -> None:
    """Append Put cells for ``entries`` newer than every stored version.

    Existing cells are never rewritten: the puts land as new files, so history
    (and ``mapping_periods``) keeps every earlier value.
    """
    newest = spark.read.parquet(mapping_path).agg(F.max("version")).first()[0]
    version = (newest or 0) + 1
    puts = entries_as_cells(spark, entries, F.lit(version))
    puts.select(*CELL_COLUMNS).write.mode("append").parquet(mapping_path)


def recreate_mapping(
    spark: SparkSession, mapping_path: str, entries: Iterable[tuple[str, str]] = SEED_ENTRIES
) -> None:
    """Drop every cell of the mapping table and recreate it holding only ``entries``."""
    cells = entries_as_cells(spark, entries, F.lit(1)).select(*CELL_COLUMNS)
    cells.write.mode("overwrite").parquet(mapping_path)


def store_mapping(cells: DataFrame, mapping_path: str) -> None:
    """Write mapping cells as a mapping table (used to stand up a table from an export)."""
    cells.select(*CELL_COLUMNS).write.mode("overwrite").parquet(mapping_path)
