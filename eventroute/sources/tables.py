"""Readers for the input tables, each a Parquet dataset under one base folder.

``base`` is the folder holding ``<name>.parquet`` for every table:

* ``topic_messages``   topic records as a stream reader gets them
* ``mapping_cells``    the destination mapping as versioned cells
* ``cell_store``       the keyed cell table
* ``source_lines``     landing text files, one row per line
* ``consumer_commits`` committed consumer positions
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventroute.schemas import TOPIC_SCHEMA

TOPIC_MESSAGES = "topic_messages"
MAPPING_CELLS = "mapping_cells"
CELL_STORE = "cell_store"
SOURCE_LINES = "source_lines"
CONSUMER_COMMITS = "consumer_commits"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def topic_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TOPIC_MESSAGES)


def mapping_cells(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, MAPPING_CELLS)


def cell_store(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CELL_STORE)


def source_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, SOURCE_LINES)


def consumer_commits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CONSUMER_COMMITS)


def topic_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``topic_messages`` as a streaming source (new files are new records).

    A Kafka deployment swaps this for ``readStream.format("kafka")``; the rest
    of every job only depends on the Kafka record columns.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The pattern names the table's files or folders; all files within a folder belong to it.
    return reader.parquet(f"{base.rstrip('/')}/{TOPIC_MESSAGES}*.parquet")
