"""Schemas of the tables the jobs read and write, as explicit Spark types."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Kafka's record columns, as topic tables hold them.
TOPIC_SCHEMA = _schema(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

# One accepted delivery in the warehouse; table and date are partition columns.
WAREHOUSE_SCHEMA = _schema(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("record", StringType()),
    ("table", StringType()),
    ("date", StringType()),
)

# One rejected delivery with its raw body; error_reason is the partition column.
REJECTS_SCHEMA = _schema(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("value", BinaryType()),
    ("error_reason", StringType()),
)

# One cell write; writer and version are the partition columns of a written cell table.
CELL_TABLE_SCHEMA = _schema(
    ("row_key", StringType()),
    ("family", StringType()),
    ("qualifier", StringType()),
    ("value", StringType()),
    ("seq", LongType()),
    ("writer", StringType()),
    ("version", LongType()),
)
