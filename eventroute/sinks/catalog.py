"""Named tables whose storage folder can be switched in one catalog step.

Rewrites (compaction, version pruning) write a complete new folder and then
point the name at it with ``CREATE OR REPLACE VIEW``: a single catalog update.
Readers resolve the name when their query starts, so they see the old files
or the new ones, never a mix or a half-written partition.  The view reads the
folder directly, so partition folders are discovered from storage and no
per-partition catalog entries can go stale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _view_sql(name: str, path: str, schema: StructType) -> str:
    cols = ", ".join(
        f"CAST({_quote(f.name)} AS {f.dataType.simpleString()}) AS {_quote(f.name)}" for f in schema.fields
    )
    return f"CREATE OR REPLACE VIEW {_quote(name)} AS SELECT {cols} FROM parquet.{_quote(path)}"


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Name the Parquet folder ``path`` as ``name``.

    ``partition_by`` lists the partition folder levels; they are discovered
    from storage on every read.
    """
    spark.sql(_view_sql(name, path, schema))


def publish_table(spark: SparkSession, name: str, new_path: str, schema: StructType) -> None:
    """Point ``name`` at the complete folder ``new_path`` in one catalog update."""
    spark.sql(_view_sql(name, new_path, schema))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)
