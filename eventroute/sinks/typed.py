"""Typed tables: each destination's records as Parquet columns, widened as new batches ask for it.

Records arrive in batches of JSON text and are kept as such.  Beside them stand the JSON types met
at every place of every batch, a few rows each.  All batches' types together give a destination's
schema (``operators.schema``), so a field that is a number in one batch and text in the next
becomes text for both.

* A batch that only adds fields is appended; older files read as null there.
* A batch that changes the type of a stored field has its destination written again from the JSON
  text, into a new folder, so nothing of the older values is lost in a conversion.

A view per destination is switched to the new schema and folder in one catalog update.

Layout below ``root``: ``records`` by batch and destination, so that a destination's typed columns
are made without reading the others, ``places`` by batch, ``typed`` by destination and version,
``versions`` with one row for each switch, of which the newest counts.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventroute.operators.schema import place_types, table_types

POSITION = T.StructType().add("topic", "string").add("partition", "integer").add("offset", "long")
RECORDS = "topic string, partition int, offset long, table string, record string, batch string"
PLACES = "table string, path array<string>, type string, records long, batch string"
VERSIONS = "number long, table string, folder string, type string"


def storage_name(key: str, taken: Sequence[str] = ()) -> str:
    """A column name for a JSON key that differs from all others even when letter case is ignored.

    Lower-case keys keep their name.  Others get a suffix that says which letters are upper-case.
    """
    if key == key.lower() and "__" not in key and key not in taken and key:
        return key
    return f"{key}__{sum(1 << i for i, letter in enumerate(key) if letter != letter.lower()):x}"


def storage_type(kind: T.DataType, taken: Sequence[str] = ()) -> T.DataType:
    """``kind`` with the storage names of all its fields."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(storage_type(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(storage_name(f.name, taken), storage_type(f.dataType)) for f in kind])
    return kind


def only_adds_fields(old: T.DataType, new: T.DataType) -> bool:
    """True if files of type ``old`` can be read as ``new``, with nulls in the added fields."""
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return only_adds_fields(old.elementType, new.elementType)
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        kinds = {field.name: field.dataType for field in new}
        return all(field.name in kinds and only_adds_fields(field.dataType, kinds[field.name]) for field in old)
    return old == new


def view_name(name: str, table: str) -> str:
    """The view of a destination: ``name`` and the destination, which may hold any characters."""
    plain = re.sub(r"\W", "_", table, flags=re.ASCII)
    return f"{name}_{plain}" if plain == table == table.lower() else f"{name}_{plain}_{zlib.crc32(table.encode()):08x}"


def folder_name(value: str) -> str:
    """A value as the name of a folder, escaped as Spark escapes partition values."""
    return re.sub(r'[\x00-\x1f"#%\'*/:=?\\\x7f{\[\]^]', lambda c: f"%{ord(c[0]):02X}", value)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty if nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def record_folders(spark: SparkSession, root: str) -> list[str]:
    """The columns that the records below ``root`` are stored by.

    Tables that were begun with records by batch only go on that way, as one table can't have both.
    """
    files = _read(spark, root + "/records", RECORDS).inputFiles()
    return ["batch", "table"] if all("/table=" in file.rpartition("/batch=")[2] for file in files) else ["batch"]


def _replace_batches(
    rows: DataFrame, path: str, batches: Sequence[str], schema: str, folders: Sequence[str] = ("batch",)
) -> None:
    """Write ``rows`` by ``folders``, of which the first is the batch.

    All of ``batches`` are replaced, also those that have no rows now.
    """
    spark = rows.sparkSession
    stored = {row.batch for row in _read(spark, path, schema).select("batch").distinct().collect()} & set(batches)
    if stored:
        # Folders of partitions that get no rows stay as they are, so these are emptied first.
        nothing = spark.createDataFrame([], schema).drop("batch")
        for batch in stored:
            emptied = nothing.write.mode("overwrite").option("partitionOverwriteMode", "static")
            emptied.partitionBy(*folders[1:]).parquet(f"{path}/batch={folder_name(batch)}")
    rows.write.mode("append").partitionBy(*folders).parquet(path)


def current_versions(spark: SparkSession, root: str) -> dict[str, tuple[str, T.StructType]]:
    """Folder and schema (with the original keys) of every destination's typed table."""
    newest = _read(spark, root + "/versions", VERSIONS).groupBy("table").agg(F.max_by(F.struct("folder", "type"), "number").alias("v"))
    return {row.table: (row.v.folder, T.StructType.fromJson(json.loads(row.v.type))) for row in newest.collect()}


def add_batches(records: DataFrame, root: str, name: str, batches: Sequence[str]) -> None:
    """Add records (topic, partition, offset, table, record, batch) to the typed tables below ``root``.

    ``batches`` names the batches that ``records`` has.  A batch that was added before is replaced
    as a whole.  Views are called after ``name`` and the destination.
    """
    spark = records.sparkSession
    again = _read(spark, root + "/places", PLACES).filter(F.col("batch").isin(list(batches))).select("table").distinct()
    rewritten = {row.table for row in again.collect()}
    folders = record_folders(spark, root)
    _replace_batches(records.select(*POSITION.names, "table", "record", "batch"), root + "/records", batches, RECORDS, folders)
    stored = spark.read.schema(RECORDS).parquet(root + "/records")
    fresh = stored.filter(F.col("batch").isin(list(batches)))
    parsed = fresh.select("batch", "table", F.parse_json("record").cast("map<string,variant>").alias("doc"))
    _replace_batches(place_types(parsed, ["batch", "table"]), root + "/places", batches, PLACES)

    places = spark.read.schema(PLACES).parquet(root + "/places")
    types = table_types(places.select("table", "path", "type").distinct().collect())
    changed = rewritten | {row.table for row in places.filter(F.col("batch").isin(list(batches))).select("table").distinct().collect()}
    versions = current_versions(spark, root)
    number = (_read(spark, root + "/versions", VERSIONS).agg(F.max("number")).first()[0] or 0) + 1
    switched = []
    for table in sorted(changed):
        kind = types.get(table, T.StructType())
        folder, old = versions.get(table, (None, None))
        append = folder is not None and table not in rewritten and only_adds_fields(old, kind)
        folder = folder if append else f"{root}/typed/{folder_name(table)}/{uuid.uuid4().hex}"
        rows = (fresh if append else stored).filter(F.col("table") == table)
        as_typed(rows, kind).write.mode("append").parquet(folder)
        switched.append((number, table, folder, kind.json()))
    spark.createDataFrame(switched, VERSIONS).coalesce(1).write.mode("append").parquet(root + "/versions")
    for _, table, folder, kind in switched:
        publish_view(spark, view_name(name, table), folder, T.StructType.fromJson(json.loads(kind)))


def as_typed(rows: DataFrame, kind: T.StructType) -> DataFrame:
    """Position and typed columns of records of one destination."""
    typed = F.parse_json("record").cast(kind).cast(stored_columns(kind))
    return rows.select(*POSITION.names, typed.alias("typed")).select(*POSITION.names, "typed.*")


def stored_columns(kind: T.StructType) -> T.StructType:
    return storage_type(kind, POSITION.names)


def publish_view(spark: SparkSession, view: str, folder: str, kind: T.StructType) -> None:
    """Point ``view`` at the typed table in ``folder``."""
    version = f"{view}_{uuid.uuid4().hex[:12]}"
    spark.catalog.createTable(version, folder, "parquet", T.StructType([*POSITION, *stored_columns(kind)]))
    spark.sql(f"CREATE OR REPLACE VIEW `{view}` AS SELECT * FROM `{version}`")


def typed_json(rows: DataFrame, kind: T.StructType) -> DataFrame:
    """(topic, partition, offset, typed) of a typed table: its columns as JSON under the original keys.

    Null columns and null fields are left out.
    """
    columns = [F.col(f"`{name.replace('`', '``')}`") for name in stored_columns(kind).names]
    return rows.select(*POSITION.names, F.to_json(F.struct(*columns).cast(kind)).alias("typed"))
