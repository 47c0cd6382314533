"""Changes to stored records: moving them between partitions, erasing them, replaying rejects.

Each of them rewrites only the partitions it touches, and can be run again after a crash.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventroute.functions import payload as P
from eventroute.operators.envelope import parse_messages
from eventroute.operators.joins import dimension_join
from eventroute.schemas import REJECTS_SCHEMA, WAREHOUSE_SCHEMA
from eventroute.sinks import warehouse as W
from eventroute.sinks.catalog import register_table
from eventroute.sinks.typed import folder_name

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _is_partition(row: Row) -> str:
    """SQL condition for one partition, never null."""
    def literal(value: str | None) -> str:
        return "NULL" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

    return "(" + " AND ".join(f"`{name}` <=> {literal(value)}" for name, value in row.asDict().items()) + ")"


def open_warehouse(spark: SparkSession, name: str, path: str) -> None:
    """Let readers find the warehouse at ``path`` as ``name``, which later moves can switch."""
    _switch(spark, name, [], path)


def _switch(spark: SparkSession, name: str, replaced: Iterable[Row], path: str) -> None:
    """Let ``name`` read the partitions ``replaced`` from ``path`` alone, with what else is there.

    Readers resolve the name when they start, so they see all of the change or nothing.
    """
    new, before = f"{name}_{uuid.uuid4().hex[:12]}", f"{name}_{uuid.uuid4().hex[:12]}"
    register_table(spark, new, path, WAREHOUSE_SCHEMA)
    rest = ""
    if spark.catalog.tableExists(name):
        # The view as it was goes on under a name of its own.
        versions = spark.sql(f"DESCRIBE EXTENDED `{name}`").filter("col_name = 'View Text'").first()
        spark.sql(f"CREATE VIEW `{before}` AS {versions.data_type}")
        touched = " OR ".join(map(_is_partition, replaced)) or "false"
        rest = f" UNION ALL SELECT * FROM `{before}` WHERE NOT ({touched})"
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM `{new}`{rest}")


def move_remapped(spark: SparkSession, name: str, mapping: DataFrame, path: str) -> DataFrame:
    """Move the records of the warehouse ``name`` to the table that ``mapping`` gives for their device type.

    Records without a current destination stay.  Partitions that lose records are written anew to
    ``path``, together with the records that left them, whose ``table`` field is set; then readers are
    switched.  Returns the moves, (table, date, target, records), with the records that stay, which
    have their own table as target.  If nothing moves, nothing is written but these.
    """
    parsed = parse_messages(spark.table(name), "record").withColumn(
        "device_type_text", P.variant_text(P.field("root", "device_type"))
    )
    now = mapping.select(F.col("device_type").alias("_dt"), F.col("table").alias("_now"))
    placed = dimension_join(parsed, now, F.col("device_type_text") == F.col("_dt")).withColumn("target", F.coalesce("_now", "table"))
    placed.groupBy("table", "date", "target").agg(F.count("*").alias("records")).write.parquet(path + "/moves")
    moves = spark.read.schema("table string, date string, target string, records long").parquet(path + "/moves")
    losing = moves.filter("table != target").select("table", "date").distinct().collect()
    if losing:
        moved = F.to_json(F.to_variant_object(P.with_routing("root", "target", "date")))
        rows = placed.filter(" OR ".join(map(_is_partition, losing))).select(
            "topic", "partition", "offset", "timestamp",
            F.when(F.col("table") == F.col("target"), F.col("record")).otherwise(moved).alias("record"),
            F.col("target").alias("table"), "date",
        )
        W.arrange_files(rows, "balanced").write.partitionBy(*W.PARTITION_COLUMNS).parquet(path + "/rows")
        _switch(spark, name, losing, path + "/rows")
    return moves


def holds_text(value: Column | str, text: str) -> Column:
    """True if text or bytes hold ``text``, whatever the case of A-Z; false for null."""
    # One character for each byte, so that invalid UTF-8 hides nothing.
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    value = F.col(value) if isinstance(value, str) else value
    plain = F.translate(F.decode(value.cast("binary"), "ISO-8859-1"), upper, upper.lower())
    wanted = text.translate(str.maketrans(upper, upper.lower())).encode().decode("latin-1")
    return F.coalesce(plain.contains(wanted), F.lit(False))


def erase_rows(spark: SparkSession, path: str, schema: StructType, partitions: list[str], erased: Column, staging: str) -> None:
    """Remove the rows ``erased`` is true for from the partitioned table at ``path``, and the files that held them.

    Partitions without such rows keep their files.  The others' remaining rows are written to
    ``staging`` first and then put in place of the old files; after a crash a new run finishes the work.
    """
    stored = spark.read.schema(schema).parquet(path)
    touched = stored.filter(erased).select(*partitions).distinct().collect()
    if not touched:
        return
    stored.filter(" OR ".join(map(_is_partition, touched))).filter(~erased).write.parquet(staging)
    rest = spark.read.schema(schema).parquet(staging)
    left = {tuple(row) for row in rest.select(*partitions).distinct().collect()}
    nothing = spark.createDataFrame([], schema).drop(*partitions)
    for row in touched:
        if tuple(row) not in left:
            folders = [f"{name}={NULL_FOLDER if value is None else folder_name(value)}" for name, value in row.asDict().items()]
            nothing.write.mode("overwrite").parquet("/".join([path, *folders]))
    writer = rest.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partitions).parquet(path)


class Quarantine:
    """Rejected deliveries below ``root``, kept by generation: each replay writes the next one.

    ``switches`` has a row for every finished generation.  The largest is current, so a replay that
    breaks off leaves the old one in force.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def write(self, rejected: DataFrame, generation: int = 0) -> None:
        """Store ``rejected`` (the columns of ``REJECTS_SCHEMA``) and make it current."""
        rows = rejected.select(*REJECTS_SCHEMA.fieldNames())
        rows.write.mode("overwrite").partitionBy("error_reason").parquet(f"{self.root}/generation-{generation}")
        self.spark.createDataFrame([(generation,)], "generation int").write.mode("append").parquet(self.root + "/switches")

    def generation(self) -> int:
        return self.spark.read.parquet(self.root + "/switches").agg(F.max("generation")).first()[0]

    def read(self) -> DataFrame:
        return self.spark.read.schema(REJECTS_SCHEMA).parquet(f"{self.root}/generation-{self.generation()}")

    def replay(self, warehouse: str, reroute: Callable[[DataFrame], DataFrame], writer: str = "replay") -> DataFrame:
        """Route the whole quarantine again: what passes goes to the warehouse, the rest stays, with its new reason.

        The warehouse rows form a batch named after the generation.  A replay that broke off and runs
        again replaces that batch, so no record is lost and none comes twice.  Returns the routed
        rows with ``old_reason``.
        """
        generation = self.generation()
        held = self.read().withColumnRenamed("error_reason", "old_reason")
        again = reroute(held).select(*W.ROW_COLUMNS, "value", "device_type_text", "old_reason", "error_reason").checkpoint()
        W.overwrite_batch(again, warehouse, generation, writer)
        self.write(again.filter(F.col("error_reason").isNotNull()), generation + 1)
        return again
