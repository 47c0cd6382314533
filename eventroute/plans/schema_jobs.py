"""Schema jobs over routed records: inferred types, drift, growth and field presence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventroute.functions.dates import utc_date
from eventroute.operators.schema import infer_table_schemas, top_level_fields
from eventroute.plans.common import accepted, flattened_positions, routed_positions


def json_schema_infer(spark: SparkSession, base: str) -> DataFrame:
    """One inferred SQL type per (table, top-level field), with how many records have it."""
    return infer_table_schemas(spark, accepted(routed_positions(spark, base)).select("table", "doc"))


def schema_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Top-level fields whose JSON type varies within a destination table."""
    fields = top_level_fields(accepted(routed_positions(spark, base)), "doc", ["table"])
    per_type = fields.groupBy("table", "field", "json_type").agg(F.count(F.lit(1)).alias("records"))
    kinds = per_type.groupBy("table", "field").agg(F.count(F.lit(1)).alias("_kinds")).filter(
        F.col("_kinds") >= 2
    )
    return per_type.join(kinds, ["table", "field"], "left_semi")


def field_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """When each top-level field first appeared in each destination table."""
    fields = top_level_fields(accepted(routed_positions(spark, base)), "doc", ["table", "timestamp"])
    agg = fields.groupBy("table", "field").agg(
        F.min("timestamp").alias("first_seen"), F.count(F.lit(1)).alias("records")
    )
    return agg.select("table", "field", "first_seen", utc_date("first_seen").alias("first_day"), "records")


def field_presence_by_device(spark: SparkSession, base: str) -> DataFrame:
    """Share of flattened envelopes of each device type carrying each top-level field."""
    flat = flattened_positions(spark, base).filter(
        F.col("flat").isNotNull() & F.col("device_type_text").isNotNull()
    )
    totals = flat.groupBy("device_type_text").agg(F.count(F.lit(1)).alias("total"))
    present = top_level_fields(flat, "flat", ["device_type_text"]).groupBy(
        "device_type_text", "field"
    ).agg(F.count(F.lit(1)).alias("records"))
    joined = present.join(totals, "device_type_text")
    return joined.select(
        "device_type_text", "field", "records", "total",
        (F.col("records") / F.col("total")).alias("share"),
    )
