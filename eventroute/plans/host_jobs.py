"""Reports on the sending hosts: what is known of each, and their metric readings by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventroute.functions import payload as P
from eventroute.functions.dates import utc_hour_start, with_lenient_time
from eventroute.operators.envelope import POSITION
from eventroute.operators.ordered import with_running_max
from eventroute.plans.common import accepted, routed_positions

NUMBERS = ("integer", "fraction")


def _number(v: Column) -> Column:
    """A JSON number as DOUBLE; NULL for any other value."""
    return F.when(P.json_type(v).isin(*NUMBERS), v.try_cast("double"))


def host_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Every sending host with its last known site, asset number, owner and location.

    Host names count as equal whatever their letter case.  Each attribute comes from the newest
    record that holds it with the right type, so a later record without it erases nothing.
    """
    geo = P.wrapper_object("flat", "geo")
    attributes = {
        "site": P.string_field("flat", "site"),
        "asset_id": P.integer_field("flat", "asset_id"),
        "owner": P.string_field("flat", "owner"),
        "country": P.string_field(geo, "country"),
        "city": P.string_field(geo, "city"),
    }
    rows = accepted(routed_positions(spark, base)).select(
        F.lower(P.string_field("flat", "host")).alias("host"),
        "timestamp",
        F.struct("timestamp", "topic", "partition", "offset").alias("age"),
        *(value.alias(name) for name, value in attributes.items()),
    )
    return rows.filter(F.col("host").isNotNull()).groupBy("host").agg(
        *(F.max_by(name, F.when(F.col(name).isNotNull(), F.col("age"))).alias(name) for name in attributes),
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def metric_hourly_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Readings of each host and series by UTC hour of event time: count, range, mean and last value.

    A record with ``metric`` and ``value`` is one reading.  One with ``plugin`` and a list ``values``
    has a reading for each number in it, in the series ``plugin.type_instance.index``.
    """
    metric, plugin = P.string_field("flat", "metric"), P.string_field("flat", "plugin")
    instance = F.coalesce(P.string_field("flat", "type_instance"), F.lit(""))
    single = F.array(F.struct(metric.alias("series"), _number(P.field("flat", "value")).alias("value")))
    listed = F.transform(
        P.field("flat", "values").try_cast("array<variant>"),
        lambda v, k: F.struct(F.concat_ws(".", plugin, instance, k.cast("string")).alias("series"), _number(v).alias("value")),
    )
    several = F.when(plugin.isNotNull(), listed)
    rows = accepted(routed_positions(spark, base)).filter(F.col("table") == "metrics")
    timed = with_lenient_time(rows, "time_text", None, "event_time").select(
        P.string_field("flat", "host").alias("host"),
        "event_time",
        F.struct("event_time", "topic", "partition", "offset").alias("age"),
        F.explode(F.concat(single, F.coalesce(several, F.slice(single, 1, 0)))).alias("reading"),
    )
    readings = timed.select("host", "event_time", "age", "reading.*").filter(
        F.col("host").isNotNull() & F.col("event_time").isNotNull() & F.col("series").isNotNull() & F.col("value").isNotNull()
    )
    return readings.groupBy("host", "series", utc_hour_start("event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.max_by("value", "age").alias("last_value"),
    )


# The series that tells a host's load, and the largest severity of a critical log record.
LOAD_METRIC, MOST_CRITICAL = "cpu.load", 2


def critical_log_load_context(spark: SparkSession, base: str) -> DataFrame:
    """Every critical log record with its host's CPU load as last measured at or before it.

    An as-of join without a join: log records and readings are put in one order by event time, and
    the latest reading is carried along, hour by hour, so that one host can fill many tasks.  Of
    readings at one moment the one with the larger topic, partition and offset counts.

    The order is walked twice, by record and by hour, so the few columns that it needs are stored
    first: routing is the costly part and runs once.
    """
    severity, value = P.integer_field("flat", "severity"), _number(P.field("flat", "value"))
    rows = with_lenient_time(accepted(routed_positions(spark, base)), "time_text", None, "event_time").select(
        *POSITION, P.string_field("flat", "host").alias("host"), "event_time",
        F.when(severity.between(0, MOST_CRITICAL), severity.cast("int")).alias("severity"),
        F.when(P.string_field("flat", "metric") == LOAD_METRIC, value).alias("load"),
    ).filter("host IS NOT NULL AND event_time IS NOT NULL AND (severity IS NOT NULL OR load IS NOT NULL)")
    reading = F.when(F.col("load").isNotNull(), F.struct("event_time", *POSITION, "load"))
    latest = with_running_max(
        rows.checkpoint().withColumn("reading", reading), ["host"], "event_time", utc_hour_start("event_time"), "reading", "latest"
    )
    return latest.filter(F.col("severity").isNotNull()).select(
        *POSITION, "host", "event_time", "severity", F.col("latest.event_time").alias("load_time"), "latest.load"
    )
