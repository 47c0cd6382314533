"""Activity reports over routed records: hosts, sessions, traffic, calls, firewall, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventroute.functions import payload as P
from eventroute.functions.dates import (
    is_strict_time,
    clock_fields,
    epoch_seconds_from_fields,
    partition_text_to_date,
    utc_date,
    utc_hour_start,
)
from eventroute.operators.ordered import top_k_per_group, with_previous, with_running_max
from eventroute.plans.common import accepted, routed_deliveries, routed_positions

QUANTILE_ACCURACY = 10_000
SESSION_GAP_SECONDS = 30 * 60
HOURS_IN_PERIOD = 744


def _host(df: DataFrame) -> DataFrame:
    return df.withColumn("host", P.string_field("flat", "host"))


def host_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per host and partition date: records, first and last seen, device types and tables."""
    rows = _host(accepted(routed_positions(spark, base))).filter(
        F.col("date").isNotNull() & F.col("host").isNotNull()
    )
    return rows.groupBy("host", "date").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct("device_type_text").alias("device_types"),
        F.count_distinct("table").alias("tables"),
    )


def host_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each host's records split into sessions at gaps longer than thirty minutes.

    Records of one host within the same half hour always share a session, so they are counted
    together first: a host has at most 48 such spans a day, however much it sends.  Spans are then
    put in order, one week of a host at a time, and joined into sessions.  They are read more than
    once for that and therefore stored, so that routing runs once.
    """
    gap = SESSION_GAP_SECONDS * 1_000_000
    rows = _host(accepted(routed_positions(spark, base))).filter(F.col("host").isNotNull())
    micros = F.unix_micros("timestamp")
    spans = rows.groupBy("host", (micros - F.pmod(micros, F.lit(gap))).alias("span")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("records")
    ).drop("span").checkpoint()
    week = F.trunc(utc_date("first"), "week")
    prev = with_previous(spans, ["host"], "first", week, ["last"])
    pause = F.unix_micros("first") - F.unix_micros("previous_last")
    starts = prev.withColumn("_start", F.when(pause.isNull() | (pause > gap), F.col("first"))).drop("previous_last")
    labelled = with_running_max(starts, ["host"], "first", week, "_start", "_session")
    return labelled.groupBy("host", "_session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("records").alias("records"),
    ).drop("_session")


def approx_distinct_hosts(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct sending hosts per destination table and partition date."""
    rows = _host(accepted(routed_deliveries(spark, base)))
    return rows.groupBy("table", "date").agg(
        F.approx_count_distinct("host", 0.01).cast("bigint").alias("hosts_approx")
    )


def ingest_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, p95 and p99 of record timestamp minus event time, per topic."""
    rows = accepted(routed_positions(spark, base))
    clean = rows.filter(
        (F.schema_of_variant(P.field("flat", "time")) == "STRING") & is_strict_time("time_text")
    )
    clean = clean.withColumn("_fields", clock_fields("time_text")).withColumn(
        "_secs", epoch_seconds_from_fields("_fields")
    )
    delay = (F.unix_micros("timestamp") - F.col("_secs") * F.lit(1_000_000)) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = clean.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
    return agg.select(
        "topic", "records",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"),
    )


def web_traffic_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily requests, bytes served, server errors and clients per site of the web table."""
    rows = routed_positions(spark, base).filter(F.col("table") == "web")
    bytes_v = P.field("flat", "bytes")
    bytes_shape = F.schema_of_variant(bytes_v)
    bytes_n = F.when(
        bytes_shape.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), bytes_v.try_cast("bigint")
    ).when(
        (bytes_shape == "STRING") & bytes_v.try_cast("string").rlike(r"^[0-9]+\z"),
        bytes_v.try_cast("string").try_cast("bigint"),
    )
    status = P.integer_field("flat", "status")
    return rows.groupBy("date", P.string_field("flat", "site").alias("site")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(bytes_n), F.lit(0)).cast("bigint").alias("bytes_total"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
        F.count_distinct(P.string_field("flat", "client_ip")).alias("clients"),
    )


def call_records_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily calls, answered calls, talk time and answer rate per radio cell of the telecom table."""
    rows = routed_positions(spark, base).filter(F.col("table") == "telecom").withColumn(
        "cell_id", P.integer_field("flat", "cell_id")
    ).filter(F.col("cell_id").isNotNull())
    agg = rows.groupBy("date", "cell_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(P.string_field("flat", "result") == "answered").alias("answered"),
        F.coalesce(F.sum(P.integer_field("flat", "duration_s")), F.lit(0)).cast("bigint").alias(
            "talk_seconds"
        ),
    )
    return agg.withColumn("answer_rate", F.col("answered") / F.col("calls"))


def firewall_denies_top_sources(spark: SparkSession, base: str) -> DataFrame:
    """Top five source addresses of denied or dropped firewall records per partition date."""
    rows = accepted(routed_positions(spark, base)).filter(
        F.col("date").isNotNull() & (F.col("device_type_text") == "firewall")
    )
    rows = rows.select(
        "date",
        P.string_field("flat", "action").alias("action"),
        P.string_field("flat", "src_ip").alias("src_ip"),
        F.to_json(P.field("flat", "dst_port")).alias("dst_port"),
    ).filter(F.col("action").isin("deny", "drop") & F.col("src_ip").isNotNull())
    per_source = rows.groupBy("date", "src_ip").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("dst_port").alias("dst_ports")
    )
    top = top_k_per_group(
        per_source, ["date"], [F.col("records").desc(), F.col("src_ip").asc()], 5,
        salt_by=F.xxhash64("src_ip"),
    )
    return top.select("date", "rank", "src_ip", "records", "dst_ports")


def hourly_volume_outliers(
    spark: SparkSession, base: str, first_hour: str = "2024-03-01 00:00:00", hours: int = HOURS_IN_PERIOD
) -> DataFrame:
    """Hours whose accepted-delivery count for a table lies far from its median hour.

    ``first_hour`` is in UTC, whatever the session's time zone.

    Per table the hourly counts over the period (zero for silent hours) give a
    median m and a median absolute deviation d; hours with |count - m| > 5d
    (d > 0) are reported with score (count - m) / d.  Each table's hour grid is
    generated from its own row (``hours`` rows per table), and the medians are
    exact percentiles over that bounded grid.
    """
    start = F.lit(first_hour + "Z").cast("timestamp")
    end = start + F.make_dt_interval(F.lit(0), F.lit(hours))
    rows = accepted(routed_deliveries(spark, base)).select(
        "table", utc_hour_start("timestamp").alias("hour")
    ).filter((F.col("hour") >= start) & (F.col("hour") < end))
    counts = rows.groupBy("table", "hour").agg(F.count(F.lit(1)).alias("records"))
    step = F.expr("INTERVAL 1 HOUR")
    grid = counts.select("table").distinct().select(
        "table", F.explode(F.sequence(start, end - step, step)).alias("hour")
    )
    filled = grid.join(counts, ["table", "hour"], "left").withColumn(
        "records", F.coalesce("records", F.lit(0)).cast("bigint")
    )
    per_table = Window.partitionBy("table")
    with_m = filled.withColumn("median_records", F.percentile("records", 0.5).over(per_table))
    with_d = with_m.withColumn(
        "_d", F.percentile(F.abs(F.col("records") - F.col("median_records")), 0.5).over(per_table)
    )
    out = with_d.filter(
        (F.col("_d") > 0) & (F.abs(F.col("records") - F.col("median_records")) > 5 * F.col("_d"))
    )
    return out.select(
        "table", "hour", "records", "median_records",
        ((F.col("records") - F.col("median_records")) / F.col("_d")).alias("score"),
    )


def late_event_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Accepted records by event date and later arrival date, with days late."""
    rows = accepted(routed_positions(spark, base)).filter(F.col("date").isNotNull())
    dated = rows.select(
        partition_text_to_date("date").alias("event_date"), utc_date("timestamp").alias("arrival_date")
    ).filter(F.col("event_date") < F.col("arrival_date"))
    return dated.groupBy("event_date", "arrival_date").agg(
        F.count(F.lit(1)).alias("records")
    ).select(
        "event_date", "arrival_date",
        F.datediff("arrival_date", "event_date").alias("days_late"), "records",
    )


def time_parse_failures(spark: SparkSession, base: str) -> DataFrame:
    """Accepted envelopes per topic and device type whose time gives no date or only a lenient one."""
    rows = accepted(routed_positions(spark, base))
    return rows.groupBy("topic", "device_type_text").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("date").isNull()).alias("null_date"),
        F.count_if(F.col("date").isNotNull() & ~is_strict_time("time_text")).alias("lenient_only"),
    )


def rejects_by_reason(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined deliveries per topic and rejection reason."""
    rows = routed_deliveries(spark, base).filter(F.col("error_reason").isNotNull())
    return rows.groupBy("topic", "error_reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("partition", "offset").alias("positions"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
