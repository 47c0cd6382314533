"""Jobs over the destination mapping: current state, history, edits and their effect."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventroute.functions import payload as P
from eventroute.functions.dates import with_lenient_time
from eventroute.operators import envelope as E
from eventroute.operators import mapping as M
from eventroute.operators.joins import dimension_join
from eventroute.operators.spread import spread
from eventroute.plans.common import (
    accepted,
    flattened_positions,
    mapping_now,
    routed_deliveries,
    routed_positions,
)
from eventroute.session import fresh_dir, prepare_session
from eventroute.sinks import warehouse as W
from eventroute.sinks.rewrite import Quarantine, move_remapped, open_warehouse
from eventroute.sources import tables as T

POSITION = ["topic", "partition", "offset"]

# Entries put by the upsert job unless others are given: device type, destination.
UPSERT_ENTRIES = [("authd", "security"), ("vpn", "security"), ("syslog", "network")]
# Entries added before re-routing quarantined records: device type, destination.
REPROCESS_ENTRIES = [("authd", "security"), ("vpn", "security")]

MAPPING_CURRENT_SQL = """
WITH c AS (
  SELECT row_key, value, kind, version,
         row_number() OVER (PARTITION BY row_key
                            ORDER BY version DESC, CASE kind WHEN 'Delete' THEN 1 ELSE 0 END DESC) AS rn
  FROM mapping_cells WHERE family = 'cf' AND qualifier = 'table')
SELECT row_key AS device_type, value AS "table", version
FROM c WHERE rn = 1 AND kind = 'Put' AND value <> ''
"""

MAPPING_CHANGE_HISTORY_SQL = """
SELECT row_key AS device_type,
       make_timestamp(version * 1000) AS valid_from,
       make_timestamp(lead(version) OVER (PARTITION BY row_key
            ORDER BY version, CASE kind WHEN 'Delete' THEN 1 ELSE 0 END) * 1000) AS valid_to,
       CASE WHEN kind = 'Put' AND value <> '' THEN value END AS "table"
FROM mapping_cells WHERE family = 'cf' AND qualifier = 'table'
"""


MAPPING_UPSERT_SQL = """
WITH c AS (
  SELECT row_key, value, kind,
         row_number() OVER (PARTITION BY row_key
                            ORDER BY version DESC, CASE kind WHEN 'Delete' THEN 1 ELSE 0 END DESC) AS rn
  FROM mapping_cells WHERE family = 'cf' AND qualifier = 'table'),
e(device_type, "table") AS (VALUES ('authd', 'security'), ('vpn', 'security'), ('syslog', 'network'))
SELECT device_type, "table" FROM e
UNION ALL
SELECT row_key, value FROM c
WHERE rn = 1 AND kind = 'Put' AND value <> '' AND row_key NOT IN (SELECT device_type FROM e)
"""

MAPPING_RELOAD_SQL = """
SELECT device_type, "table"
FROM (VALUES ('apacheag', 'web'), ('syslog', 'network')) e(device_type, "table")
"""


def mapping_current(spark: SparkSession, base: str) -> DataFrame:
    """Current destination of each device type from the versioned mapping cells."""
    return mapping_now(spark, base)


def mapping_change_history(spark: SparkSession, base: str) -> DataFrame:
    """Periods during which each destination held, per device type."""
    return M.mapping_periods(T.mapping_cells(spark, base))


def _mapping_table(spark: SparkSession, base: str, label: str) -> str:
    """A writable mapping table seeded with the base folder's mapping cells."""
    path = fresh_dir(spark, label) + "/mapping"
    M.store_mapping(T.mapping_cells(spark, base), path)
    return path


def mapping_upsert(
    spark: SparkSession, base: str, entries: list[tuple[str, str]] | None = None
) -> DataFrame:
    """Put entries at a newer version (history kept) and return the mapping afterwards."""
    path = _mapping_table(spark, base, "mapping-upsert")
    M.put_entries(spark, path, UPSERT_ENTRIES if entries is None else entries)
    return M.current_mapping(spark.read.parquet(path)).select("device_type", "table")


def mapping_reload(
    spark: SparkSession, base: str, entries: list[tuple[str, str]] | None = None
) -> DataFrame:
    """Drop and recreate the mapping with only the given (default: seed) entries."""
    path = _mapping_table(spark, base, "mapping-reload")
    M.recreate_mapping(spark, path, M.SEED_ENTRIES if entries is None else entries)
    return M.current_mapping(spark.read.parquet(path)).select("device_type", "table")


def _as_of_routes(spark: SparkSession, base: str, *more: str) -> DataFrame:
    """Records that pass every check before the lookup, routed by the mapping at their timestamp.

    ``more`` names further columns of the flattened records to keep.
    """
    flat = flattened_positions(spark, base).filter(F.col("pre_reason").isNull())
    periods = M.mapping_periods(T.mapping_cells(spark, base)).select(
        F.col("device_type").alias("_dt"), "valid_from", "valid_to", F.col("table").alias("_t")
    )
    cond = (
        (F.col("device_type_text") == F.col("_dt"))
        & (F.col("valid_from") <= F.col("timestamp"))
        & (F.col("valid_to").isNull() | (F.col("timestamp") < F.col("valid_to")))
    )
    joined = dimension_join(flat, periods, cond, "left")
    return with_lenient_time(joined, "time_text").select(
        *POSITION, "device_type_text", F.col("_t").alias("table"), "date", *more
    )


def mapping_as_of_routing(spark: SparkSession, base: str) -> DataFrame:
    """Route each record by the mapping in force at its record timestamp."""
    return _as_of_routes(spark, base)


def remap_impact(spark: SparkSession, base: str) -> DataFrame:
    """Records whose destination at arrival differs from the current one, per change."""
    then = _as_of_routes(spark, base).select("device_type_text", F.col("table").alias("table_then"))
    now = mapping_now(spark, base).select(F.col("device_type").alias("_dt"), F.col("table").alias("table_now"))
    joined = dimension_join(then, now, F.col("device_type_text") == F.col("_dt"), "left")
    changed = joined.filter(~F.col("table_then").eqNullSafe(F.col("table_now")))
    return changed.groupBy("device_type_text", "table_then", "table_now").agg(
        F.count(F.lit(1)).alias("records")
    )


def mapping_usage(spark: SparkSession, base: str) -> DataFrame:
    """How many records each current mapping entry routes, zero included."""
    used = accepted(routed_positions(spark, base)).groupBy("device_type_text").agg(
        F.count(F.lit(1)).alias("records"), F.max("timestamp").alias("last_seen")
    )
    current = mapping_now(spark, base)
    joined = current.join(used, current["device_type"] == used["device_type_text"], "left")
    return joined.select(
        "device_type", "table", F.coalesce("records", F.lit(0)).alias("records"), "last_seen"
    )


def unmapped_device_types(spark: SparkSession, base: str) -> DataFrame:
    """Device type texts with no current destination, with volume, hosts and time range."""
    rejected = routed_positions(spark, base).filter(
        F.col("error_reason") == E.UNMAPPED_DEVICE_TYPE
    )
    return rejected.groupBy("device_type_text").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(P.string_field("flat", "host")).alias("hosts"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def normalized_device_type(text: F.Column) -> F.Column:
    """Device type text without surrounding white space (Unicode), lower-cased."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def device_type_case_variants(spark: SparkSession, base: str) -> DataFrame:
    """Device type texts that match a mapped type only after trimming and lower-casing."""
    texts = flattened_positions(spark, base).filter(F.col("device_type_text").isNotNull())
    counts = texts.groupBy("device_type_text").agg(F.count(F.lit(1)).alias("records"))
    keys = mapping_now(spark, base).select(
        F.col("device_type").alias("_key"), F.col("table").alias("_table"),
        normalized_device_type(F.col("device_type")).alias("_norm"),
    )
    unmatched = dimension_join(
        counts, keys.select(F.col("_key").alias("_exact")),
        F.col("device_type_text") == F.col("_exact"), "left_anti",
    ).withColumn("_norm", normalized_device_type(F.col("device_type_text")))
    candidates = dimension_join(unmatched, keys, "_norm", "inner")
    pick = F.struct(
        (F.col("_key") != F.col("_norm")).cast("int").alias("not_exact"), F.col("_key").alias("key")
    )
    best = candidates.groupBy("device_type_text", "records").agg(
        F.min_by(F.struct("_key", "_table"), pick).alias("m")
    )
    return best.select(
        "device_type_text", F.col("m._key").alias("mapped_as"), F.col("m._table").alias("table"), "records"
    )


def quarantine_reprocess(
    spark: SparkSession, base: str, entries: list[tuple[str, str]] | None = None
) -> DataFrame:
    """Re-route deliveries quarantined as unmapped after mapping entries are added.

    Quarantined deliveries are written to a rejects table; entries are put at
    a newer mapping version; each quarantined delivery is routed again.  Those
    that pass are appended to the warehouse; the rejects table is rewritten
    without them (from a reliable checkpoint of its old contents, so reading and
    replacing it in one job is safe).
    """
    prepare_session(spark)
    root = fresh_dir(spark, "quarantine-reprocess")
    quarantine = Quarantine(spark, root + "/rejects")
    quarantine.write(routed_deliveries(spark, base).filter(F.col("error_reason") == E.UNMAPPED_DEVICE_TYPE))
    again = quarantine.replay(root + "/warehouse", _reroute(spark, base, REPROCESS_ENTRIES if entries is None else entries))
    return again.select(
        *POSITION,
        "device_type_text",
        F.coalesce(F.col("error_reason"), F.lit("routed")).alias("outcome"),
        "table",
        "date",
    )


def _reroute(
    spark: SparkSession, base: str, entries: list[tuple[str, str]], optional: Collection[str] = ()
) -> Callable[[DataFrame], DataFrame]:
    """Routing by the current mapping after ``entries`` are put into a copy of it."""
    mapping_path = _mapping_table(spark, base, "replay-mapping")
    M.put_entries(spark, mapping_path, entries)
    updated = M.current_mapping(spark.read.parquet(mapping_path))
    return lambda held: E.transform_envelopes(spread(held), updated, optional=optional)


# What an envelope may lack once replays are lenient.
OPTIONAL_PARTS = ("enriched", "parsed", "time")


def rejects_replay(spark: SparkSession, base: str, entries: list[tuple[str, str]] | None = None) -> DataFrame:
    """Route the whole quarantine again after a fix, whatever the reasons were.

    The fix: new mapping entries, and envelopes may lack either wrapper and the time.  Routed
    deliveries move to the warehouse, the others stay with their new reason.
    """
    prepare_session(spark)
    root = fresh_dir(spark, "rejects-replay")
    quarantine = Quarantine(spark, root + "/rejects")
    routed = routed_deliveries(spark, base).select(*W.ROW_COLUMNS, "value", "error_reason").checkpoint()
    W.overwrite_batch(routed, root + "/warehouse", 0, "backfill")
    quarantine.write(routed.filter(F.col("error_reason").isNotNull()))
    reroute = _reroute(spark, base, REPROCESS_ENTRIES if entries is None else entries, OPTIONAL_PARTS)
    again = quarantine.replay(root + "/warehouse", reroute)
    return again.select(
        *POSITION, "old_reason", F.coalesce(F.col("error_reason"), F.lit("routed")).alias("outcome"), "table", "date"
    )


def warehouse_remap_migrate(spark: SparkSession, base: str) -> DataFrame:
    """Move records stored under the mapping of their time to the tables of the current mapping.

    One row per table and date with records before or after: how many there were, came in, went out
    and are there now.
    """
    prepare_session(spark)
    root = fresh_dir(spark, "remap-migrate")
    name = "migrated_" + root.rsplit("-", 1)[-1]
    record = P.to_json_text(P.with_routing("flat", "table", "date")).alias("record")
    then = _as_of_routes(spark, base, "timestamp", "flat").filter(F.col("table").isNotNull())
    rows = then.select(*POSITION, "timestamp", record, "table", "date")
    W.arrange_files(rows, "balanced").write.partitionBy(*W.PARTITION_COLUMNS).parquet(root + "/warehouse")
    open_warehouse(spark, name, root + "/warehouse")
    moves = move_remapped(spark, name, mapping_now(spark, base), root + "/move-1")
    none, gone = F.lit(0).cast("long"), F.col("table") != F.col("target")
    left = moves.select("table", "date", F.col("records").alias("before"), none.alias("into"), F.when(gone, F.col("records")).otherwise(none).alias("out"), none.alias("after"))
    came = moves.filter(gone).select(F.col("target").alias("table"), "date", none.alias("before"), F.col("records").alias("into"), none.alias("out"), none.alias("after"))
    now = spark.table(name).groupBy("table", "date").agg(F.count("*").alias("after"))
    stored = now.select("table", "date", none.alias("before"), none.alias("into"), none.alias("out"), "after")
    return left.unionByName(came).unionByName(stored).groupBy("table", "date").agg(
        F.sum("before").alias("records_before"), F.sum("into").alias("moved_in"),
        F.sum("out").alias("moved_out"), F.sum("after").alias("records_after"),
    )
