"""Structured Streaming jobs over the topic stream.

Every stream keeps its progress and state in a checkpoint folder below the
session's checkpoint root, so a stopped or failed query resumes where it
left off.  The runners here start a query, let it drain what is available,
stop it and return the sink read back as a batch DataFrame.

State notes for large deployments: de-duplication and late-tolerant window
counts keep state for every key they have seen; run them with the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass``) so state lives
on local disk with incremental checkpoints instead of executor memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventroute.functions.dates import utc_date, with_lenient_time
from eventroute.operators import cells as C
from eventroute.operators import envelope as E
from eventroute.operators.mapping import current_mapping, put_entries, store_mapping
from eventroute.operators.schema import place_types, table_types
from eventroute.operators.spread import spread, spread_by_size
from eventroute.session import fresh_dir, prepare_session
from eventroute.sinks import warehouse as W
from eventroute.sources import tables as T
from eventroute.sources import topics as S

POSITION = ["topic", "partition", "offset"]


def run_until_drained(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def _start(df_stream: DataFrame, checkpoint: str, batch_fn: Callable, mode: str = "append",
           trigger: dict | None = None) -> StreamingQuery:
    prepare_session(df_stream.sparkSession)
    writer = df_stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(batch_fn)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def running_topic_counts(spark: SparkSession, stream: DataFrame, root: str) -> StreamingQuery:
    """Running record count per topic; each batch replaces the small result table."""
    counts = stream.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(root + "/result")

    return _start(counts, root + "/checkpoint", write, mode="complete")


def message_count_total(spark: SparkSession, base: str) -> DataFrame:
    """Running count of records received per topic, after the whole stream is read."""
    root = fresh_dir(spark, "count-total")
    run_until_drained(running_topic_counts(spark, T.topic_stream(spark, base), root))
    return spark.read.parquet(root + "/result")


def message_count_per_batch(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records per topic in each micro-batch of the topic stream."""
    root = fresh_dir(spark, "count-per-batch")

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("topic").agg(F.count(F.lit(1)).alias("records"))
        counts.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
            .parquet(f"{root}/result/batch={batch_id}")

    stream = T.topic_stream(spark, base, max_files_per_trigger)
    run_until_drained(_start(stream, root + "/checkpoint", write))
    return spark.read.parquet(root + "/result").select("batch_id", "topic", "records")


def route_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    mapping_cells_loader: Callable[[], DataFrame],
    warehouse: str | None,
    rejects: str | None,
    cells: str | None,
    writer: str,
) -> int:
    """Route one micro-batch and write it to the warehouse, rejects and cells (each optional).

    The mapping is read afresh for every batch, so edits apply from the next
    batch without a restart; one snapshot serves every sink of the batch.
    Empty batches write nothing.  Returns the batch's row count.  A stream's
    batches run in the query's own session, so the parser settings are
    applied to that session.
    """
    if batch.isEmpty():
        return 0
    prepare_session(batch.sparkSession)
    routed = E.transform_envelopes(spread_by_size(batch), current_mapping(mapping_cells_loader()))
    routed = W.sink_columns(routed).persist()
    try:
        if warehouse is not None:
            W.overwrite_batch(routed, warehouse, batch_id, writer)
        if rejects is not None:
            W.overwrite_rejects(routed, rejects, batch_id, writer)
        if cells is not None:
            ok = routed.filter(F.col("error_reason").isNull())
            C.replace_cells(C.records_as_cells(ok, "record", F.lit(batch_id), writer), cells, writer, batch_id)
        return routed.count()
    finally:
        routed.unpersist()


def route_stream(
    stream: DataFrame,
    mapping_cells_loader: Callable[[], DataFrame],
    root: str,
    writer: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start routing any stream with Kafka's record columns.

    Each micro-batch is routed with the mapping ``mapping_cells_loader``
    returns at that moment and written under ``root``: ``warehouse``,
    ``rejects`` and ``cells``; progress is kept in ``root/checkpoint``.
    ``writer`` names this stream's batches in the shared sinks and must stay
    the same across restarts of one checkpoint.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        route_batch(
            batch.sparkSession, batch, batch_id, mapping_cells_loader,
            root + "/warehouse", root + "/rejects", root + "/cells", writer,
        )

    return _start(stream, root + "/checkpoint", write, trigger=trigger)


def start_route_ingest(
    spark: SparkSession, base: str, root: str, prefix: str = "logs", trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the routing stream over the topic table: topics matching ``prefix``."""
    stream = S.select_topics(T.topic_stream(spark, base, max_files_per_trigger), prefix)
    return route_stream(
        stream, lambda: T.mapping_cells(spark, base), root, "stream:" + root.rsplit("-", 1)[-1], trigger
    )


def stream_route_ingest(spark: SparkSession, base: str, prefix: str = "logs") -> DataFrame:
    """Stream matching topics, route each batch and return the warehouse read back."""
    root = fresh_dir(spark, "stream-ingest")
    W.create_warehouse(spark, root + "/warehouse")
    run_until_drained(start_route_ingest(spark, base, root, prefix))
    wh = W.read_warehouse(spark, root + "/warehouse")
    return wh.select(*POSITION, "table", "date", "record")


def micro_batch_cut(spark: SparkSession, base: str, seconds: int = 1) -> DataFrame:
    """Cut the stream into micro-batches every ``seconds``; empty batches write no files.

    Returns one row per batch the query ran: its id and how many records it held.
    """
    root = fresh_dir(spark, "micro-batch")
    stream = T.topic_stream(spark, base)

    def write(batch: DataFrame, batch_id: int) -> None:
        n = route_batch(
            spark, batch, batch_id, lambda: T.mapping_cells(spark, base),
            root + "/warehouse", root + "/rejects", None, "micro-batch",
        )
        spark.createDataFrame([(batch_id, n)], "batch_id bigint, records bigint").write.mode(
            "overwrite").parquet(f"{root}/batches/b={batch_id}")

    query = _start(stream, root + "/checkpoint", write, trigger={"processingTime": f"{seconds} seconds"})
    run_until_drained(query)
    return spark.read.parquet(root + "/batches").select("batch_id", "records")


# The destination mapping changes at this moment, by these entries.
EDIT_AT = "2024-03-16 00:00:00"
EDIT_ENTRIES = [("authd", "security"), ("vpn", "security"), ("syslog", "network")]


def stream_route_ingest_mapping_edit(
    spark: SparkSession, base: str, edit_at: str = EDIT_AT, entries: list[tuple[str, str]] | None = None
) -> DataFrame:
    """Route a running stream while its mapping is edited; returns the warehouse read back.

    Records with a timestamp before ``edit_at`` (UTC) reach the topic table first.  Once they are
    routed, ``entries`` are put into the mapping and the other records follow.  The query is not
    restarted: it reads the mapping anew for each micro-batch.
    """
    root = fresh_dir(spark, "mapping-edit")
    mapping, topic = root + "/mapping", root + "/topic"
    store_mapping(T.mapping_cells(spark, base), mapping)
    W.create_warehouse(spark, root + "/warehouse")
    messages = T.topic_messages(spark, base)
    early = F.col("timestamp") < F.lit(edit_at + "Z").cast("timestamp")
    messages.filter(early).write.parquet(topic)
    stream = spark.readStream.schema(T.TOPIC_SCHEMA).parquet(topic)
    query = route_stream(stream, lambda: spark.read.parquet(mapping), root, "stream:mapping-edit", {"processingTime": "0 seconds"})
    try:
        query.processAllAvailable()
        put_entries(spark, mapping, EDIT_ENTRIES if entries is None else entries)
        messages.filter(~early).write.mode("append").parquet(topic)
    finally:
        run_until_drained(query)
    return W.read_warehouse(spark, root + "/warehouse").select(*POSITION, "table", "date", "record")


PREVIEW_ROWS = 20


def record_batch_types(batch: DataFrame, batch_id: int, mapping: DataFrame, places: str) -> None:
    """Print schema and first records of a micro-batch and store the JSON types met in it.

    ``places`` holds a folder for each batch with (batch_day, table, path, type, records).  It is the
    stream's memory of all types so far: it outlives a stop, and a batch that runs again replaces
    its own part.
    """
    prepare_session(batch.sparkSession)
    routed = E.transform_envelopes(spread(batch), mapping).filter(F.col("error_reason").isNull())
    routed = routed.select(*POSITION, "table", "date", "record", "doc", utc_date("timestamp").alias("batch_day"))
    place_types(routed, ["batch_day", "table"]).coalesce(1).write.mode("overwrite").parquet(f"{places}/batch={batch_id}")
    found = batch.sparkSession.read.parquet(f"{places}/batch={batch_id}").collect()
    for table, kind in table_types(found).items():
        print(f"batch {batch_id}, table {table}\n{kind.treeString()}")
    if found:
        routed.select(*POSITION, "table", "date", "record").show(PREVIEW_ROWS)


def schema_growth(places: Iterable[Row]) -> list[tuple]:
    """(batch_day, table, field, batch_type, merged_type, records) from the types stored for each batch."""
    by_day: dict[object, list[Row]] = {}
    for row in places:
        by_day.setdefault(row["batch_day"], []).append(row)
    growth, met = [], []
    for day in sorted(by_day):
        met += by_day[day]
        merged = table_types(met)
        records: dict[tuple[str, str], int] = {}
        for row in by_day[day]:
            if len(row["path"]) == 1:
                key = row["table"], row["path"][0][1:]
                records[key] = records.get(key, 0) + row["records"]
        for table, kind in table_types(by_day[day]).items():
            known = {field.name: field.dataType.simpleString() for field in merged[table]}
            growth += [(day, table, field.name, field.dataType.simpleString(), known[field.name], records[table, field.name]) for field in kind]
    return growth


def stream_schema_evolution(spark: SparkSession, base: str) -> DataFrame:
    """Schema of every destination's records in each day's micro-batch, and how the merged one grows.

    The topic is stored by UTC day and streamed one day at a time, the earliest first.  The stream
    stops after each day and resumes from its checkpoint.
    """
    root = fresh_dir(spark, "schema-evolution")
    messages = T.topic_messages(spark, base).withColumn("day", utc_date("timestamp"))
    messages.hint("rebalance", "day").write.partitionBy("day").parquet(root + "/days")
    days = messages.select(F.col("day").cast("string")).distinct().orderBy("day").collect()

    def write(batch: DataFrame, batch_id: int) -> None:
        record_batch_types(batch, batch_id, current_mapping(T.mapping_cells(spark, base)), root + "/places")

    for (day,) in days:
        # A pattern, as the checkpoint would hold the stream to one folder otherwise.
        stream = spark.readStream.schema(T.TOPIC_SCHEMA).parquet(f"{root}/days/*={day}")
        run_until_drained(_start(stream, root + "/checkpoint", write))
    stored = spark.read.parquet(root + "/places").collect() if days else []
    return spark.createDataFrame(
        schema_growth(stored), "batch_day date, table string, field string, batch_type string, merged_type string, records long"
    )


WINDOW = "5 minutes"


def windowed_table_counts(spark: SparkSession, base: str) -> DataFrame:
    """Accepted deliveries per table in five-minute event-time windows, late ones included.

    No watermark: a late delivery still updates its own window, whose count is
    kept in checkpointed state.  Each batch upserts the windows it changed;
    the result keeps the newest count of every window.
    """
    prepare_session(spark)
    root = fresh_dir(spark, "windows")
    mapping = current_mapping(T.mapping_cells(spark, base))
    routed = E.transform_envelopes(T.topic_stream(spark, base), mapping)
    timed = with_lenient_time(
        routed.filter(F.col("error_reason").isNull()), "time_text", None, "event_time"
    ).filter(F.col("event_time").isNotNull())
    counts = timed.groupBy("table", F.window("event_time", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("records")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("table", F.col("w.start").alias("window_start"), "records").withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        ).write.mode("overwrite").parquet(f"{root}/updates/b={batch_id}")

    run_until_drained(_start(counts, root + "/checkpoint", write, mode="update"))
    updates = spark.read.parquet(root + "/updates")
    latest = updates.groupBy("table", "window_start").agg(
        F.max_by("records", "batch_id").alias("records")
    )
    return latest


def stream_dedup_records(spark: SparkSession, base: str) -> DataFrame:
    """Emit each topic position once however far apart its copies arrive; read back."""
    root = fresh_dir(spark, "dedup")
    stream = T.topic_stream(spark, base).dropDuplicates(POSITION)
    prepare_session(spark)
    query = (
        stream.select(*POSITION, "key", "value", "timestamp")
        .writeStream.format("parquet")
        .option("checkpointLocation", root + "/checkpoint")
        .option("path", root + "/out")
        .trigger(availableNow=True)
        .start()
    )
    run_until_drained(query)
    return spark.read.parquet(root + "/out").select(*POSITION, "key", "value", "timestamp")


def stream_cells_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Write each batch's accepted records as random-key cells versioned by batch; read current cells."""
    root = fresh_dir(spark, "stream-cells")
    C.create_cells(spark, root + "/cells")
    stream = T.topic_stream(spark, base)

    def write(batch: DataFrame, batch_id: int) -> None:
        route_batch(
            spark, batch, batch_id, lambda: T.mapping_cells(spark, base),
            None, None, root + "/cells", "stream:cells",
        )

    run_until_drained(_start(stream, root + "/checkpoint", write))
    current = C.current_cells(C.read_cells(spark, root + "/cells"))
    return current.select("row_key", "value")


def topic_pattern_stream(spark: SparkSession, base: str, prefix: str = "logs") -> DataFrame:
    """Subscribe to every topic matching ``prefix`` (any case) and return what the stream read.

    The records pass unchanged to a checkpointed Parquet sink, which is read back.
    """
    root = fresh_dir(spark, "pattern-stream")
    stream = S.select_topics(T.topic_stream(spark, base), prefix)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", root + "/checkpoint")
        .option("path", root + "/out")
        .trigger(availableNow=True)
        .start()
    )
    run_until_drained(query)
    return spark.read.schema(T.TOPIC_SCHEMA).parquet(root + "/out")


MESSAGE_COUNT_TOTAL_SQL = """
SELECT topic, count(*) AS messages FROM topic_messages GROUP BY topic
"""

STREAM_DEDUP_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", "key", "value", "timestamp" FROM topic_messages
"""

TOPIC_PATTERN_STREAM_SQL = """
SELECT "key", "value", topic, "partition", "offset", "timestamp", "timestampType"
FROM topic_messages WHERE regexp_full_match(topic, 'logs.*', 'i')
"""
