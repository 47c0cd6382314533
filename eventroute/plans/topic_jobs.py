"""Topic health jobs: positions, offsets, keys, sizes, replays and consumer positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventroute.operators import envelope as E
from eventroute.operators.ordered import top_k_per_group, with_previous
from eventroute.session import fresh_dir
from eventroute.sources import tables as T
from eventroute.sources import topics as S

POSITION = ["topic", "partition", "offset"]

# Offsets are sliced into runs of this many for ordered scans of one partition.
OFFSET_SLICE = 1_000_000
# Relative accuracy of the quantile sketches (1 / accuracy).
QUANTILE_ACCURACY = 10_000


def partition_offset_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct offsets, offset and time range, null keys and values per topic partition."""
    m = T.topic_messages(spark, base)
    return m.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS records, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(*) FILTER (WHERE "key" IS NULL) AS null_keys,
       count(*) FILTER (WHERE "value" IS NULL) AS null_values
FROM topic_messages GROUP BY topic, "partition"
"""


def offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Maximal runs of offsets missing inside each partition's stored range."""
    offsets = T.topic_messages(spark, base).select("topic", "partition", "offset").distinct()
    prev = with_previous(
        offsets, ["topic", "partition"], "offset",
        F.floor(F.col("offset") / F.lit(OFFSET_SLICE)), ["offset"],
    )
    gaps = prev.filter(F.col("offset") - F.col("previous_offset") > 1)
    return gaps.select(
        "topic", "partition",
        (F.col("previous_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("previous_offset") - 1).alias("missing"),
    )


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
p AS (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end,
       "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
"""


def replay_duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Topic positions delivered more than once, with how often."""
    m = T.topic_messages(spark, base)
    return m.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("timestamp").alias("timestamp")
    ).filter(F.col("deliveries") >= 2)


REPLAY_DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS deliveries, min("timestamp") AS "timestamp"
FROM topic_messages GROUP BY topic, "partition", "offset" HAVING count(*) >= 2
"""


def exactly_once_records(spark: SparkSession, base: str) -> DataFrame:
    """Each topic record once; replayed deliveries of a position dropped."""
    m = E.distinct_positions(T.topic_messages(spark, base))
    return m.select(*POSITION, "key", "value", "timestamp", "timestampType")


EXACTLY_ONCE_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", "key", "value", "timestamp", "timestampType"
FROM topic_messages
"""


def timestamp_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Records whose timestamp is earlier than the record at the previous offset."""
    recs = T.topic_messages(spark, base).select("topic", "partition", "offset", "timestamp").distinct()
    prev = with_previous(
        recs, ["topic", "partition"], "offset",
        F.floor(F.col("offset") / F.lit(OFFSET_SLICE)), ["offset", "timestamp"],
    )
    back = prev.filter(F.col("timestamp") < F.col("previous_timestamp"))
    return back.select(
        "topic", "partition", "offset", "timestamp", "previous_offset", "previous_timestamp",
        (F.unix_micros("previous_timestamp") - F.unix_micros("timestamp")).alias("step_back_us"),
    )


TIMESTAMP_REGRESSIONS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages),
p AS (SELECT *, lag("offset") OVER w AS previous_offset, lag("timestamp") OVER w AS previous_timestamp
      FROM o WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
SELECT topic, "partition", "offset", "timestamp", previous_offset, previous_timestamp,
       CAST(epoch_us(previous_timestamp) - epoch_us("timestamp") AS BIGINT) AS step_back_us
FROM p WHERE "timestamp" < previous_timestamp
"""


def key_partition_skew(spark: SparkSession, base: str) -> DataFrame:
    """How unevenly keys spread in each partition, and the hottest key."""
    m = T.topic_messages(spark, base)
    per_key = m.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("n"))
    hottest = F.min_by(
        F.struct(F.col("key"), F.col("n")),
        F.when(F.col("key").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("key"))),
    )
    agg = per_key.groupBy("topic", "partition").agg(
        F.sum("n").alias("records"),
        F.count("key").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        hottest.alias("top"),
    )
    return agg.select(
        "topic", "partition", "records", "distinct_keys", "null_keys",
        F.col("top.key").cast("string").alias("top_key"),
        F.col("top.n").alias("top_key_records"),
        (F.col("top.n") / F.col("records")).alias("top_share"),
    )


KEY_PARTITION_SKEW_SQL = """
WITH k AS (SELECT topic, "partition", "key", count(*) AS n FROM topic_messages
           GROUP BY topic, "partition", "key"),
t AS (SELECT topic, "partition", "key", n,
             row_number() OVER (PARTITION BY topic, "partition" ORDER BY n DESC, "key") AS rn
      FROM k WHERE "key" IS NOT NULL)
SELECT k.topic, k."partition", CAST(sum(k.n) AS BIGINT) AS records,
       count(k."key") AS distinct_keys,
       CAST(coalesce(sum(k.n) FILTER (WHERE k."key" IS NULL), 0) AS BIGINT) AS null_keys,
       decode(any_value(t."key")) AS top_key, any_value(t.n) AS top_key_records,
       any_value(t.n) / sum(k.n) AS top_share
FROM k LEFT JOIN t ON k.topic = t.topic AND k."partition" = t."partition" AND t.rn = 1
GROUP BY k.topic, k."partition"
"""


def heavy_hitter_keys(spark: SparkSession, base: str) -> DataFrame:
    """Top ten record keys by volume in each topic."""
    m = T.topic_messages(spark, base).filter(F.col("key").isNotNull())
    per_key = m.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    top = top_k_per_group(
        per_key, ["topic"], [F.col("records").desc(), F.col("key").asc()], 10,
        salt_by=F.xxhash64("key"),
    )
    return top.select("topic", "rank", F.col("key").cast("string").alias("key"), "records")


HEAVY_HITTER_KEYS_SQL = """
WITH k AS (SELECT topic, "key", count(*) AS records FROM topic_messages
           WHERE "key" IS NOT NULL GROUP BY topic, "key"),
r AS (SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY records DESC, "key") AS INTEGER) AS rank,
             decode("key") AS "key", records FROM k)
SELECT * FROM r WHERE rank <= 10
"""


def republished_messages(spark: SparkSession, base: str) -> DataFrame:
    """Message bodies published at two or more distinct topic positions.

    Bodies are grouped by their SHA-256, so only 32 bytes per record cross
    the shuffle; positions are de-duplicated per body before counting.
    """
    m = T.topic_messages(spark, base).filter(
        F.col("value").isNotNull() & (F.length("value") > 0)
    )
    hashed = m.select(F.sha2("value", 256).alias("value_sha256"), *POSITION, "timestamp")
    per_position = hashed.groupBy("value_sha256", *POSITION).agg(
        F.min("timestamp").alias("ts_min"), F.max("timestamp").alias("ts_max")
    )
    per_body = per_position.groupBy("value_sha256").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_distinct("topic").alias("topics"),
        F.min("ts_min").alias("first_timestamp"),
        F.max("ts_max").alias("last_timestamp"),
    )
    return per_body.filter(F.col("positions") >= 2)


REPUBLISHED_MESSAGES_SQL = """
SELECT sha256("value") AS value_sha256,
       count(DISTINCT (topic, "partition", "offset")) AS positions,
       count(DISTINCT topic) AS topics,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM topic_messages WHERE "value" IS NOT NULL AND octet_length("value") > 0
GROUP BY "value" HAVING count(DISTINCT (topic, "partition", "offset")) >= 2
"""


def topic_pattern_select(spark: SparkSession, base: str, prefix: str = "logs") -> DataFrame:
    """Records per topic whose whole name is the prefix followed by anything, any case."""
    m = S.select_topics(T.topic_messages(spark, base), prefix)
    return m.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("partition").alias("partitions"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


TOPIC_PATTERN_SELECT_SQL = """
SELECT topic, count(*) AS records, count(DISTINCT "partition") AS partitions,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM topic_messages WHERE regexp_full_match(topic, 'logs.*', 'i') GROUP BY topic
"""


def topic_bounded_read(spark: SparkSession, base: str, topic: str = "cdrs") -> DataFrame:
    """One named topic read from its earliest to its latest stored offset, decoded."""
    return S.bounded_read(T.topic_messages(spark, base), topic)


def topic_readback_count(spark: SparkSession, base: str, topic: str = "logs") -> DataFrame:
    """Count what a read of one topic from its start to its current end returns.

    Prints every record it reads, as a console consumer would: each task
    prints its own partition's records to its standard error, so nothing is
    collected to the Spark driver.
    """
    rows = T.topic_messages(spark, base).filter(F.col("topic") == topic)
    summary = rows.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("partition", "offset").alias("positions"),
        F.count_distinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    S.print_records(rows)
    return summary.select(F.lit(topic).alias("topic"), "*")


TOPIC_READBACK_COUNT_SQL = """
SELECT 'logs' AS topic, count(*) AS records, count(DISTINCT ("partition", "offset")) AS positions,
       count(DISTINCT "partition") AS partitions,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM topic_messages WHERE topic = 'logs'
"""


def message_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Body size distribution per topic: approximate quantiles, exact count and maximum."""
    m = T.topic_messages(spark, base).filter(F.col("value").isNotNull())
    size = F.octet_length("value")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = m.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), F.max(size).cast("bigint").alias("max_bytes"), q.alias("q")
    )
    return agg.select(
        "topic", "records", "max_bytes",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_top_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys carrying the most records across all topics, at most twenty.

    Counts are exact (a partial-aggregated group-by over keys, whose number is
    bounded by the number of senders); keys under 1% of the rows are left out.
    """
    m = T.topic_messages(spark, base).filter(F.col("key").isNotNull())
    total = m.count()
    per_key = m.groupBy("key").agg(F.count(F.lit(1)).alias("records_approx"))
    heavy = per_key.filter(F.col("records_approx") * 100 >= F.lit(total))
    return heavy.orderBy(F.col("records_approx").desc(), "key").limit(20).select(
        F.col("key").cast("string").alias("key"), "records_approx"
    )


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """How far each group's latest committed position trails its partition's end."""
    latest = S.latest_commits(T.consumer_commits(spark, base))
    ends = S.partition_ends(T.topic_messages(spark, base))
    joined = latest.join(ends, ["topic", "partition"], "left")
    return joined.select(
        "group_id", "topic", "partition", "committed_offset", "committed_at", "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


CONSUMER_LAG_SQL = """
WITH l AS (SELECT group_id, topic, "partition", committed_offset, committed_at,
                  row_number() OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY committed_at DESC, committed_offset DESC) AS rn
           FROM consumer_commits),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_messages GROUP BY 1, 2)
SELECT l.group_id, l.topic, l."partition", l.committed_offset, l.committed_at, e.end_offset,
       e.end_offset - l.committed_offset AS lag
FROM l LEFT JOIN e ON l.topic = e.topic AND l."partition" = e."partition" WHERE l.rn = 1
"""


def commit_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    commits = T.consumer_commits(spark, base).dropDuplicates()
    key = ["group_id", "topic", "partition"]
    ordered = commits.withColumn(
        "_order", F.struct("committed_at", "committed_offset")
    )
    prev = with_previous(
        ordered, key, "_order", F.to_date("committed_at"), ["committed_offset"]
    )
    back = prev.filter(F.col("committed_offset") < F.col("previous_committed_offset"))
    return back.select(
        *key, "committed_at", "committed_offset",
        F.col("previous_committed_offset").alias("previous_offset"),
        (F.col("previous_committed_offset") - F.col("committed_offset")).alias("moved_back"),
    )


COMMIT_REGRESSIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM consumer_commits),
p AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                            ORDER BY committed_at, committed_offset) AS previous_offset
      FROM c)
SELECT group_id, topic, "partition", committed_at, committed_offset, previous_offset,
       previous_offset - committed_offset AS moved_back
FROM p WHERE committed_offset < previous_offset
"""


def file_publish_topic(spark: SparkSession, base: str, topic: str = "replay") -> DataFrame:
    """Publish every landing line to a new topic under the constant key, and read it back."""
    records = S.lines_as_records(T.source_lines(spark, base), topic)
    path = fresh_dir(spark, "publish") + "/topics"
    records.write.mode("append").partitionBy("topic").parquet(path)
    back = spark.read.parquet(path).filter(F.col("topic") == topic)
    return back.select("path", "line_no", "key", "value", "offset")


FILE_PUBLISH_TOPIC_SQL = """
SELECT path, line_no, CAST('key' AS BLOB) AS "key", encode("value") AS "value",
       row_number() OVER (ORDER BY path, line_no) - 1 AS "offset"
FROM source_lines
"""

APPROX_TOP_KEYS_SQL = """
WITH k AS (SELECT "key", count(*) AS c FROM topic_messages WHERE "key" IS NOT NULL GROUP BY "key"),
n AS (SELECT count(*) AS n FROM topic_messages WHERE "key" IS NOT NULL)
SELECT decode("key") AS "key", c AS records_approx
FROM k, n WHERE c * 100 >= n ORDER BY c DESC, "key" LIMIT 20
"""
