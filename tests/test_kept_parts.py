"""Rows that are persisted for several writes lie in parts of a bounded size, however many there are."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from eventroute.operators import cells as C
from eventroute.operators import spread
from eventroute.session import fresh_dir
from eventroute.sinks import rewrite
from eventroute.sinks import warehouse as W
from eventroute.streaming import jobs as stream_jobs

ROWS = 2_000


@pytest.fixture
def base(spark):
    """Made-up envelopes as landing lines and topic records, with a mapping for their device type."""
    root = fresh_dir(spark, "kept-parts")
    body = json.dumps({
        "device_type": "syslog", "time": "2024-03-01 00:00:00", "host": "h", "enriched": {"site": "s"}, "parsed": {"message": "m" * 400},
    })
    lines = spark.range(ROWS).select(F.lit("a.jsonl").alias("path"), F.col("id").alias("line_no"), F.lit(body).alias("value"))
    lines.write.parquet(root + "/source_lines.parquet")
    records = spark.range(ROWS).select(
        F.lit(None).cast("binary").alias("key"), F.lit(body).cast("binary").alias("value"), F.lit("logs").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.lit("2024-03-01 00:00:00").cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    records.write.parquet(root + "/topic_messages.parquet")
    spark.createDataFrame(
        [("syslog", "cf", "table", "network", 1, "Put")],
        "row_key string, family string, qualifier string, value string, version long, kind string",
    ).write.parquet(root + "/mapping_cells.parquet")
    return root


@pytest.fixture
def parts(spark, monkeypatch):
    """Sizes of the parts that records are written from, with room for a fifth of a core's share in each."""
    sizes = []
    monkeypatch.setattr(spread, "PART_BYTES", ROWS * 500 // (5 * spark.sparkContext.defaultParallelism))

    def note(module, name, text):
        write = getattr(module, name)

        def noted(rows, *rest):
            per_part = rows.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length(text)).alias("size"))
            sizes.extend(row["size"] for row in per_part.collect())
            return write(rows, *rest)

        monkeypatch.setattr(module, name, noted)

    note(W, "arrange_files", "record")
    note(C, "replace_cells", "value")
    return sizes


def test_micro_batches_keep_small_parts(spark, base, parts):
    assert sum(row["records"] for row in stream_jobs.micro_batch_cut(spark, base).collect()) == ROWS
    assert max(parts) <= 2 * spread.PART_BYTES


def test_streamed_cells_keep_small_parts(spark, base, parts):
    assert stream_jobs.stream_cells_upsert(spark, base).count() == 100
    assert max(parts) <= 2 * spread.PART_BYTES


def test_erasing_shares_a_large_partition_out(spark):
    """What is left of one partition is written by several tasks if it exceeds Spark's advisory size."""
    path, setting = fresh_dir(spark, "erase-parts"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(0, ROWS, 1, 8).select(F.sha2(F.col("id").cast("string"), 512).alias("value"), F.lit("malformed_json").alias("error_reason"))
    rows.write.partitionBy("error_reason").parquet(path + "/rejects")
    spark.conf.set(setting, "16k")
    try:
        rewrite.erase_rows(spark, path + "/rejects", rows.schema, ["error_reason"], F.col("value") < "1", path + "/kept")
    finally:
        spark.conf.unset(setting)
    left = spark.read.schema(rows.schema).parquet(path + "/rejects")
    assert left.count() == rows.filter("value >= '1'").count() < ROWS
    assert left.select(F.input_file_name()).distinct().count() > 1
