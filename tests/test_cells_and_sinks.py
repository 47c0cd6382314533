"""Laws of the cell store, random keys, upserts, compaction and the writing jobs."""

from __future__ import annotations

import collections
import glob
import json
import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventroute.operators import cells as C
from eventroute.operators.merge import upsert_by_key
from eventroute.plans import cell_jobs, mapping_jobs, topic_jobs
from eventroute.session import fresh_dir
from eventroute.sources import text, topics


def test_random_keys_are_uniform(spark):
    lines = spark.range(60_000).select(F.col("id").cast("string").alias("value"))
    keys = lines.select(C.random_row_key().alias("k")).groupBy("k").count().collect()
    counts = {r["k"]: r["count"] for r in keys}
    assert set(counts) == {f"rowkey{i}" for i in range(1, 101)}
    assert all(0.008 * 60_000 <= n <= 0.012 * 60_000 for n in counts.values())


def test_record_to_cell_keeps_every_line(spark, small):
    got = cell_jobs.record_to_cell(spark, small).collect()
    lines = pq.read_table(f"{small}/source_lines.parquet").to_pylist()
    assert len(got) == len(lines)
    by_pos = {(r["path"], r["line_no"]): r["value"] for r in lines}
    for r in got:
        assert r["family"] == "cf" and r["qualifier"] == "z"
        assert r["row_key"] in {f"rowkey{i}" for i in range(1, 101)}
        assert by_pos[(r["path"], r["line_no"])] == r["value"]


def test_bulk_load_fills_every_key(spark, small):
    got = cell_jobs.text_bulk_load_cells(spark, small).collect()
    values = {r["value"] for r in pq.read_table(f"{small}/source_lines.parquet").to_pylist()}
    assert len(got) == 100
    assert {r["row_key"] for r in got} == {f"rowkey{i}" for i in range(1, 101)}
    assert all(r["value"] in values for r in got)


def test_compaction_keeps_current_state(spark, small):
    before = {tuple(r[:3]): tuple(r[3:7]) for r in cell_jobs.cells_current_state(spark, small).collect()}
    compacted = cell_jobs.cells_compact_versions(spark, small)
    after = {tuple(r[:3]): tuple(r[3:7]) for r in C.current_cells(compacted).collect()}
    assert before == after
    per_cell = collections.Counter(tuple(r[:3]) for r in compacted.collect())
    assert max(per_cell.values()) <= 3


def test_collisions_sum_to_cells(spark, small):
    rows = cell_jobs.cell_write_collisions(spark, small).collect()
    cells = cell_jobs.cells_current_state(spark, small).count()
    assert sum(r["current"] for r in rows) == cells
    assert all(r["hidden"] == r["writes"] - r["current"] for r in rows)


def test_upsert_is_idempotent(spark):
    path = fresh_dir(spark, "upsert-test") + "/t"
    batch = spark.createDataFrame(
        [("a", 0, 1, 10, "x"), ("a", 0, 2, 11, "y"), ("a", 0, 1, 12, "x2"), (None, 0, 3, 9, "odd key")],
        "topic string, partition int, offset long, ts long, v string",
    )
    keys = ["topic", "partition", "offset"]
    upsert_by_key(spark, batch, path, keys, "ts")
    first = sorted((tuple(r) for r in spark.read.parquet(path).select(*keys, "ts", "v").collect()), key=repr)
    upsert_by_key(spark, batch, path, keys, "ts")
    upsert_by_key(spark, batch.filter("offset = 2"), path, keys, "ts")
    again = sorted((tuple(r) for r in spark.read.parquet(path).select(*keys, "ts", "v").collect()), key=repr)
    assert first == again
    assert len(first) == 3
    assert ("a", 0, 1, 12, "x2") in first


def test_quarantine_reprocess_outcomes(spark, odd):
    got = mapping_jobs.quarantine_reprocess(spark, odd).collect()
    for r in got:
        if r["outcome"] == "routed":
            assert r["device_type_text"] in ("authd", "vpn") and r["table"] == "security"
        else:
            assert r["outcome"] in ("unmapped_device_type", "missing_time") and r["table"] is None


def test_publish_offsets_follow_line_order(spark, odd):
    got = topic_jobs.file_publish_topic(spark, odd).collect()
    lines = sorted(pq.read_table(f"{odd}/source_lines.parquet").to_pylist(), key=lambda r: (r["path"], r["line_no"]))
    by_pos = {(r["path"], r["line_no"]): r for r in got}
    assert len(got) == len(lines)
    for i, line in enumerate(lines):
        r = by_pos[(line["path"], line["line_no"])]
        assert r["offset"] == i and bytes(r["key"]) == b"key" and bytes(r["value"]) == line["value"].encode()


def test_stream_batches_of_two_writers_coexist(spark):
    from eventroute.sinks import warehouse as W

    path = fresh_dir(spark, "two-writers") + "/warehouse"

    def batch(n):
        return spark.createDataFrame(
            [("t", 0, i, None, "{}", "web", "01-03-2024", None) for i in range(n)],
            "topic string, partition int, offset long, timestamp timestamp, record string, "
            "table string, date string, error_reason string",
        )

    W.overwrite_batch(batch(3), path, 0, "stream:a")
    W.overwrite_batch(batch(2), path, 0, "stream:b")
    W.overwrite_batch(batch(3), path, 0, "stream:a")
    assert W.read_warehouse(spark, path).count() == 5


def test_replayed_batch_replaces_all_of_its_first_run(spark):
    """Between the runs one record moves to another table and one from accepted to rejected."""
    from eventroute.sinks import warehouse as W

    root = fresh_dir(spark, "replay")
    columns = ("topic string, partition int, offset long, timestamp timestamp, value binary, record string, "
               "table string, date string, error_reason string")

    def run(second, third):
        rows = [("t", 0, 1, None, None, "{}", "web", "01-03-2024", None),
                ("t", 0, 2, None, None, "{}", second, "01-03-2024", None),
                ("t", 0, 3, None, None, "{}", "late", "02-03-2024", third)]
        batch = spark.createDataFrame(rows, columns)
        W.overwrite_batch(batch, root + "/warehouse", 0, "stream:a")
        W.overwrite_rejects(batch, root + "/rejects", 0, "stream:a")

    run("syslog", None)
    run("moved", "unmapped_device_type")
    stored = W.read_warehouse(spark, root + "/warehouse").select("offset", "table").collect()
    assert sorted(map(tuple, stored)) == [(1, "web"), (2, "moved")]
    assert [r["offset"] for r in spark.read.parquet(root + "/rejects").collect()] == [3]
    run("syslog", None)
    assert W.read_warehouse(spark, root + "/warehouse").count() == 3


def test_upsert_versions_record_the_writing_merge(spark):
    path = fresh_dir(spark, "upsert-versions") + "/t"
    first = spark.createDataFrame([("a", 0, 1, 10, "x"), ("a", 0, 2, 10, "y")],
                                  "topic string, partition int, offset long, ts long, v string")
    second = spark.createDataFrame([("a", 0, 2, 11, "y2")], "topic string, partition int, offset long, ts long, v string")
    keys = ["topic", "partition", "offset"]
    upsert_by_key(spark, first, path, keys, "ts")
    upsert_by_key(spark, second, path, keys, "ts")
    got = {r["offset"]: (r["v"], r["_version"]) for r in spark.read.parquet(path).collect()}
    assert got == {1: ("x", 1), 2: ("y2", 2)}


def test_upsert_leaves_files_of_other_buckets_alone(spark):
    path = fresh_dir(spark, "upsert-runs") + "/t"
    rows = "topic string, offset long, ts long"

    def merge(batch):
        upsert_by_key(spark, spark.createDataFrame(batch, rows), path, ["topic", "offset"], "ts", F.floor(F.col("offset") / 10))
        return set(glob.glob(f"{path}/*/*.parquet"))

    before = merge([("a", i, 1) for i in range(20)])
    after = merge([("a", i, 2) for i in range(15, 25)])
    assert {f for f in before if "_bucket=0" in f} == before & after != set()
    got = {r["offset"]: r["ts"] for r in spark.read.parquet(path).collect()}
    assert got == {i: 1 if i < 15 else 2 for i in range(25)}


def test_landing_lines_are_numbered_in_slices(spark):
    lines = [("b", i, f"b{i}") for i in range(1, 26)] + [("a", i, f"a{i}") for i in (3, 12, 40)] + [("a", None, "first")]
    table = spark.createDataFrame(lines, "path string, line_no long, value string").repartition(5)
    got = {r["offset"]: bytes(r["value"]).decode() for r in topics.lines_as_records(table, "t", slice_lines=10).collect()}
    assert [got[i] for i in range(29)] == ["first", "a3", "a12", "a40", *(f"b{i}" for i in range(1, 26))]


def test_written_lines_of_a_large_file_keep_their_order(spark):
    path = fresh_dir(spark, "lines")
    table = spark.range(20_000).select(
        F.when(F.col("id") % 4 == 0, "small").otherwise("large").alias("path"), F.col("id").alias("line_no"), F.col("id").cast("string").alias("value")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        text.write_lines(table.orderBy(F.rand(1)), path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    folders = {os.path.dirname(f) for f in glob.glob(f"{path}/*/*.txt")}
    found = []
    for folder in folders:
        files = sorted(glob.glob(f"{folder}/*.txt"))
        found.append([int(line) for f in files for line in open(f, encoding="utf-8")])
    assert sorted(found) == [[i for i in range(20_000) if i % 4 == 0], [i for i in range(20_000) if i % 4]]
    assert len(glob.glob(f"{path}/*/*.txt")) > 3


def test_lines_keep_their_byte_order_marks(spark):
    path, mark = fresh_dir(spark, "marks"), "\ufeff"
    values = [mark + "first", mark + "second", "", None, mark + mark]
    rows = [(name, i, value) for name in "ab" for i, value in enumerate(values)]
    text.write_lines(spark.createDataFrame(rows, "path string, line_no long, value string"), path)
    got = collections.Counter(r["value"] for r in text.read_lines(spark, path).collect())
    assert got == collections.Counter(2 * [value or "" for value in values])


def test_load_into_existing_cells(spark, small):
    lines = {r["value"] for r in pq.read_table(small + "/source_lines.parquet").to_pylist()}
    before = {tuple(r[:3]): r.value for r in cell_jobs.cells_current_state(spark, small).collect()}
    after = {tuple(r[:3]): r for r in cell_jobs.text_load_existing_cells(spark, small).collect()}
    assert before.keys() <= after.keys()
    loaded = {key for key, r in after.items() if r.loaded}
    assert loaded == {(f"rowkey{k}", "cf", "z") for k in range(1, 101)}
    assert all(after[key].value in lines for key in loaded)
    assert all(r.value == before[key] for key, r in after.items() if key not in loaded)


def test_load_reports_whether_the_table_exists(spark, capsys):
    path = fresh_dir(spark, "load-report")
    lines = spark.createDataFrame([("a",)], "value string")
    first = cell_jobs.load_lines(spark, lines, "load_report", path)
    second = cell_jobs.load_lines(spark, lines, "load_report", path)
    assert capsys.readouterr().out.splitlines() == ["table load_report exists: False", "table load_report exists: True"]
    assert first < second and spark.table("load_report").count() == 2


def test_range_files_split_no_key_and_open_few(spark, odd):
    ranges = sorted(tuple(r) for r in cell_jobs.cells_range_files(spark, odd).collect())
    cells = spark.read.parquet(f"{odd}/cell_store.parquet")
    counts = {r.row_key.encode(): r["count"] for r in cells.groupBy("row_key").count().collect()}
    assert 1 < len(ranges) <= 16
    assert all(a[1].encode() < b[0].encode() for a, b in zip(ranges, ranges[1:], strict=False))
    most = 2 * sum(counts.values()) / 16 + max(counts.values())
    for first, last, row_keys, rows in ranges:
        within = [n for key, n in counts.items() if first.encode() <= key <= last.encode()]
        assert (row_keys, rows) == (len(within), sum(within)) and rows <= most
    path = fresh_dir(spark, "ranges-test")
    C.write_ranges(cells, path, 16)
    keys = ["rowkey3", "rowkey31", "no such key"]
    found = C.read_keys(spark, path, keys, 3)
    assert len(found.inputFiles()) <= 2
    wanted = C.get_versions(cells, spark.createDataFrame([(k,) for k in keys], "row_key string"), 3)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, wanted.select(*found.columns).collect())) != []
    assert C.read_keys(spark, path, ["~"]).count() == 0
