"""Stream jobs: results independent of batch cuts, resumable from checkpoints."""

from __future__ import annotations

import collections
import json
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventroute.functions.dates import utc_date
from eventroute.operators.schema import infer_table_schemas
from eventroute.plans import topic_jobs
from eventroute.plans.common import accepted, routed_deliveries
from eventroute.session import fresh_dir
from eventroute.sinks import warehouse as W
from eventroute.streaming import jobs as S
from tests import plain_rules as R


@pytest.fixture(scope="module")
def staged(odd):
    """The odd tables with topic_messages split into several files, one per partition."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(odd):
        if name != "topic_messages.parquet":
            shutil.copy(os.path.join(odd, name), folder)
    table = pq.read_table(os.path.join(odd, "topic_messages.parquet"))
    parts = sorted(set(table.column("partition").to_pylist()))
    for p in parts:
        piece = table.filter(table.column("partition").to_numpy() == p)
        pq.write_table(piece, os.path.join(folder, f"topic_messages_part{p}.parquet"))
    return folder, table.to_pylist(), len(parts)


def test_running_counts_ignore_batch_cuts(spark, staged):
    folder, rows, _ = staged
    root = fresh_dir(spark, "counts")
    stream = S.T.topic_stream(spark, folder, max_files_per_trigger=1)
    S.run_until_drained(S.running_topic_counts(spark, stream, root))
    got = {r["topic"]: r["messages"] for r in spark.read.parquet(root + "/result").collect()}
    assert got == dict(collections.Counter(r["topic"] for r in rows))
    per_batch = S.message_count_per_batch(spark, folder, max_files_per_trigger=1).collect()
    assert len({r["batch_id"] for r in per_batch}) > 1
    assert sum(r["records"] for r in per_batch) == len(rows)


def test_streams_read_tables_stored_as_folders(spark, staged):
    folder, rows, n_parts = staged
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(os.path.join(work, "topic_messages.parquet"))
    for k, name in enumerate(n for n in sorted(os.listdir(folder)) if n.startswith("topic_messages_part")):
        shutil.copyfile(os.path.join(folder, name), os.path.join(work, "topic_messages.parquet", f"part-{k}.parquet"))
    got = {r["topic"]: r["messages"] for r in S.message_count_total(spark, work).collect()}
    assert got == dict(collections.Counter(r["topic"] for r in rows))


def test_prefix_without_topics_gives_an_empty_warehouse(spark, staged):
    assert S.stream_route_ingest(spark, staged[0], prefix="no-such-topic").count() == 0


def test_dedup_stream_equals_batch(spark, staged, odd):
    folder, _, _ = staged
    got = sorted((tuple(r) for r in S.stream_dedup_records(spark, folder).collect()), key=repr)
    want = sorted((tuple(r) for r in topic_jobs.exactly_once_records(spark, odd).drop("timestampType").collect()),
                  key=repr)
    assert got == want


def test_ingest_resumes_after_stop(spark, staged):
    folder, rows, n_parts = staged
    root = fresh_dir(spark, "resume")
    partial = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(folder):
        if not name.startswith("topic_messages_part") or name.endswith("part0.parquet"):
            shutil.copy(os.path.join(folder, name), partial)
    S.run_until_drained(S.start_route_ingest(spark, partial, root, "logs", max_files_per_trigger=1))
    first = W.read_warehouse(spark, root + "/warehouse").count()
    for name in os.listdir(folder):
        if name.startswith("topic_messages_part"):
            shutil.copy(os.path.join(folder, name), partial)
    S.run_until_drained(S.start_route_ingest(spark, partial, root, "logs", max_files_per_trigger=1))
    got = W.read_warehouse(spark, root + "/warehouse").select("topic", "partition", "offset", "table", "date", "record")
    mapping = R.current_mapping(pq.read_table(os.path.join(folder, "mapping_cells.parquet")).to_pylist())
    want = collections.Counter()
    for r in rows:
        if r["topic"].lower().startswith("logs"):
            e = R.route(r["value"], mapping)
            if e["error_reason"] is None:
                want[(r["topic"], r["partition"], r["offset"], e["table"], e["date"],
                      json.dumps(e["record"], sort_keys=True))] += 1
    have = collections.Counter((r["topic"], r["partition"], r["offset"], r["table"], r["date"],
                                json.dumps(json.loads(r["record"]), sort_keys=True)) for r in got.collect())
    assert 0 < first < sum(want.values())
    assert have == want
    cells = S.C.read_cells(spark, root + "/cells")
    assert cells.count() == sum(want.values())
    rejects = spark.read.parquet(root + "/rejects")
    assert rejects.filter(F.col("error_reason").isNull()).count() == 0


def test_windowed_counts_keep_late_events(spark, staged):
    folder, rows, _ = staged
    got = {(r["table"], r["window_start"]): r["records"] for r in S.windowed_table_counts(spark, folder).collect()}
    import datetime as dt

    mapping = R.current_mapping(pq.read_table(os.path.join(folder, "mapping_cells.parquet")).to_pylist())
    want = collections.Counter()
    for r in rows:
        e = R.route(r["value"], mapping)
        secs = R.lenient_seconds(e["time_text"]) if e["error_reason"] is None else None
        if secs is not None:
            start = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=secs - secs % 300)
            want[(e["table"], start)] += 1
    assert got == dict(want)


def test_stream_cells_keep_at_most_one_per_key(spark, staged):
    folder, _, _ = staged
    got = S.stream_cells_upsert(spark, folder).collect()
    assert 0 < len(got) <= 100
    assert len({r["row_key"] for r in got}) == len(got)
    assert all(json.loads(r["value"])["table"] for r in got)


def test_pattern_stream_reads_matching_topics(spark, staged):
    folder, rows, _ = staged
    got = S.topic_pattern_stream(spark, folder, "cdrs").collect()
    want = [r for r in rows if r["topic"] in ("cdrs", "cdrs3")]
    assert len(got) == len(want)
    assert collections.Counter((r["topic"], r["partition"], r["offset"]) for r in got) == \
        collections.Counter((r["topic"], r["partition"], r["offset"]) for r in want)


def test_text_scan_round_trip(spark, odd):
    from eventroute.plans import landing_jobs

    got = collections.Counter(r["value"] for r in landing_jobs.text_scan(spark, odd).collect())
    want = collections.Counter(r["value"] for r in pq.read_table(f"{odd}/source_lines.parquet").to_pylist())
    assert got == want


def test_mapping_edit_applies_from_next_batch(spark, staged):
    """syslog is remapped between two runs of the stream; only later batches see it."""
    import pyarrow as pa

    folder, rows, _ = staged
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(folder):
        if not name.startswith("topic_messages_part") or name.endswith("part0.parquet"):
            shutil.copyfile(os.path.join(folder, name), os.path.join(work, name))
    root = fresh_dir(spark, "remap")
    S.run_until_drained(S.start_route_ingest(spark, work, root, "logs", max_files_per_trigger=1))
    before = {(r["topic"], r["partition"], r["offset"]): r["table"]
              for r in W.read_warehouse(spark, root + "/warehouse").collect()}

    cells = pq.read_table(os.path.join(folder, "mapping_cells.parquet")).to_pylist()
    newest = max(c["version"] for c in cells)
    cells.append({"row_key": "syslog", "family": "cf", "qualifier": "table", "value": "remapped",
                  "version": newest + 1, "kind": "Put"})
    pq.write_table(pa.Table.from_pylist(cells), os.path.join(work, "mapping_cells.parquet"))
    for name in os.listdir(folder):
        if name.startswith("topic_messages_part"):
            shutil.copyfile(os.path.join(folder, name), os.path.join(work, name))
    S.run_until_drained(S.start_route_ingest(spark, work, root, "logs", max_files_per_trigger=1))
    after = W.read_warehouse(spark, root + "/warehouse").collect()

    old_mapping = R.current_mapping(pq.read_table(os.path.join(folder, "mapping_cells.parquet")).to_pylist())
    by_pos = {(r["topic"], r["partition"], r["offset"]): r for r in rows}
    moved = 0
    for r in after:
        pos = (r["topic"], r["partition"], r["offset"])
        dt_text = R.route(by_pos[pos]["value"], old_mapping)["device_type_text"]
        if pos in before:
            assert r["table"] == before[pos]
        elif dt_text == "syslog":
            assert r["table"] == "remapped"
            moved += 1
        else:
            assert r["table"] == old_mapping[dt_text]
    assert moved > 0


def test_edit_of_a_running_stream(spark, odd):
    """Records from the edit on follow the new mapping, earlier ones keep theirs."""
    import datetime as dt

    edit = dt.datetime(2024, 3, 16, tzinfo=dt.timezone.utc)
    mapping = R.current_mapping(pq.read_table(f"{odd}/mapping_cells.parquet").to_pylist())
    edited = mapping | dict(S.EDIT_ENTRIES)
    want = collections.Counter()
    for r in pq.read_table(f"{odd}/topic_messages.parquet").to_pylist():
        stamp = r["timestamp"] if r["timestamp"].tzinfo else r["timestamp"].replace(tzinfo=dt.timezone.utc)
        e = R.route(r["value"], mapping if stamp < edit else edited)
        if e["error_reason"] is None:
            want[r["topic"], r["partition"], r["offset"], e["table"], e["date"]] += 1
    got = S.stream_route_ingest_mapping_edit(spark, odd).drop("record").collect()
    assert collections.Counter(map(tuple, got)) == want
    assert any(key[3] == "security" for key in want)


def test_a_batch_that_runs_again_leaves_nothing_of_its_first_run(spark, odd):
    root = fresh_dir(spark, "again")
    batch = S.T.topic_messages(spark, odd)
    cells = S.T.mapping_cells(spark, odd)
    sinks = [root + "/warehouse", root + "/rejects", root + "/cells"]
    for mapping in (cells, cells.limit(0)):
        S.route_batch(spark, batch, 3, lambda mapping=mapping: mapping, *sinks, "w:1")
    assert W.read_warehouse(spark, sinks[0]).count() == 0 == S.C.read_cells(spark, sinks[2]).count()
    assert spark.read.parquet(sinks[1]).count() == batch.count()
    S.route_batch(spark, batch, 3, lambda: cells, *sinks, "w:1")
    stored = S.C.read_cells(spark, sinks[2])
    assert stored.count() == W.read_warehouse(spark, sinks[0]).count() > 0
    assert {(r.writer, r.version) for r in stored.select("writer", "version").distinct().collect()} == {("w:1", 3)}


def test_empty_topic_table_and_empty_batches(spark, odd):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copyfile(f"{odd}/mapping_cells.parquet", f"{work}/mapping_cells.parquet")
    S.T.topic_messages(spark, odd).limit(0).write.parquet(f"{work}/topic_messages.parquet")
    assert S.stream_cells_upsert(spark, work).count() == 0
    assert S.stream_schema_evolution(spark, work).count() == 0
    root = fresh_dir(spark, "empty-batch")
    nothing = S.T.topic_messages(spark, work)
    assert S.route_batch(spark, nothing, 0, lambda: S.T.mapping_cells(spark, odd), root, root, root, "w") == 0
    assert not os.path.exists(root)


def test_micro_batches_hold_every_record(spark, staged):
    folder, rows, _ = staged
    cut = S.micro_batch_cut(spark, folder).collect()
    assert sum(r["records"] for r in cut) == len(rows)
    assert len({r["batch_id"] for r in cut}) == len(cut)


def test_schema_growth_of_a_stream(spark, odd):
    """Types of every day alone and of all days so far equal those inferred in one batch of these days."""
    got = S.stream_schema_evolution(spark, odd).collect()
    routed = accepted(routed_deliveries(spark, odd)).select("table", "doc", utc_date("timestamp").alias("day")).checkpoint()
    days = sorted({r["batch_day"] for r in got})
    assert len(days) > 20
    for day in (days[0], days[9], days[-1]):
        alone = {(r.table, r.field): (r.data_type, r.present) for r in infer_table_schemas(spark, routed.filter(F.col("day") == day)).collect()}
        merged = {(r.table, r.field): r.data_type for r in infer_table_schemas(spark, routed.filter(F.col("day") <= day)).collect()}
        mine = {(r["table"], r["field"]): r for r in got if r["batch_day"] == day}
        assert {k: (r["batch_type"], r["records"]) for k, r in mine.items()} == alone
        assert all(merged[k] == r["merged_type"] for k, r in mine.items())
    assert any(r["batch_type"] != r["merged_type"] for r in got)
