"""Jobs that change stored records, against plainly written rules and their own laws."""

from __future__ import annotations

import collections
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventroute.operators.mapping import current_mapping
from eventroute.plans import host_jobs, mapping_jobs
from eventroute.schemas import WAREHOUSE_SCHEMA
from eventroute.session import fresh_dir
from eventroute.sinks import rewrite
from eventroute.sinks import warehouse as W
from eventroute.sources import tables as T
from tests import plain_rules as R
from tests.test_reports_brute_force import Routed, _host


@pytest.fixture(scope="module")
def rows(odd):
    mapping = R.current_mapping(pq.read_table(f"{odd}/mapping_cells.parquet").to_pylist())
    return mapping, pq.read_table(f"{odd}/topic_messages.parquet").to_pylist()


def lenient_outcome(value, mapping):
    """Outcome, table and date when both wrappers and the time may be absent."""
    status, _, doc = R.parse_body(value)
    if status != "ok":
        return status, None, None
    _, flat = R.flatten({"enriched": {}, "parsed": {}} | doc)
    device = R.as_text(flat, "device_type")
    if device is None or device not in mapping:
        return ("missing_device_type" if device is None else "unmapped_device_type"), None, None
    return "routed", mapping[device], R.lenient_date(R.as_text(flat, "time"))


def test_replay_routes_what_the_fix_allows(spark, odd, rows):
    mapping, messages = rows
    want = collections.Counter()
    for r in messages:
        old = R.route(r["value"], mapping)["error_reason"]
        if old is not None:
            want[r["topic"], r["partition"], r["offset"], old, *lenient_outcome(r["value"], mapping | dict(mapping_jobs.REPROCESS_ENTRIES))] += 1
    got = mapping_jobs.rejects_replay(spark, odd).collect()
    assert collections.Counter(map(tuple, got)) == want
    assert len({r.old_reason for r in got if r.outcome == "routed"}) >= 4


def test_remapped_records_move_to_their_current_table(spark, odd):
    got = {(r.table, r.date): r for r in mapping_jobs.warehouse_remap_migrate(spark, odd).collect()}
    then = mapping_jobs.mapping_as_of_routing(spark, odd).filter("table IS NOT NULL").collect()
    now = {r.device_type: r.table for r in current_mapping(T.mapping_cells(spark, odd)).collect()}
    before, after, came, went = (collections.Counter() for _ in range(4))
    for r in then:
        target = now.get(r.device_type_text, r.table)
        before[r.table, r.date] += 1
        after[target, r.date] += 1
        if target != r.table:
            went[r.table, r.date] += 1
            came[target, r.date] += 1
    assert sum(came.values()) > 0
    assert {k: (r.records_before, r.moved_in, r.moved_out, r.records_after) for k, r in got.items()} == {
        k: (before[k], came[k], went[k], after[k]) for k in before.keys() | after.keys()
    }


def test_readers_see_each_moved_record_once(spark):
    root, name = fresh_dir(spark, "move-test"), "move_test"
    stored = [(i, "old" if i % 2 else "it's", None if i % 3 else "01-03-2024", "a" if i % 4 else "b") for i in range(40)]
    records = [("t", 0, i, json.dumps({"device_type": kind, "i": i, "table": table}), table, date) for i, table, date, kind in stored]
    rows = spark.createDataFrame(records, "topic string, partition int, offset long, record string, table string, date string")
    rows = rows.select("topic", "partition", "offset", F.lit(None).cast("timestamp").alias("timestamp"), "record", "table", "date")
    rows.write.partitionBy("table", "date").parquet(root + "/start")
    rewrite.open_warehouse(spark, name, root + "/start")
    reader = spark.table(name)
    for step, mapping in enumerate([{"a": "new"}, {"a": "new"}, {"a": "it's", "b": "new"}]):
        entries = spark.createDataFrame(list(mapping.items()), "device_type string, table string")
        moves = rewrite.move_remapped(spark, name, entries, f"{root}/move-{step}")
        assert (moves.filter("table != target").count() > 0) == (step != 1)
        now = spark.table(name).collect()
        assert sorted(r.offset for r in now) == list(range(40)) == sorted(r.offset for r in reader.collect())
        for r in now:
            kind, record = stored[r.offset][3], json.loads(r.record)
            assert r.table == record["table"] == mapping.get(kind, stored[r.offset][1]) and r.date == stored[r.offset][2]
            assert record["i"] == r.offset


def test_erasing_keeps_untouched_files_and_removes_the_others(spark):
    path = fresh_dir(spark, "erase-test")
    records = [("t", 0, i, None, text, table, date) for i, (text, table, date) in enumerate([
        ("Host-A", "x", "d1"), ("other", "x", "d1"), ("other", "x", "d2"), ("host-a", "a b=%", None), ("é host-a", "y", "d2"),
    ])]
    spark.createDataFrame(records, WAREHOUSE_SCHEMA).coalesce(1).write.partitionBy("table", "date").parquet(path + "/w")

    def files():
        return {os.path.join(d, f): open(os.path.join(d, f), "rb").read() for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    before = files()
    for _ in range(2):
        rewrite.erase_rows(spark, path + "/w", WAREHOUSE_SCHEMA, ["table", "date"], rewrite.holds_text("record", "HOST-a"), tempfile.mkdtemp(dir=path) + "/s")
        assert sorted(r.offset for r in W.read_warehouse(spark, path + "/w").collect()) == [1, 2]
        assert not any(b"host-a" in data.lower() for data in files().values())
    assert [name for name in before if "table=x/date=d2" in name][0] in files()


def test_critical_logs_get_the_latest_load(spark, odd):
    plain = collections.defaultdict(list)
    logs = {}
    for r in Routed(odd).accepted_positions():
        seconds, flat = R.lenient_seconds(r["time_text"]), r["flat"]
        if _host(r) is None or seconds is None:
            continue
        value, severity = flat.get("value"), flat.get("severity")
        if flat.get("metric") == "cpu.load" and type(value) in (int, float):
            plain[_host(r)].append((seconds, r["topic"], r["partition"], r["offset"], float(value)))
        if type(severity) is int and 0 <= severity <= 2:
            logs[r["topic"], r["partition"], r["offset"]] = (_host(r), seconds, severity)
    want = {}
    for position, (host, seconds, severity) in logs.items():
        latest = max((x for x in plain[host] if x[0] <= seconds), default=None)
        want[position] = (host, seconds, severity, latest and latest[0], latest and latest[4])
    got = host_jobs.critical_log_load_context(spark, odd).withColumns(
        {"event_time": F.unix_seconds("event_time"), "load_time": F.unix_seconds("load_time")}
    ).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want
    assert len(got) == len(want) and any(r.load is not None for r in got)
