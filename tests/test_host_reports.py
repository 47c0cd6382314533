"""Host reports against the same rules written plainly in Python."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pytest

from eventroute.plans import activity_jobs, host_jobs
from eventroute.schemas import TOPIC_SCHEMA
from tests.test_reports_brute_force import Routed, _host


@pytest.fixture(params=["odd", "small"])
def routed(request):
    base = request.getfixturevalue(request.param)
    return base, Routed(base).accepted_positions()


def _age(row):
    return row["ts"], row["topic"], row["partition"], row["offset"]


def test_inventory_keeps_last_known_values(spark, routed):
    base, rows = routed
    known = collections.defaultdict(lambda: [None] * 5)
    records = collections.Counter()
    for row in sorted((r for r in rows if _host(r) is not None), key=_age):
        flat, host = row["flat"], _host(row).lower()
        geo = flat.get("geo") if isinstance(flat.get("geo"), dict) else {}
        found = [flat.get("site"), flat.get("asset_id"), flat.get("owner"), geo.get("country"), geo.get("city")]
        records[host] += 1
        for k, (value, kind) in enumerate(zip(found, (str, int, str, str, str), strict=True)):
            if type(value) is kind:
                known[host][k] = value
    got = {
        r.host: ([r.site, r.asset_id, r.owner, r.country, r.city], r.records)
        for r in host_jobs.host_inventory(spark, base).collect()
    }
    assert got == {host: (known[host], n) for host, n in records.items()}
    assert any(values[0] for values, _ in got.values())


def test_hourly_rollup_holds_every_reading(spark, routed):
    base, rows = routed
    expected = collections.defaultdict(list)
    for row in rows:
        flat = row["flat"]
        if row["table"] != "metrics" or row["date"] is None or _host(row) is None:
            continue
        if isinstance(flat.get("metric"), str) and type(flat.get("value")) in (int, float):
            expected[_host(row), flat["metric"]].append(float(flat["value"]))
        if isinstance(flat.get("plugin"), str) and isinstance(flat.get("values"), list):
            instance = flat.get("type_instance") if isinstance(flat.get("type_instance"), str) else ""
            for k, value in enumerate(flat["values"]):
                if type(value) in (int, float):
                    expected[_host(row), f"{flat['plugin']}.{instance}.{k}"].append(float(value))
    got = collections.defaultdict(lambda: [0, float("inf"), float("-inf"), 0.0])
    for r in host_jobs.metric_hourly_rollup(spark, base).collect():
        assert r.min_value <= r.last_value <= r.max_value
        n, low, high, total = got[r.host, r.series]
        got[r.host, r.series] = [n + r.readings, min(low, r.min_value), max(high, r.max_value), total + r.mean_value * r.readings]
    assert got.keys() == expected.keys() and expected
    for key, values in expected.items():
        assert got[key][:3] == [len(values), min(values), max(values)]
        assert got[key][3] == pytest.approx(sum(values))


def test_sessions_end_after_more_than_half_an_hour(spark, tmp_path):
    # Made up for the test: seconds and microseconds of each host's records, null for no timestamp.
    half = 1800
    sent = {
        "steady": [(0, 0), (half, 0), (2 * half, 0), (2 * half, 0), (3 * half, 1), (3 * half + 5, 0)],
        "Steady": [(-half - 1, 0), (-1, 0), (half - 1, 1)],
        "late": [(253402300799 - half, 0), (253402300799, 999999)],
        "": [(half - 1, 999999), (half, 0), None, None],
        None: [(0, 0)],
    }
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for host, times in sent.items():
        envelope = {"enriched": {"parsed": {"host": host, "device_type": "d", "time": "2024-03-01 00:00:00"}}}
        for at in times:
            moment = None if at is None else epoch + dt.timedelta(seconds=at[0], microseconds=at[1])
            rows.append((None, bytearray(json.dumps(envelope).encode()), "t", 0, len(rows), moment, 0))
    rows += [rows[0], rows[1], (None, None, "t", 0, len(rows), epoch, 0)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{tmp_path}/topic_messages.parquet")
    spark.createDataFrame(
        [("d", "cf", "table", "x", 1, "Put")], "row_key string, family string, qualifier string, value string, version long, kind string"
    ).write.parquet(f"{tmp_path}/mapping_cells.parquet")
    got = activity_jobs.host_sessions(spark, str(tmp_path)).selectExpr(
        "host", "unix_micros(session_start)", "unix_micros(session_end)", "records"
    ).collect()
    million = 1_000_000
    assert {tuple(r) for r in got} == {
        ("steady", 0, 2 * half * million, 4),
        ("steady", 3 * half * million + 1, (3 * half + 5) * million, 2),
        ("Steady", (-half - 1) * million, -million, 2),
        ("Steady", (half - 1) * million + 1, (half - 1) * million + 1, 1),
        ("late", (253402300799 - half) * million, (253402300799 - half) * million, 1),
        ("late", 253402300799 * million + 999999, 253402300799 * million + 999999, 1),
        ("", half * million - 1, half * million, 2),
        ("", None, None, 2),
    }
    assert len(got) == 8
