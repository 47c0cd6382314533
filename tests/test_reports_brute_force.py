"""Report jobs compared with brute-force Python over the plainly routed input."""

from __future__ import annotations

import collections
import datetime as dt
import json
import statistics

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventroute.operators.schema import infer_table_schemas, shape_places
from eventroute.plans import activity_jobs as A
from eventroute.plans import mapping_jobs as MJ
from eventroute.plans import schema_jobs as SJ
from tests import plain_rules as R

UTC = dt.timezone.utc


class Routed:
    """The input tables routed by the plain rules, per position and per delivery."""

    def __init__(self, base: str):
        self.cells = pq.read_table(f"{base}/mapping_cells.parquet").to_pylist()
        self.mapping = R.current_mapping(self.cells)
        self.deliveries = []
        self.positions = {}
        for row in pq.read_table(f"{base}/topic_messages.parquet").to_pylist():
            ts = row["timestamp"]
            ts = ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts
            r = R.route(row["value"], self.mapping)
            r.update(topic=row["topic"], partition=row["partition"], offset=row["offset"], ts=ts, key=row["key"])
            self.deliveries.append(r)
            self.positions[(row["topic"], row["partition"], row["offset"])] = r

    def accepted_positions(self):
        return [r for r in self.positions.values() if r["error_reason"] is None]


@pytest.fixture(scope="module", params=["odd", "small"])
def routed(request):
    base = request.getfixturevalue(request.param)
    return base, Routed(base)


def _rows(df, cols=None):
    cols = cols or df.columns
    out = []
    for r in df.collect():
        vals = []
        for c in cols:
            v = r[c]
            if isinstance(v, float):
                v = round(v, 9)
            if isinstance(v, dt.datetime) and v.tzinfo:
                v = v.astimezone(UTC).replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def _host(r):
    h = (r["flat"] or {}).get("host")
    return h if isinstance(h, str) else None


def test_host_daily_activity(spark, routed):
    base, ro = routed
    groups = collections.defaultdict(list)
    for r in ro.accepted_positions():
        if r["date"] is not None and _host(r) is not None:
            groups[(_host(r), r["date"])].append(r)
    expected = sorted(
        ((h, d, len(rs), min(x["ts"] for x in rs), max(x["ts"] for x in rs),
          len({x["device_type_text"] for x in rs}), len({x["table"] for x in rs}))
         for (h, d), rs in groups.items()), key=repr)
    assert _rows(A.host_daily_activity(spark, base)) == expected


def test_host_sessions(spark, routed):
    base, ro = routed
    per_host = collections.defaultdict(list)
    for r in ro.accepted_positions():
        if _host(r) is not None:
            per_host[_host(r)].append(r["ts"])
    expected = []
    for h, tss in per_host.items():
        tss.sort()
        start = prev = tss[0]
        n = 0
        for t in tss:
            if t - prev > dt.timedelta(minutes=30):
                expected.append((h, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        expected.append((h, start, prev, n))
    assert _rows(A.host_sessions(spark, base)) == sorted(expected, key=repr)


def test_web_and_calls(spark, routed):
    base, ro = routed
    web = collections.defaultdict(lambda: [0, 0, 0, set()])
    calls = collections.defaultdict(lambda: [0, 0, 0])
    for r in ro.positions.values():
        f = r["flat"] or {}
        if r["table"] == "web":
            site = f.get("site") if isinstance(f.get("site"), str) else None
            g = web[(r["date"], site)]
            g[0] += 1
            b = f.get("bytes")
            if isinstance(b, int) and not isinstance(b, bool):
                g[1] += b
            elif isinstance(b, str) and b.isascii() and b.isdigit():
                g[1] += int(b)
            st = f.get("status")
            if isinstance(st, int) and not isinstance(st, bool) and 500 <= st <= 599:
                g[2] += 1
            if isinstance(f.get("client_ip"), str):
                g[3].add(f["client_ip"])
        if r["table"] == "telecom" and isinstance(f.get("cell_id"), int) and not isinstance(f.get("cell_id"), bool):
            g = calls[(r["date"], f["cell_id"])]
            g[0] += 1
            g[1] += f.get("result") == "answered"
            d = f.get("duration_s")
            if isinstance(d, int) and not isinstance(d, bool):
                g[2] += d
    exp_web = sorted(((d, s, g[0], g[1], g[2], len(g[3])) for (d, s), g in web.items()), key=repr)
    assert _rows(A.web_traffic_daily(spark, base)) == exp_web
    exp_calls = sorted(((d, c, g[0], g[1], g[2], round(g[1] / g[0], 9)) for (d, c), g in calls.items()), key=repr)
    assert _rows(A.call_records_daily(spark, base)) == exp_calls


def test_firewall_top_sources(spark, routed):
    base, ro = routed
    per = collections.defaultdict(lambda: collections.defaultdict(lambda: [0, set()]))
    for r in ro.accepted_positions():
        f = r["flat"]
        if r["date"] and r["device_type_text"] == "firewall" and f.get("action") in ("deny", "drop") \
                and isinstance(f.get("src_ip"), str):
            g = per[r["date"]][f["src_ip"]]
            g[0] += 1
            if "dst_port" in f and f["dst_port"] is not None:
                g[1].add(json.dumps(f["dst_port"]))
    expected = []
    for d, srcs in per.items():
        ranked = sorted(srcs.items(), key=lambda kv: (-kv[1][0], kv[0]))[:5]
        expected += [(d, i + 1, s, g[0], len(g[1])) for i, (s, g) in enumerate(ranked)]
    assert _rows(A.firewall_denies_top_sources(spark, base)) == sorted(expected, key=repr)


def test_lateness_and_time_failures(spark, routed):
    base, ro = routed
    late = collections.Counter()
    fails = collections.defaultdict(lambda: [0, 0, 0])
    for r in ro.accepted_positions():
        g = fails[(r["topic"], r["device_type_text"])]
        g[0] += 1
        g[1] += r["date"] is None
        g[2] += r["date"] is not None and not R.strict_time(r["time_text"])
        if r["date"]:
            ev = dt.datetime.strptime(r["date"], "%d-%m-%Y").date()
            if ev < r["ts"].date():
                late[(ev, r["ts"].date())] += 1
    assert _rows(A.late_event_arrivals(spark, base)) == sorted(
        ((e, a, (a - e).days, n) for (e, a), n in late.items()), key=repr)
    assert _rows(A.time_parse_failures(spark, base)) == sorted(
        ((t, d, *g) for (t, d), g in fails.items()), key=repr)


def test_rejects_by_reason(spark, routed):
    base, ro = routed
    g = collections.defaultdict(list)
    for r in ro.deliveries:
        if r["error_reason"]:
            g[(r["topic"], r["error_reason"])].append(r)
    expected = sorted(((t, e, len(rs), len({(x["partition"], x["offset"]) for x in rs}),
                        min(x["ts"] for x in rs), max(x["ts"] for x in rs)) for (t, e), rs in g.items()), key=repr)
    assert _rows(A.rejects_by_reason(spark, base)) == expected


def test_case_variants(spark, routed):
    base, ro = routed
    keys = ro.mapping
    counts = collections.Counter(r["device_type_text"] for r in ro.positions.values()
                                 if r["flat"] is not None and r["device_type_text"] is not None)
    expected = []
    for t, n in counts.items():
        if t in keys:
            continue
        norm = t.strip().lower()
        matches = sorted(k for k in keys if k.strip().lower() == norm)
        if matches:
            m = norm if norm in matches else matches[0]
            expected.append((t, m, keys[m], n))
    assert _rows(MJ.device_type_case_variants(spark, base)) == sorted(expected, key=repr)


def _periods(cells):
    per = collections.defaultdict(list)
    for c in cells:
        if c["family"] == "cf" and c["qualifier"] == "table":
            per[c["row_key"]].append(c)
    out = []
    for k, cs in per.items():
        cs.sort(key=lambda c: (c["version"], c["kind"] == "Delete"))
        for i, c in enumerate(cs):
            end = cs[i + 1]["version"] if i + 1 < len(cs) else None
            table = c["value"] if c["kind"] == "Put" and c["value"] != "" else None
            out.append((k, c["version"], end, table))
    return out


def test_as_of_routing_and_remap(spark, routed):
    base, ro = routed
    periods = _periods(ro.cells)
    expected, impact = [], collections.Counter()
    for r in ro.positions.values():
        if r["flat"] is None or r["device_type_text"] is None:
            continue
        ms = (r["ts"] - dt.datetime(1970, 1, 1)) / dt.timedelta(milliseconds=1)
        table = None
        for k, start, end, t in periods:
            if k == r["device_type_text"] and start <= ms and (end is None or ms < end):
                table = t
        expected.append((r["topic"], r["partition"], r["offset"], r["device_type_text"], table,
                         R.lenient_date(r["time_text"])))
        now = ro.mapping.get(r["device_type_text"])
        if table != now:
            impact[(r["device_type_text"], table, now)] += 1
    assert _rows(MJ.mapping_as_of_routing(spark, base)) == sorted(expected, key=repr)
    assert _rows(MJ.remap_impact(spark, base)) == sorted(((*k, n) for k, n in impact.items()), key=repr)


def _json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "fraction"
    return {str: "string", dict: "object", list: "array"}[type(v)]


def test_schema_reports(spark, routed):
    base, ro = routed
    types = collections.Counter()
    first = {}
    presence = collections.Counter()
    totals = collections.Counter()
    for r in ro.accepted_positions():
        for k, v in r["record"].items():
            types[(r["table"], k, _json_type(v))] += 1
            key = (r["table"], k)
            first[key] = min(first.get(key, r["ts"]), r["ts"])
    for r in ro.positions.values():
        if r["flat"] is not None and r["device_type_text"] is not None:
            totals[r["device_type_text"]] += 1
            for k in r["flat"]:
                presence[(r["device_type_text"], k)] += 1
    kinds = collections.Counter((t, f) for t, f, _ in types)
    assert _rows(SJ.schema_drift_report(spark, base)) == sorted(
        ((t, f, j, n) for (t, f, j), n in types.items() if kinds[(t, f)] >= 2), key=repr)
    counts = collections.Counter()
    for (t, f, _), n in types.items():
        counts[(t, f)] += n
    assert _rows(SJ.field_first_seen(spark, base)) == sorted(
        ((t, f, ts, ts.date(), counts[(t, f)]) for (t, f), ts in first.items()), key=repr)
    assert _rows(SJ.field_presence_by_device(spark, base)) == sorted(
        ((d, f, n, totals[d], round(n / totals[d], 9)) for (d, f), n in presence.items()), key=repr)
    inferred = _rows(SJ.json_schema_infer(spark, base), ["table", "field", "present"])
    assert inferred == sorted(((t, f, n) for (t, f), n in counts.items()
                               if not all(isinstance(x["record"].get(f), dict) and not x["record"].get(f)
                                          for x in ro.accepted_positions() if x["table"] == t and f in x["record"])),
                              key=repr)


def test_hourly_outliers(spark, routed):
    base, ro = routed
    start = dt.datetime(2024, 3, 1)
    counts = collections.defaultdict(collections.Counter)
    for r in ro.deliveries:
        if r["error_reason"] is None:
            h = r["ts"].replace(minute=0, second=0, microsecond=0)
            if start <= h < start + dt.timedelta(hours=744):
                counts[r["table"]][h] += 1
    expected = []
    for t, c in counts.items():
        hours = [start + dt.timedelta(hours=i) for i in range(744)]
        vals = [c.get(h, 0) for h in hours]
        m = statistics.median(vals)
        d = statistics.median([abs(v - m) for v in vals])
        for h, v in zip(hours, vals):
            if d > 0 and abs(v - m) > 5 * d:
                expected.append((t, h, v, float(m), round((v - m) / d, 9)))
    assert _rows(A.hourly_volume_outliers(spark, base)) == sorted(expected, key=repr)


def test_landing_file_validation(spark, routed):
    from eventroute.plans import landing_jobs

    base, _ = routed
    lines = pq.read_table(f"{base}/source_lines.parquet").to_pylist()
    per = collections.defaultdict(lambda: collections.Counter())
    seen = collections.defaultdict(set)
    for line in sorted(lines, key=lambda r: (r["path"], r["line_no"])):
        v, c = line["value"], per[line["path"]]
        body = v[1:] if v.startswith("﻿") else v
        c["lines"] += 1
        blank = body.strip() == ""
        comment = not blank and body.strip().startswith("#")
        c["blank"] += blank
        c["comment"] += comment
        c["bom"] += v.startswith("﻿")
        c["crlf"] += v.endswith("\r")
        c["repeated"] += v in seen[line["path"]]
        seen[line["path"]].add(v)
        c["not_object"] += not blank and not comment and R.parse_body(body)[0] != "ok"
        c["replacement"] += "�" in v
    cols = ["lines", "blank", "comment", "bom", "crlf", "repeated", "not_object", "replacement"]
    expected = sorted(((p, *[c[k] for k in cols]) for p, c in per.items()), key=repr)
    assert _rows(landing_jobs.landing_file_validation(spark, base)) == expected


def _kind(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("boolean",)
    if isinstance(v, int):
        return ("bigint",)
    if isinstance(v, float):
        return ("double",)
    if isinstance(v, str):
        return ("string",)
    if isinstance(v, list):
        t = ("null",)
        for x in v:
            t = _merge(t, _kind(x))
        return ("array", t)
    return ("struct", {k: _kind(x) for k, x in v.items()})


def _merge(a, b):
    if a[0] == "null":
        return b
    if b[0] == "null":
        return a
    if a[0] == b[0] == "array":
        return ("array", _merge(a[1], b[1]))
    if a[0] == b[0] == "struct":
        fields = dict(a[1])
        for k, t in b[1].items():
            fields[k] = _merge(fields[k], t) if k in fields else t
        return ("struct", fields)
    if a == b:
        return a
    if {a[0], b[0]} == {"bigint", "double"}:
        return ("double",)
    return ("string",)


def _render(t):
    """SQL type name, or None for a type that holds only empty objects."""
    if t[0] == "null":
        return "string"
    if t[0] == "array":
        inner = _render(t[1])
        return None if inner is None else f"array<{inner}>"
    if t[0] == "struct":
        parts = [(k, _render(x)) for k, x in sorted(t[1].items())]
        parts = [(k, r) for k, r in parts if r is not None]
        return f"struct<{','.join(f'{k}:{r}' for k, r in parts)}>" if parts else None
    return t[0]


def test_inferred_types(spark, routed):
    base, ro = routed
    types = {}
    for r in ro.accepted_positions():
        for k, v in r["record"].items():
            key = (r["table"], k)
            types[key] = _merge(types[key], _kind(v)) if key in types else _kind(v)
    expected = sorted(((t, f, _render(k)) for (t, f), k in types.items() if _render(k) is not None), key=repr)
    assert _rows(SJ.json_schema_infer(spark, base), ["table", "field", "data_type"]) == expected


def test_inferred_types_at_any_depth(spark):
    deep = '{"a":' * 9 + '[{"b":10.0,"c":1,"d":[],"e":{},"f":[{}]},{"b":null,"c":2.0}]' + "}" * 9
    docs = spark.createDataFrame([("t", deep), ("t", '{"m":[1,"x"],"n":null,"o":{}}')], "table string, text string")
    routed = docs.select("table", F.parse_json("text").cast("map<string,variant>").alias("doc"))
    inner = "array<struct<b:double,c:double,d:array<string>>>"
    expected = [("a", "struct<a:" * 8 + inner + ">" * 8), ("m", "array<string>"), ("n", "string")]
    assert sorted((r.field, r.data_type) for r in infer_table_schemas(spark, routed).collect()) == expected


def test_shapes_are_taken_apart_by_place():
    shape = "OBJECT<``: BIGINT, Date: DECIMAL(3,1), `a b`: ARRAY<OBJECT<`c``,>`: ARRAY<VOID>, d: VARIANT>>, e: OBJECT<>, f: DECIMAL(20,0)>"
    assert {"/".join(p["path"]): p["type"] for p in shape_places(shape)} == {
        "": "object", ".": "integer", ".Date": "fraction", ".a b": "array", ".a b/[]": "object", ".a b/[]/.c`,>": "array",
        ".a b/[]/.c`,>/[]": "null", ".a b/[]/.d": "mixed", ".e": "object", ".f": "long_integer",
    }
