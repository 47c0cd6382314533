"""Hand-written cases for parsing, flattening, lenient dates and routing."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventroute.functions.dates import is_strict_time, with_lenient_time
from eventroute.operators import envelope as E
from eventroute.session import prepare_session
from tests import plain_rules as R

MAPPING = [("apacheag", "web"), ("syslog", "network")]


def _route(spark, bodies):
    prepare_session(spark)
    rows = [(i, None if b is None else (b.encode("utf-8") if isinstance(b, str) else b)) for i, b in enumerate(bodies)]
    msgs = spark.createDataFrame(rows, "offset long, value binary").select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset", "value",
        F.lit(None).cast("timestamp").alias("timestamp"),
    )
    mapping = spark.createDataFrame(MAPPING, "device_type string, table string")
    out = E.transform_envelopes(msgs, mapping).orderBy("offset").collect()
    return out


FLATTEN_CASES = [
    ('{"x":0,"y":0,"enriched":{"x":1,"y":1},"parsed":{"x":2}}', {"x": 2, "y": 1}),
    ('{"x":1,"enriched":{},"parsed":{"x":null}}', {"x": None}),
    ('{"g":{"a":1},"enriched":{"g":{"b":2}},"parsed":{"l":[1,2]}}', {"g": {"b": 2}, "l": [1, 2]}),
    ('{"enriched":[1],"parsed":null}', {}),
    ('{"enriched":"{\\"a\\":1}","parsed":7}', {}),
    ('{"enriched":{"enriched":1},"parsed":{"parsed":2}}', {}),
    ('{"enriched":{"parsed":{"a":1}},"parsed":{"b":2}}', {"a": 1}),
    ('{"enriched":{"parsed":{"a":1}}}', {"a": 1}),
    ('{"enriched":{},"parsed":{"enriched":{"a":1}}}', {"enriched": {"a": 1}}),
    ('{"a":1,"a":2,"enriched":{},"parsed":{}}', {"a": 2}),
]


def test_flatten_cases(spark):
    base = {"device_type": "syslog", "time": "2017-01-18 10:20:30"}
    bodies = []
    for body, _ in FLATTEN_CASES:
        doc = body[:-1] + (',' if body != "{}" else "") + json.dumps(base)[1:]
        bodies.append(doc)
    out = _route(spark, bodies)
    for row, (_, expected) in zip(out, FLATTEN_CASES):
        assert row["error_reason"] is None, row
        record = json.loads(row["record"])
        for k in ("device_type", "time", "table", "date"):
            record.pop(k)
        assert record == expected


DATE_CASES = [
    ("2017-01-18 10:20:30", "18-01-2017"),
    ("2017-01-18 10:20:30.123", "18-01-2017"),
    ("2017-01-18 23:30:00 -0800", "18-01-2017"),
    ("2017-1-8 1:2:3", "08-01-2017"),
    ("2017-02-30 00:00:00", "02-03-2017"),
    ("2024-02-30 00:00:00", "01-03-2024"),
    ("2017-13-01 25:00:00", "02-01-2018"),
    ("2024-03-32 00:00:00", "01-04-2024"),
    ("2024-03-31 24:00:00", "01-04-2024"),
    ("2024-00-10 00:00:00", "10-12-2023"),
    ("2024-03-00 00:00:00", "29-02-2024"),
    ("2017-01-18T10:20:30Z", None),
    ("2017-01-18", None),
    ("1484734830", None),
    ("", None),
    (" 2017-01-18 10:20:30", None),
    ("null", None),
    ("soon", None),
    ("99999999999999999999-01-01 00:00:00", None),
]


def test_lenient_dates(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
    got = [r["date"] for r in with_lenient_time(df, "t").collect()]
    assert got == [d for _, d in DATE_CASES]
    assert [R.lenient_date(t) for t, _ in DATE_CASES] == [d for _, d in DATE_CASES]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(*[st.integers(0, 3000)] * 6), min_size=1, max_size=20))
def test_lenient_dates_match_plain_rules(spark, fields):
    texts = ["%d-%d-%d %d:%d:%d" % f for f in fields]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["date"] for r in with_lenient_time(df, "t").collect()]
    assert got == [R.lenient_date(t) for t in texts]


def test_strict_time(spark):
    texts = ["2024-03-01 00:00:00", "2024-02-29 23:59:59", "2023-02-29 00:00:00", "2024-3-01 00:00:00",
             "2024-03-01 24:00:00", "2024-03-01 00:00:00.1", "0000-01-01 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(is_strict_time("t")).collect()]
    assert got == [R.strict_time(t) for t in texts] == [True, True, False, False, False, False, False]


BASE = {"device_type": "syslog", "time": "2017-01-18 10:20:30", "enriched": {}, "parsed": {}}


def _with(**changes):
    d = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


ROUTING_CASES = [
    (_with(), None, "network", "18-01-2017"),
    (_with(table="x", date="y"), None, "network", "18-01-2017"),
    (_with(parsed={"device_type": "apacheag", "time": "2017-02-01 00:00:00"}), None, "web", "01-02-2017"),
    (_with(time=None), None, "network", None),
    (_with(time="soon"), None, "network", None),
    (None, "null_value", None, None),
    ("{bad", "malformed_json", None, None),
    ("{'a':1}", "malformed_json", None, None),
    ("", "malformed_json", None, None),
    (_with() + " trailing", "malformed_json", None, None),
    (b"\xff\xfe{}", "malformed_json", None, None),
    ("[1]", "not_object", None, None),
    ("3", "not_object", None, None),
    ("null", "not_object", None, None),
    (_with(enriched=...), "missing_enriched", None, None),
    (_with(parsed=...), "missing_parsed", None, None),
    (_with(device_type=...), "missing_device_type", None, None),
    (_with(device_type="authd"), "unmapped_device_type", None, None),
    (_with(device_type="SYSLOG"), "unmapped_device_type", None, None),
    (_with(device_type=None), "unmapped_device_type", None, None),
    (_with(time=...), "missing_time", None, None),
    ("  " + _with() + "\r\n", None, "network", "18-01-2017"),
]


def test_routing_cases(spark):
    out = _route(spark, [c[0] for c in ROUTING_CASES])
    for row, (body, reason, table, date) in zip(out, ROUTING_CASES):
        assert (row["error_reason"], row["table"], row["date"]) == (reason, table, date), body


def test_record_keeps_nulls_and_unicode(spark):
    body = _with(parsed={"n": None, "s": "Åsby テ", "f": 1.5, "big": 12345678901234567890})
    (row,) = _route(spark, [body])
    rec = json.loads(row["record"])
    assert rec["n"] is None and rec["s"] == "Åsby テ" and rec["f"] == 1.5
    assert rec["big"] == 12345678901234567890 and rec["date"] == "18-01-2017"


@settings(max_examples=15, deadline=None)
@given(
    st.dictionaries(st.sampled_from(list("abcde") + ["enriched", "parsed"]), st.integers(0, 9), max_size=5),
    st.dictionaries(st.sampled_from(list("abcde") + ["parsed", "enriched"]), st.integers(0, 9), max_size=5),
    st.dictionaries(st.sampled_from(list("abcde") + ["enriched", "parsed"]), st.integers(0, 9), max_size=5),
)
def test_flatten_is_ordered_update(spark, root, enriched, parsed):
    doc = dict(root)
    doc["enriched"] = dict(enriched)
    if "parsed" not in enriched:
        doc["parsed"] = dict(parsed)
    doc.update({"device_type": "syslog", "time": "2017-01-18 10:20:30"})
    (row,) = _route(spark, [json.dumps(doc)])
    expected = R.route(json.dumps(doc), dict(MAPPING))
    assert row["error_reason"] == expected["error_reason"]
    if expected["record"] is not None:
        assert json.loads(row["record"]) == expected["record"]


@pytest.mark.parametrize("prefix,expected", [
    ("logs", {"logs", "LOGS2", "logs_eu"}),
    ("cdrs", {"cdrs", "cdrs3"}),
    ("logs,cdrs", set()),
    ("LOGS", {"logs", "LOGS2", "logs_eu"}),
])
def test_topic_prefix_selection(spark, prefix, expected):
    from eventroute.sources.topics import select_topics

    topics = ["logs", "LOGS2", "logs_eu", "xlogs", "cdrs", "cdrs3", "metrics"]
    df = spark.createDataFrame([(t,) for t in topics], "topic string")
    assert {r[0] for r in select_topics(df, prefix).collect()} == expected
