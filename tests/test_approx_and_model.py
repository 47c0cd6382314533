"""Approximate reports stay within their tolerances; the classifier generalises."""

from __future__ import annotations

import collections

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventroute.operators import classifier as K
from eventroute.plans import activity_jobs as A
from eventroute.plans import classifier_jobs
from eventroute.plans import common
from eventroute.plans import topic_jobs as TJ
from tests import plain_rules as R


def _within_rank_band(values, q, got):
    xs = np.sort(np.asarray(values, dtype=float))
    n = len(xs)
    lo = xs[max(0, int(np.floor((q - 0.01) * (n - 1))))]
    hi = xs[min(n - 1, int(np.ceil((q + 0.01) * (n - 1))))]
    return lo <= got <= hi


def test_message_size_quantiles(spark, small):
    rows = pq.read_table(f"{small}/topic_messages.parquet").to_pylist()
    sizes = collections.defaultdict(list)
    for r in rows:
        if r["value"] is not None:
            sizes[r["topic"]].append(len(r["value"]))
    for r in TJ.message_size_quantiles(spark, small).collect():
        s = sizes[r["topic"]]
        assert r["records"] == len(s) and r["max_bytes"] == max(s)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _within_rank_band(s, q, r[col]), (r["topic"], col)


def test_ingest_latency_quantiles(spark, small):
    import datetime as dt

    mapping = R.current_mapping(pq.read_table(f"{small}/mapping_cells.parquet").to_pylist())
    seen, delays = set(), collections.defaultdict(list)
    for row in pq.read_table(f"{small}/topic_messages.parquet").to_pylist():
        pos = (row["topic"], row["partition"], row["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        e = R.route(row["value"], mapping)
        t = (e["flat"] or {}).get("time")
        if e["error_reason"] is None and isinstance(t, str) and R.strict_time(t):
            ts = row["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            delays[row["topic"]].append((ts - dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")).total_seconds())
    got = A.ingest_latency_quantiles(spark, small).collect()
    assert {r["topic"] for r in got} == set(delays)
    for r in got:
        d = delays[r["topic"]]
        assert r["records"] == len(d)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _within_rank_band(d, q, r[col]), (r["topic"], col)


def test_approx_distinct_hosts(spark, small):
    mapping = R.current_mapping(pq.read_table(f"{small}/mapping_cells.parquet").to_pylist())
    hosts = collections.defaultdict(set)
    for row in pq.read_table(f"{small}/topic_messages.parquet").to_pylist():
        e = R.route(row["value"], mapping)
        if e["error_reason"] is None:
            h = e["flat"].get("host")
            hosts[(e["table"], e["date"])].update([h] if isinstance(h, str) else [])
    got = {(r["table"], r["date"]): r["hosts_approx"] for r in A.approx_distinct_hosts(spark, small).collect()}
    assert set(got) == set(hosts)
    for k, v in got.items():
        exact = len(hosts[k])
        assert abs(v - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_approx_top_keys(spark, small):
    rows = [r for r in pq.read_table(f"{small}/topic_messages.parquet").to_pylist() if r["key"] is not None]
    counts = collections.Counter(r["key"] for r in rows)
    n = len(rows)
    got = {r["key"]: r["records_approx"] for r in TJ.approx_top_keys(spark, small).collect()}
    assert len(got) <= 20
    for k, c in counts.items():
        if c > n / 20:
            assert k.decode() in got
    for k, v in got.items():
        exact = counts[k.encode()]
        assert exact >= n / 100 and abs(v - exact) <= n / 1000


def test_classifier_held_out_accuracy(spark, small):
    routed = common.routed_positions(spark, small).select(
        "topic", "partition", "offset", "flat", "device_type_text", "error_reason"
    ).filter(F.col("error_reason").isNull()).checkpoint()
    held_out = F.col("offset") % 5 == 0
    model = K.train(routed.filter(~held_out))
    test = routed.filter(held_out)
    pred = K.predict(model, test, ["topic", "partition", "offset"])
    joined = pred.join(test.select("topic", "partition", "offset", "device_type_text"),
                       ["topic", "partition", "offset"], "right")
    total = joined.count()
    right = joined.filter(F.col("predicted") == F.col("device_type_text")).count()
    assert total > 0 and right / total >= 0.95, right / total


def test_classifier_job_labels_targets(spark, small):
    got = classifier_jobs.device_type_classifier(spark, small).collect()
    labels = {r["device_type_text"] for r in common.routed_positions(spark, small)
              .filter("error_reason is null").select("device_type_text").distinct().collect()}
    assert got
    assert all(r["predicted"] in labels and 0.0 <= r["confidence"] <= 1.0 for r in got)
