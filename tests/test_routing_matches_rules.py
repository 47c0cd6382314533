"""The Spark router agrees with the plainly written rules on whole input tables."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from eventroute.plans import common
from tests import plain_rules as R


def _expected(base: str) -> dict:
    cells = pq.read_table(f"{base}/mapping_cells.parquet").to_pylist()
    mapping = R.current_mapping(cells)
    out = {}
    for row in pq.read_table(f"{base}/topic_messages.parquet").to_pylist():
        out[(row["topic"], row["partition"], row["offset"])] = R.route(row["value"], mapping)
    return out


@pytest.mark.parametrize("which", ["odd", "small"])
def test_transform_matches_rules(spark, request, which):
    base = request.getfixturevalue(which)
    expected = _expected(base)
    got = common.routed_positions(spark, base).select(
        "topic", "partition", "offset", "parse_status", "value_chars", "error_reason",
        "device_type_text", "time_text", "table", "date", "record",
    ).collect()
    assert len(got) == len(expected)
    mismatches = []
    for r in got:
        e = expected[(r["topic"], r["partition"], r["offset"])]
        checks = {
            "status": (r["parse_status"], e["status"]),
            "value_chars": (r["value_chars"], e["value_chars"]),
            "error_reason": (r["error_reason"], e["error_reason"]),
            "table": (r["table"], e["table"]),
            "date": (r["date"], e["date"]),
        }
        if e["flat"] is not None:
            checks["device_type_text"] = (r["device_type_text"], e["device_type_text"])
            checks["time_text"] = (r["time_text"], e["time_text"])
        record = json.loads(r["record"]) if r["record"] is not None else None
        checks["record"] = (record, e["record"])
        for name, (a, b) in checks.items():
            if a != b:
                mismatches.append((r["topic"], r["partition"], r["offset"], name, a, b))
    assert not mismatches, mismatches[:10]
