"""The routing rules written out plainly in Python, record by record.

Tests compare the Spark jobs with these functions on small inputs.  Nothing
here is used by the library.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re

LENIENT = re.compile(r"^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)")
STRICT = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def _reject_constant(name):
    raise ValueError(name)


def parse_body(value: bytes | str | None):
    """(status, decoded text, parsed value)."""
    if value is None:
        return "null_value", None, None
    if isinstance(value, (bytes, bytearray)):
        try:
            text = bytes(value).decode("utf-8")
        except UnicodeDecodeError:
            return "malformed_json", None, None
    else:
        text = value
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "malformed_json", text, None
    if not isinstance(doc, dict):
        return "not_object", text, doc
    return "ok", text, doc


def lift(doc: dict, wrapper: str) -> dict:
    child = doc.get(wrapper)
    out = dict(doc)
    if isinstance(child, dict):
        for k, v in child.items():
            out[k] = v
    out.pop(wrapper, None)
    return out


def flatten(doc: dict):
    """(reason or None, flattened object or None)."""
    if "enriched" not in doc:
        return "missing_enriched", None
    step1 = lift(doc, "enriched")
    if "parsed" not in step1:
        return "missing_parsed", None
    return None, lift(step1, "parsed")


def as_text(doc: dict, key: str) -> str | None:
    if key not in doc:
        return None
    v = doc[key]
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return ""
    if isinstance(v, float):
        return repr(v)
    return str(v)


def lenient_seconds(text: str | None) -> int | None:
    """Epoch seconds of a lenient time read as UTC, or None."""
    if text is None:
        return None
    m = LENIENT.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups())
    months = y * 12 + (mo - 1)
    ny, nm = divmod(months, 12)
    if not 1 <= ny <= 9999:
        return None
    first = dt.date(ny, nm + 1, 1)
    days = (first - dt.date(1970, 1, 1)).days + d - 1
    secs = days * 86400 + h * 3600 + mi * 60 + s
    lo = (dt.date(1, 1, 1) - dt.date(1970, 1, 1)).days * 86400
    hi = (dt.date(9999, 12, 31) - dt.date(1970, 1, 1)).days * 86400 + 86399
    return secs if lo <= secs <= hi else None


def lenient_date(text: str | None) -> str | None:
    secs = lenient_seconds(text)
    if secs is None:
        return None
    day = dt.date(1970, 1, 1) + dt.timedelta(days=secs // 86400)
    return f"{day.day:02d}-{day.month:02d}-{day.year:04d}"


def strict_time(text: str | None) -> bool:
    if text is None or not STRICT.match(text):
        return False
    y, mo, d = int(text[0:4]), int(text[5:7]), int(text[8:10])
    h, mi, s = int(text[11:13]), int(text[14:16]), int(text[17:19])
    if not (1 <= y <= 9999 and 1 <= mo <= 12):
        return False
    return 1 <= d <= calendar.monthrange(y, mo)[1] and h < 24 and mi < 60 and s < 60


def current_mapping(cells: list[dict]) -> dict[str, str]:
    best: dict[str, tuple] = {}
    for c in cells:
        if c["family"] != "cf" or c["qualifier"] != "table":
            continue
        rank = (c["version"], 1 if c["kind"] == "Delete" else 0)
        if c["row_key"] not in best or rank > best[c["row_key"]][0]:
            best[c["row_key"]] = (rank, c)
    return {
        k: c["value"]
        for k, (_, c) in best.items()
        if c["kind"] == "Put" and c["value"] != ""
    }


def route(value, mapping: dict[str, str]) -> dict:
    """Everything the router decides for one message body."""
    status, text, doc = parse_body(value)
    out = {"status": status, "error_reason": None, "table": None, "date": None, "record": None,
           "flat": None, "device_type_text": None, "time_text": None,
           "value_chars": len(text) if text is not None and status in ("ok", "not_object") else None}
    if status != "ok":
        out["error_reason"] = status
        return out
    reason, flat = flatten(doc)
    if reason:
        out["error_reason"] = reason
        return out
    out["flat"] = flat
    out["device_type_text"] = as_text(flat, "device_type")
    out["time_text"] = as_text(flat, "time")
    if out["device_type_text"] is None:
        out["error_reason"] = "missing_device_type"
    elif out["device_type_text"] not in mapping:
        out["error_reason"] = "unmapped_device_type"
    elif out["time_text"] is None:
        out["error_reason"] = "missing_time"
    else:
        out["table"] = mapping[out["device_type_text"]]
        out["date"] = lenient_date(out["time_text"])
        record = dict(flat)
        record["table"] = out["table"]
        record["date"] = out["date"]
        out["record"] = record
    return out
