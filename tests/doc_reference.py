"""A plain-Python statement of document validity and flattening, for tests only."""

from __future__ import annotations

import json


def _number(x, vtype):
    if x is None:
        return True
    if isinstance(x, bool):
        return False
    if vtype == "bigint":
        return isinstance(x, int)
    return isinstance(x, (int, float))


def _no_constant(name):
    raise ValueError(f"{name} is not JSON")


def reason(body, indicators):
    """First reason a body cannot be flattened, or None; ``indicators`` is [(name, type)]."""
    if body is None:
        return "malformed_json"
    try:
        doc = json.loads(body, parse_constant=_no_constant)
    except ValueError:
        return "malformed_json"
    if not isinstance(doc, dict):
        return "malformed_json"
    hourly = doc.get("hourly")
    if not isinstance(hourly, dict) or not isinstance(hourly.get("time"), list):
        return "missing_hourly"
    n = len(hourly["time"])
    if any(isinstance(v, list) and len(v) != n for v in hourly.values()):
        return "unequal_lengths"
    for name, vtype in indicators:
        v = hourly.get(name)
        if v is None:
            continue
        if not isinstance(v, list) or not all(_number(x, vtype) for x in v):
            return "bad_value"
    return None


def flatten(body, indicators):
    """Rows (time, *values) of a valid body."""
    hourly = json.loads(body)["hourly"]
    out = []
    for i, t in enumerate(hourly["time"]):
        vals = []
        for name, vtype in indicators:
            arr = hourly.get(name)
            x = None if arr is None else arr[i]
            vals.append(None if x is None else (int(x) if vtype == "bigint" else float(x)))
        out.append((t if t is None or isinstance(t, str) else json.dumps(t), *vals))
    return out


def long_rows(body):
    """(indicator, time, value) for every array key of hourly other than time."""
    hourly = json.loads(body)["hourly"]
    out = []
    for key, arr in hourly.items():
        if key == "time" or not isinstance(arr, list):
            continue
        for i, x in enumerate(arr):
            v = float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None
            out.append((key, hourly["time"][i], v))
    return out
