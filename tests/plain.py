"""Plain Python readings of export rows, for tests that work a result out row by row."""

import json
import math
import re


def completed(r):
    return (r.status or "").lower() != "cancelled" and (r.payment_status or "").upper() != "REFUNDED"


def current(rows):
    newest = {}
    for r in rows:
        if r.order_id not in newest or r.synced_at > newest[r.order_id].synced_at:
            newest[r.order_id] = r
    return newest


def array(text):
    try:
        found = json.loads(text) if text is not None else None
    except ValueError:
        return None
    return found if isinstance(found, list) else None


def number(v):
    if isinstance(v, str):
        return float(v) if re.fullmatch(r"\s*-?\d+(\.\d+)?([eE][+-]?\d+)?\s*", v) else None
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def near(found, expected):
    assert found.keys() == expected.keys()
    for k, row in found.items():
        assert all(a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6))
                   for a, b in zip(row, expected[k])), (k, row, expected[k])
