"""Brute-force, row-at-a-time statement of the line rules, for checking the Spark jobs.

Slow on purpose: plain ``json`` per line, Python conversions per value.
"""

from __future__ import annotations

import json
import math
import re


class _Bad(Exception):
    pass


def _no_constants(name):
    raise _Bad(name)


def parse_object(line: str):
    """The dict of a line that is exactly one strict JSON object, else None."""
    try:
        value = json.loads(line, parse_constant=_no_constants)
    except (ValueError, _Bad):
        return None
    return value if isinstance(value, dict) else None


_NUM = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def to_int(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if -2 ** 63 <= v < 2 ** 63 else None
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return None
        r = math.trunc(v)
        return r if -2 ** 63 <= r < 2 ** 63 else None
    if isinstance(v, str):
        s = v.strip()
        if re.match(r"^[+-]?\d+(\.\d*)?$", s):
            r = int(s.split(".")[0])
            return r if -2 ** 63 <= r < 2 ** 63 else None
        if _NUM.match(s):
            r = math.trunc(float(s))
            return r if -2 ** 63 <= r < 2 ** 63 else None
    return None


def to_bool(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, int) and v in (0, 1):
        return bool(v)
    return None


def to_str(v):
    return v if isinstance(v, str) else None


CONVERT = {"bigint": to_int, "boolean": to_bool, "string": to_str}


def project(lines, columns, prefix=None, require_id=False):
    """Rows of ``columns`` [(name, type)] for good lines, as a list of tuples."""
    out = []
    for line in lines:
        obj = parse_object(line)
        if obj is None:
            continue
        if require_id and not isinstance(obj.get("id"), str):
            continue
        row = []
        for name, typ in columns:
            v = CONVERT[typ](obj.get(name))
            if name == "id" and prefix and v is not None:
                v = prefix + v
            row.append(v)
        out.append(tuple(row))
    return out
