"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n", None)
    return ("s", str(v))


def _sort_key(row):
    out = []
    for kind, v in row:
        if kind == "f":
            out.append((kind, "inf" if math.isinf(v) else ("nan" if math.isnan(v) else f"{v:.6g}")))
        else:
            out.append((kind, repr(v)))
    return tuple(out)


def _close(a, b, rel=1e-9) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "f":
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        if math.isinf(x) or math.isinf(y):
            return x == y
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    return a == b


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """Compare two row lists as multisets, floats within tolerance."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} != {len(right)}"
    ln = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    rn = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    for i, (a, b) in enumerate(zip(ln, rn)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"row {i} differs: {a} != {b}"
    return True, ""
