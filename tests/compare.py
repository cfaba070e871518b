"""Order-insensitive comparison of result rows with a numeric tolerance."""

from __future__ import annotations

import math


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _sortable(x):
    if x is None:
        return (0,)
    if isinstance(x, tuple):
        return (3, tuple(_sortable(v) for v in x))
    if isinstance(x, (int, float)) and not isinstance(x, bool):
        return (1, x)
    return (2, str(x))


def _key(row, digits: int):
    return tuple(_sortable(_norm(v, digits)) for v in row)


def close(a, b, rel: float = 1e-6, abs_tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def same_rows(left, right, digits: int = 4, rel: float = 1e-6, abs_tol: float = 1e-6) -> tuple[bool, str]:
    """True when the two row lists hold the same rows in any order (floats within tolerance)."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    ls = sorted((tuple(r) for r in left), key=lambda r: _key(r, digits))
    rs = sorted((tuple(r) for r in right), key=lambda r: _key(r, digits))
    for a, b in zip(ls, rs):
        if len(a) != len(b) or not all(close(x, y, rel, abs_tol) for x, y in zip(a, b)):
            return False, f"first difference: {a!r} vs {b!r}"
    return True, ""
