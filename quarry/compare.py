"""Order-insensitive comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter


def _norm(value, json_cols_hint=False):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def normalise_rows(rows, json_columns=()):
    """Rows as hashable tuples; JSON text columns are compared parsed."""
    out = []
    for row in rows:
        vals = []
        for i, v in enumerate(row):
            if i in json_columns and isinstance(v, str):
                v = _norm(json.loads(v))
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def diff_rows(left, right, json_columns=()):
    """(missing from left, extra in left) as Counters of normalised rows."""
    a = Counter(normalise_rows(left, json_columns))
    b = Counter(normalise_rows(right, json_columns))
    return b - a, a - b
