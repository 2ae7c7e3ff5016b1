"""Exact integer arithmetic for percentages and rounded ratios.

Ratios are rounded half up from integer numerators and denominators, never through a
double, so 29/200 is 0.15 and 7/8 is 0.88 on every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(numerator, denominator) -> Column:
    """Integer division truncating toward zero; NULL for a zero or NULL divisor."""
    den = _col(denominator)
    return F.when(den != 0, F.call_function("div", _col(numerator), den))


def integer_percent(part, total) -> Column:
    """``part * 100 / total`` with integer division, as a count share in whole percent."""
    return int_div(_col(part).cast("long") * 100, _col(total).cast("long"))


def rounded_ratio(numerator, denominator, scale: int = 2, precision: int = 4) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` places, as a decimal.

    The value is computed in units of 10**-scale as ``(2*10**scale*n + d) div (2*d)``,
    which is exact for non-negative integers. NULL when the denominator is 0 or NULL.
    """
    unit = 10 ** scale
    num = _col(numerator).cast("long")
    den = _col(denominator).cast("long")
    scaled = int_div(num * (2 * unit) + den, den * 2)
    return (scaled.cast(f"decimal(18,0)") / F.lit(unit)).cast(f"decimal({precision},{scale})")


def rounded_share(numerator, denominator, scale: int = 1) -> Column:
    """Share in percent rounded half up to ``scale`` places, returned as a double."""
    unit = 10 ** scale
    num = _col(numerator).cast("long")
    den = _col(denominator).cast("long")
    scaled = int_div(num * (200 * unit) + den, den * 2)
    return scaled.cast("double") / F.lit(float(unit))
