"""Exact ratios and rounding.

Ratios are computed from integer operands with exact decimal arithmetic so that rounding half
away from zero acts on the exact value, never on a binary double approximation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwatch.functions.time import col_

_DEC = "decimal(38,0)"


def _exact_div(a: Column, b: Column) -> Column:
    """Truncating integer division of two DECIMAL(38,0) values (b != 0), exact for any size."""
    return ((a - a % b) / b).cast(_DEC)


def rounded_ratio(num, den, scale: int, precision: int = 38) -> Column:
    """num / den rounded half away from zero to ``scale`` places, as DECIMAL(precision, scale).

    Both operands must hold integers. NULL when ``den`` is 0 or NULL.
    """
    n = col_(num).cast(_DEC)
    d = col_(den).cast(_DEC)
    p = 10 ** scale
    sign = F.signum(n) * F.signum(d)
    an, ad = F.abs(n), F.abs(d)
    q = _exact_div(an * F.lit(2 * p).cast(_DEC) + ad, ad * F.lit(2).cast(_DEC))
    scaled = (q * sign.cast(_DEC)).cast(f"decimal(38,{scale})") / F.lit(p).cast(_DEC)
    return F.when(d != 0, scaled.cast(f"decimal({precision},{scale})"))


def int_div(num, den, on_zero=0) -> Column:
    """Integer division truncating toward zero; ``on_zero`` (default 0, may be None) when den is 0."""
    n, d = col_(num).cast(_DEC), col_(den).cast(_DEC)
    return F.when(d != 0, _exact_div(n, d).cast("long")).otherwise(F.lit(on_zero).cast("long"))


def safe_ratio(num, den, on_zero=None) -> Column:
    """num / den as a double; ``on_zero`` when the divisor is 0."""
    n, d = col_(num).cast("double"), col_(den).cast("double")
    return F.when(d != 0, n / d).otherwise(F.lit(on_zero).cast("double"))
