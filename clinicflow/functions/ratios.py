"""Exactly rounded quotients.

Percentages in the reports are rounded half away from zero at a fixed number
of decimals.  Doing that in floating point mis-rounds ties such as
100 * 201 / 20000, so the quotient is formed in integer arithmetic on 38-digit
decimals and only the final result becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num, den, scale: int = 2, factor: int = 1) -> Column:
    """``round(factor * num / den, scale)``, half away from zero; NULL when den is 0 or NULL.

    Computed as ``sign(n)·sign(d)·((2·|n|·f·10^k + |d|) div (2·|d|)) / 10^k``.
    """
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    mult = factor * 10 ** scale
    top = (F.lit(2) * F.abs(n) * F.lit(mult) + F.abs(d)).cast(_WIDE)
    bottom = (F.lit(2) * F.abs(d)).cast(_WIDE)
    units = F.call_function("div", top, bottom)
    sign = F.signum(n).cast("long") * F.signum(d).cast("long")
    return F.when(d != 0, (sign * units).cast("double") / F.lit(float(10 ** scale)))


def percent(num, den, scale: int = 2) -> Column:
    """Exactly rounded percentage ``100 * num / den``."""
    return safe_ratio(num, den, scale=scale, factor=100)


def plain_ratio(num, den) -> Column:
    """Unrounded ``num / den`` as a double; NULL when den is 0 or NULL."""
    d = _col(den)
    return F.when(d != 0, _col(num).cast("double") / d.cast("double"))
