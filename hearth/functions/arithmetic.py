"""Guarded arithmetic used by every indicator.

Divisions never raise: a zero or NULL divisor gives NULL, also under ANSI
mode.  The order of operations follows the published formulas exactly,
because floating-point results depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str | float) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def ratio(numerator, denominator) -> Column:
    """Unrounded ``numerator / denominator``; NULL for a zero or NULL divisor."""
    return F.try_divide(_c(numerator), _c(denominator))


def steady_sum(value) -> Column:
    """Sum of doubles that doesn't depend on the order of rows.

    Multiples of 1/1024 add up without rounding; only the small rests are rounded.
    NaN and infinite values count as in a plain sum.
    """
    whole = F.rint(_c(value) * F.lit(1024.0)) / F.lit(1024.0)
    return F.sum(whole) + F.sum(F.nanvl(_c(value) - whole, F.lit(0.0)))


def percent(change, base) -> Column:
    """``change / base * 100``; NULL for a zero or NULL base."""
    return ratio(change, base) * F.lit(100.0)


def rate_per_thousand(count, population) -> Column:
    """``count / (population / 1000)``, in that order."""
    return ratio(count, _c(population) / F.lit(1000.0))


def apply_rate(base, rate, share, digits: int = 2) -> Column:
    """``round((base * rate) * share, digits)``, half away from zero."""
    return F.round((_c(base) * _c(rate)) * _c(share), digits)


def apply_rates(df, base, rate, shares: dict, digits: int = 2):
    """One column per category: ``round((base * rate) * share, digits)``.

    ``shares`` maps each output column to the column holding its share.
    """
    return df.withColumns({out: apply_rate(base, rate, share, digits)
                           for out, share in shares.items()})


def rounded_total(columns, digits: int = 2) -> Column:
    """Sum of already rounded parts, rounded again; NULL if any part is NULL."""
    parts = [_c(c) for c in columns]
    total = parts[0]
    for part in parts[1:]:
        total = total + part
    return F.round(total, digits)
