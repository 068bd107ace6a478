"""Exact rounding of ratios.

Reports round ratios of exact quantities (counts, sums of cents, sums of seconds).
Dividing in floating point first and rounding afterwards can land on the wrong side
of a tie, so these helpers divide integers exactly as DECIMAL(38,0) and decide the
last digit from the remainder. They run on aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _as_int(c: Column) -> Column:
    return c.cast(_INT)


def round_ratio(num: Column, den: Column, digits: int = 0, half: str = "up") -> Column:
    """``num / den`` rounded to ``digits`` decimals, exactly; DECIMAL(38, digits).

    ``num`` and ``den`` must hold integral values. ``half='up'`` rounds ties away
    from zero (SQL ROUND), ``half='even'`` to the even neighbour (banker's rounding).
    A zero or null denominator gives null.
    """
    if half not in ("up", "even"):
        raise ValueError("half must be 'up' or 'even'")
    scale = 10**digits
    a = _as_int(num) * F.lit(scale).cast(_INT)
    b = _as_int(den)
    sign = F.when(a * b < 0, F.lit(-1)).otherwise(F.lit(1))
    a_abs, b_abs = F.abs(a).cast(_INT), F.abs(b).cast(_INT)
    rem = (a_abs % b_abs).cast(_INT)
    quot = ((a_abs - rem) / b_abs).cast(_INT)
    twice = (rem * 2).cast(_INT)
    if half == "up":
        bump = twice >= b_abs
    else:
        bump = (twice > b_abs) | ((twice == b_abs) & ((quot % 2) == 1))
    rounded = (quot + F.when(bump, 1).otherwise(0)).cast(_INT) * sign
    out = (rounded.cast(_INT) / F.lit(scale).cast(_INT)).cast(f"decimal(38,{digits})")
    return F.when(b.isNull() | (b == 0), F.lit(None).cast(f"decimal(38,{digits})")).otherwise(out)


def to_cents(amount: Column) -> Column:
    """A DECIMAL(·,2) money amount as an integral number of cents."""
    return (amount * 100).cast(_INT)


def money(amount: Column) -> Column:
    """Round a money amount half away from zero to cents, as DECIMAL(38,2)."""
    return F.round(amount, 2).cast("decimal(38,2)")
