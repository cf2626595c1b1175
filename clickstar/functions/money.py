"""Exact money and half-up ratios.

Prices are doubles with two decimals. Summing doubles makes the low digits
depend on evaluation order, so sums are taken over whole cents as ``long``
and turned back into a double at the end. Ratios and means are rounded half
away from zero with integer arithmetic, so a tie such as 10.075 rounds the
same way on every engine and every partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(price: Column | str) -> Column:
    """Whole cents of a two-decimal price (NULL stays NULL)."""
    return F.round(_col(price) * 100).cast("long")


def cents_to_money(cents: Column | str) -> Column:
    """A cent amount as a double; the nearest double to the exact decimal."""
    return _col(cents).cast("double") / F.lit(100.0)


def money_sum(price: Column | str, where: Column | None = None, zero_if_empty: bool = True) -> Column:
    """Sum of prices exact to the cent, as a double aggregate expression.

    ``where`` restricts the rows summed. With ``zero_if_empty`` a group with no
    qualifying row gets 0.0 instead of NULL.
    """
    cents = to_cents(price)
    if where is not None:
        cents = F.when(where, cents)
    total = cents_to_money(F.sum(cents))
    return F.coalesce(total, F.lit(0.0)) if zero_if_empty else total


def div_half_up(num: Column | str, den: Column | str, scale: int = 1) -> Column:
    """The integer nearest to ``scale * num / den``, halves away from zero.

    ``num`` and ``den`` are integral columns. NULL when ``den`` is 0 or NULL.
    Exact: it uses integer division only.
    """
    n, d = _col(num).cast("long"), _col(den).cast("long")
    a = F.abs(n) * F.lit(scale)
    b = F.abs(d)
    magnitude = F.call_function("div", a * 2 + b, b * 2)
    sign = (F.signum(n) * F.signum(d)).cast("long")
    return F.when(d != 0, magnitude * sign)


def ratio_half_up(num: Column | str, den: Column | str, digits: int = 2, percent: bool = False) -> Column:
    """``num / den`` (times 100 if ``percent``) rounded half up to ``digits`` places.

    NULL when the denominator is 0, so a zero base never raises or yields
    infinity.
    """
    unit = 10 ** digits
    scaled = div_half_up(num, den, unit * (100 if percent else 1))
    return scaled.cast("double") / F.lit(float(unit))


def mean_cents_half_up(sum_cents: Column | str, count: Column | str) -> Column:
    """Mean price from a cent total and a count, rounded half up to the cent."""
    return cents_to_money(div_half_up(sum_cents, count, 1))
