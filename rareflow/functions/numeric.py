"""Exact half-up rounding of ratios.

Rates and means are reported rounded half-up to a fixed number of places. Rounding a
double quotient can land on the wrong side of a tie (the double for 1.005 is below
1.005), so these helpers divide integers and round with integer arithmetic:
for num >= 0 and den > 0, round(num / den, p) = ((2 * num * 10^p + den) div (2 * den)) / 10^p.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_div(a: Column, b: Column) -> Column:
    """Integer quotient of two non-negative bigints."""
    return F.call_function("div", a, F.nullif(b, F.lit(0).cast("bigint")))


def ratio_half_up(num, den, places: int) -> Column:
    """num / den rounded half away from zero to `places` decimals, as a double.

    num and den are integer columns; den must be positive, else the result is NULL.
    """
    num = _col(num).cast("bigint")
    den = _col(den).cast("bigint")
    scale = 10 ** places
    mag = _int_div(F.abs(num) * F.lit(2 * scale) + den, den * F.lit(2))
    value = F.signum(num) * mag / F.lit(float(scale))
    return F.when(den > 0, value)


def pct_half_up(num, den, places: int = 4) -> Column:
    """100 * num / den rounded half-up to `places` decimals (NULL when den is 0)."""
    return ratio_half_up(_col(num).cast("bigint") * F.lit(100), den, places)


def cents(amount) -> Column:
    """An amount with two decimals as whole cents (bigint); NULL and NaN give NULL."""
    a = _col(amount)
    return F.when(~F.isnan(a), F.round(a * F.lit(100.0)).cast("bigint"))


def avg_half_up(amount, places: int = 2, condition: Column | None = None, weight: Column | None = None) -> Column:
    """Aggregate: exact mean of the non-NULL amounts (two-decimal values), rounded half-up.

    The sum is taken in whole cents, so it does not depend on the order rows are added.
    With `condition`, only rows where it holds take part. With `weight`, a row counts that
    many times. NULL when no amount is present; NaN when a NaN amount takes part.
    """
    a = _col(amount)
    if condition is not None:
        a = F.when(condition, a)
    total = F.sum(cents(a) if weight is None else cents(a) * weight)
    n = F.count(a) if weight is None else F.sum(F.when(a.isNotNull(), weight))
    has_nan = F.count_if(F.isnan(a)) > 0
    return F.when(has_nan, F.lit(float("nan"))).otherwise(ratio_half_up(total, n * F.lit(100), places))


def sum_half_up(amount, places: int = 2, weight: Column | None = None) -> Column:
    """Aggregate: exact sum of two-decimal amounts, as a double (NULL when none). With `weight`,
    a row counts that many times."""
    a = _col(amount)
    return ratio_half_up(F.sum(cents(a) if weight is None else cents(a) * weight), F.lit(100), places)
