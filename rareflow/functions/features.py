"""Time and amount features derived from one transaction row.

`Time` is a number of seconds since the start of the observed period, whose second 0 is
midnight; no time zone is involved. `Amount` is in currency units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rareflow.config import (
    AMOUNT_BAND_EDGES, AMOUNT_BAND_LABELS, DAY_LABEL, NIGHT_LABEL, SECONDS_PER_DAY,
    SECONDS_PER_HOUR, FeatureConfig,
)

_DEFAULT = FeatureConfig()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_hour(time="Time") -> Column:
    """Hours elapsed since second 0, not wrapped at 24 (bigint; NULL stays NULL)."""
    return F.floor(_col(time) / F.lit(SECONDS_PER_HOUR))


def hour_of_day(time="Time") -> Column:
    """Hour of day 0-23: floor(Time / 3600) mod 24 (bigint; NULL stays NULL)."""
    return elapsed_hour(time) % F.lit(24)


def day_number(time="Time", capped: bool = True) -> Column:
    """Day of the period. Capped: 1 before second 86400, else 2 (NULL Time gives 2).

    Uncapped: floor(Time / 86400) + 1, NULL for NULL Time.
    """
    t = _col(time)
    if capped:
        return F.when(t < F.lit(SECONDS_PER_DAY), F.lit(1)).otherwise(F.lit(2))
    return F.floor(t / F.lit(SECONDS_PER_DAY)) + F.lit(1)


def is_night(time="Time", cfg: FeatureConfig = _DEFAULT) -> Column:
    """1 for hours of day in [first, last] inclusive, else 0 (NULL Time gives 0)."""
    h = hour_of_day(time)
    return F.when(h.between(cfg.night_first_hour, cfg.night_last_hour), F.lit(1)).otherwise(F.lit(0))


def amount_log(amount="Amount") -> Column:
    """ln(1 + Amount); NULL when Amount is NULL or at most -1."""
    a = _col(amount)
    return F.when(a > F.lit(-1.0), F.log1p(a))


def is_small_amount(amount="Amount", cfg: FeatureConfig = _DEFAULT) -> Column:
    """1 when Amount is strictly below the small threshold, else 0 (NULL gives 0)."""
    return F.when(_col(amount) < F.lit(cfg.small_below), F.lit(1)).otherwise(F.lit(0))


def is_large_amount(amount="Amount", cfg: FeatureConfig = _DEFAULT) -> Column:
    """1 when Amount is strictly above the large threshold, else 0 (NULL gives 0)."""
    return F.when(_col(amount) > F.lit(cfg.large_above), F.lit(1)).otherwise(F.lit(0))


def amount_bucket(amount="Amount", edges=AMOUNT_BAND_EDGES, labels=AMOUNT_BAND_LABELS) -> Column:
    """Left-closed amount band label. Amounts at or above the last edge, and NULL, get the
    last label (so exactly 1000 is in the top band)."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    a = _col(amount)
    expr = F.when(a < F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(a < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def time_of_day(night="is_night") -> Column:
    """Period label: night when the flag is 1, day otherwise."""
    return F.when(_col(night) == F.lit(1), F.lit(NIGHT_LABEL)).otherwise(F.lit(DAY_LABEL))
