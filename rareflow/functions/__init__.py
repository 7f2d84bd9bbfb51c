"""Column expressions: exact rounding, time and amount features, split hashing."""

from rareflow.functions.features import (
    amount_bucket, amount_log, day_number, elapsed_hour, hour_of_day, is_large_amount,
    is_night, is_small_amount, time_of_day,
)
from rareflow.functions.numeric import avg_half_up, cents, pct_half_up, ratio_half_up

__all__ = [
    "amount_bucket", "amount_log", "avg_half_up", "cents", "day_number", "elapsed_hour",
    "hour_of_day", "is_large_amount", "is_night", "is_small_amount", "pct_half_up",
    "ratio_half_up", "time_of_day",
]
