"""Column names, schemas and thresholds shared by every operator."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 28 anonymised numeric components, in table order.
V_COLUMNS: tuple[str, ...] = tuple(f"V{i}" for i in range(1, 29))

# Raw transaction columns after the id, in table order.
TXN_COLUMNS: tuple[str, ...] = ("Time", *V_COLUMNS, "Amount", "Class")

# Card transactions as delivered: an id plus the raw columns.
CARD_TXN_COLUMNS: tuple[str, ...] = ("txn_id", *TXN_COLUMNS)

CARD_TXN_SCHEMA = T.StructType(
    [T.StructField("txn_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in ("Time", *V_COLUMNS, "Amount")]
    + [T.StructField("Class", T.IntegerType())]
)

# The schema a transaction table is expected to have (the id is not part of it).
EXPECTED_TXN_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in ("Time", *V_COLUMNS, "Amount")]
    + [T.StructField("Class", T.IntegerType())]
)

# Silver layer columns, in order.
SILVER_COLUMNS: tuple[str, ...] = (
    "txn_id", "Time", "hour_of_day", "day_number", "is_night", "Amount", "amount_log",
    "is_small_amount", "is_large_amount", *V_COLUMNS, "class_weight", "Class",
)

# The 33 model features, in the order they are packed into a vector.
FEATURE_COLUMNS: tuple[str, ...] = (
    *V_COLUMNS, "amount_log", "hour_of_day", "is_night", "is_small_amount", "is_large_amount",
)

# Amount band labels, lowest band first; a band holds amounts below its upper edge.
AMOUNT_BAND_LABELS: tuple[str, ...] = (
    "1. Under $10", "2. $10 - $50", "3. $50 - $100", "4. $100 - $500", "5. $500 - $1000",
    "6. Over $1000",
)
AMOUNT_BAND_EDGES: tuple[float, ...] = (10.0, 50.0, 100.0, 500.0, 1000.0)

# Period labels for night (hours 0-5) and day.
NIGHT_LABEL = "Night (12AM-5AM)"
DAY_LABEL = "Day (6AM-11PM)"

# Confusion cell labels by (actual, predicted).
CONFUSION_CELLS: tuple[tuple[int, int, str], ...] = ((0, 0, "TN"), (0, 1, "FP"), (1, 0, "FN"), (1, 1, "TP"))

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


@dataclass(frozen=True)
class FeatureConfig:
    """Thresholds of the engineered time and amount features."""

    night_first_hour: int = 0
    night_last_hour: int = 5
    small_below: float = 10.0
    large_above: float = 1000.0


@dataclass(frozen=True)
class ModelConfig:
    """Training parameters of the two classifiers and the split."""

    seed: int = 42
    train_percent: int = 80
    lr_max_iter: int = 20
    lr_reg: float = 0.01
    rf_trees: int = 100
    rf_depth: int = 10
    rf_bins: int = 32
    # Rows the feature scaler is fitted on: "all" usable rows (the job's choice, which lets
    # test rows shape the scaling) or "train" rows only.
    scaler_rows: str = "all"
