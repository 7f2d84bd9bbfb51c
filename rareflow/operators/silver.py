"""The silver layer: time and amount features plus a class weight on every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareflow.config import SILVER_COLUMNS, V_COLUMNS, FeatureConfig
from rareflow.functions import features as fx

_DEFAULT = FeatureConfig()


def with_features(df: DataFrame, cfg: FeatureConfig = _DEFAULT) -> DataFrame:
    """Add hour_of_day, day_number, is_night, amount_log, is_small_amount and
    is_large_amount in one projection."""
    return df.withColumns({
        "hour_of_day": fx.hour_of_day("Time"),
        "day_number": fx.day_number("Time"),
        "is_night": fx.is_night("Time", cfg),
        "amount_log": fx.amount_log("Amount"),
        "is_small_amount": fx.is_small_amount("Amount", cfg),
        "is_large_amount": fx.is_large_amount("Amount", cfg),
    })


def label_totals(df: DataFrame, label: str = "Class") -> Column:
    """A scalar subquery with the row count N and the counts n0, n1 of labels 0 and 1.

    Spark computes it once, as a separate aggregate job, and inlines the result; no join
    or driver round trip is needed.
    """
    lab = F.col(label)
    return df.select(F.struct(
        F.count(F.lit(1)).alias("N"),
        F.count_if(lab == 0).alias("n0"),
        F.count_if(lab == 1).alias("n1"),
    )).scalar()


def class_weight(totals: Column, label: str = "Class") -> Column:
    """N / (2 n1) on label-1 rows and N / (2 n0) on every other row (NULL label included);
    NULL when that count is 0."""
    n = totals["N"].cast("double")
    w1 = F.try_divide(n, totals["n1"] * F.lit(2))
    w0 = F.try_divide(n, totals["n0"] * F.lit(2))
    return F.when(F.col(label) == F.lit(1), w1).otherwise(w0)


def build_silver(df: DataFrame, cfg: FeatureConfig = _DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows: features and class weight, projected to the silver columns (plus `keep`).

    Removes no rows; the weights are fitted over all rows given.
    """
    totals = label_totals(df)
    out = with_features(df, cfg).withColumn("class_weight", class_weight(totals))
    return out.select(*SILVER_COLUMNS, *[c for c in keep if c not in SILVER_COLUMNS])


SILVER_FEATURE_COLUMNS = ("txn_id", "Time", "hour_of_day", "day_number", "is_night", "Amount",
                          "amount_log", "is_small_amount", "is_large_amount", *V_COLUMNS, "Class")


def filter_class(df: DataFrame, label: int, predicted: float | None = None, label_col: str = "Class",
                 prediction_col: str = "prediction") -> DataFrame:
    """Rows with the given label, and with the given prediction too when one is passed.
    On the label-partitioned silver layer the label filter prunes to one folder."""
    cond = F.col(label_col) == F.lit(label)
    if predicted is not None:
        cond = cond & (F.col(prediction_col) == F.lit(predicted))
    return df.where(cond)
