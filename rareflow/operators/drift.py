"""How far features move between days and labels, and how unusual single transactions are."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareflow.config import SECONDS_PER_DAY, V_COLUMNS
from rareflow.operators import windows
from rareflow.operators.quality import valid_transactions
from rareflow.operators.silver import with_features

SHIFT_FEATURES = (*V_COLUMNS, "Amount")
ANOMALY_FEATURES = (*V_COLUMNS, "amount_log")
#: A correlation matrix with a smaller eigenvalue than this counts as having no inverse.
SINGULAR = 1e-10


def feature_shift(df: DataFrame) -> DataFrame:
    """Per comparison ('day': the first day against later ones; 'label': 0 against 1) and
    feature: rows used of both groups and the largest distance between their cumulative
    distributions (Kolmogorov-Smirnov), NULL if a group is empty.

    Rows are counted per distinct value first, so a hot amount is one row, and one set of
    distributed running counts serves both comparisons.
    """
    time, label = F.col("Time"), F.col("Class")
    member = {"day_first": time < SECONDS_PER_DAY, "day_second": (time >= SECONDS_PER_DAY) & ~F.isnan(time),
              "label_first": label == 0, "label_second": label == 1}
    flags = df.select(*[F.when(c, 1).otherwise(0).alias(name) for name, c in member.items()], *SHIFT_FEATURES)
    values = flags.unpivot(list(member), list(SHIFT_FEATURES), "feature", "value").where(
        F.col("value").isNotNull() & ~F.isnan("value"))
    counts = values.groupBy("feature", "value").agg(*[F.sum(m).alias(m) for m in member])
    upto = windows.running_totals(counts, ["value"], list(member), by=["feature"], names=[f"upto_{m}" for m in member])
    totals = upto.groupBy("feature").agg(*[F.sum(m).alias(f"n_{m}") for m in member])
    share = lambda m: F.try_divide(F.col(f"upto_{m}"), F.col(f"n_{m}"))
    far = upto.join(F.broadcast(totals), "feature").groupBy("feature").agg(  # a row per feature
        *[F.first(f"n_{m}").alias(f"n_{m}") for m in member],
        *[F.max(F.abs(share(f"{c}_first") - share(f"{c}_second"))).alias(c) for c in ("day", "label")])
    both = F.explode(F.array(*[F.struct(
        F.lit(c).alias("comparison"), F.col(f"n_{c}_first").alias("n_first"), F.col(f"n_{c}_second").alias("n_second"),
        F.col(c).alias("distance")) for c in ("day", "label")])).alias("x")
    names = df.sparkSession.createDataFrame(
        [(c, f) for c in ("day", "label") for f in SHIFT_FEATURES], "comparison string, feature string")
    return names.join(far.select("feature", both).select("feature", "x.*"), ["comparison", "feature"], "left").select(
        "comparison", "feature", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_first", "n_second")],
        "distance")


def _products(batches):
    """Sums of the products of all pairs of features, one set per task."""
    total = 0.0
    for pdf in batches:
        if len(pdf):
            z = np.stack(pdf["z"].to_numpy())
            total = total + z.T @ z
    if np.ndim(total):
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})


def anomaly_scores(txns: DataFrame) -> DataFrame:
    """Usable rows with their Mahalanobis distance from the legitimate ones: txn_id, Class,
    distance (NULL for all if the features of legitimate rows have no invertible covariance).

    Features are standardised first, so their scale changes neither distances nor precision.
    Only the means, deviations and the feature-by-feature matrix reach the driver.
    """
    k = len(ANOMALY_FEATURES)
    rows = with_features(valid_transactions(txns)).select("txn_id", "Class", *ANOMALY_FEATURES)
    legit = F.col("Class") == 0
    m = rows.where(legit).agg(
        F.count("*").alias("n"), *[F.avg(c).alias(f"m{j}") for j, c in enumerate(ANOMALY_FEATURES)],
        *[F.stddev_samp(c).alias(f"s{j}") for j, c in enumerate(ANOMALY_FEATURES)]).first()
    unknown = rows.select("txn_id", "Class", F.lit(None).cast("double").alias("distance"))
    if m["n"] <= k or not all(m[f"s{j}"] and math.isfinite(m[f"s{j}"]) for j in range(k)):
        return unknown
    z = F.array(*[(F.col(c) - m[f"m{j}"]) / m[f"s{j}"] for j, c in enumerate(ANOMALY_FEATURES)])
    scaled = rows.select("txn_id", "Class", z.alias("z"))
    sums = (scaled.where(legit).select("z").mapInPandas(_products, "place int, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toPandas())  # k * k rows
    values, axes = np.linalg.eigh(sums["value"].to_numpy().reshape(k, k) / (m["n"] - 1))
    if values[0] < SINGULAR:
        return unknown
    white = axes / np.sqrt(values)

    def measure(batches):
        for pdf in batches:
            if len(pdf):
                x = np.stack(pdf["z"].to_numpy())
                # Feature by feature, so that equal rows get equal sums wherever they stand.
                far = sum(x[:, j, None] * white[j] for j in range(k))
                yield pd.DataFrame({"txn_id": pdf["txn_id"], "Class": pdf["Class"],
                                    "distance": np.sqrt((far * far).sum(axis=1))})

    return scaled.mapInPandas(measure, "txn_id bigint, Class int, distance double")
