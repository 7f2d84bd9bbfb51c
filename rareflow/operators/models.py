"""Model features, scaling, the two classifiers, and their explanations.

Features are packed from silver columns in a fixed order and standardised with means and
sample deviations fitted in one aggregate pass. Both classifiers are MLlib estimators
weighted by the silver class weight, so training runs distributed on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    LogisticRegression, LogisticRegressionModel, RandomForestClassificationModel, RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rareflow.config import FEATURE_COLUMNS, ModelConfig
from rareflow.operators.quality import invalid_reason

_DEFAULT = ModelConfig()

#: Most training rows of a partition. While a forest grows, a task reads several KB for each of its rows.
TASK_ROWS = 100_000


def raw_features() -> Column:
    """The 33 model features as an array of doubles, in FEATURE_COLUMNS order."""
    return F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS])


def feature_vectors(silver: DataFrame, keep: tuple[str, ...] = ("txn_id", "Class", "class_weight")) -> DataFrame:
    """Usable silver rows (no invalid reason) with their packed features."""
    usable = silver.where(invalid_reason().isNull())
    return usable.select(*keep, raw_features().alias("features"))


@dataclass(frozen=True)
class FeatureScaler:
    """Per-feature means and sample deviations fitted on a set of rows."""

    means: tuple[float, ...]
    stds: tuple[float, ...]

    def column(self, source: Column | None = None) -> Column:
        """The standardised feature array: (x - mean) / sd, or 0 where sd is 0 or undefined.

        From the raw feature columns by default, or from a packed array column.
        """
        out = []
        for j, name in enumerate(FEATURE_COLUMNS):
            x = F.col(name).cast("double") if source is None else source[j]
            m, s = self.means[j], self.stds[j]
            out.append(F.lit(0.0) if not s else (x - F.lit(m)) / F.lit(s))
        return F.array(*out)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(name, float(m), float(s) if s is not None else None)
                for name, m, s in zip(FEATURE_COLUMNS, self.means, self.stds)]
        return spark.createDataFrame(rows, "feature string, mean double, stddev double")


def fit_scaler(vectors: DataFrame, column: str = "features") -> FeatureScaler:
    """Means and sample standard deviations of every feature position, unweighted, in one
    aggregate pass; only the 66 numbers reach the driver."""
    f = F.col(column)
    n = len(FEATURE_COLUMNS)
    row = vectors.agg(*[F.avg(f[j]).alias(f"m{j}") for j in range(n)],
                      *[F.stddev_samp(f[j]).alias(f"s{j}") for j in range(n)]).first()
    means = tuple(row[f"m{j}"] for j in range(n))
    stds = tuple(row[f"s{j}"] for j in range(n))
    return FeatureScaler(means, stds)


def fit_scaler_with_exclusions(silver: DataFrame) -> tuple[FeatureScaler, int]:
    """Fit the scaler over the usable silver rows and count the unusable ones, in the same
    single aggregate pass."""
    usable = invalid_reason().isNull()
    cols = [F.when(usable, F.col(c).cast("double")) for c in FEATURE_COLUMNS]
    n = len(FEATURE_COLUMNS)
    row = silver.agg(F.count_if(~usable).alias("excluded"),
                     *[F.avg(c).alias(f"m{j}") for j, c in enumerate(cols)],
                     *[F.stddev_samp(c).alias(f"s{j}") for j, c in enumerate(cols)]).first()
    scaler = FeatureScaler(tuple(row[f"m{j}"] for j in range(n)), tuple(row[f"s{j}"] for j in range(n)))
    return scaler, int(row["excluded"])


def standardize(vectors: DataFrame, scaler: FeatureScaler, column: str = "features") -> DataFrame:
    """Replace the packed features with their standardised values."""
    return vectors.withColumn(column, scaler.column(F.col(column)))


def _ml_frame(df: DataFrame, column: str = "features") -> DataFrame:
    return df.withColumns({"_fvec": array_to_vector(F.col(column)), "_label": F.col("Class").cast("double")})


def spread(train: DataFrame, most: int = TASK_ROWS) -> DataFrame:
    """Training rows in partitions of about `most` rows if any partition has more, else as they are.

    A solver reads a whole partition per task in each of its passes, and files of rows that
    compress well make large partitions. Rows are sorted within their new partitions, so that a
    forest's bootstrap draws the same ones in every run.
    """
    sizes = train.groupBy(F.spark_partition_id().alias("part")).count().agg(F.max("count"), F.sum("count")).first()
    if (sizes[0] or 0) <= most:
        return train
    return train.repartition(math.ceil(sizes[1] / most)).sortWithinPartitions("txn_id", "Class")


def logistic_estimator(cfg: ModelConfig = _DEFAULT, max_iter: int | None = None, tol: float = 1e-6,
                       standardization: bool = True) -> LogisticRegression:
    return LogisticRegression(featuresCol="_fvec", labelCol="_label", weightCol="class_weight",
                              maxIter=max_iter or cfg.lr_max_iter, regParam=cfg.lr_reg, elasticNetParam=0.0,
                              fitIntercept=True, tol=tol, standardization=standardization, threshold=0.5)


def fit_logistic(train: DataFrame, cfg: ModelConfig = _DEFAULT, **kw) -> LogisticRegressionModel:
    """Class-weighted L2 logistic regression with an intercept."""
    return logistic_estimator(cfg, **kw).fit(_ml_frame(train))


def fit_forest(train: DataFrame, cfg: ModelConfig = _DEFAULT) -> RandomForestClassificationModel:
    """Class-weighted random forest: Gini impurity, bootstrap, seeded.

    A larger node-split budget per pass and cached node ids cut the passes over the
    training rows; they change how the trees are grown, not which trees come out.
    """
    rf = RandomForestClassifier(featuresCol="_fvec", labelCol="_label", weightCol="class_weight",
                                numTrees=cfg.rf_trees, maxDepth=cfg.rf_depth, maxBins=cfg.rf_bins,
                                impurity="gini", bootstrap=True, seed=cfg.seed,
                                maxMemoryInMB=1024, cacheNodeIds=True)
    return rf.fit(_ml_frame(train))


def score(model, rows: DataFrame, keep: tuple[str, ...] = ("txn_id", "Class")) -> DataFrame:
    """Score rows: raw_score (the fraud margin or vote), probability of fraud, and
    prediction 1.0 when that probability exceeds 0.5."""
    out = model.transform(_ml_frame(rows))
    prob = vector_to_array(F.col(model.getProbabilityCol()))[1]
    raw = vector_to_array(F.col(model.getRawPredictionCol()))[1]
    return out.select(*keep, raw.alias("raw_score"), prob.alias("probability"),
                      F.when(prob > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"))


def coefficients(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """One row per feature, in feature order, plus 'intercept': (term, coefficient)."""
    rows = [(name, float(c)) for name, c in zip(FEATURE_COLUMNS, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def alert_reasons(rows: DataFrame, model: LogisticRegressionModel, most: int = 3) -> DataFrame:
    """Why rows were flagged: for each row with a fraud probability above 0.5, the `most` features
    that pushed its score up most (txn_id, Class, probability, rank, feature, contribution).

    A feature contributes its coefficient times its standardised value; equal contributions
    rank in feature order. Features are ranked within the row, so nothing is shuffled.
    """
    weights = F.array(*[F.lit(float(c)) for c in model.coefficients.toArray()])
    names = F.array(*[F.lit(c) for c in FEATURE_COLUMNS])
    pushed = rows.select("txn_id", "Class", F.zip_with("features", weights, lambda x, w: x * w).alias("pushed"))
    margin = F.aggregate("pushed", F.lit(float(model.intercept)), lambda total, x: total + x)
    alerts = pushed.withColumn("probability", 1 / (1 + F.exp(-margin))).where("probability > 0.5")
    order = F.slice(F.array_sort(F.transform("pushed", lambda x, k: F.struct((-x).alias("down"), k.alias("k")))), 1, most)
    return alerts.select("txn_id", "Class", "probability", F.posexplode(order).alias("rank", "top")).select(
        "txn_id", "Class", "probability", (F.col("rank") + 1).alias("rank"), F.get(names, F.col("top.k")).alias("feature"),
        (-F.col("top.down")).alias("contribution"))


def importances(spark: SparkSession, model: RandomForestClassificationModel) -> DataFrame:
    """The forest's impurity importances per feature (they sum to 1), highest first."""
    values = model.featureImportances.toArray()
    rows = [(name, float(v)) for name, v in zip(FEATURE_COLUMNS, values)]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(F.desc("importance"), "feature")


def top_features(importance: DataFrame, k: int = 15) -> DataFrame:
    """The k most important features (ties broken by name), tagged 'PCA' when the name
    contains an upper-case V, else 'engineered'."""
    family = F.when(F.col("feature").contains("V"), F.lit("PCA")).otherwise(F.lit("engineered"))
    return (importance.orderBy(F.desc("importance"), F.asc("feature")).limit(k)
            .select("feature", "importance", family.alias("family")))
