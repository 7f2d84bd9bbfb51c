"""Training and scoring job: usable silver rows -> features -> scaler -> keyed split ->
logistic regression and random forest -> test-side scores, importances, coefficients.

The scaler is fitted over all usable rows, as the project's job does; the class weight is
the silver one. Fitted results are kept per session and input, so the reports that share
one training run (scores, importances, coefficients, comparison) fit the models once.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareflow.config import SECONDS_PER_DAY, ModelConfig
from rareflow.operators import evaluation, models, splits
from rareflow.operators.quality import valid_transactions
from rareflow.operators.silver import build_silver
from rareflow.sources import layers
from rareflow.sources.lake import checkpoint_root

log = logging.getLogger(__name__)

_DEFAULT = ModelConfig()


@dataclass
class TrainedModels:
    """One training run. Each model is fitted when it is first asked for."""

    scaler: models.FeatureScaler
    train: DataFrame
    test: DataFrame
    cfg: ModelConfig = field(default_factory=ModelConfig)

    def _fitted(self, fit):
        """`fit` on the train rows, persisted while its solver iterates over them."""
        rows = models.spread(self.train).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return fit(rows, self.cfg)
        finally:
            rows.unpersist()

    @cached_property
    def logistic(self):
        return self._fitted(models.fit_logistic)

    @cached_property
    def forest(self):
        return self._fitted(models.fit_forest)

    def scores(self, which: str, keep: tuple[str, ...] = ("txn_id", "Class")) -> DataFrame:
        """Test-side scores of 'logistic' or 'forest': the `keep` columns, raw_score,
        probability, prediction."""
        model = self.forest if which == "forest" else self.logistic
        return models.score(model, self.test, keep)

    def importances(self, spark: SparkSession) -> DataFrame:
        return models.importances(spark, self.forest)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        return models.coefficients(spark, self.logistic)


# Silver columns carried next to the features, for the gold predictions table.
PREDICTION_COLUMNS = ("txn_id", "Time", "hour_of_day", "day_number", "is_night", "Amount", "amount_log",
                      "is_small_amount", "Class")


def standardized_vectors(silver: DataFrame, keep: tuple[str, ...] = ("txn_id", "Class", "class_weight")
                         ) -> tuple[models.FeatureScaler, DataFrame]:
    """Fit the scaler on the usable rows and return it with their standardised vectors."""
    vectors = models.feature_vectors(silver, keep)
    scaler = models.fit_scaler(vectors)
    return scaler, models.standardize(vectors, scaler)


def split_vectors(silver: DataFrame, cfg: ModelConfig = _DEFAULT):
    """Scaler, and standardised usable rows with their keyed split side."""
    scaler, std = standardized_vectors(silver, (*PREDICTION_COLUMNS, "class_weight"))
    return scaler, splits.keyed_split(std, seed=cfg.seed, train_percent=cfg.train_percent)


def train_models(spark: SparkSession, silver: DataFrame, lake: str | None = None,
                 cfg: ModelConfig = _DEFAULT) -> TrainedModels:
    """Fit the scaler and split the rows; the classifiers are fitted on the train side on first
    use, and the test side is kept for scoring. The keyed split is deterministic, so a lost
    partition recomputes to the same rows."""
    if cfg.scaler_rows not in ("all", "train"):
        raise ValueError(f"scaler_rows must be 'all' or 'train', not {cfg.scaler_rows!r}")
    sided = splits.keyed_split(silver, seed=cfg.seed, train_percent=cfg.train_percent)
    fit_on = sided if cfg.scaler_rows == "all" else sided.where(F.col("split") == "train")
    scaler, excluded = models.fit_scaler_with_exclusions(fit_on)
    log.info("rows excluded from modelling (%s rows): %d", cfg.scaler_rows, excluded)
    vectors = models.feature_vectors(sided, (*PREDICTION_COLUMNS, "class_weight", "split"))
    rows = models.standardize(vectors, scaler)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    if lake is not None:
        layers.write_gold({"feature_scaler": scaler.to_frame(spark)}, lake)
    return TrainedModels(scaler, train, test, cfg)


def write_predictions(spark: SparkSession, trained: TrainedModels, lake: str, at=None) -> str:
    """Overwrite gold predictions with the forest's test-side scores and their time and
    amount features; returns the table path."""
    scored = trained.scores("forest", PREDICTION_COLUMNS)
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    out = scored.select(*PREDICTION_COLUMNS, "prediction", "probability",
                        F.col("prediction").cast("int").alias("predicted_fraud"), stamp.alias("scored_at"))
    return layers.write_gold({"predictions": out}, lake)["predictions"]


def compare_trained(trained: TrainedModels) -> DataFrame:
    """Both models on the test side: AUC and frequency-weighted metrics per model. Rows are
    scored once and stored, as several aggregates read the scores."""
    checkpoint_root(trained.test.sparkSession)
    both = (trained.scores("logistic").withColumn("model", F.lit("logistic"))
            .unionByName(trained.scores("forest").withColumn("model", F.lit("forest"))))
    return evaluation.compare_models(evaluation.distinct_scores(both).checkpoint())


def next_day_backtest(txns: DataFrame, cfg: ModelConfig = _DEFAULT) -> DataFrame:
    """Both models trained on the first day's usable rows and tested on all later ones: per
    model the row counts, AUC, and precision and recall of the fraud label (NULL if the first
    day lacks a label). Scaling and class weights are fitted on the training rows only."""
    spark = txns.sparkSession
    checkpoint_root(spark)
    usable = valid_transactions(txns)
    first_day = F.col("Time") < SECONDS_PER_DAY
    n = usable.agg(*[F.count_if(c).alias(name) for name, c in {
        "train": first_day, "train_0": first_day & (F.col("Class") == 0), "train_1": first_day & (F.col("Class") == 1),
        "test": ~first_day, "test_1": ~first_day & (F.col("Class") == 1)}.items()]).first()
    counts = spark.createDataFrame([(name, n.train, n.test, n.test_1) for name in ("forest", "logistic")],
                                   "model string, train_rows bigint, test_rows bigint, test_frauds bigint")
    if not n.train_0 or not n.train_1:
        return counts.select("*", *[F.lit(None).cast("double").alias(c) for c in ("auc_roc", "precision", "recall")])
    train = models.feature_vectors(build_silver(usable.where(first_day)))
    test = models.feature_vectors(build_silver(usable.where(~first_day)))
    scaler = models.fit_scaler(train)
    rows = models.spread(models.standardize(train, scaler)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = {"forest": models.fit_forest(rows, cfg),
                  "logistic": models.fit_logistic(rows, cfg, max_iter=1000, tol=1e-12, standardization=False)}
    finally:
        rows.unpersist()
    asked = models.standardize(test, scaler)
    forest, logistic = (models.score(m, asked).withColumn("model", F.lit(name)) for name, m in fitted.items())
    scored = forest.unionByName(logistic).checkpoint()
    metrics = evaluation.minority_metrics(scored).select("model", "precision", "recall")
    return counts.join(evaluation.auc_roc(scored), "model", "left").join(metrics, "model", "left")


_TRAINED: dict[tuple, TrainedModels] = {}


def input_state(txns: DataFrame) -> tuple[int, int]:
    """Number and hash of a table's files with their sizes and times of change."""
    files = F.xxhash64(*[f"_metadata.{x}" for x in ("file_path", "file_size", "file_modification_time")])
    return tuple(txns.select(files.alias("f")).distinct().agg(F.count("*"), F.bit_xor("f")).first())


def trained_for(spark: SparkSession, txns: DataFrame, source: str, cfg: ModelConfig = _DEFAULT) -> TrainedModels:
    """Models trained on one input folder, fitted once per session and state of its files."""
    key = (spark.sparkContext.applicationId, source, *input_state(txns), cfg)
    if key not in _TRAINED:
        _TRAINED[key] = train_models(spark, build_silver(txns), None, cfg)
    return _TRAINED[key]


def forget_trained() -> None:
    """Drop the models kept by `trained_for`, so the next call trains again."""
    _TRAINED.clear()
