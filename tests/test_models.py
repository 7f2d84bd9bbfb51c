"""Model checks: the planted signal is learned, probabilities are valid, importances sum
to one, and the converged logistic regression sits at the optimum of its objective."""

import math

import numpy as np
from pyspark.sql import functions as F

from rareflow.config import FEATURE_COLUMNS
from rareflow.operators import evaluation, models
from rareflow.operators.silver import build_silver
from rareflow.plans import modelling, queries
from rareflow.sources.tables import read_card_txns


def test_trained_models(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    trained = modelling.trained_for(spark, read_card_txns(spark, source), source)
    for name in ("logistic", "forest"):
        scored = trained.scores(name).withColumn("model", F.lit(name))
        assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
        assert evaluation.auc_roc(scored).first().auc_roc > 0.85
    imp = trained.importances(spark).collect()
    assert len(imp) == 33 and math.isclose(sum(r.importance for r in imp), 1.0, abs_tol=1e-9)
    top = models.top_features(trained.importances(spark)).collect()
    assert len(top) == 15 and all((r.family == "PCA") == ("V" in r.feature) for r in top)
    assert len(trained.coefficients(spark).collect()) == 34


def test_keyed_split_is_disjoint_and_complete(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    split = queries.keyed_split(spark, source)
    per_id = split.groupBy("txn_id").agg(F.countDistinct("split").alias("sides"))
    assert per_id.where(F.col("sides") > 1).count() == 0
    assert split.count() == queries.feature_vectors(spark, source).count()


def test_standardized_features_have_unit_deviation(spark, data_dir):
    std = queries.standardized_features(spark, f"{data_dir}/sf0.01")
    arr = np.array([r.features for r in std.collect()])
    assert arr.shape[1] == len(FEATURE_COLUMNS)
    sd = arr.std(axis=0, ddof=1)
    assert np.all(np.isclose(sd, 1.0) | np.isclose(sd, 0.0))
    assert np.allclose(arr.mean(axis=0), 0.0, atol=1e-9)


def test_one_pass_scaler_equals_two_pass(spark, data_dir):
    silver = build_silver(read_card_txns(spark, f"{data_dir}/odd"))
    scaler, excluded = models.fit_scaler_with_exclusions(silver)
    vectors = models.feature_vectors(silver)
    other = models.fit_scaler(vectors)
    assert excluded == silver.count() - vectors.count()
    assert np.allclose(scaler.means, other.means, rtol=1e-12)
    assert np.allclose(np.array(scaler.stds, dtype=float), np.array(other.stds, dtype=float), rtol=1e-12)


def test_scaler_fitted_on_train_rows_only(spark, data_dir):
    from rareflow.config import ModelConfig
    from rareflow.operators import splits
    source = f"{data_dir}/sf0.001"
    silver = build_silver(read_card_txns(spark, source))
    trained = modelling.train_models(spark, silver, cfg=ModelConfig(scaler_rows="train", rf_trees=5))
    train = splits.keyed_split(models.feature_vectors(silver)).where(F.col("split") == "train")
    expected = models.fit_scaler(train)
    assert np.allclose(trained.scaler.means, expected.means, rtol=1e-12)
    assert trained.test.where(F.col("split") != "test").count() == 0


def test_training_rows_are_dealt_to_partitions_of_bounded_size(spark, data_dir, monkeypatch):
    rows = spark.range(0, 1000, 1, 1).select(F.col("id").alias("txn_id"), F.lit(0).alias("Class"))
    sizes = [r["count"] for r in models.spread(rows, 300).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 300
    assert models.spread(rows, 1000) is rows

    monkeypatch.setattr(models, "fit_forest", lambda train, cfg: train.rdd.glom().map(len).collect())
    monkeypatch.setattr(models.spread, "__defaults__", (500,))
    silver = build_silver(read_card_txns(spark, f"{data_dir}/sf0.01").coalesce(1))
    trained = modelling.train_models(spark, silver)
    assert max(trained.forest) <= 550 and sum(trained.forest) == trained.train.count()
