"""Metrics on hand-made scored rows, brute-force AUC, and MLlib's evaluators."""

import itertools
import math
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from rareflow.operators import evaluation

SCHEMA = "model string, txn_id long, Class int, raw_score double, probability double, prediction double"


def cells(spark, tn, fp, fn, tp, model="m"):
    rows, i = [], 0
    for label, pred, n in ((0, 0.0, tn), (0, 1.0, fp), (1, 0.0, fn), (1, 1.0, tp)):
        for _ in range(n):
            i += 1
            rows.append((model, i, label, float(i), 0.9 if pred else 0.1, pred))
    return spark.createDataFrame(rows, SCHEMA)


def test_weighted_and_minority_metrics(spark):
    df = cells(spark, 1676, 282, 3, 39)
    w = evaluation.weighted_metrics(df).first()
    assert math.isclose(w.recall, 0.8575, abs_tol=1e-9)
    assert math.isclose(w.f1, 0.906797, abs_tol=1e-6)
    m = evaluation.minority_metrics(df).first()
    assert math.isclose(m.recall, 39 / 42, abs_tol=1e-9)
    assert math.isclose(m.accuracy, 0.8575, abs_tol=1e-9)
    assert math.isclose(m.baseline_accuracy, 1958 / 2000, abs_tol=1e-9)
    scored = df.drop("probability").withColumn("label", F.col("Class").cast("double"))
    for metric, ours in (("weightedPrecision", w.precision), ("weightedRecall", w.recall), ("f1", w.f1)):
        mllib = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                                  metricName=metric).evaluate(scored)
        assert math.isclose(ours, mllib, abs_tol=1e-9)


def test_empty_cell(spark):
    df = cells(spark, 5, 0, 2, 3)
    assert evaluation.confusion_matrix(df).count() == 3
    grid = {r.cell: r["count"] for r in evaluation.confusion_grid(df).collect()}
    assert grid == {"TN": 5, "FP": 0, "FN": 2, "TP": 3}
    counts = evaluation.confusion_counts(df).first()
    assert (counts.tp, counts.tn, counts.fp, counts.fn, counts.total_frauds) == (3, 5, 0, 2, 5)


def test_minority_metrics_null_when_undefined(spark):
    m = evaluation.minority_metrics(cells(spark, 5, 0, 2, 0)).first()
    assert m.precision is None and m.recall == 0.0 and m.f1 is None


def test_auc_matches_pairs_and_mllib(spark):
    rnd = random.Random(3)
    rows = []
    for model in ("a", "b"):
        for i in range(400):
            label = 1 if rnd.random() < 0.1 else 0
            s = round(rnd.gauss(label * 1.5, 1.0), 1)  # rounded so scores tie
            rows.append((model, i, label, s, 1 / (1 + math.exp(-s)), 1.0 if s > 0 else 0.0))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.model: r.auc_roc for r in evaluation.auc_roc(df).collect()}
    for model in ("a", "b"):
        pos = [r[3] for r in rows if r[0] == model and r[2] == 1]
        neg = [r[3] for r in rows if r[0] == model and r[2] == 0]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
        assert math.isclose(got[model], wins / (len(pos) * len(neg)), abs_tol=1e-12)
        one = df.where(F.col("model") == model).withColumn("label", F.col("Class").cast("double"))
        exact = BinaryClassificationEvaluator(rawPredictionCol="raw_score", labelCol="label",
                                              numBins=0).evaluate(one)
        assert math.isclose(got[model], exact, abs_tol=1e-9)
    binned = {r.model: r.auc_roc for r in evaluation.auc_roc_binned(df).collect()}
    assert all(abs(binned[m] - got[m]) < 0.01 for m in got)


def test_auc_null_without_positives(spark):
    df = cells(spark, 4, 1, 0, 0)
    assert evaluation.auc_roc(df).first().auc_roc is None


def test_curves_brute_force(spark):
    rows = [("m", i, c, s, s / 10, 0.0) for i, (c, s) in enumerate(
        [(1, 9.0), (0, 9.0), (1, 7.0), (0, 5.0), (0, 5.0), (1, 3.0), (0, 1.0)])]
    df = spark.createDataFrame(rows, SCHEMA)
    roc = {r.threshold: (r.tpr, r.fpr) for r in evaluation.roc_curve(df).collect()}
    for t, (tpr, fpr) in roc.items():
        assert math.isclose(tpr, sum(1 for r in rows if r[2] == 1 and r[3] >= t) / 3)
        assert math.isclose(fpr, sum(1 for r in rows if r[2] == 0 and r[3] >= t) / 4)
    assert len(roc) == 5
    pr = {r.threshold: (r.tp, r.fp) for r in evaluation.precision_recall_curve(df).collect()}
    assert pr[0.5] == (2, 3)


def test_lift_deciles(spark):
    rows = [("m", i, 1 if i < 3 else 0, float(100 - i), 0.5, 0.0) for i in range(23)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = evaluation.score_lift_deciles(df).collect()
    assert [r.rows for r in out] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    assert out[0].frauds == 3 and out[0].capture == 1.0
