"""Distribution shifts, anomaly distances and paired AUC differences against plain NumPy."""

import numpy as np
import pytest

from rareflow.operators.drift import ANOMALY_FEATURES, SHIFT_FEATURES, anomaly_scores
from rareflow.operators.quality import valid_transactions
from rareflow.operators.silver import with_features
from rareflow.plans import queries
from rareflow.sources.tables import read_card_txns


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feature_shift(spark, data_dir, folder):
    txns = read_card_txns(spark, f"{data_dir}/{folder}").toPandas()
    found = {(r.comparison, r.feature): r for r in queries.feature_shift(spark, f"{data_dir}/{folder}").collect()}
    assert len(found) == 2 * len(SHIFT_FEATURES)
    groups = {"day": (txns.Time < 86400, txns.Time >= 86400), "label": (txns.Class == 0, txns.Class == 1)}
    for (comparison, feature), row in found.items():
        a, b = (np.sort(txns[feature][g].dropna().to_numpy()) for g in groups[comparison])
        assert (row.n_first, row.n_second) == (len(a), len(b))
        if not len(a) or not len(b):
            assert row.distance is None
            continue
        x = np.concatenate([a, b])
        far = np.abs(np.searchsorted(a, x, "right") / len(a) - np.searchsorted(b, x, "right") / len(b)).max()
        assert row.distance == pytest.approx(far, abs=1e-12)


def test_anomaly_scores(spark, data_dir):
    txns = read_card_txns(spark, f"{data_dir}/sf0.01")
    rows = with_features(valid_transactions(txns)).toPandas()
    x = rows[list(ANOMALY_FEATURES)].to_numpy()
    legit = x[rows.Class == 0]
    away = x - legit.mean(axis=0)
    expected = np.sqrt((away @ np.linalg.inv(np.cov(legit.T)) * away).sum(axis=1))
    found = anomaly_scores(txns).toPandas()
    assert np.allclose(np.sort(found.distance), np.sort(expected), rtol=1e-8)
    assert (found.distance[found.Class == 0] ** 2).sum() == pytest.approx(x.shape[1] * (len(legit) - 1))
    assert found.groupby(["txn_id"]).distance.nunique().max() == 1


def test_anomaly_scores_without_an_inverse(spark, data_dir):
    txns = read_card_txns(spark, f"{data_dir}/sf0.001")
    for broken in (txns.withColumn("V2", txns.V1 * 2), txns.withColumn("V2", txns.V2 * 0), txns.limit(20)):
        out = anomaly_scores(broken)
        assert out.where("distance is not null").count() == 0
        assert out.count() == valid_transactions(broken).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_auc_difference(spark, data_dir, folder):
    scores = spark.read.parquet(f"{data_dir}/{folder}/model_scores.parquet").toPandas()
    last = scores.sort_values(["scored_at", "raw_score", "Class"]).drop_duplicates(["model", "txn_id"], keep="last")
    both = last[last.model == "forest"].merge(last[last.model == "logistic"], on="txn_id")
    positive, negative = both[both.Class_x == 1], both[both.Class_x == 0]
    wins = [np.sign(np.subtract.outer(positive[c].to_numpy(), negative[c].to_numpy())) / 2 + 0.5
            for c in ("raw_score_x", "raw_score_y")]
    row, = queries.auc_difference(spark, f"{data_dir}/{folder}").collect()
    assert (row.model_a, row.model_b, row.positives, row.negatives) == ("forest", "logistic", len(positive), len(negative))
    if len(positive) and len(negative):
        assert (row.auc_a, row.auc_b) == pytest.approx([w.mean() for w in wins])
    if min(len(positive), len(negative)) > 1:
        gap = wins[0] - wins[1]
        error = np.sqrt(sum(gap.mean(axis=k).var(ddof=1) / gap.shape[1 - k] for k in (0, 1)))
        assert row.std_error == pytest.approx(error)
        assert (row.low, row.high) == pytest.approx((row.difference - 1.96 * error, row.difference + 1.96 * error))
    else:
        assert row.std_error is None


def test_next_day_backtest(spark, data_dir):
    txns = valid_transactions(read_card_txns(spark, f"{data_dir}/sf0.01"))
    rows = queries.next_day_backtest(spark, f"{data_dir}/sf0.01").collect()
    assert sorted(r.model for r in rows) == ["forest", "logistic"]
    for r in rows:
        assert r.train_rows == txns.where("Time < 86400").count() and r.test_rows == txns.where("Time >= 86400").count()
        assert r.auc_roc is None or r.auc_roc > 0.8
