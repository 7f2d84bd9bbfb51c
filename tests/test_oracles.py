"""Every query with a SQL statement of its result is compared with DuckDB running that SQL
over the same tables: the regular tables and the copy with NULLs and repeated rows."""

import pytest

from rareflow.operators import evaluation, imbalance, kpis, profile, quality, splits
from rareflow.plans import queries as q

from helpers import duck, duck_rows, rows_of

CASES = [
    (q.hourly_fraud, kpis.HOURLY_FRAUD_SQL),
    (q.fraud_summary, kpis.FRAUD_SUMMARY_SQL),
    (q.daily_fraud, kpis.DAILY_FRAUD_SQL),
    (q.daily_fraud_uncapped, kpis.DAILY_FRAUD_UNCAPPED_SQL),
    (q.amount_buckets, kpis.AMOUNT_BUCKETS_SQL),
    (q.night_vs_day, kpis.NIGHT_VS_DAY_SQL),
    (q.cumulative_fraud, kpis.CUMULATIVE_FRAUD_SQL),
    (q.chronological_cumulative_fraud, kpis.CHRONOLOGICAL_CUMULATIVE_FRAUD_SQL),
    (q.top_frauds, kpis.TOP_FRAUDS_SQL),
    (q.rate_by_day_hour, kpis.RATE_BY_DAY_HOUR_SQL),
    (q.band_by_period_rates, kpis.BAND_BY_PERIOD_RATES_SQL),
    (q.peak_risk_bucket, kpis.PEAK_RISK_BUCKET_SQL),
    (q.amount_ntiles, kpis.AMOUNT_NTILES_SQL),
    (q.class_counts, profile.CLASS_COUNTS_SQL),
    (q.class_distribution, profile.CLASS_DISTRIBUTION_SQL),
    (q.amount_stats, profile.AMOUNT_STATS_SQL),
    (q.elapsed_hour_counts, profile.ELAPSED_HOUR_COUNTS_SQL),
    (q.table_shape, profile.TABLE_SHAPE_SQL),
    (q.preview_transactions, profile.PREVIEW_TRANSACTIONS_SQL),
    (q.feature_means, profile.FEATURE_MEANS_SQL),
    (q.class_weights, imbalance.CLASS_WEIGHTS_SQL),
    (q.oversample_ratio, imbalance.OVERSAMPLE_RATIO_SQL),
    (q.balanced_class_counts, imbalance.BALANCED_CLASS_COUNTS_SQL),
    (q.duplicate_report, quality.DUPLICATE_REPORT_SQL),
    (q.invalid_transactions, quality.INVALID_TRANSACTIONS_SQL),
    (q.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (q.confusion_counts, evaluation.CONFUSION_COUNTS_SQL),
    (q.confusion_grid, evaluation.CONFUSION_GRID_SQL),
    (q.minority_metrics, evaluation.MINORITY_METRICS_SQL),
    (q.weighted_metrics, evaluation.WEIGHTED_METRICS_SQL),
    (q.auc_roc, evaluation.AUC_ROC_SQL),
    (q.roc_curve, evaluation.ROC_CURVE_SQL),
    (q.precision_recall_curve, evaluation.PRECISION_RECALL_CURVE_SQL),
    (q.score_lift_deciles, evaluation.SCORE_LIFT_DECILES_SQL),
    (q.compare_scored_models, evaluation.COMPARE_SCORED_MODELS_SQL),
    (q.keyed_split, splits.KEYED_SPLIT_SQL),
    (q.stratified_split, splits.STRATIFIED_SPLIT_SQL),
    (q.split_balance, splits.SPLIT_BALANCE_SQL),
    (q.probability_calibration, evaluation.PROBABILITY_CALIBRATION_SQL),
    (q.hourly_rate_interval, kpis.HOURLY_RATE_INTERVAL_SQL),
    (q.model_auc_by_day, evaluation.MODEL_AUC_BY_DAY_SQL),
    (q.threshold_cost, evaluation.THRESHOLD_COST_SQL),
    (q.amount_decile_by_period, kpis.AMOUNT_DECILE_BY_PERIOD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_dir, folder, fn, sql):
    source = f"{data_dir}/{folder}"
    con = duck(source)
    cols, expected = duck_rows(con, sql)
    out = fn(spark, source)
    assert out.columns == cols
    assert rows_of(out) == expected
