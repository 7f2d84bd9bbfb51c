"""Every report as a function of (spark, source folder) returning a DataFrame.

`source` is a folder holding the input tables as Parquet (`card_txns`, `model_scores`,
`txn_csv_lines`). Reports that write a layer write it to a new run folder of the session's
lake for that source (see `rareflow.sources.lake`) and return what they read back, so no
later report changes what an earlier one returned.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareflow.config import SILVER_COLUMNS, ModelConfig
from rareflow.functions import features as fx
from rareflow.operators import drift, evaluation, history, imbalance, kpis, models, profile, quality, sketches, splits
from rareflow.operators.silver import build_silver
from rareflow.plans import gold_refresh, jobs, modelling
from rareflow.sources import layers
from rareflow.sources.lake import lake_for, run_lake
from rareflow.sources.tables import query, read_card_txns, read_csv_lines, read_model_scores

log = logging.getLogger(__name__)


def _silver(spark: SparkSession, source: str) -> DataFrame:
    return build_silver(read_card_txns(spark, source))


def _gold(spark: SparkSession, source: str, name: str, df: DataFrame) -> DataFrame:
    return jobs.write_gold_table(spark, df, run_lake(spark, source), name)


# Gold KPIs -----------------------------------------------------------------------------

def fraud_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per-label volume, share of all transactions and amount totals (gold table)."""
    return _gold(spark, source, "fraud_summary", kpis.fraud_summary(_silver(spark, source)))


def hourly_fraud(spark: SparkSession, source: str) -> DataFrame:
    """Transactions, frauds and fraud rate per hour of day, hours ranked by fraud count
    (gold table)."""
    return _gold(spark, source, "hourly_fraud", kpis.hourly_fraud(_silver(spark, source)))


def daily_fraud(spark: SparkSession, source: str) -> DataFrame:
    """Fraud rate and mean fraud and legitimate amounts per day, later days folded into
    day 2 (gold table)."""
    return _gold(spark, source, "daily_fraud", kpis.daily_fraud(_silver(spark, source)))


def daily_fraud_uncapped(spark: SparkSession, source: str) -> DataFrame:
    """Per-calendar-day fraud rate and mean amounts."""
    return kpis.daily_fraud_uncapped(_silver(spark, source))


def amount_buckets(spark: SparkSession, source: str) -> DataFrame:
    """Fraud rate and mean amount per amount band (gold table)."""
    return _gold(spark, source, "amount_buckets", kpis.amount_buckets(_silver(spark, source)))


def night_vs_day(spark: SparkSession, source: str) -> DataFrame:
    """Fraud rate and mean amount at night (hours 0-5) against day (gold table)."""
    return _gold(spark, source, "night_vs_day", kpis.night_vs_day(_silver(spark, source)))


def cumulative_fraud(spark: SparkSession, source: str) -> DataFrame:
    """Running fraud count over hour of day, days folded together (gold table)."""
    return _gold(spark, source, "cumulative_fraud", kpis.cumulative_fraud(_silver(spark, source)))


def top_frauds(spark: SparkSession, source: str) -> DataFrame:
    """The highest-value frauds, ten or more on ties, read from the label-1 folder of the
    silver layer (gold table)."""
    lake = run_lake(spark, source)
    layers.write_silver(_silver(spark, source), lake)
    frauds = jobs.read_back_silver(spark, lake, label=1)
    return jobs.write_gold_table(spark, kpis.top_frauds(frauds), lake, "top_frauds")


def rate_by_day_hour(spark: SparkSession, source: str) -> DataFrame:
    """Fraud rate for every day and hour of day."""
    return kpis.rate_by_day_hour(_silver(spark, source))


def band_by_period_rates(spark: SparkSession, source: str) -> DataFrame:
    """Fraud rate for every amount band at night and by day."""
    return kpis.band_by_period_rates(_silver(spark, source))


def chronological_cumulative_fraud(spark: SparkSession, source: str) -> DataFrame:
    """Running fraud count over elapsed hours in time order."""
    return kpis.chronological_cumulative_fraud(read_card_txns(spark, source))


def amount_ntiles(spark: SparkSession, source: str) -> DataFrame:
    """Fraud rate per equal-count amount band (deciles of Amount)."""
    return kpis.amount_ntiles(read_card_txns(spark, source))


def amount_decile_by_period(spark: SparkSession, source: str) -> DataFrame:
    """Fraud rate per amount decile, split into night and day."""
    return kpis.amount_decile_by_period(_silver(spark, source))


def peak_risk_bucket(spark: SparkSession, source: str) -> DataFrame:
    """Amount bands flagged when their fraud rate is the highest."""
    return kpis.peak_risk_bucket(kpis.amount_buckets(_silver(spark, source)))


def kpi_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Row and fraud totals of four gold KPI tables, as written, against the input's."""
    txns = read_card_txns(spark, source)
    silver = build_silver(txns)
    names = ("hourly_fraud", "daily_fraud", "amount_buckets", "night_vs_day")
    paths = layers.write_gold({name: getattr(kpis, name)(silver) for name in names}, run_lake(spark, source))
    return kpis.kpi_reconciliation(txns, {name: spark.read.parquet(path) for name, path in paths.items()})


def hourly_rate_interval(spark: SparkSession, source: str) -> DataFrame:
    """Fraud rate per hour of day with its Wilson 95% interval."""
    return kpis.hourly_rate_interval(_silver(spark, source))


# Imbalance -----------------------------------------------------------------------------

def class_weights(spark: SparkSession, source: str) -> DataFrame:
    """Class weights that balance the labels for training."""
    return imbalance.class_weights(read_card_txns(spark, source))


def oversample_ratio(spark: SparkSession, source: str) -> DataFrame:
    """Copies of each positive that bring positives to about a tenth of the rows."""
    return imbalance.oversample_ratio(read_card_txns(spark, source))


def oversample(spark: SparkSession, source: str) -> DataFrame:
    """The oversampled training set: every legitimate row and ratio copies of each fraud."""
    return imbalance.oversample(_silver(spark, source))


def balanced_class_counts(spark: SparkSession, source: str) -> DataFrame:
    """Label counts after oversampling."""
    return imbalance.balanced_class_counts(imbalance.oversample(read_card_txns(spark, source)))


# Profiling -----------------------------------------------------------------------------

def table_shape(spark: SparkSession, source: str) -> DataFrame:
    """Rows and columns of the raw transaction table."""
    return profile.table_shape(read_card_txns(spark, source))


def schema_report(spark: SparkSession, source: str) -> DataFrame:
    """The raw table's schema against the expected one."""
    return profile.schema_report(spark, read_card_txns(spark, source))


def class_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rows per label value."""
    return profile.class_counts(read_card_txns(spark, source))


def class_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count and percentage share of every label value."""
    return profile.class_distribution(read_card_txns(spark, source))


def amount_stats(spark: SparkSession, source: str) -> DataFrame:
    """Per-label mean, minimum, maximum and sample deviation of amounts."""
    return profile.amount_stats(read_card_txns(spark, source))


def elapsed_hour_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rows per elapsed hour and label, the first 50 groups."""
    return profile.elapsed_hour_counts(read_card_txns(spark, source))


def null_counts(spark: SparkSession, source: str) -> DataFrame:
    """NULLs in every column, in one pass."""
    return profile.null_counts(read_card_txns(spark, source))


def nan_counts(spark: SparkSession, source: str) -> DataFrame:
    """NULLs and NaNs in every floating-point column."""
    return profile.nan_counts(read_card_txns(spark, source))


def feature_means(spark: SparkSession, source: str) -> DataFrame:
    """Engineered features compared across labels."""
    return profile.feature_means(_silver(spark, source))


def preview_transactions(spark: SparkSession, source: str) -> DataFrame:
    """The first ten transactions in time order."""
    return profile.preview(read_card_txns(spark, source))


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate amount percentiles per label."""
    return sketches.approx_amount_quantiles(read_card_txns(spark, source))


def approx_distinct_txns(spark: SparkSession, source: str) -> DataFrame:
    """Approximate number of distinct transaction ids."""
    return sketches.approx_distinct(read_card_txns(spark, source))


def feature_shift(spark: SparkSession, source: str) -> DataFrame:
    """Distance between each raw feature's distributions on the first and later days, and
    between labels."""
    return drift.feature_shift(read_card_txns(spark, source))


def anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """How far each usable transaction lies from the legitimate ones."""
    return drift.anomaly_scores(read_card_txns(spark, source))


# Data quality --------------------------------------------------------------------------

def dedup_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Transactions with exact repeated rows removed, written as the deduplicated bronze
    table and read back."""
    lake = run_lake(spark, source)
    path = layers.layer_path(lake, "bronze", "transactions_dedup")
    layers.write_table(quality.dedup_rows(read_card_txns(spark, source)), path)
    return spark.read.parquet(path)


def duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Repeated rows and repeated transaction ids in the raw table."""
    return quality.duplicate_report(read_card_txns(spark, source))


def invalid_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Rows unfit for modelling with a reason, written to a quarantine table and read back."""
    lake = run_lake(spark, source)
    path = layers.layer_path(lake, "quarantine", "transactions")
    layers.write_table(quality.invalid_transactions(read_card_txns(spark, source)), path)
    return spark.read.parquet(path)


def late_arrivals(spark: SparkSession, source: str) -> DataFrame:
    """Lateness of rows against the delivery order, per hour of day."""
    return quality.late_arrivals(read_card_txns(spark, source))


# CSV deliveries ------------------------------------------------------------------------


def gold_versions(spark: SparkSession, source: str) -> DataFrame:
    """Fraud rates by hour, day, amount band and period as they stood after each delivery file,
    from KPI tables that are refreshed and published file by file and outlive a run."""
    root = layers.layer_path(lake_for(spark, source), "gold_versions")
    gold_refresh.refresh_all(spark, read_csv_lines(spark, source), root)
    return gold_refresh.rates_by_version(spark, root)


# Layers and the whole job --------------------------------------------------------------

def bronze_stamp(spark: SparkSession, source: str) -> DataFrame:
    """Typed transactions written to bronze with an ingestion timestamp, read back."""
    return jobs.bronze_stamp(spark, read_card_txns(spark, source), run_lake(spark, source))


def silver_build(spark: SparkSession, source: str) -> DataFrame:
    """Silver rows written partitioned by label and read back, in silver column order."""
    lake = run_lake(spark, source)
    jobs.silver_build(spark, read_card_txns(spark, source), lake)
    return jobs.read_back_silver(spark, lake).select(*SILVER_COLUMNS)


FRAUD_AMOUNTS = """
SELECT Amount, COUNT(*) AS total_txns, SUM(CASE WHEN Class = 1 THEN 1 ELSE 0 END) AS fraud_count
FROM transactions GROUP BY Amount HAVING SUM(CASE WHEN Class = 1 THEN 1 ELSE 0 END) > 0
"""


def query_silver(spark: SparkSession, source: str, sql: str = FRAUD_AMOUNTS) -> DataFrame:
    """Any SELECT over the silver rows, as view `transactions`; by default the exact amounts
    at which fraud occurs, to find card testing."""
    return query(spark, _silver(spark, source), sql)


def silver_positive_rows(spark: SparkSession, source: str) -> DataFrame:
    """Fraud rows only, read from the label-1 folder of silver."""
    lake = run_lake(spark, source)
    jobs.silver_build(spark, read_card_txns(spark, source), lake)
    return jobs.read_back_silver(spark, lake, label=1)


def gold_kpi_refresh(spark: SparkSession, source: str) -> DataFrame:
    """The seven gold KPI tables rebuilt from silver, with their row counts."""
    lake = run_lake(spark, source)
    jobs.silver_build(spark, read_card_txns(spark, source), lake)
    return jobs.gold_kpi_refresh(spark, lake)


def layer_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Bronze and silver read back and counted per label."""
    return jobs.layer_row_counts(spark, read_card_txns(spark, source), run_lake(spark, source))


def export_csv_reports(spark: SparkSession, source: str) -> DataFrame:
    """Five KPI tables and the forest's importances exported as CSV, with row counts."""
    lake = run_lake(spark, source)
    txns = read_card_txns(spark, source)
    jobs.silver_build(spark, txns, lake)
    trained = modelling.trained_for(spark, txns, source)
    return jobs.export_csv_reports(spark, lake, trained.importances(spark))


def csv_to_gold(spark: SparkSession, source: str) -> DataFrame:
    """The whole job from raw CSV delivery lines, with rows and frauds per written table."""
    return jobs.csv_to_gold(spark, read_csv_lines(spark, source), run_lake(spark, source),
                            published=f"{lake_for(spark, source)}/csv_job")


def run_all(spark: SparkSession, source: str) -> DataFrame:
    """The whole job end to end, with one row per written table. Its tables become the current
    ones, which `published_table` reads."""
    return jobs.run_all(spark, source, run_lake(spark, source), published=f"{lake_for(spark, source)}/job")


# Models --------------------------------------------------------------------------------

def feature_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The 33 model features of each usable row, packed in order."""
    silver = _silver(spark, source)
    log.info("rows excluded from features: %d", silver.where(quality.invalid_reason().isNotNull()).count())
    return models.feature_vectors(silver)


def standardized_features(spark: SparkSession, source: str) -> DataFrame:
    """Features standardised with means and sample deviations of all usable rows."""
    scaler, std = modelling.standardized_vectors(_silver(spark, source))
    layers.write_gold({"feature_scaler": scaler.to_frame(spark)}, run_lake(spark, source))
    return std


def keyed_split(spark: SparkSession, source: str) -> DataFrame:
    """Usable rows split 80/20 by a seeded hash of txn_id."""
    usable = quality.valid_transactions(read_card_txns(spark, source))
    return splits.keyed_split(usable).select("txn_id", "Class", "split")


def stratified_split(spark: SparkSession, source: str) -> DataFrame:
    """Usable rows split 80/20 within each label by the seeded id hash."""
    usable = quality.valid_transactions(read_card_txns(spark, source)).select("txn_id", "Class")
    return splits.stratified_split(usable).select("txn_id", "Class", "split")


def split_balance(spark: SparkSession, source: str) -> DataFrame:
    """Label mix on each side of the keyed split."""
    return splits.split_balance(keyed_split(spark, source))


def seeded_random_split(spark: SparkSession, source: str) -> DataFrame:
    """Sizes of Spark's seeded random 80/20 split of usable rows."""
    usable = quality.valid_transactions(read_card_txns(spark, source)).select("txn_id", "Class")
    return splits.random_split(usable).groupBy("split").agg(F.count(F.lit(1)).alias("n")).orderBy("split")


def logistic_scores(spark: SparkSession, source: str) -> DataFrame:
    """Test-side scores of the class-weighted logistic regression."""
    return modelling.trained_for(spark, read_card_txns(spark, source), source).scores("logistic")


def forest_scores(spark: SparkSession, source: str) -> DataFrame:
    """Test-side scores of the class-weighted random forest; the gold predictions table is
    written alongside."""
    lake = run_lake(spark, source)
    trained = modelling.trained_for(spark, read_card_txns(spark, source), source)
    modelling.write_predictions(spark, trained, lake)
    return trained.scores("forest")


def fit_logistic(spark: SparkSession, source: str) -> DataFrame:
    """Coefficients of the fitted logistic regression, per feature and intercept."""
    return modelling.trained_for(spark, read_card_txns(spark, source), source).coefficients(spark)


def feature_importance(spark: SparkSession, source: str) -> DataFrame:
    """The forest's impurity importances, written as a gold table, highest first."""
    trained = modelling.trained_for(spark, read_card_txns(spark, source), source)
    out = jobs.write_gold_table(spark, trained.importances(spark), run_lake(spark, source), "feature_importance")
    return out.orderBy(F.desc("importance"), "feature")


def top_features(spark: SparkSession, source: str) -> DataFrame:
    """The 15 most important forest features with their family."""
    trained = modelling.trained_for(spark, read_card_txns(spark, source), source)
    return models.top_features(trained.importances(spark))


def trained_model_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Trained logistic regression against random forest on the test side."""
    trained = modelling.trained_for(spark, read_card_txns(spark, source), source)
    return modelling.compare_trained(trained)


def next_day_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Both models trained on the first day and tested on what follows."""
    return modelling.next_day_backtest(read_card_txns(spark, source))


def gold_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Delivered forest scores joined to their transactions' time and amount features,
    written as the gold predictions table."""
    scores = evaluation.distinct_scores(read_model_scores(spark, source)).where(F.col("model") == "forest")
    # Only transactions that were scored take part, so the full-row distinct shuffles a
    # fraction of the table.
    scored_ids = scores.select("txn_id").distinct()
    txns = quality.dedup_rows(read_card_txns(spark, source).join(scored_ids, "txn_id", "left_semi"))
    feats = build_silver(txns).select(*modelling.PREDICTION_COLUMNS).drop("Class")
    joined = scores.join(feats, "txn_id")
    out = joined.select(*modelling.PREDICTION_COLUMNS, "prediction", "probability",
                        F.col("prediction").cast("int").alias("predicted_fraud"),
                        F.current_timestamp().alias("scored_at"))
    return _gold(spark, source, "predictions", out)


# Evaluation of delivered scores --------------------------------------------------------

def _scores(spark: SparkSession, source: str) -> DataFrame:
    return evaluation.distinct_scores(read_model_scores(spark, source))


def auc_roc(spark: SparkSession, source: str) -> DataFrame:
    """Exact AUC of each model's raw score."""
    return evaluation.auc_roc(_scores(spark, source))


def auc_roc_binned(spark: SparkSession, source: str) -> DataFrame:
    """AUC of each model from MLlib's binned evaluator."""
    return evaluation.auc_roc_binned(_scores(spark, source))


def weighted_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Frequency-weighted precision, recall and F1 per model."""
    return evaluation.weighted_metrics(_scores(spark, source))


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Observed (label, prediction) cells per model."""
    return evaluation.confusion_matrix(_scores(spark, source))


def confusion_counts(spark: SparkSession, source: str) -> DataFrame:
    """tp, tn, fp, fn and total frauds per model."""
    return evaluation.confusion_counts(_scores(spark, source))


def minority_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Fraud-label metrics and the always-legitimate baseline per model."""
    return evaluation.minority_metrics(_scores(spark, source))


def confusion_grid(spark: SparkSession, source: str) -> DataFrame:
    """Dense, labelled two-by-two confusion grid per model."""
    return evaluation.confusion_grid(_scores(spark, source))


def compare_scored_models(spark: SparkSession, source: str) -> DataFrame:
    """AUC and frequency-weighted metrics per model, 4 dp."""
    return evaluation.compare_models(_scores(spark, source))


def roc_curve(spark: SparkSession, source: str) -> DataFrame:
    """ROC points per model at every distinct raw score."""
    return evaluation.roc_curve(_scores(spark, source))


def precision_recall_curve(spark: SparkSession, source: str) -> DataFrame:
    """Precision and recall per model at every distinct probability."""
    return evaluation.precision_recall_curve(_scores(spark, source))


def score_lift_deciles(spark: SparkSession, source: str) -> DataFrame:
    """Fraud capture by score decile per model."""
    return evaluation.score_lift_deciles(_scores(spark, source))


def model_auc_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Exact AUC, frauds and rows per model and day of the scored transaction, to see
    whether a model degrades over the period."""
    days = (read_card_txns(spark, source).where("Time is not null").groupBy("txn_id").agg(F.min("Time").alias("Time"))
            .select("txn_id", fx.day_number("Time", capped=False).alias("day_number")))
    scored = _scores(spark, source).join(days, "txn_id")
    return evaluation.auc_roc(scored, by=("day_number",))


def threshold_cost(spark: SparkSession, source: str) -> DataFrame:
    """Cost of flagging at each probability cut-off per model (a missed fraud priced at a
    hundred false alarms), with the cheapest cut-off marked."""
    return evaluation.threshold_cost(_scores(spark, source))


def auc_difference(spark: SparkSession, source: str) -> DataFrame:
    """Difference of two models' AUCs with its 95% interval, per pair of models."""
    return evaluation.auc_difference(read_model_scores(spark, source))


def probability_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Predicted probability against observed fraud rate per probability bin and model."""
    return evaluation.probability_calibration(_scores(spark, source))
