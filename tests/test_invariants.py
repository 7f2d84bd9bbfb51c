"""Invariants of the queries that have no SQL statement, on the copy of the tables with
NULLs, repeated rows and repeated keys."""

import pytest
from pyspark.sql import functions as F
from rareflow.plans import queries as q
from rareflow.sources.tables import read_card_txns


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def class_counts(spark, source):
    return {r.Class: r.n for r in q.class_counts(spark, source).collect()}


def test_layers_count_like_the_input(spark, odd):
    expected = class_counts(spark, odd)
    got = {}
    for r in q.layer_row_counts(spark, odd).collect():
        got.setdefault(r.layer, {})[r.Class] = r.row_count
    assert got == {"bronze": expected, "silver": expected}


def test_kpis_reconcile(spark, odd):
    rows = q.kpi_reconciliation(spark, odd).collect()
    assert len(rows) == 4 and all(r.ok == 1 for r in rows)


def test_gold_refresh_counts_each_kpi(spark, odd):
    counts = {r.table_name: r.row_count for r in q.gold_kpi_refresh(spark, odd).collect()}
    for name in ("fraud_summary", "hourly_fraud", "daily_fraud", "amount_buckets", "night_vs_day",
                 "cumulative_fraud", "top_frauds"):
        assert counts[name] == getattr(q, name)(spark, odd).count()


def test_cumulative_ends_at_all_frauds(spark, odd):
    last = q.cumulative_fraud(spark, odd).orderBy(F.desc_nulls_last("hour_of_day")).first()
    assert last.cumulative_frauds == class_counts(spark, odd)[1]


def test_dedup_and_report_agree(spark, odd):
    report = q.duplicate_report(spark, odd).first()
    assert q.dedup_transactions(spark, odd).count() == report.distinct_rows
    assert report.total_rows == read_card_txns(spark, odd).count()


def test_oversample_counts(spark, odd):
    ratio = q.oversample_ratio(spark, odd).first()
    counts = {r.Class: r["count"] for r in q.oversample(spark, odd).groupBy("Class").count().collect()}
    assert counts == {0: ratio.n_neg, 1: ratio.n_pos * ratio.ratio}


def test_invalid_and_valid_rows_partition_the_input(spark, odd):
    invalid = q.invalid_transactions(spark, odd).count()
    assert invalid + q.feature_vectors(spark, odd).count() == read_card_txns(spark, odd).count()
    vectors = q.feature_vectors(spark, odd)
    assert vectors.where(F.exists("features", lambda x: x.isNull() | F.isnan(x))).count() == 0
