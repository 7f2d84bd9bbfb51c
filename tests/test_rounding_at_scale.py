"""Exact digits for counts of billions of rows, and results that outlive later runs."""

import random

from rareflow.functions.numeric import pct_half_up, ratio_half_up
from rareflow.plans import queries


def test_ratios_of_hundreds_of_billions(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(20_000):
        den = rng.randrange(10 ** 10, 4 * 10 ** 11)
        rows.append((rng.randrange(den), den))
    out = spark.createDataFrame(rows, "a bigint, b bigint").select(
        "a", "b", pct_half_up("a", "b", 4).alias("pct"), ratio_half_up("a", "b", 2).alias("mean")).collect()
    assert all(r.pct == (2 * r.a * 10 ** 6 + r.b) // (2 * r.b) / 10 ** 4 for r in out)
    assert all(r.mean == (2 * r.a * 100 + r.b) // (2 * r.b) / 100 for r in out)
    assert spark.createDataFrame([(1, 0)], "a bigint, b bigint").select(pct_half_up("a", "b")).first()[0] is None


def test_results_stay_readable_after_another_report(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    first = queries.silver_positive_rows(spark, source)
    queries.top_frauds(spark, source)
    assert first.count() > 0


def test_sql_over_silver(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    frauds = queries.query_silver(spark, source).agg({"fraud_count": "sum"}).first()[0]
    assert frauds == queries.query_silver(
        spark, source, "SELECT count(*) FROM transactions WHERE class = 1").first()[0] > 0
