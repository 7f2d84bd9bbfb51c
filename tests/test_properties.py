"""Properties over generated transactions, NULLs included: KPI counts add up to the
input, each label's weights add up to half the rows, the running fraud count ends at the
fraud total, and results do not depend on how the input is partitioned."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rareflow.config import CARD_TXN_SCHEMA
from rareflow.operators import kpis
from rareflow.operators.silver import build_silver

times = st.one_of(st.none(), st.integers(min_value=0, max_value=179_999).map(float))
amounts = st.one_of(st.none(), st.integers(min_value=-500, max_value=300_000).map(lambda c: c / 100))
labels = st.sampled_from([0, 0, 0, 1, None])
rows = st.lists(st.tuples(times, amounts, labels), min_size=1, max_size=60)


def frame(spark, data):
    return spark.createDataFrame([(i, t, *([0.0] * 28), a, c) for i, (t, a, c) in enumerate(data)], CARD_TXN_SCHEMA)


def sorted_rows(df):
    return sorted(map(str, df.collect()))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_kpi_properties(spark, data):
    df = frame(spark, data)
    silver = build_silver(df)
    n = len(data)
    frauds = sum(1 for _, _, c in data if c == 1)
    for table in (kpis.hourly_fraud(silver), kpis.daily_fraud(silver), kpis.amount_buckets(silver),
                  kpis.night_vs_day(silver)):
        totals = table.agg(F.sum("total_txns"), F.sum("fraud_count")).first()
        assert (totals[0], totals[1]) == (n, frauds)
    last = kpis.cumulative_fraud(silver).orderBy(F.desc_nulls_last("hour_of_day")).first()
    assert last.cumulative_frauds == frauds
    for label in (0, 1):
        count = sum(1 for _, _, c in data if c == label)
        if count:
            weight = silver.where(F.col("Class") == label).agg(F.sum("class_weight")).first()[0]
            assert math.isclose(weight, n / 2, rel_tol=1e-9)
    spread = build_silver(df.repartition(7))
    assert sorted_rows(kpis.hourly_fraud(spread)) == sorted_rows(kpis.hourly_fraud(silver))
    assert sorted_rows(kpis.amount_ntiles(df.repartition(5))) == sorted_rows(kpis.amount_ntiles(df))
