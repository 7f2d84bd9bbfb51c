"""Feature boundaries, class weights and oversampling on hand-made rows."""

import math

from rareflow.config import CARD_TXN_SCHEMA
from rareflow.functions import features as fx
from rareflow.operators import imbalance, kpis
from rareflow.operators.silver import build_silver

# (Time, Amount, Class, hour_of_day, day_number, is_night, amount_log, small, large, band)
BOUNDARIES = [
    (0.0, 0.0, 0, 0, 1, 1, 0.0, 1, 0, 1),
    (3599.0, 9.99, 1, 0, 1, 1, 2.396986, 1, 0, 1),
    (3600.0, 10.0, 0, 1, 1, 1, 2.397895, 0, 0, 2),
    (21599.0, 50.0, 0, 5, 1, 1, 3.931826, 0, 0, 3),
    (21600.0, 100.0, 0, 6, 1, 0, 4.615121, 0, 0, 4),
    (86399.0, 500.0, 0, 23, 1, 0, 6.216606, 0, 0, 5),
    (86400.0, 999.99, 0, 0, 2, 1, 6.908745, 0, 0, 5),
    (172799.0, 1000.0, 1, 23, 2, 0, 6.908755, 0, 0, 6),
    (172800.0, 1000.01, 0, 0, 2, 1, 6.908765, 0, 1, 6),
    (None, None, 0, None, 2, 0, None, 0, 0, 6),
]


def txns(spark, rows):
    """Transactions with the given (Time, Amount, Class) and zero components."""
    full = [(i + 1, t, *([0.0] * 28), a, c) for i, (t, a, c) in enumerate(rows)]
    return spark.createDataFrame(full, CARD_TXN_SCHEMA)


def test_feature_boundaries(spark):
    df = txns(spark, [r[:3] for r in BOUNDARIES])
    silver = build_silver(df).withColumn("band", fx.amount_bucket("Amount")).orderBy("txn_id").collect()
    for row, exp in zip(silver, BOUNDARIES):
        assert row.hour_of_day == exp[3]
        assert row.day_number == exp[4]
        assert row.is_night == exp[5]
        if exp[6] is None:
            assert row.amount_log is None
        else:
            assert math.isclose(row.amount_log, exp[6], abs_tol=1e-6)
        assert row.is_small_amount == exp[7]
        assert row.is_large_amount == exp[8]
        assert row.band.startswith(f"{exp[9]}.")


def test_class_weights_and_ratio(spark):
    df = txns(spark, [r[:3] for r in BOUNDARIES])
    weights = {r.Class: r.class_weight for r in imbalance.class_weights(df).collect()}
    assert weights == {0: 0.625, 1: 2.5}
    silver = build_silver(df).select("Class", "class_weight").distinct().collect()
    assert {(r.Class, r.class_weight) for r in silver} == {(0, 0.625), (1, 2.5)}
    ratio = imbalance.oversample_ratio(df).first()
    assert (ratio.n_neg, ratio.n_pos, ratio.ratio) == (8, 2, 1)


def test_oversample_copies_each_positive(spark):
    rows = [(float(i), 5.0, 0) for i in range(45)] + [(1.0, 7.0, 1), (2.0, 8.0, 1), (3.0, 9.0, None)]
    df = txns(spark, rows)
    out = imbalance.oversample(build_silver(df))
    counts = {r.Class: r["count"] for r in out.groupBy("Class").count().collect()}
    # 45 negatives / 2 positives / 10 = 2.25 -> 2 copies; the NULL label is dropped.
    assert counts == {0: 45, 1: 4}
    balanced = {r.Class: (r.n, r.pct) for r in imbalance.balanced_class_counts(out).collect()}
    assert balanced == {0: (45, 91.8367), 1: (4, 8.1633)}


def test_null_label_weight_and_kpis(spark):
    df = txns(spark, [(10.0, 5.0, None), (20.0, 15.0, 0), (30.0, 25.0, 1), (90000.0, None, 0)])
    silver = build_silver(df)
    w = {r.txn_id: r.class_weight for r in silver.collect()}
    assert w[1] == w[2] == 4 / (2 * 2)
    assert w[3] == 4 / 2
    daily = {r.day_number: r for r in kpis.daily_fraud(silver).collect()}
    assert daily[2].fraud_count == 0 and daily[2].avg_fraud_amount is None
    assert daily[2].avg_legit_amount is None
    assert daily[1].avg_legit_amount == 15.0


def test_half_up_rounding_is_exact(spark):
    # 1.005 is stored below 1.005, yet two amounts of 1.00 and 1.01 average to 1.005 -> 1.01.
    df = txns(spark, [(1.0, 1.0, 0), (2.0, 1.01, 0), (3.0, -2.5, 1), (4.0, -2.51, 1)])
    stats = {r.Class: r.avg_amount for r in kpis.fraud_summary(build_silver(df)).collect()}
    assert stats[0] == 1.01
    assert stats[1] == -2.51


def test_amount_band_edges(spark):
    df = spark.createDataFrame([(-5.0,), (9.99,), (10.0,), (999.99,), (1000.0,), (None,)], "Amount double")
    got = [r[0] for r in df.select(fx.amount_bucket("Amount")).collect()]
    assert [g[0] for g in got] == ["1", "1", "2", "5", "6", "6"]


def test_night_label(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "is_night int")
    got = [r[0] for r in df.select(fx.time_of_day("is_night")).collect()]
    assert got == ["Night (12AM-5AM)", "Day (6AM-11PM)", "Day (6AM-11PM)"]
