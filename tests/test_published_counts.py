"""The published hourly KPI, rebuilt from its own counts: one transaction row per counted
transaction, expanded by Spark, must give back the published rates, ranks and the
night/day split."""

from pyspark.sql import functions as F

from rareflow.operators import kpis
from rareflow.operators.silver import with_features
from rareflow.operators.windows import expand_counts

# Published hourly figures: hour of day, transactions, frauds, fraud rate (%), fraud rank.
PUBLISHED_HOURLY = [
    (0, 7695, 6, 0.0780, 24), (1, 4220, 10, 0.2370, 19), (2, 3328, 57, 1.7127, 1),
    (3, 3492, 17, 0.4868, 13), (4, 2209, 23, 1.0412, 6), (5, 2990, 11, 0.3679, 18),
    (6, 4101, 9, 0.2195, 20), (7, 7243, 23, 0.3175, 6), (8, 10276, 9, 0.0876, 20),
    (9, 15838, 16, 0.1010, 16), (10, 16598, 8, 0.0482, 23), (11, 16856, 53, 0.3144, 2),
    (12, 15420, 17, 0.1102, 13), (13, 15365, 17, 0.1106, 13), (14, 16570, 23, 0.1388, 6),
    (15, 16461, 26, 0.1579, 5), (16, 16453, 22, 0.1337, 9), (17, 16166, 29, 0.1794, 4),
    (18, 17039, 33, 0.1937, 3), (19, 15649, 19, 0.1214, 11), (20, 16756, 18, 0.1074, 12),
    (21, 17703, 16, 0.0904, 16), (22, 15441, 9, 0.0583, 20), (23, 10938, 21, 0.1920, 10),
]
# Published night/day figures: label, transactions, frauds, fraud rate (%).
PUBLISHED_PERIODS = [("Night (12AM-5AM)", 23934, 124, 0.5181), ("Day (6AM-11PM)", 260873, 368, 0.1411)]


def test_published_hourly_and_period_rates(spark):
    counts = []
    for hour, total, frauds, _, _ in PUBLISHED_HOURLY:
        counts.append((hour * 3600.0 + 5, 1, frauds))
        counts.append((hour * 3600.0 + 5, 0, total - frauds))
    df = spark.createDataFrame(counts, "Time double, Class int, n long")
    rows = with_features(expand_counts(df, "n").withColumn("Amount", F.lit(1.0)))
    hourly = {r.hour_of_day: r for r in kpis.hourly_fraud(rows).collect()}
    for hour, total, frauds, rate, rank in PUBLISHED_HOURLY:
        got = hourly[hour]
        assert (got.total_txns, got.fraud_count, got.legit_count) == (total, frauds, total - frauds)
        assert got.fraud_rate_pct == rate and got.fraud_rank == rank
    periods = {r.time_of_day: r for r in kpis.night_vs_day(rows).collect()}
    for label, total, frauds, rate in PUBLISHED_PERIODS:
        assert (periods[label].total_txns, periods[label].fraud_count, periods[label].fraud_rate_pct) == (
            total, frauds, rate)
