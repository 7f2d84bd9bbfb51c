"""Gold KPIs: fraud volume and rate by label, hour, day, amount band and period.

Every KPI is one grouped aggregation over silver-shaped rows (the features of
`rareflow.operators.silver`), planned by Spark as a partial aggregate in each task, a
shuffle of one row per group and task, and a final aggregate. Only the few dozen result
rows ever reach an unpartitioned window. A group with no rows is absent, not zero-filled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rareflow.functions import features as fx
from rareflow.functions.numeric import avg_half_up, pct_half_up, sum_half_up
from rareflow.operators import windows

def _pos():
    return F.col("Class") == F.lit(1)


def _neg():
    return F.col("Class") == F.lit(0)




def _weight(weight: str | None):
    return None if weight is None else F.col(weight)


def _rows(condition=None, weight: str | None = None):
    """Aggregate: number of transactions, of those that meet a condition if one is given."""
    if weight is None:
        return F.count(F.lit(1)) if condition is None else F.count_if(condition)
    counted = F.col(weight) if condition is None else F.when(condition, F.col(weight))
    return F.coalesce(F.sum(counted), F.lit(0)).cast("bigint")


AMOUNT_COUNT_KEYS = ("hour_of_day", "day_number", "is_night", "Class", "Amount")


def amount_counts(silver: DataFrame, weight: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Transactions per hour, day, label and amount, as column `txns`. Amounts are whole cents,
    so this grows with the distinct amounts, not with the transactions."""
    return silver.groupBy(*by, *AMOUNT_COUNT_KEYS).agg(_rows(weight=weight).alias("txns"))


def rate_aggregates(legit: bool = True, weight: str | None = None) -> list:
    """total_txns, fraud_count, optionally legit_count (NULL labels count in neither)."""
    aggs = [_rows(weight=weight).alias("total_txns"), _rows(_pos(), weight).alias("fraud_count")]
    if legit:
        aggs.append(_rows(_neg(), weight).alias("legit_count"))
    return aggs


def with_rate(df: DataFrame) -> DataFrame:
    """fraud_rate_pct = 100 * fraud_count / total_txns, rounded half-up to 4 places."""
    return df.withColumn("fraud_rate_pct", pct_half_up("fraud_count", "total_txns", 4))


def rate_by(df: DataFrame, *keys, extra: Sequence = (), legit: bool = True, weight: str | None = None) -> DataFrame:
    """The conditional aggregation the KPIs share: per key group, total_txns, fraud_count,
    legit_count and fraud_rate_pct, plus any `extra` aggregates."""
    out = df.groupBy(*keys).agg(*rate_aggregates(legit, weight), *extra)
    return with_rate(out)


def counted_tables(counts: DataFrame, by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The KPI tables that `amount_counts` suffices for, one of each per value of the `by` columns."""
    return {f.__name__: f(counts, "txns", by) for f in (
        fraud_summary, hourly_fraud, daily_fraud, amount_buckets, night_vs_day, cumulative_fraud)}


def fraud_summary(silver: DataFrame, weight: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Per label: rows, share of all rows (4 dp) and amount mean, min, max and sum (2 dp)."""
    a = F.col("Amount")
    out = silver.groupBy(*by, "Class").agg(
        _rows(weight=weight).alias("total_transactions"),
        avg_half_up(a, weight=_weight(weight)).alias("avg_amount"),
        F.round(F.min(a), 2).alias("min_amount"),
        F.round(F.max(a), 2).alias("max_amount"),
        sum_half_up(a, weight=_weight(weight)).alias("total_amount"),
    )
    out = windows.share_of_total(out, "total_transactions", "pct_of_total", 4, by)
    return out.select(*by, "Class", "total_transactions", "pct_of_total", "avg_amount", "min_amount",
                      "max_amount", "total_amount").orderBy(*by, F.asc_nulls_first("Class"))


def hourly_fraud(silver: DataFrame, weight: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Per hour of day: counts, rate, and the rank of the hour by fraud count (ties share a
    rank and leave gaps)."""
    out = rate_by(silver, *by, "hour_of_day", weight=weight)
    out = windows.rank_by(out, "fraud_count", "fraud_rank", by)
    return out.select(*by, "hour_of_day", "total_txns", "fraud_count", "legit_count", "fraud_rate_pct",
                      "fraud_rank").orderBy(*by, F.asc_nulls_first("hour_of_day"))


def _daily(df: DataFrame, day, weight: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    out = df.groupBy(*by, day.alias("day_number")).agg(
        *rate_aggregates(legit=False, weight=weight),
        avg_half_up("Amount", condition=_pos(), weight=_weight(weight)).alias("avg_fraud_amount"),
        avg_half_up("Amount", condition=_neg(), weight=_weight(weight)).alias("avg_legit_amount"),
    )
    return with_rate(out).select(*by, "day_number", "total_txns", "fraud_count", "fraud_rate_pct",
                                 "avg_fraud_amount", "avg_legit_amount").orderBy(*by, F.asc_nulls_first("day_number"))


def daily_fraud(silver: DataFrame, weight: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Per day (1, or 2 for every later second and NULL Time): rate and the mean amount of
    frauds and of legitimate rows (NULL when a day has none)."""
    return _daily(silver, F.col("day_number"), weight, by)


def daily_fraud_uncapped(silver: DataFrame) -> DataFrame:
    """Per calendar day floor(Time / 86400) + 1, NULL Time its own group."""
    return _daily(silver, fx.day_number("Time", capped=False))


def amount_buckets(silver: DataFrame, weight: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Per amount band: rate and mean amount over all labels."""
    out = silver.groupBy(*by, fx.amount_bucket("Amount").alias("amount_bucket")).agg(
        *rate_aggregates(legit=False, weight=weight), avg_half_up("Amount", weight=_weight(weight)).alias("avg_amount"))
    return with_rate(out).select(*by, "amount_bucket", "total_txns", "fraud_count", "fraud_rate_pct",
                                 "avg_amount").orderBy(*by, "amount_bucket")


def night_vs_day(silver: DataFrame, weight: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Night (hours 0-5) against day: rate and mean amount, night first."""
    out = silver.groupBy(*by, fx.time_of_day("is_night").alias("time_of_day")).agg(
        *rate_aggregates(legit=False, weight=weight), avg_half_up("Amount", weight=_weight(weight)).alias("avg_amount"))
    return with_rate(out).select(*by, "time_of_day", "total_txns", "fraud_count", "fraud_rate_pct",
                                 "avg_amount").orderBy(*by, F.desc("time_of_day"))


def cumulative_fraud(silver: DataFrame, weight: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Running fraud count over hour of day (days folded together), NULL hour first."""
    out = silver.groupBy(*by, "hour_of_day").agg(_rows(_pos(), weight).alias("hourly_frauds"))
    out = windows.running_total(out, "hourly_frauds", [F.asc_nulls_first("hour_of_day")], "cumulative_frauds", by)
    return out.select(*by, "hour_of_day", "hourly_frauds", "cumulative_frauds").orderBy(*by, F.asc_nulls_first("hour_of_day"))


def chronological_cumulative_fraud(df: DataFrame) -> DataFrame:
    """Running fraud count over elapsed hours (not wrapped at 24), rows with a Time only."""
    out = (df.where(F.col("Time").isNotNull())
           .groupBy(fx.elapsed_hour("Time").alias("hour"))
           .agg(F.count_if(_pos()).alias("hourly_frauds")))
    out = windows.running_total(out, "hourly_frauds", ["hour"], "cumulative_frauds")
    return out.select("hour", "hourly_frauds", "cumulative_frauds").orderBy("hour")


TOP_FRAUD_COLUMNS = ("txn_id", "Time", "hour_of_day", "Amount", "amount_log", "is_night",
                     "V1", "V2", "V3", "V4", "V5")


def top_frauds(silver: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Fraud rows ranked by amount, highest first, keeping ranks up to k (ties can give more
    than k rows; NULL amounts rank after all amounts). No output order."""
    frauds = silver.where(_pos()).select(*by, *TOP_FRAUD_COLUMNS)
    return windows.top_k_with_ties(frauds, F.desc_nulls_last("Amount"), k, "amount_rank", by)


def rate_by_day_hour(silver: DataFrame) -> DataFrame:
    """Counts and rate for every (day_number, hour_of_day) present."""
    out = rate_by(silver, "day_number", "hour_of_day")
    return out.select("day_number", "hour_of_day", "total_txns", "fraud_count", "legit_count",
                      "fraud_rate_pct").orderBy("day_number", F.asc_nulls_first("hour_of_day"))


def band_by_period_rates(silver: DataFrame) -> DataFrame:
    """Counts and rate for every (amount band, night/day) present."""
    out = rate_by(silver, fx.amount_bucket("Amount").alias("amount_bucket"),
                  fx.time_of_day("is_night").alias("time_of_day"), legit=False)
    return out.select("amount_bucket", "time_of_day", "total_txns", "fraud_count",
                      "fraud_rate_pct").orderBy("amount_bucket", F.desc("time_of_day"))


def peak_risk_bucket(buckets: DataFrame) -> DataFrame:
    """Flag with is_peak = 1 every band whose rate equals the highest rate."""
    top = F.max("fraud_rate_pct").over(Window.partitionBy())
    return buckets.withColumn("is_peak", F.when(F.col("fraud_rate_pct") == top, 1).otherwise(0))


def kpi_reconciliation(df: DataFrame, kpis: dict[str, DataFrame]) -> DataFrame:
    """Per KPI table: its summed totals against the input's, and ok = 1 when both match."""
    inputs = df.select(F.struct(F.count(F.lit(1)).alias("n"), F.count_if(_pos()).alias("f"))).scalar()
    parts = [t.agg(F.sum("total_txns").cast("bigint").alias("kpi_txns"),
                   F.sum("fraud_count").cast("bigint").alias("kpi_frauds"))
             .select(F.lit(name).alias("table_name"), "kpi_txns", "kpi_frauds")
             for name, t in kpis.items()]
    out = reduce(DataFrame.unionByName, parts).withColumns(
        {"input_txns": inputs["n"], "input_frauds": inputs["f"]})
    ok = (F.col("kpi_txns") == F.col("input_txns")) & (F.col("kpi_frauds") == F.col("input_frauds"))
    return out.withColumn("ok", F.when(ok, 1).otherwise(0))


def amount_ntiles(df: DataFrame, n: int = 10) -> DataFrame:
    """Equal-count amount bands: rows with an Amount, ordered by (Amount, txn_id), cut into
    n consecutive tiles (earlier tiles take the remainder); rate per tile.

    Identical (Amount, txn_id, Class) rows are counted once with their multiplicity, then
    tiled by the distributed running counts of `windows.weighted_tiles`; no task holds more
    than its range of the ordering.
    """
    rows = df.where(F.col("Amount").isNotNull())
    keys = rows.groupBy("Amount", "txn_id", "Class").agg(F.count(F.lit(1)).alias("n"))
    total = rows.select(F.count(F.lit(1))).scalar()
    tiled = windows.weighted_tiles(keys, ["Amount", "txn_id", "Class"], total, n)
    out = tiled.groupBy("tile").agg(
        F.min("Amount").alias("min_amount"), F.max("Amount").alias("max_amount"),
        F.sum("rows").cast("bigint").alias("total_txns"),
        F.coalesce(F.sum(F.when(_pos(), F.col("rows"))), F.lit(0)).cast("bigint").alias("fraud_count"))
    return with_rate(out).select("tile", "min_amount", "max_amount", "total_txns", "fraud_count",
                                 "fraud_rate_pct").orderBy("tile")


def amount_decile_by_period(silver: DataFrame, n: int = 10) -> DataFrame:
    """The equal-count amount tiles of `amount_ntiles`, each split into night and day rows:
    per (tile, time_of_day) present, total_txns, fraud_count and fraud_rate_pct."""
    rows = silver.where(F.col("Amount").isNotNull()).withColumn("time_of_day", fx.time_of_day("is_night"))
    keys = rows.groupBy("Amount", "txn_id", "Class", "time_of_day").agg(F.count(F.lit(1)).alias("n"))
    total = rows.select(F.count(F.lit(1))).scalar()
    tiled = windows.weighted_tiles(keys, ["Amount", "txn_id", "Class", "time_of_day"], total, n)
    out = tiled.groupBy("tile", "time_of_day").agg(
        F.sum("rows").cast("bigint").alias("total_txns"),
        F.coalesce(F.sum(F.when(_pos(), F.col("rows"))), F.lit(0)).cast("bigint").alias("fraud_count"))
    return with_rate(out).orderBy("tile", F.desc("time_of_day"))


# Two-sided 95% normal quantile, for the Wilson score interval.
Z95 = 1.959963984540054


def hourly_rate_interval(silver: DataFrame, z: float = Z95) -> DataFrame:
    """Per hour of day: the fraud rate with its Wilson score interval (in percent), so an
    hour with few transactions is not over-read. Bounds are unrounded."""
    out = rate_by(silver, "hour_of_day", legit=False)
    n = F.col("total_txns").cast("double")
    p = F.col("fraud_count") / n
    z2 = F.lit(z * z)
    centre = (p + z2 / (F.lit(2.0) * n)) / (F.lit(1.0) + z2 / n)
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + z2 / (F.lit(4.0) * n * n)) / (F.lit(1.0) + z2 / n)
    return out.select("hour_of_day", "total_txns", "fraud_count", "fraud_rate_pct",
                      (F.lit(100.0) * (centre - half)).alias("rate_low_pct"),
                      (F.lit(100.0) * (centre + half)).alias("rate_high_pct")).orderBy(F.asc_nulls_first("hour_of_day"))


# DuckDB SQL over a `card_txns` view stating what each KPI returns, used as a test oracle.
_SILVER_CTE = """
WITH silver AS (
  SELECT *,
    CAST(floor(Time / 3600) AS BIGINT) % 24 AS hour_of_day,
    CASE WHEN Time < 86400 THEN 1 ELSE 2 END AS day_number,
    CASE WHEN CAST(floor(Time / 3600) AS BIGINT) % 24 BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS is_night,
    CAST(round(Amount * 100) AS BIGINT) AS cents,
    CASE WHEN Amount < 10 THEN '1. Under $10' WHEN Amount < 50 THEN '2. $10 - $50'
         WHEN Amount < 100 THEN '3. $50 - $100' WHEN Amount < 500 THEN '4. $100 - $500'
         WHEN Amount < 1000 THEN '5. $500 - $1000' ELSE '6. Over $1000' END AS amount_bucket
  FROM card_txns)
"""


def _sql_round(num: str, den: str, places: int) -> str:
    """Half-away-from-zero rounding of num/den in integer arithmetic, for the SQL oracles."""
    s = 10 ** places
    return (f"(CASE WHEN ({den}) > 0 THEN sign({num}) * ((2 * abs({num}) * {s} + ({den})) // (2 * ({den})))"
            f" / {s}.0 END)")


def _sql_rate(f: str = "count(*) FILTER (WHERE Class = 1)", t: str = "count(*)") -> str:
    return _sql_round(f"100 * {f}", t, 4)


def _sql_avg(cond: str = "TRUE") -> str:
    return _sql_round(f"sum(cents) FILTER (WHERE {cond})", f"100 * count(cents) FILTER (WHERE {cond})", 2)


HOURLY_FRAUD_SQL = _SILVER_CTE + f"""
, agg AS (SELECT hour_of_day, count(*) AS total_txns, count(*) FILTER (WHERE Class = 1) AS fraud_count,
    count(*) FILTER (WHERE Class = 0) AS legit_count, {_sql_rate()} AS fraud_rate_pct
  FROM silver GROUP BY hour_of_day)
SELECT *, CAST(rank() OVER (ORDER BY fraud_count DESC) AS INTEGER) AS fraud_rank FROM agg
"""

FRAUD_SUMMARY_SQL = _SILVER_CTE + f"""
SELECT Class, count(*) AS total_transactions,
  {_sql_round('100 * count(*)', '(SELECT count(*) FROM card_txns)', 4)} AS pct_of_total,
  {_sql_avg()} AS avg_amount, round(min(Amount), 2) AS min_amount, round(max(Amount), 2) AS max_amount,
  sum(cents) / 100.0 AS total_amount
FROM silver GROUP BY Class
"""

DAILY_FRAUD_SQL = _SILVER_CTE + f"""
SELECT day_number, count(*) AS total_txns, count(*) FILTER (WHERE Class = 1) AS fraud_count,
  {_sql_rate()} AS fraud_rate_pct, {_sql_avg('Class = 1')} AS avg_fraud_amount,
  {_sql_avg('Class = 0')} AS avg_legit_amount
FROM silver GROUP BY day_number
"""

DAILY_FRAUD_UNCAPPED_SQL = DAILY_FRAUD_SQL.replace(
    "FROM silver GROUP BY day_number",
    "FROM (SELECT * REPLACE (CAST(floor(Time / 86400) AS BIGINT) + 1 AS day_number) FROM silver) "
    "GROUP BY day_number")

AMOUNT_BUCKETS_SQL = _SILVER_CTE + f"""
SELECT amount_bucket, count(*) AS total_txns, count(*) FILTER (WHERE Class = 1) AS fraud_count,
  {_sql_rate()} AS fraud_rate_pct, {_sql_avg()} AS avg_amount
FROM silver GROUP BY amount_bucket
"""

NIGHT_VS_DAY_SQL = _SILVER_CTE + f"""
SELECT CASE WHEN is_night = 1 THEN 'Night (12AM-5AM)' ELSE 'Day (6AM-11PM)' END AS time_of_day,
  count(*) AS total_txns, count(*) FILTER (WHERE Class = 1) AS fraud_count,
  {_sql_rate()} AS fraud_rate_pct, {_sql_avg()} AS avg_amount
FROM silver GROUP BY 1
"""

CUMULATIVE_FRAUD_SQL = _SILVER_CTE + """
, agg AS (SELECT hour_of_day, count(*) FILTER (WHERE Class = 1) AS hourly_frauds FROM silver GROUP BY 1)
SELECT hour_of_day, hourly_frauds,
  CAST(sum(hourly_frauds) OVER (ORDER BY hour_of_day NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS BIGINT) AS cumulative_frauds
FROM agg
"""

CHRONOLOGICAL_CUMULATIVE_FRAUD_SQL = """
WITH agg AS (SELECT CAST(floor(Time / 3600) AS BIGINT) AS hour, count(*) FILTER (WHERE Class = 1) AS hourly_frauds
  FROM card_txns WHERE Time IS NOT NULL GROUP BY 1)
SELECT hour, hourly_frauds, CAST(sum(hourly_frauds) OVER (ORDER BY hour) AS BIGINT) AS cumulative_frauds FROM agg
"""

TOP_FRAUDS_SQL = _SILVER_CTE + """
SELECT txn_id, Time, hour_of_day, Amount, CASE WHEN Amount > -1 THEN ln(1 + Amount) END AS amount_log,
  is_night, V1, V2, V3, V4, V5, amount_rank
FROM (SELECT *, CAST(rank() OVER (ORDER BY Amount DESC NULLS LAST) AS INTEGER) AS amount_rank
      FROM silver WHERE Class = 1)
WHERE amount_rank <= 10
"""

RATE_BY_DAY_HOUR_SQL = _SILVER_CTE + f"""
SELECT day_number, hour_of_day, count(*) AS total_txns, count(*) FILTER (WHERE Class = 1) AS fraud_count,
  count(*) FILTER (WHERE Class = 0) AS legit_count, {_sql_rate()} AS fraud_rate_pct
FROM silver GROUP BY 1, 2
"""

BAND_BY_PERIOD_RATES_SQL = _SILVER_CTE + f"""
SELECT amount_bucket, CASE WHEN is_night = 1 THEN 'Night (12AM-5AM)' ELSE 'Day (6AM-11PM)' END AS time_of_day,
  count(*) AS total_txns, count(*) FILTER (WHERE Class = 1) AS fraud_count, {_sql_rate()} AS fraud_rate_pct
FROM silver GROUP BY 1, 2
"""

PEAK_RISK_BUCKET_SQL = f"""
WITH b AS ({AMOUNT_BUCKETS_SQL})
SELECT *, CASE WHEN fraud_rate_pct = max(fraud_rate_pct) OVER () THEN 1 ELSE 0 END AS is_peak FROM b
"""

AMOUNT_NTILES_SQL = f"""
WITH r AS (SELECT Amount, Class, row_number() OVER (ORDER BY Amount, txn_id) AS pos, count(*) OVER () AS n
           FROM card_txns WHERE Amount IS NOT NULL),
t AS (SELECT *, n // 10 AS q, n % 10 AS m FROM r),
u AS (SELECT *, CASE WHEN pos <= m * (q + 1) THEN (pos - 1) // (q + 1) + 1
                     ELSE m + (pos - m * (q + 1) - 1) // q + 1 END AS tile FROM t)
SELECT CAST(tile AS INTEGER) AS tile, min(Amount) AS min_amount, max(Amount) AS max_amount, count(*) AS total_txns,
  count(*) FILTER (WHERE Class = 1) AS fraud_count, {_sql_rate()} AS fraud_rate_pct
FROM u GROUP BY tile
"""

HOURLY_RATE_INTERVAL_SQL = _SILVER_CTE + f"""
, a AS (SELECT hour_of_day, count(*) AS total_txns, count(*) FILTER (WHERE Class = 1) AS fraud_count,
    {_sql_rate()} AS fraud_rate_pct FROM silver GROUP BY 1),
w AS (SELECT *, fraud_count / total_txns AS p, {Z95} * {Z95} AS z2 FROM a)
SELECT hour_of_day, total_txns, fraud_count, fraud_rate_pct,
  100 * ((p + z2 / (2 * total_txns)) - {Z95} * sqrt(p * (1 - p) / total_txns + z2 / (4 * total_txns * total_txns)))
    / (1 + z2 / total_txns) AS rate_low_pct,
  100 * ((p + z2 / (2 * total_txns)) + {Z95} * sqrt(p * (1 - p) / total_txns + z2 / (4 * total_txns * total_txns)))
    / (1 + z2 / total_txns) AS rate_high_pct
FROM w
"""

AMOUNT_DECILE_BY_PERIOD_SQL = _SILVER_CTE + f"""
, r AS (SELECT Class, CASE WHEN is_night = 1 THEN 'Night (12AM-5AM)' ELSE 'Day (6AM-11PM)' END AS time_of_day,
    row_number() OVER (ORDER BY Amount, txn_id, Class,
      CASE WHEN is_night = 1 THEN 'Night (12AM-5AM)' ELSE 'Day (6AM-11PM)' END) AS pos,
    count(*) OVER () AS n FROM silver WHERE Amount IS NOT NULL),
t AS (SELECT *, n // 10 AS q, n % 10 AS m FROM r),
u AS (SELECT *, CASE WHEN pos <= m * (q + 1) THEN (pos - 1) // (q + 1) + 1
                     ELSE m + (pos - m * (q + 1) - 1) // q + 1 END AS tile FROM t)
SELECT CAST(tile AS INTEGER) AS tile, time_of_day, count(*) AS total_txns,
  count(*) FILTER (WHERE Class = 1) AS fraud_count, {_sql_rate()} AS fraud_rate_pct
FROM u GROUP BY ALL
"""
