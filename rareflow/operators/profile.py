"""Profiling: shape, schema check, label balance, amount statistics, NULL and NaN counts.

Each profile is one aggregate pass over the table (all columns at once where it applies),
returned as a small DataFrame rather than printed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rareflow.config import EXPECTED_TXN_SCHEMA
from rareflow.functions import features as fx
from rareflow.functions.numeric import avg_half_up, ratio_half_up
from rareflow.operators import windows

log = logging.getLogger(__name__)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows (every row) and n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"))


def schema_report(spark: SparkSession, df: DataFrame, expected: T.StructType = EXPECTED_TXN_SCHEMA,
                  fail: bool = False) -> DataFrame:
    """Compare a table's schema with the expected one, names matched ignoring case.

    One row per column name in either: column, actual_type, expected_type and status
    ('ok', 'mistyped', 'missing' or 'extra'). Warns, or raises with ``fail=True``, when a
    column is missing or mistyped. Only the schemas are compared; no data is read.
    """
    actual = {f.name.lower(): f for f in df.schema.fields}
    wanted = {f.name.lower(): f for f in expected.fields}
    rows = []
    for f in expected.fields:
        a = actual.get(f.name.lower())
        if a is None:
            rows.append((f.name, None, f.dataType.simpleString(), "missing"))
        else:
            status = "ok" if a.dataType == f.dataType else "mistyped"
            rows.append((a.name, a.dataType.simpleString(), f.dataType.simpleString(), status))
    for f in df.schema.fields:
        if f.name.lower() not in wanted:
            rows.append((f.name, f.dataType.simpleString(), None, "extra"))
    problems = [r for r in rows if r[3] in ("missing", "mistyped")]
    if problems:
        message = "schema check failed: " + ", ".join(f"{r[0]} {r[3]}" for r in problems)
        if fail:
            raise ValueError(message)
        log.warning(message)
    schema = "column string, actual_type string, expected_type string, status string"
    return spark.createDataFrame(rows, schema)


def class_counts(df: DataFrame, label: str = "Class") -> DataFrame:
    """Rows per label value, NULL its own group: (Class, n)."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).orderBy(F.asc_nulls_first(label))


def class_distribution(df: DataFrame, label: str = "Class") -> DataFrame:
    """Rows per label value and their percentage of all rows (2 dp)."""
    out = df.groupBy(label).agg(F.count(F.lit(1)).alias("Total_transaction"))
    out = windows.share_of_total(out, "Total_transaction", "Percentage_Distribution", 2)
    return out.orderBy(F.asc_nulls_first(label))


def amount_stats(df: DataFrame, label: str = "Class", amount: str = "Amount") -> DataFrame:
    """Per label: mean, min, max and sample standard deviation of amounts, each 2 dp."""
    a = F.col(amount)
    return df.groupBy(label).agg(
        avg_half_up(a).alias("avg_amount"),
        F.round(F.min(a), 2).alias("min_amount"),
        F.round(F.max(a), 2).alias("max_amount"),
        F.round(F.stddev_samp(a), 2).alias("stddev_amount"),
    ).orderBy(F.asc_nulls_first(label))


def elapsed_hour_counts(df: DataFrame, limit: int = 50) -> DataFrame:
    """Rows per (elapsed hour, label), hours not wrapped at 24; the first `limit` groups in
    (hour, label) order, NULLs first. Spark plans the order-and-limit as a top-k per task."""
    out = df.groupBy(fx.elapsed_hour("Time").alias("hour"), "Class").agg(F.count(F.lit(1)).alias("count"))
    return out.orderBy(F.asc_nulls_first("hour"), F.asc_nulls_first("Class")).limit(limit)


def null_counts(df: DataFrame) -> DataFrame:
    """One row: the NULL count of every column, same names and order (NaN is not NULL)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def nan_counts(df: DataFrame) -> DataFrame:
    """One row per floating-point column: column, null_count and nan_count, in one pass."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    wide = df.agg(*[F.struct(F.count_if(F.col(c).isNull()).alias("null_count"),
                             F.count_if(F.isnan(c)).alias("nan_count")).alias(c) for c in cols])
    long = wide.unpivot([], cols, "column", "counts")
    return long.select("column", "counts.null_count", "counts.nan_count")


def feature_means(silver: DataFrame) -> DataFrame:
    """Per label: mean hour and amount (2 dp), night and small-amount shares (4 dp)."""
    n = F.count(F.lit(1))
    return silver.groupBy("Class").agg(
        ratio_half_up(F.sum("hour_of_day"), F.count("hour_of_day"), 2).alias("avg_hour"),
        avg_half_up("Amount").alias("avg_amount"),
        ratio_half_up(F.sum("is_night"), n, 4).alias("night_rate"),
        ratio_half_up(F.sum("is_small_amount"), n, 4).alias("small_amount_rate"),
    ).orderBy(F.asc_nulls_first("Class"))


def preview(df: DataFrame, n: int = 10, columns=("txn_id", "Time", "Amount", "Class"), order=None) -> DataFrame:
    """The first n rows of chosen columns in a given order (by default Time, NULLs last,
    then txn_id)."""
    order = order or [F.asc_nulls_last("Time"), F.asc("txn_id")]
    return df.select(*columns).orderBy(*order).limit(n)


CLASS_COUNTS_SQL = "SELECT Class, count(*) AS n FROM card_txns GROUP BY Class"

CLASS_DISTRIBUTION_SQL = """
SELECT Class, count(*) AS Total_transaction,
  (200 * 100 * count(*) + (SELECT count(*) FROM card_txns)) // (2 * (SELECT count(*) FROM card_txns)) / 100.0
    AS Percentage_Distribution
FROM card_txns GROUP BY Class
"""

AMOUNT_STATS_SQL = """
SELECT Class,
  CASE WHEN count(Amount) > 0 THEN sign(sum(CAST(round(Amount * 100) AS BIGINT)))
    * ((2 * abs(sum(CAST(round(Amount * 100) AS BIGINT))) * 100 + 100 * count(Amount)) // (200 * count(Amount)))
    / 100.0 END AS avg_amount,
  round(min(Amount), 2) AS min_amount, round(max(Amount), 2) AS max_amount,
  round(stddev_samp(Amount), 2) AS stddev_amount
FROM card_txns GROUP BY Class
"""

ELAPSED_HOUR_COUNTS_SQL = """
SELECT CAST(floor(Time / 3600) AS BIGINT) AS hour, Class, count(*) AS count
FROM card_txns GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST LIMIT 50
"""

TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, CAST(32 AS INTEGER) AS n_columns FROM card_txns"

PREVIEW_TRANSACTIONS_SQL = """
SELECT txn_id, Time, Amount, Class FROM card_txns ORDER BY Time NULLS LAST, txn_id LIMIT 10
"""

FEATURE_MEANS_SQL = """
WITH s AS (SELECT Class, Amount, CAST(floor(Time / 3600) AS BIGINT) % 24 AS h,
  CASE WHEN CAST(floor(Time / 3600) AS BIGINT) % 24 BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS night,
  CASE WHEN Amount < 10 THEN 1 ELSE 0 END AS small, CAST(round(Amount * 100) AS BIGINT) AS cents FROM card_txns)
SELECT Class,
  CASE WHEN count(h) > 0 THEN (2 * sum(h) * 100 + count(h)) // (2 * count(h)) / 100.0 END AS avg_hour,
  CASE WHEN count(cents) > 0 THEN sign(sum(cents)) * ((2 * abs(sum(cents)) * 100 + 100 * count(cents))
    // (200 * count(cents))) / 100.0 END AS avg_amount,
  (2 * sum(night) * 10000 + count(*)) // (2 * count(*)) / 10000.0 AS night_rate,
  (2 * sum(small) * 10000 + count(*)) // (2 * count(*)) / 10000.0 AS small_amount_rate
FROM s GROUP BY Class
"""
