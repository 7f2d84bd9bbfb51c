"""Data quality: exact repeats, repeated ids, and rows unfit for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareflow.config import V_COLUMNS

# Reasons a row cannot be used for modelling, in the order they are checked.
INVALID_REASONS = ("null_label", "bad_label", "null_time", "null_amount", "negative_amount", "bad_component")


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row: all columns equal, NULL equal to NULL and NaN to NaN.

    A hash aggregate on every column; each task drops its own repeats before the shuffle.
    """
    return df.distinct()


def duplicate_report(df: DataFrame, key: str = "txn_id") -> DataFrame:
    """One row: total_rows, distinct_rows, repeated_rows, repeated_ids (ids on more than one
    row) and conflicting_ids (ids on two or more distinct rows).

    One shuffle on every column gives the distinct rows with their multiplicity; a second,
    on the id, is over distinct rows only.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = per_row.groupBy(key).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    return per_id.agg(
        F.sum("_rows").cast("bigint").alias("total_rows"),
        F.sum("_variants").cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("_rows") > 1).alias("repeated_ids"),
        F.count_if(F.col("_variants") > 1).alias("conflicting_ids"),
    ).select(
        F.coalesce("total_rows", F.lit(0)).alias("total_rows"),
        F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"),
        (F.coalesce("total_rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).alias("repeated_rows"),
        "repeated_ids", "conflicting_ids")


def _missing(c: str):
    return F.col(c).isNull() | F.isnan(c)


def invalid_reason(label: str = "Class"):
    """The first reason a row is unfit for modelling, NULL for a usable row."""
    lab = F.col(label)
    bad_component = F.lit(False)
    for v in V_COLUMNS:
        bad_component = bad_component | _missing(v)
    return (F.when(lab.isNull(), F.lit("null_label"))
            .when(~lab.isin(0, 1), F.lit("bad_label"))
            .when(_missing("Time"), F.lit("null_time"))
            .when(_missing("Amount"), F.lit("null_amount"))
            .when(F.col("Amount") < 0, F.lit("negative_amount"))
            .when(bad_component, F.lit("bad_component")))


def invalid_transactions(df: DataFrame) -> DataFrame:
    """Rows unfit for modelling, repeats included: txn_id, Time, Amount, Class, reason."""
    out = df.withColumn("reason", invalid_reason())
    return out.where(F.col("reason").isNotNull()).select("txn_id", "Time", "Amount", "Class", "reason")


def valid_transactions(df: DataFrame) -> DataFrame:
    """The rows `invalid_transactions` does not list."""
    return df.where(invalid_reason().isNull())


DUPLICATE_REPORT_SQL = """
WITH per_row AS (SELECT *, count(*) AS copies FROM card_txns GROUP BY ALL),
per_id AS (SELECT txn_id, sum(copies) AS rows_n, count(*) AS variants FROM per_row GROUP BY txn_id)
SELECT CAST(sum(rows_n) AS BIGINT) AS total_rows, CAST(sum(variants) AS BIGINT) AS distinct_rows,
  CAST(sum(rows_n) - sum(variants) AS BIGINT) AS repeated_rows,
  count(*) FILTER (WHERE rows_n > 1) AS repeated_ids, count(*) FILTER (WHERE variants > 1) AS conflicting_ids
FROM per_id
"""

INVALID_TRANSACTIONS_SQL = """
SELECT txn_id, Time, Amount, Class, reason FROM (
  SELECT *, CASE WHEN Class IS NULL THEN 'null_label' WHEN Class NOT IN (0, 1) THEN 'bad_label'
    WHEN Time IS NULL OR CAST(Time AS VARCHAR) = 'nan' THEN 'null_time' WHEN Amount IS NULL OR CAST(Amount AS VARCHAR) = 'nan' THEN 'null_amount'
    WHEN Amount < 0 THEN 'negative_amount'
    WHEN """ + " OR ".join(f"{v} IS NULL OR CAST({v} AS VARCHAR) = 'nan'" for v in V_COLUMNS) + """ THEN 'bad_component' END AS reason
  FROM card_txns) WHERE reason IS NOT NULL
"""


def late_arrivals(df: DataFrame, order: str = "txn_id") -> DataFrame:
    """How late rows arrive: in delivery (`order`) order, a row is late when an earlier row
    has a larger Time; its lateness is that largest earlier Time minus its own. Per hour of
    day: rows, late_rows, max_lateness_sec and p99_lateness_sec (approximate), the figures
    that size a streaming watermark. Rows without a Time are left out.

    The running maximum is the distributed one of `windows.running_totals`, so no task
    sees more than its range of the delivery order.
    """
    from rareflow.functions.features import hour_of_day
    from rareflow.operators.windows import running_totals
    timed = df.where(F.col("Time").isNotNull() & ~F.isnan("Time")).select(order, "Time")
    seen = running_totals(timed, [order, "Time"], ["Time"], names=["_latest"], how="max")
    lateness = F.col("_latest") - F.col("Time")
    late = seen.withColumn("_late", lateness).withColumn("hour_of_day", hour_of_day("Time"))
    return late.groupBy("hour_of_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_late") > 0).alias("late_rows"),
        F.max("_late").alias("max_lateness_sec"),
        F.percentile_approx("_late", 0.99, 10000).alias("p99_lateness_sec"),
    ).orderBy("hour_of_day")
