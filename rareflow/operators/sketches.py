"""Approximate aggregates for dashboards and sizing at scale: mergeable sketches that
each task builds over its own rows before a small merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_amount_quantiles(df: DataFrame, qs: Sequence[float] = QUANTILES, accuracy: int = 10000,
                            label: str = "Class", amount: str = "Amount") -> DataFrame:
    """Per label 0 and 1: approximate amount percentiles, rank error at most 1/accuracy of
    the label's rows. One row per (Class, q)."""
    rows = df.where(F.col(label).isin(0, 1) & F.col(amount).isNotNull() & ~F.isnan(amount))
    agg = rows.groupBy(label).agg(F.percentile_approx(amount, list(qs), accuracy).alias("_v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    zipped = agg.select(label, F.explode(F.arrays_zip(qarr.alias("q"), F.col("_v").alias("amount"))).alias("z"))
    return zipped.select(label, F.col("z.q").alias("q"), F.col("z.amount").alias("amount")).orderBy(label, "q")


def approx_distinct(df: DataFrame, column: str = "txn_id", rsd: float = 0.01,
                    name: str = "distinct_txn_ids") -> DataFrame:
    """HyperLogLog++ estimate of the distinct values of a column (relative error about rsd)."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(name))
