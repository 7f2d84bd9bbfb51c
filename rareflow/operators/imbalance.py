"""Class imbalance: class weights and oversampling of the rare label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareflow.functions.numeric import pct_half_up


def _label_counts(df: DataFrame, label: str = "Class"):
    lab = F.col(label)
    return df.select(F.struct(
        F.count(F.lit(1)).alias("N"),
        F.count_if(lab == 0).alias("n_neg"),
        F.count_if(lab == 1).alias("n_pos"),
    )).scalar()


def class_weights(df: DataFrame, label: str = "Class") -> DataFrame:
    """Per label 0 and 1 present: n and class_weight = N / (2 n), N counting every row
    (NULL labels included)."""
    lab = F.col(label)
    counts = df.where(lab.isin(0, 1)).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.withColumn("class_weight", total.cast("double") / (F.col("n") * F.lit(2))).orderBy(label)


def ratio_column(n_neg, n_pos, divisor: int = 10):
    """floor(n_neg / n_pos / divisor), at least 1; NULL when there is no positive."""
    r = F.floor(F.try_divide(F.try_divide(n_neg.cast("double"), n_pos), F.lit(float(divisor))))
    return F.when(n_pos > 0, F.greatest(r, F.lit(1))).cast("int")


def oversample_ratio(df: DataFrame, divisor: int = 10, label: str = "Class") -> DataFrame:
    """One row: n_neg, n_pos and the number of copies per positive that brings positives to
    about 1/divisor of the rows."""
    lab = F.col(label)
    out = df.agg(F.count_if(lab == 0).alias("n_neg"), F.count_if(lab == 1).alias("n_pos"))
    return out.withColumn("ratio", ratio_column(F.col("n_neg"), F.col("n_pos"), divisor))


def oversample(df: DataFrame, divisor: int = 10, label: str = "Class") -> DataFrame:
    """Every label-0 row once and every label-1 row `ratio` times; other labels dropped.

    One scan: the ratio is a scalar subquery, and positives are multiplied with
    explode(array_repeat) instead of a union of `ratio` scans.
    """
    c = _label_counts(df, label)
    lab = F.col(label)
    cols = df.columns
    with_ratio = df.withColumn("_ratio", ratio_column(c["n_neg"], c["n_pos"], divisor))
    copies = F.when(lab == 1, F.col("_ratio")).when(lab == 0, F.lit(1)).otherwise(F.lit(0))
    return (with_ratio.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), copies)))
            .select(*cols))


def balanced_class_counts(oversampled: DataFrame, label: str = "Class") -> DataFrame:
    """Label counts of an oversampled set, with their percentage of it (4 dp)."""
    from pyspark.sql import Window
    out = oversampled.groupBy(label).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
    total = F.sum("n").over(Window.partitionBy())
    return out.withColumn("pct", pct_half_up(F.col("n"), total, 4)).orderBy(label)


CLASS_WEIGHTS_SQL = """
SELECT Class, count(*) AS n, (SELECT count(*) FROM card_txns) / (2.0 * count(*)) AS class_weight
FROM card_txns WHERE Class IN (0, 1) GROUP BY Class
"""

OVERSAMPLE_RATIO_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE Class = 0) AS n_neg, count(*) FILTER (WHERE Class = 1) AS n_pos FROM card_txns)
SELECT n_neg, n_pos, CAST(CASE WHEN n_pos > 0 THEN greatest(floor(n_neg / n_pos / 10), 1) END AS INTEGER) AS ratio FROM c
"""

BALANCED_CLASS_COUNTS_SQL = f"""
WITH r AS ({OVERSAMPLE_RATIO_SQL}),
c AS (SELECT 0 AS Class, n_neg AS n FROM r UNION ALL SELECT 1, CAST(ratio AS BIGINT) * n_pos FROM r),
p AS (SELECT CAST(Class AS INTEGER) AS Class, n FROM c WHERE n > 0)
SELECT Class, n, (2 * 100 * 10000 * n + (SELECT sum(n) FROM p)) // (2 * (SELECT sum(n) FROM p)) / 10000.0 AS pct FROM p
"""
