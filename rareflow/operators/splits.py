"""Train/test splits of usable rows.

The keyed split hashes the transaction id with a seed, so a row lands on the same side on
any cluster, partitioning and rerun; Spark's own `randomSplit` is offered too, but its
membership changes with the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rareflow.functions.numeric import pct_half_up
from rareflow.operators import windows


def split_hash(key="txn_id", seed: int = 42) -> Column:
    """The first 8 hex digits of md5('<seed>:<key>') as an unsigned integer (bigint)."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_split(df: DataFrame, key: str = "txn_id", seed: int = 42, train_percent: int = 80) -> DataFrame:
    """Add split = 'train' when hash mod 100 < train_percent, else 'test'."""
    side = F.when(split_hash(key, seed) % F.lit(100) < F.lit(train_percent), F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn("split", side)


def stratified_split(df: DataFrame, key: str = "txn_id", seed: int = 42, train_percent: int = 80,
                     label: str = "Class") -> DataFrame:
    """Rows (key, label, split) such that each label keeps its share in train: within a
    label, rows ordered by (hash, key) are 'train' up to round-half-up(share x rows of the
    label), the rest 'test'. One output row per input row.

    Rows are counted per (label, key) first, so repeats of a key are one row; running counts
    in (hash, key) order then say how many copies of each key fall before the cut-off.
    """
    keys = df.groupBy(label, key).agg(F.count(F.lit(1)).alias("_c")).withColumn("_h", split_hash(key, seed))
    cum = windows.running_totals(keys, ["_h", key], ["_c"], by=[label], names=["_cum"])
    sizes = keys.groupBy(label).agg(F.sum("_c").alias("_n"))
    joined = cum.join(F.broadcast(sizes), cum[label].eqNullSafe(sizes[label])).drop(sizes[label])
    cut = F.floor((F.col("_n") * F.lit(train_percent) + F.lit(50)) / F.lit(100))
    before = F.col("_cum") - F.col("_c")
    train = F.least(F.greatest(cut - before, F.lit(0)), F.col("_c"))
    sides = joined.select(key, label, train.alias("train"), (F.col("_c") - train).alias("test"))
    long = sides.unpivot([key, label], ["train", "test"], "split", "_copies")
    return windows.expand_counts(long, "_copies").select(key, label, "split")


def random_split(df: DataFrame, seed: int = 42, train: float = 0.8) -> DataFrame:
    """Spark's seeded random split, as a split column ('train' or 'test')."""
    a, b = df.randomSplit([train, 1.0 - train], seed=seed)
    return a.withColumn("split", F.lit("train")).unionByName(b.withColumn("split", F.lit("test")))


def split_balance(split_df: DataFrame, label: str = "Class") -> DataFrame:
    """Rows per (split, label) and their percentage of the split (4 dp)."""
    out = split_df.groupBy("split", label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("split"))
    return out.withColumn("pct", pct_half_up(F.col("n"), total, 4)).orderBy("split", label)


_VALID = """(SELECT * FROM card_txns WHERE Class IN (0, 1) AND Time IS NOT NULL AND CAST(Time AS VARCHAR) <> 'nan'
  AND Amount IS NOT NULL AND CAST(Amount AS VARCHAR) <> 'nan' AND Amount >= 0 AND NOT ("""

KEYED_SPLIT_SQL_TEMPLATE = """
SELECT txn_id, Class, CASE WHEN ('0x' || substr(md5('42:' || CAST(txn_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 80
  THEN 'train' ELSE 'test' END AS split FROM {valid}
"""

STRATIFIED_SPLIT_SQL_TEMPLATE = """
WITH h AS (SELECT txn_id, Class, ('0x' || substr(md5('42:' || CAST(txn_id AS VARCHAR)), 1, 8))::BIGINT AS h FROM {valid}),
r AS (SELECT *, row_number() OVER (PARTITION BY Class ORDER BY h, txn_id) AS pos, count(*) OVER (PARTITION BY Class) AS n FROM h)
SELECT txn_id, Class, CASE WHEN pos <= (n * 80 + 50) // 100 THEN 'train' ELSE 'test' END AS split FROM r
"""


def _valid_sql() -> str:
    from rareflow.config import V_COLUMNS
    bad = " OR ".join(f"{v} IS NULL OR CAST({v} AS VARCHAR) = 'nan'" for v in V_COLUMNS)
    return _VALID + bad + "))"


KEYED_SPLIT_SQL = KEYED_SPLIT_SQL_TEMPLATE.format(valid=_valid_sql())
STRATIFIED_SPLIT_SQL = STRATIFIED_SPLIT_SQL_TEMPLATE.format(valid=_valid_sql())
SPLIT_BALANCE_SQL = f"""
WITH s AS ({KEYED_SPLIT_SQL}), c AS (SELECT split, Class, count(*) AS n FROM s GROUP BY ALL)
SELECT split, Class, n, (2 * 100 * 10000 * n + sum(n) OVER (PARTITION BY split)) // (2 * sum(n) OVER (PARTITION BY split))
  / 10000.0 AS pct FROM c
"""
