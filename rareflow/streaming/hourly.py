"""The hourly fraud KPI maintained over a stream of transactions.

A streaming aggregation keyed by hour of day keeps its running counts in the state
store of the checkpoint; each batch rewrites the small result table, so a restart resumes
from the checkpointed counts without counting any row twice. Late rows still count: the
KPI folds all days together and has no event-time cut-off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareflow.functions import features as fx
from rareflow.operators.kpis import rate_aggregates, with_rate
from rareflow.streaming.common import overwrite_each_batch, run


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Streaming counts per hour of day: total_txns, fraud_count, legit_count."""
    return stream.groupBy(fx.hour_of_day("Time").alias("hour_of_day")).agg(*rate_aggregates())


def start_hourly_fraud(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    writer = (hourly_counts(stream).writeStream.outputMode("complete")
              .foreachBatch(overwrite_each_batch(table)).option("checkpointLocation", checkpoint))
    return run(writer, available_now)


def read_hourly_fraud(spark: SparkSession, table: str) -> DataFrame:
    """The KPI table with its fraud rate."""
    out = with_rate(spark.read.parquet(table))
    return out.select("hour_of_day", "total_txns", "fraud_count", "legit_count",
                      "fraud_rate_pct").orderBy(F.asc_nulls_first("hour_of_day"))
