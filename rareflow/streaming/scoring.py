"""Scoring of arriving transactions with a trained forest.

The scaler and the model are fitted before the stream starts and shipped to the
executors with the plan; each batch scores its usable rows and appends them through a
file sink, whose checkpoint keeps a restart from scoring written rows again.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareflow.operators.models import FeatureScaler
from rareflow.operators.quality import invalid_reason
from rareflow.operators.silver import with_features
from rareflow.streaming.common import run


def score_stream(stream: DataFrame, scaler: FeatureScaler, forest) -> DataFrame:
    """Usable rows scored: txn_id, Class, probability, prediction, scored_at (batch time)."""
    usable = with_features(stream.where(invalid_reason().isNull()))
    vec = usable.withColumn(forest.getFeaturesCol(), array_to_vector(scaler.column()))
    out = forest.transform(vec)
    prob = vector_to_array(F.col(forest.getProbabilityCol()))[1]
    return out.select("txn_id", "Class", prob.alias("probability"),
                      F.when(prob > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
                      F.current_timestamp().alias("scored_at"))


def start_scoring(stream: DataFrame, scaler: FeatureScaler, forest, table: str, checkpoint: str,
                  available_now: bool = True):
    writer = (score_stream(stream, scaler, forest).writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run(writer, available_now)
