"""De-duplication of re-sent transaction rows in a stream.

By default the state holds every distinct row seen (all columns as the key), so a repeat
that arrives any number of rows later is still dropped; the output is append-only. That
state grows with the distinct rows, so at scale either run it with the RocksDB state store
provider or bound it with `within`: repeats are then dropped when they arrive within that
event-time delay of the watermark, and the state of a row is released once the watermark
passes it. `within` must exceed how late rows arrive (see `quality.late_arrivals`), or
late rows are dropped with the state. Rows without a Time have no event time and keep the
exact de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareflow.streaming.common import event_time, run


def dedup_stream(stream: DataFrame, within: str | None = None) -> DataFrame:
    """The first occurrence of every distinct row (NULL equal to NULL, NaN to NaN)."""
    if within is None:
        return stream.dropDuplicates()
    cols = stream.columns
    has_time = F.col("Time").isNotNull() & ~F.isnan("Time")
    timed = (stream.where(has_time).withColumn("_event", event_time())
             .withWatermark("_event", within).dropDuplicatesWithinWatermark(cols).select(*cols))
    untimed = stream.where(~has_time | F.col("Time").isNull()).dropDuplicates()
    return timed.unionByName(untimed)


def start_dedup(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                within: str | None = None):
    writer = (dedup_stream(stream, within).writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run(writer, available_now)
