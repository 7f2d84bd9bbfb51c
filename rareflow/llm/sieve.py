"""A bit map of fixed size that lets through the rows a later join can use.

It holds a bit per slot of a hash, 8 MB whatever the number of hashes. Rows that it lets
through in vain are dropped by the join, so results don't depend on it; a set so large that
every bit is on just saves nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


def sieve(hashes: DataFrame) -> Broadcast:
    """The bit map of a DataFrame's only column, 64-bit hashes."""
    slot = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - BITS)
    words = (hashes.select(slot.alias("slot")).where("slot is not null")
             .groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")))

    def pack(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([column.to_numpy().tobytes()], pa.binary())
                                              for column in batch.columns], names=["word", "bits"])

    bits = np.zeros(2 ** (BITS - 6), dtype=np.int64)
    for word, part in words.mapInArrow(pack, "word binary, bits binary").collect():  # 16 MB at most
        bits[np.frombuffer(word, dtype=np.int64)] = np.frombuffer(part, dtype=np.int64)
    return hashes.sparkSession.sparkContext.broadcast(bits)


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes.view(np.uint64) >> np.uint64(64 - BITS)
    return (bits.view(np.uint64)[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
