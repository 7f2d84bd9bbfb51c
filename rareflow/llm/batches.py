"""Arrow-batched steps: a function over record batches runs in the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Rows handled at once; long texts then hold little memory beside the incoming batch.
SLICE = 512


def map_slices(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
               schema: str | StructType, rows: int = SLICE) -> DataFrame:
    """Apply `make()` (called once per task, to load models) to every slice of `rows` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield step(batch.slice(start, rows))
        # The process waits for other tasks, and what Arrow sets aside for reuse would add up over all that wait.
        batch = step = None
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 1) -> Iterator[dict[str, list]]:
    """Cut batches whose rows arrive sorted by `keys` into one dict of columns per key, or per
    several whole keys as long as they have at most `rows` rows together."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        if not table.num_rows:
            continue
        change = np.zeros(table.num_rows - 1, dtype=bool)
        for k in keys:
            v = table[k].to_numpy()
            change |= v[1:] != v[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist()]
        start = 0
        for b, after in zip(cuts[1:], [*cuts[2:], None]):
            if after is None or after - start > rows:
                yield table.slice(start, b - start).to_pydict()
                start = b
        rest = table.slice(cuts[-1])
    if rest is not None:
        yield rest.to_pydict()
