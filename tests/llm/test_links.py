"""Comparing the items of many small buckets at once."""

import numpy as np
import pyarrow as pa

from rareflow.llm import links
from rareflow.llm.batches import groups
from rareflow.llm.shingles import character_sets

KEYS = ["bucket", "lo", "hi"]


def test_small_groups_come_together():
    batches = [pa.RecordBatch.from_pydict({"k": k}) for k in ([1, 1, 2], [2, 3, 4, 4, 4, 4], [4], [5])]
    alone = [g["k"] for g in groups(iter(batches), ["k"])]
    assert alone == [[1, 1], [2, 2], [3], [4] * 5, [5]]
    together = [g["k"] for g in groups(iter(batches), ["k"], rows=4)]
    assert sum(together, []) == sum(alone, []) and len(together) < len(alone)
    assert all(len(g) <= 4 or len(set(g)) == 1 for g in together)
    assert all(sum(k in g for g in together) == 1 for k in range(1, 6))


def test_buckets_compared_together_link_as_alone():
    rng = np.random.default_rng(3)
    lines = ["the same long line of text", "the same long line of texts", "another line that is alone", "the same long line of text!"]
    rows = []
    for bucket in range(12):
        block = [(0, 0), (0, 1)][bucket % 2]
        for item in rng.choice(40, rng.integers(1, 6), replace=False).tolist():
            rows.append({"bucket": bucket, "lo": block[0], "hi": block[1], "side": item % 2 * block[1], "item": item,
                         "weight": 1 + item % 3, "content": lines[item % 4]})
    for row in rows:
        row["buckets"] = [other["bucket"] for other in rows if other["item"] == row["item"]]
    batch = pa.RecordBatch.from_pylist(rows)

    def found(size):
        parts = [links._compare(g, character_sets, 0.8) for g in groups(iter([batch]), KEYS, size)]
        return len(parts), [row for part in parts for row in part.to_pylist()]

    (many, alone), (few, together) = found(1), found(64)
    assert together == alone and any(row["links"] for row in alone)
    assert few < many
