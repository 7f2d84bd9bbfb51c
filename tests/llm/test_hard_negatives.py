"""Hard negatives against a plain search of all pairs."""

import math

import numpy as np
import pytest

from rareflow.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score int, x string"


def plain(rows, every, positives=5, negatives=10):
    """Every anchor's lists by definition, in Python's exact integers."""
    whole = [(i, label, [math.floor(256 * c) for c in v]) for i, v, label in rows
             if i is not None and v is not None and label is not None and all(c is not None and math.isfinite(c) for c in v)]
    out = []
    for i, label, v in whole:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in whole if j != i)
        for s, j, _ in [r for r in scored if r[2] == label][:positives]:
            fits = [r for r in scored if r[2] != label and -30 * s <= -100 * r[0] <= -90 * s][:negatives]
            out += [(i, j, k, n, -s, -t) for k, (t, n, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("dims, scale", [(64, 0.2), (10, 1.0), (3, 30_000.0)])
def test_equals_a_search_of_all_pairs(spark, monkeypatch, dims, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK", 64)
    rng = np.random.default_rng(dims)
    centres = rng.normal(size=(6, dims))
    x = (centres[rng.integers(0, 6, 500)] + 0.6 * rng.normal(size=(500, dims))).astype(np.float32) * np.float32(scale)
    x[100:140] = x[60:100]  # ties
    rows = [(k, v.tolist(), int(rng.integers(0, 4))) for k, v in enumerate(x)]
    rows += [(1000, None, 1), (1010, [float("nan")] * dims, 1), (1020, [None] * dims, 1), (1030, [float("inf")] * dims, 1),
             (1040, [1.0] * dims, None), (None, [1.0] * dims, 1), (1050, [0.0] * dims, 2), (1060, [1.0], 2), (1070, [], 2),
             (1080, [1.0] * dims, 77)]
    df = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA)
    got = sorted(tuple(r) for r in hard_negatives.mine(df, every=10).collect())
    assert got == plain(rows, 10) and len(got) > 500
    assert hard_negatives.mine(df.limit(0)).count() == 0


def test_repeated_rows_and_one_label(spark):
    rows = [(k // 2, [1.0, k // 2 / 64], 1 + (k > 9), 7, "x") for k in range(40)]
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), every=20, most=100, least=0).collect()
    assert {r.anchor_id for r in got} == {0} and all(r.positive_id != 0 for r in got)
    assert [(r.rank, r.negative_id) for r in got if r.positive_id == 1][:3] == [(1, 5), (2, 5), (3, 6)]
    alone = spark.createDataFrame([r for r in rows if r[2] == 1], SCHEMA)
    assert hard_negatives.mine(alone, every=1).count() == 0
