"""Distributed ranks and running sums against a brute-force computation, with ties,
NULL groups and one value held by a third of the rows."""

import random

import pandas as pd
from pyspark.sql import functions as F

from rareflow.operators import windows


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        group = rnd.choice(["a", "b", None])
        key = 5.0 if i % 3 == 0 else float(rnd.randint(0, 400))  # a third share one key
        rows.append((group, key, i, rnd.randint(0, 3)))
    df = spark.createDataFrame(rows, "g string, k double, id long, v long")
    out = windows.running_totals(df, ["k", "id"], ["v"], by=["g"], names=["cum"], num_partitions=7)
    got = {r.id: r.cum for r in out.collect()}
    pdf = pd.DataFrame(rows, columns=["g", "k", "id", "v"]).sort_values(["k", "id"])
    pdf["cum"] = pdf.groupby(pdf["g"].fillna("<null>"))["v"].cumsum()
    assert got == dict(zip(pdf["id"], pdf["cum"]))


def test_positions_descending_and_ungrouped(spark):
    df = spark.createDataFrame([(i, float(i % 10)) for i in range(200)], "id long, s double")
    out = windows.positions(df, [F.desc("s"), F.asc("id")], name="pos", num_partitions=5)
    got = [r.id for r in out.orderBy("pos").collect()]
    expected = [i for _, i in sorted(((-(i % 10), i) for i in range(200)))]
    assert got == expected
    assert sorted(r.pos for r in out.collect()) == list(range(1, 201))


def test_ntile_sizes(spark):
    df = spark.createDataFrame([(i, 7) for i in range(1, 8)], "pos long, n long")
    tiles = [r[0] for r in df.select(windows.ntile_of_position(F.col("pos"), F.col("n"), 3)).collect()]
    assert tiles == [1, 1, 1, 2, 2, 3, 3]
    small = spark.createDataFrame([(i, 3) for i in range(1, 4)], "pos long, n long")
    assert [r[0] for r in small.select(windows.ntile_of_position(F.col("pos"), F.col("n"), 10)).collect()] == [1, 2, 3]


def test_rank_gaps(spark):
    df = spark.createDataFrame([("a", 5), ("b", 3), ("c", 3), ("d", 1)], "k string, v long")
    got = {r.k: r.r for r in windows.rank_by(df, "v", "r").collect()}
    assert got == {"a": 1, "b": 2, "c": 2, "d": 4}


def test_top_k_keeps_ties(spark):
    amounts = [100.0 - i for i in range(9)] + [50.0, 50.0, 40.0]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(amounts)], "id long, Amount double")
    out = windows.top_k_with_ties(df, F.desc("Amount"), 10, "rank").collect()
    assert len(out) == 11
    assert sorted(r["rank"] for r in out if r.Amount == 50.0) == [10, 10]


def brute_tiles(sizes, n):
    total = sum(sizes)
    q, m = divmod(total, n)
    tiles, pos = [], 0
    for i in range(n):
        size = q + (1 if i < m else 0)
        tiles.extend([i + 1] * size)
    out, start = [], 0
    for s in sizes:
        out.append(tiles[start:start + s])
        start += s
    return out


def test_weighted_tiles_split_copies(spark):
    # Key 2 is one group of copies holding a third of the rows.
    sizes = [3, 1, 40, 5, 2, 2, 30, 1, 7, 4, 25]
    sizes[2] = sum(sizes) // 2
    keys = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)], "k long, n long")
    total = sum(sizes)
    got = windows.weighted_tiles(keys, ["k"], F.lit(total), 10).collect()
    expected = {}
    for k, tiles in enumerate(brute_tiles(sizes, 10)):
        for t in tiles:
            expected[(k, t)] = expected.get((k, t), 0) + 1
    assert {(r.k, r.tile): r.rows for r in got} == expected


def test_expand_counts(spark):
    df = spark.createDataFrame([("a", 10), ("b", 1), ("c", 0)], "k string, n long")
    out = windows.expand_counts(df, "n", chunk=3)
    assert sorted(r.k for r in out.collect()) == ["a"] * 10 + ["b"]


def test_stratified_split_with_hot_key(spark):
    from rareflow.operators import splits
    rows = [(7, 0)] * 300 + [(i, 0) for i in range(8, 708)] + [(i, 1) for i in range(1000, 1010)]
    df = spark.createDataFrame(rows, "txn_id long, Class int")
    out = splits.stratified_split(df)
    assert out.count() == len(rows)
    train = {r.Class: r["count"] for r in out.where(F.col("split") == "train").groupBy("Class").count().collect()}
    assert train == {0: 800, 1: 8}


def test_running_max_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [(i, float(rnd.randint(0, 1000)), rnd.choice(["a", "b"])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, t double, g string")
    out = windows.running_totals(df, ["id"], ["t"], by=["g"], names=["m"], num_partitions=6, how="max")
    got = {r.id: r.m for r in out.collect()}
    best = {}
    for i, t, g in rows:
        best[g] = max(best.get(g, t), t)
        assert got[i] == best[g]


def test_late_arrivals(spark):
    from rareflow.operators.quality import late_arrivals
    times = [100.0, 200.0, 150.0, 300.0, 290.0, None, 4000.0]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "txn_id long, Time double")
    out = {r.hour_of_day: r for r in late_arrivals(df).collect()}
    assert (out[0].rows, out[0].late_rows, out[0].max_lateness_sec) == (5, 2, 50.0)
    assert (out[1].rows, out[1].late_rows) == (1, 0)
