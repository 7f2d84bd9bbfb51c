"""Hard negatives: for an anchor and a vector of its label, the vectors of other labels that score
nearly as high.

Every vector is stored with the mean and deviation of its segments. The product of two
segments lies within the product of their deviations around that of their means, so sums over
a few long segments bound a score from both sides. Pairs that cannot be among those asked for
go; the others are bounded again on shorter segments, and what is left is scored exactly.

The anchors meet all vectors part by part: a task holds one part of the table, and the anchors
pass by in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rareflow.llm.batches import map_slices
from rareflow.sources.lake import checkpoint_root

#: Segments per vector, from coarse to fine.
SEGMENTS = (4, 16)
#: Vectors that a task holds, those compared at once, and the anchors that meet them.
PART, BLOCK, ANCHORS = 100_000, 2048, 256
#: Pairs scored at once, and the largest component: scores then fit 64 bits.
PAIRS, LARGEST = 50_000, 1 << 27
#: Bounds are widened by this share of both lengths, more than rounding can take.
ROUNDING = 1e-5


@dataclass
class Vectors:
    """Arrays with a row per vector. `means` and `deviations` have one array per level."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    means: list[np.ndarray]
    deviations: list[np.ndarray]
    lengths: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table) -> Vectors:
        n = batch.num_rows
        summary = _matrix(batch, "summary").astype(np.float32)
        cuts = np.cumsum([m for m in SEGMENTS for _ in "ab"])
        parts = np.split(summary, cuts, axis=1)
        return cls(batch["id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch, "x").reshape(n, -1),
                   parts[0:-1:2], parts[1:-1:2], parts[-1][:, 0])

    def take(self, rows) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.x[rows], [m[rows] for m in self.means],
                       [d[rows] for d in self.deviations], self.lengths[rows])


def _matrix(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    column = batch[name]
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summaries(width: int):
    """A step that fills vectors up to `width` with zeros and adds their segments' means and
    deviations (scaled so that their products add up to bounds) and their lengths."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = np.zeros((batch.num_rows, width))
        for row, values in zip(x, batch.column("x")):
            got = values.values.to_numpy(zero_copy_only=False)
            row[:len(got)] = got
        parts = []
        for segments in SEGMENTS:
            cut = x.reshape(len(x), segments, -1)
            mean = cut.mean(axis=2)
            parts += [mean * np.sqrt(cut.shape[2]), np.sqrt(((cut - mean[:, :, None]) ** 2).sum(axis=2))]
        parts.append(np.sqrt((x ** 2).sum(axis=1, keepdims=True)))
        both = [x.astype(np.int32), np.hstack(parts).astype(np.float32)]
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("label"), *(pa.array(list(m), pa.list_(kind)) for m, kind in
                                                          zip(both, (pa.int32(), pa.float32())))],
            names=["id", "label", "x", "summary"])

    return step


def _scores(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact products of the pairs a[i], b[j]."""
    largest = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    kind = np.float64 if float(largest) ** 2 * a.shape[1] < 2 ** 53 else np.int64
    if 8 * len(i) > len(a) * len(b):
        return (a.astype(kind) @ b.astype(kind).T)[i, j].astype(np.int64)
    parts = [np.einsum("ij,ij->i", a[i[k:k + PAIRS]].astype(kind), b[j[k:k + PAIRS]].astype(kind))
             for k in range(0, len(i), PAIRS)]
    return np.concatenate([np.zeros(0, dtype=np.int64), *parts]).astype(np.int64)


def search(anchors: Vectors, rows: Vectors, low: np.ndarray, high: np.ndarray, k: int, same: bool) -> list[np.ndarray]:
    """For each anchor and each of its ranges low[a, w] to high[a, w], the `k` best rows with a
    score in that range, of the anchor's label or (not `same`) of others: arrays of anchor,
    range, row id and score. Equal scores go by id."""
    ranges = low.shape[1]
    best = [np.zeros(0, dtype=np.int64) for _ in range(3)]  # anchor * ranges + range, id, score
    bar = low.astype(np.float64)  # what a row must reach to be among the k best
    for start in range(0, len(rows.ids), BLOCK):
        block = rows.take(slice(start, start + BLOCK))
        able = ((anchors.labels[:, None] == block.labels) == same) & (anchors.ids[:, None] != block.ids)
        spread = anchors.deviations[0] @ block.deviations[0].T + ROUNDING * np.outer(anchors.lengths, block.lengths)
        middle = anchors.means[0] @ block.means[0].T
        lower, upper = middle - spread, middle + spread
        wanted = np.zeros(able.shape, dtype=bool)
        for w in range(ranges):
            sure = np.where(able & (lower >= low[:, w, None]) & (upper <= high[:, w, None]), lower, -np.inf)
            if len(block.ids) >= k:
                bar[:, w] = np.maximum(bar[:, w], np.partition(sure, -k, axis=1)[:, -k])
            wanted |= able & (upper >= bar[:, w, None]) & (lower <= high[:, w, None])
        i, j = np.nonzero(wanted)
        for mean_a, mean_b, dev_a, dev_b in zip(anchors.means[1:], block.means[1:], anchors.deviations[1:], block.deviations[1:]):
            kept = []
            for at in range(0, len(i), PAIRS):
                p, q = i[at:at + PAIRS], j[at:at + PAIRS]
                spread = np.einsum("ij,ij->i", dev_a[p], dev_b[q]) + ROUNDING * anchors.lengths[p] * block.lengths[q]
                middle = np.einsum("ij,ij->i", mean_a[p], mean_b[q])
                kept.append((((middle + spread)[:, None] >= bar[p]) & ((middle - spread)[:, None] <= high[p])).any(axis=1))
            if kept:
                kept = np.concatenate(kept)
                i, j = i[kept], j[kept]
        score = _scores(anchors.x, block.x, i, j)
        for w in range(ranges):
            fits = (score >= low[i, w]) & (score <= high[i, w]) & (score >= bar[i, w])
            new = (i[fits] * ranges + w, block.ids[j[fits]], score[fits])
            best = [np.concatenate(both) for both in zip(best, new)]
        order = np.lexsort((best[1], -best[2], best[0]))
        place = best[0][order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        last = order[rank == k - 1]
        bar.flat[best[0][last]] = best[2][last]
        best = [column[order[rank < k]] for column in best]
    return [best[0] // ranges, best[0] % ranges, best[1], best[2]]


def _passing(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.RecordBatch]]:
    """Rows arrive sorted by part, a part's vectors before the anchors: each block of anchors with
    the vectors of its part."""
    part, held = None, []
    for batch in batches:
        key = 2 * batch["part"].to_numpy() + batch["anchor"].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            rows = batch.slice(a, b - a)
            if part != key[a] // 2:
                part, held = key[a] // 2, []
            if key[a] % 2 == 0:
                held.append(rows)
            elif held:
                if len(held) > 1:
                    held = [pa.Table.from_batches(held).combine_chunks().to_batches()[0]]
                for start in range(0, b - a, ANCHORS):
                    yield held[0], rows.slice(start, ANCHORS)


def best_in_ranges(anchors: DataFrame, rows: DataFrame, k: int, same: bool) -> DataFrame:
    """For each anchor and each of its ranges, the `k` best rows with a score in that range, of the
    anchor's label or of others: (anchor, range, rank, id, score), ranks from 1.

    Both tables have (id, label, x, summary); anchors also `low` and `high`, arrays with an
    entry per range.
    """
    spark = rows.sparkSession
    parts = max(-(-rows.count() // PART), spark.sparkContext.defaultParallelism)
    none = F.lit(None).cast("array<bigint>")
    held = rows.select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), F.lit(0).alias("anchor"),
                       "id", "label", "x", "summary", none.alias("low"), none.alias("high"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(1).alias("anchor"),
                           "id", "label", "x", "summary", "low", "high")

    def run(batches):
        known, vectors = None, None
        for table, block in _passing(batches):
            if table is not known:
                known, vectors = table, Vectors.read(table)
            one = Vectors.read(block)
            low, high = _matrix(block, "low"), _matrix(block, "high")
            a, w, ids, scores = search(one, vectors, low, high, k, same)
            yield pa.RecordBatch.from_arrays([pa.array(one.ids[a]), pa.array(w.astype(np.int32)), pa.array(ids), pa.array(scores)],
                                             names=["anchor", "range", "id", "score"])

    found = (held.union(asked).repartitionById(parts, F.col("part")).sortWithinPartitions("part", "anchor")
             .mapInArrow(run, "anchor bigint, range int, id bigint, score bigint"))
    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _usable(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, steps: int) -> DataFrame:
    """Rows that take part, with whole numbers for components."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.least(F.greatest(
        F.floor(x.cast("double") * steps), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int"))
    return vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), whole.alias("x"))


def mine(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
         steps: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """Hard negatives for the vectors whose id is divisible by `every`, the anchors: (anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product with the anchor, of components in whole steps of 1 / `steps`.
    The anchor's positives are its best `positives` vectors of the same label. For each of them
    come the best `negatives` vectors of other labels that score `least` to `most` percent of
    it. Equal scores go by the smaller id. Rows with a null id, label or vector, or with a null
    or non-finite component take no part. Shorter vectors count as filled up with zeros, and
    components beyond 2^27 steps as 2^27. Repeated rows are rows of their own, but an id is an
    anchor once (with its smallest label and vector) and never its own partner. An anchor
    without positives, or an empty table, gives no rows.
    """
    checkpoint_root(vectors.sparkSession)
    rows = _usable(vectors, id_col, label_col, vector_col, steps)
    width = rows.agg(F.max(F.size("x"))).first()[0] or 1
    width = -(-width // max(SEGMENTS)) * max(SEGMENTS)
    stored = map_slices(rows, lambda: _summaries(width), "id bigint, label bigint, x array<int>, summary array<float>",
                        rows=BLOCK).checkpoint()
    same = F.struct("label", "x", "summary")
    anchors = (stored.where(F.col("id") % every == 0).groupBy("id").agg(F.min(same).alias("row")).select("id", "row.*"))

    def bounds(low: Column, high: Column) -> list[Column]:
        return [low.cast("array<bigint>").alias("low"), high.cast("array<bigint>").alias("high")]

    anywhere = anchors.select("*", *bounds(F.array(F.lit(-2 ** 62)), F.array(F.lit(2 ** 62))))
    near = best_in_ranges(anywhere, stored, positives, same=True).select(
        "anchor", (F.col("rank") - 1).alias("range"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score")).checkpoint()
    # A range per positive; those that an anchor lacks are empty, as is that of a negative score.
    score = F.collect_list(F.struct("range", "positive_score"))
    listed = near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(score)["positive_score"].alias("scores"))
    slots = F.sequence(F.lit(0), F.lit(positives - 1))
    low = F.transform(slots, lambda k: F.coalesce(F.ceil(F.get("scores", k) * F.lit(least).cast("decimal(3)") / 100), F.lit(1)))
    high = F.transform(slots, lambda k: F.coalesce(F.floor(F.get("scores", k) * F.lit(most).cast("decimal(3)") / 100), F.lit(0)))
    found = best_in_ranges(anchors.join(listed, "id").select("id", "label", "x", "summary", *bounds(low, high)),
                           stored, negatives, same=False)
    return found.join(near, ["anchor", "range"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
