"""Links between similar items that share a bucket, and the components they form.

Candidate search puts items into buckets. Buckets with the same members count as one, and
within a bucket every pair is compared exactly. Buckets too large for one task are cut into
blocks that meet pair by pair, so a group of copies of any size is spread over tasks. Only
one row per item and block comes back (its number of links and its smallest relative), never
the pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareflow.llm.batches import groups

#: Items of a block, items of small buckets compared at once, and columns of shared elements multiplied at once.
BLOCK, TOGETHER, COLUMNS = 256, 32, 4096


def shared_buckets(keys: DataFrame) -> DataFrame:
    """Of (item, key, ...), the rows whose key has several items, with `n` (items of the key)
    and `bucket`, which is equal for keys with the same items."""
    members = keys.groupBy("key").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("item")).alias("x"),
        F.bit_xor(F.xxhash64("item", F.lit(1))).alias("y")).where("n > 1")
    return keys.join(members.select("key", "n", F.xxhash64("n", "x", "y").alias("bucket")), "key")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of each pair of sets (arrays without repeated elements)."""
    n = len(sets)
    out = np.zeros((n, n), dtype=np.float32)
    elements, rows = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    if not len(elements):
        return out
    order = np.argsort(elements, kind="stable")
    elements, rows = elements[order], rows[order]
    column = np.cumsum(np.append(False, elements[1:] != elements[:-1]))
    shared = np.bincount(column) > 1
    rows, column = rows[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((n, int(column[b - 1]) - start + 1), dtype=np.float32)
        part[rows[a:b], column[a:b] - start] = 1
        out += part @ part.T
    return out


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs have a Jaccard similarity of at least `threshold`."""
    common = overlaps(sets).astype(np.float64)
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    found = (common > 0) & (common >= threshold * (sizes[:, None] + sizes - common) - 1e-9)
    np.fill_diagonal(found, False)
    return found


def _lowest(linked: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Smallest item that links lead to from each item."""
    low = items
    while True:
        new = np.minimum(low, np.where(linked, low, np.iinfo(np.int64).max).min(axis=1))
        if (new == low).all():
            return low
        low = new


def _compare(group: dict[str, list], elements: Callable[[list[str]], list[np.ndarray]], threshold: float) -> pa.RecordBatch:
    """Compare the items of one bucket's blocks, or of several small buckets at once."""
    items, side, bucket, lo, hi = (np.array(group[name], dtype=np.int64) for name in ("item", "side", "bucket", "lo", "hi"))
    contents = list(dict.fromkeys(group["content"]))
    sets = dict(zip(contents, elements(contents)))
    linked = similar([sets[content] for content in group["content"]], threshold)
    for part in (bucket, lo, hi):
        linked &= part[:, None] == part
    linked &= (lo == hi) | (side[:, None] != side)
    # A pair that shares several buckets counts in the smallest of them.
    earlier = overlaps([np.array([b for b in buckets if b < own], dtype=np.int64)
                        for own, buckets in zip(group["bucket"], group["buckets"])])
    counts = (linked & (earlier == 0)) @ np.array(group["weight"], dtype=np.int64)
    return pa.RecordBatch.from_arrays([pa.array(items), pa.array(counts.astype(np.int64)),
                                       pa.array(_lowest(linked, items))], names=["item", "links", "low"])


def bucket_links(members: DataFrame, contents: DataFrame, elements: Callable[[list[str]], list[np.ndarray]],
                 threshold: float) -> DataFrame:
    """Compare all items of each bucket: (item, links, low) for items with a link.

    `members` has (item, bucket, n), `contents` (item, content, weight) with a row per item.
    `elements` makes the items' sets from their contents; `links` adds up the weights of the other
    items with a similarity of `threshold` or more, each once; `low` is an item that the item
    is connected with, for `components`.
    """
    listed = members.select("item", "bucket", "n").distinct().groupBy("item").agg(
        F.collect_list(F.struct("bucket", "n")).alias("in"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    rows = (listed.join(contents, "item")
            .select("item", "content", "weight", F.col("in.bucket").alias("buckets"), F.inline("in"))
            .withColumn("side", F.pmod(F.xxhash64("item", "bucket"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("bucket", F.least("side", "other").alias("lo"), F.greatest("side", "other").alias("hi"),
                    "side", "item", "weight", "buckets", "content"))
    block = ["bucket", "lo", "hi"]

    def run(batches):
        for group in groups(batches, block, TOGETHER):
            if len(group["item"]) > 1:
                yield _compare(group, elements, threshold)

    found = rows.repartition(*block).sortWithinPartitions(*block).mapInArrow(run, "item bigint, links bigint, low bigint")
    return found.groupBy("item", "low").agg(F.sum("links").alias("links")).where("links > 0 or low < item").checkpoint()


def components(edges: DataFrame) -> DataFrame:
    """Smallest item of each component: (item, component) for all items of `edges` (a, b)
    but those smallest ones. Neighbours are hung on the smallest item near them until every
    tree is a star; rounds grow with the logarithm of the longest path."""
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    mark = None
    while True:
        both = now.union(now.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = hung.groupBy("a").agg(F.min("b").alias("low"))
        moved = hung.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = low.select("a", F.col("low").alias("b")).union(moved).distinct().checkpoint()
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == mark:
            return now.select(F.col("a").alias("item"), F.col("b").alias("component"))
        mark = seen
