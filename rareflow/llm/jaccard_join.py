"""Jaccard self-join on word shingles by chosen paths.

A run splits the documents by a shingle sampled from each (the smallest under a hash order
of the run); a bucket that is still large is split again by another, up to DEPTH times, and
small buckets are compared pair by pair. Two documents of similarity J stay together with
probability J per split. Runs are repeated until a pair at the threshold meets with the
target recall even if every run had to split to the full depth.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareflow.llm.batches import map_slices
from rareflow.llm.links import bucket_links, components, shared_buckets
from rareflow.llm.shingles import multipliers, word_sets
from rareflow.sources.lake import checkpoint_root

THRESHOLD, RECALL = 0.8, 0.995
#: Splits of a run at most, and the size of a bucket that is not split further.
DEPTH, SMALL = 3, 64


def runs_needed(threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** DEPTH))


def _sketches(docs: DataFrame, id_col: str, text_col: str, runs: int) -> DataFrame:
    """(id, set, path): a digest of the whole shingle set, null without words, and the
    sampled shingles of each run."""

    def make():
        factors = multipliers(runs * DEPTH)

        def sample(shingles: np.ndarray) -> np.ndarray:
            return np.array([(shingles * f).min() for f in factors], dtype=np.uint64).view(np.int64)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = word_sets([t or "" for t in batch.column(1).to_pylist()])
            return pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([sample(s) if len(s) else None for s in sets], pa.list_(pa.int64()))], names=["id", "set", "path"])

        return step

    return map_slices(docs.select(id_col, F.col(text_col).cast("string")), make, "id bigint, set binary, path array<bigint>")


def _split(classes: DataFrame, runs: int) -> DataFrame:
    """(item, bucket, n) of the buckets to compare."""
    run = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.slice("path", r * DEPTH + 1, DEPTH)))
    rows = classes.select("item", run.alias("run", "path")).withColumn("key", F.xxhash64("run", F.col("path")[0]))
    done = None
    for depth in range(1, DEPTH + 1):
        shared = shared_buckets(rows).checkpoint()
        found = (shared if depth == DEPTH else shared.where(F.col("n") <= SMALL)).select("item", "bucket", "n")
        done = found if done is None else done.union(found)
        if depth < DEPTH:
            rows = shared.where(F.col("n") > SMALL).select(
                "item", "run", "path", F.xxhash64("key", F.col("path")[depth]).alias("key"))
    return done


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      threshold: float = THRESHOLD) -> DataFrame:
    """One row per input row: id, class_id (smallest id reachable over links), copy_of
    (smallest id with the same shingles), n_links (other documents with a similarity of
    `threshold` or more) and kept (the document stands for its class).

    Null, empty and blank texts link with nothing. A text of fewer than five words is one
    shingle. Ids are taken as unique: rows that repeat an id share what it links with, and a
    row without an id links as its exact copies do, or with these alone if none has an id. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    runs = runs_needed(threshold)
    sketches = _sketches(docs, id_col, text_col, runs).checkpoint()
    classes = sketches.where("set is not null").groupBy("set").agg(
        F.coalesce(F.min("id"), F.xxhash64("set")).alias("item"), F.count("*").alias("weight"), F.first("path").alias("path")).checkpoint()
    contents = (docs.select(F.col(id_col).cast("bigint").alias("item"), F.col(text_col).cast("string").alias("content"))
                .join(classes.select("item", "weight"), "item"))
    links = bucket_links(_split(classes, runs), contents, word_sets, threshold)
    roots = components(links.select(F.col("item").alias("a"), F.col("low").alias("b")))
    by_item = links.groupBy("item").agg(F.sum("links").alias("links")).join(roots, "item", "left")
    by_set = classes.join(by_item, "item", "left").select(
        "set", "item", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "item").alias("class_id")).checkpoint()
    class_id = F.coalesce("class_id", "id")
    return sketches.select("id", "set").join(by_set, "set", "left").select(
        F.col("id").alias(id_col), class_id.alias("class_id"), F.coalesce("item", "id").alias("copy_of"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce(class_id == F.col("id"), F.lit(True)).alias("kept"))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows without those that another document of their class stands for."""
    gone = similar_documents(docs, id_col, text_col).where("not kept").select(id_col)
    return docs.join(gone, id_col, "left_anti")
