"""Fuzzy line de-duplication over a whole corpus by MinHash.

Lines are sets of eight-character shingles. Min-hash signatures put similar lines into a
common band with high recall, pairs in a band are compared exactly, and union-find over the
links leaves one line per component: the first, by document id and place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rareflow.llm.batches import map_slices
from rareflow.llm.links import bucket_links, components, shared_buckets
from rareflow.llm.shingles import character_sets, line_codes, multipliers
from rareflow.llm.sieve import passes, sieve
from rareflow.sources.lake import checkpoint_root

THRESHOLD = 0.8
#: Two lines at the threshold share a band with probability 1 - (1 - 0.8 ** ROWS) ** BANDS = 0.991.
BANDS, ROWS = 9, 4


def _digest(line: str) -> int:
    """Lines are told apart by 64 bits of their hash, as a signed integer."""
    x = xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass"))
    return x - 2 ** 64 if x >> 63 else x


def _bands(lines: list[str]) -> np.ndarray:
    """One hash per line and band, from ROWS min-hashes each."""
    runs, begins = line_codes(lines)
    high = (runs >> np.uint64(32)).astype(np.uint32)
    ends = np.append(begins[1:], len(high))
    factors = multipliers(BANDS * ROWS, bits=32)
    out = np.zeros((len(lines), BANDS), dtype=np.uint64)
    start = 0
    while start < len(lines):  # parts that stay in the processor's cache
        stop = max(start + 1, int(np.searchsorted(ends, begins[start] + 100_000)))
        part, at = high[begins[start]:ends[stop - 1]], begins[start:stop] - begins[start]
        for k, factor in enumerate(factors):
            low = np.minimum.reduceat(part * factor, at).astype(np.uint64)
            band = out[start:stop, k // ROWS]
            band ^= low + np.uint64(k // ROWS + 1)
            band *= np.uint64(0x9E3779B97F4A7C15)
            band ^= band >> np.uint64(31)
        start = stop
    return out.view(np.int64)


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, place, line, bands) of every line with a word, `line` being its digest."""

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, place, lines = [], [], []
            for at, text in enumerate(batch.column(1).to_pylist()):
                for k, line in enumerate((text or "").split("\n")):
                    if line and not line.isspace():
                        rows.append(at), place.append(k), lines.append(line)
            distinct = {line: k for k, line in enumerate(dict.fromkeys(lines))}
            which = np.fromiter(map(distinct.__getitem__, lines), np.int64, len(lines))
            digests = np.fromiter(map(_digest, distinct), np.int64, len(distinct))
            bands = _bands(list(distinct)) if distinct else np.zeros((0, BANDS), dtype=np.int64)
            return pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows, pa.int64())), pa.array(place, pa.int32()), pa.array(digests[which]),
                pa.FixedSizeListArray.from_arrays(pa.array(bands[which].ravel()), BANDS).cast(pa.list_(pa.int64()))],
                names=["id", "place", "line", "bands"])

        return step

    asked = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    return map_slices(asked, make, "id bigint, place int, line bigint, bands array<bigint>")


def _shared_keys(lines: DataFrame) -> DataFrame:
    """(item, key) of distinct lines (line, bands) whose band another line may have too.

    Few bands are shared, so only the keys are counted first; a line travels with its key only
    where the sieve of the shared keys lets it through."""
    several = lines.select(F.explode("bands").alias("key")).groupBy("key").count().where("count > 1")
    wanted = sieve(several.select("key"))

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys = batch.column(1).flatten().to_numpy()
            let = passes(wanted.value, keys)
            items = np.repeat(batch.column(0).to_numpy(), BANDS)
            return pa.RecordBatch.from_arrays([pa.array(items[let]), pa.array(keys[let])], names=["item", "key"])

        return step

    return map_slices(lines.select("line", "bands"), make, "item bigint, key bigint", rows=10_000)


def _texts(docs: DataFrame, text_col: str, wanted) -> DataFrame:
    """(item, content) of the distinct lines that the sieve `wanted` lets through."""

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            lines = list({line for text in batch.column(0).to_pylist() for line in (text or "").split("\n")
                          if line and not line.isspace()})
            digests = np.fromiter(map(_digest, lines), np.int64, len(lines))
            let = passes(wanted.value, digests)
            return pa.RecordBatch.from_arrays([pa.array(digests[let]), pa.array(
                [lines[k] for k in np.flatnonzero(let)], pa.string())], names=["item", "content"])

        return step

    found = map_slices(docs.select(F.col(text_col).cast("string")), make, "item bigint, content string")
    return found.groupBy("item").agg(F.min("content").alias("content"))


def first_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                threshold: float = THRESHOLD) -> DataFrame:
    """(id, places): the lines of each document, from 0, that stand for their component."""
    checkpoint_root(docs.sparkSession)
    # From here on each distinct line is one row, with the first place that has it.
    distinct = (_lines(docs, id_col, text_col).groupBy("line")
                .agg(F.min(F.struct("id", "place")).alias("first"), F.first("bands").alias("bands")).checkpoint())
    members = shared_buckets(_shared_keys(distinct)).select("item", "bucket", "n").distinct().checkpoint()
    contents = _texts(docs, text_col, sieve(members.select("item"))).withColumn("weight", F.lit(1))
    links = bucket_links(members, contents, character_sets, threshold)
    roots = components(links.select(F.col("item").alias("a"), F.col("low").alias("b")))
    return (distinct.select("first", "line").join(roots.withColumnRenamed("item", "line"), "line", "left")
            .groupBy(F.coalesce("component", "line").alias("component")).agg(F.min("first").alias("first"))
            .groupBy(F.col("first.id").alias("id")).agg(F.collect_list("first.place").alias("places")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        threshold: float = THRESHOLD, dropped: str | None = None) -> DataFrame:
    """The input rows with only the first line of each component left in their texts, and
    with the number of lines taken out as column `dropped` if that is given.

    Lines without a word stay as they are, as do null texts and rows without an id, whose
    lines take no part. Equal lines are similar; a line of fewer than eight characters is
    similar to equal lines only. Ids are taken as unique: rows that repeat an id keep the
    lines that it stands for. Other columns are passed on. An empty table gives no rows.
    """
    names, text_at, id_at = docs.columns, docs.columns.index(text_col), docs.columns.index(id_col)
    places = first_lines(docs, id_col, text_col, threshold).select(
        F.col("id").alias("_line_id"), F.col("places").alias("_line_places"))
    joined = docs.join(places, F.col(id_col).cast("bigint") == F.col("_line_id"), "left").drop("_line_id")
    schema = T.StructType([*docs.schema.fields, *([T.StructField(dropped, T.LongType())] if dropped else [])])

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts, taken = [], []
            ids, kept = batch.column(id_at).to_pylist(), batch.column(len(names)).to_pylist()
            for own, text, places in zip(ids, batch.column(text_at).to_pylist(), kept):
                lines, stay = (text or "").split("\n"), set(places or ())
                left = [x for k, x in enumerate(lines) if own is None or k in stay or not x or x.isspace()]
                texts.append(text if text is None else "\n".join(left))
                taken.append(len(lines) - len(left))
            columns = [batch.column(k) for k in range(len(names))]
            columns[text_at] = pa.array(texts, pa.string())
            return pa.RecordBatch.from_arrays(columns + [pa.array(taken, pa.int64())] * bool(dropped),
                                              names=[f.name for f in schema.fields])

        return step

    return map_slices(joined, make, schema)
