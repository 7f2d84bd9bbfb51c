"""Near-duplicate vectors by product quantisation.

Every vector is filed in the inverted list of its nearest centre, as its list and the codes of
its residual in SUBSPACES parts. It is then looked up in the lists nearest to it: a table of
its products with all codewords gives its approximate cosine to every vector of a list from
the codes alone. With the known length of what the codes leave out, that is an upper bound,
so only what may reach the threshold is compared exactly, in double precision, and nothing
is lost within a list. Large lists are cut into blocks, and links are counted where they are
found, so a group of near copies never becomes rows of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareflow.llm.batches import groups, map_slices
from rareflow.llm.links import components
from rareflow.sources.lake import checkpoint_root

THRESHOLD = 0.9
#: The index is fitted on so many vectors at most; a list holds about LIST_SIZE of them all.
SAMPLE_ROWS, LIST_SIZE, LISTS = 20_000, 400, 4096
SUBSPACES, CODEWORDS, PROBES = 16, 64, 16
#: Vectors of a list, and vectors looked up in it, that meet in one block.
BLOCK = 1024


def k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k centres of the points (fewer if there are fewer points), from fixed random starts."""
    rng = np.random.default_rng(7)
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        near = (points @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        n = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(n > 0, sums / np.maximum(n, 1), centres)
    return centres


class Index:
    """Centres of the inverted lists and codewords of each subspace."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centres = k_means(sample, lists)
        width = sample.shape[1]
        self.edges = np.linspace(0, width, min(SUBSPACES, width) + 1).astype(int)
        residual = sample - self.centres[self.probes(sample, 1)[:, 0]]
        self.words = [k_means(residual[:, a:b], CODEWORDS) for a, b in zip(self.edges, self.edges[1:])]

    def probes(self, x: np.ndarray, n: int) -> np.ndarray:
        """The n nearest lists of each vector, the nearest first."""
        far = (self.centres ** 2).sum(1) / 2 - x @ self.centres.T
        n = min(n, far.shape[1])
        some = np.argpartition(far, n - 1, axis=1)[:, :n]
        return np.take_along_axis(some, np.take_along_axis(far, some, 1).argsort(1, kind="stable"), 1)

    def codes(self, x: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each vector, and the length of what they leave out."""
        residual, codes, missed = x - self.centres[home], [], np.zeros(len(x))
        for (a, b), words in zip(zip(self.edges, self.edges[1:]), self.words):
            part = residual[:, a:b]
            codes.append((part @ words.T - (words ** 2).sum(1) / 2).argmax(1).astype(np.uint8))
            missed += ((part - words[codes[-1]]) ** 2).sum(1)
        return np.stack(codes, 1), np.sqrt(missed)

    def bounds(self, x: np.ndarray, home: int, codes: np.ndarray, missed: np.ndarray) -> np.ndarray:
        """Upper bounds of the cosines of vectors `x` to those filed in list `home`."""
        out = (x @ self.centres[home])[:, None] + missed
        for (a, b), words, code in zip(zip(self.edges, self.edges[1:]), self.words, codes.T):
            out += (x[:, a:b] @ words.T)[:, code]
        return out


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of length 1 in double precision, from their bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(len(column), -1)


def _directions(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, unit, width): the direction of each vector as bytes, null if it has none."""

    def make():
        def one(v) -> bytes | None:
            x = np.array([np.nan if c is None else c for c in v or ()], dtype=np.float64)
            if not len(x) or not np.isfinite(x).all() or not x.any():
                return None
            x /= np.abs(x).max()  # so that squares neither overflow nor vanish
            return (x / np.sqrt((x * x).sum())).tobytes()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            units = [one(v) for v in batch.column(1).to_pylist()]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.binary()), pa.array(
                [u and len(u) // 8 for u in units], pa.int32())], names=["id", "unit", "width"])

        return step

    return map_slices(vectors.select(F.col(id_col).cast("bigint"), vector_col), make, "id bigint, unit binary, width int")


def _links(classes: DataFrame, index: Index, threshold: float) -> DataFrame:
    """(item, links, low) as `links.bucket_links` returns them, for vectors of one width."""
    shared = classes.sparkSession.sparkContext.broadcast(index)  # its size is bounded by LISTS

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            x = _unit(batch.column("unit"))
            near = shared.value.probes(x, PROBES)
            codes, missed = shared.value.codes(x, near[:, 0])
            return pa.RecordBatch.from_arrays([
                *(batch.column(n) for n in ("item", "weight", "unit")), pa.array(near.tolist(), pa.list_(pa.int32())),
                pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(missed)],
                names=["item", "weight", "unit", "near", "codes", "missed"])

        return step

    filed = map_slices(classes.select("item", "weight", "unit"), make, "item bigint, weight bigint, unit binary, "
                       "near array<int>, codes binary, missed double", rows=2048).checkpoint()
    homes = filed.withColumn("list", F.col("near")[0])
    asked = filed.withColumn("list", F.explode("near"))
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    sizes = homes.groupBy("list").agg(F.count("*").alias("filed")).join(
        asked.groupBy("list").agg(F.count("*").alias("asked")), "list")  # LISTS rows at most
    part = lambda n: F.pmod(F.xxhash64("item"), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    rows = (homes.join(F.broadcast(sizes), "list").withColumn("a", part("filed")).withColumn("b", every("asked"))
            .withColumn("asks", F.lit(False))
            .unionByName(asked.join(F.broadcast(sizes), "list").withColumn("b", part("asked"))
                         .withColumn("a", every("filed")).withColumn("asks", F.lit(True)))).drop("filed", "asked")
    block = ["list", "a", "b"]

    def run(batches):
        for g in groups(batches, block):
            ask = np.array(g["asks"])
            x, item, weight = _unit(pa.array(g["unit"])), np.array(g["item"]), np.array(g["weight"])
            homes, queries = np.flatnonzero(~ask), np.flatnonzero(ask)
            if not len(homes) or not len(queries):
                continue
            codes = np.frombuffer(b"".join(g["codes"][k] for k in homes), np.uint8).reshape(len(homes), -1)
            bound = shared.value.bounds(x[queries], g["list"][0], codes, np.array(g["missed"])[homes])
            q, h = np.nonzero((bound >= threshold - 1e-9) & (item[queries][:, None] != item[homes]))
            same = np.zeros(len(q))
            for s in range(0, len(q), 100_000):
                same[s:s + 100_000] = (x[queries[q[s:s + 100_000]]] * x[homes[h[s:s + 100_000]]]).sum(1)
            q, h = queries[q[same >= threshold]], homes[h[same >= threshold]]
            if not len(q):
                continue
            # If the filed vector's own search skips the other's list, the link counts here for both.
            skips = np.array([g["near"][a][0] not in g["near"][b] for a, b in zip(q, h)])
            links = np.zeros(len(item), dtype=np.int64)
            np.add.at(links, q, weight[h])
            np.add.at(links, h[skips], weight[q[skips]])
            low = item.copy()
            while True:
                new = low.copy()
                np.minimum.at(new, q, low[h])
                np.minimum.at(new, h, low[q])
                if (new == low).all():
                    break
                low = new
            hit = np.union1d(q, h)
            yield pa.RecordBatch.from_arrays([pa.array(item[hit]), pa.array(links[hit]), pa.array(low[hit])],
                                             names=["item", "links", "low"])

    return rows.repartition(*block).sortWithinPartitions(*block).mapInArrow(
        run, "item bigint, links bigint, low bigint").groupBy("item", "low").agg(F.sum("links").alias("links"))


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    threshold: float = THRESHOLD) -> DataFrame:
    """One row per input row: id, n_links (other vectors with a cosine of `threshold` or more),
    component_id (smallest id reachable over links) and kept (id = component_id).

    Vectors that are null, empty, zero or hold null or non-finite numbers link with nothing,
    nor do vectors of different widths with each other. Equal directions are compared once and
    all count. Ids are taken as unique; a row without an id links as equal
    directions do, or with these alone if none has an id. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    units = _directions(vectors, id_col, vector_col).checkpoint()
    classes = units.where("unit is not null").groupBy("unit", "width").agg(
        F.coalesce(F.min("id"), F.xxhash64("unit")).alias("item"), F.count("*").alias("weight"),
        F.min("id").isNotNull().alias("named")).checkpoint()
    named = classes.where("named")
    links = None
    for width, n in named.groupBy("width").count().collect():
        own = named.where(F.col("width") == width)
        share = min(1.0, 1.2 * SAMPLE_ROWS / n)
        sample = own.select("unit").sample(share, seed=7).limit(SAMPLE_ROWS).toPandas() if n > 1 else []
        if len(sample):
            index = Index(_unit(pa.array(sample["unit"])), max(1, min(LISTS, n // LIST_SIZE)))
            found = _links(own, index, threshold)
            links = found if links is None else links.union(found)
    if links is None:
        links = classes.select("item", F.col("item").alias("low"), F.lit(0).cast("bigint").alias("links")).limit(0)
    links = links.checkpoint()
    roots = components(links.select(F.col("item").alias("a"), F.col("low").alias("b")))
    by_item = links.groupBy("item").agg(F.sum("links").alias("links")).join(roots, "item", "left")
    found = classes.join(by_item, "item", "left").select(
        "unit", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "item").alias("component_id")).checkpoint()
    component = F.coalesce("component_id", "id")
    return units.select("id", "unit").join(found, "unit", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
