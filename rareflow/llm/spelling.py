"""Spelling variants: frequent words that differ in one letter, and the form each stands for.

All words lie in a trie, kept as a table of edges. A frontier of states (word, position,
node, edits) is joined with it level by level: a state follows the edge that spells its
word, or spends its one edit where an edge branches off. Those that reach the end of another
word with one edit are neighbours.

Two words one edit apart share their first or their last half. So there is a second trie of
the words read backwards, and in both a word enters at its middle, where few edges branch
off. Nodes with a single way on are left out, so levels are counted in branches, not letters.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareflow.llm.batches import map_slices
from rareflow.sources.lake import checkpoint_root

#: A word: letters of the Latin-1 range, in lower-cased UTF-8.
WORD = re.compile(b"(?:[a-z]+|\xc3[\x80-\xbf])+")
#: Distinct words that a task counts before it hands them on.
COUNTED = 200_000
#: Ends every word in the tries.
END = "\n"


def stored(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read from there. Unlike a checkpoint,
    this computes them once."""
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def count_words(docs: DataFrame, text_col: str = "text", shortest: int = 5, least: int = 3) -> DataFrame:
    """Words of at least `shortest` letters that all texts together hold `least` times or more:
    (word, n). Only A to Z are lower-cased."""

    def count(batches):
        seen = Counter()

        def counted():
            words = {word.decode(): n for word, n in seen.items() if len(word) >= shortest}
            return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(WORD.findall((text.as_py() or "").encode().lower()))
                if len(seen) > COUNTED:
                    yield counted()
                    seen.clear()
        yield counted()

    words = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n bigint")
    return (words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least))


def _prefix_nodes(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Every prefix of half a word or more: the word's item and side, the prefix's length, its
    node (a hash) and the letter that follows."""
    codes = [np.frombuffer(t.encode("utf-32-le"), dtype="<u4") for t in batch.column("text").to_pylist()]
    sizes = np.array([len(c) for c in codes])
    owner = np.repeat(np.arange(len(codes)), sizes)
    code = np.concatenate(codes).astype(np.uint64)
    begin = np.cumsum(sizes) - sizes
    depth = np.arange(len(code)) - begin[owner]  # letters before this one
    side = batch.column("side").to_numpy()
    with np.errstate(over="ignore"):
        power = np.cumprod(np.full(sizes.max(), 0x9E3779B97F4A7C15, dtype=np.uint64))
        sums = np.cumsum(code * power[depth]) - code * power[depth]
        node = (sums - sums[begin][owner]) * np.uint64(4) + np.uint64(2) * side[owner].astype(np.uint64)
        node ^= node >> np.uint64(29)
    deep = depth >= (sizes[owner] - 2) // 2
    return pa.RecordBatch.from_arrays(
        [batch.column("item").take(pa.array(owner[deep])), pa.array(side[owner[deep]]), pa.array(depth[deep].astype(np.int32)),
         pa.array(node[deep].view(np.int64)), pa.array(code[deep].astype(np.int32))],
        names=["item", "side", "depth", "node", "letter"])


def _tries(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges (node, label, child, onward, target) of both tries, and the words' first states.
    `onward` has the letters that may follow; an edge without a child ends word `target`."""
    both = F.array(F.struct(F.lit(0).alias("side"), F.concat("word", F.lit(END)).alias("text")),
                   F.struct(F.lit(1).alias("side"), F.concat(F.reverse("word"), F.lit(END)).alias("text")))
    sides = stored(words.select(F.monotonically_increasing_id().alias("item"), "word", F.inline(both)))
    nodes = map_slices(sides.select("item", "side", "text"), lambda: _prefix_nodes,
                       "item bigint, side int, depth int, node bigint, letter int", rows=4096)
    branching = nodes.groupBy("node").agg(F.min("letter").alias("a"), F.max("letter").alias("b")).where("a < b")
    ways = (nodes.join(branching.select("node"), "node").groupBy("item", "side")
            .agg(F.sort_array(F.collect_list(F.struct("depth", "node"))).alias("way")))
    paths = stored(sides.join(ways, ["item", "side"]))

    def edge(at: Column, k: Column) -> Column:
        then = F.get("way", k + 1)
        size = F.coalesce(then["depth"], F.char_length("text")) - at["depth"]
        return F.struct(at["node"].alias("node"), F.substring("text", at["depth"] + 1, size).alias("label"),
                        then["node"].alias("child"), F.when(then.isNull(), F.col("word")).alias("target"))

    edges = stored(paths.select(F.inline(F.transform("way", edge))).distinct())
    letters = edges.groupBy(F.col("node").alias("child")).agg(
        F.array_join(F.collect_list(F.substring("label", 1, 1)), "").alias("onward"))
    edges = stored(edges.join(letters, "child", "left"))
    middle = F.floor((F.char_length("text") - 1) / 2)
    first = F.get(F.filter("way", lambda x: x["depth"] >= middle), F.lit(0))
    starts = paths.select("word", "text", first["depth"].alias("at"), first["node"].alias("node"), F.lit(0).alias("edits"))
    return edges, starts.where("node is not null")


def _steps() -> Column:
    """What a state becomes along an edge: (at, edits) for each way in which the edge's label
    fits the word with the edits that are left. Of two near words one finds the other: the
    longer one, by a letter left out, or that with the lower letter, by another in its place."""
    size, fresh = F.char_length("label"), F.col("edits") == 0
    tail = F.substring("label", F.lit(2), size)

    def step(fits: Column, at: Column, edits) -> Column:
        return F.when(fits, F.struct(at.cast("int").alias("at"), F.lit(edits).cast("int").alias("edits")
                                     if isinstance(edits, int) else edits.alias("edits")))

    def text(start: int, length: Column) -> Column:
        return F.substring("text", F.col("at") + 1 + start, length)

    here, there = text(0, F.lit(1)), F.substring("label", 1, 1)
    return F.array_compact(F.array(
        step(text(0, size) == F.col("label"), F.col("at") + size, F.col("edits")),
        step(fresh & (here != END) & (here < there) & (text(1, size - 1) == tail), F.col("at") + size, 1),
        step(fresh & (here != there) & (text(1, size) == F.col("label")), F.col("at") + size + 1, 1)))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near) of distinct words with exactly one letter inserted, deleted or
    replaced, both ways round. `words` has a column word without repeats or line breaks."""
    edges, frontier = _tries(words)
    found = []
    while not frontier.isEmpty():
        # A state without edits left goes on only where its next letter does.
        goes_on = (F.col("edits") == 0) | F.contains("onward", F.substring("text", F.col("at") + 1, F.lit(1)))
        ends = (F.col("edits") == 1) & (F.col("at") == F.char_length("text"))
        moved = stored(frontier.join(edges, "node").select("word", "text", "child", "onward", "target", F.inline(_steps()))
                       .where(F.when(F.col("child").isNull(), ends).otherwise(goes_on)).drop("onward"))
        found.append(moved.where("child is null").select("word", F.col("target").alias("near")))
        frontier = moved.where("child is not null").select("word", "text", "at", F.col("child").alias("node"), "edits")
    if not found:
        return words.select("word", F.col("word").alias("near")).limit(0)
    # Two nodes may share a hash, so the words themselves are compared at last.
    pairs = reduce(DataFrame.union, found).where(F.levenshtein("word", "near", 1) == 1)
    return pairs.union(pairs.select("near", "word")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms: (word, root). Each round doubles the steps taken,
    and a chain has few, as counts double along it."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = stored(roots.join(on, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            return roots


def group_variants(docs: DataFrame, text_col: str = "text", shortest: int = 5, least: int = 3,
                   times: int = 2) -> DataFrame:
    """The form that each frequent word is a variant of: word, form, root, n, n_near, form_n.

    A word's form is the most frequent of its near words (ties: the first in code-point order)
    if it occurs `times` as often or more, else null; `root` is where its forms lead to, or the
    word itself. A null or empty text has no words, repeated rows count again, words may be of
    any length, and a table without frequent words gives no rows. Other columns are not looked at.
    """
    words = stored(count_words(docs, text_col, shortest, least))
    pairs = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    joined = words.join(best.select("word", "n_near", -F.col("best.col1"), "best.near").toDF("word", "n_near", "near_n", "near"),
                        "word", "left")
    often = F.col("near_n") >= times * F.col("n")
    forms = stored(joined.select("word", F.when(often, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                          F.when(often, F.col("near_n")).alias("form_n")))
    return forms.join(_roots(forms.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
