"""Quality classifier as a sparse ensemble of rules over text statistics.

A small forest is fitted on labelled documents. Every path of its trees becomes a rule, the
conjunction of the comparisons on the way; a logistic regression with a lasso penalty keeps
the few rules that matter. What is left is a sum of weighted conditions, which is compiled
into one Spark column expression and scores any number of documents without Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareflow.llm.quality_rules import let, statistics
from rareflow.sources.lake import checkpoint_root

#: Labelled documents that the model is fitted on at most, picked by a hash of their ids.
TRAIN_ROWS = 20_000
TREES, DEPTH, LASSO = 12, 3, 0.002


def features(text: Column) -> Column:
    """Struct of the statistics that rules compare, all doubles and never null."""

    def of(t: Column) -> Column:
        def shares(s: Column) -> Column:
            words, chars = F.greatest(s["n_words"], F.lit(1)), F.greatest(s["word_chars"], F.lit(1))
            without = lambda pattern: F.length(F.regexp_replace(t, pattern, ""))
            parts = {
                "words": F.log1p(s["n_words"]), "word_length": s["word_chars"] / words,
                "symbols": s["n_symbols"] / words, "repeated_lines": s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1)),
                "repeated_words": s["n_repeat_words"] / words, "words_per_line": words / F.greatest(s["n_lines"], F.lit(1)),
                "letters": without(r"\P{L}+") / chars, "capitals": without(r"\P{Lu}+") / chars,
                "digits": without(r"\P{Nd}+") / chars,
            }
            return F.struct(*[c.cast("double").alias(name) for name, c in parts.items()])

        return let(statistics(t), shares)

    return let(F.coalesce(text.cast("string"), F.lit("")), of)


@dataclass(frozen=True)
class Rule:
    """Comparisons (feature, "<=" or ">", value) that hold together."""

    terms: tuple[tuple[str, str, float], ...]

    def column(self, f: Column) -> Column:
        out = F.lit(True)
        for name, sign, value in self.terms:
            out = out & ((f[name] <= value) if sign == "<=" else (f[name] > value))
        return out


def tree_rules(tree_text: str, names: list[str]) -> set[Rule]:
    """A rule for every node below the root of a tree in MLlib's printed form."""
    rules, path = set(), []  # path: (indent, comparison) of the nodes above
    for line in tree_text.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [p for p in path if p[0] < len(m[1])] + [(len(m[1]), (names[int(m[2])], m[3], float(m[4])))]
            rules.add(Rule(tuple(term for _, term in path)))
    return rules


class RuleModel:
    """An intercept and weighted rules; `score` is the probability of label 1."""

    def __init__(self, intercept: float, weights: dict[Rule, float]):
        self.intercept, self.weights = intercept, weights

    def score(self, text: Column) -> Column:
        def total(f: Column) -> Column:
            out = F.lit(self.intercept)
            for rule, weight in self.weights.items():
                out = out + F.when(rule.column(f), weight).otherwise(0.0)
            return 1 / (1 + F.exp(-out))

        return let(features(text), total)


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "label") -> RuleModel:
    """Fit on rows of a text and a label of 0 or 1; others are left out. Without rows of both
    labels, the model is their share with one row of each added."""
    checkpoint_root(labelled.sparkSession)
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(label_col).cast("double").alias("label"), features(F.col(text_col)).alias("f")).checkpoint()
    n, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    names = rows.schema["f"].dataType.names
    prior = math.log((ones + 1) / (n - ones + 1))
    if not 0 < ones < n:
        return RuleModel(prior, {})
    assembled = VectorAssembler(inputCols=names, outputCol="x").transform(rows.select("label", "f.*"))
    forest = RandomForestClassifier(featuresCol="x", numTrees=TREES, maxDepth=DEPTH, seed=7).fit(assembled)
    rules = sorted(set().union(*(tree_rules(t.toDebugString, names) for t in forest.trees)), key=lambda r: r.terms)
    if not rules:
        return RuleModel(prior, {})
    held = rows.select("label", *[r.column(F.col("f")).cast("double").alias(f"r{k}") for k, r in enumerate(rules)])
    held = VectorAssembler(inputCols=[f"r{k}" for k in range(len(rules))], outputCol="x").transform(held)
    lasso = LogisticRegression(featuresCol="x", elasticNetParam=1.0, regParam=LASSO, maxIter=50).fit(held)
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients) if w}
    return RuleModel(float(lasso.intercept), weights)


def held_out(id_col: str) -> Column:
    """A fixed quarter of all ids that no label is learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "quality") -> DataFrame:
    """One row per input row: id, held_out, score and predicted (1 from a score of 0.7).

    The model learns from up to TRAIN_ROWS labelled documents outside the held-out quarter.
    Null texts count as empty and get a score like any other; repeated rows get equal scores.
    Without usable labels every score is the same. An empty table gives no rows.
    """
    picked = (labels.where(~held_out(id_col) & F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("_id"), F.col(label_col).alias("label"))
              .orderBy(F.xxhash64("_id"), "label").limit(TRAIN_ROWS))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text"))
    model = fit(texts.join(F.broadcast(picked), "_id"))  # TRAIN_ROWS rows at most
    scored = docs.select(id_col, held_out(id_col).alias("held_out"), model.score(F.col(text_col)).alias("score"))
    return scored.select("*", (F.col("score") >= 0.7).cast("int").alias("predicted"))
