"""Quality rules over document texts as a short-circuit cascade of Spark expressions.

Documents pass through a cascade of rules. A bounded sample tells what each rule costs and how
much it rejects, and the rules run in the order of rejection per cost, each one only on what
the rules before it have left. The order changes the running time, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
#: Documents that the order of the rules is estimated on.
SAMPLE_ROWS = 2_000
#: How often a rule is applied to a document to time it, on SAMPLE_ROWS / REPEATS documents.
REPEATS = 20


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with `value` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words in windows of WINDOW words that occur twice or more, first occurrence included."""

    def covered(sorted_windows: Column) -> Column:
        same = lambda i, j: sorted_windows[i]["h"] == sorted_windows[j]["h"]
        last = F.size(sorted_windows) - 1
        repeated = F.filter(sorted_windows, lambda x, i: ((i > 0) & same(F.greatest(i - 1, F.lit(0)), i))
                            | ((i < last) & same(F.least(i + 1, last), i)))
        starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        # Each window adds its words that no earlier window has covered.
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.when(i == 0, WINDOW).otherwise(
                F.least(F.lit(WINDOW), x - s[F.greatest(i - 1, F.lit(0))]))),
            F.lit(0).cast("bigint"), lambda a, x: a + x))

    def count(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")).otherwise(
            let(F.array_sort(pairs), covered))

    windows = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)))
    return F.coalesce(let(F.transform(windows, lambda i: F.xxhash64(F.slice(words, i, WINDOW))), count),
                      F.lit(0).cast("bigint"))


def _measured(t: Column, words: Column, *more: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_lines and n_dup_lines, and of `more`."""
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(WORD))
    counts = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    return let(counts, lambda c: F.struct(
        F.size(words).cast("bigint").alias("n_words"), F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        (F.length(t) - F.length(F.regexp_replace(t, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        c["n"].cast("bigint").alias("n_lines"), (c["n"] - c["distinct"]).cast("bigint").alias("n_dup_lines"), *more))


def _with_words(text: Column, use: Callable[[Column, Column], Column]) -> Column:
    """use(text, words), null being the empty text."""
    return let(F.coalesce(text.cast("string"), F.lit("")), lambda t: let(
        F.filter(F.split(t, BLANK + "+"), lambda w: w != ""), lambda words: use(t, words)))


def statistics(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words."""
    return _with_words(text, lambda t, words: _measured(t, words, _repeat_words(words).alias("n_repeat_words")))


def base_failed(s: Column) -> Column:
    """Too short, or mostly made of repeated passages."""
    return (s["n_words"] < 20) | (100 * s["n_repeat_words"] > 30 * s["n_words"])


#: Rules by name: given the text and its statistics, true for a document to reject.
RULES: dict[str, Callable[[Column, Column], Column]] = {
    "odd_word_length": lambda t, s: (s["word_chars"] < 2 * s["n_words"]) | (s["word_chars"] > 15 * s["n_words"]),
    "symbols": lambda t, s: 10 * s["n_symbols"] > s["n_words"],
    "repeated_lines": lambda t, s: 2 * s["n_dup_lines"] > s["n_lines"],
    "few_letters": lambda t, s: 2 * F.length(F.regexp_replace(t, r"\P{L}+", "")) < s["word_chars"],
    "replacement_characters": lambda t, s: 100 * (F.length(t) - F.length(F.regexp_replace(t, "�", "")))
    > s["n_words"],
}


#: The base limits as rules. Repeated words are counted only for texts that get as far as that rule.
BASE_RULES: dict[str, Callable[[Column, Column], Column]] = {
    "too_short": lambda t, s: s["n_words"] < 20,
    "repeated_passages": lambda t, s: 100 * _repeat_words(s["words"]) > 30 * s["n_words"],
}


def rule_order(docs: DataFrame, rules: dict[str, Callable[[Column, Column], Column]], text_col: str = "text",
               rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules by rejected documents per second on up to `rows` documents, best first.

    Only as many partitions are read as hold these rows. A rule is timed by applying it REPEATS
    times to each document, less the time of a rule that does nothing.
    """
    text = F.col(text_col)

    def applied(rule: Callable[[Column, Column], Column], times: int, among: int) -> tuple[int, float]:
        tried = _with_words(text, lambda t, words: let(_measured(t, words, words.alias("words")), lambda s: F.size(
            F.filter(F.sequence(F.lit(1), F.lit(times)), lambda i: rule(t, s)))))
        begun = time.monotonic()
        found = docs.select((tried > 0).alias("rejected")).limit(among).collect()
        return sum(r.rejected for r in found), time.monotonic() - begun

    nothing = lambda t, s: s["n_words"] < 0
    applied(nothing, 1, 1)  # starts what the first job has to start
    idle = applied(nothing, REPEATS, rows // REPEATS)[1]
    worth = {}
    for name, rule in rules.items():
        cost = max(applied(rule, REPEATS, rows // REPEATS)[1] - idle, 0.001)
        worth[name] = (applied(rule, 1, rows)[0] + 0.01) / cost
    return sorted(worth, key=worth.get, reverse=True)


def rejected(text: Column, stats: Column, order: list[str]) -> Column:
    """Whether any rule rejects; a rule runs only where those before it have not."""
    verdict = F.lit(False)
    for name in reversed(order):
        verdict = F.when({**RULES, **BASE_RULES}[name](text, stats), True).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, the statistics, base_failed and kept.

    Null and blank texts have no words and fail the base limits. Repeated rows and ids are
    judged one by one; other columns are not looked at. An empty table gives no rows.
    """
    order = rule_order(docs, RULES, text_col)
    text = F.coalesce(F.col("_text"), F.lit(""))
    stats = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text")).select(
        id_col, "_text", statistics(F.col("_text")).alias("_s"))
    s = F.col("_s")
    return stats.select(
        id_col, *[s[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(s).alias("base_failed"),
        F.when(base_failed(s), False).otherwise(~rejected(text, s, order)).alias("kept"))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The input rows that pass, all columns unchanged.

    The base limits are rules of the cascade here. Null and blank texts go, repeated rows are
    judged one by one, and an empty table gives no rows.
    """
    order = rule_order(docs, RULES | BASE_RULES, text_col)
    return docs.where(~_with_words(F.col(text_col), lambda t, words: let(
        _measured(t, words, words.alias("words")), lambda s: rejected(t, s, order))))
