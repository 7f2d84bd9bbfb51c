"""URL filter: host and path rules first, a ratio of character models for the rest.

Two variable-order Markov models are counted over the characters of the URLs that the rules
accept and reject. A character's probability blends the contexts of one to ORDER characters
before it, each weighted by how much it has seen (Witten-Bell smoothing). A URL without a
rule is blocked when its mean log ratio is below a threshold that separates held-out URLs
of both kinds best. Counts, models and scores are grouped tables joined on character
n-grams, so nothing of them has to fit into one machine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareflow.sources.lake import checkpoint_root

#: Verdict by rule; a rule is a host, with its subdomains, and the start of the path.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Characters of context, and the number of characters that unseen text is spread over.
ORDER, ALPHABET = 5, 64
#: One URL in so many is held out of the counts, to set the threshold.
HELD_OUT = 5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, or null."""

    def fits(text: str) -> Column:
        at = text.index("/")
        return ((host == text[:at]) | host.endswith("." + text[:at])) & path.startswith(text[at:])

    return F.coalesce(F.lit(None).cast("string"),
                      *[F.when(fits(r), r) for r in sorted(rules, key=len, reverse=True)])


def _grams(urls: DataFrame) -> DataFrame:
    """One row per character of each URL: the character with the ORDER before it."""
    text = F.concat(F.lit("^" * ORDER), F.col("text"), F.lit("$"))
    return urls.select("*", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("text") + 1), lambda i: F.substring(text, i, F.lit(ORDER + 1)))).alias("gram"))


def log_ratios(urls: DataFrame) -> DataFrame:
    """Per n-gram of `urls` (text, accepted, rejected: rows to count): the log of its last
    character's probability under the accepted model over that under the rejected one."""
    kinds = ("accepted", "rejected")
    grams = _grams(urls).groupBy("gram").agg(*[F.sum(k).alias(k) for k in kinds])
    suffix = F.explode(F.sequence(F.lit(1), F.lit(ORDER))).alias("order")
    tail = F.substring("gram", ORDER + 1 - F.col("order"), F.col("order") + 1)
    tails = grams.select("gram", *kinds, suffix).withColumn("tail", tail)
    seen = tails.groupBy("order", "tail").agg(*[F.sum(k).alias(k) for k in kinds])
    context = F.substring("tail", F.lit(1), F.col("order"))
    totals = seen.groupBy("order", context.alias("context")).agg(
        *[F.sum(k).alias(f"n_{k}") for k in kinds], *[F.count_if(F.col(k) > 0).alias(f"next_{k}") for k in kinds])
    known = seen.withColumn("context", context).join(totals, ["order", "context"]).select(
        "order", "tail", F.struct("order", *kinds, *[f"{p}_{k}" for p in ("n", "next") for k in kinds]).alias("s"))

    def blended(kind: str) -> Column:
        def step(p: Column, s: Column) -> Column:
            n, follow = s[f"n_{kind}"], s[f"next_{kind}"]
            return F.when(n > 0, (s[kind] + follow * p) / (n + follow)).otherwise(p)

        return F.aggregate("by_order", F.lit(1.0 / ALPHABET), step)

    return (tails.select("gram", "order", "tail").join(known, ["order", "tail"]).groupBy("gram")
            .agg(F.sort_array(F.collect_list("s")).alias("by_order"))
            .select("gram", (F.log(blended("accepted")) - F.log(blended("rejected"))).alias("ratio")))


def _threshold(scored: DataFrame) -> float:
    """The score that best separates held-out accepted from rejected URLs: the highest sum of
    both shares on their right side, the one nearest 0 on ties; 0 without either kind."""
    bins = (scored.where(F.col("held_out") & (F.col("held_accepted") + F.col("held_rejected") > 0))
            .groupBy(F.greatest(F.lit(-500), F.least(F.lit(500), F.floor(F.col("score") * 50))).alias("bin"))
            .agg(F.sum("held_accepted").alias("a"), F.sum("held_rejected").alias("r")).collect())  # 1,001 at most
    all_a, all_r = sum(b.a for b in bins), sum(b.r for b in bins)
    if not all_a or not all_r:
        return 0.0

    def right(t: int) -> float:
        return sum(b.a for b in bins if b.bin >= t) / all_a + sum(b.r for b in bins if b.bin < t) / all_r

    return min(range(-500, 502), key=lambda t: (-right(t), abs(t))) / 50


def judge(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
          rules: dict[str, str] = RULES) -> DataFrame:
    """One row per page: id, host, path, rule (null if none fits), verdict, score.

    `score` is the mean log ratio per character, null where a rule decides. A null URL, or
    one without "://", has an empty host and path and is scored like any other. Repeated
    rows count as often as they occur and get equal verdicts; an empty table gives no rows.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    url = F.col("_url")
    judged = (pages.select(F.col(id_col), F.col(url_col).cast("string").alias("_url"))
              .select(id_col, host(url).alias("host"), path(url).alias("path"),
                      # Digits are alike for the models, and so are the schemes.
                      F.translate(F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), "^[a-z]+://", ""),
                                  "123456789", "000000000").alias("text"))
              .withColumn("rule", rule(F.col("host"), F.col("path"), rules)))
    by_rule = reduce(lambda c, r: F.when(F.col("rule") == r, rules[r]).otherwise(c), rules, F.lit(None).cast("string"))
    judged = judged.withColumn("by_rule", by_rule)
    key = F.xxhash64("text").alias("key")
    urls = judged.groupBy("text").agg(F.count_if(F.col("by_rule") == "allow").alias("held_accepted"),
                                      F.count_if(F.col("by_rule") == "block").alias("held_rejected"),
                                      F.count_if(F.col("by_rule").isNull()).alias("open"))
    urls = urls.select("*", key).withColumn("held_out", F.pmod("key", F.lit(HELD_OUT)) == 0)
    for kind in ("accepted", "rejected"):
        urls = urls.withColumn(kind, F.when(F.col("held_out"), 0).otherwise(F.col(f"held_{kind}")))
    ratios = log_ratios(urls.select("text", "accepted", "rejected"))
    asked = urls.where(F.col("held_out") | (F.col("open") > 0))
    scored = (_grams(asked.select("text", "key", "held_out", "held_accepted", "held_rejected")).drop("text")
              .join(ratios, "gram").groupBy("key", "held_out", "held_accepted", "held_rejected")
              .agg(F.avg("ratio").alias("score")).checkpoint())
    verdict = F.coalesce("by_rule", F.when(F.col("score") < _threshold(scored), "block").otherwise("allow"))
    own = F.when(F.col("by_rule").isNull(), F.xxhash64("text"))
    return (judged.withColumn("key", own).join(scored.select("key", "score"), "key", "left")
            .select(id_col, "host", "path", "rule", verdict.alias("verdict"), "score"))
