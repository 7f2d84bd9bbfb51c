"""Evaluation of scored transactions: confusion counts, frequency-weighted and
fraud-only metrics, exact and binned AUC, ROC and precision-recall curves, lift by decile.

Inputs are scored rows with a model name, the true label, a raw score, a probability and
a 0/1 prediction. Everything is grouped by model, so one call evaluates every model at
once. Curves and ranks use the distributed running sums of `rareflow.operators.windows`:
no model's rows are ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rareflow.config import CONFUSION_CELLS
from rareflow.operators import windows
from rareflow.sources.lake import checkpoint_root


def _pos():
    return F.col("Class") == F.lit(1)


def _neg():
    return F.col("Class") == F.lit(0)


def _flag():
    return F.col("prediction") == F.lit(1.0)


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Scored rows with exact repeats (a scoring batch written twice) counted once."""
    return scores.distinct()


def confusion_matrix(scored: DataFrame, model: str = "model") -> DataFrame:
    """Rows per observed (model, Class, prediction) cell."""
    return (scored.groupBy(model, "Class", "prediction").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(model, "Class", "prediction"))


def _cells(scored: DataFrame, model: str) -> DataFrame:
    return scored.groupBy(model).agg(
        F.count_if(_pos() & _flag()).alias("tp"), F.count_if(_neg() & ~_flag()).alias("tn"),
        F.count_if(_neg() & _flag()).alias("fp"), F.count_if(_pos() & ~_flag()).alias("fn"),
        F.count(F.lit(1)).alias("_all"))


def confusion_counts(scored: DataFrame, model: str = "model") -> DataFrame:
    """Per model: tp, tn, fp, fn and total_frauds = tp + fn, in one aggregate."""
    c = _cells(scored, model)
    return c.select(model, "tp", "tn", "fp", "fn", (F.col("tp") + F.col("fn")).alias("total_frauds")).orderBy(model)


def confusion_grid(scored: DataFrame, model: str = "model") -> DataFrame:
    """Per model exactly four cells (actual, predicted, cell label, count), empty cells 0."""
    c = _cells(scored, model)
    stack = ", ".join(f"{a}, {p}, '{name}', {name.lower()}" for a, p, name in CONFUSION_CELLS)
    out = c.selectExpr(model, f"stack(4, {stack}) AS (actual, predicted, cell, count)")
    return out.select(model, F.col("actual").cast("int"), F.col("predicted").cast("int"), "cell",
                      F.col("count").cast("bigint")).orderBy(model, "actual", "predicted")


def _safe(num, den):
    return F.when(den > 0, num.cast("double") / den)


def weighted_metrics(scored: DataFrame, model: str = "model") -> DataFrame:
    """Per model: precision, recall and F1 of each label, averaged with the label's share
    of rows as weight (so recall equals accuracy). Unrounded."""
    c = _cells(scored, model)
    tp, tn, fp, fn = (F.col(x) for x in ("tp", "tn", "fp", "fn"))
    n = tp + tn + fp + fn

    def per_label(hit, miss_true, miss_pred):
        p = F.coalesce(_safe(hit, hit + miss_pred), F.lit(0.0))
        r = F.coalesce(_safe(hit, hit + miss_true), F.lit(0.0))
        f1 = F.when(p + r > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))
        return p, r, f1

    p1, r1, f1_1 = per_label(tp, fn, fp)
    p0, r0, f1_0 = per_label(tn, fp, fn)
    s1 = _safe(tp + fn, n)
    s0 = _safe(tn + fp, n)
    return c.select(
        model,
        (s0 * f1_0 + s1 * f1_1).alias("f1"),
        (s0 * p0 + s1 * p1).alias("precision"),
        (s0 * r0 + s1 * r1).alias("recall"),
    ).orderBy(model)


def minority_metrics(scored: DataFrame, model: str = "model") -> DataFrame:
    """Per model: precision, recall and F1 of the fraud label alone, accuracy, and the
    accuracy of always predicting legitimate."""
    c = _cells(scored, model)
    tp, tn, fp, fn = (F.col(x) for x in ("tp", "tn", "fp", "fn"))
    n = tp + tn + fp + fn
    p = _safe(tp, tp + fp)
    r = _safe(tp, tp + fn)
    f1 = F.when(p.isNotNull() & r.isNotNull() & (p + r > 0), F.lit(2.0) * p * r / (p + r))
    return c.select(model, p.alias("precision"), r.alias("recall"), f1.alias("f1"),
                    _safe(tp + tn, n).alias("accuracy"), _safe(tn + fp, n).alias("baseline_accuracy")).orderBy(model)


def _score_counts(scored: DataFrame, model: str, score: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Positives and negatives per (model, groups, distinct score): the curves need nothing
    finer, and a heavily repeated score collapses to one row here."""
    return scored.where(F.col("Class").isin(0, 1)).groupBy(model, *by, score).agg(
        F.count_if(_pos()).alias("pos"), F.count_if(_neg()).alias("neg"))


def auc_roc(scored: DataFrame, model: str = "model", score: str = "raw_score", by: tuple[str, ...] = ()) -> DataFrame:
    """Exact area under the ROC curve per model (and per `by` group): the share of
    (positive, negative) pairs in which the positive scores higher, ties counting one half.
    NULL without both labels.

    Computed without pairs: sorting the distinct scores ascending, each positive at score s
    beats the negatives below s and ties with those at s.
    """
    keys = [model, *by]
    counts = _score_counts(scored, model, score, tuple(by))
    cum = windows.running_totals(counts, [score], ["neg"], by=keys, names=["cum_neg"])
    part = cum.select(*keys, (F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") * F.lit(0.5))).alias("w"),
                      "pos", "neg")
    agg = part.groupBy(*keys).agg(F.sum("w").alias("w"), F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    pairs = F.col("p").cast("double") * F.col("n")
    out = agg.select(*keys, F.when(pairs > 0, F.col("w") / pairs).alias("auc_roc"))
    if by:
        out = out.join(agg.select(*keys, F.col("p").alias("frauds"), (F.col("p") + F.col("n")).alias("rows")), keys)
    return out.orderBy(*keys)


def auc_roc_binned(scored: DataFrame, model: str = "model", score: str = "raw_score", bins: int = 1000) -> DataFrame:
    """AUC per model from MLlib's evaluator, which down-samples the curve to about `bins`
    points. One evaluator job per model; the model list is a small aggregate."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    spark = scored.sparkSession
    rows = scored.where(F.col("Class").isin(0, 1)).select(
        model, F.col(score).cast("double").alias("_score"), F.col("Class").cast("double").alias("_label"))
    names = [r[0] for r in rows.select(model).distinct().orderBy(model).collect()]
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="_score", labelCol="_label",
                                              metricName="areaUnderROC", numBins=bins)
    out = []
    for name in names:
        one = rows.where(F.col(model) == F.lit(name))
        has_both = one.agg(F.count_if(F.col("_label") == 1.0) > 0, F.count_if(F.col("_label") == 0.0) > 0).first()
        out.append((name, float(evaluator.evaluate(one)) if all(has_both) else None))
    return spark.createDataFrame(out, f"{model} string, auc_roc double")


def roc_curve(scored: DataFrame, model: str = "model", score: str = "raw_score") -> DataFrame:
    """Per model and distinct score t: tpr and fpr of flagging rows with score >= t."""
    counts = _score_counts(scored, model, score)
    cum = windows.running_totals(counts, [F.desc(score)], ["pos", "neg"], by=[model], names=["cum_pos", "cum_neg"])
    totals = cum.groupBy(model).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    joined = cum.join(F.broadcast(totals), model)  # a row per model
    return joined.select(
        model, F.col(score).alias("threshold"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("tpr"),
        F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N")).alias("fpr"),
    ).orderBy(model, F.desc("threshold"))


def precision_recall_curve(scored: DataFrame, model: str = "model", score: str = "probability") -> DataFrame:
    """Per model and distinct probability t: tp, fp, precision and recall of flagging rows
    with probability >= t."""
    counts = _score_counts(scored, model, score)
    cum = windows.running_totals(counts, [F.desc(score)], ["pos", "neg"], by=[model], names=["tp", "fp"])
    totals = cum.groupBy(model).agg(F.sum("pos").alias("P"))
    joined = cum.join(F.broadcast(totals), model)  # a row per model
    return joined.select(
        model, F.col(score).alias("threshold"), "tp", "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"),
    ).orderBy(model, F.desc("threshold"))


def threshold_cost(scored: DataFrame, model: str = "model", score: str = "probability",
                   missed_fraud_cost: float = 100.0, false_alarm_cost: float = 1.0) -> DataFrame:
    """Per model and distinct cut-off t (flagging rows with score >= t): missed frauds,
    false alarms, their total cost, and is_cheapest = 1 on the cut-off(s) of lowest cost.

    The default costs price a missed fraud at a hundred false alarms; pass the real ones.
    """
    curve = precision_recall_curve(scored, model, score)
    totals = _score_counts(scored, model, score).groupBy(model).agg(F.sum("pos").alias("_P"))
    out = curve.join(F.broadcast(totals), model).select(
        model, "threshold", (F.col("_P") - F.col("tp")).alias("missed_frauds"), F.col("fp").alias("false_alarms"))
    cost = (F.col("missed_frauds") * F.lit(float(missed_fraud_cost))
            + F.col("false_alarms") * F.lit(float(false_alarm_cost)))
    out = out.withColumn("cost", cost)
    lowest = out.groupBy(model).agg(F.min("cost").alias("_lowest"))  # a row per model
    return out.join(F.broadcast(lowest), model).withColumn(
        "is_cheapest", F.when(F.col("cost") == F.col("_lowest"), 1).otherwise(0)).drop("_lowest").orderBy(
        model, F.desc("threshold"))


def score_lift_deciles(scored: DataFrame, model: str = "model", score: str = "raw_score", n: int = 10) -> DataFrame:
    """Per model: rows ordered by score descending, then txn_id, cut into n tiles; per tile
    rows, frauds, score range, and the share of all frauds caught by tiles 1..t."""
    keys = scored.groupBy(model, score, "txn_id", "Class").agg(F.count(F.lit(1)).alias("n"))
    sizes = keys.groupBy(model).agg(F.sum("n").alias("_R"))
    with_size = keys.join(F.broadcast(sizes), model)  # a row per model
    tiled = windows.weighted_tiles(with_size, [F.desc(score), F.asc("txn_id"), F.asc("Class")], F.col("_R"), n,
                                   by=[model])
    per_tile = tiled.groupBy(model, "tile").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(_pos(), F.col("rows"))), F.lit(0)).cast("bigint").alias("frauds"),
        F.min(score).alias("min_score"), F.max(score).alias("max_score"))
    upto = Window.partitionBy(model).orderBy("tile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy(model)
    caught = F.sum("frauds").over(upto)
    total = F.sum("frauds").over(every)
    return per_tile.withColumn("capture", F.when(total > 0, caught / total)).select(
        model, "tile", "rows", "frauds", "min_score", "max_score", "capture").orderBy(model, "tile")


def compare_models(scored: DataFrame, model: str = "model", score: str = "raw_score") -> DataFrame:
    """Per model: exact AUC and frequency-weighted F1, precision and recall, each 4 dp."""
    auc = auc_roc(scored, model, score)
    wm = weighted_metrics(scored, model)
    out = auc.join(wm, model, "full")
    return out.select(model, *[F.round(c, 4).alias(c) for c in ("auc_roc", "f1", "precision", "recall")]).orderBy(model)


def auc_difference(scores: DataFrame, model: str = "model", score: str = "raw_score", z: float = 1.96) -> DataFrame:
    """Per pair of models, over the transactions that both scored: both exact AUCs, their
    difference, its standard error for paired scores (DeLong) and the interval of `z` errors.

    Of several scores of a transaction the latest counts. Transactions with equal labels and
    scores are counted as one row; how many of the other label each outscores comes from
    running counts over the distinct scores, so no pairs of transactions are formed.
    """
    checkpoint_root(scores.sparkSession)
    pair = ["model_a", "model_b"]
    latest = scores.groupBy(model, "txn_id").agg(F.max(F.struct("scored_at", score, "Class")).alias("s"))

    def side(x: str) -> DataFrame:
        return latest.select("txn_id", F.col(model).alias(f"model_{x}"), F.col(f"s.{score}").alias(f"score_{x}"),
                             F.col("s.Class").alias(f"label_{x}"))

    groups = (side("a").join(side("b"), "txn_id").where("model_a < model_b and label_a in (0, 1)")
              .groupBy(*pair, F.col("label_a").alias("Class"), "score_a", "score_b")
              .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    sides = F.explode(F.array(*[F.struct(F.lit(x).alias("side"), F.col(f"score_{x}").alias("score")) for x in "ab"]))
    counts = groups.select(*pair, "Class", "n", sides.alias("x")).groupBy(*pair, "x.side", "x.score").agg(
        F.sum(F.when(_pos(), F.col("n")).otherwise(0)).alias("pos"), F.sum(F.when(_neg(), F.col("n")).otherwise(0)).alias("neg"))
    cum = windows.running_totals(counts, ["score"], ["pos", "neg"], by=[*pair, "side"], names=["upto_pos", "upto_neg"])
    # Twice the negatives that a positive outscores, and twice the positives that outscore a
    # negative less all positives, which drop out of the difference between the models.
    beats, beaten = 2 * F.col("upto_neg") - F.col("neg"), F.col("pos") - 2 * F.col("upto_pos")
    rows = groups
    for x in "ab":
        placed = cum.where(F.col("side") == x).select(
            *pair, F.col("score").alias(f"score_{x}"), beats.alias(f"beats_{x}"), beaten.alias(f"beaten_{x}"))
        rows = rows.join(placed, [*pair, f"score_{x}"])
    place = lambda x: F.when(_pos(), F.col(f"beats_{x}")).otherwise(F.col(f"beaten_{x}")).cast("double")
    rows = rows.select(*pair, "Class", "n", place("a").alias("a"), place("b").alias("b"))
    gap = F.col("a") - F.col("b")
    means = rows.groupBy(*pair, "Class").agg((F.sum(F.col("n") * gap) / F.sum("n")).alias("mean"))
    spread = rows.join(F.broadcast(means), [*pair, "Class"]).groupBy(*pair).agg(  # two rows per pair of models
        F.sum(F.when(_pos(), F.col("n")).otherwise(0)).alias("positives"),
        F.sum(F.when(_neg(), F.col("n")).otherwise(0)).alias("negatives"),
        *[F.sum(F.when(_pos(), F.col("n") * F.col(x))).alias(f"wins_{x}") for x in "ab"],
        *[F.sum(F.when(c, F.col("n") * (gap - F.col("mean")) ** 2)).alias(name)
          for name, c in (("d", _pos()), ("e", _neg()))])
    names = scores.select(model).distinct()  # a row per model
    pairs = names.select(F.col(model).alias("model_a")).join(names.select(F.col(model).alias("model_b")),
                                                             F.col("model_a") < F.col("model_b"))
    p, n = F.col("positives").cast("double"), F.col("negatives").cast("double")
    out = pairs.join(spread, pair, "left").select(
        *pair, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("positives", "negatives")],
        *[F.when((p > 0) & (n > 0), F.col(f"wins_{x}") / (2 * p * n)).alias(f"auc_{x}") for x in "ab"],
        F.when((p > 1) & (n > 1), F.sqrt(F.col("d") / (4 * n * n * (p - 1) * p) + F.col("e") / (4 * p * p * (n - 1) * n)))
        .alias("std_error"))
    difference = F.col("auc_a") - F.col("auc_b")
    return out.select(*pair, "positives", "negatives", "auc_a", "auc_b", difference.alias("difference"), "std_error",
                      (difference - z * F.col("std_error")).alias("low"),
                      (difference + z * F.col("std_error")).alias("high")).orderBy(*pair)


def probability_calibration(scored: DataFrame, model: str = "model", bins: int = 10) -> DataFrame:
    """Per model and equal-width probability bin (1..bins, probability 1.0 in the last):
    rows, frauds, the mean predicted probability and the observed fraud rate. A calibrated
    model has the two close in every bin."""
    rows = scored.where(F.col("Class").isin(0, 1))
    b = (F.least(F.floor(F.col("probability") * F.lit(bins)), F.lit(bins - 1)) + F.lit(1)).cast("int")
    out = rows.groupBy(model, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_pos()).alias("frauds"),
        F.avg("probability").alias("mean_probability"))
    return out.withColumn("fraud_rate", F.col("frauds") / F.col("rows")).orderBy(model, "bin")


_DISTINCT = "(SELECT DISTINCT * FROM model_scores)"

CONFUSION_MATRIX_SQL = f"SELECT model, Class, prediction, count(*) AS count FROM {_DISTINCT} GROUP BY ALL"

CONFUSION_COUNTS_SQL = f"""
SELECT model, count(*) FILTER (WHERE Class = 1 AND prediction = 1) AS tp,
  count(*) FILTER (WHERE Class = 0 AND prediction <> 1) AS tn,
  count(*) FILTER (WHERE Class = 0 AND prediction = 1) AS fp,
  count(*) FILTER (WHERE Class = 1 AND prediction <> 1) AS fn,
  count(*) FILTER (WHERE Class = 1) AS total_frauds
FROM {_DISTINCT} GROUP BY model
"""

CONFUSION_GRID_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL})
SELECT model, 0 AS actual, 0 AS predicted, 'TN' AS cell, tn AS count FROM c
UNION ALL SELECT model, 0, 1, 'FP', fp FROM c
UNION ALL SELECT model, 1, 0, 'FN', fn FROM c
UNION ALL SELECT model, 1, 1, 'TP', tp FROM c
"""

MINORITY_METRICS_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}),
m AS (SELECT model, tp, tn, fp, fn, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS p,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS r, tp + tn + fp + fn AS n FROM c)
SELECT model, p AS precision, r AS recall, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) END AS f1,
  (tp + tn) / n AS accuracy, (tn + fp) / n AS baseline_accuracy FROM m
"""

WEIGHTED_METRICS_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}),
m AS (SELECT model, tp, tn, fp, fn, tp + tn + fp + fn AS n,
  coalesce(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END, 0) AS p1,
  coalesce(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END, 0) AS r1,
  coalesce(CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END, 0) AS p0,
  coalesce(CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END, 0) AS r0 FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
  CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0 FROM m)
SELECT model, ((tn + fp) * f1_0 + (tp + fn) * f1_1) / n AS f1, ((tn + fp) * p0 + (tp + fn) * p1) / n AS precision,
  ((tn + fp) * r0 + (tp + fn) * r1) / n AS recall FROM f
"""

AUC_ROC_SQL = f"""
WITH s AS (SELECT * FROM {_DISTINCT} WHERE Class IN (0, 1)),
pairs AS (SELECT p.model, sum(CASE WHEN p.raw_score > n.raw_score THEN 1.0 WHEN p.raw_score = n.raw_score THEN 0.5
                                   ELSE 0 END) AS w, count(*) AS k
          FROM s p JOIN s n ON p.model = n.model AND p.Class = 1 AND n.Class = 0 GROUP BY p.model)
SELECT m.model, w / k AS auc_roc FROM (SELECT DISTINCT model FROM s) m LEFT JOIN pairs USING (model)
"""

ROC_CURVE_SQL = f"""
WITH s AS (SELECT * FROM {_DISTINCT} WHERE Class IN (0, 1)),
t AS (SELECT DISTINCT model, raw_score AS threshold FROM s),
tot AS (SELECT model, count(*) FILTER (WHERE Class = 1) AS P, count(*) FILTER (WHERE Class = 0) AS N FROM s GROUP BY model)
SELECT t.model, t.threshold,
  CASE WHEN P > 0 THEN (SELECT count(*) FROM s WHERE s.model = t.model AND Class = 1 AND raw_score >= t.threshold) / P END AS tpr,
  CASE WHEN N > 0 THEN (SELECT count(*) FROM s WHERE s.model = t.model AND Class = 0 AND raw_score >= t.threshold) / N END AS fpr
FROM t JOIN tot USING (model)
"""

PRECISION_RECALL_CURVE_SQL = f"""
WITH s AS (SELECT * FROM {_DISTINCT} WHERE Class IN (0, 1)),
t AS (SELECT DISTINCT model, probability AS threshold FROM s),
tot AS (SELECT model, count(*) FILTER (WHERE Class = 1) AS P FROM s GROUP BY model),
c AS (SELECT t.model, t.threshold, P,
  (SELECT count(*) FROM s WHERE s.model = t.model AND Class = 1 AND probability >= t.threshold) AS tp,
  (SELECT count(*) FROM s WHERE s.model = t.model AND Class = 0 AND probability >= t.threshold) AS fp
  FROM t JOIN tot USING (model))
SELECT model, threshold, tp, fp, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall FROM c
"""

SCORE_LIFT_DECILES_SQL = f"""
WITH r AS (SELECT model, raw_score, Class, row_number() OVER (PARTITION BY model ORDER BY raw_score DESC, txn_id) AS pos,
             count(*) OVER (PARTITION BY model) AS n FROM {_DISTINCT}),
t AS (SELECT *, n // 10 AS q, n % 10 AS m FROM r),
u AS (SELECT *, CASE WHEN pos <= m * (q + 1) THEN (pos - 1) // (q + 1) + 1 ELSE m + (pos - m * (q + 1) - 1) // q + 1 END AS tile FROM t),
g AS (SELECT model, CAST(tile AS INTEGER) AS tile, count(*) AS rows, count(*) FILTER (WHERE Class = 1) AS frauds,
        min(raw_score) AS min_score, max(raw_score) AS max_score FROM u GROUP BY ALL)
SELECT *, CASE WHEN sum(frauds) OVER (PARTITION BY model) > 0 THEN
  sum(frauds) OVER (PARTITION BY model ORDER BY tile) / sum(frauds) OVER (PARTITION BY model) END AS capture FROM g
"""

COMPARE_SCORED_MODELS_SQL = f"""
WITH a AS ({AUC_ROC_SQL}), w AS ({WEIGHTED_METRICS_SQL})
SELECT model, round(auc_roc, 4) AS auc_roc, round(f1, 4) AS f1, round(precision, 4) AS precision,
  round(recall, 4) AS recall FROM a JOIN w USING (model)
"""

PROBABILITY_CALIBRATION_SQL = f"""
SELECT model, CAST(least(floor(probability * 10), 9) + 1 AS INTEGER) AS bin, count(*) AS rows,
  count(*) FILTER (WHERE Class = 1) AS frauds, avg(probability) AS mean_probability,
  count(*) FILTER (WHERE Class = 1) / count(*) AS fraud_rate
FROM {_DISTINCT} WHERE Class IN (0, 1) GROUP BY ALL
"""

MODEL_AUC_BY_DAY_SQL = f"""
WITH day AS (SELECT txn_id, CAST(floor(min(Time) / 86400) AS BIGINT) + 1 AS day_number FROM card_txns WHERE Time IS NOT NULL GROUP BY txn_id),
s AS (SELECT d.*, day.day_number FROM {_DISTINCT} d JOIN day USING (txn_id) WHERE Class IN (0, 1)),
pairs AS (SELECT p.model, p.day_number, sum(CASE WHEN p.raw_score > n.raw_score THEN 1.0
                 WHEN p.raw_score = n.raw_score THEN 0.5 ELSE 0 END) AS w, count(*) AS k
          FROM s p JOIN s n ON p.model = n.model AND p.day_number = n.day_number AND p.Class = 1 AND n.Class = 0
          GROUP BY ALL),
g AS (SELECT model, day_number, count(*) FILTER (WHERE Class = 1) AS frauds, count(*) AS rows FROM s GROUP BY ALL)
SELECT g.model, g.day_number, w / k AS auc_roc, frauds, rows FROM g LEFT JOIN pairs USING (model, day_number)
"""

THRESHOLD_COST_SQL = f"""
WITH s AS (SELECT * FROM {_DISTINCT} WHERE Class IN (0, 1)),
t AS (SELECT DISTINCT model, probability AS threshold FROM s),
tot AS (SELECT model, count(*) FILTER (WHERE Class = 1) AS P FROM s GROUP BY model),
c AS (SELECT t.model, t.threshold,
  P - (SELECT count(*) FROM s WHERE s.model = t.model AND Class = 1 AND probability >= t.threshold) AS missed_frauds,
  (SELECT count(*) FROM s WHERE s.model = t.model AND Class = 0 AND probability >= t.threshold) AS false_alarms
  FROM t JOIN tot USING (model)),
k AS (SELECT *, CAST(missed_frauds * 100.0 + false_alarms * 1.0 AS DOUBLE) AS cost FROM c)
SELECT *, CASE WHEN cost = min(cost) OVER (PARTITION BY model) THEN 1 ELSE 0 END AS is_cheapest FROM k
"""
