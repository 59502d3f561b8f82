"""Quality reports of logged model runs against the comment labels.

A run is a (model, epoch) pair of the predictions log; a null epoch is its
own run. Predictions join the deduplicated comments on comment_id = id
(predictions whose comment is missing drop out). Every report is one
aggregate over that join: conditional counts are computed map-side per run,
so the shuffle carries one small row per run and partition, and AQE splits a
comment that many predictions point at.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toxlens.functions import labels as lb
from toxlens.operators import metrics as mt
from toxlens.operators.ranking import sums_before
from toxlens.plans.naive_bayes import metrics_sql
from toxlens.sources.tables import IDENTITY_COLUMNS, distinct_comments, read_table

RUN = ["model", "epoch"]
SUBGROUPS = ["identity_attack", "obscene", "insult", "threat"]


def labelled_predictions(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Predictions with the true label y of their comment."""
    labels = distinct_comments(spark, data_dir).select(
        F.col("id").alias("comment_id"), lb.binary_label("target").alias("y"), *(extra or []))
    return read_table(spark, data_dir, "predictions").join(labels, "comment_id")


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.confusion_counts(labelled_predictions(spark, data_dir), RUN)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """TP, FN, FP, TN, correct and incorrect per run."""
    return run_counts(spark, data_dir)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 per run and slice."""
    return mt.slice_metrics(run_counts(spark, data_dir), RUN, 3)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the hard predictions per run."""
    c = run_counts(spark, data_dir)
    return c.select(*RUN, mt.auc_of_counts(F.col("tp"), F.col("fn"), F.col("fp"), F.col("tn"), 3).alias("auc"))


# Buckets of probabilities within which scores are ranked.
SCORE_BUCKETS = 1024


def counts_by_score(rows: DataFrame, counts: list[Column], ranked: list[str], buckets: int = SCORE_BUCKETS) -> DataFrame:
    """``counts`` per run and distinct probability, and for those named in
    ``ranked`` also their sum over lower probabilities (``<name>_before``).

    Rows without a probability form one row per run that counts as the highest.
    """
    bucket = F.least(F.greatest(F.floor(F.col("prob_toxic") * buckets), F.lit(0)), F.lit(buckets - 1))
    per_score = rows.groupBy(*RUN, "prob_toxic").agg(*counts).withColumn(
        "_b", F.when(F.col("prob_toxic").isNotNull(), bucket).otherwise(buckets))
    return sums_before(per_score, RUN, "_b", ["prob_toxic"], ranked).drop("_b")


def auc_of_scores(pos: Column, neg: Column, neg_before: Column) -> Column:
    """The chance that a positive row scores above a negative one, ties counting
    half, as an aggregate of ``counts_by_score``; null if either side is empty."""
    def scored(c: Column) -> Column:
        return F.sum(F.when(F.col("prob_toxic").isNotNull(), c.cast("double")))
    return F.try_divide(scored(pos.cast("double") * (neg_before + neg / 2)), scored(pos) * scored(neg))


def class_counts() -> list[Column]:
    return [F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")]


def score_auc(spark: SparkSession, data_dir: str, buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Area under the ROC curve of each run's predicted probabilities. Null for
    runs without probabilities or lacking either class."""
    by_score = counts_by_score(labelled_predictions(spark, data_dir), class_counts(), ["neg"], buckets)
    return by_score.groupBy(*RUN).agg(auc_of_scores(F.col("pos"), F.col("neg"), F.col("neg_before")).alias("auc"))


def best_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the probability from which on calling a comment toxic gives the
    best F1, and the F1 of the logged labels on the same rows.

    Every distinct probability is a candidate, and of equal F1 values the
    highest threshold wins. F1 values are compared by their first 24 decimals,
    which tells apart all fractions of up to a trillion rows. Rows without a
    probability are left out, and so are runs without a toxic row.
    """
    rows = labelled_predictions(spark, data_dir).where(F.col("prob_toxic").isNotNull())
    called = F.col("predicted") == 1
    by_score = counts_by_score(rows, [
        *class_counts(), F.count_if(called & (F.col("y") == 1)).alias("logged_tp"),
        F.count_if(called).alias("logged_called")], ["pos", "neg"])
    runs = by_score.groupBy(F.struct(*RUN).alias("run")).agg(
        F.sum("pos").alias("toxic"), F.sum("neg").alias("harmless"),
        F.try_divide(2 * F.sum("logged_tp"), F.sum("logged_called") + F.sum("pos")).alias("logged_f1"))
    at = by_score.withColumn("run", F.struct(*RUN)).join(runs.where(F.col("toxic") > 0), "run")
    at = at.withColumn("tp", F.col("toxic") - F.col("pos_before"))
    at = at.withColumn("called", F.col("tp") + F.col("harmless") - F.col("neg_before"))
    top, bottom = (c.cast("decimal(38,0)") for c in (2 * F.col("tp"), F.col("called") + F.col("toxic")))
    top = top * F.lit(Decimal(10 ** 24))
    best = at.groupBy("run", "toxic", "logged_f1").agg(
        F.max(F.struct(((top - top % bottom) / bottom).alias("f1"), "prob_toxic", "tp", "called")).alias("best"))
    tp, called, toxic = F.col("best.tp"), F.col("best.called"), F.col("toxic")
    return best.select("run.*", F.col("best.prob_toxic").alias("threshold"), (tp / called).alias("precision"),
                       (tp / toxic).alias("recall"), (2 * tp / (called + toxic)).alias("f1"), "logged_f1")


def identity_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and identity, how often harmless comments that mention the
    identity are called toxic, and how well scores separate the classes there.

    ``subgroup_auc`` ranks comments that mention the identity among themselves,
    ``bpsn_auc`` toxic ones without the mention against harmless ones with it,
    and ``bnsp_auc`` toxic ones with it against harmless ones without. A low
    ``bpsn_auc`` means that the mention alone raises scores. Values with an
    empty side are null. All identities are counted side by side in one pass.
    """
    y, wrong = F.col("y"), (F.col("y") == 0) & (F.col("predicted") == 1)
    counts = [*class_counts(), F.count_if(wrong).alias("fp")]
    for name in IDENTITY_COLUMNS:
        inside = F.col(name) > 0.5
        counts += [F.count_if(inside & (y == 1)).alias(f"{name}_pos"), F.count_if(inside & (y == 0)).alias(f"{name}_neg"),
                   F.count_if(inside & wrong).alias(f"{name}_fp")]
    by_score = counts_by_score(labelled_predictions(spark, data_dir, IDENTITY_COLUMNS), counts,
                               ["neg", *[f"{name}_neg" for name in IDENTITY_COLUMNS]])

    def report(name: str) -> Column:
        pos, neg, fp, before = (F.col(f"{name}_{c}") for c in ("pos", "neg", "fp", "neg_before"))
        other_pos, other_neg, other_fp = F.col("pos") - pos, F.col("neg") - neg, F.col("fp") - fp
        return F.struct(
            F.lit(name).alias("identity"), F.sum(pos + neg).alias("n"), F.sum(pos).alias("toxic"),
            F.try_divide(F.sum(fp), F.sum(neg)).alias("fpr"), F.try_divide(F.sum(other_fp), F.sum(other_neg)).alias("background_fpr"),
            auc_of_scores(pos, neg, before).alias("subgroup_auc"), auc_of_scores(other_pos, neg, before).alias("bpsn_auc"),
            auc_of_scores(pos, other_neg, F.col("neg_before") - before).alias("bnsp_auc"))

    wide = by_score.groupBy(*RUN).agg(F.array(*map(report, IDENTITY_COLUMNS)).alias("reports"))
    return wide.select(*RUN, F.inline("reports"))


CALIBRATION_BINS = 10


def calibration_bins(spark: SparkSession, data_dir: str, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Per run with probabilities and equal-width probability bin: rows,
    mean predicted probability and observed toxic share, to see whether a
    model's scores can be read as chances. A probability of exactly 1 falls
    in the top bin; rows without a probability are left out. One partial
    aggregate per (run, bin), so a busy run reaches the shuffle as one row
    per bin and task."""
    lp = labelled_predictions(spark, data_dir).where(F.col("prob_toxic").isNotNull())
    b = F.least(F.greatest(F.floor(F.col("prob_toxic") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    return (lp.groupBy(*RUN, b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("prob_toxic").alias("mean_prob"),
                 F.avg("y").alias("toxic_share"))
            .select(*RUN, "bin", (F.col("bin") / F.lit(float(bins))).alias("low"),
                    ((F.col("bin") + 1) / F.lit(float(bins))).alias("high"), "rows", "mean_prob", "toxic_share"))


def subgroup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """TP, FN, FP, TN per run within each overlapping subtype slice.

    Membership is evaluated per row inside one aggregate (four conditional
    count sets), then unpivoted; rows are never replicated per subgroup.
    """
    df = labelled_predictions(spark, data_dir, SUBGROUPS)
    y, p = F.col("y"), F.col("predicted")
    aggs = []
    for s in SUBGROUPS:
        inside = F.col(s) > 0.5
        aggs += [F.count_if(inside & (y == 1) & (p == 1)).alias(f"{s}__tp"),
                 F.count_if(inside & (y == 1) & (p == 0)).alias(f"{s}__fn"),
                 F.count_if(inside & (y == 0) & (p == 1)).alias(f"{s}__fp"),
                 F.count_if(inside & (y == 0) & (p == 0)).alias(f"{s}__tn")]
    wide = df.groupBy(*RUN).agg(*aggs)
    return wide.select(*RUN, F.explode(F.array(*[
        F.struct(F.lit(s).alias("subgroup"), *[F.col(f"{s}__{k}").cast("bigint").alias(k)
                                               for k in ("tp", "fn", "fp", "tn")])
        for s in SUBGROUPS])).alias("g")).select(*RUN, "g.*")


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four metrics per run within each overlapping subtype slice."""
    overall = mt.slice_metrics(subgroup_counts(spark, data_dir), RUN + ["subgroup"], 3) \
        .where(F.col("slice") == "Overall")
    return overall.select(*RUN, "subgroup", "n", "accuracy", "precision", "recall", "f1")


def subgroup_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the hard predictions per run within each subtype slice, next
    to the slice's row and positive counts: a model can rank well overall
    and still fail inside one kind of abuse. Null when the slice lacks
    either true class."""
    c = subgroup_counts(spark, data_dir)
    tp, fn, fp, tn = (F.col(k) for k in ("tp", "fn", "fp", "tn"))
    return c.select(*RUN, "subgroup", (tp + fn + fp + tn).alias("n"), (tp + fn).alias("positives"),
                    mt.auc_of_counts(tp, fn, fp, tn, 3).alias("auc"))


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class as positive over all rows, in percent, per run."""
    return mt.per_class_report(run_counts(spark, data_dir), RUN, 5)


def loss_and_batch_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log loss and per-class recall per epoch, over batches and rows."""
    df = (labelled_predictions(spark, data_dir)
          .where(F.col("epoch").isNotNull() & F.col("batch_no").isNotNull() & F.col("prob_toxic").isNotNull()))
    y, pred = F.col("y"), F.col("predicted")
    p = F.when(y == 1, F.col("prob_toxic")).otherwise(1 - F.col("prob_toxic"))
    p = F.least(F.greatest(p, F.lit(1e-7)), F.lit(1 - 1e-7))
    batches = df.groupBy(*RUN, "batch_no").agg(
        F.sum(-F.log(p)).alias("nll"), F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (pred == 1)).alias("tp"), F.count_if(y == 1).alias("pos"),
        F.count_if((y == 0) & (pred == 0)).alias("tn"), F.count_if(y == 0).alias("neg"))
    return batches.groupBy(*RUN).agg(
        (F.sum("nll") / F.sum("rows")).alias("loss"),
        F.avg(F.when(F.col("pos") > 0, F.col("tp") / F.col("pos"))).alias("batch_recall_target"),
        F.avg(F.when(F.col("neg") > 0, F.col("tn") / F.col("neg"))).alias("batch_recall_nontarget"),
        F.try_divide(F.sum("tp"), F.sum("pos").cast("double")).alias("row_recall_target"),
        F.try_divide(F.sum("tn"), F.sum("neg").cast("double")).alias("row_recall_nontarget"))


def select_best_model(spark: SparkSession, data_dir: str, cap: float = 0.95) -> DataFrame:
    """Per model family, the run with the best Target F1 in (0, cap)."""
    target = classification_metrics(spark, data_dir).where(F.col("slice") == "Target")
    eligible = target.where((F.col("f1") > 0) & (F.col("f1") < cap))
    w = Window.partitionBy("model").orderBy(F.desc("f1"), F.col("epoch").asc_nulls_first())
    return (eligible.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("model", "epoch", "f1"))


def rank_classes(spark: SparkSession, data_dir: str, floor: float = 0.2) -> DataFrame:
    """Classes scoring above ``floor``, best first, and the top class."""
    p = F.col("prob_toxic")
    pairs = F.array(F.struct((-p).alias("k"), F.lit(lb.TOXIC).alias("class")),
                    F.struct((p - 1).alias("k"), F.lit(lb.NOT_TOXIC).alias("class")))
    kept = F.sort_array(F.filter(pairs, lambda s: -s["k"] > F.lit(floor)))
    ranked = F.transform(kept, lambda s: F.struct(s["class"].alias("class"), (-s["k"]).alias("score")))
    return (read_table(spark, data_dir, "predictions").where(p.isNotNull())
            .select("prediction_id", ranked.alias("ranked"))
            .withColumn("top", F.col("ranked")[0]["class"]))


# SQL statements of the same results.
_BASE = """c AS (SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id) = 1),
lp AS (SELECT p.*, CAST(CASE WHEN c.target > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS y,
       c.identity_attack, c.obscene, c.insult, c.threat FROM predictions p JOIN c ON p.comment_id = c.id)"""
_COUNTS = """counts AS (SELECT model, epoch,
  count(*) FILTER (WHERE y = 1 AND predicted = 1) AS tp, count(*) FILTER (WHERE y = 1 AND predicted = 0) AS fn,
  count(*) FILTER (WHERE y = 0 AND predicted = 1) AS fp, count(*) FILTER (WHERE y = 0 AND predicted = 0) AS tn
  FROM lp GROUP BY model, epoch)"""


def _r(a: str, b: str, digits: int = 3, scale: int = 1) -> str:
    s = 10 ** digits
    return (f"CASE WHEN ({b}) = 0 THEN 0.0 ELSE floor(({2 * s} * ({a}) * {scale} + ({b})) / (2 * ({b}))) "
            f"/ {s} END")


CONFUSION_COUNTS_SQL = f"""WITH {_BASE}, {_COUNTS}
SELECT model, epoch, tp, fn, fp, tn, tp + tn AS correct, fp + fn AS incorrect FROM counts"""

CLASSIFICATION_METRICS_SQL = f"WITH {_BASE}, {_COUNTS} {metrics_sql('counts', ['model', 'epoch'], False)}"

_AUC = _r("tp * (tn + fp) + tn * (tp + fn)", "2 * (tp + fn) * (tn + fp)")
ROC_AUC_SQL = f"""WITH {_BASE}, {_COUNTS}
SELECT model, epoch, CASE WHEN tp + fn = 0 OR tn + fp = 0 THEN NULL ELSE {_AUC} END AS auc FROM counts"""

_SUBGROUP_COUNTS = f"""{_BASE},
sg AS (SELECT * FROM (VALUES ('identity_attack'), ('obscene'), ('insult'), ('threat')) t(subgroup)),
runs AS (SELECT DISTINCT model, epoch FROM lp),
m AS (SELECT lp.*, sg.subgroup FROM lp CROSS JOIN sg WHERE CASE sg.subgroup
      WHEN 'identity_attack' THEN identity_attack WHEN 'obscene' THEN obscene
      WHEN 'insult' THEN insult ELSE threat END > 0.5),
cnt AS (SELECT model, epoch, subgroup,
  count(*) FILTER (WHERE y = 1 AND predicted = 1) AS tp, count(*) FILTER (WHERE y = 1 AND predicted = 0) AS fn,
  count(*) FILTER (WHERE y = 0 AND predicted = 1) AS fp, count(*) FILTER (WHERE y = 0 AND predicted = 0) AS tn
  FROM m GROUP BY ALL),
counts AS (SELECT r.model, r.epoch, sg.subgroup, coalesce(tp, 0) AS tp, coalesce(fn, 0) AS fn,
  coalesce(fp, 0) AS fp, coalesce(tn, 0) AS tn FROM runs r CROSS JOIN sg
  LEFT JOIN cnt ON cnt.model = r.model AND cnt.epoch IS NOT DISTINCT FROM r.epoch AND cnt.subgroup = sg.subgroup)"""

SUBGROUP_METRICS_SQL = f"""WITH {_SUBGROUP_COUNTS},
ms AS ({metrics_sql('counts', ['model', 'epoch', 'subgroup'], False)})
SELECT model, epoch, subgroup, n, accuracy, precision, recall, f1 FROM ms WHERE slice = 'Overall'"""

SUBGROUP_AUC_SQL = f"""WITH {_SUBGROUP_COUNTS}
SELECT model, epoch, subgroup, tp + fn + fp + tn AS n, tp + fn AS positives,
  CASE WHEN tp + fn = 0 OR tn + fp = 0 THEN NULL ELSE {_AUC} END AS auc FROM counts"""

PER_CLASS_REPORT_SQL = f"""WITH {_BASE}, {_COUNTS}
SELECT model, epoch, {_r('2 * tp', '2 * tp + fp + fn', 5, 100)} AS target_f1,
  {_r('tp', 'tp + fp', 5, 100)} AS target_precision, {_r('tp', 'tp + fn', 5, 100)} AS target_recall,
  {_r('2 * tn', '2 * tn + fn + fp', 5, 100)} AS nontarget_f1, {_r('tn', 'tn + fn', 5, 100)} AS nontarget_precision,
  {_r('tn', 'tn + fp', 5, 100)} AS nontarget_recall,
  CASE WHEN tp + fn + fp + tn = 0 THEN NULL ELSE {_r('tp + tn', 'tp + fn + fp + tn', 5, 100)} END AS accuracy,
  CASE WHEN tp + fn = 0 OR tn + fp = 0 THEN NULL ELSE
    {_r('tp * (tn + fp) + tn * (tp + fn)', '2 * (tp + fn) * (tn + fp)', 5, 100)} END AS auc_roc
FROM counts"""

LOSS_AND_BATCH_RECALL_SQL = f"""WITH {_BASE},
d AS (SELECT *, least(greatest(CASE WHEN y = 1 THEN prob_toxic ELSE 1 - prob_toxic END, 1e-7), 1 - 1e-7) AS p
      FROM lp WHERE epoch IS NOT NULL AND batch_no IS NOT NULL AND prob_toxic IS NOT NULL),
b AS (SELECT model, epoch, batch_no, sum(-ln(p)) AS nll, count(*) AS rows,
      count(*) FILTER (WHERE y = 1 AND predicted = 1) AS tp, count(*) FILTER (WHERE y = 1) AS pos,
      count(*) FILTER (WHERE y = 0 AND predicted = 0) AS tn, count(*) FILTER (WHERE y = 0) AS neg
      FROM d GROUP BY ALL)
SELECT model, epoch, sum(nll) / sum(rows) AS loss,
  avg(CASE WHEN pos > 0 THEN tp / pos END) AS batch_recall_target,
  avg(CASE WHEN neg > 0 THEN tn / neg END) AS batch_recall_nontarget,
  CASE WHEN sum(pos) > 0 THEN sum(tp) / sum(pos) END AS row_recall_target,
  CASE WHEN sum(neg) > 0 THEN sum(tn) / sum(neg) END AS row_recall_nontarget
FROM b GROUP BY model, epoch"""

SELECT_BEST_MODEL_SQL = f"""WITH {_BASE}, {_COUNTS},
ms AS ({metrics_sql('counts', ['model', 'epoch'], False)}),
e AS (SELECT model, epoch, f1, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, epoch ASC NULLS FIRST) AS r
      FROM ms WHERE slice = 'Target' AND f1 > 0 AND f1 < 0.95)
SELECT model, epoch, f1 FROM e WHERE r = 1"""

RANK_CLASSES_SQL = """WITH p AS (SELECT prediction_id, list_sort(list_filter(
    [{'k': -prob_toxic, 'class': 'toxic'}, {'k': prob_toxic - 1, 'class': 'not toxic'}],
    lambda s: -s.k > 0.2)) AS kept FROM predictions WHERE prob_toxic IS NOT NULL)
SELECT prediction_id, list_transform(kept, lambda s: {'class': s.class, 'score': -s.k}) AS ranked,
  kept[1].class AS top FROM p"""

SCORE_AUC_SQL = f"""WITH {_BASE},
s AS (SELECT model, epoch, prob_toxic AS p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
      FROM lp WHERE prob_toxic IS NOT NULL GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model, epoch ORDER BY p
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s),
a AS (SELECT model, epoch, sum(pos * below + 0.5 * pos * neg) AS u, sum(pos) AS np, sum(neg) AS nn FROM r GROUP BY ALL),
runs AS (SELECT DISTINCT model, epoch FROM lp)
SELECT runs.model, runs.epoch, CASE WHEN np > 0 AND nn > 0 THEN u / (np * nn) END AS auc
FROM runs LEFT JOIN a ON a.model = runs.model AND a.epoch IS NOT DISTINCT FROM runs.epoch"""

CALIBRATION_BINS_SQL = f"""WITH {_BASE},
b AS (SELECT *, CAST(least(greatest(floor(prob_toxic * 10), 0), 9) AS INTEGER) AS bin FROM lp
      WHERE prob_toxic IS NOT NULL)
SELECT model, epoch, bin, bin / 10 AS low, (bin + 1) / 10 AS high, count(*) AS rows, avg(prob_toxic) AS mean_prob,
  avg(y) AS toxic_share FROM b GROUP BY model, epoch, bin"""

BEST_DECISION_THRESHOLD_SQL = f"""WITH {_BASE},
d AS (SELECT * FROM lp WHERE prob_toxic IS NOT NULL),
s AS (SELECT model, epoch, prob_toxic, count(*) AS n, sum(y) AS pos FROM d GROUP BY ALL),
r AS (SELECT model, epoch, sum(y) AS toxic,
      2 * count(*) FILTER (WHERE y = 1 AND predicted = 1) / (count(*) FILTER (WHERE predicted = 1) + sum(y)) AS logged_f1
      FROM d GROUP BY ALL HAVING sum(y) > 0),
t AS (SELECT *, sum(pos) OVER w AS tp, sum(n) OVER w AS called FROM s
      WINDOW w AS (PARTITION BY model, epoch ORDER BY prob_toxic DESC))
SELECT t.model, t.epoch, prob_toxic AS threshold, tp / called AS precision, tp / toxic AS recall,
  2 * tp / (called + toxic) AS f1, logged_f1
FROM t JOIN r ON t.model = r.model AND t.epoch IS NOT DISTINCT FROM r.epoch
QUALIFY row_number() OVER (PARTITION BY t.model, t.epoch ORDER BY 2 * tp / (called + toxic) DESC, prob_toxic DESC) = 1"""


def _auc_sql(pos: str, neg: str) -> str:
    return (f"sum(CASE WHEN p IS NOT NULL THEN {pos} * ({neg}_before + {neg} / 2) END) / nullif("
            f"sum({pos}) FILTER (WHERE p IS NOT NULL) * sum({neg}) FILTER (WHERE p IS NOT NULL), 0)")


IDENTITY_BIAS_REPORT_SQL = f"""WITH c AS (SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id) = 1),
m AS ({" UNION ALL ".join(f"SELECT id, target, '{c}' AS identity, coalesce({c} > 0.5, false) AS hit FROM c" for c in IDENTITY_COLUMNS)}),
s AS (SELECT model, epoch, identity, prob_toxic AS p,
  count(*) FILTER (WHERE hit AND target > 0.5) AS sp, count(*) FILTER (WHERE hit AND NOT coalesce(target > 0.5, false)) AS sn,
  count(*) FILTER (WHERE NOT hit AND target > 0.5) AS bp, count(*) FILTER (WHERE NOT hit AND NOT coalesce(target > 0.5, false)) AS bn,
  count(*) FILTER (WHERE hit AND predicted = 1 AND NOT coalesce(target > 0.5, false)) AS sf,
  count(*) FILTER (WHERE NOT hit AND predicted = 1 AND NOT coalesce(target > 0.5, false)) AS bf
  FROM predictions JOIN m ON comment_id = id GROUP BY ALL),
r AS (SELECT *, coalesce(sum(sn) OVER w, 0) AS sn_before, coalesce(sum(bn) OVER w, 0) AS bn_before FROM s
      WINDOW w AS (PARTITION BY model, epoch, identity ORDER BY p NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT model, epoch, identity, CAST(sum(sp + sn) AS BIGINT) AS n, CAST(sum(sp) AS BIGINT) AS toxic,
  sum(sf) / nullif(sum(sn), 0) AS fpr, sum(bf) / nullif(sum(bn), 0) AS background_fpr,
  {_auc_sql('sp', 'sn')} AS subgroup_auc, {_auc_sql('bp', 'sn')} AS bpsn_auc, {_auc_sql('sp', 'bn')} AS bnsp_auc
FROM r GROUP BY model, epoch, identity"""
