"""Reports on logged model runs against their SQL statements."""

from __future__ import annotations

import pytest

from toxlens.plans import evaluation as ev
from tests.oracle import assert_same, duck

CASES = [
    (ev.confusion_counts, ev.CONFUSION_COUNTS_SQL),
    (ev.classification_metrics, ev.CLASSIFICATION_METRICS_SQL),
    (ev.roc_auc, ev.ROC_AUC_SQL),
    (ev.subgroup_metrics, ev.SUBGROUP_METRICS_SQL),
    (ev.subgroup_auc, ev.SUBGROUP_AUC_SQL),
    (ev.score_auc, ev.SCORE_AUC_SQL),
    (ev.per_class_report, ev.PER_CLASS_REPORT_SQL),
    (ev.loss_and_batch_recall, ev.LOSS_AND_BATCH_RECALL_SQL),
    (ev.select_best_model, ev.SELECT_BEST_MODEL_SQL),
    (ev.rank_classes, ev.RANK_CLASSES_SQL),
    (ev.best_decision_threshold, ev.BEST_DECISION_THRESHOLD_SQL),
    (ev.identity_bias_report, ev.IDENTITY_BIAS_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    d = request.getfixturevalue(which)
    assert_same(query(spark, d), duck(d), sql)


def test_subgroups_cover_every_run(spark, data_dir):
    out = ev.subgroup_metrics(spark, data_dir)
    runs = ev.confusion_counts(spark, data_dir).count()
    assert out.count() == 4 * runs


def test_score_auc_small_buckets_match_pairs(spark, data_dir):
    """Few buckets put many scores in each; the result must not change, and
    it must equal counting every (toxic, non-toxic) pair directly."""
    import itertools
    rows = ev.labelled_predictions(spark, data_dir).where("prob_toxic IS NOT NULL") \
        .select("model", "epoch", "prob_toxic", "y").collect()
    want = {}
    for run, grp in itertools.groupby(sorted(rows, key=lambda r: (r.model, r.epoch or 0)),
                                      key=lambda r: (r.model, r.epoch)):
        grp = list(grp)
        pos = [r.prob_toxic for r in grp if r.y == 1]
        neg = [r.prob_toxic for r in grp if r.y == 0]
        if pos and neg:
            wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
            want[run] = wins / (len(pos) * len(neg))
    assert want
    for b in (3, ev.SCORE_BUCKETS):
        got = {(r.model, r.epoch): r.auc for r in ev.score_auc(spark, data_dir, buckets=b).collect()
               if r.auc is not None}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_calibration_bins_match_sql(spark, request, which):
    """Means are compared within 1e-9: both sides sum in their own order,
    so rounding both to fixed places can split a value at a boundary."""
    d = request.getfixturevalue(which)

    def key(r):
        return (r[0], -1 if r[1] is None else r[1], r[2])
    got = sorted((tuple(r) for r in ev.calibration_bins(spark, d).collect()), key=key)
    want = sorted(duck(d).sql(ev.CALIBRATION_BINS_SQL).fetchall(), key=key)
    assert got and len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and g[5] == w[5]
        assert all(abs(a - b) < 1e-9 for a, b in zip(g[3:5] + g[6:], w[3:5] + w[6:]))
