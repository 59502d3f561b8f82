"""Debiased retraining and the choice of a classifier type."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from toxlens.operators import sampling as sm
from toxlens.plans import debias
from toxlens.plans.naive_bayes import doubled_positive_training_set, fit_nb, labelled_texts
from toxlens.sources.tables import IDENTITY_COLUMNS, distinct_comments


def shares(rows):
    """(n, harmless, false-positive rate, recall) of (label, predicted) pairs."""
    harmless, toxic = ([p for y, p in rows if y == c] for c in (0, 1))
    return (len(rows), len(harmless), sum(harmless) / len(harmless) if harmless else None, sum(toxic) / len(toxic) if toxic else None)


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_debiased_model_equals_a_single_fit(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    got = {(r.model, r.identity): tuple(r)[2:] for r in debias.debias_train_and_evaluate(spark, d, str(tmp_path / "s")).collect()}
    flags = {r.id: r.asDict() for r in distinct_comments(spark, d).select("id", *IDENTITY_COLUMNS).collect()}
    parts = sm.random_split(labelled_texts(spark, d)).cache()
    pool, holdout = (parts.where(F.col("part") == p).drop("part") for p in ("train", "test"))
    ids = {c: [r.id for r in pool.where(F.col("label") == c).select("id", F.md5(F.concat(F.lit("neg:1008:"), F.col("id").cast("string"))).alias("h"))
                              .orderBy("h").collect()] for c in (0, 1)}
    p = len(ids[1])
    mentions = {i: any((flags[i][c] or 0) > 0.5 for c in IDENTITY_COLUMNS) for i in ids[0]}
    drawn = [(i, n) for i in ids[1] for n in (1, 2)] + [(i, 1) for side in (True, False) for i in [i for i in ids[0] if mentions[i] == side][:p]]
    debiased = spark.createDataFrame(drawn, "id long, copy_no int").join(pool, "id").cache()
    for name, train in (("baseline", doubled_positive_training_set(pool).cache()), ("debiased", debiased)):
        scored = fit_nb(train, ["id", "copy_no"]).score(holdout, ["id"]).select("id", "label", "predicted").collect()
        for identity in [*IDENTITY_COLUMNS, "all"]:
            want = shares([(r.label, r.predicted) for r in scored if identity == "all" or (flags[r.id][identity] or 0) > 0.5])
            assert got[name, identity] == pytest.approx(want)
    assert len(got) == 22
