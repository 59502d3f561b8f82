"""TF-IDF and Naive Bayes against their SQL statements and golden cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from toxlens.operators import tfidf
from toxlens.plans import naive_bayes as nbp
from tests.oracle import assert_same, duck

CASES = [
    (nbp.tfidf_fit, nbp.TFIDF_FIT_SQL),
    (nbp.tfidf_transform, nbp.TFIDF_TRANSFORM_SQL),
    (nbp.multinomial_nb, nbp.MULTINOMIAL_NB_SQL),
    (nbp.top_terms, nbp.TOP_TERMS_SQL),
    (nbp.train_classifier, nbp.TRAIN_CLASSIFIER_SQL),
    (nbp.score_holdout, nbp.SCORE_HOLDOUT_SQL),
    (nbp.nb_train_and_evaluate, nbp.NB_TRAIN_AND_EVALUATE_SQL),
    (nbp.gaussian_nb, nbp.GAUSSIAN_NB_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    d = request.getfixturevalue(which)
    assert_same(query(spark, d), duck(d), sql, digits=6)


def test_tfidf_golden(spark):
    docs = spark.createDataFrame([(1, "bad bad dog"), (2, "good dog"), (3, "good cat")], "id long, comment_text string")
    vocab = tfidf.fit_vocabulary(docs, ["id"])
    idf = {r.term: (r.idx, round(r.idf, 6)) for r in vocab.collect()}
    assert idf == {"bad": (0, 1.693147), "cat": (1, 1.693147), "dog": (2, 1.287682), "good": (3, 1.287682)}
    w = {(r.id, r.term): round(r.weight, 6) for r in tfidf.transform(docs, ["id"], vocab).collect()}
    assert w[(1, "bad")] == 0.934702 and w[(1, "dog")] == 0.355432
    assert w[(2, "good")] == 0.707107 and w[(3, "cat")] == 0.795961


def test_terms_are_counted_within_their_row(spark):
    docs = spark.createDataFrame([(1, "Dog cat dog, bad DOG cat"), (2, "a ?"), (3, None), (4, "cat")], "id long, comment_text string")
    counted = tfidf.doc_terms(docs, ["id"])
    assert {(r.id, r.term): r["count"] for r in counted.collect()} == {(1, "bad"): 1, (1, "cat"): 2, (1, "dog"): 3, (4, "cat"): 1}
    assert "Aggregate" not in counted._jdf.queryExecution().toString()


def test_nonempty_rows_have_unit_norm(spark, data_dir):
    docs = nbp.labelled_texts(spark, data_dir)
    vocab = tfidf.fit_vocabulary(docs, ["id"])
    norms = tfidf.transform(docs, ["id"], vocab).groupBy("id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("n"))
    assert norms.where(F.abs(F.col("n") - 1) > 1e-9).count() == 0


def test_scores_are_posteriors(spark, data_dir):
    out = nbp.score_holdout(spark, data_dir).collect()
    assert all(0.0 <= r.prob_toxic <= 1.0 for r in out)
    assert all((r.prob_toxic > 0.5) == (r.predicted == 1) or math.isclose(r.prob_toxic, 0.5) for r in out)


def test_other_classifiers_can_be_chosen(spark, data_dir):
    ids = {r.id for r in nbp.train_classifier(spark, data_dir).collect()}
    for kind in ("linear_svm", "l1_logistic"):
        rows = nbp.train_classifier(spark, data_dir, kind=kind).collect()
        assert {r.id for r in rows} == ids and all(r.accuracy == (r.predicted == r.y_test) for r in rows)
        assert sum(r.accuracy for r in rows) > .85 * len(rows)
    fitted, _ = nbp.train_classifier_model(spark, data_dir, kind="linear_svm")
    assert [set(part.columns) >= {"term"} for part in fitted] == [True, True]


def test_assembled_features_hold_weights_and_numbers(spark, data_dir):
    v = nbp.tfidf_fit(spark, data_dir).count()
    rows = nbp.assemble_features(spark, data_dir)
    wide = {r.id: r for r in rows.groupBy("id").agg(
        F.sum(F.when(F.col("position") < v, F.col("value") ** 2)).alias("length"),
        F.max(F.when(F.col("position") == v + 2, F.col("value"))).alias("words")).collect()}
    comments = {r.id: r.comment_text for r in spark.read.parquet(f"{data_dir}/comments.parquet").select("id", "comment_text").collect()}
    for i, r in wide.items():
        assert r.length is None or abs(r.length - 1) < 1e-9
        assert r.words == len(comments[i].split(" "))
    assert rows.where((F.col("position") < 0) | (F.col("position") >= v + 5) | (F.col("value") == 0)).isEmpty()
