"""Learned models: agreement of scores and predictions, and quality floors."""

from __future__ import annotations

from toxlens.plans import models as md


def _majority_rate(rows):
    pos = sum(r.label for r in rows)
    return max(pos, len(rows) - pos) / len(rows)


def test_linear_svm_learns(spark, data_dir):
    rows = md.linear_svm(spark, data_dir).collect()
    assert all((r.margin > 0) == (r.predicted == 1) for r in rows)
    acc = sum(r.predicted == r.label for r in rows) / len(rows)
    assert acc >= _majority_rate(rows)


def test_l1_logistic_learns(spark, data_dir):
    rows = md.l1_logistic(spark, data_dir).collect()
    assert all(0 <= r.prob_toxic <= 1 and (r.prob_toxic > 0.5) == (r.predicted == 1) for r in rows)
    acc = sum(r.predicted == r.label for r in rows) / len(rows)
    assert acc >= _majority_rate(rows)


def test_svm_train_and_evaluate_stores_model(spark, data_dir, tmp_path):
    store = str(tmp_path / "svm")
    out = {r.slice: r for r in md.svm_train_and_evaluate(spark, data_dir, store).collect()}
    from toxlens.plans.sampling import random_split
    test_n = random_split(spark, data_dir).where("part = 'test'").count()
    assert out["Overall"].n == test_n
    assert out["Target"].n + out["Non-Target"].n == test_n
    terms = spark.read.parquet(f"{store}/top_terms").collect()
    assert {r.side for r in terms} == {"top", "bottom"} and len(terms) == 20
    assert spark.read.json(f"{store}/model/meta").first().preprocessing == "cleaned_no_stem_str"


def test_mlp_predicts_argmax(spark, data_dir, tmp_path):
    rows = md.mlp_classifier(spark, data_dir, str(tmp_path / "mlp"), max_iter=50).collect()
    names = {"not toxic": "score_not_toxic", "toxic": "score_toxic", "super toxic": "score_super_toxic"}
    for r in rows:
        scores = {c: getattr(r, f) for c, f in names.items()}
        assert abs(sum(scores.values()) - 1) < 1e-6
        assert scores[r.predicted] == max(scores.values())
    ids = [r.id for r in rows]
    assert len(ids) == len(set(ids))


def test_vocabulary_lists_keep_index_order(spark):
    from toxlens.operators import vectors
    vocab = spark.createDataFrame([("abc", 0, 1.0), ("de", 1, 1.5), ("fgh", 2, 2.0)], "term string, idx int, idf double")
    assert vectors.vocabulary_lists(vocab) == (["abc", "de", "fgh"], [1.0, 1.5, 2.0])
