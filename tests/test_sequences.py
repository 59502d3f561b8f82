"""Sequence preparation against SQL, embeddings, and the recurrent kernel."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from toxlens.plans import sequences as sq
from tests.oracle import assert_same, duck

CASES = [
    (sq.top_k_vocabulary, sq.TOP_K_VOCABULARY_SQL),
    (sq.encode_sequences, sq.ENCODE_SEQUENCES_SQL),
    (sq.pad_sequences, sq.PAD_SEQUENCES_SQL),
    (sq.encode_labels, sq.ENCODE_LABELS_SQL),
    (sq.length_bucket_batches, sq.LENGTH_BUCKET_BATCHES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    d = request.getfixturevalue(which)
    assert_same(query(spark, d), duck(d), sql)


def test_embeddings(spark, data_dir):
    out = sq.attach_embeddings(spark, data_dir).collect()
    wv = {r.term: r.vector for r in spark.read.parquet(f"{data_dir}/word_vectors.parquet").collect()}
    randoms = []
    for r in out:
        assert len(r.vector) == 50
        if r.term in ("<unk>", "<pad>"):
            assert r.source == "zero" and all(v == 0 for v in r.vector)
        elif wv.get(r.term) is not None and len(wv[r.term]) == 50:
            assert r.source == "pretrained" and list(r.vector) == list(wv[r.term])
        else:
            assert r.source == "random"
            randoms.extend(r.vector)
    vals = np.array(randoms)
    assert abs(vals.mean()) < 0.05 and abs(vals.std() - 1) < 0.05
    again = {r.term: list(r.vector) for r in sq.attach_embeddings(spark, data_dir).repartition(7).collect()}
    assert all(again[r.term] == list(r.vector) for r in out)


def test_fit_resumes(spark, data_dir, tmp_path):
    store = str(tmp_path / "fit")
    first = sq.sequence_classifier_fit(spark, data_dir, store, epochs=1).collect()
    out = sq.sequence_classifier_fit(spark, data_dir, store, epochs=2).orderBy("epoch").collect()
    assert [r.epoch for r in out] == [1, 2] and out[0].loss == first[0].loss
    n = spark.read.parquet(f"{data_dir}/comments.parquet").select("id").distinct().count()
    assert all(r.n_batches == n // 500 and r.loss > 0 for r in out)


def test_experiment_sets_sizes(spark, data_dir, tmp_path):
    import math
    store = str(tmp_path / "sets")
    out = sq.materialize_experiment_sets(spark, data_dir, store).collect()
    from toxlens.plans.sampling import random_split
    pool = random_split(spark, data_dir).where("part = 'train'").count()
    by = {(r.proportion, r.ratio, r.split): r for r in out}
    for p in sq.PROPORTIONS:
        assert by[(p, None, "train")].rows == round(p * pool)
        for (pp, ratio, split), r in by.items():
            if pp == p and split == "train":
                assert by[(p, ratio, "val")].rows == math.ceil(0.2 * r.rows)
    train, val = sq.load_pair(spark, f"{store}/sets", 0.4, None)
    assert train.count() == round(0.4 * pool) and val.select("proportion").distinct().count() == 1
    with pytest.raises(Exception):
        sq.write_experiment_sets(spark, data_dir, f"{store}/sets")


def test_sweep_resumes_after_a_stop_and_agrees_with_its_predictions(spark, data_dir, tmp_path, monkeypatch):
    store = str(tmp_path / "sw")

    def stop(*_):
        raise InterruptedError
    with monkeypatch.context() as patch:  # the weights of epoch 1 are saved, its predictions are not
        patch.setattr(sq, "score_sequences", stop)
        with pytest.raises(InterruptedError):
            sq.sequence_model_sweep(spark, data_dir, store, epochs=1)
    assert sq.last_epoch(spark, store) == 0
    out = sq.sequence_model_sweep(spark, data_dir, store, epochs=1).collect()
    assert sq.last_epoch(spark, store) == 1
    assert len(out) == len({(r.proportion, r.ratio) for r in out}) == 24
    stored = spark.read.parquet(f"{store}/predictions").groupBy("model").agg(
        F.count("*").alias("n"), F.avg((F.col("predicted") == F.col("label")).cast("int")).alias("accuracy")).collect()
    stored = {r.model: r for r in stored}
    for r in out:
        own = stored[f"{r.proportion}_{r.ratio or 'control'}"]
        assert r.epoch == 1 and r.n_val == own.n > 0 and r.accuracy == pytest.approx(own.accuracy)


def test_trained_classifier_scores_the_newest_versions(spark, data_dir, tmp_path):
    store = str(tmp_path / "cl")
    rows = sq.sequence_classifier_score(spark, data_dir, store, epochs=1).collect()
    incoming = spark.read.parquet(f"{data_dir}/incoming_comments.parquet")
    assert len(rows) == len({r.id for r in rows}) == incoming.select("id").distinct().count()
    assert all(0 <= r.prob_toxic <= 1 and r.predicted == (r.prob_toxic > .5) for r in rows)
    again = {r.id: r.prob_toxic for r in sq.sequence_classifier_score(spark, data_dir, store, epochs=1).collect()}
    assert all(again[r.id] == pytest.approx(r.prob_toxic, abs=1e-5) for r in rows)
