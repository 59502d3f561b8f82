"""Vector links against the cosine of all pairs."""

import numpy as np
import pytest

from toxlens.llm import vectors
from toxlens.llm.vectors import near_duplicate_vectors


@pytest.mark.parametrize("bucket", [4096, 8])
def test_matches_all_pairs(spark, monkeypatch, bucket):
    monkeypatch.setattr(vectors, "BUCKET", bucket)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 24))
    x = [(centres[i % 12] + rng.normal(size=24) * [.1, .25, .4][i % 3]).astype(np.float32).tolist() for i in range(150)]
    x += [x[0]] * 5 + [[2 * v for v in x[1]]]
    ids = [int(i) for i in rng.permutation(len(x))]
    unit = np.array(x) / np.linalg.norm(x, axis=1)[:, None]
    close = unit @ unit.T >= .9
    reach = np.linalg.matrix_power(close.astype(float), 40) > 0
    want = {ids[i]: (int(close[i].sum()) - 1, min(ids[j] for j in np.flatnonzero(reach[i]))) for i in range(len(x))}
    odd = [None, [], [0.0] * 24, [1.0, None], [float("nan")] * 24, [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    want |= {1000 + i: (0, 1000 + i) for i in range(len(odd))}
    rows = [(i, v, 1) for i, v in zip(ids, x)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, copies int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(df).collect()}
    assert got == want


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
