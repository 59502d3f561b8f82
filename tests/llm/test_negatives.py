"""Hard negatives against a search that compares everything with everything."""

import math
import random

import pytest
from pyspark.sql import functions as F

from toxlens.llm import negatives
from toxlens.llm.negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def searched(rows, every):
    """Rows as the docstring of the operator defines them."""
    used = {}
    for i, v, label, _ in rows:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            used[i] = min(used.get(i, (label, v)), (label, v))
    out = []
    for anchor, (label, vector) in used.items():
        if anchor % every:
            continue
        scored = sorted((-sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(vector, v)), i, own == label)
                        for i, (own, v) in used.items() if i != anchor and len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [s for s in scored if not s[2] and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            out += [(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def sample(n, width, seed, step=8):
    pick = random.Random(seed)
    return [(i, [pick.randint(-step, step) / step for _ in range(width)], pick.randint(0, 3), "x") for i in range(n)]


@pytest.mark.parametrize("blocks", [(16_384, 4_096), (7, 50)])
def test_same_as_a_full_search(spark, monkeypatch, blocks):
    monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", blocks[0])
    monkeypatch.setattr(negatives, "ROWS_PER_BLOCK", blocks[1])
    rows = sample(400, 3, 1) + sample(40, 3, 2) + [
        (500, None, 1, "x"), (510, [1.0, None, 0.0], 1, "x"), (520, [float("nan"), 1.0, 0.0], 1, "x"), (530, [1.0, 0.0, 1.0], None, "x"),
        (None, [1.0, 0.0, 1.0], 1, "x"), (540, [float("inf"), 1.0, 0.0], 1, "x"), (550, [1.0, 1.0], 1, "x"), (560, [1.0, 1.0], 1, "x"),
        (561, [1.0, 0.5], 2, "x"), (570, [], 1, "x"), (571, [], 1, "x"), (572, [], 2, "x")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == searched(rows, 10)


def test_large_components_stay_exact(spark):
    rows = [(i, [x * 2.0 ** 20 for x in v], label, s) for i, v, label, s in sample(60, 2, 3, step=4)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == searched(rows, 10) != []


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
