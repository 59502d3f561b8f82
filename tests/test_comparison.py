"""Calibrated probabilities and pairwise comparison of model runs."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from toxlens.plans import calibration, comparison
from tests.oracle import assert_same, duck, rows_spark

SCORES = "model string, epoch int, prob_toxic double, y int"


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_calibrated_steps_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(calibration.calibrate_probabilities(spark, d), duck(d), calibration.CALIBRATE_PROBABILITIES_SQL, 12)


def test_calibrated_steps_of_small_runs(spark):
    rows = [("m", None, p, y) for p, y in [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1), (None, 1), (math.nan, 0)]]
    rows += [("falling", 1, p / 10, int(p < 5)) for p in range(10)] + [("empty", 2, None, 1)]
    steps = calibration.calibration_steps(spark.createDataFrame(rows, SCORES)).cache()
    assert rows_spark(steps) == [("falling", 1, 0.0, 0.9, 10, 5, 0.5), ("m", None, 0.1, 0.1, 1, 0, 0.0),
                                 ("m", None, 0.2, 0.3, 2, 1, 0.5), ("m", None, 0.4, 0.4, 1, 1, 1.0)]
    new = spark.createDataFrame([("m", None, p, 0) for p in (0.05, 0.15, 0.25, 0.39, 0.9, None)] + [("other", 1, 0.5, 0)], SCORES)
    got = {(r.model, r.prob_toxic): r.calibrated for r in calibration.calibrate(new, steps).collect()}
    assert got == {("m", 0.05): 0.0, ("m", 0.15): 0.0, ("m", 0.25): 0.5, ("m", 0.39): 0.5, ("m", 0.9): 1.0, ("m", None): None,
                   ("other", 0.5): None}


def test_pooling_ranges_first_changes_nothing():
    rng = random.Random(3)
    for _ in range(200):
        points = [(i, i, n := rng.randint(1, 4), rng.randint(0, n)) for i in range(rng.randint(1, 40))]
        cut = rng.randint(0, len(points))
        whole = calibration.pool_steps(points)
        assert whole == calibration.pool_steps([*calibration.pool_steps(points[:cut]), *calibration.pool_steps(points[cut:])])
        shares = [Fraction(toxic, n) for *_, n, toxic in whole]
        assert shares == sorted(set(shares))


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_pairs_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    pairs = comparison.compare_models_pairwise(spark, d).cache()
    assert_same(pairs.drop("p_value"), duck(d), comparison.COMPARE_MODELS_PAIRWISE_SQL)
    for r in pairs.collect():
        assert r.p_value == pytest.approx(exact_p_value(r.only_a_right, r.only_b_right), rel=1e-9)


def exact_p_value(a: int, b: int) -> float:
    tail = sum(math.comb(a + b, i) for i in range(min(a, b) + 1))
    return 1.0 if a == b else float(Fraction(2 * tail, 2 ** (a + b)))


def test_p_values_against_whole_number_sums():
    for a, b in [(0, 0), (0, 1), (1, 0), (3, 4), (0, 30), (12, 40), (500, 501), (900, 1100), (4000, 5000), (0, 900)]:
        assert comparison.coin_p_value(a, b) == pytest.approx(exact_p_value(a, b), rel=1e-10)
    assert comparison.coin_p_value(0, 2000) == 0.0
    # With very many tosses the bell curve gives the same chance.
    n, lead = 10 ** 10, 200_000
    normal = math.erfc((lead - 1) / math.sqrt(2 * n))
    assert comparison.coin_p_value((n - lead) // 2, (n + lead) // 2) == pytest.approx(normal, rel=1e-4)
