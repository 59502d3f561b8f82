"""Whether one model run is really better than another, or just lucky.

Two runs are compared on the comments both scored. Only comments that exactly
one of them gets right tell them apart; if both were equally good, each such
comment would fall to either side like a fair coin.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from toxlens.plans.evaluation import RUN, labelled_predictions


def log_chance(n: int, k: int) -> float:
    """Log of the chance that ``n`` tosses of a fair coin show exactly ``k`` heads.

    The factorials' large parts cancel before they are rounded, so billions of tosses keep their digits.
    """
    if k in (0, n):
        return -n * math.log(2)

    def rest(x: int) -> float:
        """log(x!) without Stirling's main terms."""
        if x < 20:
            return math.lgamma(x + 1) - (x + 0.5) * math.log(x) + x - 0.5 * math.log(2 * math.pi)
        return (1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * x * x)) / (x * x)) / (x * x)) / x

    lean = (2 * k - n) / n
    uneven = n / 2 * ((1 + lean) * math.log1p(lean) + (1 - lean) * math.log1p(-lean))
    return rest(n) - rest(k) - rest(n - k) - uneven - 0.5 * math.log(2 * math.pi * k * ((n - k) / n))


def coin_p_value(one: int, other: int) -> float:
    """The chance that a fair coin, tossed ``one + other`` times, splits at least this unevenly, in either direction."""
    n, k = one + other, min(one, other)
    if one == other:
        return 1.0
    # The chances of k, k - 1, ... heads as shares of the first; they shrink ever faster.
    total, last, at, width = 1.0, 1.0, 0, 1024
    while at < k and last > 1e-18 * total:
        i = np.arange(at, min(at + width, k), dtype=float)
        shares = last * np.cumprod((k - i) / (n - k + 1 + i))
        total, last, at, width = total + float(shares.sum()), float(shares[-1]), at + width, min(2 * width, 1 << 20)
    log_p = math.log(2 * total) + log_chance(n, k)
    return min(1.0, math.exp(log_p)) if log_p >= math.log(1e-300) else 0.0


@F.pandas_udf(DoubleType())
def coin_p_values(one: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([coin_p_value(int(a), int(b)) for a, b in zip(one, other)], dtype=float)


def compare_models_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two logged runs, how often both, one or neither was right on the
    comments both scored, and the chance of so uneven a result between equals.

    If a run scored a comment several times, its newest prediction counts. Each
    run's verdicts on 64 neighbouring comment ids are packed into two numbers, so
    runs meet once for all 64 and are compared by counting bits.
    """
    scored = labelled_predictions(spark, data_dir)
    newest = scored.groupBy(*RUN, "comment_id").agg(F.max_by(F.col("predicted") == F.col("y"), "prediction_id").alias("right"))
    bit = F.expr("shiftleft(1L, CAST(pmod(comment_id, 64) AS INT))")
    words = newest.groupBy(F.struct(*RUN).alias("run"), F.shiftright("comment_id", 6).alias("word")).agg(
        F.bit_or(bit).alias("scored"), F.bit_or(F.when(F.col("right"), bit).otherwise(F.lit(0).cast("long"))).alias("right"))
    a, b = (words.select("word", *[F.col(c).alias(f"{c}_{side}") for c in ("run", "scored", "right")]) for side in "ab")
    shared, right_a, right_b = F.col("scored_a").bitwiseAND(F.col("scored_b")), F.col("right_a"), F.col("right_b")

    def bits(c):
        return F.sum(F.bit_count(c.bitwiseAND(shared)).cast("long"))

    # Structs compare field by field, nulls first.
    pairs = a.join(b, "word").where((F.col("run_a") < F.col("run_b")) & (shared != 0)).groupBy("run_a", "run_b").agg(
        bits(shared).alias("n"), bits(right_a.bitwiseAND(right_b)).alias("both_right"),
        bits(right_a.bitwiseAND(F.bitwise_not(right_b))).alias("only_a_right"),
        bits(right_b.bitwiseAND(F.bitwise_not(right_a))).alias("only_b_right"))
    return pairs.select(
        F.col("run_a.model").alias("model_a"), F.col("run_a.epoch").alias("epoch_a"), F.col("run_b.model").alias("model_b"),
        F.col("run_b.epoch").alias("epoch_b"), "n", "both_right", "only_a_right", "only_b_right",
        (F.col("n") - F.col("both_right") - F.col("only_a_right") - F.col("only_b_right")).alias("both_wrong"),
        coin_p_values("only_a_right", "only_b_right").alias("p_value"))


COMPARE_MODELS_PAIRWISE_SQL = """WITH c AS (SELECT id, CAST(coalesce(target > 0.5, false) AS INTEGER) AS y FROM comments
  QUALIFY row_number() OVER (PARTITION BY id) = 1),
s AS (SELECT model, epoch, comment_id, predicted = y AS ok FROM predictions JOIN c ON comment_id = id
  QUALIFY row_number() OVER (PARTITION BY model, epoch, comment_id ORDER BY prediction_id DESC) = 1)
SELECT a.model AS model_a, a.epoch AS epoch_a, b.model AS model_b, b.epoch AS epoch_b, count(*) AS n,
  count(*) FILTER (WHERE a.ok AND b.ok) AS both_right, count(*) FILTER (WHERE a.ok AND NOT b.ok) AS only_a_right,
  count(*) FILTER (WHERE b.ok AND NOT a.ok) AS only_b_right, count(*) FILTER (WHERE NOT a.ok AND NOT b.ok) AS both_wrong
FROM s a JOIN s b ON a.comment_id = b.comment_id AND (a.model < b.model OR (a.model = b.model
  AND coalesce(a.epoch, -2147483648) < coalesce(b.epoch, -2147483648))) GROUP BY ALL"""
