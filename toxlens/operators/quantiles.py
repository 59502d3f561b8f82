"""Exact quantiles of groups of any size.

Spark's exact percentile keeps all distinct values of a group in one task.
Here equal values are counted first, the counts are spread over buckets that
follow the values, and running totals say which value holds a given rank.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxlens.operators.ranking import sums_before

BUCKETS = 256


def exact_quantiles(df: DataFrame, group: str, columns: list[str], probs: list[float], overall: str) -> DataFrame:
    """(group, col_name, quantiles) of each column, per group and, as group
    ``overall``, over all rows.

    A quantile between two ranks is interpolated linearly. Nulls do not count;
    a group without values in a column has no row for it. The group is a string
    column with few values.
    """
    values = df.select(group, *[F.col(c).cast("double").alias(c) for c in columns])
    cuts = values.approxQuantile(columns, [i / BUCKETS for i in range(1, BUCKETS)], 1 / (4 * BUCKETS))
    bucketed = Bucketizer(splitsArray=[[-math.inf, *sorted(set(c) or {0.0}), math.inf] for c in cuts], inputCols=columns,
                          outputCols=[f"{c}__bucket" for c in columns], handleInvalid="keep").transform(values)
    counts = (bucketed.select(group, F.inline(F.array(*[
                  F.struct(F.lit(c).alias("col_name"), F.col(f"{c}__bucket").alias("bucket"), F.col(c).alias("value"))
                  for c in columns])))
              .where(F.col("value").isNotNull())
              .groupBy(group, "col_name", "bucket", "value").agg(F.count(F.lit(1)).alias("n")))
    both = counts.unionByName(counts.groupBy("col_name", "bucket", "value").agg(F.sum("n").alias("n"))
                              .withColumn(group, F.lit(overall)))
    totals = both.groupBy(group, "col_name").agg(F.sum("n").alias("total"))
    ranked = sums_before(both, [group, "col_name"], "bucket", ["value"], ["n"]).join(F.broadcast(totals), [group, "col_name"])

    def at(rank):
        return F.max(F.when((F.col("n_before") <= rank) & (rank < F.col("n_before") + F.col("n")), F.col("value")))

    def quantile(p: float):
        place = F.lit(p) * (F.col("total") - 1)
        low, high = at(F.floor(place)), at(F.ceil(place))
        return low + (high - low) * F.max(place - F.floor(place))
    return ranked.groupBy(group, "col_name").agg(F.array(*[quantile(p) for p in probs]).alias("quantiles"))
