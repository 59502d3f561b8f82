"""Exact global row positions without funnelling rows into one task.

A plain ``row_number()`` over an unpartitioned window sorts every row in a
single task. Here rows are first assigned to buckets whose order agrees with
the sort order; bucket sizes are counted (a table with one row per bucket,
bounded by the bucket count), their running totals become offsets, and each
row's position is its bucket's offset plus its rank inside the bucket. The
result equals the global rank, and the sort work is spread over buckets.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toxlens.functions.hashing import DEFAULT_SEED, hash_hex

# Hex digits of the digest used as bucket: 16^4 = 65,536 buckets at most.
HASH_BUCKET_DIGITS = 4
# Target rows per bucket when buckets come from quantiles of a sort key.
ROWS_PER_BUCKET = 2_000_000


def _with_offsets(df: DataFrame, bucket: str) -> DataFrame:
    counts = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket, so this window's single partition stays small.
    running = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(bucket, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    return df.join(F.broadcast(offsets), bucket)


def positions_by_bucket(df: DataFrame, bucket: str, order: list, pos_col: str = "pos") -> DataFrame:
    """Add a 0-based global position given buckets consistent with ``order``."""
    within = Window.partitionBy(bucket).orderBy(*order)
    return (_with_offsets(df, bucket)
            .withColumn(pos_col, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint"))
            .drop("_offset"))


def _single_bucket(df: DataFrame, order: list, pos_col: str) -> DataFrame:
    """Positions of at most ROWS_PER_BUCKET rows: one sorted window, no
    bucket counts or offset join."""
    return df.withColumn(pos_col, (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint"))


def hash_positions(df: DataFrame, salt: str, key: str = "id", pos_col: str = "pos",
                   seed: int = DEFAULT_SEED, rows: int | None = None) -> DataFrame:
    """Position of each row when ordered by md5('salt:seed:key') as a hex
    string, ties by key. Digest prefixes are uniform, so buckets are even.
    When the caller knows the row count and it fits one bucket, a single
    window ranks the rows."""
    h = hash_hex(salt, key, seed)
    if rows is not None and rows <= ROWS_PER_BUCKET:
        return _single_bucket(df.withColumn("_h", h), [F.col("_h"), F.col(key)], pos_col).drop("_h")
    out = (df.withColumn("_h", h)
           .withColumn("_b", F.substring("_h", 1, HASH_BUCKET_DIGITS)))
    return positions_by_bucket(out, "_b", [F.col("_h"), F.col(key)], pos_col).drop("_h", "_b")


def guided_positions(df: DataFrame, guide: Column, order: list[Column], pos_col: str = "pos",
                     rows: int | None = None) -> DataFrame:
    """Position of each row in ``order``, which is unique.

    ``guide`` is a number that never falls along that order. Its approximate
    quantiles bound the buckets, whose number grows with the rows alone; any
    bounds give exact positions, quantiles only keep the buckets even.
    """
    n = df.count() if rows is None else rows
    buckets = max(1, math.ceil(n / ROWS_PER_BUCKET))
    if buckets == 1:
        return _single_bucket(df, order, pos_col)
    keyed = df.withColumn("_k", guide.cast("double"))
    cuts = sorted(set(keyed.approxQuantile("_k", [i / buckets for i in range(1, buckets)], 1.0 / (4 * buckets))))
    out = Bucketizer(splits=[-math.inf, *map(float, cuts), math.inf], inputCol="_k", outputCol="_b",
                     handleInvalid="keep").transform(keyed).drop("_k")
    return positions_by_bucket(out, "_b", order, pos_col).drop("_b")


def sorted_positions(df: DataFrame, key: str = "id", pos_col: str = "pos",
                     rows: int | None = None) -> DataFrame:
    """Position of each row in ascending ``key`` order (the key is a unique number)."""
    return guided_positions(df, F.col(key), [F.col(key)], pos_col, rows)


def utf8_prefix_key(col) -> Column:
    """A bigint that never decreases as strings grow in code-point order:
    the first 7 UTF-8 bytes read as a number, padded with zero bytes."""
    hexed = F.rpad(F.substring(F.hex(F.encode(col, "UTF-8")), 1, 14), 14, "0")
    return F.conv(hexed, 16, 10).cast("bigint")


def string_positions(df: DataFrame, key: str, pos_col: str = "pos", rows: int | None = None) -> DataFrame:
    """Position of each row in code-point order of a unique string key."""
    return guided_positions(df, utf8_prefix_key(F.col(key)), [F.col(key)], pos_col, rows)


def sums_before(df: DataFrame, group: list[str], bucket: str, order: list[str], columns: list[str]) -> DataFrame:
    """Add ``<column>_before``: the column's sum over rows of the same group that
    come earlier in ``order``, which is unique within a group.

    The buckets must agree with the order. A running sum over each group's
    bucket totals and one inside each bucket make up the result, so no group
    is sorted in one task. Nulls in the group columns are a value of their own.
    """
    totals = df.groupBy(*group, bucket).agg(*[F.sum(c).alias(c) for c in columns])
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.struct(*group, bucket).alias("_key"),
                            *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    inside = Window.partitionBy("_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = df.withColumn("_key", F.struct(*group, bucket)).join(offsets, "_key")
    return out.select(*df.columns, *[(F.col(f"_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(f"{c}_before")
                                     for c in columns])
