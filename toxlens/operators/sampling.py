"""Reproducible splits, exact-size samples and class rebalancing.

Randomness is a keyed hash of the id (``functions.hashing``), so every
result is independent of partitioning and row order. Exact sizes come from
global positions computed bucket-wise (``operators.ranking``); no operator
here pulls rows into one task or onto the driver. Only counts travel to the
driver, to size the samples.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.functions.hashing import DEFAULT_SEED, unit_hash
from toxlens.operators.ranking import hash_positions, sorted_positions


def random_split(df: DataFrame, ratio: float = 0.8, salt: str = "split",
                 key: str = "id", seed: int = DEFAULT_SEED) -> DataFrame:
    """Tag each row 'train' when u(salt, key) < ratio, else 'test'. No shuffle."""
    part = F.when(unit_hash(salt, key, seed) < F.lit(ratio), "train").otherwise("test")
    return df.withColumn("part", part)


def positional_draws(spark: SparkSession, pool: DataFrame, draws: int, salt: str,
                     key: str = "id", pool_size: int | None = None,
                     draw_col: str = "draw", seed: int = DEFAULT_SEED) -> DataFrame:
    """``draws`` picks with replacement: draw j takes the pool row at position
    floor(u(salt, j) * N) in ascending key order.

    The draws are generated on the executors and equi-joined to the
    positioned pool; each position is hit about draws/N times, so the join
    has no hot key.
    """
    n = pool.count() if pool_size is None else pool_size
    if n == 0 or draws == 0:
        return spark.createDataFrame([], f"{draw_col} bigint, {key} bigint")
    positioned = sorted_positions(pool.select(key), key, "_pos", rows=n)
    picks = (spark.range(draws).withColumnRenamed("id", draw_col)
             .withColumn("_pos", F.floor(unit_hash(salt, draw_col, seed) * F.lit(n)).cast("bigint")))
    return picks.join(positioned, "_pos").select(draw_col, key)


def bootstrap_sample(spark: SparkSession, df: DataFrame, frac: float = 0.5,
                     salt: str = "boot", key: str = "id") -> DataFrame:
    """Exactly round(frac * N) draws with replacement (half to even)."""
    n = df.count()
    return positional_draws(spark, df, round(frac * n), salt, key, pool_size=n)


def exact_split(df: DataFrame, train_perc: float = 0.8, key: str = "id") -> DataFrame:
    """First round(N * train_perc) rows in key order are 'train', the rest 'test'."""
    n = df.count()
    cut = round(n * train_perc)
    return (sorted_positions(df, key, "pos", rows=n)
            .withColumn("part", F.when(F.col("pos") < cut, "train").otherwise("test")))


def split_in_place(df: DataFrame, train_perc: float = 0.8, key: str = "id") -> DataFrame:
    """The parts of ``exact_split`` for a unique key, without positions.

    Only keys are ranked. The rows are compared with the last key of the train part, so
    they stay in their partitions, however few of these the ranking takes.
    """
    n = df.count()
    cut = round(n * train_perc)
    last = sorted_positions(df.select(key), key, "pos", rows=n).where(F.col("pos") == cut - 1).first()
    train = F.lit(False) if last is None else F.col(key).isNull() | F.coalesce(F.col(key) <= F.lit(last[key]), F.lit(False))
    return df.withColumn("part", F.when(train, "train").otherwise("test"))


def sample_exact(df: DataFrame, n: int = 1000, salt: str = "sample", key: str = "id") -> DataFrame:
    """The n rows with the smallest md5 digest, ranked from 1.

    Digests are spread evenly, so a limit on them leaves little more than n
    rows, and only those are ranked. Should too few be left, the limit doubles.
    """
    total = df.count()
    limit = (n + 10 * math.sqrt(n) + 10) / max(total, 1)
    near = df.where(unit_hash(salt, key) < limit)
    while (left := near.count()) < min(n, total):
        limit *= 2
        near = df.where(unit_hash(salt, key) < limit)
    return (hash_positions(near, salt, key, "_pos", rows=left)
            .where(F.col("_pos") < n)
            .withColumn("draw_rank", (F.col("_pos") + 1).cast("bigint"))
            .drop("_pos"))


def shuffle_rows(df: DataFrame, salt: str = "shuffle", key: str = "id") -> DataFrame:
    """A reproducible permutation numbered 0..N-1."""
    return hash_positions(df, salt, key, "pos")


def first_per_group(df: DataFrame, group: str, quotas: dict, order: str = "id",
                    rank_col: str = "band_rank") -> DataFrame:
    """The first ``quotas[g]`` rows of each listed group by ``order``.

    Quotas are small, so each group is a per-partition top-k merged by Spark
    (TakeOrderedAndProject) instead of a window that sorts a whole group in
    one task.
    """
    parts = [df.where(F.col(group) == F.lit(g)).orderBy(order).limit(k)
             for g, k in quotas.items()]
    picked = parts[0]
    for p in parts[1:]:
        picked = picked.unionByName(p)
    from pyspark.sql import Window
    w = Window.partitionBy(group).orderBy(order)
    return picked.withColumn(rank_col, F.row_number().over(w).cast("int"))


def negatives_in_hash_order(df: DataFrame, label: str = "label", salt: str = "neg",
                            key: str = "id", negatives: int | None = None) -> DataFrame:
    """Label-0 rows with their position in md5('neg:seed:id') order."""
    return hash_positions(df.where(F.col(label) == 0), salt, key, "neg_pos", rows=negatives)


def class_counts(df: DataFrame, label: str = "label") -> tuple[int, int]:
    """(positives, negatives) in one pass."""
    r = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("q")).first()
    return int(r.p), int(r.q)


def undersample_majority(df: DataFrame, k: int = 3, label: str = "label", key: str = "id") -> DataFrame:
    """Every positive plus the first min(kP, negatives) negatives in hash order."""
    p, q = class_counts(df, label)
    negs = negatives_in_hash_order(df, label, key=key, negatives=q).where(F.col("neg_pos") < k * p).drop("neg_pos")
    return df.where(F.col(label) == 1).unionByName(negs)


def _drawn_sets(base: DataFrame, negs: DataFrame, sets: list[Column], label: str) -> DataFrame:
    """Each positive ``copies`` times and the first ``negatives`` negatives for
    every set, a struct with these two fields among others. One ranking serves all."""
    rows = base.where(F.col(label) == 1).withColumn("neg_pos", F.lit(None).cast("bigint")).unionByName(negs)
    rows = rows.withColumn("set", F.explode(F.array(*sets)))
    kept = rows.where(F.col("neg_pos").isNull() | (F.col("neg_pos") < F.col("set.negatives")))
    last = F.when(F.col("neg_pos").isNull(), F.col("set.copies")).otherwise(1).cast("int")
    return kept.withColumn("copy_no", F.explode(F.sequence(F.lit(1), last)))


def rebalance_multiples(df: DataFrame, plans=((1, 3), (2, 2), (3, 1)), label: str = "label",
                        key: str = "id") -> DataFrame:
    """For each (a, b): every positive a times plus the first bP negatives.

    The negative ranking is computed once and shared by all sets. Raises
    when there are fewer negatives than some bP.
    """
    p, q = class_counts(df, label)
    need = max(b for _, b in plans) * p
    if q < need:
        raise ValueError(f"{q} negatives cannot supply {need}")
    base = df.select(key, label)
    negs = negatives_in_hash_order(base, label, key=key, negatives=q)
    sets = [F.struct(F.lit(f"{a}:{b}").alias("balance"), F.lit(a).cast("bigint").alias("copies"),
                     F.lit(b * p).cast("bigint").alias("negatives"))
            for a, b in plans]
    return _drawn_sets(base, negs, sets, label).select("set.balance", key, "copy_no", label)


def ratio_plan(n: int, p: int, ratios) -> list[tuple[float, int, int]]:
    """(ratio, copies per positive, negatives) for each ratio.

    D = floor(N * r) in doubles; each positive repeats floor(D / P) times and
    N - D negatives are kept. Floor division may undershoot the ratio, so the
    achieved share is reported with the sets. Raises when P = 0 or D < P.
    """
    if p == 0:
        raise ValueError("no positive rows to rebalance")
    plan = []
    for r in ratios:
        d = math.floor(n * r)
        if d < p:
            raise ValueError(f"ratio {r} asks for {d} positive rows, fewer than the {p} positives")
        plan.append((r, d // p, n - d))
    return plan


def rebalance_to_ratios(df: DataFrame, ratios=(0.35, 0.5, 0.6, 0.65, 0.75), label: str = "label",
                        key: str = "id", control: bool = True) -> DataFrame:
    """Sets reaching each share of positives, plus the unchanged control set
    (ratio null), with the achieved share of label-1 rows."""
    p, q = class_counts(df, label)
    n = p + q
    base = df.select(key, label)
    negs = negatives_in_hash_order(base, label, key=key, negatives=q)
    plan = [(float(r), k, m, (p * k) / (p * k + min(m, q))) for r, k, m in ratio_plan(n, p, ratios)]
    if control:
        plan.append((None, 1, q, p / n))
    sets = [F.struct(F.lit(r).cast("double").alias("ratio"), F.lit(k).cast("bigint").alias("copies"),
                     F.lit(m).cast("bigint").alias("negatives"), F.lit(achieved).alias("achieved"))
            for r, k, m, achieved in plan]
    return _drawn_sets(base, negs, sets, label).select("set.ratio", key, "copy_no", F.col(label).cast("int"), "set.achieved")


def train_val_test(spark: SparkSession, df: DataFrame, proportion: float = 0.2, ratio: float = 0.8,
                   key: str = "id") -> DataFrame:
    """Split 80/20 by u('split'); bootstrap round(proportion * N) draws from
    the pool; halve the rest by u('valtest') into 'val' and 'test'.

    Rows: (set_name, id, copy_no) with copy_no the draw number for 'train'.
    """
    tagged = random_split(df.select(key), ratio)
    pool = tagged.where(F.col("part") == "train").select(key)
    n = pool.count()
    draws = positional_draws(spark, pool, round(proportion * n), "boot", key, pool_size=n,
                             draw_col="copy_no")
    train = draws.select(F.lit("train").alias("set_name"), key, "copy_no")
    rest = (tagged.where(F.col("part") == "test")
            .select(F.when(unit_hash("valtest", key) < 0.5, "val").otherwise("test").alias("set_name"),
                    key, F.lit(0).cast("bigint").alias("copy_no")))
    return train.unionByName(rest)


def matched_validation_sample(spark: SparkSession, sets: DataFrame, key: str = "id",
                              fraction: float = 0.2) -> DataFrame:
    """ceil(fraction * train rows) validation rows; with replacement only when
    the 'val' set is too small. Rows: (id, copy_no)."""
    counts = {r.set_name: r.n for r in sets.groupBy("set_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = math.ceil(fraction * counts.get("train", 0))
    val = sets.where(F.col("set_name") == "val").select(key)
    m = counts.get("val", 0)
    if m >= n:
        return (hash_positions(val, "valsample", key, "_pos").where(F.col("_pos") < n)
                .select(key, F.lit(0).cast("bigint").alias("copy_no")))
    return positional_draws(spark, val, n, "valdraw", key, pool_size=m, draw_col="copy_no").select(key, "copy_no")
