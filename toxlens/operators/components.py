"""Groups of linked rows as connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxlens.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows as parquet under ``spark.checkpoint.dir`` and read them back."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node, as ``node`` and ``root``.

    ``links`` has two columns of one type, in any direction, and may repeat.
    Each round links the larger neighbours of every node to its smallest one,
    then the smaller neighbours; the links become stars in a number of rounds
    that grows with the logarithm of a component's size. A node's smallest
    neighbour is an aggregate, so a node with very many links burdens no
    single task. Nodes without links don't appear.
    """
    first, second = links.columns

    def ordered(df: DataFrame) -> DataFrame:
        return df.where(F.col("a") != F.col("b")).distinct()

    stars = stored(ordered(links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))), "links")
    before = None
    while True:
        state = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select("b", "b").distinct())
        before = state
        both = stars.union(stars.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
        larger = ordered(both.join(low, F.col("a") == F.col("node")).where(F.col("b") > F.col("a"))
                         .select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low.withColumnRenamed("a", "node"), F.col("a") == F.col("node")).select("b", "low")
        stars = stored(ordered(smaller.toDF("a", "b").union(low.toDF("a", "b"))), "links")
