"""Discussion threads of the rated comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.functions import labels as lb
from toxlens.operators.components import connected_components
from toxlens.sources.tables import comments


def thread_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per thread: comments, toxic ones, replies to toxic comments and toxic ones among these.

    A thread is all comments that replies connect. Replies to one parent belong
    together even if the parent is not in the table, so the parent's id serves
    as a node either way. Replies are counted per parent before they meet it,
    so a comment with very many replies burdens no single task.
    """
    rows = comments(spark, data_dir).select("id", "parent_id", lb.binary_label("target").alias("label")).dropDuplicates(["id"])
    replies = rows.where(F.col("parent_id") != F.col("id"))
    roots = connected_components(replies.select("id", "parent_id"))
    answers = replies.groupBy(F.col("parent_id").alias("answered")).agg(
        F.count("*").alias("replies"), F.sum("label").alias("toxic_replies"))
    joined = (rows.join(roots, F.col("id") == F.col("node"), "left")
              .join(answers, (F.col("id") == F.col("answered")) & (F.col("label") == 1), "left"))

    def total(column: str, name: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(name)

    return (joined.groupBy(F.coalesce("root", "id").alias("root"))
            .agg(F.min("id").alias("thread_id"), F.count("*").alias("comments"), total("label", "toxic"),
                 total("replies", "replies_to_toxic"), total("toxic_replies", "toxic_replies_to_toxic")).drop("root"))
