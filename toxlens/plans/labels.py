"""Labels, cohorts and column selection over the comment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.functions import labels as lb
from toxlens.functions.text import WHITESPACE_CLASS
from toxlens.sources.tables import comments


def binary_label(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                 inclusive: bool = False) -> DataFrame:
    """Every stored row with its 0/1 toxicity label."""
    return comments(spark, data_dir).select(
        "id", "target", lb.binary_label("target", threshold, inclusive).alias("label"))


def severity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with its three-level severity band."""
    return comments(spark, data_dir).select("id", "target", lb.severity_band("target").alias("cat"))


def has_visible_text(text: str = "comment_text"):
    """Text that is not null and not only white space."""
    return F.col(text).isNotNull() & F.col(text).rlike(f"[^{WHITESPACE_CLASS}]")


def filter_cohort(spark: SparkSession, data_dir: str, subtype: str = "insult",
                  threshold: float = 0.5, identity: str = "male") -> DataFrame:
    """Rows above a subtype threshold, with usable text and a known identity
    score. The predicate reaches the parquet scan as pushed filters."""
    return (comments(spark, data_dir)
            .where((F.col(subtype) > threshold) & F.col(identity).isNotNull() & has_visible_text())
            .select("id", "comment_text", subtype, identity, "target"))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs and label only: id, text and label."""
    return comments(spark, data_dir).select("id", "comment_text", lb.binary_label("target").alias("label"))


BINARY_LABEL_SQL = ("SELECT id, target, CAST(CASE WHEN target > 0.5 THEN 1 ELSE 0 END AS INTEGER) "
                    "AS label FROM comments")
SEVERITY_BAND_SQL = ("SELECT id, target, CASE WHEN target > 0.8 THEN 'super toxic' "
                     "WHEN target > 0.5 THEN 'toxic' ELSE 'not toxic' END AS cat FROM comments")
FILTER_COHORT_SQL = (f"SELECT id, comment_text, insult, male, target FROM comments WHERE insult > 0.5 "
                     f"AND male IS NOT NULL AND regexp_matches(comment_text, '[^{WHITESPACE_CLASS}]')")
PROJECT_COLUMNS_SQL = ("SELECT id, comment_text, CAST(CASE WHEN target > 0.5 THEN 1 ELSE 0 END AS INTEGER) "
                       "AS label FROM comments")
