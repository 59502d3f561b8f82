"""Named tables under a store root whose URI scheme picks the store.

``file://`` or a bare path is local or HDFS, ``s3a://`` and ``gs://`` are
object stores (their connectors must be on the classpath). Tables are
parquet, so list columns, nulls inside lists, empty lists and empty strings
survive unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_uri(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def save_table(df: DataFrame, root: str, name: str, replace: bool = False) -> str:
    """Save ``df`` as ``name``; fails if it exists unless ``replace``."""
    uri = table_uri(root, name)
    df.write.mode("overwrite" if replace else "errorifexists").parquet(uri)
    return uri


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_uri(root, name))
