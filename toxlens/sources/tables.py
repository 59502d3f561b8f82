"""Declared schemas and readers for the comment-moderation tables.

Every table is read with an explicit schema, so a file whose columns drift
fails at the scan instead of producing silently retyped columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

IDENTITY_COLUMNS = [
    "male", "female", "homosexual_gay_or_lesbian", "christian", "muslim",
    "black", "white", "latino", "other_race_or_ethnicity",
    "psychiatric_or_mental_illness",
]
SUBTYPE_COLUMNS = ["severe_toxicity", "obscene", "identity_attack", "insult", "threat"]

COMMENTS_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()),
     T.StructField("comment_text", T.StringType()),
     T.StructField("target", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in SUBTYPE_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in IDENTITY_COLUMNS]
    + [T.StructField("created_date", T.StringType()),
       T.StructField("publication_id", T.IntegerType()),
       T.StructField("parent_id", T.LongType()),
       T.StructField("article_id", T.LongType()),
       T.StructField("rating", T.StringType()),
       T.StructField("funny", T.LongType()),
       T.StructField("likes", T.LongType()),
       T.StructField("disagree", T.LongType()),
       T.StructField("identity_annotator_count", T.LongType()),
       T.StructField("toxicity_annotator_count", T.LongType())])

INCOMING_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("comment_text", T.StringType()),
    T.StructField("article_id", T.LongType()),
    T.StructField("created_date", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("prediction_id", T.LongType()),
    T.StructField("comment_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("predicted", T.IntegerType()),
    T.StructField("prob_toxic", T.DoubleType()),
])

TRAINING_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("proportion", T.DoubleType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("optimizer", T.StringType()),
    T.StructField("embed_dim", T.IntegerType()),
    T.StructField("hidden_dim", T.IntegerType()),
    T.StructField("bidirectional", T.BooleanType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("results", T.StringType()),
])

WORD_VECTORS_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

STOP_WORDS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("keep", T.BooleanType()),
])

GRID_CONFIGS_SCHEMA = T.StructType([
    T.StructField("config_no", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("text_variant", T.StringType()),
    T.StructField("balance", T.StringType()),
    T.StructField("train_frac", T.DoubleType()),
])

SCHEMAS = {
    "comments": COMMENTS_SCHEMA,
    "incoming_comments": INCOMING_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "training_runs": TRAINING_RUNS_SCHEMA,
    "word_vectors": WORD_VECTORS_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
    "grid_configs": GRID_CONFIGS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rated comments exactly as stored, repeated rows included."""
    return read_table(spark, data_dir, "comments")


def distinct_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comment id.

    Repeated rows with the same id are exact copies, so any one of them
    stands for the comment. The aggregate runs map-side first, so a key
    repeated many times collapses before the shuffle.
    """
    return comments(spark, data_dir).dropDuplicates(["id"])


# The stop-word table is a fixed reference list, embedded in the plan as a
# constant set.
def stop_word_list(spark: SparkSession, data_dir: str, full: bool = False) -> list[str]:
    """Stop words to filter: those not marked keep, or all of them if ``full``."""
    df = read_table(spark, data_dir, "stop_words")
    if not full:
        df = df.where("NOT keep")
    words = [r.word for r in df.select("word").collect()]
    return sorted(w for w in words if w is not None)
