"""Feature-table jobs: stems, the full feature row and chunked storage.

``build_feature_table`` turns every distinct rated comment into its full
feature row and stores it partitioned by ``chunk``, a small integer hashed
from the id alone. The chunk count is chosen once per store so that no
chunk exceeds the row limit, and recorded; chunks are written in a few
waves with dynamic partition overwrite, and each finished wave is recorded.
A restart reads the record, skips finished chunks and rewrites a chunk a
stopped wave left partial. Any chunk can be read alone by partition pruning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.functions import labels as lb
from toxlens.functions import text as tx
from toxlens.functions.text import join_tokens
from toxlens.operators.features import with_all_features
from toxlens.operators.stemming import spread_for_python, stem_table, stem_tokens
from toxlens.session import job_dir
from toxlens.sources.storage import path_exists
from toxlens.sources.tables import comments, distinct_comments, stop_word_list

FEATURE_COLUMNS = [
    "id", "chunk", "label", "split", "cleaned_w_stopwords", "cleaned_no_stem", "cleaned_porter", "cleaned_lancaster",
    "bigrams_unstemmed", "cleaned_w_stopwords_str", "cleaned_no_stem_str", "cleaned_porter_str",
    "cleaned_lancaster_str", "perc_upper", "perc_stopwords", "num_exclam", "num_words", "num_upper_words",
]
MAX_CHUNK_ROWS = 100_000
MAX_WAVES = 8
TASKS_PER_CHUNK = 4


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    stops = stop_word_list(spark, data_dir)
    return spread_for_python(distinct_comments(spark, data_dir).select("id", "comment_text")).select(
        "id", tx.remove_stopwords(tx.clean_tokens("comment_text"), stops).alias("cleaned_no_stem"))


def stem_corpus_porter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Porter stems of every stop-word-filtered token, per comment."""
    return (_cleaned(spark, data_dir)
            .select("id", stem_tokens("cleaned_no_stem", "porter").alias("cleaned_porter"))
            .withColumn("cleaned_porter_str", join_tokens("cleaned_porter")))


def stem_corpus_lancaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lancaster stems of every stop-word-filtered token, per comment."""
    return (_cleaned(spark, data_dir)
            .select("id", stem_tokens("cleaned_no_stem", "lancaster").alias("cleaned_lancaster"))
            .withColumn("cleaned_lancaster_str", join_tokens("cleaned_lancaster")))


def corpus_stem_table(spark: SparkSession, data_dir: str, algorithm: str = "porter") -> DataFrame:
    """The reusable (term, stem) table of the corpus's filtered tokens."""
    return stem_table(_cleaned(spark, data_dir), "cleaned_no_stem", algorithm)


def _stems(name: str):
    return lambda c: stem_tokens(c, name)


def feature_frame(df: DataFrame, stops: list[str]) -> DataFrame:
    """The full feature row of each comment (token lists, stems, bigrams,
    joined strings, numeric features) with its label."""
    out = with_all_features(df, stops, stem_porter=_stems("porter"), stem_lancaster=_stems("lancaster"))
    return out.withColumn("label", lb.binary_label("target"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with the four model text columns added in one pass."""
    stops = stop_word_list(spark, data_dir)
    df = spread_for_python(comments(spark, data_dir))
    cleaned = tx.remove_stopwords(tx.clean_tokens("comment_text"), stops)
    return (df.withColumn("_c", cleaned)
            .withColumn("cleaned_w_stopwords_str", join_tokens(tx.clean_tokens("comment_text")))
            .withColumn("cleaned_no_stem_str", join_tokens("_c"))
            .withColumn("cleaned_porter_str", join_tokens(stem_tokens("_c", "porter")))
            .withColumn("cleaned_lancaster_str", join_tokens(stem_tokens("_c", "lancaster")))
            .drop("_c"))


def early_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight features of the earlier cleaner, one row per comment.

    It lower-cases first, uses the whole stop list, and stems words before
    their punctuation is stripped, so 'dogs,' keeps its s. Words that consist
    of punctuation stay as empty words in the joined texts.
    """
    stops = stop_word_list(spark, data_dir, full=True)
    docs = spread_for_python(distinct_comments(spark, data_dir).select("id", "comment_text"))
    words = docs.withColumn("words", tx.lower_words("comment_text"))
    words = words.withColumn("kept", tx.without_words("words", stops))

    def cleaned(tokens):
        return join_tokens(F.transform(tokens, tx.strip_punctuation))

    return words.select(
        "id", tx.split_words("comment_text").alias("split"), cleaned(F.col("words")).alias("cleaned_w_stopwords"),
        cleaned(F.col("kept")).alias("cleaned_no_stem"), cleaned(stem_tokens("kept", "porter")).alias("cleaned_porter"),
        cleaned(stem_tokens("kept", "lancaster")).alias("cleaned_lancaster"), tx.perc_upper("comment_text").alias("perc_upper"),
        tx.num_exclam("comment_text").alias("num_exclam"), tx.num_words("comment_text").alias("num_words"))


def chunk_of(id_col, chunks: int):
    """The chunk of an id: a hash of the id alone, modulo the chunk count."""
    return F.pmod(F.xxhash64(id_col), F.lit(chunks)).cast("int")


def plan_chunks(docs: DataFrame, max_rows: int = MAX_CHUNK_ROWS) -> int:
    """Smallest doubling of ceil(N / (0.9 max_rows)) whose largest chunk fits."""
    n = docs.count()
    k = max(1, math.ceil(n / (0.9 * max_rows)))
    while True:
        largest = (docs.groupBy(chunk_of(F.col("id"), k).alias("c")).count()
                   .agg(F.max("count").alias("m")).first().m or 0)
        if largest <= max_rows:
            return k
        k *= 2


def _read_or_plan(spark: SparkSession, docs: DataFrame, store: str, max_rows: int) -> int:
    plan_path = f"{store}/_plan"
    if path_exists(spark, plan_path):
        return int(spark.read.json(plan_path).first()["chunks"])
    k = plan_chunks(docs, max_rows)
    spark.createDataFrame([(k, max_rows)], "chunks int, max_rows int").coalesce(1).write.json(plan_path)
    return k


def finished_chunks(spark: SparkSession, store: str) -> set[int]:
    done = f"{store}/_done"
    if not path_exists(spark, done):
        return set()
    return {int(r.chunk) for r in spark.read.parquet(done).collect()}


def dealt_by_chunk(docs: DataFrame, wave: list[int]) -> DataFrame:
    """``docs`` of the chunks in ``wave``, each chunk dealt by id to a few tasks of its own.

    The texts move before their features are derived, which are many times larger.
    """
    slices = max(TASKS_PER_CHUNK, math.ceil(docs.sparkSession.sparkContext.defaultParallelism / len(wave)))
    place = (F.array_position(F.array(*map(F.lit, wave)), F.col("chunk")) - 1) * slices + F.pmod(F.xxhash64("id", F.lit("slice")), F.lit(slices))
    return docs.repartitionById(len(wave) * slices, place.cast("int"))


def store_feature_chunks(spark: SparkSession, data_dir: str, store: str, max_rows: int = MAX_CHUNK_ROWS,
                         max_waves: int = MAX_WAVES, stop_after_waves: int | None = None) -> str:
    """Write the pending chunks of the feature table under ``store``; returns
    the feature table's path. ``stop_after_waves`` ends the run early, as a
    stopped job would."""
    stops = stop_word_list(spark, data_dir)
    docs = distinct_comments(spark, data_dir).select("id", "comment_text", "target")
    chunks = _read_or_plan(spark, docs, store, max_rows)
    finished = finished_chunks(spark, store)
    pending = [k for k in range(chunks) if k not in finished]
    docs = docs.withColumn("chunk", chunk_of(F.col("id"), chunks))
    per_wave = max(1, math.ceil(len(pending) / max_waves))
    target = f"{store}/features"
    for i, start in enumerate(range(0, len(pending), per_wave)):
        if stop_after_waves is not None and i >= stop_after_waves:
            break
        wave = pending[start:start + per_wave]
        rows = feature_frame(dealt_by_chunk(docs.where(F.col("chunk").isin(wave)), wave), stops).select(*FEATURE_COLUMNS)
        (rows.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("chunk").parquet(target))
        spark.createDataFrame([(k,) for k in wave], "chunk int").write.mode("append").parquet(f"{store}/_done")
    return target


def read_chunk(spark: SparkSession, features_path: str, chunk: int | None = None) -> DataFrame:
    """The stored feature table, or one chunk of it (partition pruned)."""
    df = spark.read.option("basePath", features_path).parquet(features_path)
    if chunk is not None:
        df = df.where(F.col("chunk") == chunk)
    return df.select(*FEATURE_COLUMNS)


def build_feature_table(spark: SparkSession, data_dir: str, store: str | None = None,
                        max_rows: int = MAX_CHUNK_ROWS) -> DataFrame:
    """Full feature rows of every distinct comment, stored in chunks."""
    store = store or job_dir(spark, "build_feature_table")
    return read_chunk(spark, store_feature_chunks(spark, data_dir, store, max_rows))


def materialize_features(spark: SparkSession, data_dir: str, store: str | None = None,
                         max_rows: int = MAX_CHUNK_ROWS) -> DataFrame:
    """Rows and positives of each stored feature chunk."""
    df = build_feature_table(spark, data_dir, store or job_dir(spark, "materialize_features"), max_rows)
    return df.groupBy("chunk").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                   F.sum("label").cast("bigint").alias("positives"))


def binary_bag_of_words(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Sorted distinct vocabulary indices of each comment's Lancaster stems.

    The vocabulary is every distinct stem except '?', in code-point order;
    its positions come from bucket-wise ranking, and the lookup join is
    broadcast only when the vocabulary is small.
    """
    from toxlens.operators.ranking import string_positions
    from toxlens.operators.tfidf import BROADCAST_TERMS
    base = docs if docs is not None else distinct_comments(spark, data_dir).select("id", "comment_text")
    stems = base.select("id", F.array_distinct(stem_tokens(tx.word_punct_tokens("comment_text"), "lancaster"))
                        .alias("stems")).cache()
    terms = stems.select(F.explode("stems").alias("term")).where(F.col("term") != "?").distinct()
    v = terms.count()
    vocab = string_positions(terms, "term", "idx", rows=v).withColumn("idx", F.col("idx").cast("int"))
    side = F.broadcast(vocab) if v <= BROADCAST_TERMS else vocab
    present = (stems.select("id", F.explode("stems").alias("term")).join(side, "term")
               .groupBy("id").agg(F.sort_array(F.collect_list("idx")).alias("present")))
    return (stems.select("id").join(present, "id", "left")
            .select("id", F.coalesce("present", F.array().cast("array<int>")).alias("present"),
                    F.lit(v).cast("int").alias("size")))
