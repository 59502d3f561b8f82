"""Per-comment tokenization and text-feature reports over the comment table.

Each function takes a session and a folder of tables and returns a lazy
DataFrame: a scan of the columns it needs, one deduplication shuffle on id,
and a projection that stays in whole-stage code generation.

The ``*_SQL`` constants state the same results in portable SQL over the
tables registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.functions import text as tx
from toxlens.sources.tables import comments, distinct_comments, stop_word_list


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_comments(spark, data_dir).select("id", "comment_text")


def _measured(spark: SparkSession, data_dir: str, **measures: Column) -> DataFrame:
    """Numbers taken from each comment's text. They are taken before repeats of
    an id are removed, so only numbers are shuffled, not texts."""
    columns = [measure.alias(name) for name, measure in measures.items()]
    return comments(spark, data_dir).select("id", *columns).dropDuplicates(["id"])


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment cut into words at single spaces, empty tokens kept."""
    return _texts(spark, data_dir).select("id", tx.split_words("comment_text").alias("split"))


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hyphen-split tokens with punctuation stripped from their ends."""
    tokens = tx.clean_tokens("comment_text")
    return (_texts(spark, data_dir)
            .select("id", tokens.alias("cleaned_w_stopwords"))
            .withColumn("cleaned_w_stopwords_str", tx.join_tokens("cleaned_w_stopwords")))


def _cleaned_no_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    stops = stop_word_list(spark, data_dir)
    return _texts(spark, data_dir).select(
        "id", tx.remove_stopwords(tx.clean_tokens("comment_text"), stops).alias("cleaned_no_stem"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tokens without stop words, lower-cased after the stop test."""
    return (_cleaned_no_stem(spark, data_dir)
            .withColumn("cleaned_no_stem_str", tx.join_tokens("cleaned_no_stem")))


def clean_lowercase_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier cleaner: lower-case first, full stop list, strip last."""
    stops = stop_word_list(spark, data_dir, full=True)
    return (_texts(spark, data_dir)
            .select("id", tx.clean_lowercase_first("comment_text", stops).alias("tokens"))
            .withColumn("tokens_str", tx.join_tokens("tokens")))


def sequence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens for the sequence model; texts left empty become ['<blank>']."""
    return (_cleaned_no_stem(spark, data_dir)
            .select("id", tx.sequence_tokens("cleaned_no_stem").alias("tokens"))
            .withColumn("n_tokens", F.size("tokens").cast("int")))


def word_punct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word and punctuation tokens for the bag-of-words network."""
    return _texts(spark, data_dir).select("id", tx.word_punct_tokens("comment_text").alias("tokens"))


def ngrams(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Contiguous word bigrams of the stop-word-filtered tokens."""
    return _cleaned_no_stem(spark, data_dir).select(
        "id", tx.ngrams("cleaned_no_stem", n).alias("bigrams_unstemmed"))


def num_exclam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclamation marks per comment."""
    return _measured(spark, data_dir, num_exclam=tx.num_exclam("comment_text"))


def perc_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ASCII capitals among all characters, to 3 decimals."""
    return _measured(spark, data_dir, perc_upper=tx.perc_upper("comment_text"))


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count on single spaces and code-point length."""
    return _measured(spark, data_dir, num_words=tx.num_words("comment_text"),
                     comment_length=tx.comment_length("comment_text"))


def perc_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of words removed by cleaning and stop-word filtering."""
    stops = stop_word_list(spark, data_dir)
    cleaned = tx.remove_stopwords(tx.clean_tokens("comment_text"), stops)
    return _measured(spark, data_dir, perc_stopwords=tx.perc_stopwords(tx.num_words("comment_text"), cleaned))


def num_upper_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words written entirely in capitals."""
    return _measured(spark, data_dir, num_upper_words=tx.num_upper_words("comment_text"))


def token_length_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest and shortest non-empty cleaned token list, and empty lists."""
    stops = stop_word_list(spark, data_dir)
    n = F.col("n")
    return (_measured(spark, data_dir, n=F.size(tx.remove_stopwords(tx.clean_tokens("comment_text"), stops)))
            .where(n >= 0)
            .agg(F.max(n).cast("int").alias("max_len"),
                 F.min(F.when(n > 0, n)).cast("int").alias("min_len"),
                 F.count_if(n == 0).cast("bigint").alias("empty")))


# Portable SQL stating the same results. Views: comments, stop_words.
DEDUP_SQL = "c AS (SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id) = 1)"
STOPS_SQL = "s AS (SELECT list(word ORDER BY word) AS stops FROM stop_words WHERE NOT keep)"
PUNCT_SQL = tx.ASCII_PUNCTUATION.replace("'", "''")
CLEAN_EXPR_SQL = (f"list_transform(string_split(replace(comment_text, '-', ' '), ' '), "
              f"lambda t: trim(t, '{PUNCT_SQL}'))")
NO_STEM_EXPR_SQL = (f"list_transform(list_filter({CLEAN_EXPR_SQL}, "
                f"lambda t: t <> '' AND NOT list_contains(stops, t)), lambda t: lower(t))")
RATIO_EXPR_SQL = "CASE WHEN {b} = 0 THEN 0.0 ELSE floor((2000 * ({a}) + ({b})) / (2 * ({b}))) / 1000 END"

SPLIT_WORDS_SQL = f"WITH {DEDUP_SQL} SELECT id, string_split(comment_text, ' ') AS split FROM c"

CLEAN_TOKENS_SQL = f"""WITH {DEDUP_SQL}
SELECT id, {CLEAN_EXPR_SQL} AS cleaned_w_stopwords,
       array_to_string({CLEAN_EXPR_SQL}, ' ') AS cleaned_w_stopwords_str FROM c"""

REMOVE_STOPWORDS_SQL = f"""WITH {DEDUP_SQL}, {STOPS_SQL}
SELECT id, {NO_STEM_EXPR_SQL} AS cleaned_no_stem,
       array_to_string({NO_STEM_EXPR_SQL}, ' ') AS cleaned_no_stem_str FROM c, s"""

CLEAN_LOWERCASE_FIRST_SQL = f"""WITH {DEDUP_SQL},
s AS (SELECT list(word) AS stops FROM stop_words),
t AS (SELECT id, list_transform(list_filter(
        string_split(replace(lower(comment_text), '-', ' '), ' '),
        lambda w: w <> '' AND NOT list_contains(stops, w)), lambda w: trim(w, '{PUNCT_SQL}')) AS tokens
      FROM c, s)
SELECT id, tokens, array_to_string(tokens, ' ') AS tokens_str FROM t"""

SEQUENCE_TOKENS_SQL = f"""WITH {DEDUP_SQL}, {STOPS_SQL},
t AS (SELECT id, {NO_STEM_EXPR_SQL} AS cl FROM c, s)
SELECT id, CASE WHEN cl IS NULL OR len(cl) = 0 THEN ['<blank>'] ELSE cl END AS tokens,
       CAST(CASE WHEN cl IS NULL OR len(cl) = 0 THEN 1 ELSE len(cl) END AS INTEGER) AS n_tokens
FROM t"""

WORD_PUNCT_TOKENS_SQL = (f"WITH {DEDUP_SQL} SELECT id, regexp_extract_all(lower(comment_text), "
                         f"'{tx.WORD_PUNCT_PATTERN}') AS tokens FROM c")

NGRAMS_SQL = f"""WITH {DEDUP_SQL}, {STOPS_SQL},
t AS (SELECT id, {NO_STEM_EXPR_SQL} AS cl FROM c, s)
SELECT id, CASE WHEN cl IS NULL THEN NULL WHEN len(cl) < 2 THEN []::VARCHAR[]
  ELSE list_transform(range(1, len(cl)), lambda i: cl[i] || ' ' || cl[i + 1]) END AS bigrams_unstemmed
FROM t"""

NUM_EXCLAM_SQL = (f"WITH {DEDUP_SQL} SELECT id, CAST(length(comment_text) - "
                  f"length(replace(comment_text, '!', '')) AS INTEGER) AS num_exclam FROM c")

PERC_UPPER_SQL = (f"WITH {DEDUP_SQL} SELECT id, " + RATIO_EXPR_SQL.format(
    a="length(regexp_replace(comment_text, '[^A-Z]', '', 'g'))", b="length(comment_text)")
    + " AS perc_upper FROM c")

TEXT_LENGTHS_SQL = f"""WITH {DEDUP_SQL}
SELECT id, CAST(len(string_split(comment_text, ' ')) AS INTEGER) AS num_words,
       CAST(length(comment_text) AS INTEGER) AS comment_length FROM c"""

PERC_STOPWORDS_SQL = f"""WITH {DEDUP_SQL}, {STOPS_SQL},
t AS (SELECT id, len(string_split(comment_text, ' ')) AS w, len({NO_STEM_EXPR_SQL}) AS k FROM c, s)
SELECT id, CASE WHEN w IS NULL THEN NULL ELSE {RATIO_EXPR_SQL.format(a='w - k', b='w')} END
  AS perc_stopwords FROM t"""

NUM_UPPER_WORDS_SQL = f"""WITH {DEDUP_SQL}
SELECT id, CAST(len(list_filter(string_split(comment_text, ' '),
  lambda w: regexp_matches(w, '{tx.UPPER_PATTERN}') AND NOT regexp_matches(w, '{tx.LOWER_OR_TITLE_PATTERN}')))
  AS INTEGER) AS num_upper_words FROM c"""

TOKEN_LENGTH_RANGE_SQL = f"""WITH {DEDUP_SQL}, {STOPS_SQL},
t AS (SELECT len({NO_STEM_EXPR_SQL}) AS n FROM c, s WHERE comment_text IS NOT NULL)
SELECT CAST(max(n) AS INTEGER) AS max_len, CAST(min(n) FILTER (WHERE n > 0) AS INTEGER) AS min_len,
       CAST(count(*) FILTER (WHERE n = 0) AS BIGINT) AS empty FROM t"""
