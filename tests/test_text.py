"""Text features against their SQL statements, and golden cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from toxlens.functions import text as tx
from toxlens.plans import text as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.split_words, plans.SPLIT_WORDS_SQL),
    (plans.clean_tokens, plans.CLEAN_TOKENS_SQL),
    (plans.remove_stopwords, plans.REMOVE_STOPWORDS_SQL),
    (plans.clean_lowercase_first, plans.CLEAN_LOWERCASE_FIRST_SQL),
    (plans.sequence_tokens, plans.SEQUENCE_TOKENS_SQL),
    (plans.word_punct_tokens, plans.WORD_PUNCT_TOKENS_SQL),
    (plans.ngrams, plans.NGRAMS_SQL),
    (plans.num_exclam, plans.NUM_EXCLAM_SQL),
    (plans.perc_upper, plans.PERC_UPPER_SQL),
    (plans.text_lengths, plans.TEXT_LENGTHS_SQL),
    (plans.perc_stopwords, plans.PERC_STOPWORDS_SQL),
    (plans.num_upper_words, plans.NUM_UPPER_WORDS_SQL),
    (plans.token_length_range, plans.TOKEN_LENGTH_RANGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_text_matches_sql(spark, request, which, query, sql):
    d = request.getfixturevalue(which)
    assert_same(query(spark, d), duck(d), sql)


GOLDEN = [
    # text, cleaned_no_stem, num_words, perc_upper, num_exclam, perc_stopwords, num_upper_words
    ("The cat is NOT here!!", ["the", "cat", "not"], 5, 0.19, 2, 0.4, 1),
    ("well-known fact", ["well", "known", "fact"], 2, 0.0, 0, -0.5, 0),
    ("a  b", ["b"], 3, 0.0, 0, 0.667, 0),
    ("", [], 1, 0.0, 0, 1.0, 0),
    ("good\nbad", ["good\nbad"], 1, 0.0, 0, 0.0, 0),
    ("them, the; over", ["them", "over"], 3, 0.0, 0, 0.333, 0),
    ("I AM OK 123", ["i", "am", "ok", "123"], 4, 0.455, 0, 0.0, 3),
    ("!!!", [], 1, 0.0, 3, 1.0, 0),
]


def test_golden_text_features(spark, data_dir):
    from toxlens.sources.tables import stop_word_list
    stops = stop_word_list(spark, data_dir)
    df = spark.createDataFrame([(g[0],) for g in GOLDEN], "t string")
    cleaned = tx.remove_stopwords(tx.clean_tokens("t"), stops)
    out = df.select(
        "t", cleaned.alias("c"), tx.num_words("t").alias("w"), tx.perc_upper("t").alias("u"),
        tx.num_exclam("t").alias("e"), tx.perc_stopwords(tx.num_words("t"), cleaned).alias("p"),
        tx.num_upper_words("t").alias("uw")).collect()
    got = {r.t: (list(r.c), r.w, r.u, r.e, r.p, r.uw) for r in out}
    for text, *want in GOLDEN:
        assert got[text] == tuple(want), text


def test_null_text_gives_nulls(spark):
    df = spark.createDataFrame([(None,)], "t string")
    r = df.select(tx.split_words("t").alias("s"), tx.num_words("t").alias("w"),
                  tx.perc_upper("t").alias("u"), tx.ngrams(tx.split_words("t")).alias("g")).first()
    assert r.s is None and r.w is None and r.u is None and r.g is None


def test_word_punct_example(spark):
    r = spark.createDataFrame([("Don't stop!!",)], "t string").select(
        tx.word_punct_tokens("t").alias("k")).first()
    assert list(r.k) == ["don", "'", "t", "stop", "!", "!"]


def test_split_round_trips(spark, data_dir):
    df = plans.split_words(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/comments.parquet").select("id", "comment_text").distinct(), "id")
    bad = df.where(F.array_join("split", " ") != F.col("comment_text")).count()
    assert bad == 0


def test_clean_tokens_edges(spark):
    rows = spark.createDataFrame([("..a.b.. !!! 'x' c.\n d.",), ("well-known!",), ("",)], "t string") \
        .select(tx.clean_tokens("t").alias("c")).collect()
    assert [list(r.c) for r in rows] == [["a.b", "", "x", "c.\n", "d"], ["well", "known"], [""]]


def test_cleaning_takes_linear_time_on_runs_of_marks(spark):
    import time
    from toxlens.functions.text import clean_tokens
    df = spark.range(1).select(F.concat(F.lit("a"), F.repeat(F.lit("."), 100_000), F.lit("b c!")).alias("t"))
    df.select(clean_tokens("t")).collect()
    start = time.perf_counter()
    (row,) = df.select(clean_tokens("t").alias("x")).collect()
    assert time.perf_counter() - start < 1 and row.x == ["a" + "." * 100_000 + "b", "c"]
