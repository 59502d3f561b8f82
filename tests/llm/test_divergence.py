"""Source comparison against SQL and over odd rows."""

import duckdb
import pytest

from tests.oracle import assert_same
from toxlens.llm.divergence import SOURCE_DIVERGENCE_SQL, source_divergence
from toxlens.llm.reports import source_word_use


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_same_rows_as_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}/documents.parquet'")
    assert_same(source_word_use(spark, path), con, SOURCE_DIVERGENCE_SQL)


def test_ties_nulls_and_sources_without_terms(spark):
    texts = [("b a B a c", "x", "s1"), ("a d É", "x", "s2"), (None, "x", "s3"), ("a c d", None, None), ("", None, "s1"), ("A", "y", "s1")]
    docs = spark.createDataFrame([(i, *t, 0) for i, t in enumerate(texts * 30)], "doc_id long, text string, lang string, source string, term int")
    con = duckdb.connect()
    con.register("documents", docs.toPandas().astype(object).where(lambda d: d.notna(), None))
    assert_same(source_divergence(docs), con, SOURCE_DIVERGENCE_SQL)


def test_many_equal_terms_are_cut_in_order(spark):
    words = " ".join(f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(120))
    docs = spark.createDataFrame([(words, "x", "a"), ("w", "x", "b")] * 30, "text string, lang string, source string")
    terms = source_divergence(docs, top=7).where("part = 'term' and source = 'a'").orderBy("rank").collect()
    assert [r.item for r in terms] == sorted(words.split())[:7] and len({r.value for r in terms}) == 1


def test_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
