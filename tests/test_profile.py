"""Profiles and summaries against their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from toxlens.plans import profile as pf
from tests.oracle import assert_same, duck

CASES = [
    (pf.profile_columns, pf.PROFILE_COLUMNS_SQL),
    (pf.infer_column_roles, pf.INFER_COLUMN_ROLES_SQL),
    (pf.override_column_roles, pf.OVERRIDE_COLUMN_ROLES_SQL),
    (pf.profile_comment_table, pf.PROFILE_COMMENT_TABLE_SQL),
    (pf.value_counts, pf.VALUE_COUNTS_SQL),
    (pf.distinct_values, pf.DISTINCT_VALUES_SQL),
    (pf.cohort_means, pf.COHORT_MEANS_SQL),
    (pf.threshold_counts, pf.THRESHOLD_COUNTS_SQL),
    (pf.describe_by_class, pf.DESCRIBE_BY_CLASS_SQL),
    (pf.score_distribution, pf.SCORE_DISTRIBUTION_SQL),
    (pf.article_toxicity_summary, pf.ARTICLE_TOXICITY_SUMMARY_SQL),
    (pf.article_hourly_toxicity, pf.ARTICLE_HOURLY_TOXICITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    d = request.getfixturevalue(which)
    assert_same(query(spark, d), duck(d), sql)


def test_roles_follow_substring_rule(spark, data_dir):
    roles = {r.col_name: r.col_type for r in pf.infer_column_roles(spark, data_dir).collect()}
    assert roles["toxicity_annotator_count"] == "geo" and roles["identity_attack"] == "ID"


def test_approx_profile_within_error(spark, data_dir):
    exact = {r.col_name: r for r in pf.profile_columns(spark, data_dir).collect()}
    for r in pf.approx_profile_columns(spark, data_dir).collect():
        e = exact[r.col_name]
        assert (r.num_values, r.num_nulls) == (e.num_values, e.num_nulls)
        assert abs(r.unique_values - e.unique_values) <= 0.05 * e.unique_values


def test_approx_quantiles_rank_error(spark, data_dir):
    from toxlens.functions.labels import binary_label
    from toxlens.functions.text import comment_length
    from toxlens.sources.tables import distinct_comments
    df = distinct_comments(spark, data_dir).select(
        binary_label("target").alias("label"), "target", comment_length("comment_text").alias("comment_length"))
    rows = df.collect()
    for q in pf.approx_score_quantiles(spark, data_dir).collect():
        vals = sorted(getattr(r, q.col_name) for r in rows if r.label == q.label and getattr(r, q.col_name) is not None)
        n = len(vals)
        assert q.value in vals
        lo, hi = vals.index(q.value), n - 1 - vals[::-1].index(q.value)
        want = q.prob * n
        assert lo - 0.01 * n - 1 <= want <= hi + 0.01 * n + 1


def test_double_text_shortest(spark):
    vals = [0.0, 0.5, 1e-4, 1e-5, 1e7, 1e16, 0.166667, -2.5e-7]
    got = [r.t for r in spark.createDataFrame([(v,) for v in vals], "v double")
           .select(pf.double_text(F.col("v")).alias("t")).collect()]
    assert got == [repr(v) for v in vals]


def test_exact_quantiles_equal_the_built_in_percentile(spark):
    from toxlens.operators.quantiles import exact_quantiles
    df = spark.range(3000).selectExpr(
        "CAST(id % 3 AS STRING) AS grp", "CASE WHEN id % 5 > 0 THEN exp(rand(1) * 40 - 20) END AS spread",
        "id % 2 AS ties", "CAST(NULL AS DOUBLE) AS nothing").cache()
    probs, columns = [0.0, 0.1, 0.5, 0.999, 1.0], ["spread", "ties", "nothing"]
    got = {(r.grp, r.col_name): r.quantiles for r in exact_quantiles(df, "grp", columns, probs, "all").collect()}
    for group in ("0", "1", "2", "all"):
        part = df if group == "all" else df.where(F.col("grp") == group)
        for column in columns:
            want = part.agg(F.percentile(column, probs)).first()[0]
            assert got.get((group, column)) == (None if want is None else pytest.approx(want, rel=1e-12))
