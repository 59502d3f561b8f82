"""Labels, splits and samples against their SQL statements, plus laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from toxlens.functions.hashing import unit_hash
from toxlens.operators import sampling as sm
from toxlens.plans import labels as lp
from toxlens.plans import sampling as sp
from tests.oracle import assert_same, duck

CASES = [
    (lp.binary_label, lp.BINARY_LABEL_SQL),
    (lp.severity_band, lp.SEVERITY_BAND_SQL),
    (lp.filter_cohort, lp.FILTER_COHORT_SQL),
    (lp.project_columns, lp.PROJECT_COLUMNS_SQL),
    (sp.random_split, sp.RANDOM_SPLIT_SQL),
    (sp.train_val_test, sp.TRAIN_VAL_TEST_SQL),
    (sp.exact_split, sp.EXACT_SPLIT_SQL),
    (sp.sample_exact, sp.SAMPLE_EXACT_SQL),
    (sp.bootstrap_sample, sp.BOOTSTRAP_SAMPLE_SQL),
    (sp.matched_validation_sample, sp.MATCHED_VALIDATION_SAMPLE_SQL),
    (sp.shuffle_rows, sp.SHUFFLE_ROWS_SQL),
    (sp.class_quota_sample, sp.CLASS_QUOTA_SAMPLE_SQL),
    (sp.undersample_majority, sp.UNDERSAMPLE_MAJORITY_SQL),
    (sp.rebalance_multiples, sp.REBALANCE_MULTIPLES_SQL),
    (sp.rebalance_to_ratios, sp.REBALANCE_TO_RATIOS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    d = request.getfixturevalue(which)
    assert_same(query(spark, d), duck(d), sql)


def test_unit_hash_known_value(spark):
    r = spark.range(7, 8).select(unit_hash("split", "id").alias("u")).first()
    assert abs(r.u - 0.1353245449718088) < 1e-15


def test_labels_golden(spark):
    from toxlens.functions.labels import binary_label, severity_band
    df = spark.createDataFrame([(0.5,), (0.51,), (0.8,), (0.81,), (None,)], "t double")
    rows = df.select(binary_label("t").alias("l"), binary_label("t", inclusive=True).alias("i"),
                     severity_band("t").alias("c")).collect()
    assert [r.l for r in rows] == [0, 1, 1, 1, 0]
    assert [r.i for r in rows] == [1, 1, 1, 1, 0]
    assert [r.c for r in rows] == ["not toxic", "toxic", "toxic", "super toxic", "not toxic"]


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).withColumn("id", F.col("id") * 7 + 3)
    a = {r.id: r.pos for r in sm.shuffle_rows(df.repartition(1)).collect()}
    b = {r.id: r.pos for r in sm.shuffle_rows(df.repartition(13)).collect()}
    assert a == b and sorted(a.values()) == list(range(5000))


def test_sorted_positions_many_buckets(spark, monkeypatch):
    from toxlens.operators import ranking
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 300)
    df = spark.range(0, 4000).select(((F.col("id") * 7919) % 100003).alias("id")).distinct()
    got = sorted((r.id, r.pos) for r in ranking.sorted_positions(df, "id").collect())
    assert [p for _, p in got] == list(range(len(got)))


def test_rebalance_worked_example(spark):
    # 1,000 rows with 60 positives: ratio 0.5 gives 480 positive and 500 negative rows.
    df = spark.range(1000).select("id", F.when(F.col("id") < 60, 1).otherwise(0).alias("label"))
    out = sm.rebalance_to_ratios(df, ratios=(0.5, 0.75), control=False)
    counts = {(r.ratio, r.label): r.n for r in out.groupBy("ratio", "label").agg(F.count("*").alias("n")).collect()}
    assert counts[(0.5, 1)] == 480 and counts[(0.5, 0)] == 500
    assert counts[(0.75, 1)] == 720 and counts[(0.75, 0)] == 250
    with pytest.raises(ValueError):
        sm.rebalance_to_ratios(df, ratios=(0.05,))


def test_random_split_law(spark, data_dir):
    whole = {r.id: r.part for r in sp.random_split(spark, data_dir).collect()}
    sub = sm.random_split(spark.createDataFrame([(i,) for i in list(whole)[:50]], "id long"))
    assert all(whole[r.id] == r.part for r in sub.collect())


def test_small_samples_rank_few_rows(spark, monkeypatch):
    from toxlens.operators import sampling
    ranked, rank = [], sampling.hash_positions
    monkeypatch.setattr(sampling, "hash_positions", lambda df, *a, **k: ranked.append(k["rows"]) or rank(df, *a, **k))
    df = spark.range(20_000)
    got = [(r.draw_rank, r.id) for r in sampling.sample_exact(df, 50).orderBy("draw_rank").collect()]
    want = [r.id for r in rank(df, "sample").where("pos < 50").orderBy("pos").collect()]
    assert got == list(enumerate(want, 1)) and ranked[0] < 300
    assert sampling.sample_exact(spark.range(7), 50).count() == 7 and sampling.sample_exact(spark.range(0), 5).count() == 0


@pytest.mark.parametrize("share", [0.0, 0.003, 0.8, 1.0])
def test_split_in_place_keeps_rows_where_they_are(spark, share):
    ids = [None, *range(-150, 150)]
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(8).withColumn("home", F.spark_partition_id()).localCheckpoint()
    rows = sm.split_in_place(df, share).withColumn("at", F.spark_partition_id()).collect()
    assert all(r.at == r.home for r in rows) and len({r.at for r in rows}) == 8
    assert {r.id: r.part for r in rows} == {r.id: r.part for r in sm.exact_split(df, share).collect()}
