"""Stems, feature rows and chunked storage."""

from __future__ import annotations

import string

from pyspark.sql import functions as F
from toxlens.plans import features as fp
from toxlens.plans import text as tp
from tests.oracle import assert_same, duck


def test_feature_table_passes_rows_through(spark, odd_dir):
    out = fp.feature_table(spark, odd_dir)
    src = spark.read.parquet(f"{odd_dir}/comments.parquet")
    assert out.count() == src.count()
    assert set(src.columns) <= set(out.columns)
    assert_same(out.select("id", "cleaned_no_stem_str"), duck(odd_dir),
                tp.REMOVE_STOPWORDS_SQL.replace("SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id) = 1",
                                                "SELECT * FROM comments").replace(
                    f"SELECT id, {tp.NO_STEM_EXPR_SQL} AS cleaned_no_stem,", "SELECT id,"))


def test_chunks_resume_and_read_alone(spark, data_dir, tmp_path):
    store = str(tmp_path / "ft")
    path = fp.store_feature_chunks(spark, data_dir, store, max_rows=1500, max_waves=4, stop_after_waves=1)
    done_first = fp.finished_chunks(spark, store)
    assert done_first and len(done_first) < spark.read.json(f"{store}/_plan").first()["chunks"]
    fp.store_feature_chunks(spark, data_dir, store, max_rows=1500, max_waves=4)
    whole = fp.read_chunk(spark, path)
    ids = spark.read.parquet(f"{data_dir}/comments.parquet").select("id").distinct().count()
    assert whole.count() == ids and whole.select("id").distinct().count() == ids
    sizes = {r.chunk: r["count"] for r in whole.groupBy("chunk").count().collect()}
    assert max(sizes.values()) <= 1500
    one = fp.read_chunk(spark, path, 0)
    assert one.count() == sizes[0] and one.where(F.col("chunk") != 0).count() == 0
    fp.store_feature_chunks(spark, data_dir, store, max_rows=1500)
    assert fp.read_chunk(spark, path).count() == ids


def test_materialized_chunks_hold_every_comment(spark, data_dir, tmp_path):
    chunks = fp.materialize_features(spark, data_dir, str(tmp_path / "mf"), max_rows=1500).collect()
    comments = {r.id: r.target for r in spark.read.parquet(f"{data_dir}/comments.parquet").select("id", "target").collect()}
    assert sum(r["rows"] for r in chunks) == len(comments) and max(r["rows"] for r in chunks) <= 1500
    assert sum(r.positives for r in chunks) == sum((t or 0) > .5 for t in comments.values())


def test_bag_of_words(spark, data_dir):
    out = fp.binary_bag_of_words(spark, data_dir).collect()
    size = out[0].size
    assert all(r.size == size for r in out)
    assert all(list(r.present) == sorted(set(r.present)) and all(0 <= i < size for i in r.present) for r in out)


def test_texts_are_dealt_to_tasks_of_one_chunk(spark):
    docs = spark.range(400).withColumn("chunk", fp.chunk_of(F.col("id"), 5)).where("chunk IN (1, 4)")
    dealt = fp.dealt_by_chunk(docs, [1, 4])
    chunks = dealt.groupBy(F.spark_partition_id().alias("task")).agg(F.countDistinct("chunk").alias("n")).collect()
    assert len(chunks) >= 2 * fp.TASKS_PER_CHUNK and {r.n for r in chunks} == {1}
    assert sorted(dealt.collect()) == sorted(docs.collect())
