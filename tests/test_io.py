"""Stores, delimited round trips, ingestion and upserts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from toxlens.plans import io_jobs as io
from tests.oracle import assert_same, duck, rows_spark


def _same_multiset(a, b):
    assert rows_spark(a, 12) == rows_spark(b, 12)


def test_ingest_matches_sql_and_reports(spark, odd_dir, tmp_path):
    store = str(tmp_path / "ingest")
    out = io.ingest_comments(spark, odd_dir, store)
    assert_same(out, duck(odd_dir), io.INGEST_COMMENTS_SQL)
    report = spark.read.parquet(f"{store}/report").first()
    q = spark.read.parquet(f"{store}/quarantine")
    assert report.quarantined == q.count() and set(r.reason for r in q.collect()) <= {"null_text"}
    assert report.read == report.kept + report.repeated + report.quarantined
    first = rows_spark(out)
    again = io.ingest_comments(spark, odd_dir, store)
    assert rows_spark(again) == first


def test_delimited_round_trip(spark, odd_dir, tmp_path):
    out = io.write_delimited_round_trip(spark, odd_dir, str(tmp_path / "d"))
    from toxlens.functions import labels as lb
    from toxlens.functions import text as tx
    from toxlens.sources.tables import distinct_comments, stop_word_list
    stops = stop_word_list(spark, odd_dir)
    src = distinct_comments(spark, odd_dir).select(
        "id", "comment_text", tx.remove_stopwords(tx.clean_tokens("comment_text"), stops).alias("cleaned_no_stem"),
        lb.binary_label("target").alias("label"))
    for sep in (",", "|"):
        _same_multiset(out.where(F.col("separator") == sep).drop("separator"), src)
    with pytest.raises(Exception):
        io.write_delimited(src, str(tmp_path / "d" / "comma"), ",")


def test_table_store_round_trip(spark, odd_dir, tmp_path):
    root = str(tmp_path / "ts")
    out = io.table_store_round_trip(spark, odd_dir, root)
    from toxlens.sources.table_store import save_table
    with pytest.raises(Exception):
        save_table(out, root, "comments_with_tokens")
    save_table(spark.createDataFrame(out.limit(3).collect(), out.schema), root, "comments_with_tokens", replace=True)
    src = spark.read.parquet(f"{odd_dir}/comments.parquet")
    assert spark.read.parquet(f"{root}/comments_with_tokens").count() == 3
    fresh = io.table_store_round_trip(spark, odd_dir, str(tmp_path / "ts2"))
    assert fresh.count() == src.count()
    assert fresh.where(F.array_contains("split", "")).count() > 0


def test_merge_matches_sql_and_any_batching(spark, odd_dir, tmp_path):
    out = io.merge_incoming_edits(spark, odd_dir, str(tmp_path / "m"))
    assert_same(out, duck(odd_dir), io.MERGE_INCOMING_EDITS_SQL)
    incoming = spark.read.parquet(f"{odd_dir}/incoming_comments.parquet")
    table = str(tmp_path / "batched")
    for part in sorted(range(3), reverse=True):
        io.upsert_by_version(spark, incoming.where(F.pmod(F.col("id") + F.col("version"), F.lit(3)) == part), table)
    assert rows_spark(io.read_upserted(spark, table).select(*out.columns)) == rows_spark(out)


def test_score_incoming_matches_sql(spark, odd_dir, tmp_path):
    out = io.score_incoming_comments(spark, odd_dir, str(tmp_path / "s"))
    assert_same(out, duck(odd_dir), io.SCORE_INCOMING_COMMENTS_SQL)


def test_score_drift_adds_up(spark, odd_dir, tmp_path):
    rows = io.incoming_score_drift(spark, odd_dir, str(tmp_path / "d")).collect()
    incoming = spark.read.parquet(f"{odd_dir}/incoming_comments.parquet")
    assert sum(r.comments for r in rows) == incoming.select("id", "version").distinct().count()
    labels = {r.id: int((r.target or 0) > 0.5) for r in spark.read.parquet(f"{odd_dir}/comments.parquet").collect()}
    share = sum(labels.values()) / len(labels)
    assert all(abs(r.corpus_share - share) < 1e-12 and abs(r.drift - (r.toxic / r.comments - share)) < 1e-12 for r in rows)
    scores = {(r.id, r.version): r.predicted for r in io.score_incoming_comments(spark, odd_dir, str(tmp_path / "s")).collect()}
    assert sum(r.toxic for r in rows) >= sum(scores.values())


def test_malformed_csv_records_are_counted_and_kept(spark, tmp_path):
    from pyspark.sql import types as T
    from toxlens.sources.delimited import read_delimited
    folder = tmp_path / "csv"
    folder.mkdir()
    # deliberately broken record, made up for the test: text where a number belongs
    (folder / "a.csv").write_text('id,said\n1,"x, ""y"""\nnot a number,"z"\n2,\n')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("said", T.StringType())])
    rows, malformed = read_delimited(spark, str(folder), schema, count_malformed=True, quarantine=str(tmp_path / "bad"))
    assert sorted(map(tuple, rows.collect())) == [(1, 'x, "y"'), (2, None)] and malformed == 1
    kept = [r.value for r in spark.read.text(str(tmp_path / "bad")).collect() if r.value]
    assert len(kept) == 1 and kept[0].startswith("not a number")


@pytest.mark.parametrize("block", [7, 40, 1000])
def test_one_csv_file_is_read_by_many_tasks(spark, tmp_path, block):
    import csv
    from toxlens.sources.csv_records import csv_records
    from toxlens.sources.delimited import read_delimited
    texts = ['plain', 'two\nlines', '"quoted" word\n\n\nafter blank lines', 'crlf\r\ninside', 'a,b', 'back\\', ' edges ',
             '"', '""\n"', "long\n" * 50, "é ü\n漢字"] * 3
    path = tmp_path / "one.csv"
    for ending in ("\n", "\r\n"):
        with open(path, "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator=ending, quoting=csv.QUOTE_NONNUMERIC)
            writer.writerows([["id", "said"], *enumerate(texts)])
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        try:
            assert csv_records(spark, str(path)).count() == len(texts)
            rows = read_delimited(spark, str(path), spark.createDataFrame([], "id long, said string").schema).collect()
            assert block == 1000 or spark.read.text(str(path)).rdd.getNumPartitions() > 20
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
            spark.conf.unset("spark.sql.files.openCostInBytes")
        assert sorted(map(tuple, rows)) == list(enumerate(texts))
