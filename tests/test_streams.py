"""Streaming jobs: SQL equality, multi-batch runs, restarts and replays."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from toxlens.plans import streams as st
from toxlens.streaming import scoring, volume
from tests.oracle import assert_same, duck, rows_spark


def _split_source(spark, data_dir, path, parts=5):
    """The delivered rows as several files in arrival order, one per trigger."""
    inc = spark.read.parquet(f"{data_dir}/incoming_comments.parquet")
    ranked = inc.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("ingested_at", "id", "version")))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(path, f"p{p}"))
    return os.path.join(path, "p*")


def test_hourly_volume_matches_sql(spark, odd_dir, tmp_path):
    out = st.stream_hourly_volume(spark, odd_dir, str(tmp_path / "v"))
    assert_same(out, duck(odd_dir), st.STREAM_HOURLY_VOLUME_SQL)


def test_hourly_volume_multi_batch_with_restart(spark, odd_dir, tmp_path):
    src_root = str(tmp_path / "src")
    os.makedirs(src_root)
    _split_source(spark, odd_dir, src_root)
    files = sorted(os.listdir(src_root))
    store = str(tmp_path / "v2")
    # A first run sees part of the deliveries, a restart sees the rest.
    staged = str(tmp_path / "staged")
    os.makedirs(staged)
    for name in files[:2]:
        os.rename(os.path.join(src_root, name), os.path.join(staged, name))
    volume.run_hourly_volume(spark, os.path.join(staged, "p*"), store, files_per_trigger=1)
    for name in files[2:]:
        os.rename(os.path.join(src_root, name), os.path.join(staged, name))
    volume.run_hourly_volume(spark, os.path.join(staged, "p*"), store, files_per_trigger=1)
    volume.run_hourly_volume(spark, os.path.join(staged, "p*"), store, files_per_trigger=1)
    assert_same(volume.hourly_volume(spark, store), duck(odd_dir), st.STREAM_HOURLY_VOLUME_SQL)


def test_stream_scores_equal_batch_scores(spark, odd_dir, tmp_path):
    from toxlens.plans.io_jobs import score_incoming_comments
    src = _split_source(spark, odd_dir, str(tmp_path / "src"))
    from toxlens.plans.naive_bayes import train_nb_on_comments
    _, model_path = train_nb_on_comments(spark, odd_dir, str(tmp_path / "nb"))
    store = str(tmp_path / "s")
    scoring.run_scoring(spark, src, model_path, store, files_per_trigger=1)
    scoring.run_scoring(spark, src, model_path, store, files_per_trigger=1)
    streamed = scoring.current_scores(spark, store)
    batch = score_incoming_comments(spark, odd_dir, str(tmp_path / "b"))
    assert rows_spark(streamed.select("id", "version", "predicted", "prob_toxic"), 9) == rows_spark(batch, 9)
    from toxlens.plans.io_jobs import newest_versions
    newest = newest_versions(spark.read.parquet(f"{odd_dir}/incoming_comments.parquet"))
    assert rows_spark(streamed.select("id", "version", "ingested_at")) == \
        rows_spark(newest.select("id", "version", "ingested_at"))


def test_rerun_on_one_store_scores_new_deliveries(spark, odd_dir, tmp_path):
    """Both scoring jobs start again on their own store after more comments arrived."""
    import shutil
    from toxlens.plans.io_jobs import score_incoming_comments
    data = tmp_path / "data"
    shutil.copytree(odd_dir, data)
    data.chmod(0o755)  # the source may be read-only
    full = spark.read.parquet(f"{odd_dir}/incoming_comments.parquet")
    (data / "incoming_comments.parquet").rename(data / "later")
    full.where("id % 2 = 0").coalesce(1).write.parquet(str(data / "incoming_comments.parquet"))
    half = score_incoming_comments(spark, str(data), str(tmp_path / "s")).count()
    full.where("id % 2 = 1").coalesce(1).write.mode("append").parquet(str(data / "incoming_comments.parquet"))
    both = score_incoming_comments(spark, str(data), str(tmp_path / "s")).count()
    assert half < both == full.select("id").distinct().count()
    first = rows_spark(st.stream_score_comments(spark, odd_dir, str(tmp_path / "t")), 9)
    assert rows_spark(st.stream_score_comments(spark, odd_dir, str(tmp_path / "t")), 9) == first


def deliver(spark, root, n, rows):
    """Write made-up comments (id, created, arrived) as delivery ``n`` and count what is there."""
    from toxlens.sources.tables import INCOMING_SCHEMA
    names = ["id", "comment_text", "article_id", "created_date", "version", "ingested_at"]
    values = [(i, "x", 7, f"{made:%Y-%m-%d %H:%M:%S}+00", 1, at) for i, made, at in rows]
    df = spark.createDataFrame(values, ", ".join(f"{c} {INCOMING_SCHEMA[c].dataType.simpleString()}" for c in names))
    df.select(INCOMING_SCHEMA.fieldNames()).coalesce(1).write.parquet(str(root / f"src/p{n}"))
    for _ in range(2):  # one more run lets the watermark advance before the next delivery
        query = volume.run_hourly_volume(spark, str(root / "src/p*"), str(root / "v"), files_per_trigger=1)
    return query


def test_hourly_volume_keeps_rows_just_inside_the_four_days(spark, tmp_path):
    event = datetime(2024, 3, 1, 10, 5)
    late = [(1, timedelta(0)), (2, timedelta(days=3, hours=23, minutes=50)), (3, timedelta(days=4, minutes=1))]
    now = event + timedelta(days=4)
    deliver(spark, tmp_path, 0, [(9, now, now)])
    deliver(spark, tmp_path, 1, [(i, event, event + by) for i, by in late])
    got = {r.hour: r.comments for r in volume.hourly_volume(spark, str(tmp_path / "v")).collect()}
    assert got[datetime(2024, 3, 1, 10)] == 2


def test_a_date_in_the_future_drops_no_other_comment(spark, tmp_path):
    day, at = timedelta(days=1), datetime(2024, 3, 1, 10, 5)
    deliver(spark, tmp_path, 0, [(1, at, at), (2, at.replace(year=2034), at)])
    deliver(spark, tmp_path, 1, [(3, at, at + day), (1, at, at + day), (2, at.replace(year=2034), at + 2 * day)])
    query = deliver(spark, tmp_path, 2, [(4, at + 40 * day, at + 40 * day), (2, at.replace(year=2034), at + 40 * day)])
    got = {r.hour: r.comments for r in volume.hourly_volume(spark, str(tmp_path / "v")).collect()}
    assert got == {at.replace(minute=0): 2, at.replace(year=2034, minute=0): 1, (at + 40 * day).replace(minute=0): 1}
    kept = [p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators]
    assert not kept or kept[-1] == 2  # the first hour's ids are gone
