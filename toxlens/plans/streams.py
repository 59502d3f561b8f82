"""Streaming jobs over the delivered comments of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from toxlens.plans.io_jobs import STORED_MODEL_SQL
from toxlens.plans.naive_bayes import _score_sql, _weights_sql, train_nb_on_comments
from toxlens.session import job_dir
from toxlens.sources.tables import table_path
from toxlens.streaming import scoring, volume, waves


def stream_source(data_dir: str, name: str) -> str:
    """A file-stream path for one table file: a glob, as the stream source
    lists a folder and keeps the files the pattern matches."""
    return table_path(data_dir, name) + "*"


def stream_hourly_volume(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Distinct comments and edits per article and creation hour, streamed."""
    store = store or job_dir(spark, "stream_hourly_volume")
    volume.run_hourly_volume(spark, stream_source(data_dir, "incoming_comments"), store)
    return volume.hourly_volume(spark, store)


def stream_score_comments(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Newest-version scores of delivered comments, streamed and upserted."""
    store = store or job_dir(spark, "stream_score_comments")
    _, model_path = train_nb_on_comments(spark, data_dir, f"{store}/nb")
    scoring.run_scoring(spark, stream_source(data_dir, "incoming_comments"), model_path, store)
    return scoring.current_scores(spark, store)


def stream_abuse_waves(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Waves of toxic comments per article, streamed, so that moderators can step in."""
    store = store or job_dir(spark, "stream_abuse_waves")
    _, model_path = train_nb_on_comments(spark, data_dir, f"{store}/nb")
    waves.run_waves(spark, stream_source(data_dir, "incoming_comments"), model_path, store)
    return waves.abuse_waves(spark, store)


STREAM_HOURLY_VOLUME_SQL = """WITH t AS (SELECT *, try_strptime(created_date,
    ['%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z']) AS ev FROM incoming_comments),
k AS (SELECT * FROM t WHERE ev IS NOT NULL AND ingested_at <= ev + INTERVAL 4 DAY)
SELECT article_id, date_trunc('hour', ev) AS hour, count(DISTINCT id) AS comments,
  count(DISTINCT id) FILTER (WHERE version > 1) AS edits FROM k GROUP BY ALL"""

STREAM_ABUSE_WAVES_SQL = f"""WITH {STORED_MODEL_SQL},
inc AS (SELECT id, version, article_id, coalesce(comment_text, '') AS t, try_strptime(created_date,
    ['%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z']) AS ev FROM incoming_comments WHERE ingested_at <= ev + INTERVAL 4 DAY
  QUALIFY row_number() OVER (PARTITION BY id, version) = 1),
{_weights_sql('iw', 'inc', 'id, version')},
{_score_sql('inc', 'id, version', 'iw')},
x AS (SELECT article_id, id, ev, coalesce(ev > lag(ev) OVER (PARTITION BY article_id ORDER BY ev) + INTERVAL 6 HOUR, true) AS apart
      FROM scored JOIN inc USING (id, version) WHERE predicted = 1),
waves AS (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY article_id ORDER BY ev) AS wave FROM x)
SELECT article_id, min(ev) AS wave_start, max(ev) AS wave_end, count(DISTINCT id) AS comments FROM waves GROUP BY article_id, wave"""
