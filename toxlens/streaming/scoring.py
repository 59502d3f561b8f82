"""Streaming scores of delivered comments, exactly once per comment version.

Each micro-batch keeps the newest version per id within the batch, scores
it with the stored Naive Bayes model and upserts the scores into the sink
table by id, where a higher version replaces a lower one and anything else
changes nothing. The upsert is idempotent, so a micro-batch replayed after a
restart leaves the table as it was; the checkpoint records progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.plans.io_jobs import read_upserted, score_newest, upsert_by_version
from toxlens.streaming.volume import incoming_stream


def _upsert_scores(model_path: str, sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        upsert_by_version(spark, score_newest(spark, batch, model_path), sink)
    return write


def run_scoring(spark: SparkSession, source: str, model_path: str, store: str,
                files_per_trigger: int | None = None) -> None:
    """Score everything available at ``source`` into ``store``/scores and stop."""
    query = (incoming_stream(spark, source, files_per_trigger).writeStream
             .foreachBatch(_upsert_scores(model_path, f"{store}/scores"))
             .option("checkpointLocation", f"{store}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_scores(spark: SparkSession, store: str) -> DataFrame:
    return read_upserted(spark, f"{store}/scores").select("id", "version", "predicted", "prob_toxic", "ingested_at")
