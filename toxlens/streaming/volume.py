"""Hourly comment volume per article as a Structured Streaming job.

Delivered comments are read as a stream. A row counts when it arrives at
most four days after its creation time. The ids counted so far are state, kept
for each article and creation hour until the last moment at which a row of that
hour could still arrive in time. That moment is compared with the arrival times
seen, never with other comments' creation times, so a comment with a wrong date
drops nothing but keeps its own hour's state for longer. Each micro-batch's new
ids are counted and written as that batch's increment, replacing
any earlier attempt of the same batch, so a restart from the checkpoint
neither loses nor double-counts. The result is the sum of increments.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from toxlens.plans.profile import parse_created
from toxlens.sources.tables import INCOMING_SCHEMA

LATENESS_DAYS = 4
# Files may be listed out of order: how far a row may arrive behind the newest one.
DISORDER = "7 days"


def incoming_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(INCOMING_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def count_new_ids(key, parts, state):
    """Ids of one article and hour that were not counted before, all and edited ones."""
    if state.hasTimedOut:
        state.remove()
        return
    article, hour = map(int, key)
    comments, edits = map(set, state.get if state.exists else ([], []))
    before = len(comments), len(edits)
    for rows in parts:
        comments.update(rows["id"].tolist())
        edits.update(rows.loc[rows["version"] > 1, "id"].tolist())
    state.update((sorted(comments), sorted(edits)))
    state.setTimeoutTimestamp((hour + 3600 + LATENESS_DAYS * 86400) * 1000)
    yield pd.DataFrame({"article_id": [article], "hour": [hour], "comments": [len(comments) - before[0]], "edits": [len(edits) - before[1]]})


def new_ids(stream: DataFrame) -> DataFrame:
    """(article_id, hour, comments, edits) that each micro-batch adds; hours are seconds since 1970."""
    event = parse_created(F.col("created_date"))
    counted = (stream.withWatermark("ingested_at", DISORDER).withColumn("event_time", event)
               .where(F.col("ingested_at") <= F.col("event_time") + F.expr(f"INTERVAL {LATENESS_DAYS} DAYS"))
               .select("article_id", F.unix_seconds(F.date_trunc("hour", "event_time")).alias("hour"), "id", "version", "ingested_at"))
    return counted.groupBy("article_id", "hour").applyInPandasWithState(
        count_new_ids, "article_id long, hour long, comments long, edits long", "comments array<long>, edits array<long>",
        "append", "EventTimeTimeout")


def _write_increment(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("hour", F.timestamp_seconds("hour")).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
    return write


def run_hourly_volume(spark: SparkSession, source: str, store: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Process everything available at ``source`` and stop; the finished query tells its progress."""
    query = (new_ids(incoming_stream(spark, source, files_per_trigger)).writeStream
             .foreachBatch(_write_increment(f"{store}/increments"))
             .option("checkpointLocation", f"{store}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def hourly_volume(spark: SparkSession, store: str) -> DataFrame:
    """The result so far: sums of all stored increments."""
    inc = spark.read.parquet(f"{store}/increments")
    return (inc.groupBy("article_id", "hour").agg(F.sum("comments").cast("bigint").alias("comments"),
                                                  F.sum("edits").cast("bigint").alias("edits"))
            .where(F.col("comments") > 0))
