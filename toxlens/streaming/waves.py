"""Waves of toxic comments per article, kept up to date as a stream.

Each delivered version is scored on its own text. A version counts when the model
calls it toxic and it arrived at most four days after its creation time; counted
versions of an article no more than six hours apart form a wave. Every micro-batch
adds its versions to those of the open waves and forms the waves anew, so late
versions can extend or join them. A wave that nothing arriving from now on can
touch is stored with its count, and its versions leave the state. What is still to
come is told by arrival times alone: a wrong creation date only keeps its own wave
open for longer.

A batch's state gets a folder of its own and counts from the moment its clock is
written. A batch that is run again after a stop starts from the state before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toxlens.plans.naive_bayes import fitted_from_model
from toxlens.plans.profile import parse_created
from toxlens.sources.model_store import load_model
from toxlens.sources.storage import finished_folders, remove_folder
from toxlens.streaming.volume import DISORDER, LATENESS_DAYS, incoming_stream

GAP = "6 hours"
EVENTS = "article_id long, id long, event_time timestamp"


def toxic_versions(batch: DataFrame, model_path: str) -> DataFrame:
    """(article_id, id, event_time) of the versions that count."""
    event = parse_created(F.col("created_date"))
    timely = (batch.withColumn("event_time", event).where(F.col("ingested_at") <= F.col("event_time") + F.expr(f"INTERVAL {LATENESS_DAYS} DAYS"))
              .withColumn("comment_text", F.coalesce("comment_text", F.lit("")))
              .select("id", "version", "article_id", "event_time", "comment_text").dropDuplicates(["id", "version"]))
    scored = fitted_from_model(load_model(batch.sparkSession, model_path)).score(timely, ["id", "version"])
    return scored.where("predicted = 1").select("article_id", "id", "event_time")


def with_waves(events: DataFrame) -> DataFrame:
    """Add ``wave_start`` and ``wave_end``.

    An hour's comments always share a wave, so only hours are put in order: an
    article with very many comments burdens no single task.
    """
    hour = F.date_trunc("hour", "event_time")
    hours = events.groupBy("article_id", hour.alias("hour")).agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    order = Window.partitionBy("article_id").orderBy("hour")
    apart = F.coalesce(F.col("first") > F.lag("last").over(order) + F.expr(f"INTERVAL {GAP}"), F.lit(True))
    waves = hours.withColumn("apart", apart.cast("int")).withColumn("wave", F.sum("apart").over(order))
    whole = Window.partitionBy("article_id", "wave")
    bounds = waves.select("article_id", "hour", F.min("first").over(whole).alias("wave_start"), F.max("last").over(whole).alias("wave_end"))
    return events.withColumn("hour", hour).join(bounds, ["article_id", "hour"]).drop("hour")


def wave_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("article_id", "wave_start", "wave_end").agg(F.countDistinct("id").alias("comments"))


def finished_batches(spark: SparkSession, store: str) -> dict[int, str]:
    """The folder name of each finished batch's state, by batch number."""
    names = [path.rsplit("/", 1)[1] for path in finished_folders(spark, f"{store}/clock/*")]
    return {int(name.split("-")[0]): name for name in sorted(names)}


def _update_waves(model_path: str, store: str):
    own: dict[int, str] = {}

    def update(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"{batch_id:012d}-{uuid.uuid4().hex}"
        earlier = {n: folder for n, folder in finished_batches(spark, store).items() if n < batch_id}
        events, clock = toxic_versions(batch, model_path), batch.select(F.max("ingested_at").alias("newest"))
        if earlier:
            last = earlier[max(earlier)]
            events = events.union(spark.read.schema(EVENTS).parquet(f"{store}/open/{last}"))
            clock = clock.union(spark.read.parquet(f"{store}/clock/{last}")).agg(F.max("newest").alias("newest"))
        newest = clock.first().newest
        events = events.distinct().persist()
        marked = with_waves(events).persist()
        wait = F.expr(f"INTERVAL {GAP}") + F.expr(f"INTERVAL {LATENESS_DAYS} DAYS") + F.expr(f"INTERVAL {DISORDER}")
        over = F.coalesce(F.col("wave_end") + wait < F.lit(newest).cast("timestamp"), F.lit(False))
        wave_counts(marked.where(over)).write.parquet(f"{store}/closed/{name}")
        marked.where(~over).select("article_id", "id", "event_time").write.parquet(f"{store}/open/{name}")
        spark.createDataFrame([(newest,)], "newest timestamp").coalesce(1).write.parquet(f"{store}/clock/{name}")
        marked.unpersist()
        events.unpersist()
        own[batch_id] = name
        # The state before this one is needed if this batch runs again; older ones that this run wrote are not.
        for number in [n for n in own if n < batch_id - 1]:
            remove_folder(spark, f"{store}/open/{own.pop(number)}")
    return update


def run_waves(spark: SparkSession, source: str, model_path: str, store: str, files_per_trigger: int | None = None) -> None:
    """Process everything available at ``source`` and stop."""
    query = (incoming_stream(spark, source, files_per_trigger).writeStream.foreachBatch(_update_waves(model_path, store))
             .option("checkpointLocation", f"{store}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def abuse_waves(spark: SparkSession, store: str) -> DataFrame:
    """All waves so far, closed and open ones."""
    batches = finished_batches(spark, store)
    if not batches:
        return spark.createDataFrame([], "article_id long, wave_start timestamp, wave_end timestamp, comments long")
    now = wave_counts(with_waves(spark.read.schema(EVENTS).parquet(f"{store}/open/{batches[max(batches)]}")))
    return now.union(spark.read.schema(now.schema).parquet(*[f"{store}/closed/{name}" for name in batches.values()]))
