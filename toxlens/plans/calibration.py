"""Turning a model run's probabilities into chances that hold.

The calibrated value is the isotonic regression of the label on the predicted
probability: of all functions that never fall, the one closest to the labels.
Neighbouring probabilities whose toxic shares don't rise are pooled until all do.
Pooling a range on its own first never changes the outcome, so sorted ranges of
all runs are pooled in parallel and only their steps meet in one task. The shares
of a range's steps rise strictly, which no more than about N^(2/3) steps over N
rows can do.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.plans.evaluation import RUN, labelled_predictions
from toxlens.session import job_dir

STEPS = "model string, epoch int, prob_from double, prob_to double, n long, toxic long"
ARROW_STEPS = pa.schema([("model", pa.string()), ("epoch", pa.int32()), ("prob_from", pa.float64()), ("prob_to", pa.float64()),
                         ("n", pa.int64()), ("toxic", pa.int64())])


def pool_steps(steps: Iterator[tuple]) -> list[tuple]:
    """Pool neighbours among (from, to, n, toxic) until toxic / n strictly rises; compared as exact fractions."""
    rising = []
    for low, high, n, toxic in steps:
        while rising and rising[-1][3] * n >= toxic * rising[-1][2]:
            low, _, rows, hits = rising.pop()
            n, toxic = n + rows, toxic + hits
        rising.append((low, high, n, toxic))
    return rising


def pool_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pool each run's steps within one sorted partition."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for run, steps in groupby(rows, key=lambda row: row[:2]):
        pooled = [(*run, *step) for step in pool_steps(row[2:] for row in steps)]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*pooled), ARROW_STEPS)], schema=ARROW_STEPS)


def pool_run(table: pa.Table) -> pa.Table:
    """Pool what is left of one run."""
    return pa.Table.from_batches(pool_range(iter(table.sort_by("prob_from").combine_chunks().to_batches())), ARROW_STEPS)


def calibration_steps(rows: DataFrame) -> DataFrame:
    """The calibrated steps of each run in ``rows`` (model, epoch, prob_toxic, y), lowest to highest.

    Rows whose probability is null or NaN are left out.
    """
    known = rows.where(F.col("prob_toxic").isNotNull() & ~F.isnan("prob_toxic"))
    points = known.groupBy(*RUN, "prob_toxic").agg(F.count("*").alias("n"), F.sum("y").cast("long").alias("toxic"))
    points = points.select(*RUN, F.col("prob_toxic").alias("prob_from"), F.col("prob_toxic").alias("prob_to"), "n", "toxic")
    order = [*RUN, "prob_from"]
    ranges = points.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pool_range, STEPS)
    return ranges.groupBy(*RUN).applyInArrow(pool_run, STEPS).withColumn("calibrated", F.col("toxic") / F.col("n"))


def calibrate(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``calibrated`` to new scores (model, epoch, prob_toxic, ...) of runs with stored steps.

    A probability between two steps has the value of the lower one, and one below
    all steps that of the first. It is null without a probability or steps.
    """
    lists = steps.groupBy(F.struct(*RUN).alias("_run")).agg(F.sort_array(F.collect_list(F.struct("prob_from", "calibrated"))).alias("_steps"))
    p, known = F.col("prob_toxic"), F.col("prob_toxic").isNotNull() & ~F.isnan("prob_toxic")
    reached = F.size(F.filter("_steps", lambda step: step["prob_from"] <= p))
    value = F.when(known & F.col("_steps").isNotNull(), F.element_at("_steps", F.greatest(reached, F.lit(1)))["calibrated"])
    joined = scores.withColumn("_run", F.struct(*RUN)).join(lists, "_run", "left")
    return joined.select(*scores.columns, value.alias("calibrated"))


def calibrate_probabilities(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Each logged run's calibrated steps: the probabilities they cover, their rows and toxic share.

    The steps are stored, so that ``calibrate`` can apply them to new scores.
    """
    store = store or job_dir(spark, "calibrate_probabilities")
    calibration_steps(labelled_predictions(spark, data_dir)).write.parquet(f"{store}/steps")
    return spark.read.parquet(f"{store}/steps")


# The same values as the highest, over all starts, of the lowest mean of any range from there past the row.
CALIBRATE_PROBABILITIES_SQL = """WITH c AS (SELECT id, coalesce(target > 0.5, false) AS y FROM comments
  QUALIFY row_number() OVER (PARTITION BY id) = 1),
s AS (SELECT model, epoch, prob_toxic AS p, count(*) AS n, count(*) FILTER (WHERE y) AS t FROM predictions
  JOIN c ON comment_id = id WHERE prob_toxic IS NOT NULL AND NOT isnan(prob_toxic) GROUP BY ALL),
r AS (SELECT *, sum(n) OVER w AS ns, sum(t) OVER w AS ts FROM s WINDOW w AS (PARTITION BY model, epoch ORDER BY p)),
m AS (SELECT a.model, a.epoch, a.p AS start, b.p, b.n, b.t, min((b.ts - a.ts + a.t) / (b.ns - a.ns + a.n)) OVER (
    PARTITION BY a.model, a.epoch, a.p ORDER BY b.p DESC) AS low
  FROM r a JOIN r b ON a.model = b.model AND a.epoch IS NOT DISTINCT FROM b.epoch AND a.p <= b.p),
v AS (SELECT model, epoch, p, n, t, max(low) AS v FROM m GROUP BY ALL)
SELECT model, epoch, min(p) AS prob_from, max(p) AS prob_to, CAST(sum(n) AS BIGINT) AS n, CAST(sum(t) AS BIGINT) AS toxic,
  v AS calibrated FROM v GROUP BY model, epoch, v"""
