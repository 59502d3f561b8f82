"""Queries on the logged training runs of the sequence models.

Each ``results`` value is a JSON object from epoch (as text) to metric
groups. It is parsed on the executors with ``from_json`` against a declared
schema; rows whose text is not valid JSON are set aside in a quarantine
table with their run id. Restarted runs log the epoch they resumed from
again: per model and epoch the row logged last wins (higher run id on
ties), resolved by a ``max_by`` aggregate rather than a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toxlens.session import job_dir
from toxlens.sources.tables import read_table

_PRF = T.StructType([T.StructField(k, T.DoubleType()) for k in ("f1", "precision", "recall")])
EPOCH_SCHEMA = T.StructType([
    T.StructField("target", _PRF), T.StructField("nontarget", _PRF),
    T.StructField("overall", T.StructType([T.StructField("accuracy", T.DoubleType()),
                                           T.StructField("auc_roc", T.DoubleType())])),
    T.StructField("loss", T.DoubleType()),
])
RESULTS_SCHEMA = T.MapType(T.StringType(), EPOCH_SCHEMA)
LOOSE_SCHEMA = T.MapType(T.StringType(), T.StringType())

METRIC_COLUMNS = ["target_f1", "target_precision", "target_recall", "nontarget_f1", "nontarget_precision",
                  "nontarget_recall", "accuracy", "auc_roc", "loss"]


def with_parsed_results(runs: DataFrame) -> DataFrame:
    """Add ``parsed`` (epoch -> metrics) and ``valid`` (the text is a JSON object)."""
    loose = F.from_json("results", LOOSE_SCHEMA)
    return (runs.withColumn("valid", loose.isNotNull())
            .withColumn("parsed", F.when(F.col("valid"), F.from_json("results", RESULTS_SCHEMA))))


def quarantine_invalid(spark: SparkSession, parsed: DataFrame, path: str) -> None:
    """Store the run ids and texts of rows whose results are not valid JSON."""
    (parsed.where(~F.col("valid")).select("run_id", "model", "results", F.lit("invalid_json").alias("reason"))
     .write.mode("errorifexists").parquet(path))


def resolved_epochs(parsed: DataFrame) -> DataFrame:
    """One row per model and epoch, from the row logged last."""
    exploded = (parsed.where("valid")
                .select("run_id", "model", "proportion", "ratio", "optimizer", "logged_at",
                        F.explode("parsed").alias("epoch_text", "m"))
                .withColumn("epoch", F.col("epoch_text").cast("int")))
    payload = F.struct("proportion", "ratio", "optimizer", "m")
    best = (exploded.groupBy("model", "epoch")
            .agg(F.max_by(payload, F.struct("logged_at", "run_id")).alias("w")))
    m = F.col("w.m")
    auc = m["overall"]["auc_roc"]
    return best.select(
        "model", "epoch", F.col("w.proportion").alias("proportion"), F.col("w.ratio").alias("ratio"),
        F.col("w.optimizer").alias("optimizer"),
        m["target"]["f1"].alias("target_f1"), m["target"]["precision"].alias("target_precision"),
        m["target"]["recall"].alias("target_recall"), m["nontarget"]["f1"].alias("nontarget_f1"),
        m["nontarget"]["precision"].alias("nontarget_precision"), m["nontarget"]["recall"].alias("nontarget_recall"),
        m["overall"]["accuracy"].alias("accuracy"), F.when(auc != -100, auc).alias("auc_roc"),
        m["loss"].alias("loss"))


def compare_sequence_runs(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Logged results as one row per model and epoch; invalid rows quarantined."""
    parsed = with_parsed_results(read_table(spark, data_dir, "training_runs"))
    if store is not None:
        quarantine_invalid(spark, parsed, f"{store}/quarantine")
    return resolved_epochs(parsed)


def compare_sequence_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """compare_sequence_runs with its quarantine stored under the checkpoint root."""
    return compare_sequence_runs(spark, data_dir, job_dir(spark, "compare_sequence_runs"))


def flatten_results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run, epoch, group and metric, values as logged."""
    runs = read_table(spark, data_dir, "training_runs")
    epochs = F.from_json("results", LOOSE_SCHEMA)
    per_epoch = (runs.select("run_id", "model", F.explode(epochs).alias("epoch_text", "body"))
                 .select("run_id", "model", F.col("epoch_text").cast("int").alias("epoch"),
                         F.explode(F.from_json("body", LOOSE_SCHEMA)).alias("grp", "val")))
    loss = (per_epoch.where(F.col("grp") == "loss")
            .select("run_id", "model", "epoch", F.lit("overall").alias("grp"), F.lit("loss").alias("metric"),
                    F.col("val").cast("double").alias("value")))
    groups = (per_epoch.where(F.col("grp") != "loss")
              .select("run_id", "model", "epoch", "grp",
                      F.explode(F.from_json("val", T.MapType(T.StringType(), T.DoubleType()))).alias("metric", "value")))
    return groups.unionByName(loss)


GROUPS = ["target", "nontarget", "overall"]


def compare_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric groups as rows with metric columns, per model and epoch."""
    r = compare_sequence_runs(spark, data_dir)
    null = F.lit(None).cast("double")
    rows = F.array(
        *[F.struct(F.lit(g).alias("grp"), F.col(f"{g}_f1").alias("f1"), F.col(f"{g}_precision").alias("precision"),
                   F.col(f"{g}_recall").alias("recall"), null.alias("accuracy"), null.alias("auc_roc"))
          for g in ("target", "nontarget")],
        F.struct(F.lit("overall").alias("grp"), null.alias("f1"), null.alias("precision"), null.alias("recall"),
                 F.col("accuracy").alias("accuracy"), F.col("auc_roc").alias("auc_roc")))
    return r.select("model", "epoch", F.explode(rows).alias("g")).select("model", "epoch", "g.*")


def model_curve(experiments: DataFrame, model: str) -> DataFrame:
    """One model's rows of ``compare_experiments`` in epoch order."""
    return experiments.where(F.col("model") == model).orderBy("epoch", "grp")


def best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags for epochs strictly beating every earlier epoch of the model."""
    r = compare_sequence_runs(spark, data_dir)
    earlier = Window.partitionBy("model").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    flags = []
    for metric, name in (("target_recall", "best_target_recall"), ("nontarget_recall", "best_nontarget_recall"),
                         ("target_f1", "best_target_f1")):
        prior = F.coalesce(F.max(metric).over(earlier), F.lit(0.0))
        flags.append(F.coalesce(F.col(metric) > prior, F.lit(False)).alias(name))
    return r.select("model", "epoch", *flags)


def early_stop_epoch(spark: SparkSession, data_dir: str, patience: int = 3, min_delta: float = 0.0001) -> DataFrame:
    """Per model, the epoch of lowest loss and the epoch at which training
    stops after ``patience`` consecutive epochs without improvement."""
    r = compare_sequence_runs(spark, data_dir).where(F.col("loss").isNotNull()).select("model", "epoch", "loss")
    order = Window.partitionBy("model").orderBy("epoch")
    prior_best = F.min("loss").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = r.withColumn("improves", prior_best.isNull() | (F.col("loss") < prior_best - F.lit(min_delta)))
    marked = marked.withColumn("streak_id", F.sum(F.col("improves").cast("int")).over(
        order.rowsBetween(Window.unboundedPreceding, 0)))
    marked = marked.withColumn("streak", F.row_number().over(
        Window.partitionBy("model", "streak_id").orderBy("epoch")) - 1)
    return marked.groupBy("model").agg(
        F.min_by("epoch", F.struct("loss", "epoch")).alias("best_epoch"),
        F.min("loss").alias("best_loss"),
        F.min(F.when(F.col("streak") == patience, F.col("epoch"))).alias("stop_epoch"))


# SQL statements of the same results.
_VALID = "r AS (SELECT * FROM training_runs WHERE json_valid(results) AND json_type(results) = 'OBJECT')"
_EPOCHS = f"""{_VALID},
e AS (SELECT run_id, model, proportion, ratio, optimizer, logged_at, unnest(json_keys(results)) AS ep, results FROM r),
eo AS (SELECT *, json_extract(results, '$."' || ep || '"') AS obj FROM e)"""

FLATTEN_RESULTS_JSON_SQL = f"""WITH {_EPOCHS},
g AS (SELECT run_id, model, CAST(ep AS INTEGER) AS epoch, unnest(json_keys(obj)) AS grp, obj FROM eo),
gv AS (SELECT *, json_extract(obj, '$."' || grp || '"') AS gobj FROM g),
mm AS (SELECT run_id, model, epoch, grp, unnest(json_keys(gobj)) AS metric, gobj FROM gv WHERE json_type(gobj) = 'OBJECT')
SELECT run_id, model, epoch, grp, metric, CAST(json_extract(gobj, '$."' || metric || '"') AS DOUBLE) AS value FROM mm
UNION ALL
SELECT run_id, model, epoch, 'overall', 'loss', CAST(gobj AS DOUBLE) FROM gv WHERE grp = 'loss'"""

_RESOLVED = f"""{_EPOCHS},
w AS (SELECT *, row_number() OVER (PARTITION BY model, ep ORDER BY logged_at DESC, run_id DESC) AS rn FROM eo),
res AS (SELECT model, CAST(ep AS INTEGER) AS epoch, proportion, ratio, optimizer,
  CAST(json_extract(obj, '$.target.f1') AS DOUBLE) AS target_f1,
  CAST(json_extract(obj, '$.target.precision') AS DOUBLE) AS target_precision,
  CAST(json_extract(obj, '$.target.recall') AS DOUBLE) AS target_recall,
  CAST(json_extract(obj, '$.nontarget.f1') AS DOUBLE) AS nontarget_f1,
  CAST(json_extract(obj, '$.nontarget.precision') AS DOUBLE) AS nontarget_precision,
  CAST(json_extract(obj, '$.nontarget.recall') AS DOUBLE) AS nontarget_recall,
  CAST(json_extract(obj, '$.overall.accuracy') AS DOUBLE) AS accuracy,
  nullif(CAST(json_extract(obj, '$.overall.auc_roc') AS DOUBLE), -100) AS auc_roc,
  CAST(json_extract(obj, '$.loss') AS DOUBLE) AS loss FROM w WHERE rn = 1)"""

COMPARE_SEQUENCE_RUNS_SQL = f"WITH {_RESOLVED} SELECT * FROM res"

COMPARE_EXPERIMENTS_SQL = f"""WITH {_RESOLVED}
SELECT model, epoch, 'target' AS grp, target_f1 AS f1, target_precision AS precision, target_recall AS recall,
  CAST(NULL AS DOUBLE) AS accuracy, CAST(NULL AS DOUBLE) AS auc_roc FROM res
UNION ALL SELECT model, epoch, 'nontarget', nontarget_f1, nontarget_precision, nontarget_recall, NULL, NULL FROM res
UNION ALL SELECT model, epoch, 'overall', NULL, NULL, NULL, accuracy, auc_roc FROM res"""

BEST_EPOCHS_SQL = f"""WITH {_RESOLVED}
SELECT model, epoch,
  coalesce(target_recall > coalesce(max(target_recall) OVER w, 0), false) AS best_target_recall,
  coalesce(nontarget_recall > coalesce(max(nontarget_recall) OVER w, 0), false) AS best_nontarget_recall,
  coalesce(target_f1 > coalesce(max(target_f1) OVER w, 0), false) AS best_target_f1
FROM res WINDOW w AS (PARTITION BY model ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

EARLY_STOP_EPOCH_SQL = f"""WITH {_RESOLVED},
l AS (SELECT model, epoch, loss FROM res WHERE loss IS NOT NULL),
m AS (SELECT *, min(loss) OVER (PARTITION BY model ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS prior FROM l),
i AS (SELECT *, CASE WHEN prior IS NULL OR loss < prior - 0.0001 THEN 1 ELSE 0 END AS imp FROM m),
s AS (SELECT *, sum(imp) OVER (PARTITION BY model ORDER BY epoch) AS sid FROM i),
k AS (SELECT *, row_number() OVER (PARTITION BY model, sid ORDER BY epoch) - 1 AS streak FROM s)
SELECT model, arg_min(epoch, (loss, epoch)) AS best_epoch, min(loss) AS best_loss,
  min(epoch) FILTER (WHERE streak = 3) AS stop_epoch FROM k GROUP BY model"""
