"""Jobs that load, validate, store, upsert and score tables.

* ``ingest_comments``: read with the declared schema, quarantine rows with
  no text (with a reason), keep one row per id, add label and parsed time,
  overwrite the validated table and store a count report.
* ``merge_incoming_edits``: upsert delivered comments into a current table
  keyed by id; a higher version replaces, anything else changes nothing.
  A merge writes its batch only, and a list of parts published last makes it
  visible, so a job stopped at any point leaves the old or the new table.
* ``score_incoming_comments``: score the newest version of each delivered
  comment with the stored Naive Bayes model and upsert the scores the same
  way, so a rerun changes nothing and new versions replace only their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toxlens.functions import labels as lb
from toxlens.functions import text as tx
from toxlens.plans.naive_bayes import fitted_from_model, train_nb_on_comments
from toxlens.plans.profile import parse_created
from toxlens.session import job_dir
from toxlens.sources.delimited import read_delimited, write_delimited
from toxlens.sources.model_store import load_model
from toxlens.sources.parts import add_part, parts_to_merge, read_parts
from toxlens.sources.table_store import load_table, save_table
from toxlens.sources.tables import COMMENTS_SCHEMA, comments, distinct_comments, read_table, stop_word_list


def ingest_comments(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The validated comment table: one row per id with text, label and time."""
    store = store or job_dir(spark, "ingest_comments")
    return load_table(spark, ingest(spark, comments(spark, data_dir), store), "validated")


def ingest(spark: SparkSession, raw: DataFrame, store: str) -> str:
    """Validate ``raw`` comments into ``store``; returns the store path.

    Writes ``validated`` (overwriting a previous run), ``quarantine`` (rows
    with null text and the reason) and ``report`` (counts read, kept,
    repeated and quarantined).
    """
    distinct = raw.dropDuplicates(["id"]).cache()
    valid = (distinct.where(F.col("comment_text").isNotNull())
             .withColumn("label", lb.binary_label("target"))
             .withColumn("created_ts", parse_created(F.col("created_date"))))
    save_table(valid, store, "validated", replace=True)
    quarantine = distinct.where(F.col("comment_text").isNull()).withColumn("reason", F.lit("null_text"))
    save_table(quarantine, store, "quarantine", replace=True)
    counts = raw.agg(F.count(F.lit(1)).alias("read")).first()
    n_distinct = distinct.count()
    n_quarantined = load_table(spark, store, "quarantine").count()
    report = spark.createDataFrame(
        [(int(counts.read), n_distinct - n_quarantined, int(counts.read) - n_distinct, n_quarantined)],
        "read bigint, kept bigint, repeated bigint, quarantined bigint")
    save_table(report, store, "report", replace=True)
    distinct.unpersist()
    return store


DELIMITED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("comment_text", T.StringType()),
    T.StructField("cleaned_no_stem", T.ArrayType(T.StringType())), T.StructField("label", T.IntegerType()),
])


def write_delimited_round_trip(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Feature rows written comma- and pipe-separated, then read back."""
    store = store or job_dir(spark, "write_delimited")
    stops = stop_word_list(spark, data_dir)
    rows = distinct_comments(spark, data_dir).select(
        "id", "comment_text", tx.remove_stopwords(tx.clean_tokens("comment_text"), stops).alias("cleaned_no_stem"),
        lb.binary_label("target").alias("label"))
    out = None
    for name, sep in (("comma", ","), ("pipe", "|")):
        path = f"{store}/{name}"
        write_delimited(rows, path, sep)
        back = read_delimited(spark, path, DELIMITED_SCHEMA, sep).withColumn("separator", F.lit(sep))
        out = back if out is None else out.unionByName(back)
    return out


def read_comments_csv(spark: SparkSession, path: str, label: bool = False, quarantine: str | None = None):
    """Read a headed CSV export of the comment table with its schema.

    Returns (rows, malformed count). With ``label`` the binary label is added.
    Malformed records are stored under ``quarantine`` if it is given.
    """
    rows, malformed = read_delimited(spark, path, COMMENTS_SCHEMA, ",", count_malformed=True, quarantine=quarantine)
    if label:
        rows = rows.withColumn("label", lb.binary_label("target"))
    return rows, malformed


def table_store_round_trip(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Comments with word and cleaned lists saved as a named table and reloaded."""
    root = root or job_dir(spark, "table_store")
    stops = stop_word_list(spark, data_dir)
    df = comments(spark, data_dir).select(
        "id", "comment_text", "target", tx.split_words("comment_text").alias("split"),
        tx.remove_stopwords(tx.clean_tokens("comment_text"), stops).alias("cleaned_no_stem"))
    save_table(df, root, "comments_with_tokens")
    return load_table(spark, root, "comments_with_tokens")


def model_store_round_trip(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Scores of every distinct comment from the reloaded Naive Bayes model."""
    store = store or job_dir(spark, "model_store")
    _, path = train_nb_on_comments(spark, data_dir, store)
    model = fitted_from_model(load_model(spark, path))
    docs = distinct_comments(spark, data_dir).select(
        "id", F.coalesce("comment_text", F.lit("")).alias("comment_text"))
    return model.score(docs, ["id"]).select("id", "predicted", "prob_toxic")


def newest_versions(df: DataFrame, key: str = "id", version: str = "version",
                    arrived: str | None = "ingested_at") -> DataFrame:
    """One row per key at its highest version; among equal versions the
    earliest arrival wins, so later copies change nothing."""
    cols = [c for c in df.columns]
    order = [F.col(version)]
    if arrived:
        order.append(-F.unix_micros(F.col(arrived)))
    best = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
    return best.select("_r.*")


def upsert_by_version(spark: SparkSession, batch: DataFrame, table: str, key: str = "id",
                      version: str = "version", arrived: str | None = "ingested_at") -> None:
    """Merge ``batch`` into the table by key; a row replaces the stored one only
    with a higher version, so a repeated batch changes nothing.

    The batch is stored beside the rows already there, and readers take the
    newest version of each key. Now and then it is merged with earlier batches.
    """
    parts = read_parts(spark, table)
    merged = parts_to_merge(parts)
    rows = spark.read.parquet(*merged).unionByName(batch) if merged else batch
    add_part(spark, newest_versions(rows, key, version, arrived), table, parts, merged)


def read_upserted(spark: SparkSession, table: str, key: str = "id", version: str = "version",
                  arrived: str | None = "ingested_at") -> DataFrame:
    """The newest version of each key."""
    return newest_versions(spark.read.parquet(*read_parts(spark, table)), key, version, arrived)


def merge_incoming_edits(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The current-comments table after merging every delivery. A rerun on the
    same store changes nothing."""
    store = store or job_dir(spark, "merge_incoming_edits")
    table = f"{store}/current"
    incoming = read_table(spark, data_dir, "incoming_comments")
    upsert_by_version(spark, incoming, table)
    return read_upserted(spark, table).select("id", "comment_text", "article_id", "created_date", "version",
                                              "ingested_at")


def score_newest(spark: SparkSession, incoming: DataFrame, model_path: str) -> DataFrame:
    """Scores of the newest version of each delivered comment."""
    model = fitted_from_model(load_model(spark, model_path))
    newest = newest_versions(incoming.select("id", "version", "comment_text", "ingested_at"))
    docs = newest.withColumn("comment_text", F.coalesce("comment_text", F.lit("")))
    return model.score(docs, ["id"]).select("id", "version", "predicted", "prob_toxic", "ingested_at")


def score_incoming_comments(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Batch scores of delivered comments, upserted into a scores table. A
    rerun on the same store uses the stored model and changes nothing."""
    store = store or job_dir(spark, "score_incoming_comments")
    _, model_path = train_nb_on_comments(spark, data_dir, f"{store}/nb")
    incoming = read_table(spark, data_dir, "incoming_comments")
    scores = f"{store}/scores"
    upsert_by_version(spark, score_newest(spark, incoming, model_path), scores)
    return read_upserted(spark, scores).select("id", "version", "predicted", "prob_toxic")


def incoming_score_drift(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Per hour of arrival, the share of delivered comments that the stored model
    calls toxic, next to the toxic share of the rated corpus.

    Every version of a comment counts once, in the hour it first arrived.
    """
    store = store or job_dir(spark, "incoming_score_drift")
    _, model_path = train_nb_on_comments(spark, data_dir, f"{store}/nb")
    model = fitted_from_model(load_model(spark, model_path))
    delivered = (read_table(spark, data_dir, "incoming_comments").groupBy("id", "version")
                 .agg(F.min_by(F.struct("comment_text", "ingested_at"), "ingested_at").alias("r"))
                 .select("id", "version", F.coalesce("r.comment_text", F.lit("")).alias("comment_text"),
                         F.date_trunc("hour", "r.ingested_at").alias("hour")))
    scored = model.score(delivered.select("id", "version", "comment_text"), ["id", "version"])
    hourly = (delivered.select("id", "version", "hour").join(scored.select("id", "version", "predicted"), ["id", "version"])
              .groupBy("hour").agg(F.count("*").alias("comments"), F.sum("predicted").cast("bigint").alias("toxic")))
    corpus = (comments(spark, data_dir).select("id", lb.binary_label("target").alias("label")).dropDuplicates(["id"])
              .agg(F.avg("label").alias("corpus_share")).first().corpus_share)
    share = F.col("toxic") / F.col("comments")
    corpus_share = F.lit(corpus).cast("double")
    return hourly.select("hour", "comments", "toxic", share.alias("toxic_share"), corpus_share.alias("corpus_share"),
                         (share - corpus_share).alias("drift"))


# SQL statements of the same results.
def _sql_parts():
    from toxlens.plans import naive_bayes as nbp
    return nbp


INGEST_COMMENTS_SQL = """SELECT *, CAST(CASE WHEN target > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS label,
  try_strptime(created_date, ['%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z']) AS created_ts
FROM comments WHERE comment_text IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id) = 1"""

MERGE_INCOMING_EDITS_SQL = """SELECT id, comment_text, article_id, created_date, version, ingested_at FROM incoming_comments
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, ingested_at ASC) = 1"""

_NB = _sql_parts()
# The model that the scoring jobs store, up to its tables ``lp`` and ``prior``.
STORED_MODEL_SQL = f"""{_NB._DEDUP}, {_NB._LT},
pool AS (SELECT * FROM l WHERE {_NB.u_sql('split')} < 0.8),
pp AS (SELECT count(*) FILTER (WHERE label = 1) AS p FROM pool),
neg AS (SELECT id, t, label, row_number() OVER (ORDER BY {_NB.h_sql('neg')}, id) - 1 AS r FROM pool WHERE label = 0),
tr AS (SELECT id, 1 AS copy_no, t, label FROM pool WHERE label = 1
       UNION ALL SELECT id, 2, t, label FROM pool WHERE label = 1
       UNION ALL SELECT id, 1, t, label FROM neg, pp WHERE r < 2 * p),
{_NB._vocab_sql('tr', 'id, copy_no')},
{_NB._weights_sql('trw', 'tr', 'id, copy_no')},
{_NB._nb_sql('tr')}"""

SCORE_INCOMING_COMMENTS_SQL = f"""WITH {STORED_MODEL_SQL},
inc AS (SELECT id, version, coalesce(comment_text, '') AS t FROM incoming_comments
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, ingested_at ASC) = 1),
{_NB._weights_sql('iw', 'inc', 'id, version')},
{_NB._score_sql('inc', 'id, version', 'iw')}
SELECT id, version, predicted, prob_toxic FROM scored"""
