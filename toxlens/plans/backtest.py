"""How Naive Bayes would have held up over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toxlens.functions import labels as lb
from toxlens.functions.text import TERM_PATTERN
from toxlens.operators import metrics as mt
from toxlens.operators.bayes_sets import balanced_draws
from toxlens.operators.components import stored
from toxlens.operators.tfidf import doc_terms
from toxlens.plans.profile import parse_created
from toxlens.plans.sampling import h_sql
from toxlens.sources.tables import distinct_comments


def training_draws(docs: DataFrame) -> DataFrame:
    """For each month, the earlier comments to train on, as ``tested``, ``id``,
    ``label`` and ``copies``: positives twice, and as many negatives in hash order.

    Months whose earlier comments lack a label are left out. The list of months
    is short, so each comment is repeated for its later months without a join.
    """
    months = sorted(r.month for r in docs.select("month").distinct().collect())
    later = F.filter(F.array(*map(F.lit, months)), lambda m: m > F.col("month"))
    pool = docs.select("id", "label", F.explode(later).alias("model"))
    return balanced_draws(pool).withColumnRenamed("model", "tested")


def tfidf_weights(terms: DataFrame, model: DataFrame) -> DataFrame:
    """Join each month's terms and add ``weight``, with length 1 for each text."""
    raw = F.col("count") * F.col("idf")
    norm = F.sqrt(F.sum(raw * raw).over(Window.partitionBy("tested", "id")))
    return terms.join(model, ["tested", "term"]).withColumn("weight", raw / norm)


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, quality of Naive Bayes fitted on all earlier comments.

    All months are fitted in the same aggregates, with the month as part of the
    key, over term counts that are stored once. A repeated comment counts by
    its number of copies. Texts are compared by log-odds: a comment is toxic if
    its sum over the terms and the classes' own odds is above zero. Comments
    without a readable date are left out.
    """
    month = F.trunc(parse_created(F.col("created_date")), "month")
    docs = distinct_comments(spark, data_dir).select(
        "id", "comment_text", lb.binary_label("target").alias("label"), month.alias("month")).where(F.col("month").isNotNull())
    terms = stored(doc_terms(docs, ["id", "month"]), "backtest_terms")
    docs = stored(docs.drop("comment_text"), "backtest_comments")
    train = stored(training_draws(docs), "backtest_draws")

    toxic, harmless = (F.when(F.col("label") == c, F.col("copies")).otherwise(0) for c in (1, 0))
    rows = train.groupBy("tested").agg(F.sum("copies").alias("train_rows"),
                                       F.log(F.sum(toxic) / F.sum(harmless)).alias("prior_odds"))
    seen = train.join(terms.drop("month"), "id")
    idf = (seen.groupBy("tested", "term").agg(F.sum("copies").alias("df")).join(rows, "tested")
           .select("tested", "term", (F.log((1 + F.col("train_rows")) / (1 + F.col("df"))) + 1).alias("idf")))
    idf = stored(idf, "backtest_idf")
    by_term = stored(tfidf_weights(seen, idf).groupBy("tested", "term", "idf").agg(
        F.sum(toxic * F.col("weight")).alias("toxic"), F.sum(harmless * F.col("weight")).alias("harmless")), "backtest_weights")
    totals = by_term.groupBy("tested").agg((F.sum("toxic") + F.count("*")).alias("all_toxic"),
                                           (F.sum("harmless") + F.count("*")).alias("all_harmless"))
    odds = F.log((F.col("toxic") + 1) / F.col("all_toxic")) - F.log((F.col("harmless") + 1) / F.col("all_harmless"))
    model = by_term.join(totals, "tested").select("tested", "term", "idf", odds.alias("odds"))

    sums = (tfidf_weights(terms.withColumnRenamed("month", "tested"), model)
            .groupBy("id").agg(F.sum(F.col("weight") * F.col("odds")).alias("term_odds")))
    scored = docs.withColumnRenamed("month", "tested").join(rows, "tested").join(sums, "id", "left")
    called = (F.col("prior_odds") + F.coalesce("term_odds", F.lit(0.0)) > 0).cast("int")
    counts = mt.confusion_counts(scored.withColumn("predicted", called), ["tested", "train_rows"], y="label")
    quality = mt.slice_metrics(counts.withColumn("positives", F.col("tp") + F.col("fn")),
                               ["tested", "train_rows", "positives"], digits=None).where(F.col("slice") == "Overall")
    return quality.select(F.col("tested").alias("month"), "train_rows", "n", "positives", "precision", "recall", "f1")


MONTHLY_BACKTEST_SQL = f"""WITH d AS (SELECT id, lower(coalesce(comment_text, '')) AS t,
  CAST(coalesce(target > 0.5, false) AS INTEGER) AS label, CAST(date_trunc('month',
    try_strptime(created_date, ['%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z']) AT TIME ZONE 'UTC') AS DATE) AS month
  FROM (SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id) = 1)),
tc AS (SELECT id, term, count(*) AS cnt FROM (SELECT id, unnest(regexp_extract_all(t, '{TERM_PATTERN}')) AS term FROM d)
       GROUP BY ALL),
pool AS (SELECT m.month AS m, id, label FROM (SELECT DISTINCT month FROM d) m JOIN d ON d.month < m.month),
p AS (SELECT m, sum(label) AS p FROM pool GROUP BY m HAVING sum(label) BETWEEN 1 AND count(*) - 1),
neg AS (SELECT m, id, label, row_number() OVER (PARTITION BY m ORDER BY {h_sql('neg')}, id) AS r FROM pool WHERE label = 0),
tr AS (SELECT m, id, label, 2 AS k FROM pool JOIN p USING (m) WHERE label = 1
       UNION ALL SELECT m, id, label, 1 FROM neg JOIN p USING (m) WHERE r <= 2 * p),
n AS (SELECT m, sum(k) AS n, ln(sum(k) FILTER (WHERE label = 1) / sum(k) FILTER (WHERE label = 0)) AS prior FROM tr GROUP BY m),
idf AS (SELECT m, term, ln((1 + any_value(n)) / (1 + sum(k))) + 1 AS idf FROM tr JOIN tc USING (id) JOIN n USING (m) GROUP BY m, term),
w AS (SELECT m, term, label, k, cnt * idf / sqrt(sum((cnt * idf) ** 2) OVER (PARTITION BY m, id)) AS w
      FROM tr JOIN tc USING (id) JOIN idf USING (m, term)),
s AS (SELECT m, term, coalesce(sum(k * w) FILTER (WHERE label = 1), 0) AS a, coalesce(sum(k * w) FILTER (WHERE label = 0), 0) AS b
      FROM w GROUP BY m, term),
o AS (SELECT m, term, ln((a + 1) / (sum(a) OVER g + count(*) OVER g)) - ln((b + 1) / (sum(b) OVER g + count(*) OVER g)) AS o
      FROM s WINDOW g AS (PARTITION BY m)),
x AS (SELECT id, sum(cnt * idf * o) / sqrt(sum((cnt * idf) ** 2)) AS o FROM d JOIN tc USING (id)
      JOIN idf ON idf.m = d.month AND idf.term = tc.term JOIN o ON o.m = idf.m AND o.term = idf.term GROUP BY id),
r AS (SELECT month, n, label, coalesce(x.o, 0) + prior > 0 AS called FROM d JOIN n ON n.m = month LEFT JOIN x USING (id)),
c AS (SELECT month, CAST(n AS BIGINT) AS train_rows, count(*) AS n, sum(label) AS pos, count(*) FILTER (WHERE called) AS called,
      count(*) FILTER (WHERE called AND label = 1) AS tp FROM r GROUP BY month, r.n)
SELECT month, train_rows, n, CAST(pos AS BIGINT) AS positives, coalesce(tp / nullif(called, 0), 0) AS precision,
  coalesce(tp / nullif(pos, 0), 0) AS recall, coalesce(2 * tp / nullif(called + pos, 0), 0) AS f1 FROM c"""
