"""Retraining on more harmless comments that mention identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.functions import labels as lb
from toxlens.operators import sampling as sm
from toxlens.operators import tfidf
from toxlens.operators.bayes_sets import balanced_draws, fit_bayes_sets, load_bayes_sets, probability, save_bayes_sets, with_log_odds
from toxlens.operators.components import stored
from toxlens.session import job_dir
from toxlens.sources.tables import IDENTITY_COLUMNS, distinct_comments


def debias_train_and_evaluate(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Per identity, how often harmless hold-out comments that mention it are called
    toxic, and how many toxic ones are found, before and after debiasing.

    Both models see each toxic comment twice and the same number of harmless ones.
    The baseline takes these as they come; the debiased model takes half of them from
    comments that mention an identity, so that the mention alone is no sign of
    toxicity. Both models and the scored hold-out are stored. If the training part
    lacks a label there is nothing to fit and no row.
    """
    store = store or job_dir(spark, "debias_train_and_evaluate")
    mentioned = F.filter(F.array(*[F.when(F.col(c) > 0.5, F.lit(c)) for c in IDENTITY_COLUMNS]), lambda name: name.isNotNull())
    comments = distinct_comments(spark, data_dir)
    terms = stored(tfidf.doc_terms(comments, ["id"]), "debias_terms")
    parts = stored(sm.random_split(comments.select("id", lb.binary_label("target").alias("label"), mentioned.alias("identities"))), "debias_parts")
    pool = parts.where("part = 'train'").select("id", "label", (F.size("identities") > 0).alias("mentions"))
    draws = balanced_draws(pool.withColumn("model", F.lit("baseline"))).union(
        balanced_draws(pool.withColumn("model", F.lit("debiased")), per_positive=1, within=["mentions"]))
    names = save_bayes_sets(spark, fit_bayes_sets(stored(draws, "debias_draws"), terms), f"{store}/models")
    models = F.explode(F.array(*map(F.lit, names)).cast("array<string>")).alias("model")
    holdout = parts.where("part = 'test'").select(models, "id", "label", "identities")
    scored = with_log_odds(holdout, terms, load_bayes_sets(spark, f"{store}/models", names))
    scored.select("model", "id", "label", "identities", (F.col("log_odds") > 0).cast("int").alias("predicted"),
                  probability().alias("prob_toxic")).write.parquet(f"{store}/scored_holdout")

    called, toxic = F.col("predicted") == 1, F.col("label") == 1

    def report(name: str):
        inside = F.lit(True) if name == "all" else F.array_contains("identities", name)
        harmless = F.count_if(inside & ~toxic)
        return F.struct(F.lit(name).alias("identity"), F.count_if(inside).alias("n"), harmless.alias("nontoxic"),
                        F.try_divide(F.count_if(inside & ~toxic & called), harmless).alias("fpr"),
                        F.try_divide(F.count_if(inside & toxic & called), F.count_if(inside & toxic)).alias("recall"))

    wide = spark.read.parquet(f"{store}/scored_holdout").groupBy("model").agg(F.array(*map(report, [*IDENTITY_COLUMNS, "all"])).alias("reports"))
    return wide.select("model", F.inline("reports"))
