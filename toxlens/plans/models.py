"""Linear and neural classifiers and their evaluation.

Classifiers on terms alone are fitted by ``operators.linear``. ``fit_linear`` serves
vectors that also hold numeric features; there, minimising ``C * sum(loss) +
penalty`` is minimising MLlib's ``mean(loss) + penalty / (C n)``, so ``regParam =
1 / (C n)``; features are not standardised, and iterations are bounded.
"""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.ml.classification import LinearSVC, LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toxlens.functions import labels as lb
from toxlens.functions import text as tx
from toxlens.operators import metrics as mt
from toxlens.operators import sampling as sm
from toxlens.operators import tfidf
from toxlens.operators.linear import COSTS, INTERCEPT, feature_rows, fit_linear_models, margins
from toxlens.operators.stemming import stem_tokens
from toxlens.operators.vectors import bag_of_words, solver_input
from toxlens.session import job_dir
from toxlens.sources.tables import distinct_comments, stop_word_list

MAX_ITER = 100
# Relative change of the objective at which the solvers stop.
TOLERANCE = 1e-4


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_comments(spark, data_dir).select(
        "id", F.coalesce("comment_text", F.lit("")).alias("comment_text"), lb.binary_label("target").alias("label"))


def fit_linear(train: DataFrame, kind: str, cost: float, n: int, max_iter: int = MAX_ITER):
    """LinearSVC (hinge) or L1 LogisticRegression with scikit-style cost.

    ``train`` holds n rows and should be persisted; it is regrouped into
    solver-sized partitions first.
    """
    reg = 1.0 / (cost * max(n, 1))
    if kind == "linear_svm":
        est = LinearSVC(regParam=reg, standardization=False, fitIntercept=True, maxIter=max_iter, tol=TOLERANCE,
                        featuresCol="features", labelCol="label")
    elif kind == "l1_logistic":
        est = LogisticRegression(regParam=reg, elasticNetParam=1.0, standardization=False, fitIntercept=True,
                                 maxIter=max_iter, tol=TOLERANCE, featuresCol="features", labelCol="label")
    else:
        raise ValueError(kind)
    return est.fit(solver_input(train, n))


def fit_on_terms(docs: DataFrame, kind: str, text: str = "comment_text") -> tuple[DataFrame, DataFrame, DataFrame]:
    """(vocabulary, TF-IDF weights, coefficients) of a linear classifier fitted on ``docs``."""
    vocab = tfidf.fit_vocabulary(docs, ["id"], text).cache()
    weights = tfidf.transform(docs, ["id"], vocab, text).select("id", "term", "weight").cache()
    rows = feature_rows(weights, docs.select("id", "label"), ["id"])
    return vocab, weights, fit_linear_models(rows.select(
        F.lit("one").alias("model"), F.lit(kind).alias("kind"), "id", "label", F.lit(1).alias("copies"), "features"))


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinge-loss linear classifier on TF-IDF of raw text, scored on its own rows."""
    docs = _labelled(spark, data_dir).cache()
    _, weights, coefficients = fit_on_terms(docs, "linear_svm")
    scored = margins(weights, docs.select("id", "label"), ["id"], coefficients)
    return scored.select("id", "label", "margin", F.when(F.col("margin") > 0, 1).otherwise(0).cast("int").alias("predicted"))


def l1_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression with a very weak L1 penalty, scored on its own rows."""
    docs = _labelled(spark, data_dir).cache()
    _, weights, coefficients = fit_on_terms(docs, "l1_logistic")
    scored = margins(weights, docs.select("id", "label"), ["id"], coefficients)
    prob = 1 / (1 + F.exp(-F.col("margin")))
    return scored.select("id", "label", prob.alias("prob_toxic"), F.when(prob > 0.5, 1).otherwise(0).cast("int").alias("predicted"))


def strongest_terms(coefficients: DataFrame, k: int = 10) -> DataFrame:
    """The k terms with the highest and the k with the lowest coefficients."""
    terms, parts = coefficients.where(F.col("term") != INTERCEPT), []
    for side, order in (("top", [F.desc("weight"), F.col("term")]), ("bottom", [F.col("weight"), F.col("term")])):
        best = terms.orderBy(*order).limit(k).withColumn("side", F.lit(side))
        parts.append(best.withColumn("rank", F.row_number().over(Window.partitionBy("side").orderBy(*order))))
    return parts[0].union(parts[1]).select("side", "rank", "term", "weight")


def svm_train_and_evaluate(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Linear SVM on TF-IDF of stop-word-filtered text of an undersampled
    training set; hold-out metrics by slice. Coefficients, vocabulary, preprocessing
    and the strongest and weakest terms are stored."""
    store = store or job_dir(spark, "svm_train_and_evaluate")
    stops = stop_word_list(spark, data_dir)
    docs = (distinct_comments(spark, data_dir)
            .select("id", lb.binary_label("target").alias("label"),
                    tx.join_tokens(tx.remove_stopwords(tx.clean_tokens("comment_text"), stops)).alias("text"))
            .withColumn("text", F.coalesce("text", F.lit(""))))
    tagged = sm.random_split(docs).cache()
    pool = tagged.where(F.col("part") == "train").drop("part")
    holdout = tagged.where(F.col("part") == "test").drop("part")
    chosen = sm.undersample_majority(pool.select("id", "label"), 3)
    vocab, _, coefficients = fit_on_terms(chosen.join(pool.drop("label"), "id").cache(), "linear_svm", "text")
    coefficients.select("term", "weight").write.parquet(f"{store}/model/coefficients")
    vocab.write.parquet(f"{store}/model/vocabulary")
    spark.createDataFrame([{"preprocessing": "cleaned_no_stem_str", "kind": "linear_svm", "cost": COSTS["linear_svm"],
                            "saved_at": dt.datetime.now(dt.timezone.utc).isoformat()}]) \
        .coalesce(1).write.json(f"{store}/model/meta")
    coefficients = spark.read.parquet(f"{store}/model/coefficients")
    strongest_terms(coefficients).write.parquet(f"{store}/top_terms")
    scored = margins(tfidf.transform(holdout, ["id"], vocab, "text"), holdout.select("id", "label"), ["id"], coefficients)
    counts = mt.confusion_counts(scored.withColumn("predicted", (F.col("margin") > 0).cast("int")), [], y="label")
    return mt.slice_metrics(counts, [], 3, with_auc=True)


def gaussian_predict(params: DataFrame, columns: list[str], test: DataFrame) -> DataFrame:
    """Add ``predicted``: the class with the strictly higher log score under ``nb.fit_gaussian``'s result."""
    by_class: dict[int, dict] = {}
    for r in params.collect():
        by_class.setdefault(r.label, {"prior": r.prior})[r.feature] = (r.mean, r.variance)
    scores = {}
    for c, p in by_class.items():
        s = F.lit(math.log(p["prior"]))
        for f in columns:
            mean, var = p[f]
            s = s - F.lit(0.5 * math.log(2 * math.pi * var)) - (F.col(f) - F.lit(mean)) ** 2 / F.lit(2 * var)
        scores[c] = s
    if len(scores) == 1:
        (only,) = scores
        return test.withColumn("predicted", F.lit(only).cast("int"))
    return test.withColumn("predicted", F.when(scores[1] > scores[0], 1).otherwise(0).cast("int"))


# ------------------------------------------------------------------- MLP

def mlp_classifier(spark: SparkSession, data_dir: str, store: str | None = None, hidden: int = 10,
                   max_iter: int = 300) -> DataFrame:
    """Three-class network on bag-of-words stems of the class-quota sample,
    predicting severity bands of every other comment.

    MLlib's perceptron has sigmoid hidden units and a softmax output and is
    trained with L-BFGS on the full batch; the weights, vocabulary, classes
    and a timestamp are saved.
    """
    from toxlens.plans.sampling import class_quota_sample
    store = store or job_dir(spark, "mlp_classifier")
    docs = distinct_comments(spark, data_dir).select("id", "comment_text", lb.severity_band("target").alias("cat"))
    docs = docs.withColumn("stems", F.coalesce(stem_tokens(tx.word_punct_tokens("comment_text"), "lancaster"),
                                               F.array().cast("array<string>"))).cache()
    chosen = class_quota_sample(spark, data_dir).select("id")
    train = docs.join(chosen, "id")
    rest = docs.join(chosen, "id", "left_anti")
    vocab = sorted(r.term for r in train.select(F.explode("stems").alias("term")).where("term != '?'")
                   .distinct().collect())
    classes = lb.SEVERITY_CLASSES
    index = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])
    train_v = bag_of_words(train, "stems", vocab).withColumn("y", index[F.col("cat")]).cache()
    model = MultilayerPerceptronClassifier(layers=[len(vocab), hidden, len(classes)], maxIter=max_iter,
                                           solver="l-bfgs", seed=1008, featuresCol="features", labelCol="y",
                                           blockSize=128).fit(solver_input(train_v, train_v.count()))
    model.write().overwrite().save(f"{store}/weights")
    spark.createDataFrame([{"vocabulary": json.dumps(vocab), "classes": json.dumps(classes),
                            "saved_at": dt.datetime.now(dt.timezone.utc).isoformat()}]) \
        .coalesce(1).write.json(f"{store}/meta")
    scored = model.transform(bag_of_words(rest, "stems", vocab))
    p = vector_to_array("probability")
    pred = F.element_at(F.array(*[F.lit(c) for c in classes]), F.col("prediction").cast("int") + 1)
    return scored.select("id", "cat", pred.alias("predicted"), p[0].alias("score_not_toxic"),
                         p[2].alias("score_toxic"), p[1].alias("score_super_toxic"))
