"""TF-IDF and Naive Bayes jobs: fit, inspect, train-and-evaluate, score.

The main flow (``nb_train_and_evaluate``): split the rated comments by a
keyed hash, rebalance the training pool to half positives by repeating each
positive twice and taking 2P negatives in hash order, fit TF-IDF and
multinomial Naive Bayes on those rows only, score the hold-out and report
metrics by slice. The fitted model and the scored hold-out are stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from toxlens.functions import labels as lb
from toxlens.functions.text import TERM_PATTERN
from toxlens.operators import metrics as mt
from toxlens.operators import naive_bayes as nb
from toxlens.operators import sampling as sm
from toxlens.operators import tfidf
from toxlens.operators.features import NUMERIC_FEATURES, with_numeric_features
from toxlens.operators.linear import margins
from toxlens.session import job_dir
from toxlens.sources.model_store import TextModel, load_model, save_model
from toxlens.sources.storage import path_exists
from toxlens.plans.models import fit_on_terms
from toxlens.plans.sampling import h_sql, u_sql
from toxlens.plans.text import NO_STEM_EXPR_SQL, RATIO_EXPR_SQL, STOPS_SQL
from toxlens.sources.tables import distinct_comments, read_table, stop_word_list


def labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct comments with label; a null text counts as empty."""
    return distinct_comments(spark, data_dir).select(
        "id", F.coalesce("comment_text", F.lit("")).alias("comment_text"),
        lb.binary_label("target").alias("label"))


@dataclass
class FittedNB:
    vocab: DataFrame
    terms: DataFrame
    priors: dict[int, float]
    n_terms: int

    def as_model(self, preprocessing: str = "raw") -> TextModel:
        return TextModel(kind="multinomial_nb", terms=self.terms, priors=self.priors,
                         classes=[0, 1], preprocessing=preprocessing)

    def score(self, docs: DataFrame, keys: list[str], text: str = "comment_text") -> DataFrame:
        weights = tfidf.transform(docs, keys, self.vocab, text, self.n_terms)
        return nb.score(weights, docs, keys, self.terms, self.priors, self.n_terms)


def fit_nb(train: DataFrame, keys: list[str], text: str = "comment_text", label: str = "label",
           min_df: int = 1) -> FittedNB:
    """Fit TF-IDF and multinomial Naive Bayes on every row of ``train``.

    The vocabulary and term table are cached: both are read by every later
    scoring step, and recomputing them would rescan the training text.
    """
    counts = nb.class_counts(train, label)
    vocab = tfidf.fit_vocabulary(train, keys, text, min_df, sum(counts.values())).cache()
    n_terms = vocab.count()
    weights = tfidf.transform(train, keys, vocab, text, n_terms, carry=[label])
    priors = nb.priors_of(counts)
    terms = nb.fit_multinomial(weights, vocab, priors, label, n_terms).cache()
    return FittedNB(vocab, terms, priors, n_terms)


def fitted_from_model(model: TextModel) -> FittedNB:
    terms = model.terms.cache()
    return FittedNB(terms.select("term", "idx", "idf"), terms, model.priors, terms.count())


def doubled_positive_training_set(pool: DataFrame, label: str = "label") -> DataFrame:
    """Each positive twice (copy_no 1, 2) plus the first 2P negatives in
    md5('neg') order (copy_no 1)."""
    sets = sm.rebalance_multiples(pool.select("id", label), plans=((2, 2),), label=label)
    return sets.drop("balance", label).join(pool, "id")


def nb_train_and_evaluate(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Hold-out metrics by slice of the rebalanced Naive Bayes recipe."""
    store = store or job_dir(spark, "nb_train_and_evaluate")
    docs = labelled_texts(spark, data_dir)
    tagged = sm.random_split(docs).cache()
    pool = tagged.where(F.col("part") == "train").drop("part")
    holdout = tagged.where(F.col("part") == "test").drop("part")
    train = doubled_positive_training_set(pool).cache()
    fitted = fit_nb(train, ["id", "copy_no"])
    save_model(spark, fitted.as_model("raw"), f"{store}/model")
    model = fitted_from_model(load_model(spark, f"{store}/model"))
    scored = model.score(holdout, ["id"]).select("id", "label", "predicted", "prob_toxic")
    scored.write.mode("errorifexists").parquet(f"{store}/scored_holdout")
    scored = spark.read.parquet(f"{store}/scored_holdout")
    counts = mt.confusion_counts(scored, [], y="label")
    return mt.slice_metrics(counts, [], 3, with_auc=True)


def train_nb_on_comments(spark: SparkSession, data_dir: str, store: str | None = None) -> tuple[FittedNB, str]:
    """The stored model of the main flow, fitted once per store folder: a later
    run on the same store loads it, unless an earlier one stopped while saving."""
    store = store or job_dir(spark, "nb_model")
    if path_exists(spark, f"{store}/model/terms/_SUCCESS"):
        return fitted_from_model(load_model(spark, f"{store}/model")), f"{store}/model"
    docs = labelled_texts(spark, data_dir)
    pool = sm.random_split(docs).where(F.col("part") == "train").drop("part")
    fitted = fit_nb(doubled_positive_training_set(pool).cache(), ["id", "copy_no"])
    save_model(spark, fitted.as_model("raw"), f"{store}/model", replace=True)
    return fitted_from_model(load_model(spark, f"{store}/model")), f"{store}/model"


def tfidf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary and idf of the distinct comments."""
    return tfidf.fit_vocabulary(labelled_texts(spark, data_dir), ["id"])


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of each delivered comment version under the comments' vocabulary."""
    vocab = tfidf.fit_vocabulary(labelled_texts(spark, data_dir), ["id"]).cache()
    incoming = read_table(spark, data_dir, "incoming_comments").dropDuplicates(["id", "version"])
    return tfidf.transform(incoming, ["id", "version"], vocab).select("id", "version", "term", "count", "weight")


def multinomial_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class term log-probabilities of Naive Bayes fitted on all comments."""
    fitted = fit_nb(labelled_texts(spark, data_dir).cache(), ["id"])
    return nb.class_log_probs(fitted.terms, fitted.priors)


def top_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k terms with highest and lowest log-odds of toxicity.

    Equal log-odds can differ in their last digits, depending on the order in
    which weights were added up, so terms are ranked by the rounded value."""
    fitted = fit_nb(labelled_texts(spark, data_dir).cache(), ["id"])
    terms = fitted.terms.select("term", (F.col("log_prob_1") - F.col("log_prob_0")).alias("log_odds"),
                                F.col("log_prob_1").alias("log_prob_toxic"))
    rounded = F.round("log_odds", 9)
    top = terms.orderBy(rounded.desc(), "term").limit(k).withColumn("side", F.lit("top"))
    bottom = terms.orderBy(rounded, "term").limit(k).withColumn("side", F.lit("bottom"))
    w_top = Window.partitionBy("side").orderBy(rounded.desc(), "term")
    w_bottom = Window.partitionBy("side").orderBy(rounded, "term")
    return (top.withColumn("rank", F.row_number().over(w_top))
            .unionByName(bottom.withColumn("rank", F.row_number().over(w_bottom)))
            .select("side", F.col("rank").cast("int"), "term", "log_odds", "log_prob_toxic"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights at positions 0..V-1 followed by the five numeric text
    features, in long form without zeros or nulls."""
    stops = stop_word_list(spark, data_dir)
    docs = distinct_comments(spark, data_dir).select("id", "comment_text").cache()
    vocab = tfidf.fit_vocabulary(docs, ["id"]).cache()
    v = vocab.count()
    weights = tfidf.transform(docs, ["id"], vocab, n_terms=v).select(
        "id", F.col("idx").alias("position"), F.col("weight").alias("value"))
    order = ["perc_upper", "num_exclam", "num_words", "num_upper_words", "perc_stopwords"]
    numeric = with_numeric_features(docs, stops)
    stacked = numeric.select("id", F.explode(F.array(*[
        F.struct(F.lit(v + i).alias("position"), F.col(c).cast("double").alias("value"))
        for i, c in enumerate(order)])).alias("f")).select("id", "f.position", "f.value")
    return (weights.unionByName(stacked)
            .where(F.col("value").isNotNull() & (F.col("value") != 0))
            .select("id", F.col("position").cast("int"), "value"))


def train_classifier(spark: SparkSession, data_dir: str, train_perc: float = 0.8, kind: str = "multinomial_nb") -> DataFrame:
    """Position split, TF-IDF and the chosen classifier on the train part, test part scored."""
    return train_classifier_model(spark, data_dir, train_perc, kind)[1]


def train_classifier_model(spark: SparkSession, data_dir: str, train_perc: float = 0.8, kind: str = "multinomial_nb"):
    """(fitted vectorizer and model, scored test rows).

    ``kind`` is ``multinomial_nb``, ``linear_svm`` or ``l1_logistic``. A linear
    classifier is returned as its vocabulary and coefficients."""
    parts = sm.split_in_place(labelled_texts(spark, data_dir), train_perc).cache()
    train = parts.where(F.col("part") == "train")
    test = parts.where(F.col("part") == "test")
    if kind == "multinomial_nb":
        fitted = fit_nb(train, ["id"])
        scored = fitted.score(test, ["id"])
    else:
        vocab, _, coefficients = fit_on_terms(train, kind)
        fitted = vocab, coefficients
        scored = margins(tfidf.transform(test, ["id"], vocab), test, ["id"], coefficients)
        scored = scored.withColumn("predicted", (F.col("margin") > 0).cast("int"))
    return fitted, scored.select("id", F.col("label").alias("y_test"), "predicted", (F.col("predicted") == F.col("label")).alias("accuracy"))


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply train_classifier's vectorizer and model to delivered comments."""
    fitted, _ = train_classifier_model(spark, data_dir)
    incoming = (read_table(spark, data_dir, "incoming_comments").dropDuplicates(["id", "version"])
                .select("id", "version", F.coalesce("comment_text", F.lit("")).alias("comment_text")))
    return fitted.score(incoming, ["id", "version"]).select("id", "version", "predicted", "prob_toxic")


def gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class means and variances of the five dense text features."""
    stops = stop_word_list(spark, data_dir)
    docs = (distinct_comments(spark, data_dir).where(F.col("comment_text").isNotNull())
            .select("comment_text", lb.binary_label("target").alias("label")))
    feats = with_numeric_features(docs, stops).select("label", *NUMERIC_FEATURES).cache()
    return nb.fit_gaussian(feats, NUMERIC_FEATURES)


# SQL statements of the same results, over the tables as views.
_DEDUP = "c AS (SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id) = 1)"
_LT = ("l AS (SELECT id, coalesce(comment_text, '') AS t, CAST(CASE WHEN target > 0.5 THEN 1 ELSE 0 END "
       "AS INTEGER) AS label FROM c)")


def _vocab_sql(docs: str, keys: str) -> str:
    """CTEs tc (doc-term counts) and vocab (term, idx, df, idf) of ``docs``."""
    return f"""tt AS (SELECT {keys}, unnest(regexp_extract_all(lower(t), '{TERM_PATTERN}')) AS term FROM {docs}),
tc AS (SELECT {keys}, term, count(*) AS cnt FROM tt GROUP BY ALL),
nd AS (SELECT count(*) AS n FROM {docs}),
vdf AS (SELECT term, count(*) AS df FROM tc GROUP BY term),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS idx, df,
          ln((1 + n) / (1 + df)) + 1 AS idf FROM vdf, nd)"""


def _weights_sql(name: str, docs: str, keys: str) -> str:
    """CTE ``name`` (keys, term, cnt, w) of ``docs`` under ``vocab``."""
    return f"""{name}_t AS (SELECT {keys}, unnest(regexp_extract_all(lower(t), '{TERM_PATTERN}')) AS term FROM {docs}),
{name}_c AS (SELECT {keys}, term, count(*) AS cnt FROM {name}_t GROUP BY ALL),
{name}_r AS (SELECT {name}_c.*, cnt * idf AS raw FROM {name}_c JOIN vocab USING (term)),
{name} AS (SELECT {keys}, term, cnt, raw / sqrt(sum(raw * raw) OVER (PARTITION BY {keys})) AS w FROM {name}_r)"""


def _nb_sql(train: str) -> str:
    """CTEs lp (term, label, lp) and prior (label, lpr) fitted on ``train`` weights trw."""
    return f"""W AS (SELECT d.label, trw.term, sum(trw.w) AS wct FROM trw JOIN {train} d USING (id, copy_no)
       GROUP BY ALL),
WC AS (SELECT label, sum(wct) AS wc FROM W GROUP BY label),
V AS (SELECT count(*) AS v FROM vocab),
cls AS (SELECT label, count(*) AS n FROM {train} GROUP BY label),
prior AS (SELECT label, ln(n / (SELECT sum(n) FROM cls)) AS lpr FROM cls),
lp AS (SELECT vocab.term, cls.label, ln((coalesce(W.wct, 0) + 1) / (coalesce(WC.wc, 0) + v)) AS lp
       FROM vocab CROSS JOIN cls LEFT JOIN WC ON WC.label = cls.label
       LEFT JOIN W ON W.term = vocab.term AND W.label = cls.label, V)"""


def _score_sql(docs: str, keys: str, weights: str) -> str:
    """CTE scored ({keys}, label-of-doc columns, s0, s1, predicted, prob_toxic)."""
    return f"""hs AS (SELECT {keys}, lp.label AS cls, sum(w * lp) AS s FROM {weights} JOIN lp USING (term) GROUP BY ALL),
sc AS (SELECT {keys}, p.label AS cls, p.lpr + coalesce(hs.s, 0) AS s FROM {docs} d CROSS JOIN prior p
       LEFT JOIN hs USING ({keys}) WHERE hs.cls IS NULL OR hs.cls = p.label),
sc2 AS (SELECT {keys}, max(s) FILTER (WHERE cls = 0) AS s0, max(s) FILTER (WHERE cls = 1) AS s1 FROM sc GROUP BY ALL),
scored AS (SELECT {keys}, s0, s1, CAST(CASE WHEN s1 > s0 THEN 1 ELSE 0 END AS INTEGER) AS predicted,
           1 / (1 + exp(s0 - s1)) AS prob_toxic FROM sc2)"""


def metrics_sql(counts: str, group: list[str], with_auc: bool) -> str:
    """Slice metrics of a counts CTE with tp, fn, fp, tn, rounded half up to 3 places."""
    g = "".join(f"{x}, " for x in group)

    def r(a, b):
        return f"CASE WHEN ({b}) = 0 THEN 0.0 ELSE floor((2000 * ({a}) + ({b})) / (2 * ({b}))) / 1000 END"

    def block(name, a, b, c, d):
        n = f"({a} + {b} + {c} + {d})"

        def m(x, y):
            return f"CASE WHEN {n} = 0 THEN NULL ELSE {r(x, y)} END"
        auc = ""
        if with_auc:
            if name == "Overall":
                auc = (f", CASE WHEN tp + fn = 0 OR tn + fp = 0 THEN NULL ELSE "
                       f"{r('tp * (tn + fp) + tn * (tp + fn)', '2 * (tp + fn) * (tn + fp)')} END AS auc")
            else:
                auc = ", CAST(NULL AS DOUBLE) AS auc"
        return (f"SELECT {g}'{name}' AS slice, CAST({n} AS BIGINT) AS n, {m(f'{a} + {d}', n)} AS accuracy, "
                f"{m(a, f'{a} + {c}')} AS precision, {m(a, f'{a} + {b}')} AS recall, "
                f"{m(f'2 * {a}', f'2 * {a} + {c} + {b}')} AS f1{auc} FROM {counts}")
    return " UNION ALL ".join([block("Overall", "tp", "fn", "fp", "tn"), block("Target", "tp", "fn", "0", "0"),
                               block("Non-Target", "tn", "fp", "0", "0")])


TFIDF_FIT_SQL = f"WITH {_DEDUP}, {_LT}, {_vocab_sql('l', 'id')} SELECT term, idx, df, idf FROM vocab"

TFIDF_TRANSFORM_SQL = f"""WITH {_DEDUP}, {_LT}, {_vocab_sql('l', 'id')},
inc AS (SELECT id, version, comment_text AS t FROM incoming_comments
        QUALIFY row_number() OVER (PARTITION BY id, version) = 1),
{_weights_sql('iw', 'inc', 'id, version')}
SELECT id, version, term, cnt AS count, w AS weight FROM iw"""

MULTINOMIAL_NB_SQL = f"""WITH {_DEDUP}, {_LT},
l2 AS (SELECT id, 1 AS copy_no, t, label FROM l),
{_vocab_sql('l2', 'id, copy_no')},
{_weights_sql('trw', 'l2', 'id, copy_no')},
{_nb_sql('l2')}
SELECT CAST(lp.label AS INTEGER) AS label, term, lp AS log_prob, lpr AS log_prior FROM lp JOIN prior USING (label)"""

TOP_TERMS_SQL = f"""WITH {_DEDUP}, {_LT},
l2 AS (SELECT id, 1 AS copy_no, t, label FROM l),
{_vocab_sql('l2', 'id, copy_no')},
{_weights_sql('trw', 'l2', 'id, copy_no')},
{_nb_sql('l2')},
o AS (SELECT term, max(lp) FILTER (WHERE label = 1) - max(lp) FILTER (WHERE label = 0) AS log_odds,
      max(lp) FILTER (WHERE label = 1) AS log_prob_toxic FROM lp GROUP BY term),
r AS (SELECT *, row_number() OVER (ORDER BY round(log_odds, 9) DESC, term) AS rt,
      row_number() OVER (ORDER BY round(log_odds, 9), term) AS rb FROM o)
SELECT 'top' AS side, CAST(rt AS INTEGER) AS rank, term, log_odds, log_prob_toxic FROM r WHERE rt <= 10
UNION ALL SELECT 'bottom', CAST(rb AS INTEGER), term, log_odds, log_prob_toxic FROM r WHERE rb <= 10"""

_EXACT = f"""{_DEDUP}, {_LT},
p AS (SELECT *, row_number() OVER (ORDER BY id) - 1 AS pos, count(*) OVER () AS n FROM l),
tr AS (SELECT id, 1 AS copy_no, t, label FROM p WHERE pos < round_even(n * 0.8, 0)),
te AS (SELECT id, 1 AS copy_no, t, label FROM p WHERE NOT pos < round_even(n * 0.8, 0)),
{_vocab_sql('tr', 'id, copy_no')},
{_weights_sql('trw', 'tr', 'id, copy_no')},
{_nb_sql('tr')}"""

TRAIN_CLASSIFIER_SQL = f"""WITH {_EXACT},
{_weights_sql('tew', 'te', 'id, copy_no')},
{_score_sql('te', 'id, copy_no', 'tew')}
SELECT id, label AS y_test, predicted, predicted = label AS accuracy FROM scored JOIN te USING (id, copy_no)"""

SCORE_HOLDOUT_SQL = f"""WITH {_EXACT},
inc AS (SELECT id, version, coalesce(comment_text, '') AS t FROM incoming_comments
        QUALIFY row_number() OVER (PARTITION BY id, version) = 1),
{_weights_sql('iw', 'inc', 'id, version')},
{_score_sql('inc', 'id, version', 'iw')}
SELECT id, version, predicted, prob_toxic FROM scored"""

NB_TRAIN_AND_EVALUATE_SQL = f"""WITH {_DEDUP}, {_LT},
pool AS (SELECT * FROM l WHERE {u_sql('split')} < 0.8),
hold AS (SELECT id, 1 AS copy_no, t, label FROM l WHERE NOT ({u_sql('split')} < 0.8)),
pp AS (SELECT count(*) FILTER (WHERE label = 1) AS p FROM pool),
neg AS (SELECT id, t, label, row_number() OVER (ORDER BY {h_sql('neg')}, id) - 1 AS r FROM pool WHERE label = 0),
tr AS (SELECT id, 1 AS copy_no, t, label FROM pool WHERE label = 1
       UNION ALL SELECT id, 2, t, label FROM pool WHERE label = 1
       UNION ALL SELECT id, 1, t, label FROM neg, pp WHERE r < 2 * p),
{_vocab_sql('tr', 'id, copy_no')},
{_weights_sql('trw', 'tr', 'id, copy_no')},
{_nb_sql('tr')},
{_weights_sql('hw', 'hold', 'id, copy_no')},
{_score_sql('hold', 'id, copy_no', 'hw')},
counts AS (SELECT count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
  count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
  count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
  count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn FROM scored JOIN hold USING (id, copy_no))
{metrics_sql('counts', [], True)}"""

_NUM_SQL = {
    "perc_upper": RATIO_EXPR_SQL.format(a="length(regexp_replace(comment_text, '[^A-Z]', '', 'g'))",
                                        b="length(comment_text)"),
    "perc_stopwords": RATIO_EXPR_SQL.format(a="len(string_split(comment_text, ' ')) - len(cl)",
                                            b="len(string_split(comment_text, ' '))"),
    "num_exclam": "length(comment_text) - length(replace(comment_text, '!', ''))",
    "num_words": "len(string_split(comment_text, ' '))",
    "num_upper_words": ("len(list_filter(string_split(comment_text, ' '), lambda w: regexp_matches(w, '\\p{Lu}') "
                        "AND NOT regexp_matches(w, '[\\p{Ll}\\p{Lt}]')))"),
}

GAUSSIAN_NB_SQL = f"""WITH {_DEDUP}, {STOPS_SQL},
f0 AS (SELECT *, {NO_STEM_EXPR_SQL} AS cl FROM c, s WHERE comment_text IS NOT NULL),
f AS (SELECT CAST(CASE WHEN target > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS label,
      {", ".join(f"CAST({v} AS DOUBLE) AS {k}" for k, v in _NUM_SQL.items())} FROM f0),
eps AS (SELECT 1e-9 * greatest({", ".join(f"var_pop({k})" for k in _NUM_SQL)}) AS e, count(*) AS n FROM f),
g AS (SELECT label, count(*) AS cnt, {", ".join(f"avg({k}) AS m_{k}, var_pop({k}) AS v_{k}" for k in _NUM_SQL)}
      FROM f GROUP BY label)
{" UNION ALL ".join(f"SELECT label, '{k}' AS feature, m_{k} AS mean, v_{k} + e AS variance, cnt / n AS prior FROM g, eps" for k in _NUM_SQL)}"""
