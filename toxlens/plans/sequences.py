"""Sequence-model data preparation, training, scoring and the sweep.

Vocabulary: the k most frequent stop-word-filtered tokens (a bounded top-k)
plus '<unk>' (0) and '<pad>' (1). Because k bounds it, the vocabulary and its
embedding table are broadcast. Token lists are mapped to indices by
exploding with positions, a broadcast join and a regroup per comment; the
comments arrive partitioned by id, so the regroup adds no shuffle.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toxlens.functions import labels as lb
from toxlens.functions import text as tx
from toxlens.functions.hashing import hash_hex, unit_hash
from toxlens.operators import metrics as mt
from toxlens.operators import recurrent as rnn
from toxlens.operators import sampling as sm
from toxlens.operators.components import stored
from toxlens.operators.ranking import guided_positions, sums_before
from toxlens.plans.io_jobs import newest_versions
from toxlens.session import job_dir
from toxlens.sources.storage import finished_folders, path_exists
from toxlens.sources.tables import distinct_comments, read_table, stop_word_list

UNK, PAD = "<unk>", "<pad>"
VOCAB_SIZE = 25_000
EMBED_DIM = 50
FIXED_LENGTH = 194
BATCH_SIZE = 500


def tokens_of(df: DataFrame, stops: list[str], text: str = "comment_text") -> DataFrame:
    """(id, tokens) of the sequence model: filtered tokens or ['<blank>']."""
    return df.select("id", tx.sequence_tokens(tx.remove_stopwords(tx.clean_tokens(text), stops)).alias("tokens"))


def build_vocabulary(tokens: DataFrame, k: int = VOCAB_SIZE) -> DataFrame:
    """(term, idx, count): '<unk>' 0, '<pad>' 1, then the top k by count."""
    counts = tokens.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), "term").limit(k)
    ranked = top.withColumn("idx", (F.row_number().over(Window.orderBy(F.desc("count"), "term")) + 1).cast("int"))
    special = tokens.sparkSession.createDataFrame([(UNK, 0, None), (PAD, 1, None)], "term string, idx int, count bigint")
    return special.unionByName(ranked.select("term", "idx", F.col("count").cast("bigint")))


def encode(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """(id, seq, length): token indices in order, 0 for unknown tokens."""
    pairs = tokens.select("id", F.posexplode("tokens").alias("pos", "term"))
    known = pairs.join(F.broadcast(vocab.select("term", "idx")), "term", "left")
    seqs = known.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("pos", F.coalesce("idx", F.lit(0)).alias("i"))))
                                   .alias("_s"))
    return seqs.select("id", F.transform("_s", lambda s: s["i"]).alias("seq")) \
        .withColumn("length", F.size("seq").cast("int"))


def _stops_and_tokens(spark: SparkSession, data_dir: str) -> tuple[list[str], DataFrame]:
    stops = stop_word_list(spark, data_dir)
    return stops, tokens_of(distinct_comments(spark, data_dir), stops)


def top_k_vocabulary(spark: SparkSession, data_dir: str, k: int = VOCAB_SIZE) -> DataFrame:
    """The sequence model's vocabulary over the distinct comments."""
    _, tokens = _stops_and_tokens(spark, data_dir)
    return build_vocabulary(tokens, k)


def encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index sequences of the distinct comments."""
    _, tokens = _stops_and_tokens(spark, data_dir)
    tokens = tokens.cache()
    return encode(tokens, build_vocabulary(tokens).cache())


def pad_sequences(spark: SparkSession, data_dir: str, fixed: int = FIXED_LENGTH) -> DataFrame:
    """Each sequence right-padded with 1 to the longest, and fixed at 194
    with left zero padding or truncation to the last entries."""
    seqs = encode_sequences(spark, data_dir).cache()
    longest = seqs.agg(F.max("length")).first()[0] or 0
    right = seqs.select("id", F.lit("longest").alias("mode"),
                        F.concat("seq", F.array_repeat(F.lit(1), F.lit(longest) - F.col("length"))).alias("padded"),
                        "length")
    left = F.when(F.col("length") >= fixed, F.slice("seq", F.col("length") - fixed + 1, fixed)) \
        .otherwise(F.concat(F.array_repeat(F.lit(0), F.lit(fixed) - F.col("length")), "seq"))
    return right.unionByName(seqs.select("id", F.lit("fixed").alias("mode"), left.alias("padded"), "length"))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity band, its fixed class index and one-hot row."""
    bands = distinct_comments(spark, data_dir).select("id", lb.severity_band("target").alias("cat"))
    classes = sorted(r.cat for r in bands.select("cat").distinct().collect())
    index = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("cat")).cast("int") - 1
    one_hot = F.transform(F.sequence(F.lit(0), F.lit(len(classes) - 1)),
                          lambda i: F.when(i == F.col("class_idx"), 1).otherwise(0))
    return bands.withColumn("class_idx", index).withColumn("one_hot", one_hot)


def seeded_normal_vector(term, dim: int = EMBED_DIM, seed: int = 1008):
    """``dim`` standard normal values drawn by Box-Muller from digests of
    (term, position): reproducible and independent of partitioning."""
    def draw(j):
        digest = F.md5(F.concat(F.lit(f"embed:{seed}:"), term, F.lit(":"), j.cast("string")))
        u1 = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
        u2 = F.conv(F.substring(digest, 9, 8), 16, 10).cast("double") / 4294967296.0
        return (F.sqrt(-2.0 * F.log(u1)) * F.cos(2 * math.pi * u2)).cast("float")
    return F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), draw)


def embeddings_for(vocab: DataFrame, vectors: DataFrame, dim: int = EMBED_DIM) -> DataFrame:
    """(term, idx, vector, source) for every vocabulary entry."""
    joined = vocab.join(vectors, "term", "left")
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    pretrained = F.col("vector").isNotNull() & (F.size("vector") == dim)
    special = F.col("term").isin(UNK, PAD)
    return joined.select(
        "term", "idx",
        F.when(special, zeros).when(pretrained, F.col("vector")).otherwise(seeded_normal_vector(F.col("term"), dim))
        .alias("vector"),
        F.when(special, "zero").when(pretrained, "pretrained").otherwise("random").alias("source"))


def attach_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pretrained vectors aligned to the vocabulary, seeded noise for the rest."""
    vocab = top_k_vocabulary(spark, data_dir)
    return embeddings_for(vocab, read_table(spark, data_dir, "word_vectors"))


def bucket_batches(seqs: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add batch and full: rows ordered by length, md5('batch') hex, id."""
    n = seqs.count()
    keyed = seqs.withColumn("_h", hash_hex("batch", "id"))
    guide = F.col("length") * F.lit(2.0 ** 32) + F.conv(F.substring("_h", 1, 8), 16, 10).cast("double")
    ranked = guided_positions(keyed, guide, [F.col("length"), F.col("_h"), F.col("id")], "_r", rows=n)
    return (ranked.withColumn("batch", F.floor(F.col("_r") / batch_size).cast("bigint"))
            .withColumn("full", F.col("batch") < n // batch_size).drop("_h", "_r"))


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches of similar length; the short last batch is not full."""
    return bucket_batches(encode_sequences(spark, data_dir).cache()).select("id", "length", "batch", "full")


# --------------------------------------------------------------- training

HIDDEN = 100
EPOCHS = 6
# A shard trains about so many batches an epoch, until a model has MAX_SHARDS.
SHARD_BATCHES, MAX_SHARDS = 4, 256
LEARNING_RATE = 0.01


def embedding_matrix(embeddings: DataFrame) -> np.ndarray:
    """The (vocabulary x dim) table; bounded by the vocabulary cap."""
    rows = embeddings.select("idx", "vector").collect()
    mat = np.zeros((max(r.idx for r in rows) + 1, len(rows[0].vector)), np.float32)
    for r in rows:
        mat[r.idx] = r.vector
    return mat


def last_epoch(spark: SparkSession, store: str) -> int:
    """The last epoch whose log is complete, or 0."""
    done = finished_folders(spark, f"{store}/log/epoch=*")
    return max([0, *(int(path.rpartition("=")[2]) for path in done)])


def load_weights(spark: SparkSession, store: str, epoch: int) -> dict[str, np.ndarray]:
    return {r.model: np.array(r.weights) for r in spark.read.parquet(f"{store}/weights/epoch={epoch}").collect()}


def train_epochs(spark: SparkSession, batches: DataFrame, emb: np.ndarray, store: str, epochs: int = EPOCHS, hidden: int = HIDDEN,
                 optimizers: dict[str, tuple[str, float]] | None = None, on_epoch=None) -> DataFrame:
    """Train every model in ``batches`` on its full batches and return (model, epoch, loss, n_batches).

    ``batches`` holds model, seq, label, batch and full; ``optimizers`` gives each model's
    optimizer and learning rate. An epoch saves the weights, calls ``on_epoch``
    with them, and writes its log last. So an epoch with a log is whole, and a
    rerun on the same store starts after the last of these.
    """
    dim, optimizers = emb.shape[1], optimizers or {"one": ("adam", LEARNING_RATE)}
    train = batches.where("full").select("model", "batch", "label", "seq")
    counts = {r.model: r.n for r in train.groupBy("model").agg((F.max("batch") + 1).alias("n")).collect()}
    if counts:  # batches are dealt out in turn, so each shard has short and long texts
        by_model = {m: min(MAX_SHARDS, -(-n // SHARD_BATCHES)) for m, n in counts.items()}
        shards = F.create_map(*[F.lit(x) for pair in by_model.items() for x in pair])
        train = stored(train.withColumn("shard", F.col("batch") % F.element_at(shards, F.col("model"))), "training_batches")
        # A fixed number: the rows are few bytes but much work, so small partitions must not be merged.
        train = train.repartition(2 * sum(by_model.values()), "model", "shard").sortWithinPartitions("model", "shard", "batch")
    start = last_epoch(spark, store)
    weights = load_weights(spark, store, start) if start else {m: rnn.flatten(rnn.init_params(dim, hidden)) for m in optimizers}
    emb_b = spark.sparkContext.broadcast(emb)
    for epoch in range(start + 1, epochs + 1):
        losses = {}
        if counts:
            w_b = spark.sparkContext.broadcast(weights)

            def run(parts, w_b=w_b):
                return rnn.train_shards(parts, w_b.value, emb_b.value, dim, hidden, optimizers)

            def average(pdf):
                rows = pdf["rows"].sum()
                return pdf.head(1).assign(weights=[np.sum(pdf["weights"].tolist(), axis=0) / rows], rows=rows, loss_sum=pdf["loss_sum"].sum())
            schema = "model string, weights array<double>, rows long, loss_sum double, batches long"
            trained = train.mapInPandas(run, schema).groupBy("model").applyInPandas(average, schema).collect()
            weights = weights | {r.model: np.array(r.weights) for r in trained}
            losses = {r.model: r.loss_sum / r.rows for r in trained}
            w_b.unpersist()
        spark.createDataFrame([(m, w.tolist()) for m, w in weights.items()], "model string, weights array<double>") \
            .write.mode("overwrite").parquet(f"{store}/weights/epoch={epoch}")
        if on_epoch is not None:
            on_epoch(epoch, weights)
        spark.createDataFrame([(m, losses.get(m), counts.get(m, 0)) for m in weights], "model string, loss double, n_batches bigint") \
            .coalesce(1).write.mode("overwrite").parquet(f"{store}/log/epoch={epoch}")
    return spark.read.parquet(f"{store}/log")


def score_sequences(spark: SparkSession, seqs: DataFrame, weights: dict[str, np.ndarray], emb: np.ndarray, hidden: int = HIDDEN) -> DataFrame:
    """``seqs`` with prob_toxic, from each row's own model, and predicted instead of seq."""
    w_b, emb_b = spark.sparkContext.broadcast(weights), spark.sparkContext.broadcast(emb)
    dim = emb.shape[1]

    def run(parts):
        for pdf in parts:
            for model, rows in pdf.groupby("model"):
                p = rnn.predict_proba(w_b.value[model], emb_b.value, rows["seq"].tolist(), dim, hidden)
                yield rows.drop(columns="seq").assign(prob_toxic=p.astype(float))
    rest = seqs.drop("seq")
    scored = seqs.select(*rest.columns, "seq").mapInPandas(run, rest.withColumn("prob_toxic", F.lit(0.0)).schema)
    return scored.withColumn("predicted", F.when(F.col("prob_toxic") > 0.5, 1).otherwise(0).cast("int"))


def _prepared(spark: SparkSession, data_dir: str):
    stops, tokens = _stops_and_tokens(spark, data_dir)
    tokens = tokens.cache()
    vocab = build_vocabulary(tokens).cache()
    emb = embedding_matrix(embeddings_for(vocab, read_table(spark, data_dir, "word_vectors")))
    labels = distinct_comments(spark, data_dir).select("id", lb.binary_label("target").alias("label"))
    seqs = encode(tokens, vocab).join(labels, "id")
    return stops, vocab, emb, bucket_batches(seqs.cache()).withColumn("model", F.lit("one"))


def sequence_classifier_fit(spark: SparkSession, data_dir: str, store: str | None = None,
                            epochs: int = EPOCHS) -> DataFrame:
    """Per-epoch training loss of the recurrent classifier on all comments."""
    store = store or job_dir(spark, "sequence_classifier_fit")
    _, vocab, emb, batches = _prepared(spark, data_dir)
    vocab.write.mode("overwrite").parquet(f"{store}/vocabulary")
    return train_epochs(spark, batches, emb, store, epochs).select(F.col("epoch").cast("int").alias("epoch"), "loss", "n_batches")


def sequence_classifier_score(spark: SparkSession, data_dir: str, store: str | None = None, epochs: int = EPOCHS) -> DataFrame:
    """Class-1 probability of the newest version of each delivered comment.

    A store that holds a trained classifier is used as it is.
    """
    store = store or job_dir(spark, "sequence_classifier")
    stops, vocab, emb, batches = _prepared(spark, data_dir)
    if last_epoch(spark, store) < epochs:
        train_epochs(spark, batches, emb, store, epochs)
    newest = newest_versions(read_table(spark, data_dir, "incoming_comments"))
    inc = encode(tokens_of(newest, stops), vocab).select("id", "seq", F.lit("one").alias("model"))
    return score_sequences(spark, inc, load_weights(spark, store, epochs), emb).select("id", "prob_toxic", "predicted")


# ------------------------------------------------------------ experiment sets

PROPORTIONS = (0.2, 0.4, 0.6, 0.8)
RATIOS = (0.35, 0.5, 0.6, 0.65, 0.75)


def experiment_sets(spark: SparkSession, labelled: DataFrame, proportions: tuple[float, ...] = PROPORTIONS) -> DataFrame:
    """Training and validation rows of every (proportion, ratio) set:
    (proportion, ratio, split, id, copy_no, label); (id, copy_no) is unique per set.

    The bootstrapped draws of a proportion are the rows being rebalanced; ratios
    that they cannot reach (D < P) are left out, and the control set (null ratio) keeps every
    draw once. The draws of a small proportion are the first ones of a larger
    one, so one drawing, one ranking and one pass serve all sets, and the number
    of jobs does not grow with them.
    """
    tagged = sm.random_split(labelled.select("id"))
    pool = tagged.where("part = 'train'").select("id")
    n = pool.count()
    cuts = {p: round(p * n) for p in proportions}
    drawn = sm.positional_draws(spark, pool, max(cuts.values()), "boot", pool_size=n)
    own = F.explode(F.array(*[F.struct(F.lit(p).alias("proportion"), F.lit(c).alias("cut")) for p, c in cuts.items()]))
    draws = drawn.join(labelled, "id").withColumn("own", own).where(F.col("draw") < F.col("own.cut"))
    draws = stored(draws.select("own.proportion", "draw", "id", "label"), "training_draws")
    counts = {(r.proportion, r.label): r.n for r in draws.groupBy("proportion", "label").agg(F.count("*").alias("n")).collect()}

    plan = []  # proportion, ratio, copies of a positive, negatives, validation rows
    for p in proportions:
        pos, neg = counts.get((p, 1), 0), counts.get((p, 0), 0)
        reached = [r for r in RATIOS if pos and math.floor((pos + neg) * r) >= pos]
        sets = [*(sm.ratio_plan(pos + neg, pos, reached) if reached else []), (None, 1, neg)]
        plan += [(p, r, k, m, math.ceil(0.2 * (pos * k + min(m, neg)))) for r, k, m in sets]

    digest = draws.where("label = 0").withColumn("_h", hash_hex("neg", "id")).withColumn("_b", F.substring("_h", 1, 4)).withColumn("one", F.lit(1))
    ranked = sums_before(digest, ["proportion"], "_b", [F.col("_h"), F.col("id"), F.col("draw")], ["one"])
    rows = ranked.select("proportion", "draw", "id", "label", F.col("one_before").alias("rank")).unionByName(
        draws.where("label = 1").withColumn("rank", F.lit(None).cast("bigint")))
    sets = F.broadcast(spark.createDataFrame(plan, "proportion double, ratio double, copies int, negatives bigint, n_val bigint"))
    train = rows.join(sets, "proportion").where(F.col("rank").isNull() | (F.col("rank") < F.col("negatives")))
    train = train.withColumn("copy", F.explode(F.sequence(F.lit(1), F.when(F.col("rank").isNull(), F.col("copies")).otherwise(1))))
    copy_no = F.row_number().over(Window.partitionBy("proportion", "ratio", "id").orderBy("draw", "copy")).cast("bigint")
    train = train.select("proportion", "ratio", F.lit("train").alias("split"), "id", copy_no.alias("copy_no"), "label")

    held_out = sm.random_split(labelled).where((F.col("part") == "test") & (unit_hash("valtest", "id") < 0.5)).select("id", "label").cache()
    m, most = held_out.count(), max(x[-1] for x in plan)
    once = sm.hash_positions(held_out, "valsample").select("id", "label", F.lit(0).cast("bigint").alias("copy_no"), "pos", F.lit(True).alias("fits"))
    again = sm.positional_draws(spark, held_out, most if most > m else 0, "valdraw", pool_size=m).join(held_out, "id")
    val = once.unionByName(again.select("id", "label", F.col("draw").alias("copy_no"), F.col("draw").alias("pos"), F.lit(False).alias("fits")))
    val = val.join(sets, (F.col("pos") < F.col("n_val")) & (F.col("fits") == (F.col("n_val") <= m)))
    return train.unionByName(val.select("proportion", "ratio", F.lit("val").alias("split"), "id", "copy_no", "label"))


def materialize_experiment_sets(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Rows and positives of every stored (proportion, ratio, split) set."""
    store = store or job_dir(spark, "materialize_experiment_sets")
    path = f"{store}/sets"
    write_experiment_sets(spark, data_dir, path)
    return (spark.read.parquet(path).groupBy("proportion", "ratio", "split")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.sum("label").cast("bigint").alias("positives")))


def write_experiment_sets(spark: SparkSession, data_dir: str, path: str, mode: str = "errorifexists") -> None:
    """Write all sets partitioned by proportion, ratio and split; unless told otherwise,
    fails if the path exists."""
    labelled = distinct_comments(spark, data_dir).select("id", lb.binary_label("target").alias("label")).cache()
    experiment_sets(spark, labelled).write.mode(mode).partitionBy("proportion", "ratio", "split").parquet(path)


def load_pair(spark: SparkSession, path: str, proportion: float, ratio: float | None) -> tuple[DataFrame, DataFrame]:
    """One stored train and validation pair, read alone by partition pruning."""
    df = spark.read.parquet(path).where(F.col("proportion") == proportion)
    df = df.where(F.col("ratio").isNull()) if ratio is None else df.where(F.col("ratio") == ratio)
    return df.where("split = 'train'"), df.where("split = 'val'")


def encode_models(spark: SparkSession, data_dir: str, rows: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """(``rows`` with seq, embedding table) for rows of (model, split, id, copy_no, label).

    Each model knows the most frequent terms of its own training rows. A term's
    vector is the same for all models, so they share one table of vectors.
    """
    tokens = tokens_of(distinct_comments(spark, data_dir), stop_word_list(spark, data_dir)).cache()
    used = rows.groupBy("model", "id").agg(F.count_if(F.col("split") == "train").alias("copies"))
    terms = used.join(tokens, "id").select("model", "id", "copies", F.posexplode("tokens").alias("pos", "term")).cache()
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("n"), "term"))
    known = (terms.where("copies > 0").groupBy("model", "term").agg(F.sum("copies").alias("n"))
             .withColumn("rank", rank).where(F.col("rank") <= VOCAB_SIZE).select("model", "term").cache())
    # One row per term of any vocabulary, so this window's single partition is bounded.
    index = known.select("term").distinct().withColumn("idx", (F.row_number().over(Window.orderBy("term")) + 1).cast("int"))
    index = stored(spark.createDataFrame([(UNK, 0), (PAD, 1)], "term string, idx int").unionByName(index), "sequence_terms")
    emb = embedding_matrix(embeddings_for(index, read_table(spark, data_dir, "word_vectors")))
    found = terms.join(known.join(index, "term"), ["model", "term"], "left")
    seqs = found.groupBy("model", "id").agg(F.sort_array(F.collect_list(F.struct("pos", F.coalesce("idx", F.lit(0)).alias("i")))).alias("_s"))
    encoded = rows.join(seqs, ["model", "id"]).select(*rows.columns, F.transform("_s", lambda s: s["i"]).alias("seq"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))  # scoring is much work for few bytes
    return stored(encoded.repartition(parts, "model", "id"), "sequences"), emb


def model_batches(rows: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Each model's training rows with batch and full, by length, as ``bucket_batches`` does for one model."""
    keyed = rows.where("split = 'train'").select("model", "id", "copy_no", "label", "seq", F.size("seq").alias("length"), F.lit(1).alias("one"))
    keyed = keyed.withColumn("_h", hash_hex("batch", "id"))
    keyed = keyed.withColumn("_b", F.col("length").cast("bigint") * 256 + F.conv(F.substring("_h", 1, 2), 16, 10).cast("bigint"))
    ranked = sums_before(keyed, ["model"], "_b", [F.col("length"), F.col("_h"), F.col("id"), F.col("copy_no")], ["one"])
    sizes = keyed.groupBy("model").agg(F.count("*").alias("rows"))
    batch = F.floor(F.col("one_before") / batch_size)
    return ranked.join(sizes, "model").select("model", "label", "seq", batch.alias("batch"), (batch < F.floor(F.col("rows") / batch_size)).alias("full"))


def train_and_predict(spark: SparkSession, rows: DataFrame, emb: np.ndarray, store: str, epochs: int,
                      optimizers: dict[str, tuple[str, float]]) -> DataFrame:
    """Train all models and return the stored predictions of their other rows after each epoch."""
    held_out = rows.where("split != 'train'").select("model", "id", "copy_no", "label", "seq")

    def predict(epoch: int, weights: dict[str, np.ndarray]) -> None:
        score_sequences(spark, held_out, weights, emb).write.mode("overwrite").parquet(f"{store}/predictions/epoch={epoch}")
    train_epochs(spark, model_batches(rows), emb, store, epochs, optimizers=optimizers, on_epoch=predict)
    return spark.read.parquet(f"{store}/predictions").withColumn("epoch", F.col("epoch").cast("int"))


def prediction_metrics(predictions: DataFrame, group: list[str]) -> DataFrame:
    """Mean log loss and the metrics of each class, as fractions, of stored predictions."""
    chance = F.when(F.col("label") == 1, F.col("prob_toxic")).otherwise(1 - F.col("prob_toxic"))
    loss = predictions.groupBy(*group).agg(F.avg(-F.log(F.least(F.greatest(chance, F.lit(1e-7)), F.lit(1 - 1e-7)))).alias("loss"))
    report = mt.per_class_report(mt.confusion_counts(predictions, group, y="label"), group, None).withColumnRenamed("auc_roc", "auc")
    return loss.join(report, group).select(*group, "loss", *[(F.col(c) / 100).alias(c) for c in METRICS])


METRICS = ("target_f1", "target_precision", "target_recall", "nontarget_f1", "nontarget_precision", "nontarget_recall", "accuracy", "auc")


def sequence_model_sweep(spark: SparkSession, data_dir: str, store: str | None = None, epochs: int = EPOCHS) -> DataFrame:
    """Train the recurrent classifier on every (proportion, ratio) set and
    report validation metrics per epoch.

    All sets train in the same jobs. Sets, weights, predictions and logs are
    stored, the metrics are computed from the stored predictions, and a
    rerun resumes after the last complete epoch."""
    store = store or job_dir(spark, "sequence_model_sweep")
    if not path_exists(spark, f"{store}/sets/_SUCCESS"):
        write_experiment_sets(spark, data_dir, f"{store}/sets", "overwrite")
    name = F.concat_ws("_", F.col("proportion").cast("string"), F.coalesce(F.col("ratio").cast("string"), F.lit("control"))).alias("model")
    sets = spark.read.parquet(f"{store}/sets").select(name, "proportion", "ratio", "split", "id", "copy_no", "label")
    sizes = sets.groupBy("model", "proportion", "ratio").agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                                             F.count_if(F.col("split") == "val").alias("n_val")).cache()
    rows, emb = encode_models(spark, data_dir, sets.drop("proportion", "ratio"))
    optimizers = {r.model: ("adam", LEARNING_RATE) for r in sizes.collect()}
    metrics = prediction_metrics(train_and_predict(spark, rows, emb, store, epochs, optimizers), ["model", "epoch"])
    return sizes.join(metrics, "model").select("proportion", "ratio", "epoch", "n_train", "n_val", "loss", *METRICS)


def sequence_optimizer_comparison(spark: SparkSession, data_dir: str, store: str | None = None, epochs: int = EPOCHS,
                                  proportion: float = 0.4, ratio: float = 0.6, lr: float = 0.001) -> DataFrame:
    """Train one model with each optimizer and report how each does on the untouched test rows.

    Weights are saved and all test rows predicted after each epoch; the metrics
    are those of the last one."""
    store = store or job_dir(spark, "sequence_optimizer_comparison")
    labelled = distinct_comments(spark, data_dir).select("id", lb.binary_label("target").alias("label")).cache()
    train = experiment_sets(spark, labelled, (proportion,)).where((F.col("ratio") == ratio) & (F.col("split") == "train"))
    test = sm.train_val_test(spark, labelled.select("id"), proportion).where("set_name = 'test'").join(labelled, "id")
    rows = train.select("split", "id", "copy_no", "label").unionByName(test.select(F.lit("test").alias("split"), "id", "copy_no", "label"))
    rows = stored(rows, "optimizer_rows")
    n_train, n_test = rows.agg(F.count_if(F.col("split") == "train"), F.count_if(F.col("split") == "test")).first()
    encoded, emb = encode_models(spark, data_dir, rows.withColumn("model", F.lit("one")))
    encoded = encoded.withColumn("model", F.explode(F.array(*map(F.lit, rnn.OPTIMIZERS))))
    predictions = train_and_predict(spark, encoded, emb, store, epochs, {o: (o, lr) for o in rnn.OPTIMIZERS})
    metrics = prediction_metrics(predictions.where(F.col("epoch") == epochs), ["model"])
    return metrics.select(F.col("model").alias("optimizer"), F.lit(n_train).cast("bigint").alias("n_train"),
                          F.lit(n_test).cast("bigint").alias("n_test"), "loss", *METRICS)


# SQL statements of the same results.
def _seq_sql() -> str:
    from toxlens.plans.text import SEQUENCE_TOKENS_SQL
    return SEQUENCE_TOKENS_SQL


_VOCAB_CTES = f"""st AS ({_seq_sql()}),
cnt AS (SELECT term, count(*) AS count FROM (SELECT unnest(tokens) AS term FROM st) GROUP BY term),
rk AS (SELECT term, count, row_number() OVER (ORDER BY count DESC, term) AS r FROM cnt),
vocab AS (SELECT '<unk>' AS term, 0 AS idx, CAST(NULL AS BIGINT) AS count
          UNION ALL SELECT '<pad>', 1, NULL
          UNION ALL SELECT term, CAST(r + 1 AS INTEGER), count FROM rk WHERE r <= {VOCAB_SIZE}),
ex AS (SELECT id, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS pos FROM st),
enc AS (SELECT id, list(coalesce(v.idx, 0) ORDER BY pos) AS seq FROM ex LEFT JOIN vocab v USING (term) GROUP BY id),
encl AS (SELECT id, seq, CAST(len(seq) AS INTEGER) AS length FROM enc)"""

TOP_K_VOCABULARY_SQL = f"WITH {_VOCAB_CTES} SELECT term, CAST(idx AS INTEGER) AS idx, count FROM vocab"

ENCODE_SEQUENCES_SQL = f"WITH {_VOCAB_CTES} SELECT id, seq, length FROM encl"

PAD_SEQUENCES_SQL = f"""WITH {_VOCAB_CTES}, m AS (SELECT max(length) AS longest FROM encl)
SELECT id, 'longest' AS mode, list_concat(seq, list_transform(range(longest - length), lambda x: 1)) AS padded, length
FROM encl, m
UNION ALL
SELECT id, 'fixed', CASE WHEN length >= {FIXED_LENGTH} THEN list_slice(seq, length - {FIXED_LENGTH} + 1, length)
  ELSE list_concat(list_transform(range({FIXED_LENGTH} - length), lambda x: 0), seq) END, length FROM encl"""

ENCODE_LABELS_SQL = """WITH c AS (SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id) = 1),
b AS (SELECT id, CASE WHEN target > 0.8 THEN 'super toxic' WHEN target > 0.5 THEN 'toxic' ELSE 'not toxic' END AS cat
      FROM c),
k AS (SELECT cat, CAST(row_number() OVER (ORDER BY cat) - 1 AS INTEGER) AS class_idx FROM (SELECT DISTINCT cat FROM b)),
n AS (SELECT count(*) AS n FROM k)
SELECT id, cat, class_idx, list_transform(range(n), lambda i: CASE WHEN i = class_idx THEN 1 ELSE 0 END) AS one_hot
FROM b JOIN k USING (cat), n"""

LENGTH_BUCKET_BATCHES_SQL = f"""WITH {_VOCAB_CTES},
r AS (SELECT id, length, row_number() OVER (ORDER BY length, md5('batch:1008:' || CAST(id AS VARCHAR)), id) - 1 AS r,
      count(*) OVER () AS n FROM encl)
SELECT id, length, CAST(r // {BATCH_SIZE} AS BIGINT) AS batch, r // {BATCH_SIZE} < n // {BATCH_SIZE} AS full FROM r"""
