"""Toxicity scores from a sparse logistic regression over hashed word pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toxlens.llm.samples import labelled_sample
from toxlens.operators.components import stored
from toxlens.llm.words import BASE, WordHasher, mixed, text_blocks, texts_of

BITS, BLOCK = 20, 1 << 15
ALPHA, BETA, L1, L2 = 0.1, 1.0, 1.0, 1.0
#: ASCII letters in lower case, digits and all other bytes as they are, the rest as spaces.
FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def features(hasher: WordHasher, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hashed feature, text number) for each word, word pair and pair with a word between."""
    words, counts = hasher([t.translate(FOLD) for t in texts])
    text = np.repeat(np.arange(len(texts)), counts)
    found, where = [words], [text]
    for gap in (1, 2):
        inside = text[gap:] == text[:-gap]
        found.append((words[:-gap] * np.uint64(BASE + 2 * gap) + words[gap:])[inside])
        where.append(text[gap:][inside])
    return (mixed(np.concatenate(found)) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(where)


def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights for gradient sums z and squared sums n: zero where |z| stays within the L1 bound."""
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def probability(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_toxicity(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                 max_rows: int = 20_000, shard_rows: int = 2_500, rounds: int = 4) -> np.ndarray:
    """Weights of the hashed features, the last one being the intercept.

    Follows the regularised leader for each coordinate: frequent features take
    smaller steps, and rare or uninformative ones stay exactly zero. Each round,
    every shard of about ``shard_rows`` rows continues from the common state. The
    changes of a feature are averaged over the shards that have it, and travel as packed blocks. At most about ``max_rows`` labelled rows are used. Rows with a null label teach nothing, a null text has no words, and
    without any rows all weights are zero.
    """
    rows = labelled.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    rows = labelled_sample(rows.where(F.col("label").isNotNull()), "id", max_rows)
    shards = max(1, min(max_rows, rows.count()) // shard_rows)
    rows = stored(rows.repartition(shards, F.pmod(F.xxhash64("id"), F.lit(shards)))
                  .sortWithinPartitions(F.xxhash64("id", F.lit("order")), "id"), "toxicity_rows")
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    for _ in range(rounds):
        state = labelled.sparkSession.sparkContext.broadcast((z, n))

        def train(batches, state=state):
            (z, n), hasher = (x.copy() for x in state.value), WordHasher()
            for batch in batches:
                for block in text_blocks(batch):
                    found, where = features(hasher, texts_of(block))
                    order = np.argsort(where, kind="stable")
                    edges = np.searchsorted(where[order], np.arange(len(block) + 1))
                    for i, label in enumerate(block.column("label").to_pylist()):
                        at = np.append(np.unique(found[order[edges[i]:edges[i + 1]]]), size - 1)
                        w = weights(z[at], n[at])
                        g = probability(w.sum()) - label
                        z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
                        n[at] += g * g
            change = np.stack([z - state.value[0], n - state.value[1]]).astype(np.float32)
            for start in range(0, size, BLOCK):
                yield pa.RecordBatch.from_pydict({"start": [start], "change": [change[:, start:start + BLOCK].tobytes()]})

        def merge(batches):
            def merged():
                return pa.RecordBatch.from_pydict({"start": [start], "change": [(total / np.maximum(shards, 1)).tobytes()]})

            start, total, shards = None, None, None
            for batch in batches:
                for row in batch.to_pylist():
                    change = np.frombuffer(row["change"], np.float32).reshape(2, -1)
                    if row["start"] != start:
                        if start is not None:
                            yield merged()
                        start, total, shards = row["start"], np.zeros(change.shape), np.zeros(change.shape[1])
                    total += change
                    shards += change[1] > 0
            if start is not None:
                yield merged()

        parts = rows.select("text", "label").mapInArrow(train, "start long, change binary")
        for row in parts.repartition(F.col("start")).sortWithinPartitions("start").mapInArrow(merge, parts.schema).toLocalIterator():
            change = np.frombuffer(row.change).reshape(2, -1)
            z[row.start:row.start + BLOCK] += change[0]
            n[row.start:row.start + BLOCK] += change[1]
        state.unpersist()
    return weights(z, n)


def score_toxicity(docs: DataFrame, model: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id and ``score``, the probability of label 1, of every whole text.

    A null text, or one without words, gets the intercept's probability.
    """
    used = np.flatnonzero(model[:-1])
    compact = docs.sparkSession.sparkContext.broadcast((used, model[used], model[-1]))
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def score(batches):
        used, values, intercept = compact.value
        dense, hasher = np.zeros(1 << BITS), WordHasher()
        dense[used] = values
        for batch in batches:
            for block in text_blocks(batch):
                found, where = features(hasher, texts_of(block))
                hit = dense[found] != 0
                once = np.unique(where[hit] << BITS | found[hit])
                total = np.bincount(once >> BITS, dense[once & ((1 << BITS) - 1)], len(block)) + intercept
                yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(probability(total))], ["id", "score"])

    return docs.mapInArrow(score, T.StructType([docs.schema["id"], T.StructField("score", T.DoubleType())])
                           ).withColumnRenamed("id", doc_id)
