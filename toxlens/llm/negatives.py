"""Hard negatives: rows of other labels that score just below an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toxlens.operators.components import stored

ANCHORS_PER_BLOCK, ROWS_PER_BLOCK, ANCHORS_AT_ONCE = 16_384, 4_096, 256
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def vectors_of(rows: pa.Table, scale: int) -> np.ndarray:
    """The vectors of equal length as whole numbers, held in doubles."""
    flat = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(scale * flat).reshape(len(rows), -1)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact whole-number products of each row of ``a`` with each of ``b``; beyond a long's range, the end of that range."""
    peak = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    if peak * peak * a.shape[1] < 1 << 53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, LOWEST + 1, HIGHEST).astype(np.int64)


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Row and column numbers of each row's ``k`` highest allowed scores; the first column wins a tie."""
    held, row = np.where(allowed, scores, LOWEST), np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        column = held.argmax(axis=1)
        found = held[row, column] > LOWEST
        yield np.stack([row[found], column[found]])
        held[row, column] = LOWEST


def in_window(score, positive, low: int, high: int):
    """Whether a score lies between ``low`` and ``high`` percent of a positive's score."""
    return (-(-positive * low // 100) <= score) & (score <= positive * high // 100)


def candidates(anchors: DataFrame, rows: DataFrame, n_rows: int, n_anchors: int, scale: int, chosen) -> DataFrame:
    """The pairs of an anchor and a row that ``chosen`` takes from a block of scores, as (anchor, id, score).

    Blocks of anchors meet blocks of rows, so each pair is scored in one task and
    no task holds more than two blocks. ``chosen`` gets the anchors, the labels of
    both sides, the scores, and whether a row is the anchor itself; rows come in order of their id.
    """
    blocks, slices = -(-n_anchors // ANCHORS_PER_BLOCK) or 1, -(-n_rows // ROWS_PER_BLOCK) or 1

    def dealt(df: DataFrame, parts: int, own: str, copies: int, other: str) -> DataFrame:
        nth = F.pmod(F.xxhash64("id", F.lit(own)), F.lit(parts)).cast("int")
        renewed = [F.col(c).alias(c) for c in df.columns]  # both sides come from one table
        return df.select(*renewed, F.size("vector").alias("width"), nth.alias(own), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    def score(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.empty((3, 0), np.int64)]
        if len(anchors) and len(rows):
            rows = rows.sort_by("id")
            ids, labels, vectors = rows.column("id").to_numpy(), rows.column("label").to_numpy(), vectors_of(rows, scale)
            for start in range(0, len(anchors), ANCHORS_AT_ONCE):
                some = anchors.slice(start, ANCHORS_AT_ONCE).combine_chunks()
                own = some.column("id").to_numpy()
                scores = inner_products(vectors_of(some, scale), vectors)
                pairs = np.concatenate([np.empty((2, 0), np.int64), *chosen(
                    some, scores, some.column("label").to_numpy()[:, None] == labels, own[:, None] == ids)], axis=1)
                a, b = np.unique(pairs, axis=1).astype(np.int64)
                found.append(np.stack([own[a], ids[b], scores[a, b]]))
        return pa.table(dict(zip(("anchor", "id", "score"), np.concatenate(found, axis=1))))

    keys = ["width", "block", "slice"]
    left = dealt(anchors, blocks, "block", slices, "slice").groupBy(*keys)
    right = dealt(rows, slices, "slice", blocks, "block").groupBy(*keys)
    return left.cogroup(right).applyInArrow(score, "anchor long, id long, score long")


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, row_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and positive, the best-scoring rows of other labels in a window below the positive.

    A score is the inner product of two vectors whose components are multiplied
    by ``scale`` and rounded down. Higher scores come first, ties by smaller id. An anchor's positives are
    its first ``positives`` other rows of the same label. For each, the first
    ``negatives`` rows of other labels are returned that score from ``low`` to ``high``
    percent of the positive. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    All pairs are scored block by block: once for the positives, once for the
    negatives inside their windows. A block passes on only what can still be
    among the first few. The scores then are sorted by anchor, falling score
    and id, and a stream over them opens a window at each positive and hands
    out the negatives that follow, holding a few open windows at a time.

    Rows with a null id, label or vector, or with a component that is null or not
    finite, take no part. Of rows that share an id, the one with the lowest label and vector
    counts. Vectors of different lengths are not compared.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(row_id).cast("long").alias("id"), F.struct(F.col(label).alias("label"), F.col(vector).alias("vector"), is_anchor.alias("is_anchor")).alias("row"))
    usable = stored(usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "labelled_vectors")
    n_rows, n_anchors = usable.agg(F.count("*"), F.count_if("is_anchor")).first()
    anchors, everyone = usable.where("is_anchor").drop("is_anchor"), usable.drop("is_anchor")

    same = candidates(anchors, everyone, n_rows, n_anchors, scale,
                      lambda _, scores, alike, itself: best(scores, alike & ~itself, positives))
    first = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    same = stored(same.withColumn("nth", first).where(F.col("nth") <= positives).drop("nth"), "positives")
    scores = same.groupBy(F.col("anchor").alias("id")).agg(F.array_sort(F.collect_set("score")).alias("scores"))

    def below(some: pa.Table, scores: np.ndarray, alike: np.ndarray, itself: np.ndarray):
        own = some.column("scores").to_pylist()
        for k in range(positives):
            known = np.array([len(s) > k for s in own])
            limit = np.array([s[k] if len(s) > k else 0 for s in own])[:, None]
            yield from best(scores, known[:, None] & ~alike & in_window(scores, limit, low, high), negatives)

    other = candidates(anchors.join(scores, "id"), everyone, n_rows, n_anchors, scale, below)
    key = F.struct("anchor", (-F.col("score")).alias("falling"), "is_negative", "id")
    both = same.withColumn("is_negative", F.lit(False)).unionByName(other.withColumn("is_negative", F.lit(True)))

    def hand_out(batches):
        anchor, windows = None, []
        for batch in batches:
            out = []
            for key in batch.column("key").to_pylist():
                score = -key["falling"]
                if key["anchor"] != anchor:
                    anchor, windows = key["anchor"], []
                if not key["is_negative"]:
                    windows.append([key["id"], score, 0])
                    continue
                for window in windows:
                    if window[2] < negatives and in_window(score, window[1], low, high):
                        window[2] += 1
                        out.append((anchor, window[0], window[2], key["id"], window[1], score))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, [pa.int64(), pa.int64(), pa.int32(), *[pa.int64()] * 3])],
                ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return both.select(key.alias("key")).repartition(F.col("key.anchor")).sortWithinPartitions("key").mapInArrow(
        hand_out, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
