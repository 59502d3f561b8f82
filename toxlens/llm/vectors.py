"""Near-duplicate embeddings by cross-polytope hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toxlens.llm.components import local_roots
from toxlens.llm.grouped import group_starts, whole_groups
from toxlens.operators.components import connected_components, stored

#: Hash tables, and the coordinates per rotation that probes may use.
TABLES, NEAREST = 4, 3
#: Probes of a table: the rank of the axis taken in its first and second rotation.
PROBES = [(0, 0), (1, 0), (2, 0), (0, 1), (0, 2)]
#: Vectors of one bucket that a task compares with each other at most, before the bucket is split.
BUCKET = 4096


def rotated(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform: close to a random rotation."""
    n, d = x.shape
    for flips in signs:
        x, half = x * flips, 1
        while half < d:
            pairs = x.reshape(n, -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, d)
            half *= 2
    return x


def nearest_axes(x: np.ndarray) -> np.ndarray:
    """The signed axes closest to each row, best first."""
    axis = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :NEAREST]
    return 2 * axis + (np.take_along_axis(x, axis, 1) > 0)


def bucket_codes(x: np.ndarray, seed: int = 11) -> np.ndarray:
    """The buckets of each row, table by table: two rotations each, with probes next to the best axes."""
    rng = np.random.default_rng(seed)
    size = max(4, 1 << (x.shape[1] - 1).bit_length())
    padded = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    codes = []
    for table in range(TABLES):
        first, second = (nearest_axes(rotated(padded, rng.choice([-1.0, 1.0], (3, size)))) for _ in range(2))
        prefix = (x.shape[1] << 8 | table) << 40
        codes += [prefix | first[:, a] << 20 | second[:, b] for a, b in PROBES]
    return np.stack(codes, 1)


def unit_rows(column: pa.Array, size: int) -> np.ndarray:
    x = column.flatten().to_numpy().astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def with_codes(batches):
    """Add the bucket codes to batches of usable vectors, which may differ in length."""
    for batch in batches:
        lengths = batch.column("vector").value_lengths().to_numpy()
        for size in np.unique(lengths):
            part = batch.take(pa.array(np.flatnonzero(lengths == size)))
            codes = bucket_codes(unit_rows(part.column("vector"), int(size)))
            ends = np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.ListArray.from_arrays(ends, codes.ravel())], [*part.schema.names, "codes"])


def links_in_bucket(bucket: int, x: np.ndarray, codes: np.ndarray, copies: np.ndarray, left: np.ndarray,
                    right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """(root of each member, links of each member that no smaller bucket finds)."""
    links, a, b = np.zeros(len(x), np.int64), [left[:0]], [left[:0]]
    for start in range(0, len(left), 256):
        rows = left[start:start + 256]
        i, j = np.nonzero(x[rows] @ x[right].T >= threshold)
        i, j = rows[i], right[j]
        if left is right:
            i, j = i[i < j], j[i < j]
        a.append(i)
        b.append(j)
        for s in range(0, len(i), 20_000):
            p, q = i[s:s + 20_000], j[s:s + 20_000]
            shape = (len(p), TABLES, len(PROBES))
            mine, theirs = codes[p].reshape(*shape, 1), codes[q].reshape(*shape[:2], 1, shape[2])
            lowest = np.where(mine == theirs, mine, np.iinfo(np.int64).max).min(axis=(1, 2, 3))
            new = lowest == bucket
            links += np.bincount(p[new], copies[q[new]], len(x)).astype(np.int64)
            links += np.bincount(q[new], copies[p[new]], len(x)).astype(np.int64)
    return local_roots(len(x), np.concatenate(a), np.concatenate(b)), links


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, vec_id: str = "vec_id",
                           embedding: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group what links reach.

    Returns the id, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable, itself included) and ``kept`` (whether that is the
    row's own id) for every row. A row whose vector is null, empty, zero or
    holds null or non-finite numbers, or whose id is null, links with nothing.
    Vectors of different lengths don't link.

    Equal vectors are one point that counts its copies. Each point is hashed by
    the signed axes nearest to it after fast random rotations, into several
    tables, and also enters the buckets of its next-best axes. At a cosine of
    exactly 0.9 over 64 dimensions 99.9 % of pairs share a bucket, and closer
    pairs more often. Candidates are verified in double precision inside the
    task; a pair counts only in the smallest bucket that both share. A large
    bucket is split into parts that are compared two by two, so no task holds
    all of a hot group, and every group passes on one link per point.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).alias("vector"))
    number = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    usable = F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", number) & F.exists("vector", lambda v: v != 0)
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    points = rows.where("usable").groupBy("vector").agg(F.min("id").alias("point"), F.count("*").alias("copies"))
    coded = stored(points.mapInArrow(with_codes, T.StructType(
        [*points.schema, T.StructField("codes", T.ArrayType(T.LongType()))])), "vector_codes")

    probes = coded.select("*", F.explode(F.array_distinct("codes")).alias("bucket"))
    sizes = probes.groupBy("bucket").count().where(F.col("count") > BUCKET)
    split = stored(sizes.select(F.col("bucket").alias("large"), F.ceil(2 * F.col("count") / BUCKET).alias("parts")), "large_buckets")
    own = F.coalesce(F.pmod(F.xxhash64("point"), "parts"), F.lit(0))
    probes = (probes.join(split, F.col("bucket") == F.col("large"), "left").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("parts") - 1, F.lit(0))))))
    probes = probes.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                           "own", "point", "copies", "vector", "codes")
    keys = ["bucket", "low", "high"]

    def links(batches):
        for table in whole_groups(batches, keys, 20_000):
            starts = group_starts(table, keys)
            for start, stop in zip(starts, [*starts[1:], len(table)]):
                group = table.slice(start, stop - start).combine_chunks()
                bucket, low, high = (group.column(k)[0].as_py() for k in keys)
                if len(group) < 2:
                    continue
                part = group.column("own").to_numpy()
                left = np.flatnonzero(part == low)
                right = left if low == high else np.flatnonzero(part == high)
                x = unit_rows(group.column("vector").combine_chunks(), bucket >> 48)
                codes = group.column("codes").combine_chunks().flatten().to_numpy().reshape(len(group), -1)
                root, n = links_in_bucket(bucket, x, codes, group.column("copies").to_numpy(), left, right, threshold)
                linked = np.flatnonzero((n > 0) | (root != np.arange(len(root))))
                if len(linked):
                    ids = group.column("point").combine_chunks()
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(linked)), ids.take(pa.array(root[linked])), pa.array(n[linked])], ["a", "b", "n"])

    id_type = rows.schema["id"].dataType
    found = stored(probes.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(links, T.StructType(
        [T.StructField("a", id_type), T.StructField("b", id_type), T.StructField("n", T.LongType())])), "vector_links")
    counts = found.groupBy(F.col("a").alias("counted")).agg(F.sum("n").alias("n"))
    roots = connected_components(found.select("a", "b"))
    judged = (coded.select("vector", "point", "copies")
              .join(counts, F.col("point") == F.col("counted"), "left").join(roots, F.col("point") == F.col("node"), "left")
              .select(F.col("vector").alias("same"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("root", "point").alias("root")))
    judged = stored(judged, "vector_groups")
    joined = rows.join(judged, F.col("usable") & (F.col("vector") == F.col("same")), "left")
    component = F.coalesce("root", "id")
    return joined.select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
