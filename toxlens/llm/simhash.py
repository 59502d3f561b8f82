"""Near-duplicate texts by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toxlens.llm.components import local_roots
from toxlens.llm.grouped import whole_groups
from toxlens.llm.words import text_blocks, texts_of
from toxlens.operators.components import connected_components, stored

SEED = 42
SEGMENTS = 16
#: Cells with more fingerprints than this are searched by shared neighbours, not pair by pair.
PAIRWISE = 64
CHUNK = 200_000


def fingerprint(text: bytes, size: int) -> int:
    """64 bits, each set if more than half the hashes of the text's word runs have it."""
    words = text.lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else [b" ".join(words)]
    count = max(1, len(words) - size + 1)
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), ">u8", count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 4096):
        part = hashes[start:start + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > count).view(">u8")[0])


def fingerprints(docs: DataFrame, size: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc`` and ``mark``, the SimHash of each text over runs of ``size`` words, as a signed long.

    A-Z count as lower case, and words are runs of characters other than ASCII
    white space. A shorter text is one run; one without words, or null, gets 0.
    """
    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))

    def mark(batches):
        for batch in batches:
            for block in text_blocks(batch):
                marks = np.array([fingerprint(t, size) for t in texts_of(block)], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([block.column("doc"), pa.array(marks)], ["doc", "mark"])

    return docs.mapInArrow(mark, T.StructType([docs.schema["doc"], T.StructField("mark", T.LongType())]))


def segment_counts(mark: Column) -> Column:
    """The set bits of each 4-bit segment, itself in 4 bits: a point with 16 coordinates."""
    every_fourth = F.lit(0x1111111111111111)
    return sum((F.shiftrightunsigned(mark, k).bitwiseAND(every_fourth) for k in range(1, 4)), mark.bitwiseAND(every_fourth))


def cells_near(point: Column) -> Column:
    """The point and all points one step away along one coordinate."""
    steps = []
    for k in range(SEGMENTS):
        value, step = F.shiftrightunsigned(point, 4 * k).bitwiseAND(15), F.shiftleft(F.lit(1).cast("long"), 4 * k)
        steps += [F.when(value < 4, point + step), F.when(value > 0, point - step)]
    return F.array_compact(F.array(point, *steps))


def close_pairs(cell: np.ndarray, mark: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of links between marks of one cell at most two bits apart, enough to join each group.

    ``cell`` is sorted. Small cells are compared pair by pair. In a large one,
    two marks are at most two bits apart exactly if they share a neighbour at
    most one bit from both, so sorting all neighbours links them in linear time.
    """
    starts = np.flatnonzero(np.diff(cell, prepend=~cell[:1]))
    sizes = np.diff(np.append(starts, len(cell)))
    small = np.repeat(sizes <= PAIRWISE, sizes)
    a, b = [], []
    for gap in range(1, min(int(sizes.max()), PAIRWISE)):
        left = np.flatnonzero((cell[gap:] == cell[:-gap]) & small[gap:])
        if not len(left):
            break
        left = left[np.bitwise_count(mark[left] ^ mark[left + gap]) <= 2]
        a.append(left)
        b.append(left + gap)
    flips = np.append(np.uint64(0), np.uint64(1) << np.arange(64, dtype=np.uint64))
    for start, size in zip(starts[sizes > PAIRWISE], sizes[sizes > PAIRWISE]):
        own = mark[start:start + size]
        slices = -(-int(size) * 65 // 4_000_000)
        for part in range(slices):
            near, who = [], []
            for flip in flips:
                points = own ^ flip
                take = np.flatnonzero(points % np.uint64(slices) == part)
                near.append(points[take])
                who.append(take)
            near, who = np.concatenate(near), np.concatenate(who)
            order = np.argsort(near)
            near, who = near[order], who[order] + start
            same = np.flatnonzero(near[1:] == near[:-1])
            a.append(who[same])
            b.append(who[same + 1])
    return (np.concatenate(a), np.concatenate(b)) if a else (np.empty(0, int), np.empty(0, int))


def links_in_cells(batches):
    """Link each mark to the smallest one joined to it in the cells seen together; whole cells at a time."""
    for table in whole_groups(batches, ["cell"], CHUNK):
        cell, mark = (table.column(i).to_numpy().view(np.uint64) for i in range(2))
        a, b = close_pairs(cell, mark)
        marks, node = np.unique(mark, return_inverse=True)
        root = local_roots(len(marks), node[a], node[b])
        moved = root != np.arange(len(marks))
        yield pa.RecordBatch.from_arrays(
            [pa.array(marks[moved].view(np.int64)), pa.array(marks[root[moved]].view(np.int64))], ["a", "b"])


def simhash_groups(docs: DataFrame, size: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most two differing bits.

    Returns the id, ``mark`` (the fingerprint) and ``group`` (smallest id in the
    group, itself included) for every row. Texts without words share the
    fingerprint zero and are linked like any other.

    Equal fingerprints are one point from here on, however many texts share
    it. The bits set in each 4-bit segment place a fingerprint on a grid, where
    the Manhattan distance never exceeds the number of differing bits. Two
    points at most two steps apart meet in a cell at most one step from both, so
    every fingerprint enters its own cell and the adjacent ones, and the links
    of each cell are verified on all 64 bits. A cell holds distinct
    fingerprints only, as 8-byte numbers, and passes on one link for each of
    them at most.

    Null ids take no part in choosing the smallest id.
    """
    marks = stored(fingerprints(docs, size, doc_id, text), "fingerprints")
    points = marks.groupBy("mark").agg(F.min("doc").alias("first"))
    cells = points.select(F.explode(cells_near(segment_counts(F.col("mark")))).alias("cell"), "mark")
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(links_in_cells, "a long, b long")
    roots = connected_components(links)
    rooted = points.join(roots, F.col("mark") == F.col("node"), "left").select(
        "mark", "first", F.coalesce("root", "mark").alias("root"))
    rooted = stored(rooted, "fingerprint_roots")
    first = rooted.groupBy("root").agg(F.min("first").alias("group"))
    grouped = stored(rooted.join(first, "root").select(F.col("mark").alias("point"), "group"), "fingerprint_groups")
    return marks.join(grouped, F.col("mark") == F.col("point")).select(F.col("doc").alias(doc_id), "mark", "group")


def keep_one_of_each_group(docs: DataFrame, size: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the row with the smallest id of each SimHash group, with all columns.

    The list of rows to drop grows with the corpus, so it is never broadcast.
    """
    groups = simhash_groups(docs, size, doc_id, text)
    drop = groups.where(F.col(doc_id) != F.col("group")).select(F.col(doc_id).alias("drop_id")).hint("merge")
    kept = docs.select(F.struct("*").alias("doc")).join(drop, F.col(f"doc.{doc_id}") == F.col("drop_id"), "left_anti")
    return kept.select("doc.*")
