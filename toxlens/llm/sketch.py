"""A count-min sketch whose counters stop at two, as bit planes.

To tell whether a value occurs again, counts of none, one and several are
enough, so a counter takes two bits. Merging sketches of several partitions
is a few bitwise operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 2
MIN_BITS, MAX_BITS = 1 << 16, 1 << 29
BLOCK = 1 << 20


def cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The counter of each hash in one row of the sketch."""
    width = bits // ROWS
    half = (hashes >> np.uint64(32 * row)) & np.uint64(0xFFFFFFFF)
    return ((half * np.uint64(width)) >> np.uint64(32)).astype(np.uint32) + np.uint32(row * width)


def raise_counts(once: np.ndarray, twice: np.ndarray, seen: np.ndarray) -> None:
    """Count cells in; ``seen`` is sorted and may repeat."""
    again = np.unique(seen[1:][seen[1:] == seen[:-1]])
    for cell, is_repeat in ((np.unique(seen), False), (again, True)):
        if not len(cell):
            continue
        byte, bit = cell >> 3, np.left_shift(1, cell & 7).astype(np.uint8)
        first = np.flatnonzero(np.diff(byte, prepend=np.uint32(0xFFFFFFFF)))
        mask, byte = np.bitwise_or.reduceat(bit, first), byte[first]
        twice[byte] |= mask if is_repeat else once[byte] & mask
        once[byte] |= mask


def merged_sketch(df: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                  bits: int, tasks: int) -> np.ndarray:
    """Bits of all counters that reached two over the whole input.

    ``hashes_of`` yields arrays of 64-bit hashes for an Arrow batch. Each of
    ``tasks`` tasks fills one sketch. The sketches are merged block by block on
    the executors; the driver gets the merged bits, at most 64 MB.
    """
    size = -(-bits // 8)

    def fill(batches):
        once, twice = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for batch in batches:
            for hashes in hashes_of(batch):
                for row in range(ROWS):
                    raise_counts(once, twice, np.sort(cells(hashes, row, bits)))
        for block, start in enumerate(range(0, size, BLOCK)):
            yield pa.RecordBatch.from_pydict({"block": [block], "once": [once[start:start + BLOCK].tobytes()],
                                              "twice": [twice[start:start + BLOCK].tobytes()]})

    def merge(batches):
        block, once, twice = None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                a, b = (np.frombuffer(row[k], np.uint8) for k in ("once", "twice"))
                if row["block"] != block:
                    if block is not None:
                        yield pa.RecordBatch.from_pydict({"block": [block], "twice": [twice.tobytes()]})
                    block, once, twice = row["block"], a, b
                else:
                    twice, once = twice | b | (once & a), once | a
        if block is not None:
            yield pa.RecordBatch.from_pydict({"block": [block], "twice": [twice.tobytes()]})

    parts = df.coalesce(tasks).mapInArrow(fill, "block long, once binary, twice binary")
    blocks = parts.repartition(F.col("block")).sortWithinPartitions("block").mapInArrow(merge, "block long, twice binary")
    out = np.zeros(size, np.uint8)
    for row in blocks.toLocalIterator():
        out[row.block * BLOCK:row.block * BLOCK + len(row.twice)] = np.frombuffer(row.twice, np.uint8)
    return out


def may_repeat(twice: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """False only for hashes that occurred once at most."""
    out = np.ones(len(hashes), bool)
    for row in range(ROWS):
        cell = cells(hashes, row, bits)
        out &= (twice[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
    return out
