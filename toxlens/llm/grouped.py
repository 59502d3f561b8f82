"""Sorted groups of rows inside an Arrow task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which a new combination of the (long) key columns begins."""
    if not len(table):
        return np.empty(0, np.int64)
    new = np.zeros(len(table), bool)
    new[0] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows that don't cut a group, from batches sorted by the keys."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size < rows:
            continue
        table = pa.Table.from_batches(held)
        cut = int(group_starts(table, keys)[-1])
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).combine_chunks().to_batches()
        size = len(table) - cut
    if size:
        yield pa.Table.from_batches(held)
