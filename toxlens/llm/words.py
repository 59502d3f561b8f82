"""Word splitting and word-window hashing inside Arrow tasks.

Texts reach Python as Arrow batches. They are worked on in blocks of bounded
size, so a batch of long texts never has all its words in memory at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15
#: Bytes that separate words: space and tab to carriage return.
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def text_blocks(batch: pa.RecordBatch, column: str = "text",
                max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batch that hold at most ``max_bytes`` of text, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def texts_of(block: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts as UTF-8; a null counts as an empty text."""
    return [t or b"" for t in block.column(column).cast(pa.binary()).to_pylist()]


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class WordHasher:
    """Hashes all words of a block of texts at once, without a Python object per word.

    A word's hash is a polynomial over a random value for each byte, read off
    a running sum over the whole block.
    """

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.values = rng.integers(0, 1 << 64, 256, np.uint64)
        self.up = self.down = np.empty(0, np.uint64)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(hash of each word, number of words of each text)."""
        data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        if len(self.up) < len(data):
            self.up, self.down = powers(BASE, len(data)), powers(pow(BASE, -1, 1 << 64), len(data))
        space = IS_SPACE[data]
        edges = np.flatnonzero(np.diff(space, prepend=True))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:len(data)], out=sums[1:])
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        counts = np.diff(np.searchsorted(starts, np.cumsum(lengths)), prepend=0)
        return mixed((sums[ends] - sums[starts]) * self.down[starts]), counts


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words, indexed by its start.

    A run of 2k words combines two runs of k, so the cost grows with the
    logarithm of the width.
    """
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, run, size, rest = np.zeros(n, np.uint64), 0, words, 1, width
    while rest:
        step = np.uint64(pow(BASE, size, 1 << 64))
        if rest & 1:
            out = out * step + run[done:done + n]
            done += size
        rest >>= 1
        if rest:
            run = run[:len(run) - size] * step + run[size:]
            size *= 2
    return mixed(out)


def windows_of_texts(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and start word within the text of each window that one text holds."""
    hashes = window_hashes(words, width)
    text = np.repeat(np.arange(len(counts)), counts)[:len(hashes)]
    first = np.cumsum(counts) - counts
    start = np.arange(len(hashes)) - first[text]
    inside = start + width <= counts[text]
    return hashes[inside], text[inside], start[inside]
