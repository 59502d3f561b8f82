"""Groups of linked rows within one task."""

from __future__ import annotations

import numpy as np


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest reachable node of each of ``size`` nodes, for links between a and b."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root
