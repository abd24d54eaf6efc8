"""Merging linked positions of one block of rows, vectorised with numpy."""

from __future__ import annotations

import numpy as np


def merge_links(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after joining the groups of every linked pair (a[i], b[i]).

    ``root[i]`` is the smallest position in i's group, before and after.
    """
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root = up
