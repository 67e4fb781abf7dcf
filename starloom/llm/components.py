"""Components of small graphs inside a task."""

from __future__ import annotations

import numpy as np


def smallest_reachable(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Per node of a graph in memory: the smallest id that the links a-b, given as positions in `ids`, reach."""
    least = ids.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        if (least == before).all():
            return least
