"""Connected components of links between rows within a task, beside those on Spark."""

from __future__ import annotations

import numpy as np

from shopvigil.operators.components import checkpointed, connected_components

__all__ = ["checkpointed", "connected_components", "local_components"]


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable index of each of ``n`` nodes, for links within one task."""
    label = np.arange(n)
    while len(a):
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        while (new != new[new]).any():
            new = new[new]
        new = new[label]
        if (new == label).all():
            break
        label = new
    return label
