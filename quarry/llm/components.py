"""Groups of linked rows: whole tables of links, and links within one task."""

from __future__ import annotations

import numpy as np

from quarry.operators.components import connected_components

__all__ = ["connected_components", "merge_labels"]


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]`` for all i; ``label`` maps each index to its group's first index."""
    while True:
        left, right = label[a], label[b]
        apart = left != right
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        label[np.maximum(left, right)[apart]] = np.minimum(left, right)[apart]
        while (label[label] != label).any():
            label[:] = label[label]
