"""Links found inside one task, reduced to a spanning forest."""

from __future__ import annotations

import numpy as np


class Forest:
    """Disjoint sets over the numbers 0 to n - 1."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, one: int, others: np.ndarray) -> None:
        """Put ``one`` and all ``others`` into one set."""
        roots = np.unique(self.root[np.append(others, one)])
        if len(roots) > 1:
            self.root[np.isin(self.root, roots)] = roots[0]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """One link from every number to its set's first member, where they differ."""
        a = np.flatnonzero(self.root != np.arange(len(self.root)))
        return a, self.root[a]
