"""Links among the rows of one task, thinned to a spanning forest."""

from __future__ import annotations

import numpy as np


class Forest:
    """Rows joined by links so far. Links inside a tree say nothing new and are dropped."""

    def __init__(self, rows: int):
        self.root, self.links = np.arange(rows), []

    def _find(self, x: int) -> int:
        while (up := self.root[x]) != x:
            x = up
        return x

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Keeps those links of rows ``a`` to rows ``b`` that join two trees."""
        new = self.root[a] != self.root[b]
        a, b = a[new], b[new]
        _, one = np.unique(self.root[a] * len(self.root) + self.root[b], return_index=True)
        for x, y in zip(a[one].tolist(), b[one].tolist()):
            i, j = self._find(x), self._find(y)
            if i != j:
                self.root[max(i, j)] = min(i, j)
                self.links.append((x, y))
        while len(one) and (up := self.root[self.root]).tobytes() != self.root.tobytes():
            self.root = up
