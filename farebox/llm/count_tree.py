"""An R-tree over count vectors, to find sets that may overlap enough.

The items of a set are dealt into groups by hash, and the sizes of the groups are the set's
point.  Two sets share at most the sum of the smaller coordinates.  A node keeps the
largest coordinates and the smallest set below it, so the same sum bounds all sets below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 16
PAIRS_AT_ONCE = 1 << 16


def least_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Fewest common items of two sets with ``sizes`` items in all and a Jaccard similarity of ``percent``."""
    return -(-percent * sizes // (100 + percent))


class CountTree:
    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int):
        self.percent, self.order = percent, self._packed(points, sizes)
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > FANOUT:
            tops, least = self.levels[-1]
            at = np.arange(0, len(tops), FANOUT)
            self.levels.append((np.maximum.reduceat(tops, at), np.minimum.reduceat(least, at)))

    @staticmethod
    def _packed(points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Neighbours in size, and within runs of like size neighbours in the group that varies most."""
        order = np.argsort(sizes, kind="stable")
        runs = np.empty(len(order), dtype=np.int64)
        runs[order] = np.arange(len(order)) // (FANOUT * FANOUT)
        return np.lexsort((points[:, points.var(axis=0).argmax()], runs))

    def _passing(self, level: int, left: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        points, sizes = self.levels[0]
        tops, least = self.levels[level]
        keep = np.empty(len(left), dtype=bool)
        for i in range(0, len(left), PAIRS_AT_ONCE):
            a, b = left[i : i + PAIRS_AT_ONCE], nodes[i : i + PAIRS_AT_ONCE]
            shared = np.minimum(points[a], tops[b]).sum(axis=1, dtype=np.int64)
            keep[i : i + PAIRS_AT_ONCE] = shared >= least_overlap(sizes[a] + least[b], self.percent)
        return keep

    def pairs(self, labels: np.ndarray | None = None, rows: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets, each once, that may be as similar as asked; none that is so is left out.

        Pairs that have the same label by the time they come up are skipped; ``labels[rows]`` are those of the sets.
        """
        count = len(self.order)
        step = max(1, min(1024, 16 * PAIRS_AT_ONCE // count))
        for start in range(0, count, step):
            own = np.arange(count) if labels is None else labels[rows[self.order]]
            if labels is not None and (own == own[0]).all():
                return
            ids, level = np.arange(start, min(count, start + step)), len(self.levels) - 1
            width = len(self.levels[level][0])
            left, nodes = np.repeat(ids, width), np.tile(np.arange(width), len(ids))
            while True:
                # Sets before this one have met it already.
                later = (nodes + 1) * FANOUT**level > left + 1
                left, nodes = left[later], nodes[later]
                if not level:
                    apart = own[left] != own[nodes]
                    left, nodes = left[apart], nodes[apart]
                keep = self._passing(level, left, nodes)
                left, nodes = left[keep], nodes[keep]
                if not level:
                    break
                level -= 1
                left = np.repeat(left, FANOUT)
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = nodes < len(self.levels[level][0])
                left, nodes = left[inside], nodes[inside]
            yield self.order[left], self.order[nodes]
