"""Linking documents whose word n-grams overlap: an exact Jaccard self-join by count vectors.

The shingles of a set are dealt into groups by hash, and the sizes of the groups are the set's point.  Two sets
share at most the sum of the smaller coordinates, which an R-tree over the points bounds for many sets at once.
Larger sets have more groups, so that the bound stays sharp; as the numbers of groups are powers of
two, finer points add up to coarser ones.  ``near_sets`` says how sets meet and how those that pass are verified.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from farebox.llm.count_tree import CountTree, least_overlap
from farebox.llm.near_sets import Comparison, Groups, Pairs, link_similar

LEAST_GROUPS = 64
#: With more shingles in a group, chance alone would let unrelated sets of like size pass.
SHINGLES_A_GROUP = 12
SMALL_BLOCK = 32


def group_numbers(sizes: np.ndarray) -> np.ndarray:
    """Into how many groups the items of a set are dealt."""
    return np.maximum(LEAST_GROUPS, 2 ** np.ceil(np.log2(np.maximum(sizes, 1) / SHINGLES_A_GROUP))).astype(np.int64)


class CountVectors(Comparison):
    def marks(self, items: np.ndarray, starts: np.ndarray) -> list[bytes]:
        out = []
        for start, end, groups in zip(starts[:-1], starts[1:], group_numbers(np.diff(starts)).tolist(), strict=True):
            point = np.bincount((items[start:end] % np.uint64(groups)).astype(np.int64), minlength=groups)
            out.append(point.astype(np.uint8 if point.max() < 256 else np.uint32).tobytes())
        return out

    @staticmethod
    def points(marks: list[bytes], numbers: np.ndarray, rows: np.ndarray, groups: int) -> np.ndarray:
        """The points of some sets with that many groups, which all of them have at least."""
        out = np.empty((len(rows), groups), dtype=np.uint32)
        for k, i in enumerate(rows.tolist()):
            point = np.frombuffer(marks[i], dtype=np.uint8 if len(marks[i]) == numbers[i] else np.uint32)
            out[k] = point if len(point) == groups else point.reshape(-1, groups).sum(axis=0)
        return out

    def near(self, sizes: np.ndarray, marks: list[bytes], groups: Groups) -> Pairs:
        numbers = group_numbers(sizes)
        for number in np.unique(numbers).tolist():
            # Similar sets may have more groups than the smaller of them, but not many more.
            rows = np.flatnonzero((numbers >= number) & (numbers * self.percent <= 200 * number))
            points, block = self.points(marks, numbers, rows, number), groups.block[rows]
            starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
            counts = np.diff(np.append(starts, len(rows)))
            small = np.repeat(counts <= SMALL_BLOCK, counts)
            for gap in range(1, SMALL_BLOCK):
                a = np.flatnonzero((block[:-gap] == block[gap:]) & small[gap:])
                if not len(a):
                    break
                own = sizes[rows[a]] + sizes[rows[a + gap]]
                a = a[np.minimum(points[a], points[a + gap]).sum(axis=1) >= least_overlap(own, self.percent)]
                yield rows[a], rows[a + gap]
            for start, count in zip(starts.tolist(), counts.tolist(), strict=True):
                if count > SMALL_BLOCK:
                    own = rows[start : start + count]
                    for a, b in CountTree(points[start : start + count], sizes[own], self.percent).pairs(groups.labels, own):
                        yield own[a], own[b]


def link_documents(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of ``width``-word shingles is at least
    ``percent`` hundredths; ``component_id`` is the smallest id that links lead to.  Words are
    separated by white space and A-Z count as lower case.  A text with fewer words is one
    shingle; a NULL or empty one has none and is linked with nothing.  Repeated rows and ids are
    linked by their texts like others, a NULL id is nobody's component unless all its ids are NULL,
    and an empty table gives an empty result.  Shingles and sets are compared by 64-bit hashes; of sets with over
    64 shingles, two similar ones miss each other with a chance below one in 10^12.
    """
    return link_similar(docs, width, CountVectors(percent), id_col, text_col)
