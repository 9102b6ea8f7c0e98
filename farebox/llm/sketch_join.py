"""Finding near duplicates by bottom-k sketches.

One hash function orders all shingles, and a set's sketch is its smallest hashes.  Inverted lists of the
retained values tell which sketches overlap and by how much.  The smallest values of two sketches together are the
sketch of the sets' union; the share of them that both hold estimates the Jaccard similarity, and pairs that fall
clearly short are left out.  ``near_sets`` says how sets meet and verifies the rest on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.near_sets import KEPT, Comparison, Groups, Pairs, least_shared, link_similar

NOTHING = np.uint64(2**64 - 1)
SMALL_BLOCK = 32
PAIRS_AT_ONCE = 1 << 14
#: Retained values are marked in that many 64-bit words, for the first look at sets that meet.  With fewer, unrelated
#: sets share enough bits by chance to form families, whose texts are then compared for nothing.
WORDS = 16


class Sketches(Comparison):
    def needed(self, sizes: np.ndarray) -> np.ndarray:
        """How many retained values a set shares at least with the sketch of any similar one."""
        return np.minimum(least_shared(self.percent), -(-self.percent * sizes // 100))

    def marks(self, items: np.ndarray, starts: np.ndarray) -> list[bytes]:
        """One bit for each retained value."""
        lengths = np.minimum(np.diff(starts), KEPT)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        kept = items[np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + starts[owner]]
        bits = np.zeros((len(lengths), WORDS * 64), dtype=bool)
        bits[owner, (kept % np.uint64(WORDS * 64)).astype(np.int64)] = True
        return [x.tobytes() for x in np.packbits(bits, axis=1)]

    def near(self, sizes: np.ndarray, marks: list[bytes], groups: Groups) -> Pairs:
        """Pairs whose marks have enough bits in common; values that share a bit in one set may do so in both."""
        bits = np.frombuffer(b"".join(marks), dtype=np.uint64).reshape(-1, WORDS)
        doubled = np.minimum(sizes, KEPT) - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        needed, block, counts = self.needed(sizes), groups.block, groups.ends - groups.starts

        def pass_on(a, b):
            shared = np.bitwise_count(bits[a] & bits[b]).sum(axis=-1, dtype=np.int64) + np.minimum(doubled[a], doubled[b])
            alike = 100 * np.minimum(sizes[a], sizes[b]) >= self.percent * np.maximum(sizes[a], sizes[b])
            return alike & (shared >= np.maximum(needed[a], needed[b]))

        small = (counts <= SMALL_BLOCK)[block]
        for gap in range(1, SMALL_BLOCK):
            a = np.flatnonzero((block[:-gap] == block[gap:]) & small[gap:])
            if not len(a):
                break
            a = a[pass_on(a, a + gap)]
            yield a, a + gap
        for start, end in zip(groups.starts[counts > SMALL_BLOCK].tolist(), groups.ends[counts > SMALL_BLOCK].tolist(), strict=True):
            for x, apart in self._rounds(sizes[start:end], groups.labels[start:end]):
                others = start + apart
                others = others[pass_on(start + x, others)]
                yield np.full(len(others), start + x), others

    @staticmethod
    def _rounds(sizes: np.ndarray, labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each set with those it isn't connected with by then.

        After one set has met all others, those connected with it needn't meet each other, so that a group
        of copies takes one round.
        """
        first = int(np.argsort(sizes, kind="stable")[len(sizes) // 2])
        yield first, np.flatnonzero(labels != labels[first])
        for x in range(len(sizes)):
            if labels[x] != labels[first]:
                yield x, np.flatnonzero(labels != labels[x])

    def estimated(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the sketch of each union allows for the similarity.  Small unions are known whole."""
        out = np.empty(len(left), dtype=bool)
        for at in range(0, len(left), PAIRS_AT_ONCE):
            both = np.concatenate((left[at : at + PAIRS_AT_ONCE], right[at : at + PAIRS_AT_ONCE]), axis=1)
            both.sort(axis=1)
            again = np.zeros(both.shape, dtype=bool)
            again[:, 1:] = both[:, 1:] == both[:, :-1]
            used = (both != NOTHING) & (np.cumsum(~again, axis=1) <= KEPT)
            shared, union = (again & used).sum(axis=1), (~again & used).sum(axis=1)
            out[at : at + len(both)] = np.where(union < KEPT, 100 * shared >= self.percent * union, shared >= least_shared(self.percent))
        return out

    def near_whole(self, items: list[np.ndarray], groups: Groups) -> Pairs:
        """Pairs that the inverted lists of retained values and then the sketches of their unions let pass."""
        sizes = np.array([len(x) for x in items])
        sketches = np.full((len(items), KEPT), NOTHING)
        for sketch, own in zip(sketches, items, strict=True):
            sketch[: min(len(own), KEPT)] = own[:KEPT]
        codes = np.unique(sketches, return_inverse=True)[1].reshape(sketches.shape)
        listed = np.argsort(codes, axis=None, kind="stable") // KEPT
        ends, needed = np.concatenate(([0], np.cumsum(np.bincount(codes.ravel())))), self.needed(sizes)
        for x, apart in self._rounds(sizes, groups.labels):
            lists = [listed[ends[c] : ends[c + 1]] for c in codes[x, : min(sizes[x], KEPT)]]
            overlap = np.bincount(np.concatenate(lists), minlength=len(sizes))
            others = apart[overlap[apart] >= np.maximum(needed[x], needed[apart])]
            others = others[self.estimated(np.broadcast_to(sketches[x], (len(others), KEPT)), sketches[others])]
            yield np.full(len(others), x), others


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of ``width``-word shingles is at least ``percent``
    hundredths, confirmed on the whole sets.  ``component_id`` is the smallest id that links lead to, and the document
    with that id is kept.  Words are separated by white space and A-Z count as lower case.  A text with fewer words
    is one shingle; a NULL or empty one has none, is linked with nothing and is kept.  Repeated rows and
    ids are linked by their texts like others, so that all rows of a kept id are kept.  A NULL id is nobody's component
    unless all its ids are NULL, which are kept.  An empty table gives an empty result.  Of sets with over 64
    shingles, two similar ones miss each other with a chance below one in 10^12.
    """
    linked = link_similar(docs, width, Sketches(percent), id_col, text_col)
    return linked.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
