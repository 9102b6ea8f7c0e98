"""Document fingerprints: one-permutation MinHash in packed low-order bits.

Every shingle of words is hashed once.  The top bits of the hash choose a bin and each bin keeps its
smallest hash.  An empty bin copies the first filled bin along its own pseudo-random sequence of
bins, so that two documents agree in a bin as often as their shingle sets overlap.  Only the low four
bits of each bin are stored; the chance of agreeing by accident is taken out of the estimate.

Everything here is a column expression: fingerprints are computed where the texts are, row by row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 256
BIN_BITS = 8
LOW_BITS = 4
DRAWS = 12
WIDTH = 5
_REST = (1 << (64 - BIN_BITS)) - 1


def _bin(x: Column) -> Column:
    return F.shiftrightunsigned(x, 64 - BIN_BITS)


def _empty(x: Column) -> Column:
    return x.bitwiseAND(F.lit(_REST)) == _REST


def _drawn(t: int) -> Callable[[Column], Column]:
    """The bin that each bin looks at in round ``t``."""
    return lambda i: F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")


def _flipped(t: int) -> Callable[[Column], Column]:
    """The bin whose number differs in bit ``t``."""
    return lambda i: i.bitwiseXOR(F.lit(1 << t))


def _copied(bins: str, source: str, step: Callable[[Column], Column]) -> Column:
    """The bins, where empty ones have what the bin at ``step`` has in ``source``."""
    filled = F.transform(bins, lambda x, i: F.when(_empty(x), F.get(F.col(source), step(i))).otherwise(x))
    return F.when(F.exists(bins, _empty), filled).otherwise(F.col(bins))


def add_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint", width: int = WIDTH) -> DataFrame:
    """Add column ``name``: 256 hexadecimal digits, one per bin.

    Words are separated by white space and compared in lower case; a shingle is ``width`` words in
    a row.  A text with fewer words has one shingle of them all.  A NULL text counts as empty, and
    texts without words have fingerprints of zeros.  Equal texts have equal fingerprints.  Long
    texts are used whole, and other columns and rows pass through.
    """
    words, hashed, bins, own_bins = (f"_{name}_{x}" for x in ("words", "hashed", "bins", "own"))
    text = F.btrim(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(" \t\n\x0b\f\r"))
    docs = docs.withColumn(words, F.transform(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w)))
    own = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (width - 1), F.lit(1))),
        lambda h, i: F.xxhash64(h, *(F.get(F.col(words), i + k) for k in range(1, width))),
    )
    # The largest value of every bin marks it as empty and makes all bins present once sorted.
    marks = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.shiftleft(b.cast("long"), 64 - BIN_BITS).bitwiseOR(F.lit(_REST)))
    docs = docs.withColumn(hashed, F.sort_array(F.concat(own, marks)))
    first = F.filter(hashed, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(F.col(hashed), i - 1))))
    docs = docs.withColumn(own_bins, first).withColumn(bins, F.col(own_bins))
    # Empty bins draw from the bins that shingles filled, each on its own.  What is still empty then
    # copies bins that were filled so; flipping every bit once reaches them all.
    for t in range(DRAWS):
        docs = docs.withColumn(bins, _copied(bins, own_bins, _drawn(t)))
    for t in range(BIN_BITS):
        docs = docs.withColumn(bins, _copied(bins, bins, _flipped(t)))
    # Hashed with the bin's number, bins that copy the same value don't agree by accident together.
    low = F.transform(bins, lambda x, i: F.hex(F.xxhash64(x, i).bitwiseAND(F.lit((1 << LOW_BITS) - 1))))
    blank = F.lit("0" * BINS)
    packed = F.when(text == "", blank).otherwise(F.lower(F.array_join(low, "")))
    return docs.withColumn(name, packed).drop(words, hashed, bins, own_bins)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common, from 0 to 1.

    Of ``BINS`` bins, those of different texts agree by accident once in ``2 ** LOW_BITS`` times.
    NULL if either is NULL.
    """
    digits = F.sequence(F.lit(1), F.lit(BINS))
    same = F.size(F.filter(digits, lambda i: F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1)))) / BINS
    chance = 1 / (1 << LOW_BITS)
    return F.when(a == b, 1.0).when(a.isNotNull() & b.isNotNull(), F.greatest(F.lit(0.0), (same - chance) / (1 - chance)))
