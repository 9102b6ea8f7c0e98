"""Finding stretches of text that repeat themselves, word for word.

A run is a stretch with a period: words that far apart are identical, three times over or more.  Every word of a run so
occurs at least three times in it.  A word that is rarer in its segment can't be in a run and splits the segment, which
makes other words rare in what is left; this recurs until nothing changes.  Most texts leave nothing.  The segments that
survive are scanned lag by lag.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import split_words
from farebox.session import ship_package

REPEATS = 3
LEAST_WORDS = 24
TEXTS_AT_ONCE = 1000
BLOCKS_AT_ONCE = 1 << 20
_FOUND = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


class Run(NamedTuple):
    start: int
    length: int
    period: int


def surviving_segments(codes: np.ndarray, owner: np.ndarray) -> list[tuple[int, int]]:
    """Where the parts of texts lie that may hold runs: start and end in ``codes``, the words of texts ``owner``."""
    place, segment = np.arange(len(codes)), owner
    while len(place):
        _, which, counts = np.unique(segment * (codes.max() + 1) + codes[place], return_inverse=True, return_counts=True)
        place, segment, before = place[counts[which] >= REPEATS], segment[counts[which] >= REPEATS], len(place)
        new = np.ones(len(place), dtype=bool)
        new[1:] = (place[1:] != place[:-1] + 1) | (segment[1:] != segment[:-1])
        segment = np.cumsum(new) - 1
        long = np.bincount(segment)[segment] >= LEAST_WORDS if len(place) else new
        place, segment = place[long], segment[long]
        if len(place) == before:
            starts = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
            return list(zip(place[starts].tolist(), (place[np.append(starts[1:], len(place)) - 1] + 1).tolist(), strict=True))
    return []


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two arrays have in common from their beginning."""
    size, at = min(len(a), len(b)), 0
    step = 64
    while at < size:
        differ = a[at : min(size, at + step)] != b[at : min(size, at + step)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return size


def _matching_blocks(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lags and places, by lag, at which a block of words seems to come again one lag later.

    A run of period p holds a multiple of p with so long a block after it that every run is met, though each
    lag looks at every p-th place only.  Blocks are compared by a hash that sums words times powers of an odd number.
    """
    size, odd = len(words), np.uint64(0x9E3779B97F4A7C15)
    powers = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(size, odd))), dtype=np.uint64)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(29)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed * powers[:size], dtype=np.uint64)))
    lags = np.arange(1, longest + 1)
    blocks = np.maximum(LEAST_WORDS, REPEATS * lags) - 2 * lags + 1
    counts = (size - lags - blocks) // lags + 1
    lags, blocks, counts = lags[counts > 0], blocks[counts > 0], counts[counts > 0]
    share = np.cumsum(counts) // BLOCKS_AT_ONCE
    for part in np.unique(share):
        own = share == part
        lag, block = np.repeat(lags[own], counts[own]), np.repeat(blocks[own], counts[own])
        nth = np.arange(len(lag)) - np.repeat(np.cumsum(counts[own]) - counts[own], counts[own])
        at = nth * lag
        here, there = sums[at + block] - sums[at], sums[at + lag + block] - sums[at + lag]
        same = here * powers[lag] == there
        yield lag[same], at[same]


def runs_of(words: np.ndarray) -> list[Run]:
    """All runs of a segment, by start and period: maximal, with their smallest period."""
    found: dict[tuple[int, int], Run] = {}
    # The longest run so far over each word, as its end and period: its multiples needn't be followed again.
    ends_at, period_at, length_at = (np.zeros(len(words), dtype=np.int64) for _ in range(3))
    for lags, places in _matching_blocks(words, len(words) // REPEATS):
        ends = np.flatnonzero(np.concatenate((lags[1:] != lags[:-1], [True]))) + 1 if len(lags) else []
        for first, last in zip([0, *ends[:-1]], ends, strict=False):
            lag, at = int(lags[first]), int(first)
            while at < last:
                place = int(places[at])
                if length_at[place] and lag % period_at[place] == 0 and place + 2 * lag <= ends_at[place]:
                    at += max(1, int(np.searchsorted(places[at:last], ends_at[place] - 2 * lag, "right")))
                    continue
                start = place - _agree(words[:place][::-1], words[lag : place + lag][::-1])
                end = place + lag + _agree(words[place:], words[place + lag :])
                # A stretch that was found at a smaller lag has that as its period.
                if end - start >= max(LEAST_WORDS, REPEATS * lag) and (start, end) not in found:
                    found[start, end] = Run(start, end - start, lag)
                    new = start + np.flatnonzero(length_at[start:end] < end - start)
                    ends_at[new], period_at[new], length_at[new] = end, lag, end - start
                at += max(1, int(np.searchsorted(places[at:last], end - lag)))
    return sorted(found.values(), key=lambda r: (r.start, r.period))


def find_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed``, the text with one period left of every run.

    Words are separated by white space and compared as they are.  A run has a smallest period, at least three periods
    and 24 words, and no neighbouring word that continues it; ``runs`` gives its first word, counted from 0, its
    length and its period, in order of start and period.  A word goes if any run has it after its first period; the
    others are joined by single spaces.  NULL and empty texts have no words.  Texts are read whole and rows are
    independent of each other; columns of these names are replaced.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(_FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [_found(batch.slice(at, TEXTS_AT_ONCE)) for at in range(0, len(batch), TEXTS_AT_ONCE)]
            yield pa.concat_arrays(parts) if parts else _found(batch)

    found = docs.withColumn("_found", find(F.coalesce(F.col(text_col), F.lit(""))))
    return found.withColumns({c: F.col(f"_found.{c}") for c in ("n_words", "runs", "collapsed")}).drop("_found")


def _found(texts: pa.Array) -> pa.StructArray:
    words, starts = split_words(texts, lower=False)
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    runs: list[list[Run]] = [[] for _ in range(len(texts))]
    keep = np.ones(len(codes), dtype=bool)
    for start, end in surviving_segments(codes, owner):
        text = owner[start]
        for run in runs_of(codes[start:end]):
            keep[start + run.start + run.period : start + run.start + run.length] = False
            runs[text].append(run._replace(start=int(start + run.start - starts[text])))
    kept = np.concatenate(([0], np.cumsum(keep)))[starts]
    lists = pa.LargeListArray if pa.types.is_large_string(words.type) else pa.ListArray
    offsets = pa.array(kept, pa.int64() if lists is pa.LargeListArray else pa.int32())
    collapsed = pc.binary_join(lists.from_arrays(offsets, words.filter(pa.array(keep))), " ").cast(pa.string())
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in Run._fields]))
    listed = pa.array([[r._asdict() for r in own] for own in runs], kind)
    return pa.StructArray.from_arrays([pa.array(np.diff(starts), pa.int64()), listed, collapsed], names=["n_words", "runs", "collapsed"])
