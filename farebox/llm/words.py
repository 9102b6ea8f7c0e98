"""Words of texts as arrays of hashes, for operators that work on word sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """All words of a batch of texts, and where each text's words start (one more entry than texts).

    Words are separated by ASCII white space, and A-Z become lower case if asked.  NULL has none.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words, starts = lists.flatten(), np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))))
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    if not filled.all():  # outer blanks leave empty words
        words, starts = words.filter(pa.array(filled)), np.concatenate(([0], np.cumsum(filled)))[starts]
    return words, starts.astype(np.int64)


def coded_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words of a batch, the number of each word among them, and where each text's words start."""
    words, starts = split_words(texts)
    coded = words.dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False), starts


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``split_words``, with a 64-bit hash in place of each word."""
    words, places, starts = coded_words(texts)
    known = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    return known[places] if len(words) else known, starts
