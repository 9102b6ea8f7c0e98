"""A quality classifier that asks which dictionary compresses a text better.

One compression dictionary is built from texts labelled good and one from texts labelled bad.  A text
shares more with the dictionary of its own kind, so the difference of the two compressed sizes tells
them apart.  A logistic curve fitted on further labelled texts turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import ship_package

DICTIONARY_BYTES = 65_536
SAMPLE_BYTES = 1024
LEVEL = 3
#: A worker holds so many texts as Python strings at a time.
TEXTS_AT_ONCE = 1000


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    offset: float


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """A dictionary from whole texts, given to the trainer in short pieces; raw text if there is too little."""
    parts = [t[i : i + SAMPLE_BYTES] for t in texts for i in range(0, len(t), SAMPLE_BYTES)]
    try:
        return zstandard.train_dictionary(size, parts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(parts)[:size] or b"        "


def size_differences(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Compressed size with the bad dictionary minus that with the good one, over the root of the text's size."""
    packs = [
        zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False
        ).compress
        for d in (good, bad)
    ]
    return np.array([(len(packs[1](t)) - len(packs[0](t))) / np.sqrt(len(t) + 1) for t in texts], dtype=float)


def fit_curve(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a weak pull to zero."""
    design, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (p - y) + 1e-2 * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
    return float(weights[0]), float(weights[1])


def _drawn(rows: DataFrame, most: int) -> list[bytes]:
    """The texts with the smallest draws.  Draws are ordered without their texts, which are fetched afterwards."""
    last = rows.select("draw").orderBy("draw").limit(most).agg(F.max("draw")).first()[0]
    texts = rows.where(F.col("draw") <= (last or 0)).select("draw", F.coalesce("text", F.lit("")).alias("text"))
    return [r["text"].encode() for r in sorted(texts.collect(), key=lambda r: (r["draw"], r["text"]))[:most]]


def fit_quality(labelled: DataFrame, most_rows: int = 2500, seed: int = 5) -> QualityModel:
    """Fit on ``labelled(doc_id, text, label)`` with labels 1 (good) and 0 (bad).

    At most ``most_rows`` whole texts of each label are used, chosen by a hash of their id: two
    thirds build the dictionaries, one third fits the curve to the shares in which the two labels
    occur.  Rows without a label are ignored and a NULL text counts as empty.  Without texts
    of a label its dictionary is blank, and without any the score is one half.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id")
    rows = labelled.where(F.col("label").isin(0, 1)).withColumn("draw", draw)
    shares = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    taken = [_drawn(rows.where(F.col("label") == k), most_rows) for k in (0, 1)]
    bad, good = (_dictionary(texts[: -(-2 * len(texts) // 3)], DICTIONARY_BYTES) for texts in taken)
    rest = [texts[-(-2 * len(texts) // 3) :] for texts in taken]
    x = size_differences(rest[0] + rest[1], good, bad)
    slope, offset = fit_curve(x, np.repeat([0.0, 1.0], [len(rest[0]), len(rest[1])])) if all(rest) else (1.0, 0.0)
    # The curve saw the labels in other shares than they occur in.
    if all(rest):
        offset += float(np.log(shares[1] / shares[0]) - np.log(len(rest[1]) / len(rest[0])))
    return QualityModel(good, bad, slope, offset)


def quality_score(docs: DataFrame, model: QualityModel) -> Column:
    """A function of a text column that gives the probability, from 0 to 1, that it is good."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = sent.value
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                texts = batch.slice(at, TEXTS_AT_ONCE).to_pylist()
                x = size_differences([(t or "").encode() for t in texts], m.good, m.bad)
                yield pa.array(1 / (1 + np.exp(-np.clip(m.slope * x + m.offset, -30, 30))))

    return score


def add_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add column ``name``, the probability that a text is good.

    Only the text counts: whole, with NULL as empty.  Equal texts score alike.
    """
    return docs.withColumn(name, quality_score(docs, model)(F.coalesce(F.col(text_col), F.lit(""))))
