"""Token counts of whole texts by a transducer that emits counts.

A chunk of text maps the state before it to the state after it and adds a number of tokens.
Chunks are cut where every state leads to the same one, so that maps compose by adding
their counts: a running sum over all chunks of a batch gives the tokens of every text in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.pieces import PieceModel, load_model, portions
from farebox.session import ship_package


def token_counter(spark: SparkSession, model: PieceModel) -> Column:
    """A function of a text column that gives its number of tokens as long."""
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = sent.value.transducer
        known = transducer.counts
        for texts in batches:
            totals = []
            for portion in portions(texts):
                chunks = [transducer.chunks.findall(transducer.prepared(t)) for t in portion]
                known.learn(chunks)
                ends = list(accumulate(map(len, chunks), initial=0))
                emitted = np.fromiter((known[c] for text in chunks for c in text), dtype=np.int64, count=ends[-1])
                scan = np.concatenate(([0], np.cumsum(emitted)))
                totals.append(np.diff(scan[ends]))
            yield pd.Series(np.concatenate(totals) if totals else np.empty(0, dtype=np.int64))

    return count


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, text_col: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to ``docs``.

    Counts are those of the model's own library without begin, end or other added tokens; strings
    that look like special tokens are ordinary text.  NULL and empty texts have 0 bytes and 0 tokens.
    Rows are independent of each other, so repeated rows count alike; columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.withColumns(
        {
            "n_bytes": F.octet_length(text).cast("long"),
            "n_tokens": token_counter(docs.sparkSession, load_model(model_path))(text),
        }
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
