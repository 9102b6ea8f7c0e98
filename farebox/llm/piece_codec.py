"""Encoding texts to piece ids and back, by shortest paths through a piece transducer.

The arcs that leave a position of a text are the pieces that start there, with weight 0 where
a piece may follow the one before it and infinite weight elsewhere.  Bytes stand in for characters
that no piece holds.  Exactly one path of a text has finite weight; it is the shortest one and
the model's encoding.
"""

from __future__ import annotations

import json
from base64 import b64encode
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.pieces import PieceModel, load_model, portions
from farebox.session import ship_package


def encoder(spark: SparkSession, model: PieceModel) -> Column:
    """A function of a text column that gives its piece ids.

    Of a batch only one portion of texts at a time is held as Python strings.
    """
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = sent.value.transducer
        known = transducer.ids
        for texts in batches:
            for portion in portions(t.as_py() for t in texts):
                chunks = [transducer.chunks.findall(transducer.prepared(t)) for t in portion]
                known.learn(chunks)
                ids = [b"".join(map(known.__getitem__, c)) for c in chunks]
                ends = pa.array(accumulate((len(x) // 4 for x in ids), initial=0), pa.int32())
                yield pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))

    return encode


def piece_texts(model: PieceModel) -> Column:
    """The text of every piece as a constant array; the pieces of single bytes are parts of characters."""
    table = [p.encode() for p in model.pieces]
    for value, i in enumerate(model.byte_ids):
        table[i] = bytes([value])
    return F.from_json(F.lit(json.dumps([b64encode(t).decode() for t in table])), "array<binary>").cast("array<string>")


def decoded(ids: Column, model: PieceModel) -> Column:
    """The text of a column of piece ids."""
    table = piece_texts(model)
    text = F.make_valid_utf8(F.array_join(F.transform(ids, lambda i: F.element_at(table, i + 1)), ""))
    return F.substring(text, 2, 2**31 - 1) if model.leading_blank else text


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Add ``piece_ids`` and ``n_pieces`` to ``docs``.

    NULL and empty texts have no pieces.  Texts are encoded whole, repeated rows alike; columns of these
    names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    encoded = docs.withColumn("piece_ids", encoder(docs.sparkSession, load_model(model_path))(text))
    return encoded.withColumn("n_pieces", F.size("piece_ids"))


def decode_pieces(docs: DataFrame, model_path: str, ids_col: str = "piece_ids", name: str = "decoded") -> DataFrame:
    """Add column ``name``, the text of ``ids_col``.

    It equals the encoded text but for U+2581, which the model writes for a blank and so comes back as one.
    NULL ids count as none.
    """
    ids = F.coalesce(F.col(ids_col), F.array().cast("array<int>"))
    return docs.withColumn(name, decoded(ids, load_model(model_path)))
