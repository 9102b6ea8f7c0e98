"""Exact duplicates: documents with the same text after collapsing white space.

Documents meet by a 128-bit hash of their text.  Within a hash the texts themselves are grouped,
so their bytes are compared and two texts that share a hash stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def content_hash(text: Column) -> Column:
    """128-bit hash of a text."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_text: Callable[[Column], Column] = content_hash
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the smallest id stays.  A NULL text counts as empty.  Rows that repeat both id
    and text are one document: they give one row and each counts in ``group_size``.  A NULL id
    is never preferred to another; a group of NULL ids only keeps that one.  An empty table gives
    an empty result, and other columns of ``docs`` are ignored.

    Texts are combined before the shuffle, so a text that fills a third of the table reaches
    its task as one row per input partition; only ids and hashes travel back to the documents.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), BLANKS, " ")
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("body")).select(
        "doc_id", "body", hash_text(F.col("body")).alias("hash"), F.sha2("body", 256).alias("text_sha256")
    )
    groups = (
        rows.groupBy("hash", "body", "text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .drop("body")
    )
    return (
        rows.select("doc_id", "hash", "text_sha256")
        .distinct()
        .join(groups, ["hash", "text_sha256"])
        .select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
        )
    )
