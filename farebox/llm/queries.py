"""The operators applied to the ``documents``, ``labels`` and ``pages`` tables of a folder.

Every function takes the session and the folder with ``<table>.parquet`` and covers the whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    exact_dedup,
    fill_in_middle,
    language_model,
    line_dedup,
    mixing,
    ngram_join,
    piece_codec,
    quality,
    sketch_join,
    token_counts,
    warc,
)
from farebox.session import new_work_dir
from farebox.sources.tables import read_table


def piece_model() -> str:
    """Path of the byte-pair piece model below the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(one_in: int) -> Column:
    """One document in so many, by a checksum of its id: models don't learn from these."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % one_in == 0, F.lit(False))


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which of them stays."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens per document, and whether it exceeds a context of 4,096."""
    docs = token_counts.count_tokens(read_table(spark, base_dir, "documents"), piece_model())
    return docs.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def page_number(record: str) -> Column:
    return F.regexp_extract(record, r"^urn:page:(-?\d+)$", 1).try_cast("long")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archives."""
    files = warc.write_archives(read_table(spark, base_dir, "pages"), new_work_dir(spark, "archives"))
    return warc.read_archives(spark, files).select(
        page_number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_number("refers_to").alias("refers_to"),
        "digest_ok",
    )


def labelled_documents(spark: SparkSession, base_dir: str, docs: DataFrame) -> DataFrame:
    """Documents to learn quality from: labelled ones that aren't held out."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return docs.select("doc_id", "text").where(~held_out(5)).join(labels, "doc_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that a document is of good quality."""
    docs = read_table(spark, base_dir, "documents")
    model = quality.fit_quality(labelled_documents(spark, base_dir, docs))
    scored = quality.add_quality(docs, model)
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document without the lines that others repeat."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs, line_dedup.build_index(docs))
    return kept.select("doc_id", "n_lines", F.col("n_dropped").cast("long"), F.sha2("text", 256).alias("kept_sha256"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the mix takes each document."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    coded = piece_codec.decode_pieces(piece_codec.encode_pieces(docs, piece_model()), piece_model())
    same = F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), "▁", " ")
    return coded.select("doc_id", "n_pieces", "piece_ids", same.alias("restored"))


def linked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return ngram_join.link_documents(read_table(spark, base_dir, "documents"), width=4, percent=85)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their word pairs, and which of them stays."""
    return sketch_join.near_duplicates(read_table(spark, base_dir, "documents"), width=2, percent=80)


def middle_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document is cut and rearranged to train filling gaps, with digests of the example and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(read_table(spark, base_dir, "documents").select("doc_id", "text"), with_output=False)
    columns = ("form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
    return made.select("doc_id", F.col("n_lines").alias("n"), *columns)


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document under a language model of the documents that aren't held out."""
    return language_model.score_texts(read_table(spark, base_dir, "documents"), held_out(10))
