"""Stages that prepare ``documents(doc_id, text, lang, source, n_chars)`` for training.

Each takes the session, the documents that are left and the folder with the other tables.
All but the last return the columns they were given, and ``n_chars`` follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import line_dedup, mixing, ngram_join, piece_codec, quality
from farebox.llm.queries import labelled_documents, piece_model
from farebox.operators.enrich import bounded_broadcast
from farebox.session import cut_lineage, new_work_dir

LEAST_QUALITY = 0.3


def number_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add ``_row``, a number that no other row has, as ids may be NULL or repeated.

    The rows are written to the shared folder, so that all later reads see the same numbers.
    """
    folder = new_work_dir(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Without labelled documents of both kinds nothing can be learned and all stay.
    """
    model = quality.fit_quality(labelled_documents(spark, base_dir, docs))
    return quality.add_quality(docs, model, name="_score").where(F.col("_score") >= LEAST_QUALITY).drop("_score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove lines that three or more documents hold from all but the last of them.

    Documents that had text and have none left are dropped; others stay, empty ones too.
    """
    kept = line_dedup.drop_repeated_lines(docs, line_dedup.build_index(docs))
    emptied = (F.col("n_dropped") > 0) & (F.btrim("text", F.lit(line_dedup.BLANK_CHARS)) == "")
    return kept.where(~emptied).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Near duplicates share 80% of their five-word shingles, directly or through others.  Rows are judged by
    their texts: of several with the smallest id one stays, and a text unlike all others stays whatever its id.
    A document without an id stays only if its group has none with an id.
    """
    # Orders documents by id and then text, so that a group's component is the document that stays.
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    rows = docs.withColumn("_key", key)
    groups = ngram_join.link_documents(rows, width=5, percent=80, id_col="_key").where(F.col("n_shingles") > 0)
    stays = F.col("doc_id") == F.col("component_id")
    counted = groups.groupBy(F.col("doc_id").alias("_key"), stays.alias("stays")).agg(F.count(F.lit(1)).alias("n"))
    surplus = cut_lineage(counted.where(~F.col("stays") | (F.col("n") > 1)).drop("n"))
    untouched = rows.join(bounded_broadcast(surplus.select("_key")), "_key", "left_anti")
    repeated = rows.join(bounded_broadcast(surplus.where("stays").select("_key")), "_key", "left_semi")
    return untouched.unionByName(repeated.dropDuplicates(["_key"])).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come in their target shares.

    Every row counts as a document of its own, also if its id is NULL or repeated.
    """
    rows = number_rows(spark, docs)
    copies = mixing.mix_sources(rows, row_col="_row").where(F.col("copies") > 0).select("_row", "copies")
    repeated = rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return piece_codec.encode_pieces(docs, piece_model()).select("doc_id", "source", "n_pieces", "piece_ids")
