"""A pipeline that turns a folder of documents into training sequences.

``STAGES`` names its steps in order.  Each takes ``(spark, docs, base_dir)`` and works on all documents
that the step before has kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm import stages
from farebox.session import new_work_dir
from farebox.sources.tables import read_table

STAGES = [
    ("quality", stages.keep_good_documents),
    ("lines", stages.drop_repeated_lines),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("mix", stages.mix_sources),
    ("encode", stages.encode_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs, folder = read_table(spark, base_dir, "documents"), new_work_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
