"""Sinks: whole-table writes to new locations, appends, and named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_new(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a whole table to a location that must not exist yet.

    Spark's file commit makes the folder visible only after all tasks commit,
    so a stopped run never leaves a half-written table at ``path``.  Writing
    over the table a plan reads from is impossible by construction.
    """
    df.write.mode("errorifexists").format(fmt).save(path)


def overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` (never a table the plan reads)."""
    df.write.mode("overwrite").format(fmt).save(path)


def append(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Add rows to the table at ``path``, creating it when absent."""
    df.write.mode("append").format(fmt).save(path)


def append_new(spark: SparkSession, df: DataFrame, path: str, key: str, fmt: str = "parquet") -> None:
    """Append the rows of ``df`` whose ``key`` is not yet in the table at ``path``.

    With deterministic keys this makes a retried append add nothing twice.
    """
    if path_exists(spark, f"{path}/_SUCCESS") or path_exists(spark, path):
        have = spark.read.format(fmt).load(path).select(key)
        df = df.join(have, key, "left_anti")
    append(df, path, fmt)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_or_empty(spark: SparkSession, path: str | None, schema, fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, or an empty table of ``schema`` when none exists yet."""
    if path and path_exists(spark, path):
        return spark.read.schema(schema).format(fmt).load(path)
    return spark.createDataFrame([], schema)


def publish_views(layers: dict[str, DataFrame]) -> None:
    """Publish DataFrames under stable names for SQL users (temporary views)."""
    for name, df in layers.items():
        df.createOrReplaceTempView(name)
