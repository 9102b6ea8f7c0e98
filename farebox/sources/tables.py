"""Table scans by folder and name, with optional declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet below ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession, base_dir: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Table ``name`` as a stream of its files, whether it is stored as one file or as a folder of them."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The braces make the path a pattern; a stream takes a plain path for a folder and refuses a file.
    return reader.parquet(table_path(base_dir, f"{{{name}}}"))


def _fits(declared: T.DataType, found: T.DataType) -> bool:
    if declared == found:
        return True
    # Timestamps with and without zone are both accepted where a timestamp is declared.
    ts = (T.TimestampType, T.TimestampNTZType)
    return isinstance(declared, ts) and isinstance(found, ts)


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail when a file lacks a declared column or stores it with another type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif not _fits(f.dataType, have[f.name]):
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{what} does not fit its declared schema: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with a declared schema, failing when the files do not fit it.

    The check reads only file footers; the scan itself then uses the declared
    schema, so no type inference happens per file.
    """
    if fmt == "parquet":
        check_schema(spark.read.parquet(path).schema, schema, path)
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
    return spark.read.schema(schema).format(fmt).load(path)

