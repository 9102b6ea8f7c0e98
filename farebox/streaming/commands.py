"""Streaming governed job: apply zone commands as they arrive.

Each micro-batch is applied with the batch operator to the newest committed
history.  A batch commits in this order: new history at ``history/epoch=<id>``,
audit rows (anti-joined on their deterministic ids), rejects (anti-joined on
``seq``), and last a row in the manifest.  A batch replayed after a stop finds
its manifest row and is skipped; a batch stopped before its manifest row is
redone, and the anti-joins keep audit and rejects free of repeats.
Redelivered commands are dropped by the stream's ``seq`` de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farebox.operators import governed
from farebox.schemas import AUDIT_COLUMNS, COMMAND_COLUMNS, GOVERNED_HISTORY, ZONE_COMMANDS
from farebox.sources import sinks

_MANIFEST = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("history_path", T.StringType())])


def command_stream(spark: SparkSession, landing_dir: str, file_glob: str = "zone_commands*.parquet") -> DataFrame:
    """New command files in ``landing_dir`` as a stream, read with the declared schema."""
    return spark.readStream.schema(ZONE_COMMANDS).option("pathGlobFilter", file_glob).parquet(landing_dir)


def current_history_path(spark: SparkSession, out_dir: str, base_history_path: str, before_epoch: int | None = None) -> str:
    """Path of the newest committed history (the base history before the first commit)."""
    manifest_path = f"{out_dir}/manifest"
    if not sinks.path_exists(spark, manifest_path):
        return base_history_path
    m = spark.read.schema(_MANIFEST).parquet(manifest_path)
    if before_epoch is not None:
        m = m.where(F.col("epoch") < F.lit(before_epoch))
    row = m.agg(F.max_by("history_path", "epoch")).first()
    return row[0] if row and row[0] else base_history_path


def _committed(spark: SparkSession, out_dir: str, epoch_id: int) -> bool:
    manifest_path = f"{out_dir}/manifest"
    if not sinks.path_exists(spark, manifest_path):
        return False
    return spark.read.schema(_MANIFEST).parquet(manifest_path).where(F.col("epoch") == F.lit(epoch_id)).limit(1).count() > 0


def start_command_apply(
    commands: DataFrame, base_history_path: str, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Apply a command stream continuously, keeping history, audit and rejects current."""
    spark = commands.sparkSession

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        if _committed(spark, out_dir, epoch_id):
            return
        prev = current_history_path(spark, out_dir, base_history_path, before_epoch=epoch_id)
        history = spark.read.schema(GOVERNED_HISTORY).parquet(prev)
        batch = batch.select(*COMMAND_COLUMNS).persist()
        try:
            result = governed.apply_commands(history, batch)
            hist_path = f"{out_dir}/history/epoch={epoch_id}"
            sinks.overwrite(result.history, hist_path)
            sinks.append_new(spark, result.audit.select(*AUDIT_COLUMNS), f"{out_dir}/audit", "audit_id")
            sinks.append_new(spark, result.rejects, f"{out_dir}/rejects", "seq")
            manifest = spark.createDataFrame([(int(epoch_id), hist_path)], _MANIFEST)
            sinks.append(manifest, f"{out_dir}/manifest")
        finally:
            batch.unpersist()

    writer = commands.dropDuplicates(["seq"]).writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def final_history(spark: SparkSession, out_dir: str, base_history_path: str) -> DataFrame:
    return spark.read.schema(GOVERNED_HISTORY).parquet(current_history_path(spark, out_dir, base_history_path))
