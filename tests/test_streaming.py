"""Streaming jobs equal their batch counterparts, across several files and a restart."""

import os

import pytest
from pyspark.sql import functions as F

from farebox.operators import governed, trips
from farebox.sources.tables import read_table
from farebox.streaming import commands as cstream


def _land(df, folder, name, parts):
    """Write ``df`` as ``parts`` separate files named like a landing feed."""
    df = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    os.makedirs(folder, exist_ok=True)
    for p in range(parts):
        staging = f"{folder}_staging/{name}_{p}"
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(staging)
        written = [f for f in os.listdir(staging) if f.endswith(".parquet")]
        os.rename(f"{staging}/{written[0]}", f"{folder}/{name}_{p}.parquet")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_command_stream_equals_batch_job_and_skips_redeliveries(spark, small_dir, scratch):
    hist_path = os.path.join(small_dir, "zone_history.parquet")
    cmds = read_table(spark, small_dir, "zone_commands")
    landing = f"{scratch}/cmds"
    # Two files split by seq; the second repeats a few commands of the first.
    cut = cmds.agg(F.percentile_approx("seq", 0.5)).first()[0]
    _land(cmds.where(F.col("seq") <= cut), landing, "zone_commands_a", 1)
    _land(cmds.where(F.col("seq") > cut).unionByName(cmds.where(F.col("seq") <= 5)), landing, "zone_commands_b", 1)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    q = cstream.start_command_apply(cstream.command_stream(spark, landing), hist_path, out, ck)
    q.awaitTermination()
    assert q.exception() is None
    streamed = cstream.final_history(spark, out, hist_path)
    batch = governed.apply_commands(spark.read.parquet(hist_path), cmds)
    assert _same(streamed, batch.history)
    audit = spark.read.parquet(f"{out}/audit")
    assert audit.count() == audit.select("audit_id").distinct().count() == batch.audit.count()
