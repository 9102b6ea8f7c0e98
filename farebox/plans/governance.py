"""Governed zone history plans: command application, audit and history reports.

Functions named after a report take ``(spark, base_dir)`` and read
``zone_history``, ``zone_commands`` and ``version_audit`` below ``base_dir``.
``command_apply_job`` is the whole governed job with its writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.times import utc_month_start
from farebox.operators import audit, governed, history
from farebox.schemas import AUDIT_COLUMNS, GOVERNED_HISTORY, ZONE_COMMANDS
from farebox.session import new_work_dir
from farebox.sources import sinks
from farebox.sources.tables import read_table


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "zone_history")


def _commands(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "zone_commands")


def _apply(spark: SparkSession, base_dir: str, kinds=governed.ALL_COMMANDS) -> governed.GovernedResult:
    return governed.apply_commands(_history(spark, base_dir), _commands(spark, base_dir), kinds)


def mdm_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return _apply(spark, base_dir, [governed.UPSERT]).history


def mdm_upsert_create(spark: SparkSession, base_dir: str) -> DataFrame:
    return governed.upsert_outcomes(_apply(spark, base_dir, [governed.UPSERT]), governed.CREATE)


def mdm_upsert_touch(spark: SparkSession, base_dir: str) -> DataFrame:
    return governed.upsert_outcomes(_apply(spark, base_dir, [governed.UPSERT]), governed.TOUCH)


def mdm_upsert_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return governed.upsert_outcomes(_apply(spark, base_dir, [governed.UPSERT]), governed.CHANGE)


def mdm_approve(spark: SparkSession, base_dir: str) -> DataFrame:
    return _apply(spark, base_dir, [governed.APPROVE]).history


def mdm_rollback(spark: SparkSession, base_dir: str) -> DataFrame:
    return _apply(spark, base_dir, [governed.ROLLBACK]).history


def mdm_audit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return _apply(spark, base_dir).audit


def mdm_rejected_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    return _apply(spark, base_dir).rejects


class RejectedCommand(ValueError):
    """A log has a command that can't be applied; ``command`` is the first one, with its reason."""

    def __init__(self, command: dict):
        self.command = command
        super().__init__("command {seq} ({command} of {location_id} by {actor}) is rejected: {reject_reason}".format(**command))


def _claim_folder(spark: SparkSession, commands: DataFrame, history_path: str | None, out_dir: str) -> None:
    """Tie ``out_dir`` to one log and history, so that outputs of another run are never taken for this one's."""
    content = F.xxhash64(*commands.columns).cast("decimal(38,0)")
    own = commands.agg(F.count(F.lit(1)).alias("commands"), F.coalesce(F.sum(content), F.lit(0)).cast("string").alias("content"))
    own = own.withColumn("history", F.lit(history_path or "")).first()
    path = f"{out_dir}/inputs"
    if not sinks.path_exists(spark, f"{path}/_SUCCESS"):
        if sinks.path_exists(spark, f"{out_dir}/history"):
            raise ValueError(f"{out_dir} holds a history of unknown origin; choose another folder")
        sinks.overwrite(spark.createDataFrame([own]), path)
    elif spark.read.parquet(path).select(*own.__fields__).first() != own:
        raise ValueError(f"{out_dir} belongs to another command log or history; choose another folder")


def command_apply_job(
    spark: SparkSession,
    history_path: str | None,
    commands_path: str,
    out_dir: str,
    audit_path: str | None = None,
    applied_seq_path: str | None = None,
    strict: bool = False,
) -> dict[str, str]:
    """The whole governed job: apply a command log and write its outputs.

    * Redelivered commands (a ``seq`` seen before, in this log or in an
      earlier run recorded at ``applied_seq_path``) are dropped.
    * The new history is written as one commit to ``out_dir/history``, a new
      location; the input history is never overwritten, so a stopped run
      leaves it readable and unchanged.
    * Audit rows are appended to ``audit_path`` after anti-joining on their
      deterministic ids, and applied sequence numbers after anti-joining on
      ``seq``.
    * Rejected commands are written to ``out_dir/rejects``.  With ``strict`` the job raises
      ``RejectedCommand`` instead and leaves ``out_dir`` untouched, so that the corrected log can go there.
    * Without a history (``history_path`` None or absent) the log starts one.
    * ``out_dir`` serves one log and history; another is refused before anything is applied.

    Rerunning the job with the same inputs and ``out_dir`` after a stop
    resumes it: outputs already committed are kept, a partial one is
    rewritten, and the anti-joins keep appended rows from repeating.  History
    and audit are separate commits, not one transaction: readers take the
    history at ``out_dir/history`` once the job returns.
    """
    hist = sinks.read_or_empty(spark, history_path, GOVERNED_HISTORY)
    cmds = spark.read.schema(ZONE_COMMANDS).parquet(commands_path)
    log = cmds
    if not strict:
        _claim_folder(spark, log, history_path, out_dir)
    if applied_seq_path and sinks.path_exists(spark, f"{applied_seq_path}/_SUCCESS"):
        seen = spark.read.parquet(applied_seq_path).select("seq")
        cmds = cmds.join(seen, "seq", "left_anti")
    result = governed.apply_commands(hist, cmds)
    if strict and (first := result.rejects.orderBy("seq").first()):
        raise RejectedCommand(first.asDict())
    if strict:
        _claim_folder(spark, log, history_path, out_dir)
    paths = {"history": f"{out_dir}/history", "rejects": f"{out_dir}/rejects"}
    for name, df in (("history", result.history), ("rejects", result.rejects)):
        if not sinks.path_exists(spark, f"{paths[name]}/_SUCCESS"):
            sinks.overwrite(df, paths[name])
    audit_out = audit_path or f"{out_dir}/audit"
    sinks.append_new(spark, result.audit.select(*AUDIT_COLUMNS), audit_out, "audit_id")
    paths["audit"] = audit_out
    if applied_seq_path:
        sinks.append_new(spark, cmds.select("seq").distinct(), applied_seq_path, "seq")
        paths["applied_seq"] = applied_seq_path
    return paths


def mdm_command_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "mdm-command-apply")
    paths = command_apply_job(
        spark, f"{base_dir}/zone_history.parquet", f"{base_dir}/zone_commands.parquet", out
    )
    return spark.read.schema(GOVERNED_HISTORY).parquet(paths["history"])


def mdm_first_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start the governed store from the command log alone: its history, audit trail and rejects."""
    paths = command_apply_job(spark, None, f"{base_dir}/zone_commands.parquet", new_work_dir(spark, "mdm-first-run"))
    return spark.read.schema(GOVERNED_HISTORY).parquet(paths["history"])


def mdm_strict_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the command log only if all of it is valid; one row says whether it was, or what is wrong first."""
    fields = ("seq", "command", "location_id", "actor", "reject_reason")
    out = new_work_dir(spark, "mdm-strict-apply")
    try:
        command_apply_job(spark, f"{base_dir}/zone_history.parquet", f"{base_dir}/zone_commands.parquet", out, strict=True)
        failed = None
    except RejectedCommand as e:
        failed = e.command
    commands = _commands(spark, base_dir).select("seq").distinct().count()
    row = (failed is None, commands, *((failed or {}).get(f) for f in fields))
    return spark.createDataFrame(
        [row], "applied boolean, commands long, failed_seq long, command string, location_id int, actor string, reject_reason string"
    )


def mdm_actor_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Governed commands per actor, month, type and outcome, to see who changes zones and how often it fails."""
    rejects = _apply(spark, base_dir).rejects.select("seq", "reject_reason")
    month = utc_month_start("at_ts").alias("month")
    keys = ["actor", "month", "command"]
    commands = _commands(spark, base_dir).dropDuplicates(["seq"]).select("seq", "actor", month, "command").join(rejects, "seq", "left")
    counted = commands.groupBy(*keys, "reject_reason").agg(F.count(F.lit(1)).alias("commands"))
    return counted.withColumn("share", F.col("commands") / F.sum("commands").over(Window.partitionBy(*keys)))


def mdm_self_approvals(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.self_approvals(_history(spark, base_dir))


def scd2_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.current_versions(_history(spark, base_dir))


def scd2_version_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.version_lookup(_history(spark, base_dir), _commands(spark, base_dir))


def scd2_history_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.history_window(_history(spark, base_dir))


def scd2_list_versions(spark: SparkSession, base_dir: str, location_id: int = 1) -> DataFrame:
    return history.list_versions(_history(spark, base_dir), location_id)


def scd2_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.constraint_violations(_history(spark, base_dir))


def scd2_as_of(spark: SparkSession, base_dir: str, as_of="2023-12-31 00:00:00") -> DataFrame:
    return history.as_of(_history(spark, base_dir), as_of)


def gate_pending_approvals(spark: SparkSession, base_dir: str, as_of="2024-03-01 00:00:00") -> DataFrame:
    return history.pending_approvals(_history(spark, base_dir), as_of)


def zone_changes_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.changes_by_month(_history(spark, base_dir))


def audit_history_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.reconcile(_history(spark, base_dir), read_table(spark, base_dir, "version_audit"))


def audit_details_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.flatten_details(read_table(spark, base_dir, "version_audit"))


def zone_history_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.validity_breaks(_history(spark, base_dir))


def mdm_approval_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.approval_latency(_history(spark, base_dir))


def mdm_stale_zones(spark: SparkSession, base_dir: str, as_of="2024-03-01 00:00:00", min_days: int = 30) -> DataFrame:
    return history.stale_versions(_history(spark, base_dir), as_of, min_days)
