"""Snapshot history plans over the daily zone lookup files below ``base_dir``.

Parameters that pick a lookup day default as the reports describe: the
earliest day for an initial load, the second day for change detection and the
latest day for a refresh.  ``snapshot_refresh_job`` is the whole daily job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import enrich, golden, snapshot
from farebox.schemas import SNAPSHOT_HISTORY, ZONE_LOOKUP
from farebox.session import new_work_dir
from farebox.sources import sinks
from farebox.sources.tables import read_declared, read_table


def _lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "zone_lookup_raw")


def _validated(spark: SparkSession, base_dir: str, actor=snapshot.DEFAULT_ACTOR, reason=snapshot.DEFAULT_REASON) -> DataFrame:
    return snapshot.validate_lookup(snapshot.normalize_lookup(_lookup(spark, base_dir), actor, reason))


def lookup_dates(lookup: DataFrame) -> list[dt.date]:
    """The delivered lookup dates, ascending (one small aggregate)."""
    return [r[0] for r in lookup.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]


def _pick(dates: list[dt.date], snapshot_date, position: int) -> dt.date | None:
    if snapshot_date is not None:
        return snapshot_date if isinstance(snapshot_date, dt.date) else dt.date.fromisoformat(str(snapshot_date))
    if not dates:
        return None
    return dates[min(position, len(dates) - 1)] if position >= 0 else dates[position]


def _day(accepted: DataFrame, day: dt.date | None) -> DataFrame:
    return accepted.where(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")


def _history_before(accepted: DataFrame, day: dt.date | None) -> DataFrame:
    return snapshot.replay(accepted.where(F.col("snapshot_date") < F.lit(day)))


def zone_lookup_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return _validated(spark, base_dir).drop("updated_by", "change_reason")


def scd2_initial_load(spark: SparkSession, base_dir: str, snapshot_date=None) -> DataFrame:
    validated = _validated(spark, base_dir)
    day = _pick(lookup_dates(validated), snapshot_date, 0)
    if day is None:
        return spark.createDataFrame([], SNAPSHOT_HISTORY)
    return snapshot.initial_load(_day(snapshot.accepted(validated), day), snapshot.run_ts_of(day))


def _changes(spark: SparkSession, base_dir: str, snapshot_date=None):
    validated = _validated(spark, base_dir)
    day = _pick(lookup_dates(validated), snapshot_date, 1)
    acc = snapshot.accepted(validated)
    history = _history_before(acc, day)
    return snapshot.detect_changes(_day(acc, day), history), history, day


def scd2_detect_changes(spark: SparkSession, base_dir: str, snapshot_date=None) -> DataFrame:
    return _changes(spark, base_dir, snapshot_date)[0]


def scd2_keys_to_close(spark: SparkSession, base_dir: str, snapshot_date=None) -> DataFrame:
    return snapshot.keys_to_close(_changes(spark, base_dir, snapshot_date)[0])


def scd2_close_changed(spark: SparkSession, base_dir: str, snapshot_date=None) -> DataFrame:
    changes, history, day = _changes(spark, base_dir, snapshot_date)
    return snapshot.close_changed(history, snapshot.keys_to_close(changes), snapshot.run_ts_of(day))


def scd2_new_versions(spark: SparkSession, base_dir: str, snapshot_date=None) -> DataFrame:
    changes, _, day = _changes(spark, base_dir, snapshot_date)
    return snapshot.new_versions(changes, snapshot.run_ts_of(day))


def scd2_snapshot_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot.replay(snapshot.accepted(_validated(spark, base_dir)))


def zone_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    validated = _validated(spark, base_dir)
    return snapshot.snapshot_diff(snapshot.accepted(validated), validated)


def zone_snapshot_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location, on how many lookup days its name, borough or service zone changed."""
    return snapshot.churn(snapshot.accepted(_validated(spark, base_dir)))


def zone_lookup_vs_golden(spark: SparkSession, base_dir: str, snapshot_date=None) -> DataFrame:
    """The accepted rows of one lookup day (default the latest) against the golden zone names."""
    validated = _validated(spark, base_dir)
    day = _pick(lookup_dates(validated), snapshot_date, -1)
    zones = enrich.resolve_golden(read_table(spark, base_dir, "zone_crosswalk"), read_table(spark, base_dir, "zone_golden"))
    return enrich.lookup_vs_golden(_day(snapshot.accepted(validated), day), zones)


def snapshot_refresh_job(
    spark: SparkSession,
    lookup_path: str,
    history_path: str | None,
    out_dir: str,
    snapshot_date=None,
    actor: str = snapshot.DEFAULT_ACTOR,
    reason: str = snapshot.DEFAULT_REASON,
) -> dict[str, str]:
    """The daily refresh job: apply one validated lookup day to the stored history.

    * The lookup is read with its declared schema (a file that does not fit
      fails the job before anything is written).
    * Rejected lookup rows are quarantined at ``out_dir/rejects``.
    * With no stored history (``history_path`` absent) the day is an initial
      load, which creates the history table.
    * The new history is written as one commit to ``out_dir/history``, never
      over the table being read, so a run stopped midway leaves the previous
      history readable and unchanged.  Rerunning the same day on the new
      history changes nothing.

    * A day before the newest version of the stored history is refused, as it would
      close versions before they began.
    * A run that stopped before its history was written can be repeated in its folder.

    Returns the written paths.
    """
    lookup = read_declared(spark, lookup_path, ZONE_LOOKUP)
    day = _pick(lookup_dates(lookup), snapshot_date, -1)
    day_rows = lookup.where(F.col("snapshot_date") == F.lit(day))
    validated = snapshot.validate_lookup(snapshot.normalize_lookup(day_rows, actor, reason))
    has_history = history_path is not None and sinks.path_exists(spark, history_path)
    history = spark.read.schema(SNAPSHOT_HISTORY).parquet(history_path) if has_history else None
    if history is not None and day is not None:
        late = history.where(F.col("effective_from_ts") > snapshot.run_ts_of(day))
        if late.take(1):
            raise ValueError(f"lookup day {day} is older than the stored history")
    incoming = snapshot.accepted(validated).drop("snapshot_date")
    new_history = snapshot.refresh(history, incoming, snapshot.run_ts_of(day))
    paths = {"history": f"{out_dir}/history", "rejects": f"{out_dir}/rejects"}
    sinks.overwrite(validated.where(F.col("reject_reason").isNotNull()), paths["rejects"])
    sinks.write_new(new_history, paths["history"])
    return paths


def scd2_snapshot_refresh(spark: SparkSession, base_dir: str, snapshot_date=None) -> DataFrame:
    """Run the daily job for one day (default the latest) on the history of all earlier days.

    The stored history of the earlier days is rebuilt in one set-based pass
    (``replay``, equal to refreshing day after day) and written once; the
    daily job then applies the chosen day to it and writes the new history.
    """
    lookup_path = f"{base_dir.rstrip('/')}/zone_lookup_raw.parquet"
    lookup = read_declared(spark, lookup_path, ZONE_LOOKUP)
    day = _pick(lookup_dates(lookup), snapshot_date, -1)
    if day is None:
        return spark.createDataFrame([], SNAPSHOT_HISTORY)
    work = new_work_dir(spark, "snapshot-refresh")
    acc = snapshot.accepted(snapshot.validate_lookup(snapshot.normalize_lookup(lookup)))
    history_path = None
    if acc.where(F.col("snapshot_date") < F.lit(day)).limit(1).count() > 0:
        history_path = f"{work}/stored"
        sinks.write_new(_history_before(acc, day), history_path)
    paths = snapshot_refresh_job(spark, lookup_path, history_path, f"{work}/run", day)
    return spark.read.schema(SNAPSHOT_HISTORY).parquet(paths["history"])


def golden_build_job(spark: SparkSession, history: DataFrame, lookup: DataFrame, out_dir: str) -> dict[str, str]:
    """Build the golden zones from the governed history and the latest lookup, and write them below ``out_dir``.

    ``crosswalk`` has one active mapping per location and ``golden`` one current row per golden zone, as trip enrichment
    reads them; ``located`` has every location with its golden zone and the source of its name.
    """
    validated = snapshot.validate_lookup(snapshot.normalize_lookup(lookup))
    day = _day(snapshot.accepted(validated), _pick(lookup_dates(validated), None, -1))
    paths = {k: f"{out_dir}/{k}" for k in ("located", "crosswalk", "golden")}
    sinks.write_new(golden.golden_zones(golden.located_zones(history, day)), paths["located"])
    located = spark.read.parquet(paths["located"])
    sinks.write_new(located.select("location_id", "golden_zone_id", F.lit(True).alias("active_flag")), paths["crosswalk"])
    lowest = located.where(F.col("location_id") == F.col("golden_zone_id"))
    sinks.write_new(lowest.select("golden_zone_id", "canonical_zone_name", "borough", F.lit(True).alias("current_flag")), paths["golden"])
    return paths


def zone_golden_build(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "golden-build")
    paths = golden_build_job(spark, read_table(spark, base_dir, "zone_history"), _lookup(spark, base_dir), out)
    return spark.read.parquet(paths["located"])
