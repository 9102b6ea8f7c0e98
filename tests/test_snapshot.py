"""Laws of the snapshot history refresh."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from farebox.operators import snapshot
from farebox.plans import zone_snapshots
from farebox.schemas import ZONE_LOOKUP


def _accepted(spark, base):
    validated = snapshot.validate_lookup(snapshot.normalize_lookup(spark.read.parquet(f"{base}/zone_lookup_raw.parquet")))
    return snapshot.accepted(validated)


def _refresh_day_by_day(acc, dates):
    history = None
    for d in dates:
        day = acc.where(F.col("snapshot_date") == F.lit(d)).drop("snapshot_date")
        history = snapshot.refresh(history, day, snapshot.run_ts_of(d))
    return history


def test_replay_equals_refreshing_day_by_day_and_laws_hold(spark, odd_dir):
    acc = _accepted(spark, odd_dir)
    dates = sorted(r[0] for r in acc.select("snapshot_date").distinct().collect())
    stepwise = _refresh_day_by_day(acc, dates)
    replayed = snapshot.replay(acc)
    assert stepwise.exceptAll(replayed).count() == 0 and replayed.exceptAll(stepwise).count() == 0

    # One current row per key, versions 1..n, closed rows end where the next version starts.
    per_key = replayed.groupBy("zone_bk_location_id").agg(
        F.sum(F.col("is_current").cast("int")).alias("cur"), F.count("*").alias("n"), F.max("version").alias("vmax")
    )
    assert per_key.where("cur <> 1 OR n <> vmax").count() == 0
    w = Window.partitionBy("zone_bk_location_id").orderBy("version")
    gaps = replayed.withColumn("next_from", F.lead("effective_from_ts").over(w)).where(
        F.col("next_from").isNotNull() & ~F.col("effective_to_ts").eqNullSafe(F.col("next_from"))
    )
    assert gaps.count() == 0

    # Applying the last day again changes nothing.
    last = dates[-1]
    again = snapshot.refresh(replayed, acc.where(F.col("snapshot_date") == F.lit(last)).drop("snapshot_date"), snapshot.run_ts_of(last))
    assert again.exceptAll(replayed).count() == 0 and replayed.exceptAll(again).count() == 0


def test_null_name_is_a_change_and_empty_service_zone_is_not(spark):
    # Made-up lookup days: key 1 loses its name, key 2 swaps NULL for empty service zone.
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    raw = spark.createDataFrame(
        [
            (d1, "1", "B", "Alpha", "Yellow"),
            (d1, "2", "B", "Beta", None),
            (d2, "1", "B", None, "Yellow"),
            (d2, "2", "B", "Beta", ""),
        ],
        ZONE_LOOKUP,
    )
    acc = snapshot.accepted(snapshot.validate_lookup(snapshot.normalize_lookup(raw)))
    hist = snapshot.replay(acc)
    versions = {(r["zone_bk_location_id"], r["version"]): r for r in hist.collect()}
    assert set(versions) == {(1, 1), (1, 2), (2, 1)}
    assert versions[(1, 2)]["zone_name"] is None and versions[(2, 1)]["service_zone"] is None


def test_validation_rejects_null_and_conflicting_keys(spark):
    # Made-up lookup rows: repeats collapse, blank-padded and zero-padded ids read as numbers.
    d = dt.date(2024, 3, 1)
    raw = spark.createDataFrame(
        [
            (d, " 17", "B", "Z", "S"),
            (d, "0017", "B", "Z", "S"),
            (d, "18", "B", "Z", None),
            (d, "18", "B", "Z", ""),
            (d, "N/A", "B", "Z", "S"),
            (d, "1e3", "B", "Z", "S"),
            (d, None, "B", "Z", "S"),
            (d, "99999999999", "B", "Z", "S"),
        ],
        ZONE_LOOKUP,
    )
    v = snapshot.validate_lookup(snapshot.normalize_lookup(raw))
    rows = sorted((r["zone_bk_location_id"] or -1, r["copies"], r["reject_reason"] or "") for r in v.collect())
    assert rows == [(-1, 4, "null_key"), (17, 2, ""), (18, 1, "conflict"), (18, 1, "conflict")]


def test_refresh_job_writes_a_new_history_and_is_repeatable(spark, small_dir, scratch):
    lookup = os.path.join(small_dir, "zone_lookup_raw.parquet")
    dates = zone_snapshots.lookup_dates(spark.read.parquet(lookup))
    first = zone_snapshots.snapshot_refresh_job(spark, lookup, None, f"{scratch}/r1", dates[0])
    second = zone_snapshots.snapshot_refresh_job(spark, lookup, first["history"], f"{scratch}/r2", dates[1])
    again = zone_snapshots.snapshot_refresh_job(spark, lookup, second["history"], f"{scratch}/r3", dates[1])
    h2, h3 = spark.read.parquet(second["history"]), spark.read.parquet(again["history"])
    assert h2.exceptAll(h3).count() == 0 and h3.exceptAll(h2).count() == 0
    # The history that was read stays as it was.
    assert spark.read.parquet(first["history"]).where("NOT is_current").count() == 0
