"""Whole jobs: declared schemas, side outputs, reruns, publication gating, watermarks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from farebox.operators import reports, snapshot, trips
from farebox.plans import trip_jobs, zone_snapshots
from farebox.sources.tables import read_table


def test_curated_load_writes_all_outputs_and_reruns_cleanly(spark, small_dir, scratch):
    raw_path = os.path.join(small_dir, "taxi_trips_raw.parquet")
    cross, golden = read_table(spark, small_dir, "zone_crosswalk"), read_table(spark, small_dir, "zone_golden")
    out = f"{scratch}/load"
    paths = trip_jobs.curated_load_job(spark, raw_path, cross, golden, out)
    first = {k: spark.read.parquet(v).count() for k, v in paths.items()}
    paths = trip_jobs.curated_load_job(spark, raw_path, cross, golden, out)
    assert {k: spark.read.parquet(v).count() for k, v in paths.items()} == first

    staged = trips.stage_trips(spark.read.parquet(raw_path))
    clean = trips.clean_trips(staged).count()
    assert clean + first["quarantine"] == staged.count()
    rates = {r["rule"]: r for r in spark.read.parquet(paths["pass_rates"]).collect()}
    assert set(rates) == {"time_order", "distance_range", "amount_range"}
    assert all(r["total_rows"] == staged.count() for r in rates.values())
    assert spark.sql(f"SELECT count(*) FROM {trip_jobs.ENRICHED_VIEW}").first()[0] == first["curated"]
    assert spark.sql(f"SELECT count(*) FROM {trip_jobs.STAGING_VIEW}").first()[0] == staged.count()


def test_declared_schema_rejects_a_file_that_does_not_fit(spark, small_dir, scratch):
    bad = f"{scratch}/bad_trips"
    spark.read.parquet(os.path.join(small_dir, "taxi_trips_raw.parquet")).withColumn(
        "trip_distance", F.col("trip_distance").cast("string")
    ).write.parquet(bad)
    cross, golden = read_table(spark, small_dir, "zone_crosswalk"), read_table(spark, small_dir, "zone_golden")
    with pytest.raises(ValueError, match="trip_distance"):
        trip_jobs.curated_load_job(spark, bad, cross, golden, f"{scratch}/out")
    missing = f"{scratch}/missing_col"
    spark.read.parquet(os.path.join(small_dir, "zone_lookup_raw.parquet")).drop("Zone").write.parquet(missing)
    with pytest.raises(ValueError, match="Zone"):
        zone_snapshots.snapshot_refresh_job(spark, missing, None, f"{scratch}/out2")


def test_publication_follows_the_all_checkpoint(spark, small_dir, scratch):
    curated = f"{scratch}/curated"
    spark.read.parquet(os.path.join(small_dir, "taxi_trips_raw.parquet")).limit(5).write.parquet(curated)
    schema = "checkpoint string, value double, passed boolean"
    good = spark.createDataFrame([("freshness", 1.0, True), ("all", None, True)], schema)
    bad = spark.createDataFrame([("freshness", 1e9, False), ("all", None, False)], schema)
    log = f"{scratch}/log"
    out, trips_of = f"{scratch}/out", spark.read.parquet(curated)
    assert trip_jobs.publish_if_passed_job(spark, bad, trips_of, out)[1] is None
    assert trip_jobs.published(spark, out) is None
    rows, path = trip_jobs.publish_if_passed_job(spark, good, trips_of, out)
    assert rows.count() == 2 and spark.read.parquet(path).count() == 5
    # A later failure keeps the publication; a later success takes its place.
    trip_jobs.publish_if_passed_job(spark, bad, trips_of.limit(0), out)
    assert trip_jobs.published(spark, out).count() == 5
    trip_jobs.publish_if_passed_job(spark, good, trips_of.limit(2), out)
    assert trip_jobs.published(spark, out).count() == 2
    assert spark.read.parquet(f"{out}/run_log").count() == 8


def test_run_checkpoints_have_seven_rows(spark, odd_dir, scratch):
    rows = {r["checkpoint"]: r for r in trip_jobs.run_checkpoints(spark, odd_dir, scratch).collect()}
    assert (trip_jobs.published(spark, scratch) is not None) == rows["all"]["passed"]
    trip_jobs.run_checkpoints(spark, odd_dir, scratch)
    assert spark.read.parquet(f"{scratch}/run_log").count() == 14
    assert set(rows) == {"freshness", "time_order", "distance_range", "amount_range", "pending_approvals", "audit_complete", "all"}
    others = [r["passed"] for k, r in rows.items() if k != "all"]
    assert rows["all"]["passed"] == all(others)


def test_snapshot_refresh_resumes_and_refuses_older_days(spark, small_dir, scratch):
    lookup = os.path.join(small_dir, "zone_lookup_raw.parquet")
    dates = zone_snapshots.lookup_dates(spark.read.parquet(lookup))
    spark.range(1).write.parquet(f"{scratch}/run/rejects")  # left by a run that stopped before its history
    paths = zone_snapshots.snapshot_refresh_job(spark, lookup, None, f"{scratch}/run", dates[-1])
    assert spark.read.parquet(paths["history"]).count() > 0
    with pytest.raises(ValueError, match="older than the stored history"):
        zone_snapshots.snapshot_refresh_job(spark, lookup, paths["history"], f"{scratch}/older", dates[0])


def test_snapshot_churn_counts_every_change(spark):
    days = [(1, 1, "A", "X", None), (1, 3, "a", "X", ""), (1, 4, "A", "Y", ""), (2, 2, "B", None, "Z")]
    rows = spark.createDataFrame(days, "zone_bk_location_id int, snapshot_date int, zone_name string, borough string, service_zone string")
    assert sorted(map(tuple, snapshot.churn(rows).collect())) == [(1, 3, 2, 1, 0, 2), (2, 1, 0, 0, 0, 0)]


def test_amount_consistency_tells_unchecked_from_inconsistent(spark):
    day = dt.datetime(2024, 3, 5, 8)
    trips_of = [(1, day, 20.0, 10.0, 5.0, 0.0), (1, day, 20.01, 10.0, 5.0, 0.0), (1, day, 20.0, 10.0, None, 0.0)]
    clean = spark.createDataFrame(trips_of, "VendorID int, pickup_ts timestamp_ntz, total_amount double, fare_amount double, tip_amount double, tolls_amount double")
    assert [tuple(r) for r in reports.amount_consistency(clean).collect()] == [(1, dt.date(2024, 3, 5), 3, 1, 1, 5.01)]
