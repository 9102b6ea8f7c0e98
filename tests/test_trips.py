"""Trip staging, cleaning, quality and enrichment on small hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from farebox.functions.rules import TIME_ORDER
from farebox.operators import enrich, quality, trips
from farebox.schemas import RAW_TRIPS, STAGED_COLUMNS, ZONE_CROSSWALK, ZONE_GOLDEN


def raw(spark, rows):
    full = []
    for r in rows:
        base = dict(
            VendorID=1, tpep_pickup_datetime="2024-03-01 10:00:00", tpep_dropoff_datetime="2024-03-01 10:01:30",
            passenger_count=1, trip_distance=1.0, RatecodeID=1, PULocationID=1, DOLocationID=2, payment_type=1,
            fare_amount=5.0, tip_amount=1.0, tolls_amount=0.0, total_amount=6.0,
        )
        base.update(r)
        full.append(tuple(base[f.name] for f in RAW_TRIPS.fields))
    return spark.createDataFrame(full, RAW_TRIPS)


BOUNDARY = [
    ("ninety_seconds", {}, True, []),
    ("null_pickup", {"tpep_pickup_datetime": None}, False, ["time_order"]),
    ("inverted", {"tpep_dropoff_datetime": "2024-03-01 09:59:00"}, False, ["time_order"]),
    ("equal_times", {"tpep_dropoff_datetime": "2024-03-01 10:00:00"}, False, ["time_order"]),
    ("distance_zero", {"trip_distance": 0.0}, True, []),
    ("distance_200", {"trip_distance": 200.0}, True, []),
    ("distance_negative", {"trip_distance": -1.0}, False, ["distance_range"]),
    ("distance_over", {"trip_distance": 200.25}, False, ["distance_range"]),
    ("distance_null", {"trip_distance": None}, False, ["distance_range"]),
    ("total_low_edge", {"total_amount": -50.0}, True, []),
    ("total_high_edge", {"total_amount": 1000.0}, True, []),
    ("total_below", {"total_amount": -50.25}, False, ["amount_range"]),
    ("total_above", {"total_amount": 1000.25}, False, ["amount_range"]),
    ("total_null", {"total_amount": None}, False, ["amount_range"]),
    ("t_separator", {"tpep_pickup_datetime": "2024-03-01T10:00:00"}, True, []),
    ("padded_fraction", {"tpep_pickup_datetime": "  2024-03-01 10:00:00.000 "}, True, []),
    ("impossible_date", {"tpep_pickup_datetime": "2024-02-30 08:00:00"}, False, ["time_order"]),
    ("other_layout", {"tpep_pickup_datetime": "31/03/2024 10:15"}, False, ["time_order"]),
    ("empty_text", {"tpep_dropoff_datetime": ""}, False, ["time_order"]),
    ("date_only", {"tpep_pickup_datetime": "2024-03-01"}, False, ["time_order"]),
    ("seven_digit_fraction", {"tpep_pickup_datetime": "2024-03-01 10:00:00.1234567"}, False, ["time_order"]),
]


def test_boundary_rows_partition_into_clean_and_failed(spark):
    df = raw(spark, [dict(r, VendorID=i) for i, (_, r, _, _) in enumerate(BOUNDARY)])
    staged = trips.stage_trips(df)
    kept = {r["VendorID"]: r["trip_minutes"] for r in trips.clean_trips(staged).collect()}
    failed = {r["VendorID"]: r["failed_rules"] for r in quality.failed_records(staged).collect()}
    for i, (name, _, keep, rules) in enumerate(BOUNDARY):
        assert (i in kept) == keep, name
        assert failed.get(i, []) == rules, name
    assert kept[0] == 1.5
    assert set(kept) | set(failed) == set(range(len(BOUNDARY))) and not set(kept) & set(failed)


def test_duplicates_stay_and_dedup_collapses_them(spark):
    df = raw(spark, [{}, {}, {"trip_distance": None}, {"trip_distance": None}, {"fare_amount": 5.000001}])
    staged = trips.stage_trips(df)
    assert trips.clean_trips(staged).count() == 3
    assert trips.dedup_trips(staged).count() == 3
    groups = sorted(r["copies"] for r in trips.duplicate_groups(staged).collect())
    assert groups == [2, 2]


def test_empty_input_pass_rate_is_zero_and_nulls(spark):
    staged = trips.stage_trips(spark.createDataFrame([], RAW_TRIPS))
    row = quality.pass_rate(staged, TIME_ORDER).first()
    assert (row["total_rows"], row["pass_rows"], row["pass_rate"]) == (0, None, None)
    gate = quality.gate_quality(staged).collect()
    assert len(gate) == 3 and not any(r["passed"] for r in gate)
    fresh = quality.gate_freshness(staged).first()
    assert (fresh["newest_pickup_ts"], fresh["lag_seconds"], fresh["passed"]) == (None, None, False)


def test_several_mappings_multiply_and_missing_golden_gives_nulls(spark):
    cross = spark.createDataFrame([(1, 10, True), (1, 20, True), (2, 30, None), (3, None, True)], ZONE_CROSSWALK)
    golden = spark.createDataFrame([(10, "Ten", "B1", True), (20, "Twenty", "B2", False)], ZONE_GOLDEN)
    zones = enrich.resolve_golden(cross, golden)
    assert sorted((r[0], r[1], r[2]) for r in zones.collect()) == [(1, 10, "Ten"), (1, 20, None), (3, None, None)]
    clean = trips.clean_trips(trips.stage_trips(raw(spark, [{}, {"PULocationID": None}])))
    out = enrich.enrich_trips(clean, zones)
    names = sorted((r["PULocationID"] or 0, r["pickup_zone"] or "") for r in out.collect())
    assert names == [(0, ""), (1, ""), (1, "Ten")]


def test_freshness_ignores_future_pickups(spark):
    df = raw(spark, [{"tpep_pickup_datetime": "2024-03-31 06:00:00"}, {"tpep_pickup_datetime": "2031-01-01 00:00:00"}])
    row = quality.gate_freshness(trips.stage_trips(df), "2024-04-01 06:00:00", 24).first()
    assert row["newest_pickup_ts"] == dt.datetime(2024, 3, 31, 6) and row["lag_seconds"] == 86400 and row["passed"]


def test_stage_keeps_types_and_rows(spark, small_dir):
    raw_df = spark.read.parquet(f"{small_dir}/taxi_trips_raw.parquet")
    staged = trips.stage_trips(raw_df)
    assert staged.count() == raw_df.count()
    assert dict(staged.dtypes)["pickup_ts"] == "timestamp_ntz"
    assert staged.where(F.col("pickup_ts").isNull()).count() >= raw_df.where(F.col("tpep_pickup_datetime").isNull()).count()


def test_point_in_time_day_buckets_match_the_broadcast_join(spark, odd_dir):
    from farebox.sources.tables import read_table

    clean = trips.clean_trips(trips.stage_trips(read_table(spark, odd_dir, "taxi_trips_raw")))
    hist = read_table(spark, odd_dir, "zone_history")
    broadcast = enrich.point_in_time_enrich(clean, hist)
    bucketed = enrich.point_in_time_enrich(clean, hist, max_rows=0)
    assert bucketed.exceptAll(broadcast).count() == 0 and broadcast.exceptAll(bucketed).count() == 0


def test_records_are_counted_where_their_copies_are_together(spark):
    """Records are shuffled as they are, so that no task holds the differing records of a whole file."""
    # Made-up trips: 40 records, each three times, once with the other zero.
    known = {"PULocationID": F.col("id") % 40, "trip_distance": F.when(F.col("id") < 40, -0.0).otherwise(0.0)}
    staged = spark.range(120).select(*[known.get(c, F.when(F.col("id") < 0, 1)).alias(c) for c in STAGED_COLUMNS])
    groups = trips.duplicate_groups(staged)
    assert [r["copies"] for r in groups.collect()] == [3] * 40 and trips.dedup_trips(staged).count() == 40
    for df in (groups, trips.dedup_trips(staged)):
        before, after = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].split("Exchange")
        assert "Aggregate" in before and "Aggregate" not in after
