"""Drift charts, feed gaps and golden zones against plain Python, over made-up rows."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from farebox.operators import feed, golden, trips
from farebox.plans import trip_reports
from farebox.schemas import STAGED_COLUMNS
from farebox.sources.tables import read_table


def chart(days):
    """``score, alarm, drop_start`` of each ``(date, rows, passed)``, one day after the other."""
    usual, score, since, out = sum(d[2] for d in days) / sum(d[1] for d in days), 0.0, None, []
    for day, n, passed in days:
        short = (usual - passed / n) / math.sqrt(usual * (1 - usual) / n) if 0 < usual < 1 else 0.0
        before, score = score, max(0.0, score + short - 0.5)
        since = None if score == 0 else since if before > 0 else day
        out.append((day, round(score, 6), score > 5, since))
        if score > 5:
            score = 0.0
    return out


def test_drift_is_dated_and_steady_series_raise_no_alarm(spark):
    draw, rows, wanted = random.Random(3), [], {}
    for vendor, drop in ((1, 15), (2, 99), (None, 99)):
        days = []
        for d in range(30):
            day, n = dt.date(2024, 3, 1 + d), draw.randrange(150, 250)
            bad = 0 if vendor is None else round(n * (0.1 if d < drop else 0.2)) + draw.randrange(-2, 3)
            days.append((day, n, n - bad))
            rows.append((vendor, day, n, bad))
        wanted[vendor] = chart(days)
    made = spark.createDataFrame(rows, "VendorID int, day date, n int, bad int").select("VendorID", "day", "bad", F.explode(F.sequence(F.lit(1), "n")).alias("k"))
    pickup = F.col("day").cast("timestamp_ntz")
    staged = made.select(
        "VendorID", pickup.alias("pickup_ts"), (pickup + F.expr("INTERVAL 5 MINUTES")).alias("dropoff_ts"),
        F.when(F.col("k") <= F.col("bad"), -1.0).otherwise(1.0).alias("trip_distance"), F.lit(9.0).alias("total_amount"),
    )
    got = feed.quality_drift(staged).where("rule = 'distance_range'").orderBy("pickup_date").collect()
    for vendor, days in wanted.items():
        own = [(r["pickup_date"], round(r["score"], 6), r["alarm"], r["drop_start"]) for r in got if r["VendorID"] == vendor]
        assert own == days
        first = next((d for d in days if d[2]), None)
        assert (first is None) == (vendor != 1)
        if first:
            assert abs((first[3] - dt.date(2024, 3, 16)).days) <= 1


def test_gaps_are_found_and_resent_records_hide_none(spark, small_dir):
    hours = [dt.datetime(2024, 3, 1 + d, h) for d in range(31) for h in range(24)]
    silent = {dt.datetime(2024, 3, 7, 3), dt.datetime(2024, 3, 31, 23)}
    made = [(v, t + dt.timedelta(minutes=m)) for v in (1, None) for t in hours for m in range(4) if v is None or t not in silent]
    made += [(1, dt.datetime(2024, 3, 7, 3, 59))]
    records = spark.createDataFrame(made, "VendorID int, pickup_ts timestamp_ntz")
    got = {(r["VendorID"], r["hour_start"], r["trips"], r["usual"]) for r in feed.feed_gaps(records).collect()}
    assert got == {(1, dt.datetime(2024, 3, 7, 3), 1, 4.0), (1, dt.datetime(2024, 3, 31, 23), 0, 4.0)}
    staged = trip_reports.staged(spark, small_dir)
    again = trips.dedup_trips(staged.unionByName(staged.where("PULocationID = 1")))
    assert sorted(map(str, feed.feed_gaps(again).collect())) == sorted(map(str, trip_reports.trips_feed_gaps(spark, small_dir).collect()))


def test_profile_of_an_empty_table_has_all_columns(spark, small_dir):
    got = feed.column_profile(trip_reports.staged(spark, small_dir).limit(0)).collect()
    assert {r["column_name"] for r in got} == set(STAGED_COLUMNS) and all(tuple(r)[1:] == (0, 0, 0, None, None, None, None) for r in got)


def test_spaces_and_case_change_no_golden_zone(spark, small_dir):
    rows = [(5, "Old  Town", "North"), (3, " old town ", "NORTH"), (4, "Öld town", "North"), (7, None, "North"), (8, None, "North"), (9, " ", "North")]
    located = spark.createDataFrame([(*r, "lookup") for r in rows], "location_id int, zone_name string, borough string, source string")
    got = {r["location_id"]: (r["golden_zone_id"], r["canonical_zone_name"]) for r in golden.golden_zones(located).collect()}
    assert got == {5: (3, "old town"), 3: (3, "old town"), 4: (4, "Öld town"), 7: (7, None), 8: (8, None), 9: (9, "")}
    spaced = lambda df: df.withColumns({c: F.concat(c, F.lit(" ")) for c in ("zone_name", "borough")})
    history = read_table(spark, small_dir, "zone_history")
    day = spark.createDataFrame([], "zone_bk_location_id int, zone_name string, borough string")
    ids = lambda h: {tuple(r) for r in golden.golden_zones(golden.located_zones(h, day)).select("location_id", "golden_zone_id").collect()}
    assert ids(history) == ids(spaced(history)) != set()
