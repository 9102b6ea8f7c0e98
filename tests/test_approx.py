"""Sketch-based reports stay within their allowed error of the exact answers."""

from pyspark.sql import functions as F

from farebox.operators import approx, enrich, trips
from farebox.sources.tables import read_table


def _clean(spark, base):
    return trips.clean_trips(trips.stage_trips(read_table(spark, base, "taxi_trips_raw")))


def test_distinct_locations_within_five_percent(spark, odd_dir):
    clean = _clean(spark, odd_dir)
    exact = clean.groupBy(F.to_date("pickup_ts").alias("pickup_date")).agg(F.countDistinct("PULocationID").alias("n"))
    got = approx.distinct_locations_per_day(clean).join(exact, "pickup_date", "full")
    bad = got.where(F.abs(F.col("approx_locations") - F.col("n")) > 0.05 * F.col("n"))
    assert bad.count() == 0


def test_quantiles_within_rank_error(spark, small_dir):
    zones = enrich.resolve_golden(read_table(spark, small_dir, "zone_crosswalk"), read_table(spark, small_dir, "zone_golden"))
    enriched = enrich.enrich_trips(_clean(spark, small_dir), zones)
    q = {r["pickup_borough"]: r for r in approx.minutes_quantiles(enriched).collect()}
    groups = {}
    for r in enriched.select("pickup_borough", "trip_minutes").collect():
        groups.setdefault(r[0], []).append(r[1])
    for borough, values in groups.items():
        values.sort()
        n = len(values)
        for col, target in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q[borough][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target * n) for rk in ranks) <= 0.01 * n + 1, (borough, col)


def test_heavy_hitters_report_every_busy_location(spark, odd_dir):
    clean = _clean(spark, odd_dir)
    n = clean.count()
    exact = {r[0]: r[1] for r in clean.where("PULocationID IS NOT NULL").groupBy("PULocationID").count().collect()}
    got = {r[0]: r[1] for r in approx.heavy_hitters(clean).collect()}
    for loc, c in exact.items():
        if c >= 0.01 * n:
            assert loc in got
        if c < 0.009 * n:
            assert loc not in got
    for loc, est in got.items():
        assert abs(est - exact[loc]) <= 0.001 * n
