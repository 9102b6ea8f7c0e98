"""Period figures from stored day summaries: exact sums, bounded errors, and only changed days rewritten."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from farebox.operators import approx, trips
from farebox.plans import trip_periods
from farebox.sources.tables import read_table


def _clean(spark, base):
    return trips.clean_trips(trips.stage_trips(read_table(spark, base, "taxi_trips_raw")))


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_figures_stay_within_their_errors(spark, request, tables):
    base = request.getfixturevalue(tables)
    rows = _clean(spark, base).select("pickup_ts", "PULocationID", "DOLocationID", "total_amount", "trip_minutes").collect()
    groups = defaultdict(list)
    for r in rows:
        day = r.pickup_ts.date()
        groups["week", day - dt.timedelta(days=day.weekday())].append(r)
        groups["month", day.replace(day=1)].append(r)
    got = {(r.period_type, r.period_start): r for r in trip_periods.trips_period_summary(spark, base).collect()}
    assert got.keys() == groups.keys()
    for period, members in groups.items():
        r, n = got[period], len(members)
        assert r.trips == n
        assert r.revenue == pytest.approx(sum(m.total_amount for m in members))
        routes = len({(m.PULocationID, m.DOLocationID) for m in members})
        assert abs(r.approx_routes - routes) <= 0.05 * routes
        minutes = sorted(m.trip_minutes for m in members)
        for value, target in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            places = [i + 1 for i, m in enumerate(minutes) if m == value]
            assert places and min(abs(p - target * n) for p in places) <= 0.01 * n + 1


def test_only_changed_days_are_written_again(spark, small_dir, scratch):
    clean = _clean(spark, small_dir)
    day = F.to_date("pickup_ts")
    first, second, third = [r[0] for r in clean.select(day).distinct().orderBy(day).limit(3).collect()]
    start = clean.where(day.isin(first, second))
    store = f"{scratch}/days"

    def versions():
        return {(r.pickup_date, r.version) for r in spark.read.parquet(store).collect()}

    trip_periods.refresh_days_job(start, store)
    trip_periods.refresh_days_job(start.repartition(5), store)
    assert versions() == {(first, 1), (second, 1)}
    # One trip of the second day comes twice, the first day loses its trips, and a third day appears.
    now = clean.where(day.isin(second, third)).unionByName(clean.where(day == second).limit(1))
    trip_periods.refresh_days_job(now, store)
    assert versions() == {(first, 1), (second, 1), (first, 2), (second, 2), (third, 1)}
    stored = {r.pickup_date: r.trips for r in trip_periods.stored_days(spark, store).collect()}
    assert stored == {r[0]: r[1] for r in now.groupBy(day).count().collect()}
    months = approx.period_figures(trip_periods.stored_days(spark, store)).where("period_type = 'month'")
    assert months.agg(F.sum("trips")).first()[0] == now.count()
