"""Reporting aggregates over staged, clean and enriched trips.

Each is a single grouped aggregate with a map-side partial step, so busy
locations or days are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.times import ntz_literal
from farebox.operators.enrich import bounded_broadcast
from farebox.session import cut_lineage
from farebox.schemas import STAGED_COLUMNS


def zone_daily(enriched: DataFrame) -> DataFrame:
    """Trips, riders, miles, revenue and mean duration per pickup day and zone."""
    return (
        enriched.withColumn("pickup_date", F.to_date("pickup_ts"))
        .groupBy("pickup_date", "pickup_borough", "pickup_zone")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("passenger_count").cast("long").alias("passengers"),
            F.sum("trip_distance").alias("distance"),
            F.sum("total_amount").alias("revenue"),
            F.avg("trip_minutes").alias("avg_minutes"),
        )
    )


def zone_daily_versioned(versioned: DataFrame) -> DataFrame:
    """Trips and revenue per pickup day and pickup zone, named by the version valid at pickup."""
    return (
        versioned.withColumn("pickup_date", F.to_date("pickup_ts"))
        .groupBy("pickup_date", "pickup_borough", "pickup_zone", "pickup_version")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )


def borough_flows(enriched: DataFrame) -> DataFrame:
    """Origin-destination matrix of boroughs: trips, revenue and mean distance."""
    return enriched.groupBy("pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def top_routes(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest pickup-dropoff pairs, ranked without gaps.

    The route counts are aggregated first; only the top ``k`` are then taken
    with a bounded top-k, so no step holds more than ``k`` rows per task.
    """
    routes = clean.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_minutes").alias("avg_minutes"),
        F.avg("total_amount").alias("avg_total"),
    )
    order = [F.col("trips").desc(), F.col("PULocationID").asc_nulls_first(), F.col("DOLocationID").asc_nulls_first()]
    top = routes.orderBy(*order).limit(k)
    # The k rows already sit in one partition after the limit; rank them there.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "PULocationID",
        "DOLocationID",
        "trips",
        "avg_minutes",
        "avg_total",
    )


def hourly_profile(clean: DataFrame) -> DataFrame:
    """Trips, mean duration and mean speed by ISO weekday and hour of pickup."""
    weekday = ((F.dayofweek("pickup_ts") + 5) % 7 + 1).cast("int")
    return (
        clean.groupBy(weekday.alias("weekday"), F.hour("pickup_ts").cast("int").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("trip_minutes").alias("avg_minutes"),
            F.sum("trip_distance").alias("_miles"),
            F.sum("trip_minutes").alias("_minutes"),
        )
        .select(
            "weekday",
            "hour",
            "trips",
            "avg_minutes",
            F.try_divide(F.col("_miles"), F.col("_minutes") / F.lit(60.0)).alias("avg_mph"),
        )
    )


def unmatched_locations(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Location ids of clean trips that the zone tables cannot name, per role.

    ``zones`` are resolved zones (``location_id, zone_name``).  An id is
    unmatched when it is NULL or no resolved row names it.  Trips are counted
    per id first, so the join sees one row per distinct id, not per trip.
    """
    named = zones.where(F.col("zone_name").isNotNull()).select("location_id").distinct()
    ends = F.array(
        *[F.struct(F.lit(role).alias("role"), F.col(key).alias("location_id")) for role, key in (("pickup", "PULocationID"), ("dropoff", "DOLocationID"))]
    )
    counts = clean.select(F.inline(ends)).groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    return counts.join(named, "location_id", "left_anti").select("role", "location_id", "trips")


def mapping_conflicts(crosswalk: DataFrame, golden: DataFrame) -> DataFrame:
    """Master data check: duplicate active mappings and missing or duplicate current golden rows."""
    active = crosswalk.where(F.col("active_flag"))
    current = golden.where(F.col("current_flag"))
    multi_map = (
        active.groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit("multiple_active_mappings").alias("issue"), F.col("location_id").cast("long").alias("id"), "rows")
    )
    no_current = (
        active.where(F.col("golden_zone_id").isNotNull())
        .groupBy("golden_zone_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(current.select("golden_zone_id").distinct(), "golden_zone_id", "left_anti")
        .select(F.lit("no_current_golden").alias("issue"), F.col("golden_zone_id").alias("id"), "rows")
    )
    multi_current = (
        current.groupBy("golden_zone_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit("multiple_current_golden").alias("issue"), F.col("golden_zone_id").alias("id"), "rows")
    )
    return multi_map.unionByName(no_current).unionByName(multi_current)


def payment_mix(clean: DataFrame) -> DataFrame:
    """Trips, fares, tips and tip share per payment type."""
    return (
        clean.groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("fare_amount").alias("fare"),
            F.sum("tip_amount").alias("tips"),
        )
        .select(
            "payment_type",
            "trips",
            "fare",
            "tips",
            F.when(F.col("fare") != 0, F.col("tips") / F.col("fare")).alias("tip_share"),
        )
    )


def out_of_period(staged: DataFrame, period_start="2024-03-01 00:00:00", period_end="2024-04-01 00:00:00") -> DataFrame:
    """Staged trips picked up outside ``[period_start, period_end)``, per pickup month.

    ``distinct_rows`` counts distinct staged rows with a two-level aggregate
    (rows per distinct record, then records per month) instead of collecting
    distinct values per month.
    """
    start, end = ntz_literal(period_start), ntz_literal(period_end)
    outside = staged.where(F.col("pickup_ts").isNotNull() & ((F.col("pickup_ts") < start) | (F.col("pickup_ts") >= end)))
    per_record = outside.groupBy(*STAGED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return per_record.groupBy(F.trunc(F.to_date("pickup_ts"), "month").alias("pickup_month")).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def location_skew(clean: DataFrame) -> DataFrame:
    """Trips per pickup location, share of all clean trips and rank.

    The per-location counts (one row per location) are computed once and cut
    from the trip lineage with ``checkpoint`` into the shared checkpoint
    folder, so the trip table is scanned once although the counts feed three
    steps.  Ranking is distributed: locations are ranked inside their tie
    group (partitioned by trip count), and each group is offset by the number
    of locations with more trips.  That offset comes from a table with one row
    per distinct trip count, at most about sqrt(2 * trips) rows, so its global
    running sum is cheap and bounded.  The total is a scalar subquery.
    """
    counts = cut_lineage(clean.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips")))
    levels = counts.groupBy("trips").agg(F.count(F.lit(1)).alias("_at_level"))
    by_level = Window.orderBy(F.col("trips").desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("trips", F.coalesce(F.sum("_at_level").over(by_level), F.lit(0)).alias("_above"))
    total = counts.agg(F.sum("trips")).scalar()
    within = Window.partitionBy("trips").orderBy(F.col("PULocationID").asc_nulls_first())
    return counts.join(bounded_broadcast(levels), "trips").select(
        "PULocationID",
        "trips",
        (F.col("trips") / total).alias("share"),
        (F.col("_above") + F.row_number().over(within)).cast("int").alias("rank"),
    )


def amount_consistency(clean: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Per vendor and pickup day, trips whose total is off fare plus tip plus tolls by more than ``tolerance``.

    Trips that lack one of the three parts can't be checked and are counted apart.
    """
    gap = F.abs(F.round(F.col("total_amount") - (F.col("fare_amount") + F.col("tip_amount") + F.col("tolls_amount")), 2))
    parts = clean.select("VendorID", F.to_date("pickup_ts").alias("pickup_date"), gap.alias("gap"))
    off = F.col("gap") > tolerance
    return parts.groupBy("VendorID", "pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("gap").isNull()).alias("unchecked"),
        F.count_if(off).alias("inconsistent"),
        F.coalesce(F.sum(F.when(off, F.col("gap"))), F.lit(0.0)).alias("gap_amount"),
    )
