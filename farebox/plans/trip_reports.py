"""Trip plans over the tables below ``base_dir``: staging, cleaning, enrichment,
quality and reporting.  Each returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.rules import AMOUNT_RANGE, DISTANCE_RANGE, TIME_ORDER
from farebox.operators import approx, enrich, feed, quality, reports, trips
from farebox.operators.snapshot import normalize_lookup
from farebox.sources.tables import read_table


def raw_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "taxi_trips_raw")


def staged(spark: SparkSession, base_dir: str) -> DataFrame:
    return trips.stage_trips(raw_trips(spark, base_dir))


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return trips.clean_trips(staged(spark, base_dir))


def golden_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.resolve_golden(read_table(spark, base_dir, "zone_crosswalk"), read_table(spark, base_dir, "zone_golden"))


def enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    zones = enrich.bounded_broadcast(golden_zones(spark, base_dir))
    return enrich.enrich_trips(clean(spark, base_dir), zones)


def trips_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged(spark, base_dir)


def trips_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean(spark, base_dir)


def zone_resolve_golden(spark: SparkSession, base_dir: str) -> DataFrame:
    return golden_zones(spark, base_dir)


def trips_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return enriched(spark, base_dir)


def trips_enriched_lookup(spark: SparkSession, base_dir: str, snapshot_date=None) -> DataFrame:
    lookup = read_table(spark, base_dir, "zone_lookup_raw")
    if snapshot_date is None:
        day = enrich.latest_snapshot(lookup)
    else:
        day = lookup.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    zones = enrich.bounded_broadcast(enrich.lookup_zones(day))
    return enrich.enrich_trips(clean(spark, base_dir), zones)


def trips_point_in_time_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.point_in_time_enrich(clean(spark, base_dir), read_table(spark, base_dir, "zone_history"))


def trips_zone_point_in_time_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.zone_daily_versioned(trips_point_in_time_enrich(spark, base_dir))


def trips_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return trips.dedup_trips(staged(spark, base_dir))


def trips_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return trips.duplicate_groups(staged(spark, base_dir))


def trips_unreadable_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return trips.unreadable_times(raw_trips(spark, base_dir))


def quality_time_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.pass_rate(staged(spark, base_dir), TIME_ORDER)


def quality_distance_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.pass_rate(staged(spark, base_dir), DISTANCE_RANGE)


def quality_amount_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.pass_rate(staged(spark, base_dir), AMOUNT_RANGE)


def violations_null_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.null_times(staged(spark, base_dir))


def violations_time_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.inverted_times(staged(spark, base_dir))


def violations_negative_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.negative_distance(staged(spark, base_dir))


def quality_failed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.failed_records(staged(spark, base_dir))


def gate_quality(spark: SparkSession, base_dir: str, min_rate: float = 0.95) -> DataFrame:
    return quality.gate_quality(staged(spark, base_dir), min_rate)


def gate_freshness(spark: SparkSession, base_dir: str, as_of="2024-04-01 06:00:00", max_lag_hours: float = 24) -> DataFrame:
    return quality.gate_freshness(staged(spark, base_dir), as_of, max_lag_hours)


def quality_daily_pass_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    s = staged(spark, base_dir).withColumn("pickup_date", F.to_date("pickup_ts"))
    return quality.pass_rates(s, by=["pickup_date"])


def trips_vendor_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.pass_rates(staged(spark, base_dir), by=["VendorID"])


def trips_zone_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.zone_daily(enriched(spark, base_dir))


def trips_borough_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.borough_flows(enriched(spark, base_dir))


def trips_top_routes(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return reports.top_routes(clean(spark, base_dir), k)


def trips_hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.hourly_profile(clean(spark, base_dir))


def trips_unmatched_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.unmatched_locations(clean(spark, base_dir), golden_zones(spark, base_dir))


def zone_mapping_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.mapping_conflicts(read_table(spark, base_dir, "zone_crosswalk"), read_table(spark, base_dir, "zone_golden"))


def trips_payment_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.payment_mix(clean(spark, base_dir))


def trips_out_of_period(spark: SparkSession, base_dir: str, period_start="2024-03-01 00:00:00", period_end="2024-04-01 00:00:00") -> DataFrame:
    return reports.out_of_period(staged(spark, base_dir), period_start, period_end)


def trips_location_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.location_skew(clean(spark, base_dir))


def trips_approx_distinct_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.distinct_locations_per_day(clean(spark, base_dir))


def trips_minutes_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.minutes_quantiles(enriched(spark, base_dir))


def trips_approx_top_locations(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    return approx.heavy_hitters(clean(spark, base_dir), min_share)


def zone_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_lookup(read_table(spark, base_dir, "zone_lookup_raw"))


def trips_amount_consistency(spark: SparkSession, base_dir: str, tolerance: float = 5.0) -> DataFrame:
    return reports.amount_consistency(clean(spark, base_dir), tolerance)


def trips_feed_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.feed_gaps(trips.dedup_trips(staged(spark, base_dir)))


def trips_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.column_profile(staged(spark, base_dir))


def quality_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.quality_drift(staged(spark, base_dir))


def mdm_pending_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The versions that wait for approval, with the trips reported under them."""
    pending = read_table(spark, base_dir, "zone_history").where(F.col("is_current") & F.col("approved_at").isNull())
    return enrich.version_impact(pending, clean(spark, base_dir))
