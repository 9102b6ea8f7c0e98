"""Approximate trip statistics with bounded-memory sketches.

Sketches merge map-side like any partial aggregate: each task keeps a sketch
of fixed size per group and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sizes of the stored sketches: the logarithm of the number of HyperLogLog registers, and KLL's k.
ROUTE_SKETCH, MINUTE_SKETCH = 14, 2000

def distinct_locations_per_day(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pickup locations per pickup day (HyperLogLog++), with exact trip counts."""
    return clean.groupBy(F.to_date("pickup_ts").alias("pickup_date")).agg(
        F.approx_count_distinct("PULocationID", rsd).alias("approx_locations"),
        F.count(F.lit(1)).alias("trips"),
    )


def minutes_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of trip minutes per pickup borough.

    ``percentile_approx`` keeps a fixed-size summary per group, with rank error
    at most 1 / ``accuracy`` of the group size.
    """
    q = F.percentile_approx("trip_minutes", [0.5, 0.9, 0.99], accuracy)
    return (
        enriched.groupBy("pickup_borough")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select("pickup_borough", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def heavy_hitters(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pickup locations carrying at least ``min_share`` of all clean trips.

    Counts per location are combined map-side, so the shuffle carries at most
    one row per location per task; the counts reported are exact, which is
    within any allowed error.  The total of all trips is the sum of the counts.
    """
    counts = clean.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("est_trips"))
    total = F.sum("est_trips").over(Window.partitionBy())
    return (
        counts.withColumn("total", total)
        .where(F.col("PULocationID").isNotNull() & (F.col("est_trips") >= F.col("total") * F.lit(min_share)))
        .select("PULocationID", "est_trips")
    )


def day_summaries(clean: DataFrame) -> DataFrame:
    """One row per pickup day from which the figures of any longer period can be put together.

    ``routes`` is a HyperLogLog sketch of the pairs of pickup and dropoff location (standard error
    0.8%) and ``minutes`` a KLL sketch of the trip minutes (rank error below 0.3%).  A day takes at
    most about 70 KB, however many trips it has.
    """
    ends = [F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in ("PULocationID", "DOLocationID")]
    return clean.groupBy(F.to_date("pickup_ts").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.hll_sketch_agg(F.concat_ws(">", *ends), F.lit(ROUTE_SKETCH)).alias("routes"),
        F.kll_sketch_agg_double("trip_minutes", F.lit(MINUTE_SKETCH)).alias("minutes"),
    )


def period_figures(days: DataFrame) -> DataFrame:
    """Trips, revenue, distinct routes and quantiles of trip minutes per week and month, from day summaries."""
    periods = F.array(
        *[
            F.struct(F.lit(p).alias("period_type"), F.trunc("pickup_date", p).alias("period_start"))
            for p in ("week", "month")
        ]
    )
    merged = (
        days.select("*", F.inline(periods))
        .groupBy("period_type", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("approx_routes"),
            F.kll_merge_agg_double("minutes", F.lit(MINUTE_SKETCH)).alias("minutes"),
        )
    )
    quantiles = [F.kll_sketch_get_quantile_double("minutes", F.lit(q / 100)).alias(f"p{q}") for q in (50, 90, 99)]
    return merged.select("period_type", "period_start", "trips", "revenue", "approx_routes", *quantiles)
