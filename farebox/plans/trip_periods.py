"""Weekly and monthly trip figures from stored day summaries.

Trips arrive late and are corrected, but most days stay as they are.  The store keeps a summary per
pickup day, with sketches that add up to those of any longer period, and a fingerprint of the
day's trips.  A refresh adds a new version of the summaries whose fingerprint has changed; readers take the
latest version of each day, so they never see half a refresh.  Reports don't read any trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import approx, trips
from farebox.plans.trip_deliveries import record_key
from farebox.session import cut_lineage, new_work_dir
from farebox.sources import sinks
from farebox.sources.tables import read_table

_SUMMARIES = (
    "pickup_date date, version long, fingerprint string, trips long, revenue double, routes binary, minutes binary"
)


def _fingerprints(clean: DataFrame) -> DataFrame:
    """A value per day that depends on its trips and how often each occurs, but not on their order."""
    sums = [F.sum(k.cast("decimal(20,0)")).cast("string") for k in record_key()]
    return clean.groupBy(F.to_date("pickup_ts").alias("pickup_date")).agg(
        F.concat_ws("/", F.count(F.lit(1)).cast("string"), *sums).alias("fingerprint")
    )


def refresh_days_job(clean: DataFrame, store: str) -> None:
    """Bring the summaries in ``store`` in line with ``clean``, all trips that count now.

    Only days whose trips changed are summarised and written.  A day that has lost all its trips gets
    an empty summary.  Refreshes of one store must not run at the same time.
    """
    spark = clean.sparkSession
    stored = sinks.read_or_empty(spark, store, _SUMMARIES)
    known = stored.groupBy("pickup_date").agg(
        F.max("version").alias("version"), F.max_by("fingerprint", "version").alias("stored_fingerprint")
    )
    changed = cut_lineage(
        _fingerprints(clean)
        .join(known, "pickup_date", "full")
        .where(~F.coalesce("fingerprint", F.lit("")).eqNullSafe(F.col("stored_fingerprint")))
        .select(
            "pickup_date",
            (F.coalesce("version", F.lit(0)) + 1).alias("version"),
            F.coalesce("fingerprint", F.lit("")).alias("fingerprint"),
        )
    )
    # At most one date per calendar day is broadcast, some 36,500 for a century.
    of_changed_days = clean.join(F.broadcast(changed.select("pickup_date")), F.to_date("pickup_ts") == F.col("pickup_date"), "left_semi")
    summaries = changed.join(approx.day_summaries(of_changed_days), "pickup_date", "left")
    sinks.append(summaries.withColumn("trips", F.coalesce("trips", F.lit(0))), store)


def stored_days(spark: SparkSession, store: str) -> DataFrame:
    """The latest summary of every day that has trips."""
    versions = sinks.read_or_empty(spark, store, _SUMMARIES)
    latest = versions.groupBy("pickup_date").agg(F.max("version").alias("version"))
    return versions.join(latest, ["pickup_date", "version"], "left_semi").where(F.col("trips") > 0)


def trips_period_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summarise the clean trips by day into a new store and report weeks and months from it."""
    store = new_work_dir(spark, "trip-days")
    refresh_days_job(trips.clean_trips(trips.stage_trips(read_table(spark, base_dir, "taxi_trips_raw"))), store)
    return approx.period_figures(stored_days(spark, store))
