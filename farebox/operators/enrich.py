"""Resolving locations to zones and enriching trips with zone names.

Zone tables are master data and far smaller than the trip facts.  A zone
table is broadcast to the trip scan only after its size has been checked
(``bounded_broadcast``); above the bound the joins fall back to a shuffled
sort-merge join, where adaptive execution splits the partitions of busy
locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.keys import location_key
from farebox.functions.times import ntz_as_utc_instant, utc_date
from farebox.schemas import CLEAN_COLUMNS

# Default bounds for broadcasting a zone side: rows and stored bytes.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def bounded_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Mark ``df`` for broadcast when it provably holds at most ``max_rows`` rows
    and about ``max_bytes`` bytes; otherwise return it unchanged.

    The check is one aggregate over ``df``, of which each task sends one row.
    """
    size = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    rows, total = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    if rows <= max_rows and total <= max_bytes:
        return F.broadcast(df)
    return df


def resolve_golden(crosswalk: DataFrame, golden: DataFrame) -> DataFrame:
    """Location id -> golden zone name and borough, via active mappings and current golden rows.

    A mapping is active only when ``active_flag`` is true and a golden row is
    current only when ``current_flag`` is true.  An active mapping without a
    current golden row keeps one row with NULL name and borough.
    """
    active = crosswalk.where(F.col("active_flag")).select("location_id", "golden_zone_id")
    current = golden.where(F.col("current_flag")).select(
        "golden_zone_id",
        F.col("canonical_zone_name").alias("zone_name"),
        "borough",
    )
    return active.join(current, "golden_zone_id", "left").select(
        "location_id", "golden_zone_id", "zone_name", "borough"
    )


def enrich_trips(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Append pickup and dropoff zone names and boroughs to clean trips.

    ``zones`` has columns ``location_id, zone_name, borough``, possibly several
    rows per location.  Left joins keep every trip; several matches multiply
    it.  Both roles join the same projection of the zone side under two
    aliases, so when it is broadcast Spark builds the broadcast once and
    reuses it for the second join.
    """
    side = zones.select("location_id", "zone_name", "borough")
    trips, pick, drop = clean.alias("_t"), side.alias("_p"), side.alias("_d")
    joined = trips.join(pick, F.col("_t.PULocationID") == F.col("_p.location_id"), "left").join(
        drop, F.col("_t.DOLocationID") == F.col("_d.location_id"), "left"
    )
    return joined.select(
        *[F.col(f"_t.{c}") for c in CLEAN_COLUMNS],
        F.col("_p.zone_name").alias("pickup_zone"),
        F.col("_p.borough").alias("pickup_borough"),
        F.col("_d.zone_name").alias("dropoff_zone"),
        F.col("_d.borough").alias("dropoff_borough"),
    )


def latest_snapshot(lookup: DataFrame) -> DataFrame:
    """Rows of the most recent snapshot date, chosen inside the plan."""
    newest = lookup.agg(F.max("snapshot_date").alias("snapshot_date"))
    return lookup.join(F.broadcast(newest), "snapshot_date", "left_semi")


def lookup_zones(lookup_day: DataFrame) -> DataFrame:
    """Zone rows of one raw lookup day as ``location_id, zone_name, borough``.

    Rows with a key that does not read as a number are ignored; rows identical
    after normalisation count once.
    """
    normalised = lookup_day.select(
        location_key("LocationID").alias("location_id"),
        F.col("Zone").alias("zone_name"),
        F.col("Borough").alias("borough"),
        "service_zone",
    ).where(F.col("location_id").isNotNull())
    return normalised.distinct().select("location_id", "zone_name", "borough")


def lookup_vs_golden(lookup_day: DataFrame, zones: DataFrame) -> DataFrame:
    """Locations whose raw lookup names and golden names disagree.

    ``lookup_day`` holds accepted rows of one lookup day (``zone_bk_location_id,
    zone_name, borough``); ``zones`` the resolved golden zones.  Only golden
    rows that carry a name count.  ``missing_in_golden``: the lookup names a
    location the golden tables cannot; ``missing_in_lookup``: the reverse;
    ``differs``: both name it, with another zone name or borough (exact
    comparison).  Matching rows are not listed.
    """
    lk = lookup_day.select(
        F.col("zone_bk_location_id").alias("location_id"),
        F.col("zone_name").alias("lookup_zone"),
        F.col("borough").alias("lookup_borough"),
        F.lit(True).alias("_in_lookup"),
    )
    gd = (
        zones.where(F.col("zone_name").isNotNull())
        .select("location_id", F.col("zone_name").alias("golden_zone"), F.col("borough").alias("golden_borough"))
        .distinct()
        .withColumn("_in_golden", F.lit(True))
    )
    both = lk.join(gd, "location_id", "full")
    issue = (
        F.when(F.col("_in_golden").isNull(), F.lit("missing_in_golden"))
        .when(F.col("_in_lookup").isNull(), F.lit("missing_in_lookup"))
        .when(
            ~(F.col("lookup_zone").eqNullSafe(F.col("golden_zone")) & F.col("lookup_borough").eqNullSafe(F.col("golden_borough"))),
            F.lit("differs"),
        )
    )
    return both.select("location_id", "lookup_zone", "lookup_borough", "golden_zone", "golden_borough", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def point_in_time_enrich(
    clean: DataFrame, history: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Name pickup and dropoff zones by the governed version valid at pickup time.

    A version matches location ``l`` at instant ``t`` when its key is ``l``,
    ``effective_from_ts <= t`` and ``t < effective_to_ts`` (or it is open).
    Overlapping versions of a damaged key multiply trips.

    A history within the broadcast bound is joined on the location with the
    validity range as a residual condition, without shuffling trips.  A larger
    history is expanded to one row per version and UTC day it covers on which
    there are trips, and joined on (location, day) with the same
    residual condition: both sides then shuffle by location and day, which
    spreads a busy location over its days, and each trip meets only the
    versions valid on its own day.
    """
    versions = history.select(
        F.col("zone_bk_location_id").alias("_key"),
        F.col("effective_from_ts").alias("_from"),
        F.col("effective_to_ts").alias("_to"),
        "zone_name",
        "borough",
        "version",
    )
    side = bounded_broadcast(versions, max_rows, max_bytes)
    by_day = side is versions
    trips = clean.withColumn("_t", ntz_as_utc_instant("pickup_ts"))
    if by_day:
        trips = trips.withColumn("_day", F.to_date("pickup_ts"))
        days = clean.agg(F.collect_set(F.to_date("pickup_ts"))).scalar()
        # The last day a version covers: the day of its last valid microsecond.
        last = utc_date(F.col("_to") - F.expr("INTERVAL 1 MICROSECOND"))
        covered = F.filter("_days", lambda d: (d >= utc_date("_from")) & (last.isNull() | (d <= last)))
        side = versions.withColumn("_days", days).withColumn("_day", F.explode(covered)).drop("_days")
    for key, prefix in (("PULocationID", "pickup"), ("DOLocationID", "dropoff")):
        cols = [
            F.col("_key").alias(f"_{prefix}_key"),
            F.col("_from").alias(f"_{prefix}_from"),
            F.col("_to").alias(f"_{prefix}_to"),
            F.col("zone_name").alias(f"{prefix}_zone"),
            F.col("borough").alias(f"{prefix}_borough"),
            F.col("version").alias(f"{prefix}_version"),
        ]
        if by_day:
            cols.append(F.col("_day").alias(f"_{prefix}_day"))
        s = side.select(*cols)
        cond = (
            (trips[key] == s[f"_{prefix}_key"])
            & (s[f"_{prefix}_from"] <= trips["_t"])
            & (s[f"_{prefix}_to"].isNull() | (trips["_t"] < s[f"_{prefix}_to"]))
        )
        drop = [f"_{prefix}_key", f"_{prefix}_from", f"_{prefix}_to"]
        if by_day:
            cond = cond & (trips["_day"] == s[f"_{prefix}_day"])
            drop.append(f"_{prefix}_day")
        trips = trips.join(s, cond, "left").drop(*drop)
    return trips.select(
        *CLEAN_COLUMNS,
        "pickup_zone",
        "pickup_borough",
        "pickup_version",
        "dropoff_zone",
        "dropoff_borough",
        "dropoff_version",
    )


def version_impact(versions: DataFrame, clean: DataFrame) -> DataFrame:
    """Trips and revenue reported under each of some zone versions, unused ones included.

    A trip uses a version of its pickup or dropoff location that is valid at pickup time; one that starts and ends
    there counts once in ``trips`` and ``revenue``.
    """
    own = ["sk_zone_id", "zone_bk_location_id", "version", "zone_name", "created_by"]
    side = bounded_broadcast(versions.select("sk_zone_id", "zone_bk_location_id", "effective_from_ts", "effective_to_ts"))
    location = F.explode(F.array_distinct(F.array("PULocationID", "DOLocationID")))
    ends = clean.select("PULocationID", "DOLocationID", "total_amount", ntz_as_utc_instant("pickup_ts").alias("at"), location.alias("location"))
    valid = (F.col("effective_from_ts") <= F.col("at")) & (F.col("effective_to_ts").isNull() | (F.col("at") < F.col("effective_to_ts")))
    used = ends.join(side, (F.col("location") == F.col("zone_bk_location_id")) & valid).groupBy("sk_zone_id").agg(
        F.count_if(F.col("PULocationID") == F.col("location")).alias("pickups"),
        F.count_if(F.col("DOLocationID") == F.col("location")).alias("dropoffs"),
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
    )
    counts = [F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("pickups", "dropoffs", "trips")]
    return versions.select(*own).join(used, "sk_zone_id", "left").select(*own, *counts, F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
