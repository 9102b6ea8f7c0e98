"""Building the golden zones: locations whose names and boroughs match are one zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOVERNED, LOOKUP = "governed", "lookup"


def canonical(text: str) -> Column:
    """A text as it is compared: without outer spaces, with single inner ones, in lower case."""
    return F.lower(F.regexp_replace(F.btrim(F.col(text), F.lit(" ")), " +", " "))


def located_zones(history: DataFrame, lookup_day: DataFrame) -> DataFrame:
    """``location_id, zone_name, borough, source``: the approved live version, or else the accepted lookup row.

    A location with several approved live versions has no governed name; ``lookup_day`` has one row per location.
    """
    approved = history.where(F.col("is_current") & F.col("approved_at").isNotNull())
    governed = (
        approved.groupBy(F.col("zone_bk_location_id").alias("location_id"))
        .agg(F.count(F.lit(1)).alias("n"), F.first("zone_name").alias("zone_name"), F.first("borough").alias("borough"))
        .where("n = 1")
        .select("location_id", "zone_name", "borough", F.lit(GOVERNED).alias("source"))
    )
    looked_up = lookup_day.select(F.col("zone_bk_location_id").alias("location_id"), "zone_name", "borough", F.lit(LOOKUP).alias("source"))
    return governed.unionByName(looked_up.join(governed, "location_id", "left_anti"))


def golden_zones(located: DataFrame) -> DataFrame:
    """``location_id, golden_zone_id, canonical_zone_name, borough, source``, one row per location.

    Locations with matching names and boroughs share a golden zone, which has the id and the texts of the lowest of them.
    A location without a name or borough forms its own.
    """
    name, borough = canonical("zone_name"), canonical("borough")
    alone = F.coalesce(name == "", F.lit(True)) | F.coalesce(borough == "", F.lit(True))
    # The key of a location that stands alone is its id, so that no group of them gathers in one task.
    key = F.when(alone, F.struct(F.col("location_id").alias("own"), F.lit("").alias("name"), F.lit("").alias("borough"))).otherwise(
        F.struct(F.lit(-1).alias("own"), name.alias("name"), borough.alias("borough"))
    )
    keyed = located.withColumn("_key", key)
    lowest = keyed.groupBy("_key").agg(F.min(F.struct("location_id", "zone_name", "borough")).alias("_lowest"))
    text = lambda c: F.btrim(F.col(f"_lowest.{c}"), F.lit(" "))
    return keyed.join(lowest, "_key").select(
        "location_id",
        F.col("_lowest.location_id").cast("long").alias("golden_zone_id"),
        text("zone_name").alias("canonical_zone_name"),
        text("borough").alias("borough"),
        "source",
    )
