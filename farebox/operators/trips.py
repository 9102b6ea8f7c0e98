"""Typing, cleaning and de-duplicating trip records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.rules import TRIP_RULES, keep_condition
from farebox.functions.times import meter_time, minutes_between
from farebox.schemas import RAW_TRIPS, STAGED_COLUMNS


def stage_trips(raw: DataFrame) -> DataFrame:
    """Type raw trip rows: parse the two meter time texts, drop no row.

    Unreadable times become NULL; every other column is copied unchanged.

    The two timestamps come out of a one-row generator (``inline`` of a
    one-element array).  Later filters on them, such as the cleaning rules,
    then read the parsed values; through a plain projection Catalyst would
    push such filters down by substituting the parsing expressions, and the
    text would be parsed twice per row.  Filters on the other columns still
    reach the Parquet scan.
    """
    parsed = F.inline(
        F.array(
            F.struct(
                meter_time("tpep_pickup_datetime").alias("pickup_ts"),
                meter_time("tpep_dropoff_datetime").alias("dropoff_ts"),
            )
        )
    )
    return raw.select(*[c for c in raw.columns if c in STAGED_COLUMNS], parsed).select(
        "VendorID",
        "pickup_ts",
        "dropoff_ts",
        "passenger_count",
        "trip_distance",
        "RatecodeID",
        "PULocationID",
        "DOLocationID",
        "payment_type",
        "fare_amount",
        "tip_amount",
        "tolls_amount",
        "total_amount",
    )


def clean_trips(staged: DataFrame, rules=TRIP_RULES) -> DataFrame:
    """Keep staged trips that pass every cleaning rule and add ``trip_minutes``."""
    return staged.where(keep_condition(rules)).withColumn("trip_minutes", minutes_between("pickup_ts", "dropoff_ts"))


def copies_together(staged: DataFrame) -> DataFrame:
    """The staged columns, dealt so that all copies of a record are in one partition.

    Nearly all records differ, so that counting them before they are dealt would hold the records of a whole
    file split in memory and shuffle as many.  Amounts take no part, as the two zeros are equal but hash differently.
    """
    exact = [c for c in STAGED_COLUMNS if c != "trip_distance" and not c.endswith("_amount")]
    return staged.select(*STAGED_COLUMNS).repartition(*exact)


def dedup_trips(staged: DataFrame) -> DataFrame:
    """One row per distinct staged record (NULL equals NULL)."""
    return copies_together(staged).distinct()


def duplicate_groups(staged: DataFrame) -> DataFrame:
    """Staged records that arrive more than once, with their copy count."""
    return (
        copies_together(staged)
        .groupBy(*STAGED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def unreadable_times(raw: DataFrame) -> DataFrame:
    """Raw rows whose time text is present but cannot be read, for quarantine."""
    bad_pu = F.col("tpep_pickup_datetime").isNotNull() & meter_time("tpep_pickup_datetime").isNull()
    bad_do = F.col("tpep_dropoff_datetime").isNotNull() & meter_time("tpep_dropoff_datetime").isNull()
    return (
        raw.select(*RAW_TRIPS.fieldNames(), bad_pu.alias("bad_pickup"), bad_do.alias("bad_dropoff"))
        .where(F.col("bad_pickup") | F.col("bad_dropoff"))
    )
