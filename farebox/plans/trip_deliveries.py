"""Incremental trip loads: every delivery adds the trips that no earlier one had.

Below the folder of a load, each run writes to folders of its own, named ``delivery=<id>``:

* ``records``: the distinct staged rows taken, by pickup month, with the rules they fail
* ``trips``: the enriched trips, by pickup day
* ``quarantine``: the rows that fail a cleaning rule

A delivery counts once its row is in ``manifest``, the last thing a run writes.  What a stopped run has left is never
read, so that readers see whole deliveries and the run can be repeated.  128-bit keys made from ``records`` tell copies
of earlier rows; raw files of earlier deliveries aren't needed again.  Loads of one folder must not run at the same time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.rules import TRIP_RULES, failed_rule_names
from farebox.functions.times import minutes_between
from farebox.operators import enrich, trips
from farebox.schemas import ENRICHED_COLUMNS, RAW_TRIPS, STAGED_COLUMNS
from farebox.session import new_work_dir
from farebox.sources import sinks
from farebox.sources.tables import read_declared, read_table, table_path

# Days with a folder of their own.  Pickups dated outside are kept together, so that faulty meters
# don't scatter small files.
FIRST_DAY, LAST_DAY = dt.date(2009, 1, 1), dt.date(2029, 12, 31)
_MANIFEST = "delivery string, source string, records long"
_KEY = ["key_high", "key_low"]
#: About so many records are compared and sorted in one task, however large the delivery.
RECORDS_IN_TASK = 400_000
# The locations spread records without times.
_BY_TIME = ["pickup_ts", "dropoff_ts", "PULocationID", "DOLocationID"]
_STAGED = (
    "VendorID int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, passenger_count long, trip_distance double, RatecodeID long, "
    "PULocationID int, DOLocationID int, payment_type long, fare_amount double, tip_amount double, tolls_amount double, total_amount double"
)
_ZONES = "pickup_zone string, pickup_borough string, dropoff_zone string, dropoff_borough string"
_TABLES = {
    "records": f"{_STAGED}, failed_rules array<string>, delivery string, pickup_month string",
    "trips": f"{_STAGED}, trip_minutes double, {_ZONES}, delivery string, pickup_day date",
    "quarantine": f"{_STAGED}, failed_rules array<string>, delivery string",
}


def record_key() -> list[Column]:
    """Two 64-bit hashes of the staged columns.  NULLs are marked apart, as hashing skips them."""
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in STAGED_COLUMNS])
    # Adding 0 turns a negative zero into the zero it equals.
    values = [F.col(c) + F.lit(0.0) if c == "trip_distance" or c.endswith("_amount") else F.col(c) for c in STAGED_COLUMNS]
    return [F.xxhash64(missing, *values).alias(_KEY[0]), F.xxhash64(*reversed(values), missing).alias(_KEY[1])]


def pickup_day() -> Column:
    day = F.to_date("pickup_ts")
    return F.when(day.between(F.lit(FIRST_DAY), F.lit(LAST_DAY)), day)


def _committed(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The rows of a table from all deliveries that count."""
    manifest, path = f"{out_dir}/manifest", f"{out_dir}/{table}"
    if not sinks.path_exists(spark, manifest):
        return spark.createDataFrame([], _TABLES[table])
    done = [r[0] for r in spark.read.schema(_MANIFEST).parquet(manifest).select("delivery").collect()]
    return spark.read.schema(_TABLES[table]).parquet(path).where(F.col("delivery").isin(done))


def load_delivery_job(spark: SparkSession, raw_path: str, crosswalk: DataFrame, golden: DataFrame, out_dir: str) -> int:
    """Add one delivery of raw trips to the load in ``out_dir``; returns how many records were new.

    A row is a copy if its 13 staged columns equal those of a row taken before, from this or an earlier delivery.
    A delivery without new rows leaves no trace.
    """
    raw = read_declared(spark, raw_path, RAW_TRIPS)
    staged = trips.stage_trips(raw)
    month = F.date_format("pickup_ts", "yyyy-MM")
    fresh = staged
    if sinks.path_exists(spark, f"{out_dir}/manifest"):
        # A copy has the same pickup, so that only the months of this delivery are compared.
        months = [r[0] for r in staged.select(month).distinct().collect()]
        same_month = F.coalesce(F.col("pickup_month").isin([m for m in months if m]), F.lit(None in months))
        known = _committed(spark, out_dir, "records").where(same_month).select(*record_key())
        fresh = staged.select("*", *record_key()).join(known, _KEY, "left_anti")
    # One shuffle brings copies together and gives each task a stretch of time, and so few months to write.
    stretches = raw.count() // RECORDS_IN_TASK + 1
    distinct = fresh.select(*STAGED_COLUMNS).repartitionByRange(stretches, *_BY_TIME).distinct()
    delivery = uuid.uuid4().hex
    records = f"{out_dir}/records/delivery={delivery}"
    marked = distinct.select("*", failed_rule_names(TRIP_RULES).alias("failed_rules"), month.alias("pickup_month"))
    marked.write.partitionBy("pickup_month").parquet(records)
    taken = spark.read.schema(marked.schema).parquet(records)
    count = taken.count()
    if not count:
        return 0
    passed = taken.where(F.size("failed_rules") == 0).select(*STAGED_COLUMNS, pickup_day().alias("pickup_day"))
    # Days are brought together before the trips get their zone names, which would double what is shuffled.
    by_day = passed.hint("rebalance", "pickup_day").withColumn("trip_minutes", minutes_between("pickup_ts", "dropoff_ts"))
    zones = enrich.bounded_broadcast(enrich.resolve_golden(crosswalk, golden))
    enriched = enrich.enrich_trips(by_day, zones).withColumn("pickup_day", pickup_day())
    enriched.write.partitionBy("pickup_day").parquet(f"{out_dir}/trips/delivery={delivery}")
    failed = taken.where(F.size("failed_rules") > 0).select(*STAGED_COLUMNS, "failed_rules")
    failed.write.parquet(f"{out_dir}/quarantine/delivery={delivery}")
    sinks.append(spark.createDataFrame([(delivery, raw_path, count)], _MANIFEST), f"{out_dir}/manifest")
    return count


def quarantined_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Staged rows of all deliveries that fail a cleaning rule, with the names of the rules."""
    return _committed(spark, out_dir, "quarantine").select(*STAGED_COLUMNS, "failed_rules")


def loaded_trips(spark: SparkSession, out_dir: str, day: dt.date | None = None) -> DataFrame:
    """The published trips, or those picked up on one day, for which only that day's files are read."""
    table = _committed(spark, out_dir, "trips")
    if day is not None:
        own = F.col("pickup_day") == F.lit(day) if FIRST_DAY <= day <= LAST_DAY else F.col("pickup_day").isNull()
        table = table.where(own & (F.to_date("pickup_ts") == F.lit(day)))
    return table.select(*ENRICHED_COLUMNS)


def trips_incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the raw trips as one delivery into a new folder and return the published trips."""
    out = new_work_dir(spark, "trip-deliveries")
    zones = read_table(spark, base_dir, "zone_crosswalk"), read_table(spark, base_dir, "zone_golden")
    load_delivery_job(spark, table_path(base_dir, "taxi_trips_raw"), *zones, out)
    return loaded_trips(spark, out)
