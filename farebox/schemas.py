"""Declared schemas of the inputs and outputs.

Declaring schemas keeps reads from inferring types file by file and lets a job
fail early when a delivered file does not fit.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TRIPS = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.StringType()),
        T.StructField("tpep_dropoff_datetime", T.StringType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)

# Columns of a staged trip, in order: the raw columns with the two meter time
# texts replaced by typed timestamps.
STAGED_COLUMNS = [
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
]

CLEAN_COLUMNS = STAGED_COLUMNS + ["trip_minutes"]

ENRICHED_COLUMNS = CLEAN_COLUMNS + [
    "pickup_zone",
    "pickup_borough",
    "dropoff_zone",
    "dropoff_borough",
]

ZONE_LOOKUP = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("LocationID", T.StringType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

ZONE_CROSSWALK = T.StructType(
    [
        T.StructField("location_id", T.IntegerType()),
        T.StructField("golden_zone_id", T.LongType()),
        T.StructField("active_flag", T.BooleanType()),
    ]
)

ZONE_GOLDEN = T.StructType(
    [
        T.StructField("golden_zone_id", T.LongType()),
        T.StructField("canonical_zone_name", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("current_flag", T.BooleanType()),
    ]
)

# The governed zone history: one row per (business key, version).
GOVERNED_HISTORY = T.StructType(
    [
        T.StructField("sk_zone_id", T.StringType()),
        T.StructField("zone_bk_location_id", T.IntegerType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("service_zone", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("effective_from_ts", T.TimestampType()),
        T.StructField("effective_to_ts", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("created_by", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("updated_by", T.StringType()),
        T.StructField("approved_at", T.TimestampType()),
        T.StructField("approved_by", T.StringType()),
        T.StructField("approval_reason", T.StringType()),
        T.StructField("change_reason", T.StringType()),
        T.StructField("rollback_of_version", T.IntegerType()),
    ]
)
GOVERNED_COLUMNS = [f.name for f in GOVERNED_HISTORY.fields]

# Columns a governed history row may not leave empty.
GOVERNED_REQUIRED = [
    "sk_zone_id",
    "zone_bk_location_id",
    "zone_name",
    "borough",
    "version",
    "effective_from_ts",
    "is_current",
    "created_at",
    "created_by",
    "updated_at",
    "updated_by",
]

# The snapshot history kept by the daily lookup refresh.
SNAPSHOT_HISTORY = T.StructType(
    [
        T.StructField("zone_bk_location_id", T.IntegerType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("service_zone", T.StringType()),
        T.StructField("updated_by", T.StringType()),
        T.StructField("change_reason", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("effective_from_ts", T.TimestampType()),
        T.StructField("effective_to_ts", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_HISTORY.fields]

VERSION_AUDIT = T.StructType(
    [
        T.StructField("audit_id", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("record_bk", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("actor", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("at_ts", T.TimestampType()),
        T.StructField("details", T.StringType()),
    ]
)
AUDIT_COLUMNS = [f.name for f in VERSION_AUDIT.fields]

ZONE_COMMANDS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("at_ts", T.TimestampType()),
        T.StructField("command", T.StringType()),
        T.StructField("location_id", T.IntegerType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("service_zone", T.StringType()),
        T.StructField("sk_zone_id", T.StringType()),
        T.StructField("target_version", T.IntegerType()),
        T.StructField("actor", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
COMMAND_COLUMNS = [f.name for f in ZONE_COMMANDS.fields]

# Entity name written into audit rows and hashed into generated keys.
ZONE_ENTITY = "taxi_zone"
