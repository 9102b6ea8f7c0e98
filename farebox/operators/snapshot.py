"""Snapshot (type-2) history of zones, refreshed from daily lookup files.

A refresh compares one validated lookup day with the current history rows,
closes the rows of changed keys and opens new versions, all stamped with one
run time.  Keys missing from a day stay current.  ``replay`` rebuilds the
history of many days in one set-based pass: versions start where a key's
attributes differ from its previous accepted day, found with a window per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.compare import same_zone
from farebox.functions.keys import location_key
from farebox.functions.times import date_start_utc, instant_literal
from farebox.schemas import SNAPSHOT_COLUMNS

# Actor and reason stamped on snapshot history rows unless the caller names others.
DEFAULT_ACTOR = "scd2_delta_job"
DEFAULT_REASON = "daily refresh"

ATTRS = ["zone_name", "borough", "service_zone"]
INCOMING_COLUMNS = ["zone_bk_location_id", "zone_name", "borough", "service_zone", "updated_by", "change_reason"]


def normalize_lookup(lookup: DataFrame, actor: str = DEFAULT_ACTOR, reason: str = DEFAULT_REASON) -> DataFrame:
    """Raw lookup rows as history input: int key, renamed attributes, constant actor and reason."""
    return lookup.select(
        "snapshot_date",
        location_key("LocationID").alias("zone_bk_location_id"),
        F.col("Zone").alias("zone_name"),
        F.col("Borough").alias("borough"),
        "service_zone",
        F.lit(actor).alias("updated_by"),
        F.lit(reason).alias("change_reason"),
    )


def validate_lookup(normalised: DataFrame) -> DataFrame:
    """Collapse exact repeats and mark rows to reject.

    Rows equal in date, key and attributes collapse into one with ``copies``.
    ``reject_reason`` is ``null_key`` for a missing key, ``conflict`` when one
    date and key carry more than one distinct row (all of them are rejected),
    else NULL.  The actor and reason columns are constants and pass through.
    """
    keys = ["snapshot_date", "zone_bk_location_id"]
    collapsed = normalised.groupBy(*keys, *ATTRS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("updated_by").alias("updated_by"),
        F.first("change_reason").alias("change_reason"),
    )
    conflicts = (
        collapsed.where(F.col("zone_bk_location_id").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_variants"))
        .where(F.col("_variants") > 1)
        .select(*keys, F.lit(True).alias("_conflict"))
    )
    return collapsed.join(conflicts, keys, "left").select(
        *keys,
        *ATTRS,
        "copies",
        F.when(F.col("zone_bk_location_id").isNull(), F.lit("null_key"))
        .when(F.col("_conflict"), F.lit("conflict"))
        .alias("reject_reason"),
        "updated_by",
        "change_reason",
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Accepted rows of a validated lookup: one per date and key."""
    return validated.where(F.col("reject_reason").isNull()).select("snapshot_date", *INCOMING_COLUMNS)


def run_ts_of(day: dt.date) -> Column:
    """Default run time of a refresh: the lookup day at 00:00 UTC."""
    return instant_literal(dt.datetime(day.year, day.month, day.day))


def initial_load(incoming: DataFrame, run_ts: Column) -> DataFrame:
    """Every incoming key becomes version 1, current and open-ended."""
    return incoming.select(
        *INCOMING_COLUMNS,
        F.lit(1).alias("version"),
        run_ts.alias("effective_from_ts"),
        F.lit(None).cast("timestamp").alias("effective_to_ts"),
        F.lit(True).alias("is_current"),
    )


def current_rows(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current"))


def detect_changes(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Keys of one lookup day that are new or whose attributes changed.

    NULL-safe exact comparison of name and borough; NULL and empty service
    zone are equal.  Output: the six incoming columns, ``prev_version``,
    ``is_new`` and ``is_changed``.
    """
    cur = current_rows(history).select(
        "zone_bk_location_id",
        *[F.col(a).alias(f"t_{a}") for a in ATTRS],
        F.col("version").alias("prev_version"),
        F.lit(True).alias("_has_current"),
    )
    joined = incoming.select(*INCOMING_COLUMNS).join(cur, "zone_bk_location_id", "left")
    is_new = F.col("_has_current").isNull()
    is_changed = ~is_new & ~same_zone("", "t_")
    return (
        joined.select(*INCOMING_COLUMNS, "prev_version", is_new.alias("is_new"), is_changed.alias("is_changed"))
        .where(F.col("is_new") | F.col("is_changed"))
    )


def keys_to_close(changes: DataFrame) -> DataFrame:
    """Distinct keys whose current row a refresh must close; new keys excluded."""
    return changes.where(F.col("is_changed")).select("zone_bk_location_id").distinct()


def close_changed(history: DataFrame, keys: DataFrame, run_ts: Column) -> DataFrame:
    """Close the current row of each listed key; leave every other row as it is."""
    marked = history.join(keys.select("zone_bk_location_id", F.lit(True).alias("_close")), "zone_bk_location_id", "left")
    closing = F.col("is_current") & F.coalesce(F.col("_close"), F.lit(False))
    return marked.select(
        "zone_bk_location_id",
        "zone_name",
        "borough",
        "service_zone",
        "updated_by",
        "change_reason",
        "version",
        "effective_from_ts",
        F.when(closing, run_ts).otherwise(F.col("effective_to_ts")).alias("effective_to_ts"),
        F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )


def new_versions(changes: DataFrame, run_ts: Column) -> DataFrame:
    """New current rows for new (version 1) and changed (previous + 1) keys."""
    return changes.select(
        *INCOMING_COLUMNS,
        (F.coalesce(F.col("prev_version"), F.lit(0)) + 1).cast("int").alias("version"),
        run_ts.alias("effective_from_ts"),
        F.lit(None).cast("timestamp").alias("effective_to_ts"),
        F.lit(True).alias("is_current"),
    )


def refresh(history: DataFrame | None, incoming: DataFrame, run_ts: Column) -> DataFrame:
    """Apply one accepted lookup day to a snapshot history.

    Without a history this is the initial load.  Both the closed rows and the
    new versions derive from the same, unchanged input history and one run
    time, so the result is written once as a whole new table.
    """
    if history is None:
        return initial_load(incoming, run_ts).select(*SNAPSHOT_COLUMNS)
    changes = detect_changes(incoming, history)
    closed = close_changed(history, keys_to_close(changes), run_ts)
    return closed.unionByName(new_versions(changes, run_ts)).select(*SNAPSHOT_COLUMNS)


def replay(accepted_days: DataFrame) -> DataFrame:
    """The history made by refreshing day after day, computed in one pass.

    For each key, accepted rows are ordered by date; a version starts at the
    first row and wherever the attributes differ from the previous accepted
    row of that key.  The version ends where the next one starts.  A key has at
    most one accepted row per day, so each window partition is bounded by the
    number of days.
    """
    by_day = Window.partitionBy("zone_bk_location_id").orderBy("snapshot_date")
    prev = accepted_days.select(
        "*",
        *[F.lag(a).over(by_day).alias(f"p_{a}") for a in ATTRS],
        F.lag("snapshot_date").over(by_day).alias("_prev_day"),
    )
    starts = prev.where(F.col("_prev_day").isNull() | ~same_zone("", "p_"))
    numbered = starts.select(
        *INCOMING_COLUMNS,
        F.row_number().over(by_day).cast("int").alias("version"),
        date_start_utc("snapshot_date").alias("effective_from_ts"),
    )
    by_version = Window.partitionBy("zone_bk_location_id").orderBy("version")
    nxt = F.lead("effective_from_ts").over(by_version)
    return numbered.select(
        *INCOMING_COLUMNS,
        "version",
        "effective_from_ts",
        nxt.alias("effective_to_ts"),
        nxt.isNull().alias("is_current"),
    ).select(*SNAPSHOT_COLUMNS)


def snapshot_diff(accepted_days: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Keys that appeared, disappeared or changed between consecutive lookup days.

    ``dates`` lists the delivered lookup dates (default: the dates with
    accepted rows); rejected rows count as absent.  Consecutive dates come from
    the small table of distinct dates; the rows of each day are then
    full-outer-joined with the previous day's on the key.
    """
    dates = (dates if dates is not None else accepted_days).select("snapshot_date").distinct()
    # One row per lookup day: small by construction, so it is broadcast to both sides.
    pairs = dates.select(
        F.col("snapshot_date").alias("d"),
        F.lag("snapshot_date").over(Window.orderBy("snapshot_date")).alias("prev_d"),
    ).where(F.col("prev_d").isNotNull())
    cols = ["zone_bk_location_id", *ATTRS]
    new_side = accepted_days.select(
        F.col("snapshot_date").alias("n_d"), *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_in_new")
    ).join(F.broadcast(pairs.select(F.col("d").alias("n_d"))), "n_d", "left_semi")
    old_side = (
        accepted_days.select(
            F.col("snapshot_date").alias("prev_d"), *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_in_old")
        )
        .join(F.broadcast(pairs), "prev_d")
        .select(F.col("d").alias("o_d"), *[f"o_{c}" for c in cols], "_in_old")
    )
    joined = new_side.join(
        old_side,
        (F.col("n_d") == F.col("o_d")) & (F.col("n_zone_bk_location_id") == F.col("o_zone_bk_location_id")),
        "full",
    )
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("new"))
        .when(F.col("_in_new").isNull(), F.lit("missing"))
        .when(~same_zone("n_", "o_"), F.lit("changed"))
    )
    return joined.select(
        F.coalesce(F.col("n_d"), F.col("o_d")).alias("snapshot_date"),
        F.coalesce(F.col("n_zone_bk_location_id"), F.col("o_zone_bk_location_id")).alias("zone_bk_location_id"),
        change.alias("change_type"),
        F.col("o_zone_name").alias("old_zone_name"),
        F.col("n_zone_name").alias("new_zone_name"),
        F.col("o_borough").alias("old_borough"),
        F.col("n_borough").alias("new_borough"),
        F.col("o_service_zone").alias("old_service_zone"),
        F.col("n_service_zone").alias("new_service_zone"),
    ).where(F.col("change_type").isNotNull())


def churn(accepted: DataFrame) -> DataFrame:
    """Days on which a location's attributes differ from its latest earlier accepted row.

    A NULL and an empty service zone are equal; the first day of a location has no change.
    """
    days = Window.partitionBy("zone_bk_location_id").orderBy("snapshot_date")
    values = {"name": F.col("zone_name"), "borough": F.col("borough"), "service_zone": F.coalesce("service_zone", F.lit(""))}
    first = F.row_number().over(days) == 1
    changed = accepted.select(
        "zone_bk_location_id", *[(~first & ~v.eqNullSafe(F.lag(v).over(days))).cast("long").alias(k) for k, v in values.items()]
    )
    return changed.groupBy("zone_bk_location_id").agg(
        F.count(F.lit(1)).alias("days"),
        *[F.sum(k).alias(f"{k}_changes") for k in values],
        F.sum(F.greatest(*values)).alias("changed_days"),
    )
