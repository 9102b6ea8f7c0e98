"""Read-side operators over the governed zone history (18 columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.times import floor_div, instant_literal, utc_month_start
from farebox.schemas import GOVERNED_COLUMNS, GOVERNED_REQUIRED


def current_versions(history: DataFrame) -> DataFrame:
    """The live rows: ``is_current`` true (a damaged key may show two)."""
    return history.where(F.col("is_current")).select(*GOVERNED_COLUMNS)


def as_of(history: DataFrame, when="2023-12-31 00:00:00") -> DataFrame:
    """The version of each zone valid at instant ``when`` (UTC)."""
    t = instant_literal(when) if not hasattr(when, "_jc") else when
    valid = (F.col("effective_from_ts") <= t) & (F.col("effective_to_ts").isNull() | (t < F.col("effective_to_ts")))
    return history.where(valid).select(
        "zone_bk_location_id", "version", "sk_zone_id", "zone_name", "borough", "service_zone", "approved_at"
    )


HISTORY_WINDOW_COLUMNS = [
    "zone_bk_location_id",
    "version",
    "zone_name",
    "borough",
    "service_zone",
    "effective_from_ts",
    "effective_to_ts",
    "is_current",
    "approved_by",
    "approved_at",
    "rollback_of_version",
    "change_reason",
]


def history_window(
    history: DataFrame,
    start_ts="2023-06-01 00:00:00",
    end_ts="2023-07-01 00:00:00",
    as_of_ts="2024-03-01 00:00:00",
    location_ids: DataFrame | None = None,
) -> DataFrame:
    """Versions valid at some time in ``[start_ts, end_ts)``, ordered by key and version.

    Open versions count as valid until ``as_of_ts``, which stands in for the
    time of the question.  A version closed exactly at ``start_ts`` is included,
    one opened exactly at ``end_ts`` is not.  ``location_ids`` (a DataFrame
    with ``zone_bk_location_id``) restricts the keys with a semi-join.
    """
    start, end, now = instant_literal(start_ts), instant_literal(end_ts), instant_literal(as_of_ts)
    rows = history.where(
        (F.col("effective_from_ts") < end) & (F.coalesce(F.col("effective_to_ts"), now) >= start)
    )
    if location_ids is not None:
        rows = rows.join(location_ids.select("zone_bk_location_id").distinct(), "zone_bk_location_id", "left_semi")
    return rows.select(*HISTORY_WINDOW_COLUMNS).orderBy("zone_bk_location_id", "version")


def list_versions(history: DataFrame, location_id: int = 1) -> DataFrame:
    """One zone's versions, oldest first."""
    return (
        history.where(F.col("zone_bk_location_id") == F.lit(location_id))
        .select("sk_zone_id", "zone_bk_location_id", "version", "zone_name", "is_current")
        .orderBy("version")
    )


def constraint_violations(history: DataFrame) -> DataFrame:
    """Rows breaking the table constraints of the governed history.

    ``not_null`` per row and required column, ``unique_sk`` per repeated
    surrogate key, ``multiple_current`` and ``no_current`` per business key.
    One pass per check; each check is a filter or a grouped count.
    """
    not_null = history.select(
        F.col("sk_zone_id").alias("key_value"),
        F.explode(
            F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in GOVERNED_REQUIRED]))
        ).alias("column_name"),
    ).select(
        F.lit("not_null").alias("constraint_name"), "column_name", "key_value", F.lit(1).cast("long").alias("rows")
    )
    unique_sk = (
        history.where(F.col("sk_zone_id").isNotNull())
        .groupBy("sk_zone_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(
            F.lit("unique_sk").alias("constraint_name"),
            F.lit(None).cast("string").alias("column_name"),
            F.col("sk_zone_id").alias("key_value"),
            "rows",
        )
    )
    per_key = (
        history.where(F.col("zone_bk_location_id").isNotNull())
        .groupBy("zone_bk_location_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum(F.when(F.col("is_current"), 1).otherwise(0)).cast("long").alias("_current"),
        )
    )
    current_issues = per_key.select(
        F.when(F.col("_current") > 1, F.lit("multiple_current"))
        .when(F.col("_current") == 0, F.lit("no_current"))
        .alias("constraint_name"),
        F.lit(None).cast("string").alias("column_name"),
        F.col("zone_bk_location_id").cast("string").alias("key_value"),
        F.when(F.col("_current") > 1, F.col("_current")).otherwise(F.col("_rows")).alias("rows"),
    ).where(F.col("constraint_name").isNotNull())
    return not_null.unionByName(unique_sk).unionByName(current_issues)


def self_approvals(history: DataFrame) -> DataFrame:
    """Versions approved by the same person who created them."""
    return history.where(F.col("approved_by").isNotNull() & (F.col("approved_by") == F.col("created_by"))).select(
        "sk_zone_id", "zone_bk_location_id", "version", "created_by", "created_at", "approved_at", "is_current"
    )


def pending_approvals(history: DataFrame, as_of_ts="2024-03-01 00:00:00") -> DataFrame:
    """Live versions nobody approved, with whole hours waited since creation."""
    now = instant_literal(as_of_ts)
    waited = floor_div(F.unix_micros(now) - F.unix_micros(F.col("created_at")), 3_600_000_000)
    return history.where(F.col("is_current") & F.col("approved_at").isNull()).select(
        "sk_zone_id",
        "zone_bk_location_id",
        "version",
        "zone_name",
        "borough",
        "service_zone",
        "created_at",
        "created_by",
        waited.alias("waiting_hours"),
    )


def changes_by_month(history: DataFrame) -> DataFrame:
    """Versions created per UTC month and kind (create, change, rollback), with zones touched.

    The distinct-zone count is a two-level aggregate: rows per (month, kind,
    key) first, then keys per (month, kind).
    """
    kind = (
        F.when(F.col("version") == 1, F.lit("create"))
        .when(F.col("rollback_of_version").isNotNull(), F.lit("rollback"))
        .otherwise(F.lit("change"))
    )
    per_key = history.groupBy(
        utc_month_start("effective_from_ts").alias("month"), kind.alias("kind"), "zone_bk_location_id"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy("month", "kind").agg(
        F.sum("_n").cast("long").alias("versions"),
        F.count("zone_bk_location_id").alias("zones"),
    )


def version_lookup(history: DataFrame, commands: DataFrame) -> DataFrame:
    """History rows that approval and rollback commands point at.

    Requests are the distinct surrogate keys of approvals and the distinct
    (key, version) pairs of rollbacks; each is matched with a left join, so a
    request without a match gives one row with ``found`` false.
    """
    matched_cols = ["sk_zone_id", "zone_bk_location_id", "version", "zone_name", "borough", "service_zone", "is_current"]
    rows = history.select(*[F.col(c).alias(f"h_{c}") for c in matched_cols])
    by_sk = (
        commands.where((F.col("command") == "APPROVE") & F.col("sk_zone_id").isNotNull())
        .select(F.col("sk_zone_id").alias("req_sk_zone_id"))
        .distinct()
    )
    by_sk = by_sk.join(rows, by_sk["req_sk_zone_id"] == rows["h_sk_zone_id"], "left").select(
        F.lit("sk").alias("kind"),
        "req_sk_zone_id",
        F.lit(None).cast("int").alias("req_location_id"),
        F.lit(None).cast("int").alias("req_version"),
        *[F.col(f"h_{c}") for c in matched_cols],
    )
    by_key = (
        commands.where(
            (F.col("command") == "ROLLBACK") & F.col("location_id").isNotNull() & F.col("target_version").isNotNull()
        )
        .select(F.col("location_id").alias("req_location_id"), F.col("target_version").alias("req_version"))
        .distinct()
    )
    by_key = by_key.join(
        rows,
        (by_key["req_location_id"] == rows["h_zone_bk_location_id"]) & (by_key["req_version"] == rows["h_version"]),
        "left",
    ).select(
        F.lit("key_version").alias("kind"),
        F.lit(None).cast("string").alias("req_sk_zone_id"),
        "req_location_id",
        "req_version",
        *[F.col(f"h_{c}") for c in matched_cols],
    )
    both = by_sk.unionByName(by_key)
    return both.select(
        "kind",
        "req_sk_zone_id",
        "req_location_id",
        "req_version",
        F.col("h_sk_zone_id").isNotNull().alias("found"),
        *[F.col(f"h_{c}").alias(c) for c in matched_cols],
    )


def validity_breaks(history: DataFrame) -> DataFrame:
    """Consecutive versions of a key whose validity does not join up.

    Versions are ordered by version number (then start).  ``gap``: a closed
    version ends before the next one starts.  ``overlap``: a version is still
    open, or ends after the next one starts.  Each key's rows are ordered in
    one window partition; a key has one row per version.
    """
    w = Window.partitionBy("zone_bk_location_id").orderBy("version", "effective_from_ts")
    nxt = history.select(
        "zone_bk_location_id",
        "version",
        "effective_to_ts",
        F.lead("version").over(w).alias("next_version"),
        F.lead("effective_from_ts").over(w).alias("next_from_ts"),
    ).where(F.col("next_from_ts").isNotNull())
    issue = (
        F.when(F.col("effective_to_ts").isNull() | (F.col("effective_to_ts") > F.col("next_from_ts")), F.lit("overlap"))
        .when(F.col("effective_to_ts") < F.col("next_from_ts"), F.lit("gap"))
    )
    return nxt.select(
        "zone_bk_location_id", "version", "next_version", "effective_to_ts", "next_from_ts", issue.alias("issue")
    ).where(F.col("issue").isNotNull())


def approval_latency(history: DataFrame) -> DataFrame:
    """Approvals per approver and UTC month, with hours from creation to approval."""
    hours = (F.unix_micros("approved_at") - F.unix_micros("created_at")).cast("double") / F.lit(3_600_000_000.0)
    return (
        history.where(F.col("approved_at").isNotNull())
        .groupBy("approved_by", utc_month_start("approved_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("approvals"),
            F.avg(hours).alias("avg_hours"),
            F.max(hours).alias("max_hours"),
        )
    )


def stale_versions(history: DataFrame, as_of_ts="2024-03-01 00:00:00", min_days: int = 30) -> DataFrame:
    """Live versions nobody approved that have not changed for more than ``min_days``.

    ``days_unchanged`` is the whole days from the version's start to
    ``as_of_ts`` (UTC), rounded down.
    """
    now = instant_literal(as_of_ts)
    days = floor_div(F.unix_micros(now) - F.unix_micros(F.col("effective_from_ts")), 86_400_000_000)
    return (
        history.where(F.col("is_current") & F.col("approved_at").isNull())
        .select(
            "sk_zone_id",
            "zone_bk_location_id",
            "version",
            "zone_name",
            "borough",
            "effective_from_ts",
            "created_by",
            days.alias("days_unchanged"),
        )
        .where(F.col("days_unchanged") > F.lit(min_days))
    )
