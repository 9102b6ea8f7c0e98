"""Whole trip jobs: the curated load and the governance checkpoints of a run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.rules import TRIP_RULES
from farebox.functions.times import floor_div, micros_between, ntz_literal
from farebox.operators import audit, enrich, history, quality, trips
from farebox.schemas import RAW_TRIPS
from farebox.session import new_work_dir, shared_dir
from farebox.sources import sinks
from farebox.sources.tables import read_declared, read_table

# Names under which the trip layers are published for SQL users.
STAGING_VIEW = "stg_yellow_trips"
CLEAN_VIEW = "fct_trips_clean"
ENRICHED_VIEW = "fct_trips_enriched"

PASS_RATE_SCHEMA = T.StructType(
    [
        T.StructField("run_ts", T.TimestampType()),
        T.StructField("rule", T.StringType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("pass_rows", T.LongType()),
        T.StructField("pass_rate", T.DoubleType()),
    ]
)


def curated_load_job(
    spark: SparkSession,
    raw_path: str,
    crosswalk: DataFrame,
    golden: DataFrame,
    out_dir: str,
    run_ts: dt.datetime | None = None,
) -> dict[str, str]:
    """Read raw trips with the declared schema, stage, clean, enrich and write.

    Outputs below ``out_dir``: ``curated`` (enriched trips), ``quarantine``
    (staged rows failing a rule, with the rule names) and ``pass_rates`` (the
    three rates of this run).  The quarantine write also measures the pass
    rates with ``observe``, in the same scan, so the raw data is read twice
    in all (curated, quarantine) rather than once per output.  Each output is
    replaced on a rerun, so the same input never leaves rows twice.
    """
    raw = read_declared(spark, raw_path, RAW_TRIPS)
    staged = trips.stage_trips(raw)
    clean = trips.clean_trips(staged)
    zones = enrich.bounded_broadcast(enrich.resolve_golden(crosswalk, golden))
    enriched = enrich.enrich_trips(clean, zones)
    sinks.publish_views({STAGING_VIEW: staged, CLEAN_VIEW: clean, ENRICHED_VIEW: enriched})

    paths = {k: f"{out_dir}/{k}" for k in ("curated", "quarantine", "pass_rates")}
    sinks.overwrite(enriched, paths["curated"])

    rates = Observation("pass_rates")
    measured = staged.observe(
        rates,
        F.count(F.lit(1)).alias("total_rows"),
        *[F.sum(F.when(r.passes(), 1).otherwise(0)).cast("long").alias(r.name) for r in TRIP_RULES],
    )
    sinks.overwrite(quality.failed_records(measured), paths["quarantine"])
    m = rates.get
    ts = run_ts or dt.datetime.now(dt.timezone.utc)
    total = int(m["total_rows"])
    rows = [
        (ts, r.name, total, m[r.name], (m[r.name] / total) if total and m[r.name] is not None else None)
        for r in TRIP_RULES
    ]
    sinks.overwrite(spark.createDataFrame(rows, PASS_RATE_SCHEMA), paths["pass_rates"])
    return paths


def trips_curated_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the curated load into a fresh folder and return the curated trips written."""
    out = new_work_dir(spark, "curated-load")
    paths = curated_load_job(
        spark,
        f"{base_dir.rstrip('/')}/taxi_trips_raw.parquet",
        read_table(spark, base_dir, "zone_crosswalk"),
        read_table(spark, base_dir, "zone_golden"),
        out,
    )
    return spark.read.parquet(paths["curated"])


def checkpoints(
    staged: DataFrame,
    zone_history: DataFrame,
    version_audit: DataFrame,
    as_of_trips="2024-04-01 06:00:00",
    max_lag_hours: float = 24,
    min_rate: float = 0.95,
    as_of_history="2024-03-01 00:00:00",
) -> DataFrame:
    """One row per governance checkpoint, plus ``all``: passed when every other passed.

    Rows: freshness (lag seconds), the three rule pass rates, pending approvals
    (count) and audit completeness (missing audit actions).  The trip table is
    read once: freshness and all rates come from one aggregate.  The history
    counts enter that aggregate's single row as scalar subqueries, and the
    seven rows are unpivoted from it.
    """
    ref = ntz_literal(as_of_trips)
    pending = history.pending_approvals(zone_history, as_of_history).agg(F.count(F.lit(1))).scalar()
    missing = (
        audit.reconcile(zone_history, version_audit)
        .where(F.col("issue") == "missing_audit")
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    sums = [F.sum(F.when(r.passes(), 1).otherwise(0)).cast("long").alias(r.name) for r in TRIP_RULES]
    one = staged.agg(
        F.count(F.lit(1)).alias("_total"),
        F.max(F.when(F.col("pickup_ts") <= ref, F.col("pickup_ts"))).alias("_newest"),
        *sums,
    )
    lag = floor_div(micros_between(F.col("_newest"), ref), 1_000_000)
    fresh_ok = F.coalesce(lag <= F.lit(float(max_lag_hours) * 3600), F.lit(False))
    rows = [("freshness", lag.cast("double"), fresh_ok)]
    for r in TRIP_RULES:
        rate = F.try_divide(F.col(r.name).cast("double"), F.col("_total").cast("double"))
        rows.append((r.name, rate, F.coalesce(rate >= F.lit(float(min_rate)), F.lit(False))))
    rows.append(("pending_approvals", pending.cast("double"), pending == 0))
    rows.append(("audit_complete", missing.cast("double"), missing == 0))
    every = rows[0][2]
    for _, _, ok in rows[1:]:
        every = every & ok
    rows.append(("all", F.lit(None).cast("double"), every))
    table = F.array(*[F.struct(F.lit(n).alias("checkpoint"), v.alias("value"), ok.alias("passed")) for n, v, ok in rows])
    return one.select(F.inline(table))


def publish_if_passed_job(
    spark: SparkSession, checks: DataFrame, curated: DataFrame, out_dir: str, run_ts: dt.datetime | None = None
) -> tuple[DataFrame, str | None]:
    """Append the checkpoint rows to ``out_dir/run_log``; publish ``curated`` only when ``all`` passed.

    Each publication has a folder of its own and counts once its row is in ``out_dir/publications``, so
    readers (``published``) keep the previous one until the new one is complete.  Returns the rows of
    this run and the path published, if any.
    """
    ts = run_ts or dt.datetime.now(dt.timezone.utc)
    logged = checks.select(F.lit(ts).cast("timestamp").alias("run_ts"), "checkpoint", "value", "passed")
    sinks.append(logged, f"{out_dir}/run_log")
    own = spark.read.parquet(f"{out_dir}/run_log").where(F.col("run_ts") == F.lit(ts).cast("timestamp")).drop("run_ts")
    path = None
    if own.where((F.col("checkpoint") == "all") & F.col("passed")).take(1):
        path = f"{out_dir}/published/{ts.strftime('%Y%m%dT%H%M%S%f')}"
        sinks.write_new(curated, path)
        sinks.append(spark.createDataFrame([(ts, path)], "run_ts timestamp, path string"), f"{out_dir}/publications")
    return own, path


def published(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The curated trips of the latest complete publication, if there is one."""
    if not sinks.path_exists(spark, f"{out_dir}/publications"):
        return None
    return spark.read.parquet(spark.read.parquet(f"{out_dir}/publications").agg(F.max_by("path", "run_ts")).first()[0])


def run_checkpoints(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check a run, log the outcome and publish the enriched trips if every checkpoint passed.

    The log and the publications gather in ``out_dir``, by default one folder below the shared one.
    """
    staged = trips.stage_trips(read_table(spark, base_dir, "taxi_trips_raw"))
    history, trail = read_table(spark, base_dir, "zone_history"), read_table(spark, base_dir, "version_audit")
    zones = enrich.resolve_golden(read_table(spark, base_dir, "zone_crosswalk"), read_table(spark, base_dir, "zone_golden"))
    curated = enrich.enrich_trips(trips.clean_trips(staged), enrich.bounded_broadcast(zones))
    out = out_dir or f"{shared_dir(spark)}/farebox/checkpoints"
    return publish_if_passed_job(spark, checkpoints(staged, history, trail), curated, out)[0]
