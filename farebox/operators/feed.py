"""What a trip feed looks like over time: missing hours, slow drifts of quality, and its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.times import floor_div, micros_between, ntz_literal
from farebox.operators.quality import pass_rates
from farebox.schemas import STAGED_COLUMNS

MARCH = ("2024-03-01 00:00:00", "2024-04-01 00:00:00")
_EPOCH = "1970-01-01 00:00:00"


def _within(staged: DataFrame, start: str, end: str) -> DataFrame:
    return staged.where((F.col("pickup_ts") >= ntz_literal(start)) & (F.col("pickup_ts") < ntz_literal(end)))


def feed_gaps(records: DataFrame, period_start: str = MARCH[0], period_end: str = MARCH[1]) -> DataFrame:
    """Hours in which a vendor delivered less than half of its usual trips: ``VendorID, hour_start, trips, usual``.

    ``usual`` is the median of the vendor's hours at the same time of day, empty ones included.  The period starts
    on a full hour.  ``records`` are distinct, so that resent copies hide no gap.
    """
    start, hour = ntz_literal(period_start), 3_600_000_000
    hours = floor_div(micros_between(start, ntz_literal(period_end)) + (hour - 1), hour)
    counts = (
        _within(records, period_start, period_end)
        .groupBy("VendorID", floor_div(micros_between(start, F.col("pickup_ts")), hour).alias("nth"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    # One row per vendor with its counts by hour, which are as many as the period has hours.
    by_hour = counts.groupBy("VendorID").agg(F.map_from_entries(F.collect_list(F.struct("nth", "trips"))).alias("held"))
    dense = by_hour.select("VendorID", "held", F.explode(F.sequence(F.lit(0).cast("long"), hours - 1)).alias("nth")).select(
        "VendorID", "nth", F.coalesce(F.try_element_at("held", F.col("nth")), F.lit(0).cast("long")).alias("trips")
    )
    usual = dense.groupBy("VendorID", (F.col("nth") % 24).alias("time")).agg(F.median("trips").alias("usual"))
    same = F.col("d.VendorID").eqNullSafe(F.col("u.VendorID")) & (F.col("nth") % 24 == F.col("time"))
    return (
        dense.alias("d")
        .join(usual.alias("u"), same)
        .where(F.col("trips") < F.col("usual") / 2)
        .select("d.VendorID", F.timestamp_add("HOUR", F.col("nth"), start).alias("hour_start"), "trips", "usual")
    )


def column_profile(staged: DataFrame) -> DataFrame:
    """Rows, NULLs, distinct values and range of each staged column, always one row per column.

    The columns are turned into rows of one scan and counted per value first, so that distinct values are exact and
    frequent ones are combined before the shuffle.
    """
    kinds = {f.name: f.dataType.simpleString() for f in staged.schema.fields}

    def value(c: str):
        whole = micros_between(ntz_literal(_EPOCH), F.col(c)) if c.endswith("_ts") else F.col(c).cast("long")
        real = kinds[c] == "double"
        return F.struct(
            F.lit(c).alias("column_name"),
            F.lit(None).cast("long").alias("whole") if real else whole.alias("whole"),
            F.col(c).alias("real") if real else F.lit(None).cast("double").alias("real"),
        )

    counts = staged.select(F.inline(F.array(*[value(c) for c in STAGED_COLUMNS]))).groupBy("column_name", "whole", "real").agg(F.count(F.lit(1)).alias("n"))
    number = F.coalesce("real", F.col("whole").cast("double"))
    found = F.coalesce("real", "whole").isNotNull()
    per_column = counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(~found, F.col("n")).otherwise(0)).alias("nulls"),
        F.count_if(found).alias("distinct_values"),
        F.min(number).alias("low"), F.max(number).alias("high"), F.min("whole").alias("first"), F.max("whole").alias("last"),
    )
    names = staged.sparkSession.createDataFrame([(c,) for c in STAGED_COLUMNS], "column_name string")
    timed, none = F.col("column_name").endswith("_ts"), F.lit(0).cast("long")
    moment = lambda c: F.when(timed, F.timestamp_add("MICROSECOND", F.col(c), ntz_literal(_EPOCH)))
    return F.broadcast(names).join(per_column, "column_name", "left").select(
        "column_name",
        *[F.coalesce(F.col(c), none).alias(c) for c in ("row_count", "nulls", "distinct_values")],
        F.when(~timed, F.col("low")).alias("min_number"),
        F.when(~timed, F.col("high")).alias("max_number"),
        moment("first").alias("min_ts"),
        moment("last").alias("max_ts"),
    )


def quality_drift(
    staged: DataFrame, period_start: str = MARCH[0], period_end: str = MARCH[1], slack: float = 0.5, limit: float = 5.0
) -> DataFrame:
    """Control chart of the cleaning rules, to find the day from which a vendor's pass rate fell for good.

    A day's shortfall is how many standard errors its rate lies below the vendor's rate in the whole period.  The score adds
    up shortfalls beyond ``slack`` and never falls below 0; above ``limit`` it raises an alarm and starts again.
    ``drop_start`` is the day since which the score has been above 0.  The days of a vendor and rule are few, so they
    are folded as one array.
    """
    days = pass_rates(_within(staged, period_start, period_end).withColumn("pickup_date", F.to_date("pickup_ts")), by=["VendorID", "pickup_date"])
    listed = days.groupBy("VendorID", "rule").agg(
        F.sort_array(F.collect_list(F.struct("pickup_date", "total_rows", "pass_rate"))).alias("days"),
        (F.sum("pass_rows") / F.sum("total_rows")).alias("usual_rate"),
    )
    usual = F.col("usual_rate")
    row = "struct<pickup_date:date,total_rows:bigint,pass_rate:double,score:double,alarm:boolean,drop_start:date>"

    def step(state, day):
        error = F.sqrt(usual * (1 - usual) / day["total_rows"])
        short = F.when((usual > 0) & (usual < 1), (usual - day["pass_rate"]) / error).otherwise(0.0)
        last = F.try_element_at(state, F.lit(-1))
        before = F.when(last.isNull() | last["alarm"], 0.0).otherwise(last["score"])
        score = F.greatest(F.lit(0.0), before + short - slack)
        since = F.when(score > 0, F.when(before > 0, last["drop_start"]).otherwise(day["pickup_date"]))
        new = F.struct(day["pickup_date"], day["total_rows"], day["pass_rate"], score, score > limit, since)
        return F.concat(state, F.array(new.cast(row)))

    chart = F.aggregate("days", F.array().cast(f"array<{row}>"), step)
    return listed.select("VendorID", "rule", "usual_rate", F.inline(chart)).select(
        "VendorID", "rule", "pickup_date", "total_rows", "pass_rate", "usual_rate", "score", "alarm", "drop_start"
    )
