"""Data quality: rule pass rates, data tests, failure reports and checkpoints.

All pass rates of one table come from a single aggregate over one scan; the
per-rule rows are produced after the aggregate by unpivoting its one row (or
one row per group), never by scanning once per rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.rules import TRIP_RULES, Rule, failed_rule_names
from farebox.functions.times import floor_div, micros_between, ntz_literal
from farebox.schemas import STAGED_COLUMNS


def _rate(pass_col: str, total_col: str) -> Column:
    return F.try_divide(F.col(pass_col).cast("double"), F.col(total_col).cast("double"))


def _pass_sums(rules: Sequence[Rule]) -> list[Column]:
    # sum() over no rows is NULL, which gives (0, NULL, NULL) for empty input.
    return [F.sum(F.when(r.passes(), 1).otherwise(0)).cast("long").alias(f"_pass_{r.name}") for r in rules]


def pass_rate(staged: DataFrame, rule: Rule) -> DataFrame:
    """One row ``(total_rows, pass_rows, pass_rate)`` for one rule."""
    agg = staged.agg(F.count(F.lit(1)).alias("total_rows"), *_pass_sums([rule]))
    return agg.select(
        "total_rows",
        F.col(f"_pass_{rule.name}").alias("pass_rows"),
        _rate(f"_pass_{rule.name}", "total_rows").alias("pass_rate"),
    )


def pass_rates(staged: DataFrame, rules: Sequence[Rule] = TRIP_RULES, by: Sequence[str] = ()) -> DataFrame:
    """Pass rates of all rules in one aggregate, one output row per group and rule.

    Columns: the grouping columns, ``rule, total_rows, pass_rows, pass_rate``.
    """
    sums = [F.count(F.lit(1)).alias("total_rows"), *_pass_sums(rules)]
    agg = staged.groupBy(*by).agg(*sums) if by else staged.agg(*sums)
    per_rule = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule"),
                F.col(f"_pass_{r.name}").alias("pass_rows"),
                _rate(f"_pass_{r.name}", "total_rows").alias("pass_rate"),
            )
            for r in rules
        ]
    )
    return (
        agg.select(*by, "total_rows", F.inline(per_rule))
        .select(*by, "rule", "total_rows", "pass_rows", "pass_rate")
    )


def violations(staged: DataFrame, offending: Column, limit: int = 10) -> DataFrame:
    """A data test: the first ``limit`` offenders in a fixed order.

    Offenders are sorted by the staged columns in order, ascending with NULLs
    first, so the sample is the same on every run.  Spark plans this as a
    per-partition top-k followed by a merge, never a full sort.
    """
    order = [F.col(c).asc_nulls_first() for c in STAGED_COLUMNS]
    return staged.where(offending).select(*STAGED_COLUMNS).orderBy(*order).limit(limit)


def null_times(staged: DataFrame, limit: int = 10) -> DataFrame:
    """Staged trips missing a pickup or dropoff time."""
    return violations(staged, F.col("pickup_ts").isNull() | F.col("dropoff_ts").isNull(), limit)


def inverted_times(staged: DataFrame, limit: int = 10) -> DataFrame:
    """Staged trips whose pickup is at or after dropoff; NULL times are not reported."""
    return violations(staged, F.col("pickup_ts") >= F.col("dropoff_ts"), limit)


def negative_distance(staged: DataFrame, limit: int = 10) -> DataFrame:
    """Staged trips with a negative distance; NULL and too-long distances are not reported."""
    return violations(staged, F.col("trip_distance") < 0, limit)


def failed_records(staged: DataFrame, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """Every staged row failing at least one rule, with the failed rule names.

    Together with the cleaned trips these rows partition the staged rows.
    """
    return (
        staged.select(*STAGED_COLUMNS, failed_rule_names(rules).alias("failed_rules"))
        .where(F.size("failed_rules") > 0)
    )


def gate_quality(staged: DataFrame, min_rate: float = 0.95, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """Quality checkpoint: each rule's pass rate against a minimum rate.

    A NULL rate (no rows) fails.  Always one row per rule.
    """
    return pass_rates(staged, rules).select(
        "rule",
        "total_rows",
        "pass_rows",
        "pass_rate",
        F.lit(float(min_rate)).alias("min_rate"),
        F.coalesce(F.col("pass_rate") >= F.lit(float(min_rate)), F.lit(False)).alias("passed"),
    )


def gate_freshness(staged: DataFrame, as_of="2024-04-01 06:00:00", max_lag_hours: float = 24) -> DataFrame:
    """Freshness checkpoint: lag of the newest pickup not after ``as_of``.

    ``as_of`` is local wall-clock time like the pickups.  Future-dated and NULL
    pickups are ignored; with no qualifying pickup the checkpoint fails.
    """
    ref = ntz_literal(as_of)
    newest = staged.where(F.col("pickup_ts") <= ref).agg(F.max("pickup_ts").alias("newest_pickup_ts"))
    lag = floor_div(micros_between(F.col("newest_pickup_ts"), ref), 1_000_000)
    limit_seconds = float(max_lag_hours) * 3600
    return newest.select(
        "newest_pickup_ts",
        lag.alias("lag_seconds"),
        F.coalesce(lag <= F.lit(limit_seconds), F.lit(False)).alias("passed"),
    )
