"""The trip cleaning rules, shared by cleaning, pass rates and failure reports.

A rule's predicate is true when a trip passes.  A NULL in a rule's columns
fails it, so ``passes`` wraps the predicate in ``coalesce(..., false)``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Callable[[], Column]

    def passes(self) -> Column:
        return F.coalesce(self.predicate(), F.lit(False))


TIME_ORDER = Rule("time_order", lambda: F.col("pickup_ts") < F.col("dropoff_ts"))
DISTANCE_RANGE = Rule("distance_range", lambda: F.col("trip_distance").between(0, 200))
AMOUNT_RANGE = Rule("amount_range", lambda: F.col("total_amount").between(-50, 1000))

TRIP_RULES: tuple[Rule, ...] = (TIME_ORDER, DISTANCE_RANGE, AMOUNT_RANGE)


def keep_condition(rules: Sequence[Rule] = TRIP_RULES) -> Column:
    """Filter condition keeping rows that pass every rule.

    In a filter a NULL predicate already drops the row, so the plain
    predicates are used: their range comparisons can reach the Parquet scan
    as pushed filters and skip row groups by their statistics.
    """
    cond = rules[0].predicate()
    for r in rules[1:]:
        cond = cond & r.predicate()
    return cond


def failed_rule_names(rules: Sequence[Rule] = TRIP_RULES) -> Column:
    """Names of the failed rules, in rule order; empty when all pass."""
    return F.array_compact(F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in rules]))
