"""Attribute comparison used to decide whether a zone changed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def same_zone(a: str, b: str) -> Column:
    """True when two zone rows carry the same attributes.

    ``a`` and ``b`` are column-name prefixes (``"s."``, ``"t."`` or ``""`` with
    suffixes).  Name and borough compare exactly and NULL-safely; a NULL and an
    empty service zone count as equal.
    """
    return (
        F.col(f"{a}zone_name").eqNullSafe(F.col(f"{b}zone_name"))
        & F.col(f"{a}borough").eqNullSafe(F.col(f"{b}borough"))
        & (F.coalesce(F.col(f"{a}service_zone"), F.lit("")) == F.coalesce(F.col(f"{b}service_zone"), F.lit("")))
    )
