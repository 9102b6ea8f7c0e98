"""Key parsing and deterministic identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"^[0-9]+$"
_EDGE_SPACE = r"^\s+|\s+$"


def location_key(text: Column | str) -> Column:
    """Read a location id text as an int business key.

    Surrounding white space is removed; the rest must be decimal digits
    (leading zeros allowed) that fit an int.  Anything else gives NULL.
    """
    t = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(t, _EDGE_SPACE, "")
    return F.when(trimmed.rlike(_DIGITS), trimmed.try_cast("int"))


def uuid_from(*parts: Column) -> Column:
    """A UUID-shaped id hashed from the given parts.

    Ids built this way are the same on every retry of a task, so a job that is
    rerun after a failure writes the same keys and can be de-duplicated.
    """
    h = F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
