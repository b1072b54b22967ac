"""Column-level cleaning helpers: date coercion and NaN handling.

Spark orders NaN above every number (``NaN > 0.01`` is true), so NaN is
turned into NULL at ingest and the rest of the library only deals with NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trading day is written as four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATE_FORMAT = "yyyy-MM-dd"


def coerce_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text (after trimming spaces) into a DATE.

    Anything else, including impossible days such as ``2023-02-30``, becomes
    NULL instead of failing the job under ANSI mode.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(
        t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, ISO_DATE_FORMAT)
    )


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def is_missing(c: Column | str) -> Column:
    """True when the double value is NULL or NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | F.isnan(col)


def normalize_symbol(c: Column | str) -> Column:
    """Symbol as typed by a user: trimmed and upper-cased (NULL stays NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))
