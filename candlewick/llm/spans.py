"""Findings in texts: arrays of ``struct<start, stop, rank, kind>`` and their short written form.

``start`` and ``stop`` count code points from 0, ``stop`` exclusive; ``rank``
orders findings that start at the same place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FINDINGS = "array<struct<start:long,stop:long,`rank`:int,kind:string>>"


def written(findings: Column) -> Column:
    """``kind:start:stop`` of each finding in order, joined by commas."""
    each = F.transform(F.array_sort(findings), lambda f: F.concat_ws(":", f["kind"], f["start"], f["stop"]))
    return F.array_join(each, ",")


def of_kinds(findings: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(findings, lambda f: f["kind"].isin(*kinds))


def count_of(findings: Column, kind: str) -> Column:
    return F.size(of_kinds(findings, (kind,))).cast("long")
