"""Small job-state records (watermarks, phases) kept next to stored tables.

Every record is a new file of a JSON dataset written through Spark, so it lives
on the same shared storage as the table it describes; none is ever overwritten,
and a job that stops while writing one leaves the record before it in force.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def write_state(spark: SparkSession, path: str, state: dict) -> None:
    number = max((n for n, _ in _records(spark, path)), default=0) + 1
    line = json.dumps([number, state], sort_keys=True, default=str)
    spark.createDataFrame([(line,)], "state string").coalesce(1).write.mode("append").text(path)


def read_state(spark: SparkSession, path: str) -> dict | None:
    """The newest record, or None before the first."""
    return max(_records(spark, path), key=lambda r: r[0], default=(0, None))[1]


def _records(spark: SparkSession, path: str) -> list[tuple[int, dict]]:
    try:
        return [tuple(json.loads(row[0])) for row in spark.read.text(path).collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
