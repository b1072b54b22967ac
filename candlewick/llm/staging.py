"""Intermediate tables in the cluster's shared work folder.

Writing a table and reading it again cuts the lineage and survives a lost
executor, because the files lie in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from candlewick.session import work_path

ROWS_PER_BATCH = 500


def short_batches(spark: SparkSession) -> None:
    """Send texts to Python some hundreds at a time: whole documents are far larger than usual rows."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= ROWS_PER_BATCH:
        spark.conf.set(name, ROWS_PER_BATCH)


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send ``rows`` rows at a time to Python in the jobs that run inside."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Staging:
    """One run's own folder of intermediate tables; every name is new, none is overwritten."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        short_batches(spark)
        self.spark = spark
        self.root = work_path(spark, "staging", f"{job}-{uuid.uuid4().hex}")
        self.made: list[str] = []

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return the stored table."""
        path = f"{self.root}/{len(self.made):03d}-{name}"
        df.write.parquet(path)
        self.made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_before(self, last: int) -> None:
        """Delete this run's own tables but for the newest ``last``."""
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        for i, path in enumerate(self.made[: max(0, len(self.made) - last)]):
            if path:
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(conf).delete(target, True)
                self.made[i] = ""
