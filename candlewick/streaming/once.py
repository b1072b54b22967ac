"""Exactly-once storage of stream rows whose copies may arrive at any later time.

Rows are stored by day and micro-batch.  A batch keeps the rows that no other
batch has stored; copies carry the same day, so only the days in the batch are
read.  A batch that runs again after a stop leaves its own rows out of the
comparison and writes the same files again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.sources.tables import overwrite_partitions

# Files that one micro-batch takes at most.
FILES_PER_BATCH = 200


def store_schema(rows: T.StructType) -> T.StructType:
    return T.StructType([*rows.fields, T.StructField("day", T.DateType()), T.StructField("batch", T.LongType())])


def read_days(spark: SparkSession, table: str, rows: T.StructType, days: list | None = None) -> DataFrame:
    """The stored rows, of ``days`` only when given; empty before the first."""
    path = table if days is None else f"{table}/day={{{','.join(map(str, days))}}}"
    try:
        return spark.read.schema(store_schema(rows)).option("basePath", table).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], store_schema(rows))


def store_new_rows(
    batch: DataFrame,
    batch_id: int,
    table: str,
    schema: T.StructType,
    key: str,
    derive: Callable[[DataFrame], DataFrame] = lambda new: new,
    days: list | None = None,
) -> list:
    """Store ``derive(new rows)`` for keys that no other batch has; returns the batch's days.

    ``batch`` has one row per ``key`` and the column ``day``; the days are
    bounded by the calendar, and looked up unless given.
    """
    spark = batch.sparkSession
    if days is None:
        days = [row.day for row in batch.select("day").distinct().collect()]
    if days:
        stored = read_days(spark, table, schema, days).where(F.col("batch") != batch_id).select(key)
        new = derive(batch.join(stored, key, "left_anti")).withColumn("batch", F.lit(batch_id).cast("long"))
        # The table is read and written here, so the rows are fixed in between.
        overwrite_partitions(new.select(*store_schema(schema).names).checkpoint(), table, ["day", "batch"])
    return days


def run_to_end(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Hand every micro-batch of the available input to ``apply``."""
    writer = stream.writeStream.foreachBatch(apply).outputMode(mode).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
