"""Answer direction requests as they arrive, against a fixed feature table.

Re-sent requests are whole-row copies and may come at any later time; each
request is answered and stored once (see ``candlewick.streaming.once``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators.serving import resolve_requests
from candlewick.schema import REQUESTS
from candlewick.streaming.once import FILES_PER_BATCH, read_days, run_to_end, store_new_rows

ANSWERS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("request_date", T.DateType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("status", T.StringType()),
    ]
)


def run_request_stream(
    spark: SparkSession,
    source: str,
    features: DataFrame,
    output: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Resolve every request of the stream; returns all answers so far."""

    def answer(new: DataFrame) -> DataFrame:
        return resolve_requests(new, features, deduplicated=True).join(new.select("request_id", "day"), "request_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        once = batch.dropDuplicates(["request_id"]).withColumn("day", F.to_date("requested_at"))
        store_new_rows(once, batch_id, output, ANSWERS, "request_id", answer)

    stream = spark.readStream.schema(REQUESTS).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    run_to_end(stream, apply, checkpoint)
    return read_days(spark, output, ANSWERS).select(*ANSWERS.names)
