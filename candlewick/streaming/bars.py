"""Keep the feature table current while vendor bar lines stream in.

Each micro-batch (``foreachBatch``):

1. rejected lines go to ``quarantine/batch=<id>``, usable lines to
   ``lines/batch=<id>/symbol=<s>`` — both overwritten, so a replayed batch rewrites the
   same files instead of adding copies;
2. the symbols the batch touches are recomputed from all their stored
   lines: cleaning picks the preferred line per day (a restated line with a
   later load wins), then the full indicator history is rebuilt, because an
   early correction changes every later EMA value and label;
3. only those symbols' partitions of the feature table are replaced
   (dynamic partition overwrite).

Work per batch follows the history of the touched symbols, which a daily
calendar bounds, not the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators.features import feature_table
from candlewick.schema import FEATURE_COLUMNS, FEATURE_TABLE, RAW_BARS
from candlewick.sources.bars import clean_bars, with_reason
from candlewick.sources.tables import overwrite_partitions, write_parquet
from candlewick.streaming.once import FILES_PER_BATCH, run_to_end

LINE_STORE = T.StructType(list(RAW_BARS.fields) + [T.StructField("batch", T.LongType())])


def read_bar_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return spark.readStream.schema(RAW_BARS).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def run_feature_stream(
    spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Run the stream to the end of the available lines; returns the feature table."""
    lines_path = f"{root}/lines"
    quarantine_path = f"{root}/quarantine"
    table_path = f"{root}/feature_table"

    def apply(batch: DataFrame, batch_id: int) -> None:
        tagged = with_reason(batch).persist()
        tagged.where(F.col("reason").isNotNull()).select(
            "symbol", "trade_date", "close", "loaded_at", "reason"
        ).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        usable = tagged.where(F.col("reason").isNull()).select(*[f.name for f in RAW_BARS.fields])
        write_parquet(usable, f"{lines_path}/batch={batch_id}", partition_by=["symbol"])
        # The batch's distinct symbols (a key list bounded by the listed
        # universe, not by the data) become a literal partition filter, so
        # only those symbols' folders of the line store are listed and read.
        # A semi join against a DataFrame would scan the whole store: it has
        # no selective predicate for dynamic partition pruning to act on.
        touched = [r[0] for r in usable.select("symbol").distinct().collect()]
        tagged.unpersist()
        if not touched:
            return
        history = spark.read.schema(LINE_STORE).parquet(lines_path).where(F.col("symbol").isin(touched))
        rows = feature_table(clean_bars(history.drop("batch"))).select(*FEATURE_COLUMNS)
        overwrite_partitions(rows, table_path, ["symbol"])

    run_to_end(read_bar_stream(spark, source, files_per_batch), apply, checkpoint)
    return spark.read.schema(FEATURE_TABLE).parquet(table_path).select(*FEATURE_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine")
