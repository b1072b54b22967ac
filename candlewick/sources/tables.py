"""Raw table readers and table writers.

Each raw table is one Parquet dataset named ``<name>.parquet`` inside an
input folder.  Reads always pass the declared schema, so no inference job
runs and column pruning / filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.schema import INPUT_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its explicit schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def input_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Changes whenever files of raw table ``name`` are added, removed or replaced.

    Made of the files' own names, sizes and times; their contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(data_dir, name))
    row = files.agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("mark")
    ).first()
    return f"{row.files}-{row.bytes}-{row.mark}"


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as the whole of table ``path``; a rerun replaces, never appends.

    Overwrites are static even where the session default is dynamic: every
    caller writes a complete table, so partitions missing from ``df`` (a
    symbol that left the input) must disappear too.  Tasks lost mid-job are
    retried by Spark; a job stopped as a whole is rerun from its inputs.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of table ``path`` that ``df`` holds rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by :func:`write_parquet`, columns in schema order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def write_and_reload(
    df: DataFrame,
    path: str,
    schema: T.StructType,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Persist ``df`` and return the stored copy (cuts lineage on shared storage)."""
    write_parquet(df.select(*[f.name for f in schema.fields]), path, partition_by)
    return read_parquet(df.sparkSession, path, schema)
