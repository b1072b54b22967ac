"""Shared inputs of the jobs: clean bars and feature tables of an input folder.

Clean bars and feature frames are lazy DataFrames: each job adds its own
projection and filters, and Catalyst prunes the windows a job does not read.

The feature table itself is a stored table (Parquet, partitioned by symbol)
under the shared work folder, keyed by input folder.  Jobs that consume it
read the stored copy — one indicator computation serves every downstream job —
and build it first when it is missing or the raw bar lines have changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.features import feature_frame, feature_table
from candlewick.schema import FEATURE_TABLE
from candlewick.session import dataset_key, work_path
from candlewick.sources.bars import clean_bars, gapped_bars
from candlewick.sources.tables import input_version, read_parquet, read_raw, write_parquet
from candlewick.sources.versions import new_version, publish, stored


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_raw(spark, data_dir, name)


def clean_bars_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars (validated, one line per symbol and day) of ``data_dir``."""
    return clean_bars(read_raw(spark, data_dir, "bars"))


def gapped_bars_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with valid dates, missing closes kept as NULL."""
    return gapped_bars(read_raw(spark, data_dir, "bars"))


def feature_frame_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_frame(clean_bars_of(spark, data_dir))


def feature_table_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table(clean_bars_of(spark, data_dir))


def feature_table_root(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, dataset_key(data_dir), "feature_table")


def store_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature table anew and put it into service once it is complete."""
    root = feature_table_root(spark, data_dir)
    version, path = input_version(spark, data_dir, "bars"), new_version(root)
    _write_feature_table(spark, data_dir, path)
    publish(spark, root, path, input=version)
    return read_parquet(spark, path, FEATURE_TABLE)


def stored_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table, built first when it is missing or the bar lines have changed."""
    root, version = feature_table_root(spark, data_dir), input_version(spark, data_dir, "bars")
    path = stored(spark, root, version, lambda path: _write_feature_table(spark, data_dir, path))
    return read_parquet(spark, path, FEATURE_TABLE)


def _write_feature_table(spark: SparkSession, data_dir: str, path: str) -> None:
    write_parquet(feature_table_of(spark, data_dir), path, partition_by=["symbol"])


def feature_table_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> DataFrame:
    """The feature table as it stood at ``as_of``: bar lines loaded later do not exist."""
    known = read_raw(spark, data_dir, "bars").where(F.col("loaded_at") <= F.lit(as_of))
    return feature_table(clean_bars(known))
