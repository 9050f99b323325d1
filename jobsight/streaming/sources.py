"""Streaming readers: staged sightings landing as Parquet files, raw snapshot files landing as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.functions.dates import snapshot_time
from jobsight.schemas import SNAPSHOT_FILES_SCHEMA, STAGING_SCHEMA
from jobsight.sources.snapshots import stamp_from_file_name


def staging_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Staged sightings as a stream of Parquet files, oldest files first."""
    return (
        spark.readStream.schema(STAGING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def snapshot_file_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Raw snapshot files as a stream of (file_name, written_at, content) rows, one per file.

    The write time is the one the scraper put in the file name.
    """
    files = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", "*.csv")
        .text(folder, wholetext=True)
    )
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)
    return files.select(
        name.alias("file_name"),
        snapshot_time(stamp_from_file_name(name)).alias("written_at"),
        F.col("value").alias("content"),
    )


def snapshot_row_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Snapshot files collected upstream as (file_name, written_at, content) rows in Parquet files."""
    return (
        spark.readStream.schema(SNAPSHOT_FILES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
