"""The input tables of a data folder: ``<folder>/<table>.parquet``; the bug export may be a CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bugscope.schema import RAW_BUG_SCHEMA
from bugscope.sources.csv_io import read_bug_export_csv
from bugscope.workspace import is_directory, path_exists

BUG_REPORTS = "bug_reports"
BUG_UPLOADS = "bug_uploads"
APP_RELEASES = "app_releases"
SCORING_REQUESTS = "scoring_requests"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def bug_reports_path(spark: SparkSession, data_dir: str) -> str:
    """Where the bug export lies: ``bug_reports.parquet`` or, if there is none, ``bug_reports.csv``."""
    stored, text = table_path(data_dir, BUG_REPORTS), f"{data_dir.rstrip('/')}/{BUG_REPORTS}.csv"
    return text if not path_exists(spark, stored) and path_exists(spark, text) else stored


def read_bug_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw bug export with its fixed schema (dates still text), from Parquet or CSV."""
    path = bug_reports_path(spark, data_dir)
    if path.endswith(".csv"):
        return read_bug_export_csv(spark, path)
    return spark.read.schema(RAW_BUG_SCHEMA).parquet(path)


def read_bug_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BUG_UPLOADS)


def read_app_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, APP_RELEASES)


def read_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORING_REQUESTS)


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema,
                      files_per_batch: int = 1) -> DataFrame:
    """A table read as a stream of its Parquet files.

    A table stored as a folder is watched as such; a table stored as one file
    is watched through its folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    # Files count however old they are; by default a file dated a week before the newest is never read.
    reader = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("maxFileAge", "36500d"))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(folder)
