"""Parquet tables: the input tables of a folder and the curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from jobtide.sources.files import arrivals, commit_change, exists, finish_changes, new_change, was_made
from jobtide.schemas import CURATED_JOBS_SCHEMA, CURATED_SEARCHES_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table name stored as name.parquet in folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: str) -> None:
    """Create an empty partitioned Parquet table at path unless one is there."""
    if not exists(spark, path):
        spark.createDataFrame([], schema).write.partitionBy(partition_by).parquet(path)


def read_curated(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A curated table written by this library; the schema is given so an
    empty table reads as well."""
    return spark.read.schema(schema).parquet(path)


def append_once(rows: DataFrame, path: str, partition_by: str, name: str) -> None:
    """Append rows to a partitioned table unless that was done under the same
    name. A run that is stopped has appended all or nothing, once the next began."""
    spark = rows.sparkSession
    finish_changes(spark, path)
    if was_made(spark, path, name):
        return
    change = new_change(path, name)
    rows.write.partitionBy(partition_by).parquet(f"{change}/new")
    commit_change(spark, path, change, arrivals(spark, path, change))


def create_tables(spark: SparkSession, location: str) -> dict[str, str]:
    """Declare the curated jobs and job_searches tables under location,
    partitioned by their UTC day, and return their paths."""
    base = location.rstrip("/")
    paths = {"jobs": f"{base}/jobs", "job_searches": f"{base}/job_searches"}
    ensure_table(spark, paths["jobs"], CURATED_JOBS_SCHEMA, "scrape_date")
    ensure_table(spark, paths["job_searches"], CURATED_SEARCHES_SCHEMA, "search_date")
    return paths
