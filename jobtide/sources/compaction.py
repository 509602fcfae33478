"""Rewriting a stored table, partitioned by day, into few files.

Streaming loads append at least one file per day and micro-batch. Compaction
rewrites the days that have too many, in place."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.sources.files import arrivals, commit_change, finish_changes, new_change
from jobtide.sources.tables import read_curated

#: The most rows of a file unless told otherwise.
MAX_ROWS = 1_000_000


def file_sizes(table: DataFrame, day: str) -> DataFrame:
    """Rows of each data file: day, file, rows. Parquet answers this without
    reading a column."""
    return table.select(day, F.col("_metadata.file_path").alias("file")).groupBy(day, "file").agg(F.count(F.lit(1)).alias("rows"))


def _by_day(sizes: DataFrame, day: str) -> DataFrame:
    return sizes.groupBy(day).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.max("rows").alias("largest"))


def day_sizes(table: DataFrame, day: str) -> DataFrame:
    """Per day: rows, files, and the rows of the largest file."""
    return _by_day(file_sizes(table, day), day)


def compact(spark: SparkSession, path: str, schema, day: str, max_rows: int = MAX_ROWS) -> pd.DataFrame:
    """Rewrite each day of the table at path that has a file of over max_rows
    rows, or more than twice as many files as that limit requires. Its rows,
    repeated ones and null days included, stay as they are. Returns the days
    (_day) and how many files they had (files_before).

    A compaction that was stopped is finished or begun anew by the next.
    Loads may append meanwhile. Readers should wait: for the moment that the
    files take to move, a day's rows may be missing."""
    finish_changes(spark, path)
    table = read_curated(spark, path, schema)
    # Every file is opened for its size, so only once.
    sizes = file_sizes(table, day).persist()
    try:
        fewest = F.ceil(F.col("rows") / max_rows)
        crowded = (F.col("largest") > max_rows) | (F.col("files") > 2 * fewest)
        # One row per calendar day.
        days = _by_day(sizes, day).select(F.col(day).alias("_day"), F.col("files").alias("files_before"), fewest.alias("_pieces"), crowded.alias("_crowded"))
        days = days.toPandas()
        if days["_crowded"].any():
            _rewrite(spark, path, table, sizes, day, days.loc[days["_crowded"], ["_day", "_pieces"]], max_rows)
    finally:
        sizes.unpersist()
    return days[["_day", "files_before"]]


def _rewrite(spark: SparkSession, path: str, table: DataFrame, sizes: DataFrame, day: str, days: pd.DataFrame, max_rows: int) -> None:
    wanted = F.broadcast(spark.createDataFrame(days.astype(object), f"_day {table.schema[day].dataType.simpleString()}, _pieces long"))
    same_day = F.col(day).eqNullSafe(F.col("_day"))
    change = new_change(path)
    # A day goes to as many tasks as it needs files at least, and each task
    # begins a file after max_rows rows, so there are never twice as many.
    rows = table.withColumn("_place", F.monotonically_increasing_id()).join(wanted, same_day)
    piece = F.pmod(F.xxhash64("_place"), F.col("_pieces"))
    dealt = rows.repartition(int(days["_pieces"].sum()), F.col(day), piece).select(table.columns)
    dealt.write.option("maxRecordsPerFile", max_rows).partitionBy(day).parquet(f"{change}/new")

    hidden = change.removeprefix(f"{path.rstrip('/')}/")
    old = sizes.join(wanted, same_day).select("file").toPandas()["file"]
    moves = [(name, f"{hidden}/old/{name}") for name in ("/".join(file.split("/")[-2:]) for file in old)]
    moves += arrivals(spark, path, change)
    commit_change(spark, path, change, moves)


def compaction_report(spark: SparkSession, path: str, schema, day: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """Compact a table and report per day: its rows afterwards, and its files
    before and afterwards."""
    before = compact(spark, path, schema, day, max_rows)
    after = day_sizes(read_curated(spark, path, schema), day)
    earlier = spark.createDataFrame(before.astype(object), f"_day {schema[day].dataType.simpleString()}, files_before long")
    return after.join(F.broadcast(earlier), F.col(day).eqNullSafe(F.col("_day"))).select(
        day, F.col("rows").alias("row_count"), "files_before", F.col("files").alias("files_after")
    )
