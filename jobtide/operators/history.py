"""Versions over time: runs of observations that agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 24 * 3600 * 1_000_000


def _runs(rows: DataFrame, by: list[str], since: str, counted: Column) -> DataFrame:
    """Successive rows with the same _state as one: since, and counted summed up."""
    ordered = Window.partitionBy(*by).orderBy(since)
    begins = ~F.lag("_state").over(ordered).eqNullSafe(F.col("_state"))
    numbered = rows.withColumn("_begins", begins).withColumn("_run", F.sum(F.col("_begins").cast("int")).over(ordered))
    return numbered.groupBy(*by, "_run").agg(F.min(since).alias("valid_from"), F.sum(counted).alias("fetches"), F.any_value("_state").alias("_state"))


def versions(fetches: DataFrame, key: str, time: str, details: list[str]) -> DataFrame:
    """One row per version of a key: a longest run of successive fetches that
    agree in all details, null equalling null. Details that return after a
    change begin a new version.

    version counts from 1; valid_to is the next version's valid_from, null for
    the last; fetches is the number of fetches; changed names, in order, the
    details that differ from the version before. fetches must not repeat a key
    and time.

    Runs are first found within each day and then joined up, so a key that is
    fetched very often is worked on by many tasks and leaves few rows to the last."""
    rows = fetches.select(key, time, F.struct(*details).alias("_state"), F.floor(F.unix_micros(time) / DAY).alias("_day"))
    daily = _runs(rows, [key, "_day"], time, F.lit(1)).drop("_run").withColumnRenamed("valid_from", "_since")
    found = _runs(daily, [key], "_since", F.col("fetches"))
    ordered = Window.partitionBy(key).orderBy("_run")
    before = F.lag("_state").over(ordered)
    differs = [F.when(~F.col("_state")[d].eqNullSafe(F.col("_before")[d]), F.lit(d)) for d in sorted(details)]
    return found.withColumns({"_before": before, "valid_to": F.lead("valid_from").over(ordered)}).select(
        key,
        F.col("_run").cast("int").alias("version"),
        "valid_from",
        "valid_to",
        "fetches",
        *[F.col("_state")[d].alias(d) for d in details],
        F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs))).alias("changed"),
    )
