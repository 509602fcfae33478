"""Spreading small inputs over the cluster before expensive per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """df over at least minimum partitions (the cluster's default
    parallelism unless given). An input read from few files or a short
    micro-batch would otherwise parse on a few cores; a large input already
    has enough partitions and is left alone, with no shuffle."""
    if df.isStreaming:
        return df
    spark = df.sparkSession
    target = minimum or spark.sparkContext.defaultParallelism
    # Meant for scans: asking a scan for its partitions runs no job.
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
