"""A 1-based rank under a total order, computed without moving all rows
into one partition.

Window.orderBy without partitionBy sorts everything in a single task. Here
the rows are range-partitioned and sorted by Spark's distributed sort; each
partition counts its rows, a running sum over those counts (one row per
partition) gives each partition's offset, and a row's rank is its offset
plus its place inside the partition. The sorted rows are checkpointed, as a
second range shuffle could draw other partition boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.session import checkpoint_root


def with_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None, kind: str = "int") -> DataFrame:
    """df plus a column name of the given integer kind: each row's 1-based place under order,
    which must be a total order for the rank to be fixed.

    partitions is how many ranges are sorted; by default the session's
    shuffle partitions."""
    spark = df.sparkSession
    checkpoint_root(spark)  # sets a folder where the session has none
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    sorted_rows = sorted_rows.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    # monotonically_increasing_id is (partition id << 33) + row index within the partition.
    sorted_rows = sorted_rows.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    # One row per partition: a bounded broadcast.
    ranked = sorted_rows.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(name, (F.col("_off") + F.col("_idx") + 1).cast(kind)).drop("_pid", "_mid", "_idx", "_off")
