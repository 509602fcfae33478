"""Idempotent loading by key: the first delivered record of each key is
inserted once, and keys already in the curated table are never touched.

Parquet has no MERGE or DELETE, so a load is an anti-join against the
table's key column followed by an append. Replaying a batch then adds only
what is still missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Above this many distinct keys a batch's keys are not broadcast; the joins
# then shuffle on the key instead.
DEFAULT_BROADCAST_MAX_KEYS = 1_000_000


def first_delivered(typed: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """One row per non-null key: the row whose order columns are smallest.

    min_by is a declarative aggregate, so Spark computes a partial result per
    partition before the shuffle on the key; the output is hash-partitioned
    on the key, which the following anti-join reuses."""
    row = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[F.col(c) for c in order])
    return (
        typed.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(row, rank).alias("_row"))
        # The key is the group's own column, so that Spark knows the rows are
        # partitioned by it and doesn't shuffle them again for the key check.
        .select(*[F.col(c) if c == key else F.col("_row")[c].alias(c) for c in columns])
    )


def curated_keys(target: DataFrame, key: str) -> DataFrame:
    """The non-null keys of a curated table, as stored. Only the key column
    is read from the files."""
    return target.select(key).where(F.col(key).isNotNull())


def existing_keys(target_keys: DataFrame, batch_keys: DataFrame, key: str, broadcast: bool = False) -> DataFrame:
    """Distinct batch keys already present in the target.

    With broadcast=True (a batch of checked size), the batch keys are
    broadcast and the target's key column is filtered where it is scanned,
    with no shuffle of the target."""
    keys = batch_keys.select(key).distinct()
    if broadcast:
        return target_keys.join(F.broadcast(keys), key, "left_semi").distinct()
    return keys.join(target_keys, key, "left_semi")


def insert_if_absent(candidates: DataFrame, present: DataFrame, key: str, broadcast: bool = False) -> DataFrame:
    """Candidates whose key is not present. present must hold no null key."""
    right = F.broadcast(present) if broadcast else present
    return candidates.join(right, key, "left_anti")


def purge_staging(staged: DataFrame, staged_key, curated: DataFrame, key: str) -> DataFrame:
    """Staged rows that stay after a load: those whose canonical key is null
    or not curated. staged_key is the canonical key expression of a staged
    row."""
    tagged = staged.withColumn("_key", staged_key)
    kept = tagged.join(curated.select(F.col(key).alias("_key")).distinct(), "_key", "left_anti")
    return kept.drop("_key")


# Target rows per file when appending to a day-partitioned table.
ROWS_PER_FILE = 1_000_000


def append_by_day(rows: DataFrame, path: str, day_column: str, key: str, expected_rows: int | None = None) -> None:
    """Append rows to a table partitioned by day. Rows are grouped by day
    and a hash bucket of the key, so each day gets about one file per
    ROWS_PER_FILE rows instead of one per task, and a day holding most of
    the rows is still written by several tasks."""
    if expected_rows is None:
        rows.write.mode("append").partitionBy(day_column).parquet(path)
        return
    buckets = max(1, -(-expected_rows // ROWS_PER_FILE))
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    spread_rows = rows.repartition(buckets * 8, F.col(day_column), bucket) if buckets > 1 else rows.repartition(F.col(day_column))
    spread_rows.write.mode("append").partitionBy(day_column).parquet(path)
