"""Topics: the job and search streams, from a broker or from files.

A broker topic is read with Spark's Kafka source. The same records kept as
Parquet with Kafka's columns (key, value, topic, partition, offset,
timestamp, timestampType) are read with the file source, which is how
topic dumps are replayed and how the jobs run without a broker."""

from __future__ import annotations

import os
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobtide.operators.ordering import with_rank
from jobtide.schemas import TOPIC_SCHEMA
from jobtide.sources.files import children, move, new_change


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "latest", options: dict | None = None) -> DataFrame:
    """Subscribe to a broker topic. Needs the Kafka connector on the
    classpath; offsets are tracked by the query's checkpoint."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_topic_files(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    sliced: bool = False,
) -> DataFrame:
    """Stream topic records stored as Parquet under path: a folder, one
    file, or (sliced=True) a folder of slice folders written by
    write_slice. Each new file is picked up once; the checkpoint remembers
    which."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if sliced:
        return reader.option("basePath", path).parquet(f"{path.rstrip('/')}/slice-*")
    if path.endswith(".parquet") and not path.endswith("/"):
        # A single file: list it through a pattern over its folder.
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def time_slices(topic: DataFrame, slices: int) -> list[DataFrame]:
    """Split a topic table into slices of arrival time, earliest first.
    Records with equal timestamps fall into the same slice."""
    bounds = topic.agg(F.min(F.unix_micros("timestamp")).alias("lo"), F.max(F.unix_micros("timestamp")).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return []
    width = (hi - lo) // slices + 1
    slice_of = F.floor((F.unix_micros("timestamp") - F.lit(lo)) / F.lit(width))
    return [topic.where(slice_of == k).select(*TOPIC_SCHEMA.fieldNames()) for k in range(slices)]


def write_slice(records: DataFrame, path: str, index: int) -> str:
    """Write one slice of topic records under path, for a file stream. The
    slice folder must be new."""
    folder = f"{path.rstrip('/')}/slice-{index:05d}"
    records.write.parquet(folder)
    return folder


def mirror_topic(topic: DataFrame, path: str, slices: int = 1) -> list[str]:
    """Write a topic table as Parquet files for replay as a stream, slice
    after slice of arrival time, so the file source delivers earlier
    records in earlier micro-batches. Returns the slice folders."""
    return [write_slice(part, path, k) for k, part in enumerate(time_slices(topic, slices))]


def topic_records(
    messages: DataFrame,
    topic_by_type: dict[str, str],
    type_column: str = "record_type",
    text_column: str = "value",
    keep: list[str] | None = None,
) -> DataFrame:
    """Records ready for a topic: the topic chosen by record type, no key,
    and the message text as UTF-8 bytes. keep names columns to carry."""
    topic = F.lit(None).cast("string")
    for record_type, name in topic_by_type.items():
        topic = F.when(F.col(type_column) == F.lit(record_type), F.lit(name)).otherwise(topic)
    return messages.select(
        *(keep or []),
        topic.alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(text_column), "UTF-8").alias("value"),
    )


def publish(records: DataFrame, servers: str) -> None:
    """Send (topic, key, value) records to a broker; each partition sends
    in batches through one producer."""
    records.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def _last_publish(spark: SparkSession, path: str) -> tuple[int, dict[tuple[str, int], int], int]:
    """The number of calls that published to path, the next offset of each
    topic and partition, and the latest time of writing in microseconds."""
    calls = children(spark, path)
    if not calls:
        return 0, {}, 0
    ends = spark.read.parquet(f"{path}/{calls[-1]}/_ends").collect()  # a row per topic and partition
    return len(calls), {(r["topic"], r["partition"]): r["next"] for r in ends}, max((r["written"] for r in ends), default=0)


def publish_files(records: DataFrame, path: str, order: list[str], partitions: int = 12, keep: Sequence[str] = ()) -> None:
    """Append (topic, key, value) records to topics kept as files, for when no
    broker is at hand. They get a broker's columns: within each topic and
    partition, offsets count on from the last call without gaps.

    order names the columns that tell which record is first. Readers that sort
    by timestamp, partition and offset find the records in this order, since a
    call's records share their time of writing and each partition takes a range.
    Those of order named in keep stay with the records, like a broker's headers.
    A call that is stopped has published nothing. One writer at a time."""
    spark, path = records.sparkSession, path.rstrip("/")
    calls, ends, last = _last_publish(spark, path)
    ranked = with_rank(records.select("topic", "key", "value", *order), [F.col("topic"), *[F.col(c) for c in order]], "_place", kind="long")
    topics = ranked.groupBy("topic").agg(F.min("_place").alias("first"), F.count(F.lit(1)).alias("records")).collect()
    if not topics:
        return
    written = max(time.time_ns() // 1000, last + 1)
    places = []
    for t in topics:
        share, end = -(-t["records"] // partitions), t["first"] + t["records"]
        for k, begin in enumerate(range(t["first"], end, share)):
            start, stop = ends.get((t["topic"], k), 0), min(begin + share, end)
            places.append((t["topic"], k, begin, stop, start))
            ends[t["topic"], k] = start + stop - begin
    # One row per topic and partition: which places it takes, and its first offset.
    ranges = F.broadcast(spark.createDataFrame(places, "to string, partition int, begin long, stop long, start long"))
    mine = (F.col("topic") == F.col("to")) & (F.col("_place") >= F.col("begin")) & (F.col("_place") < F.col("stop"))
    rows = ranked.join(ranges, mine).select(
        "topic",
        F.col("key").cast("binary").alias("key"),
        "value",
        "partition",
        (F.col("_place") - F.col("begin") + F.col("start")).alias("offset"),
        F.timestamp_micros(F.lit(written)).alias("timestamp"),
        F.lit(0).alias("timestampType"),
        *keep,
    )
    attempt = f"{new_change(path)}/new"
    rows.write.partitionBy("topic").parquet(attempt)
    known = [(topic, k, following, written) for (topic, k), following in ends.items()]
    spark.createDataFrame(known, "topic string, partition int, next long, written long").coalesce(1).write.parquet(f"{attempt}/_ends")
    move(spark, attempt, f"{path}/publish={calls:08d}")


def read_published(spark: SparkSession, path: str, topic: str, kept: StructType | None = None) -> DataFrame:
    """Stream a topic that publish_files keeps at path, from the start. Each
    later call's records are picked up once. kept: the columns that stayed with
    the records and are wanted too."""
    schema = StructType([*TOPIC_SCHEMA, *(kept or [])])
    stream = spark.readStream.schema(schema).option("basePath", path).parquet(f"{path.rstrip('/')}/publish=*/topic={topic}")
    return stream.select(*schema.fieldNames())
