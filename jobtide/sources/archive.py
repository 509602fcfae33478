"""JSON Lines archive of every record sent to the topics.

Records are kept by record type and UTC day, appended and never
overwritten. Each line is a JSON object holding the message text unchanged
(member json) with its delivery metadata, so a replay can load the archive
in the order the topic delivered it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.functions.times import file_stamp, parse_iso_instant, utc_day
from jobtide.operators.messages import JSON_OPTIONS, is_one_object, utf8_text

# Microsecond timestamps with their offset, so ordering survives the text form.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("file_stamp", T.StringType()),
        T.StructField("json", T.StringType()),
    ]
)


def archive_rows(topic: DataFrame, record_type: str, time_member: str) -> DataFrame:
    """Topic records with a value, as archive rows. day is the UTC day of
    the message's time member when the message is a JSON object and the
    member is ISO-8601 time with an offset; else null."""
    text = utf8_text(F.col("value"))
    schema = T.StructType([T.StructField(time_member, T.StringType()), T.StructField("_corrupt_record", T.StringType())])
    parsed = F.from_json(text, schema, JSON_OPTIONS)
    member = F.when(is_one_object(text) & parsed["_corrupt_record"].isNull(), parsed[time_member])
    day = utc_day(parse_iso_instant(member, require_zone=True))
    return topic.where(F.col("value").isNotNull()).select(
        F.lit(record_type).alias("record_type"),
        "partition",
        "offset",
        "timestamp",
        day.alias("day"),
        file_stamp(F.col("timestamp")).alias("file_stamp"),
        text.alias("json"),
    )


ROWS_PER_FILE = 1_000_000


def write_archive(rows: DataFrame, path: str, expected_rows: int | None = None) -> None:
    """Append archive rows as JSON Lines under record_type=/day= folders.
    With expected_rows, rows are grouped by folder and a hash bucket sized
    from it, so each folder gets about one file per ROWS_PER_FILE rows
    rather than one per task."""
    if expected_rows is not None:
        buckets = max(1, -(-expected_rows // ROWS_PER_FILE))
        bucket = F.pmod(F.xxhash64("partition", "offset"), F.lit(buckets))
        rows = rows.repartition(F.col("record_type"), F.col("day"), bucket)
    (
        rows.write.mode("append")
        .partitionBy("record_type", "day")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )


def archive_messages(messages: DataFrame, path: str) -> None:
    """Archive outbound messages (record_type, record_key, day, message)."""
    rows = messages.select(
        "record_type",
        "day",
        F.col("record_key"),
        F.current_timestamp().alias("timestamp"),
        file_stamp(F.current_timestamp()).alias("file_stamp"),
        F.col("message").alias("json"),
    )
    write_archive(rows, path)


def read_archive(spark: SparkSession, path: str, record_type: str) -> DataFrame:
    """Archived records of one type, as a batch."""
    return (
        spark.read.schema(ARCHIVE_SCHEMA)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(f"{path.rstrip('/')}/record_type={record_type}")
    )


def read_archive_stream(spark: SparkSession, path: str, record_type: str) -> DataFrame:
    """Archived records of one type, as a file stream: new day folders and
    new files are picked up as they appear."""
    base = f"{path.rstrip('/')}/record_type={record_type}"
    return (
        spark.readStream.schema(ARCHIVE_SCHEMA)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("basePath", base)
        .json(f"{base}/day=*")
    )
