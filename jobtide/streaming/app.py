"""The ingest application: the job and search loads side by side.

    spark-submit --py-files jobtide.zip jobtide/streaming/app.py \\
        --lake s3://lake/postings --servers broker:9092 --trigger-seconds 30

or, replaying topic records kept as Parquet files:

    python -m jobtide.streaming.app --lake /data/lake \\
        --jobs-topic /data/topics/jobs --searches-topic /data/topics/searches --available-now

Under the lake folder each entity gets its curated table, its reject output
and its checkpoint; the job load also keeps its daily summaries. A failure
of either load stops both and ends the application with the error."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from jobtide.sources.key_index import KeyIndex
from jobtide.sources.tables import read_table
from jobtide.sources.topics import read_topic, read_topic_files
from jobtide.streaming.ingest import JOB, SEARCH, LoadSpec, LoadTarget, run_loads

JOB_TOPIC = "postings.jobs.v1"
SEARCH_TOPIC = "postings.searches.v1"


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Load the job and search topics into the curated tables.")
    parser.add_argument("--lake", required=True, help="folder for curated tables, rejects and checkpoints")
    parser.add_argument("--servers", help="broker bootstrap servers; without them topics are read from files")
    parser.add_argument("--jobs-topic", default=JOB_TOPIC, help="job topic name, or its folder or file")
    parser.add_argument("--searches-topic", default=SEARCH_TOPIC, help="search topic name, or its folder or file")
    parser.add_argument("--history", help="folder with loaded_jobs and loaded_searches tables loaded earlier")
    parser.add_argument("--max-offsets", type=int, default=2_000_000, help="records per broker micro-batch")
    trigger = parser.add_mutually_exclusive_group()
    trigger.add_argument("--trigger-seconds", type=int, help="run continuously, one micro-batch per interval")
    trigger.add_argument("--available-now", action="store_true", help="load what is there and stop (default)")
    return parser.parse_args(argv)


def build_specs(spark: SparkSession, args: argparse.Namespace) -> list[LoadSpec]:
    lake = args.lake.rstrip("/")
    processing_time = f"{args.trigger_seconds} seconds" if args.trigger_seconds else None
    specs = []
    entities = (
        (JOB, args.jobs_topic, "loaded_jobs", "jobs"),
        (SEARCH, args.searches_topic, "loaded_searches", "job_searches"),
    )
    for entity, topic, history, table in entities:
        if args.servers:
            stream = read_topic(spark, args.servers, topic, starting="earliest", options={"maxOffsetsPerTrigger": str(args.max_offsets)})
        else:
            stream = read_topic_files(spark, topic)
        target = LoadTarget(
            curated_path=f"{lake}/{table}",
            reject_path=f"{lake}/{entity.name}-rejects",
            history=read_table(spark, args.history, history) if args.history else None,
            summary_path=f"{lake}/job-summary" if entity is JOB else None,
            index=KeyIndex(f"{lake}/{entity.name}-keys"),
        )
        specs.append(
            LoadSpec(stream, entity, target, f"{lake}/_checkpoints/{entity.name}", processing_time, name=f"{entity.name}-load")
        )
    return specs


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parse_args(argv)
    spark = spark or SparkSession.builder.appName("jobtide-ingest").getOrCreate()
    run_loads(spark, build_specs(spark, args))


if __name__ == "__main__":
    main()
