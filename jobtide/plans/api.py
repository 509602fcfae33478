"""Jobs over the ingest API's requests: envelope checks, contracts, routing
to topics, and the load of accepted job messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import envelope
from jobtide.operators.ingest import TOPIC_ORDER
from jobtide.operators.messages import utf8_text
from jobtide.schemas import CURATED_JOBS_SCHEMA, TOPIC_SCHEMA
from jobtide.session import run_folder
from jobtide.sources.files import children
from jobtide.sources.tables import ensure_table, read_curated, read_table
from jobtide.sources.topics import publish_files, read_published, topic_records
from jobtide.streaming.ingest import JOB, LoadSpec, LoadTarget, run_loads

# Topic names used when none are given.
JOB_TOPIC = "postings.jobs.v1"
SEARCH_TOPIC = "postings.searches.v1"

# Delivery order of API requests.
REQUEST_ORDER = ["received_at", "request_id"]


# DuckDB statements of what the envelope and contract queries return.
_UNWRAPPED = """
SELECT request_id, route, received_at,
       CASE WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'invalid_body'
            WHEN json_type(body, '$.Message') IS NULL THEN 'missing_message'
            WHEN json_type(body, '$.Message') <> 'VARCHAR' THEN 'message_not_string'
       END AS reason,
       body
FROM api_requests
"""

UNWRAP_ENVELOPE_SQL = f"""
SELECT request_id, reason IS NULL AS ok,
       CASE WHEN reason IS NULL THEN json_extract_string(body, '$.Message') END AS message,
       reason
FROM ({_UNWRAPPED}) AS u
"""

ACCEPTED_SQL = f"""
SELECT request_id, route AS record_type, json_extract_string(body, '$.Message') AS value
FROM ({_UNWRAPPED}) AS u
WHERE reason IS NULL AND route IN ('job', 'search')
"""

API_INGEST_SQL = ACCEPTED_SQL

ROUTE_TO_TOPICS_SQL = f"""
SELECT request_id,
       CASE record_type WHEN 'job' THEN '{JOB_TOPIC}' ELSE '{SEARCH_TOPIC}' END AS topic,
       CAST(NULL AS BLOB) AS key,
       encode(value) AS value
FROM ({ACCEPTED_SQL}) AS a
"""


def _contract_sql(route: str, required: list[str], integers: list[str]) -> str:
    checks = []
    for name in required:
        kind = f"json_type(message, '$.{name}')"
        if name in integers:
            bad = (
                f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') OR ({kind} = 'VARCHAR' AND "
                f"regexp_full_match(json_extract_string(message, '$.{name}'), '[+-]?[0-9]+')) THEN NULL "
                f"ELSE 'not_integer:{name}' END"
            )
        else:
            bad = f"CASE WHEN {kind} IN ('OBJECT', 'ARRAY') THEN 'not_text:{name}' END"
        checks.append(f"CASE WHEN {kind} IS NULL OR {kind} = 'NULL' THEN 'missing:{name}' ELSE {bad} END")
    found = f"list_sort(list_filter([{', '.join(checks)}], lambda x: x IS NOT NULL))"
    return f"""
SELECT request_id, len(reasons) = 0 AS ok, reasons
FROM (
  SELECT request_id,
         CASE WHEN coalesce(json_valid(message), false) AND json_type(message) = 'OBJECT' THEN {found}
              ELSE ['not_object'] END AS reasons
  FROM (SELECT request_id, json_extract_string(body, '$.Message') AS message
        FROM ({_UNWRAPPED}) AS u WHERE reason IS NULL AND route = '{route}') AS m
) AS r
"""


CHECK_JOB_CONTRACT_SQL = _contract_sql("job", envelope.JOB_CONTRACT, envelope.JOB_CONTRACT_INTEGERS)
CHECK_SEARCH_CONTRACT_SQL = _contract_sql("search", envelope.SEARCH_CONTRACT, envelope.SEARCH_CONTRACT_INTEGERS)


def _requests(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "api_requests")


def unwrap_envelope(spark: SparkSession, tables: str) -> DataFrame:
    """Each API request checked as an envelope: ok, the carried message or
    the reason."""
    return envelope.unwrap_envelope(_requests(spark, tables))


def wrap_envelope(spark: SparkSession, tables: str) -> DataFrame:
    """Every job topic message wrapped in an API envelope."""
    topic = read_table(spark, tables, "job_messages").where(F.col("value").isNotNull())
    messages = topic.select("partition", "offset", utf8_text(F.col("value")).alias("message"))
    return envelope.wrap_envelope(messages, keep=["partition", "offset"])


def envelope_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Each accepted envelope unwrapped, wrapped again and unwrapped once
    more."""
    return envelope.envelope_roundtrip(_requests(spark, tables))


def check_job_contract(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted job envelopes checked against the flat job record contract."""
    return envelope.check_contract(_requests(spark, tables), "job", envelope.JOB_CONTRACT, envelope.JOB_CONTRACT_INTEGERS)


def check_search_contract(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted search envelopes checked against the flat search record
    contract."""
    return envelope.check_contract(
        _requests(spark, tables), "search", envelope.SEARCH_CONTRACT, envelope.SEARCH_CONTRACT_INTEGERS
    )


def accept_requests(requests: DataFrame, run: str) -> DataFrame:
    """Check every request, keep refused ones with their reason under the
    run folder, and return the accepted ones (read back from what was
    kept, so later steps do not recheck)."""
    checked = envelope.ingest(requests)
    checked.write.parquet(f"{run}/checked")
    kept = requests.sparkSession.read.parquet(f"{run}/checked")
    kept.where(F.col("reason").isNotNull()).select("request_id", "received_at", "reason").write.parquet(
        f"{run}/refused"
    )
    return kept.where(F.col("reason").isNull()).drop("reason")


def _publish(accepted: DataFrame, run: str, job_topic: str, search_topic: str) -> str:
    path = f"{run}/topics"
    publish_files(topic_records(accepted, {"job": job_topic, "search": search_topic}, keep=REQUEST_ORDER), path, REQUEST_ORDER, keep=REQUEST_ORDER)
    return path


def api_ingest(spark: SparkSession, tables: str, job_topic: str = JOB_TOPIC, search_topic: str = SEARCH_TOPIC) -> DataFrame:
    """Accepted requests, each carried message published unparsed to the
    topic of its record type."""
    run = run_folder(spark, "api-ingest")
    accepted = accept_requests(_requests(spark, tables), run)
    _publish(accepted, run, job_topic, search_topic)
    return accepted.select("request_id", "record_type", "value")


def route_to_topics(spark: SparkSession, tables: str, job_topic: str = JOB_TOPIC, search_topic: str = SEARCH_TOPIC) -> DataFrame:
    """Accepted messages as keyless UTF-8 topic records, written to the
    topics and returned with their request id."""
    run = run_folder(spark, "api-route")
    accepted = accept_requests(_requests(spark, tables), run)
    _publish(accepted, run, job_topic, search_topic)
    return topic_records(accepted, {"job": job_topic, "search": search_topic}, keep=["request_id"])


def topic_readback(spark: SparkSession, tables: str, job_topic: str = JOB_TOPIC, search_topic: str = SEARCH_TOPIC) -> DataFrame:
    """Accepted messages published to both topics, and every record that a
    stream over them then reads from the start."""
    run = run_folder(spark, "readback")
    topics = _publish(accept_requests(_requests(spark, tables), run), run, job_topic, search_topic)
    for name in (job_topic, search_topic):
        if not children(spark, topics):
            continue
        stream = read_published(spark, topics, name).writeStream.format("parquet").option("checkpointLocation", f"{run}/checkpoints/{name}")
        stream.trigger(availableNow=True).start(f"{run}/read/{name}").awaitTermination()
    found = [spark.read.schema(TOPIC_SCHEMA).parquet(f"{run}/read/{name}") for name in children(spark, f"{run}/read")]
    return reduce(DataFrame.unionByName, found, spark.createDataFrame([], TOPIC_SCHEMA))


def api_to_curated_jobs(spark: SparkSession, tables: str, job_topic: str = JOB_TOPIC) -> DataFrame:
    """Accepted job envelopes published to the job topic and loaded from there
    into a new curated jobs table whose history is loaded_jobs. The topic keeps
    the order in which requests were received, and rejected records name theirs."""
    run = run_folder(spark, "api-jobs")
    accepted = accept_requests(_requests(spark, tables), run).where(F.col("record_type") == F.lit("job"))
    topics = _publish(accepted, run, job_topic, SEARCH_TOPIC)
    target = LoadTarget(f"{run}/jobs", f"{run}/job-rejects", history=read_table(spark, tables, "loaded_jobs"))
    ensure_table(spark, target.curated_path, CURATED_JOBS_SCHEMA, "scrape_date")
    if children(spark, topics):
        stream = read_published(spark, topics, job_topic, accepted.select(*REQUEST_ORDER).schema)
        run_loads(spark, [LoadSpec(stream, JOB, target, f"{run}/checkpoint", order=[*TOPIC_ORDER, *REQUEST_ORDER])])
    return read_curated(spark, target.curated_path, CURATED_JOBS_SCHEMA)
