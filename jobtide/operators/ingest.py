"""The load of one batch of topic records, as composable steps.

decode -> parse -> flatten -> stage -> reasons, then for loadable records
type -> first delivered per key -> insert if absent. The same functions
run on a whole table (a backfill) and inside a streaming micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.ids import canonical_uuid
from jobtide.operators.load import existing_keys, first_delivered, insert_if_absent
from jobtide.operators.messages import utf8_text
from jobtide.operators.parallelism import spread
from jobtide.operators.staging import (
    staged_jobs_from_decoded,
    staged_searches_from_decoded,
    format_descriptions,
    type_jobs,
    type_searches,
    with_scrape_date,
    with_search_date,
)
from jobtide.operators.validate import with_job_reasons, with_search_reasons
from jobtide.schemas import JOB_COLUMNS, SEARCH_COLUMNS, STAGED_JOB_COLUMNS

# Delivery order of topic records: the first delivered record of a key wins.
TOPIC_ORDER = ["timestamp", "partition", "offset"]


def decoded_topic(topic: DataFrame, order: list[str] = TOPIC_ORDER) -> DataFrame:
    """Topic records as text, keeping the delivery-order columns, spread
    over the cluster before they are parsed."""
    return spread(topic.select(*[F.col(c) for c in order], utf8_text(F.col("value")).alias("value")))


def prepare_jobs(decoded: DataFrame, epoch_id=None, order: list[str] = TOPIC_ORDER) -> DataFrame:
    """Staged job rows with their delivery order, the raw value and reasons."""
    staged = staged_jobs_from_decoded(decoded, epoch_id, keep=list(order) + ["value"])
    return with_job_reasons(staged)


def prepare_searches(decoded: DataFrame, order: list[str] = TOPIC_ORDER) -> DataFrame:
    """Staged search rows with their delivery order, the raw value and
    reasons."""
    staged = staged_searches_from_decoded(decoded, keep=list(order) + ["value"])
    return with_search_reasons(staged)


def job_candidates(prepared: DataFrame, order: list[str] = TOPIC_ORDER) -> DataFrame:
    """One typed row per canonical job_id of a loadable record: the first
    delivered one. Partitioned on job_id by the aggregate."""
    typed = with_scrape_date(type_jobs(prepared.where(F.size("reasons") == 0), keep=list(order), format_description=False))
    return first_delivered(typed, "job_id", list(order), JOB_COLUMNS)


def finish_jobs(rows: DataFrame) -> DataFrame:
    """Candidate job rows as curated rows: the description becomes its
    array literal. Done after the anti-join, for inserted rows only."""
    return format_descriptions(rows)


def finish_searches(rows: DataFrame) -> DataFrame:
    """Candidate search rows are already curated rows."""
    return rows


def search_candidates(prepared: DataFrame, order: list[str] = TOPIC_ORDER) -> DataFrame:
    """One typed row per canonical search_id of a loadable record: the
    first delivered one."""
    typed = with_search_date(type_searches(prepared.where(F.size("reasons") == 0), keep=list(order)))
    return first_delivered(typed, "search_id", list(order), SEARCH_COLUMNS)


def new_rows(candidates: DataFrame, target_keys: DataFrame, key: str, broadcast: bool = False) -> DataFrame:
    """Candidates whose key the target does not hold yet."""
    present = existing_keys(target_keys, candidates, key, broadcast=broadcast)
    return insert_if_absent(candidates, present, key, broadcast=broadcast)


def staged_job_rows(prepared: DataFrame) -> DataFrame:
    """Prepared job rows in the staging layout only."""
    return prepared.select(*STAGED_JOB_COLUMNS)


def loadable_job_keys(prepared: DataFrame) -> DataFrame:
    """Distinct canonical job ids of loadable records."""
    return (
        prepared.where(F.size("reasons") == 0)
        .select(canonical_uuid(F.col("job_id")).alias("job_id"))
        .distinct()
    )
