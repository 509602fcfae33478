"""Data-quality reports over the curated tables and the topics.

Jobs name the search that found them, but the search and job topics are
loaded independently, so some jobs arrive for searches the searches table
never received; and one posting is usually sighted many times across
searches and days. These reports watch both, and the share of topic
records the loads reject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.times import utc_day
from jobtide.operators.ingest import job_candidates
from jobtide.operators.postings import audit
from jobtide.operators.staging import format_descriptions
from jobtide.plans.loads import prepared_jobs, prepared_searches
from jobtide.sources.tables import read_table

# DuckDB statements of what the reports return.
ORPHAN_JOBS_SQL = """
SELECT CAST(timezone('UTC', j.scrape_dt) AS DATE) AS scrape_dt,
       count(*) AS jobs,
       count(*) FILTER (WHERE s.search_id IS NULL) AS orphan_jobs
FROM loaded_jobs AS j
LEFT JOIN (SELECT DISTINCT search_id FROM loaded_searches) AS s ON j.search_id = s.search_id
GROUP BY 1
"""

POSTING_SIGHTINGS_SQL = """
SELECT job_url,
       count(*) AS sightings,
       count(DISTINCT search_id) AS searches,
       min(CAST(timezone('UTC', scrape_dt) AS DATE)) AS first_day,
       max(CAST(timezone('UTC', scrape_dt) AS DATE)) AS last_day
FROM loaded_jobs
WHERE job_url IS NOT NULL
GROUP BY job_url
"""


def orphan_jobs(jobs: DataFrame, searches: DataFrame) -> DataFrame:
    """Per UTC scrape day: curated job rows, and those whose search_id has
    no row in the searches table (a null search_id counts as orphan).

    The searches' keys are made distinct first, so the left join never
    multiplies job rows; adaptive execution broadcasts them when they turn
    out small and shuffles both sides on search_id otherwise."""
    known = searches.select("search_id").where(F.col("search_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    tagged = jobs.select("search_id", utc_day(F.col("scrape_dt")).alias("scrape_dt")).join(known, "search_id", "left")
    return tagged.groupBy("scrape_dt").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(F.col("_known").isNull()).alias("orphan_jobs"),
    )


def posting_sightings(jobs: DataFrame) -> DataFrame:
    """Per posting link: sightings, distinct searches that saw it, and the
    first and last UTC scrape day. Counts and bounds are partial aggregates,
    and the distinct searches are found per (link, search) before the link
    groups are merged, so a popular link never gathers its rows in one
    place."""
    rows = jobs.where(F.col("job_url").isNotNull()).select(
        "job_url", "search_id", utc_day(F.col("scrape_dt")).alias("day")
    )
    per_search = rows.groupBy("job_url", "search_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    return per_search.groupBy("job_url").agg(
        F.sum("n").alias("sightings"),
        F.count("search_id").alias("searches"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def reject_rate(prepared: DataFrame, entity: str) -> DataFrame:
    """Per UTC arrival day of the topic records: records, rejected records
    and their share. A partial count per partition, then one row per day."""
    return (
        prepared.select(utc_day(F.col("timestamp")).alias("arrival_day"), (F.size("reasons") > 0).alias("bad"))
        .groupBy("arrival_day")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("bad").alias("rejected"))
        .select(
            F.lit(entity).alias("entity"),
            "arrival_day",
            "records",
            "rejected",
            (F.col("rejected") / F.col("records")).alias("reject_rate"),
        )
    )


def orphan_jobs_report(spark: SparkSession, tables: str) -> DataFrame:
    """Curated jobs per UTC day and those whose search is not in the
    curated searches."""
    return orphan_jobs(read_table(spark, tables, "loaded_jobs"), read_table(spark, tables, "loaded_searches"))


def posting_sightings_report(spark: SparkSession, tables: str) -> DataFrame:
    """Sightings, searches and first and last day per posting link."""
    return posting_sightings(read_table(spark, tables, "loaded_jobs"))


def reject_rate_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Share of topic records rejected per arrival day, for both topics."""
    return reject_rate(prepared_jobs(spark, tables), "job").unionByName(reject_rate(prepared_searches(spark, tables), "search"))


def audit_curated_jobs(spark: SparkSession, tables: str) -> DataFrame:
    """Jobs of the topic that the curated table lacks, holds more than once, or
    holds with other values than were sent."""
    expected = format_descriptions(job_candidates(prepared_jobs(spark, tables)))
    return audit(expected, read_table(spark, tables, "loaded_jobs"), "job_id", ["spark_epoch_id"])
