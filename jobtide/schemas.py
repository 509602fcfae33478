"""Schemas and limits shared by batch and streaming jobs.

Message schemas are fixed at parse time: unknown members are dropped and
missing ones become null. Curated schemas are the typed tables the loads
append to; each has a UTC day column it is partitioned by.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a topic record as a Kafka source (or its file mirror) delivers it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

CRITERIA_FIELDS = ["employment_type", "industries", "job_function", "seniority_level"]

CRITERIA_STRUCT = T.StructType([T.StructField(n, T.StringType()) for n in CRITERIA_FIELDS])

# Job message: members in the order the producer writes them do not matter;
# the struct lists them alphabetically, which is also the flattened order.
JOB_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("company", T.StringType()),
        T.StructField("description", T.ArrayType(T.StringType())),
        T.StructField("description_criteria", CRITERIA_STRUCT),
        T.StructField("job_date_posted", T.StringType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("page_number", T.LongType()),
        T.StructField("scrape_dt", T.StringType()),
        T.StructField("scrape_time", T.StringType()),
        T.StructField("search_id", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

URL_PARAM_FIELDS = ["f_TPR", "f_WT", "geoId", "keywords", "location", "pageNum", "position", "trk"]

URL_PARAMS_STRUCT = T.StructType([T.StructField(n, T.StringType()) for n in URL_PARAM_FIELDS])

SEARCH_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("search_dt", T.StringType()),
        T.StructField("search_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("url_params", URL_PARAMS_STRUCT),
    ]
)

STAGED_JOB_COLUMNS = [
    "search_id", "page_number", "spark_epoch_id", "job_id", "scrape_dt", "job_url",
    "job_posted_dt", "title", "company", "job_location", "scrape_time", "description_raw",
    "seniority_level", "employment_type", "job_function", "industries",
]

STAGED_SEARCH_COLUMNS = [
    "search_dt", "search_id", "search_url", "posted_date_filter", "on_site_remote",
    "geo_id", "keywords", "location",
]

CURATED_JOBS_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.StringType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("spark_epoch_id", T.IntegerType()),
        T.StructField("scrape_dt", T.TimestampType()),
        T.StructField("job_url", T.StringType()),
        T.StructField("job_posted_dt", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("job_location", T.StringType()),
        T.StructField("scrape_time", T.DoubleType()),
        T.StructField("description_raw", T.StringType()),
        T.StructField("seniority_level", T.StringType()),
        T.StructField("employment_type", T.StringType()),
        T.StructField("job_function", T.StringType()),
        T.StructField("industries", T.StringType()),
        T.StructField("scrape_date", T.DateType()),
    ]
)

CURATED_SEARCHES_SCHEMA = T.StructType(
    [
        T.StructField("search_dt", T.TimestampType()),
        T.StructField("search_id", T.StringType()),
        T.StructField("search_url", T.StringType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("search_location", T.StringType()),
        T.StructField("geo_id", T.IntegerType()),
        T.StructField("on_site_remote", T.ShortType()),
        T.StructField("search_date", T.DateType()),
    ]
)

JOB_COLUMNS = [f.name for f in CURATED_JOBS_SCHEMA.fields]
SEARCH_COLUMNS = [f.name for f in CURATED_SEARCHES_SCHEMA.fields]

# Text length limits of the curated tables, in characters (varchar(n) columns).
JOB_TEXT_LIMITS = {
    "job_url": 1000,
    "title": 255,
    "company": 255,
    "job_location": 255,
    "seniority_level": 255,
    "employment_type": 255,
    "job_function": 500,
    "industries": 500,
}

SEARCH_TEXT_LIMITS = {
    "search_url": 1000,
    "keywords": 500,
    "location": 255,
}
