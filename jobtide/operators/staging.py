"""Staging layouts and typing of job and search records.

Staging renames the flattened message columns and keeps the values as
text. Typing casts them to the curated types; a value that does not cast
becomes null here, and validation turns that into a reject reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.arrays import pg_array_literal
from jobtide.functions.ids import canonical_uuid
from jobtide.functions.numbers import decimal_text_to_double, integer_text, long_to_int
from jobtide.functions.times import parse_iso_instant, utc_day
from jobtide.operators.messages import parse_job_messages, parse_search_messages
from jobtide.operators.nested import flatten


def _cols(names) -> list[Column]:
    return [F.col(n) for n in names]


def flatten_job_messages(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed job messages as flat columns: the criteria struct becomes
    description_criteria_<field> in its place; the description array is kept,
    so one message stays one row."""
    keep = keep if keep is not None else ["partition", "offset"]
    fields = [c for c in parsed.columns if c not in keep and c not in ("malformed", "is_object")]
    return flatten(parsed.select(*_cols(keep), *_cols(fields)), arrays="keep")


def flatten_search_messages(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed search messages with url_params expanded to url_params_<name>."""
    keep = keep if keep is not None else ["partition", "offset"]
    fields = [c for c in parsed.columns if c not in keep and c not in ("malformed", "is_object")]
    return flatten(parsed.select(*_cols(keep), *_cols(fields)), arrays="keep")


def stage_jobs(flat: DataFrame, epoch_id=None, keep: list[str] | None = None) -> DataFrame:
    """Rename flattened job columns to the staging layout, values untouched,
    and tag each row with the micro-batch (epoch) that brought it."""
    keep = keep or []
    epoch = F.lit(epoch_id).cast("int") if not isinstance(epoch_id, Column) else epoch_id.cast("int")
    return flat.select(
        *_cols(keep),
        F.col("search_id"),
        F.col("page_number"),
        epoch.alias("spark_epoch_id"),
        F.col("job_id"),
        F.col("scrape_dt"),
        F.col("link").alias("job_url"),
        F.col("job_date_posted").alias("job_posted_dt"),
        F.col("title"),
        F.col("company"),
        F.col("location").alias("job_location"),
        F.col("scrape_time"),
        F.col("description").alias("description_raw"),
        F.col("description_criteria_seniority_level").alias("seniority_level"),
        F.col("description_criteria_employment_type").alias("employment_type"),
        F.col("description_criteria_job_function").alias("job_function"),
        F.col("description_criteria_industries").alias("industries"),
    )


def stage_searches(flat: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rename flattened search columns to the staging layout; pageNum,
    position and trk are dropped."""
    keep = keep or []
    return flat.select(
        *_cols(keep),
        F.col("search_dt"),
        F.col("search_id"),
        F.col("url").alias("search_url"),
        F.col("url_params_f_TPR").alias("posted_date_filter"),
        F.col("url_params_f_WT").alias("on_site_remote"),
        F.col("url_params_geoId").alias("geo_id"),
        F.col("url_params_keywords").alias("keywords"),
        F.col("url_params_location").alias("location"),
    )


def staged_jobs_from_decoded(decoded: DataFrame, epoch_id=None, keep: list[str] | None = None) -> DataFrame:
    """decode -> parse -> flatten -> stage in one plan. keep names decoded
    columns to carry through; is_object is always carried."""
    keep = list(keep or [])
    parsed = parse_job_messages(decoded, keep=keep)
    flat = flatten_job_messages(parsed, keep=keep + ["is_object"])
    return stage_jobs(flat, epoch_id, keep=keep + ["is_object"])


def staged_searches_from_decoded(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """decode -> parse -> flatten -> stage for search records; is_object is
    carried."""
    keep = list(keep or [])
    parsed = parse_search_messages(decoded, keep=keep)
    flat = flatten_search_messages(parsed, keep=keep + ["is_object"])
    return stage_searches(flat, keep=keep + ["is_object"])


def type_jobs(staged: DataFrame, keep: list[str] | None = None, format_description: bool = True) -> DataFrame:
    """Cast staged job columns to the curated types; a value that does not
    cast is null. job_posted_dt '' is null; description becomes its array
    literal text (format_description=False keeps the array, so a load can
    format only the rows it inserts)."""
    keep = keep or []
    description = F.col("description_raw")
    if format_description:
        description = pg_array_literal(description)
    posted = F.col("job_posted_dt")
    return staged.select(
        *_cols(keep),
        canonical_uuid(F.col("search_id")).alias("search_id"),
        long_to_int(F.col("page_number")).alias("page_number"),
        canonical_uuid(F.col("job_id")).alias("job_id"),
        F.col("spark_epoch_id").cast("int").alias("spark_epoch_id"),
        parse_iso_instant(F.col("scrape_dt")).alias("scrape_dt"),
        F.col("job_url"),
        F.when(posted != F.lit(""), parse_iso_instant(posted)).alias("job_posted_dt"),
        F.col("title"),
        F.col("company"),
        F.col("job_location"),
        decimal_text_to_double(F.col("scrape_time")).alias("scrape_time"),
        description.alias("description_raw"),
        F.col("seniority_level"),
        F.col("employment_type"),
        F.col("job_function"),
        F.col("industries"),
    )


def type_searches(staged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cast staged search columns to the curated types; location becomes
    search_location and the posting-date filter is dropped."""
    keep = keep or []
    return staged.select(
        *_cols(keep),
        parse_iso_instant(F.col("search_dt")).alias("search_dt"),
        canonical_uuid(F.col("search_id")).alias("search_id"),
        F.col("search_url"),
        F.col("keywords"),
        F.col("location").alias("search_location"),
        integer_text(F.col("geo_id"), "int").alias("geo_id"),
        integer_text(F.col("on_site_remote"), "smallint").alias("on_site_remote"),
    )


def with_scrape_date(typed: DataFrame) -> DataFrame:
    """Typed job rows with scrape_date, the UTC day of scrape_dt."""
    return typed.withColumn("scrape_date", utc_day(F.col("scrape_dt")))


def with_search_date(typed: DataFrame) -> DataFrame:
    """Typed search rows with search_date, the UTC day of search_dt."""
    return typed.withColumn("search_date", utc_day(F.col("search_dt")))


def format_descriptions(typed: DataFrame) -> DataFrame:
    """Typed job rows whose description_raw is still an array, with it as
    its array literal text."""
    return typed.withColumn("description_raw", pg_array_literal(F.col("description_raw")))
