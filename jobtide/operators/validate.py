"""Load constraints: every reason a staged record cannot be loaded.

Reasons are computed before any key comparison, so a record with a null or
malformed key never reaches the anti-join (where a null key would pass)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.ids import canonical_uuid
from jobtide.functions.labels import fired_labels
from jobtide.functions.numbers import decimal_text_to_double, integer_text, long_to_int
from jobtide.functions.times import parse_iso_instant
from jobtide.schemas import JOB_TEXT_LIMITS, SEARCH_TEXT_LIMITS


def _invalid(name: str, staged: Column, typed: Column) -> tuple[str, Column]:
    label = f"invalid:{name}"
    return label, F.when(staged.isNotNull() & typed.isNull(), F.lit(label))


def _too_long(limits: dict[str, int]) -> list[tuple[str, Column]]:
    return [(f"too_long:{c}", F.when(F.length(F.col(c)) > n, F.lit(f"too_long:{c}"))) for c, n in limits.items()]


def _reasons(is_object: str, checks: list[tuple[str, Column]]) -> Column:
    return F.when(F.col(is_object), fired_labels(checks)).otherwise(F.array(F.lit("not_object")))


def job_reasons(is_object: str = "is_object") -> Column:
    """Sorted reasons for a staged job row (columns of the staging layout)."""
    posted = F.col("job_posted_dt")
    checks = [
        ("missing:job_id", F.when(F.col("job_id").isNull(), F.lit("missing:job_id"))),
        _invalid("job_id", F.col("job_id"), canonical_uuid(F.col("job_id"))),
        _invalid("search_id", F.col("search_id"), canonical_uuid(F.col("search_id"))),
        _invalid("page_number", F.col("page_number"), long_to_int(F.col("page_number"))),
        _invalid("scrape_dt", F.col("scrape_dt"), parse_iso_instant(F.col("scrape_dt"))),
        (
            "invalid:job_posted_dt",
            F.when(
                posted.isNotNull() & (posted != F.lit("")) & parse_iso_instant(posted).isNull(),
                F.lit("invalid:job_posted_dt"),
            ),
        ),
        _invalid("scrape_time", F.col("scrape_time"), decimal_text_to_double(F.col("scrape_time"))),
        *_too_long(JOB_TEXT_LIMITS),
    ]
    return _reasons(is_object, checks)


def search_reasons(is_object: str = "is_object") -> Column:
    """Sorted reasons for a staged search row."""
    checks = [
        ("missing:search_id", F.when(F.col("search_id").isNull(), F.lit("missing:search_id"))),
        _invalid("search_id", F.col("search_id"), canonical_uuid(F.col("search_id"))),
        _invalid("search_dt", F.col("search_dt"), parse_iso_instant(F.col("search_dt"))),
        _invalid("geo_id", F.col("geo_id"), integer_text(F.col("geo_id"), "int")),
        _invalid("on_site_remote", F.col("on_site_remote"), integer_text(F.col("on_site_remote"), "smallint")),
        *_too_long(SEARCH_TEXT_LIMITS),
    ]
    return _reasons(is_object, checks)


def with_job_reasons(staged: DataFrame) -> DataFrame:
    """Staged job rows with their reasons column."""
    return staged.withColumn("reasons", job_reasons())


def with_search_reasons(staged: DataFrame) -> DataFrame:
    """Staged search rows with their reasons column."""
    return staged.withColumn("reasons", search_reasons())


def loadable(with_reasons: DataFrame) -> DataFrame:
    """Rows without reasons."""
    return with_reasons.where(F.size("reasons") == 0)


def rejected(with_reasons: DataFrame) -> DataFrame:
    """Rows with at least one reason."""
    return with_reasons.where(F.size("reasons") > 0)


def enforce_constraints(staged: DataFrame, entity: str) -> tuple[DataFrame, DataFrame]:
    """(loadable, rejected) staged rows of an entity ("job" or "search"),
    each with its reasons column; a record is loadable exactly when it has
    no reason."""
    checked = with_job_reasons(staged) if entity == "job" else with_search_reasons(staged)
    return loadable(checked), rejected(checked)


def reason_counts(rejects: DataFrame, entity: str) -> DataFrame:
    """How many records carry each reason; a record counts once per reason.
    Counting is a partial aggregate per partition, then a tiny shuffle."""
    return (
        rejects.select(F.lit(entity).alias("entity"), F.explode("reasons").alias("reason"))
        .groupBy("entity", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )
