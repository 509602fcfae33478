"""Dashboard reports over the curated jobs table.

Days are UTC days of scrape_dt whatever the session zone. Means are exact:
the values are summed as decimals and divided once, so the result does not
depend on how rows are spread over partitions."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.times import utc_day, utc_day_bounds
from jobtide.operators.ordering import with_rank

# The day the dashboard shows when no day is chosen.
DEFAULT_REPORT_DAY = dt.date(2023, 5, 22)


#: Values from here on are summed as doubles, since a decimal sum could overflow.
LARGE = 1e12


def _exact_sum(c: Column) -> Column:
    return F.sum(F.when(F.abs(c) < LARGE, c).cast("decimal(38,12)"))


def _large_sum(c: Column) -> Column:
    return F.sum(F.when(F.abs(c) >= LARGE, c))


def _mean(exact: Column, large: Column, n: Column) -> Column:
    return F.when(n > 0, (F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(large, F.lit(0.0))) / n)


def exact_mean(c: Column) -> Column:
    """Mean of the non-null values of a double column, null if none. Ordinary
    values are summed exactly (as decimals), so the sum does not depend on how
    rows are spread over partitions; one division by the count then rounds once."""
    return _mean(_exact_sum(c), _large_sum(c), F.count(c))


def daily_metrics(jobs: DataFrame) -> DataFrame:
    """Per UTC day: rows with a non-null job_id and the mean scrape time.
    Rows with a null scrape_dt form one group with a null day."""
    return (
        jobs.select(utc_day(F.col("scrape_dt")).alias("scrape_dt"), "job_id", "scrape_time")
        .groupBy("scrape_dt")
        .agg(F.count("job_id").alias("counts"), exact_mean(F.col("scrape_time")).alias("avg_scrape_time"))
    )


def day_location_summary(jobs: DataFrame) -> DataFrame:
    """Partial aggregates per UTC day and job location: rows with a job_id,
    rows with a scrape time, and the exact sum of the scrape times. Summaries
    of disjoint sets of rows add up, so a load can keep one per batch and the
    daily reports read the summaries instead of the whole table."""
    return (
        jobs.select(utc_day(F.col("scrape_dt")).alias("scrape_dt"), "job_location", "job_id", "scrape_time")
        .groupBy("scrape_dt", "job_location")
        .agg(
            F.count("job_id").alias("jobs"),
            F.count("scrape_time").alias("timed"),
            _exact_sum(F.col("scrape_time")).alias("time_sum"),
            _large_sum(F.col("scrape_time")).alias("large_time_sum"),
        )
    )


def metrics_from_summary(summary: DataFrame) -> DataFrame:
    """daily_metrics from day-and-location summaries."""
    mean = _mean(F.sum("time_sum"), F.sum("large_time_sum"), F.sum("timed"))
    return summary.groupBy("scrape_dt").agg(
        F.sum("jobs").alias("counts"), mean.alias("avg_scrape_time")
    )


def locations_from_summary(summary: DataFrame) -> DataFrame:
    """daily_locations from day-and-location summaries."""
    return summary.groupBy("scrape_dt", "job_location").agg(F.sum("jobs").alias("counts"))


def daily_locations(jobs: DataFrame) -> DataFrame:
    """Per UTC day and exact job location: rows with a non-null job_id.

    A location may hold a large share of all rows; the count is a partial
    aggregate in every partition first, so the hot group reaches the
    shuffle as one row per partition."""
    return (
        jobs.select(utc_day(F.col("scrape_dt")).alias("scrape_dt"), "job_location", "job_id")
        .groupBy("scrape_dt", "job_location")
        .agg(F.count("job_id").alias("counts"))
    )


def _location_desc() -> Column:
    # Binary string order is code-point order for UTF-8.
    return F.col("job_location").desc_nulls_first()


def by_location(report: DataFrame) -> DataFrame:
    """Rank the day-and-location report by location descending (nulls
    first), then day ascending (nulls first)."""
    ranked = with_rank(report, [_location_desc(), F.col("scrape_dt").asc_nulls_first()])
    return ranked.select("rank", "scrape_dt", "job_location", "counts")


def by_count(report: DataFrame) -> DataFrame:
    """Rank the day-and-location report by count descending, then location
    descending (nulls first), then day ascending (nulls first)."""
    ranked = with_rank(
        report, [F.col("counts").desc(), _location_desc(), F.col("scrape_dt").asc_nulls_first()]
    )
    return ranked.select("rank", "scrape_dt", "job_location", "counts")


def on_day(jobs: DataFrame, day: dt.date | str = DEFAULT_REPORT_DAY, partition_column: str | None = None) -> DataFrame:
    """Curated rows whose scrape_dt falls on exactly this UTC day.

    The day becomes an instant range on scrape_dt, which Parquet can use to
    skip row groups. partition_column names a stored day column (such as
    scrape_date of a table this library wrote) to prune whole partitions."""
    start, end = utc_day_bounds(day)
    kept = jobs.where((F.col("scrape_dt") >= start) & (F.col("scrape_dt") < end))
    if partition_column:
        kept = kept.where(F.col(partition_column) == F.lit(str(day)).cast("date"))
    return kept


def locations_on_day(jobs: DataFrame, day: dt.date | str = DEFAULT_REPORT_DAY) -> DataFrame:
    """Job counts per location on one UTC day, ranked by count descending
    then location descending with nulls first. The day filter runs before
    the aggregate, on the scan."""
    report = daily_locations(on_day(jobs, day))
    ranked = with_rank(report, [F.col("counts").desc(), _location_desc()])
    return ranked.select("rank", "job_location", "counts")


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Up to n rows, in no order, for a quick look."""
    return df.limit(n)


def simple_lower(c: Column) -> Column:
    """Lower case, each character on its own: lower() would turn a dotted
    capital I into two characters and a capital sigma by its place in the word."""
    return F.lower(F.replace(F.replace(c, F.lit("\u0130"), F.lit("i")), F.lit("\u03a3"), F.lit("\u03c3")))


def keyword_search(
    jobs: DataFrame,
    terms: list[str],
    columns: tuple[str, ...] = ("title", "company", "description_raw"),
) -> DataFrame:
    """Rows where every term, ignoring case, occurs in one of the columns.

    The columns are searched as if joined with new lines, with null as
    empty; a term never matches across two columns. An empty term list
    keeps every row."""
    needles = [simple_lower(F.lit(term)) for term in terms if term]
    if not needles:
        return jobs

    def found(texts: Column) -> Column:
        return reduce(and_, [reduce(or_, [texts[i].contains(n) for i in range(len(columns))]) for n in needles])

    # The texts are bound to a name, so that each is lower-cased once and not for every term.
    lowered = F.array(*[simple_lower(F.coalesce(F.col(c), F.lit(""))) for c in columns])
    return jobs.where(F.exists(F.array(lowered), found))


def search_yield(searches: DataFrame, jobs: DataFrame) -> DataFrame:
    """What each search brought: jobs with an id, distinct postings, and
    postings that no earlier search has. Searches come in order of search_dt,
    null last, then search_id; a posting belongs to the first that found it."""
    place = F.struct(F.col("search_dt").isNull(), "search_dt", "search_id").alias("place")
    # One row per search and posting, however often a search saw it.
    seen = jobs.join(searches.select("search_id"), "search_id", "left_semi").groupBy("search_id", "job_url").agg(F.count("job_id").alias("jobs"))
    found = seen.groupBy("search_id").agg(F.sum("jobs").alias("jobs"), F.count("job_url").alias("postings"))
    first = seen.where("job_url is not null").join(searches.select("search_id", place), "search_id").groupBy("job_url").agg(F.min("place").alias("place"))
    new = first.groupBy(F.col("place.search_id").alias("search_id")).agg(F.count(F.lit(1)).alias("new_postings"))
    counts = ["jobs", "postings", "new_postings"]
    return (
        searches.select("search_id", "search_dt", "keywords", "search_location", "on_site_remote")
        .join(found, "search_id", "left")
        .join(new, "search_id", "left")
        .fillna(0, subset=counts)
    )
