"""Crawl runs as tables: search URLs, result-page requests, record stamps
and the joins that tie cards to their search and their posting page."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from jobtide.functions.ids import uuid_from_parts
from jobtide.functions.times import file_stamp, iso_utc
from jobtide.functions.urls import encode_component

# Search endpoint and tracking value the crawler uses unless told otherwise.
SEARCH_BASE = "https://jobs.example.org/api/postings/search?"
SEARCH_TRK = "guest_search_bar_submit"
PAGES = 4
PAGE_SIZE = 25


def search_url(
    keywords: Column,
    location: Column,
    geo_id: Column,
    posted_date_filter: Column,
    on_site_remote: Column,
    base: str = SEARCH_BASE,
    trk: str = SEARCH_TRK,
) -> Column:
    """The search URL; a part whose value is null is left out, name and all.
    The URL ends in start= so a page offset can be appended."""

    def part(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}="), value))

    parts = [
        part("keywords", encode_component(keywords)),
        part("location", encode_component(location)),
        part("geoId", geo_id.cast("string")),
        part("f_TPR", encode_component(posted_date_filter)),
        part("f_WT", on_site_remote.cast("string")),
        F.lit(f"trk={trk}"),
        F.lit("position=1"),
        F.lit("pageNum=0"),
        F.lit("start="),
    ]
    return F.concat(F.lit(base), F.concat_ws("&", *parts))


def build_search_urls(runs: DataFrame, base: str = SEARCH_BASE, trk: str = SEARCH_TRK) -> DataFrame:
    """Each crawl run's search URL (search_id, url)."""
    return runs.select(
        "search_id",
        search_url(
            F.col("keywords"),
            F.col("location"),
            F.col("geo_id"),
            F.col("posted_date_filter"),
            F.col("on_site_remote"),
            base,
            trk,
        ).alias("url"),
    )


def page_requests(searches: DataFrame, pages: int = PAGES, size: int = PAGE_SIZE) -> DataFrame:
    """One row per result page of each search: offsets 0, size, ...,
    (pages - 1) * size appended to the search URL. pages = 0 gives none."""
    if pages <= 0:
        return searches.select("search_id", F.lit(None).cast("int").alias("page_number"), F.lit(None).cast("string").alias("page_url")).limit(0)
    offsets = F.sequence(F.lit(0), F.lit((pages - 1) * size), F.lit(size)) if pages > 1 else F.array(F.lit(0))
    exploded = searches.select("search_id", "url", F.explode(offsets).alias("page_number"))
    return exploded.select(
        "search_id",
        F.col("page_number").cast("int").alias("page_number"),
        F.concat(F.col("url"), F.col("page_number").cast("string")).alias("page_url"),
    )


@pandas_udf(StringType())
def _format_seconds(values: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(v) else "%6.2f" % v for v in values], dtype=object)


def fixed_width_seconds(seconds: Column) -> Column:
    """Seconds as text with two decimals, right-aligned in width 6, rounding
    the exact binary value half to even, as Python's '%6.2f' does. Java's
    formatter rounds the shortest decimal form instead, which differs on
    values such as 0.125, so this small step runs as a vectorised pandas
    function."""
    return _format_seconds(seconds)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """end - start in seconds as a double: the exact microsecond difference,
    divided once."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def stamp_records(fetches: DataFrame) -> DataFrame:
    """Each posting fetch with its UTC scrape time as ISO text, the elapsed
    fetch time as fixed-width text (null without an end) and an archive
    label."""
    return fetches.select(
        "link",
        "fetch_start",
        iso_utc(F.col("fetch_start")).alias("scrape_dt"),
        fixed_width_seconds(elapsed_seconds(F.col("fetch_start"), F.col("fetch_end"))).alias("scrape_time"),
        file_stamp(F.col("fetch_start")).alias("file_stamp"),
    )


def job_id_for(search_id: Column, page_number: Column, position: Column) -> Column:
    """The id of a sighting: a name-based UUID of where the card was seen,
    so a task retry or a rerun gives the same id."""
    return uuid_from_parts(search_id, page_number, position)


def attach_search(cards: DataFrame, requests: DataFrame) -> DataFrame:
    """Cards tagged with the search and page offset that found them: inner
    join on (search_id, page_url), so a rerun search does not multiply
    rows. Cards of pages no request asked for are dropped."""
    return cards.join(requests, ["search_id", "page_url"], "inner")


def latest_fetches(pages: DataFrame, page: list[str], time: str) -> DataFrame:
    """When each page was last fetched: the columns page and time, which are
    all that is read. Tells which fetches are worth parsing."""
    return pages.groupBy(*page).agg(F.max(time).alias(time))


def latest_details(details: DataFrame) -> DataFrame:
    """The latest fetch of each posting link. max_by is a partial aggregate,
    so each partition sends at most one row per link to the shuffle."""
    cols = [c for c in details.columns if c != "link"]
    return (
        details.where(F.col("link").isNotNull())
        .groupBy("link")
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("fetch_start")).alias("_d"))
        .select("link", *[F.col("_d")[c].alias(c) for c in cols])
    )


def attach_details(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Each card with the latest fetch of its posting page; a card with no
    link or no fetch keeps its row with null details. Links repeat across
    cards with a long tail; adaptive execution splits a skewed link's
    partition on the card side."""
    return cards.join(latest_details(details), "link", "left")
