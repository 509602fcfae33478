"""Crawl jobs over tables of fetched pages: from crawl runs, result pages
and posting pages to search and job records, messages and topics.

The HTML of each page is parsed once per pass inside Arrow batches; every
join after that (cards to their search, cards to their posting page) works
on the small extracted rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.times import iso_utc, utc_day
from jobtide.functions.urls import query_params
from jobtide.operators import crawl as ops
from jobtide.operators.envelope import unwrap, wrap
from jobtide.operators.extract import DETAIL_PARTS, distinct_cards, extract_cards, extract_details, with_criteria_columns
from jobtide.operators.history import versions
from jobtide.operators.nested import distinct_map_keys
from jobtide.operators.reports import exact_mean
from jobtide.session import run_folder
from jobtide.sources.archive import archive_messages
from jobtide.sources.files import exists
from jobtide.sources.tables import ensure_table, read_curated, read_table
from jobtide.sources.topics import publish_files, read_published, topic_records
from jobtide.streaming.ingest import JOB, SEARCH, LoadSpec, LoadTarget, run_loads

JOB_TOPIC = "postings.jobs.v1"
SEARCH_TOPIC = "postings.searches.v1"

# The four criteria the job message carries, in message order.
CRITERIA_KEYS = ["seniority_level", "employment_type", "job_function", "industries"]


# DuckDB statements of what the URL and stamp queries return.
BUILD_SEARCH_URLS_SQL = f"""
SELECT search_id,
       '{ops.SEARCH_BASE}' || concat_ws('&',
           CASE WHEN keywords IS NOT NULL THEN 'keywords=' || url_encode(keywords) END,
           CASE WHEN location IS NOT NULL THEN 'location=' || url_encode(location) END,
           CASE WHEN geo_id IS NOT NULL THEN 'geoId=' || CAST(geo_id AS VARCHAR) END,
           CASE WHEN posted_date_filter IS NOT NULL THEN 'f_TPR=' || url_encode(posted_date_filter) END,
           CASE WHEN on_site_remote IS NOT NULL THEN 'f_WT=' || CAST(on_site_remote AS VARCHAR) END,
           'trk={ops.SEARCH_TRK}', 'position=1', 'pageNum=0', 'start=') AS url
FROM search_runs
"""

PAGE_REQUESTS_SQL = f"""
SELECT u.search_id, CAST(p.page_number AS INTEGER) AS page_number, u.url || CAST(p.page_number AS VARCHAR) AS page_url
FROM ({BUILD_SEARCH_URLS_SQL}) AS u,
     (SELECT unnest(range(0, {ops.PAGES * ops.PAGE_SIZE}, {ops.PAGE_SIZE})) AS page_number) AS p
"""

STAMP_RECORDS_SQL = """
SELECT link, fetch_start,
       strftime(timezone('UTC', fetch_start), '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(fetch_start) % 1000000 <> 0
                 THEN '.' || lpad(CAST(epoch_us(fetch_start) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
         || '+00:00' AS scrape_dt,
       CASE WHEN fetch_end IS NOT NULL
            THEN printf('%6.2f', CAST(epoch_us(fetch_end) - epoch_us(fetch_start) AS DOUBLE) / CAST(1000000 AS DOUBLE)) END AS scrape_time,
       strftime(timezone('UTC', fetch_start), '%Y-%m-%d_%H-%M-%S') AS file_stamp
FROM detail_pages
"""


def _runs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "search_runs")


def parse_url_params(spark: SparkSession, tables: str) -> DataFrame:
    """The decoded parameter map of each fetched result page URL."""
    pages = read_table(spark, tables, "result_pages")
    return pages.select("search_id", "page_url", query_params(F.col("page_url")).alias("params"))


def build_search_urls(spark: SparkSession, tables: str) -> DataFrame:
    """The search URL of each crawl run."""
    return ops.build_search_urls(_runs(spark, tables))


def page_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The result-page requests of each crawl run: offsets 0, 25, 50 and
    75."""
    return ops.page_requests(ops.build_search_urls(_runs(spark, tables)))


def extract_job_cards(spark: SparkSession, tables: str) -> DataFrame:
    """The job cards of each distinct fetched result page."""
    pages = read_table(spark, tables, "result_pages")
    return distinct_cards(extract_cards(pages, ["search_id", "page_url", "fetched_at"]))


def _details(spark: SparkSession, tables: str, parts: tuple[str, ...], keep=("link", "fetch_start"), latest: bool = False) -> DataFrame:
    pages = read_table(spark, tables, "detail_pages")
    only = ops.latest_fetches(pages, ["link"], "fetch_start") if latest else None
    return extract_details(pages, list(keep), parts, only)


def extract_posted_dates(spark: SparkSession, tables: str) -> DataFrame:
    """The posted date of each posting fetch, as UTC ISO text or ''."""
    return _details(spark, tables, ("job_date_posted",))


def extract_descriptions(spark: SparkSession, tables: str) -> DataFrame:
    """The description fragments of each posting fetch."""
    return _details(spark, tables, ("description",))


def extract_criteria(spark: SparkSession, tables: str) -> DataFrame:
    """The normalised criteria map of each posting fetch."""
    return _details(spark, tables, ("criteria",))


def criteria_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Every normalised criteria name found on the posting pages."""
    return distinct_map_keys(extract_criteria(spark, tables), "criteria").withColumnRenamed("key", "criteria_key")


def flatten_criteria_map(spark: SparkSession, tables: str, keys: list[str] | None = None) -> DataFrame:
    """The criteria map as the four known columns; other keys dropped."""
    return with_criteria_columns(extract_criteria(spark, tables), keys or CRITERIA_KEYS)


def stamp_records(spark: SparkSession, tables: str) -> DataFrame:
    """The UTC scrape time, fixed-width elapsed seconds and archive label
    of each posting fetch."""
    return ops.stamp_records(read_table(spark, tables, "detail_pages"))


def attach_details(spark: SparkSession, tables: str) -> DataFrame:
    """Each card with the posted date and criteria of the latest fetch of
    its posting page."""
    cards = extract_job_cards(spark, tables).select("search_id", "page_url", "fetched_at", "position", "link")
    details = _details(spark, tables, ("job_date_posted", "criteria"), latest=True)
    return ops.attach_details(cards, details).select(
        "search_id", "page_url", "fetched_at", "position", "link", "fetch_start", "job_date_posted", "criteria"
    )


def _cards_of_latest_pages(spark: SparkSession, tables: str) -> DataFrame:
    pages = read_table(spark, tables, "result_pages")
    latest = ops.latest_fetches(pages, ["search_id", "page_url"], "fetched_at")
    return distinct_cards(extract_cards(pages, ["search_id", "page_url", "fetched_at"], latest))


def _kept_cards(spark: SparkSession, tables: str) -> DataFrame:
    requests = ops.page_requests(ops.build_search_urls(_runs(spark, tables)))
    return ops.attach_search(_cards_of_latest_pages(spark, tables), requests)


def attach_search(spark: SparkSession, tables: str) -> DataFrame:
    """Cards of the latest fetch of each requested result page, with the
    page offset of the request that found them."""
    return _kept_cards(spark, tables).select("search_id", "page_number", "position", "link", "title", "company", "location")


def fetch_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """What the crawler must still fetch: requested result pages that nobody
    fetched (kind 'page'), and postings seen on result pages whose own page was
    never fetched (kind 'posting'), with how many searches need each and since
    when."""
    runs = _runs(spark, tables)
    fetched = read_table(spark, tables, "result_pages").select("search_id", "page_url")
    pages = ops.page_requests(ops.build_search_urls(runs)).join(fetched, ["search_id", "page_url"], "left_anti")
    pages = pages.join(runs.select("search_id", "search_dt"), "search_id").select(
        F.lit("page").alias("kind"),
        "search_id",
        F.col("page_url").alias("url"),
        F.lit(1).cast("long").alias("searches"),
        F.col("search_dt").alias("needed_since"),
    )
    seen = _kept_cards(spark, tables).where("link <> ''").groupBy("link", "search_id").agg(F.min("fetched_at").alias("since"))
    postings = seen.groupBy("link").agg(F.count(F.lit(1)).alias("searches"), F.min("since").alias("needed_since"))
    known = read_table(spark, tables, "detail_pages").select("link")
    return pages.unionByName(
        postings.join(known, "link", "left_anti").select(
            F.lit("posting").alias("kind"), F.lit(None).cast("string").alias("search_id"), F.col("link").alias("url"), "searches", "needed_since"
        )
    )


def posting_changes(spark: SparkSession, tables: str) -> DataFrame:
    """The versions of each posting's details over its fetches."""
    details = with_criteria_columns(
        extract_details(read_table(spark, tables, "detail_pages").where("html is not null"), ["link", "fetch_start"], ("job_date_posted", "criteria")),
        CRITERIA_KEYS,
    )
    return versions(details.dropDuplicates(["link", "fetch_start"]), "link", "fetch_start", ["job_date_posted", *CRITERIA_KEYS])


def job_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Job records of a crawl: each kept card with its search, page, the
    latest fetch of its posting page and a stable id."""
    cards = attach_search(spark, tables)
    details = _details(spark, tables, DETAIL_PARTS, ["link", "fetch_start", "fetch_end"], latest=True)
    joined = ops.attach_details(cards, details)
    # The number the fetch's stamp writes, e.g. "  1.23" -> 1.23.
    stamp = ops.fixed_width_seconds(ops.elapsed_seconds(F.col("fetch_start"), F.col("fetch_end")))
    return joined.select(
        "search_id",
        "page_number",
        "position",
        ops.job_id_for(F.col("search_id"), F.col("page_number"), F.col("position")).alias("job_id"),
        "title",
        "company",
        "location",
        "link",
        F.col("fetch_start").alias("scrape_dt"),
        F.trim(stamp).cast("double").alias("scrape_time"),
        "job_date_posted",
        "criteria",
        "description",
    )


def search_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Search records of the crawl runs: URL, parsed parameters and UTC
    search time."""
    runs = _runs(spark, tables)
    urls = ops.build_search_urls(runs)
    return runs.join(urls, "search_id").select(
        "search_id",
        "url",
        iso_utc(F.col("search_dt")).alias("search_dt"),
        query_params(F.col("url")).alias("url_params"),
    )


def job_messages(jobs: DataFrame) -> DataFrame:
    """Job records as message JSON; null fields are left out."""
    criteria = F.when(
        F.col("criteria").isNotNull(),
        F.struct(*[F.try_element_at(F.col("criteria"), F.lit(k)).alias(k) for k in CRITERIA_KEYS]),
    )
    message = F.to_json(
        F.struct(
            F.col("search_id"),
            F.col("page_number"),
            F.col("job_id"),
            iso_utc(F.col("scrape_dt")).alias("scrape_dt"),
            F.col("title"),
            F.col("company"),
            F.col("location"),
            F.col("link"),
            F.when(F.col("scrape_time").isNotNull(), F.format_string("%6.2f", F.col("scrape_time"))).alias("scrape_time"),
            F.col("description"),
            criteria.alias("description_criteria"),
            F.col("job_date_posted"),
        )
    )
    return jobs.select(
        F.lit("job").alias("record_type"),
        F.col("job_id").alias("record_key"),
        utc_day(F.col("scrape_dt")).alias("day"),
        iso_utc(F.col("scrape_dt")).alias("at"),
        message.alias("message"),
    )


def search_messages(searches: DataFrame) -> DataFrame:
    """Search records as message JSON."""
    message = F.to_json(F.struct("search_id", "url", "search_dt", "url_params"))
    day = utc_day(F.col("search_dt").cast("timestamp"))
    return searches.select(
        F.lit("search").alias("record_type"),
        F.col("search_id").alias("record_key"),
        day.alias("day"),
        F.col("search_dt").alias("at"),
        message.alias("message"),
    )


def _send(spark: SparkSession, messages: DataFrame, run: str) -> None:
    """Publish messages to their topics, in order of their time and key, and
    archive them as JSON Lines."""
    order = ["at", "record_key"]
    records = topic_records(messages, {"job": JOB_TOPIC, "search": SEARCH_TOPIC}, text_column="message", keep=order)
    publish_files(records, f"{run}/topics", order)
    archive_messages(messages, f"{run}/archive")


def _materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


def crawl_jobs_from_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Job records of a crawl, sent to the job topic and archived."""
    run = run_folder(spark, "crawl-jobs")
    jobs = _materialise(spark, job_rows(spark, tables), f"{run}/jobs")
    _send(spark, job_messages(jobs), run)
    return jobs


def crawl_search_records(spark: SparkSession, tables: str) -> DataFrame:
    """Search records of the crawl runs, sent to the search topic and archived."""
    run = run_folder(spark, "crawl-searches")
    searches = _materialise(spark, search_rows(spark, tables), f"{run}/searches")
    _send(spark, search_messages(searches), run)
    return searches


def crawl_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Search and job records as messages and API envelopes, sent to their
    topics (searches first) and archived."""
    run = run_folder(spark, "crawl-publish")
    searches = search_messages(_materialise(spark, search_rows(spark, tables), f"{run}/searches"))
    jobs = job_messages(_materialise(spark, job_rows(spark, tables), f"{run}/jobs"))
    _send(spark, searches, run)
    _send(spark, jobs, run)
    both = searches.unionByName(jobs)
    return both.select("record_type", "record_key", "message", wrap(F.col("message")).alias("body"))


def crawl_to_curated_tables(spark: SparkSession, tables: str) -> DataFrame:
    """The whole flow: search and job records of a crawl go through the API's
    envelope check to their topics and from there into new curated tables.
    Returns the curated jobs with the time, keywords and location of their
    search. Every message is archived; rejected records keep their reasons."""
    run = run_folder(spark, "crawl-load")
    searches = search_messages(_materialise(spark, search_rows(spark, tables), f"{run}/searches"))
    both = searches.unionByName(job_messages(_materialise(spark, job_rows(spark, tables), f"{run}/jobs")))
    message, reason = unwrap(wrap(F.col("message")))
    checked = both.withColumns({"message": message, "reason": reason})
    checked.where("reason is not null").write.parquet(f"{run}/refused")
    _send(spark, checked.where("reason is null"), run)
    loads = []
    for entity, topic in ((JOB, JOB_TOPIC), (SEARCH, SEARCH_TOPIC)):
        target = LoadTarget(f"{run}/curated-{entity.name}", f"{run}/rejects-{entity.name}")
        ensure_table(spark, target.curated_path, entity.schema, entity.partition_by)
        if exists(spark, f"{run}/topics/publish=00000000/topic={topic}"):
            loads.append(LoadSpec(read_published(spark, f"{run}/topics", topic), entity, target, f"{run}/checkpoint-{entity.name}"))
    run_loads(spark, loads)
    jobs = read_curated(spark, f"{run}/curated-job", JOB.schema)
    found = read_curated(spark, f"{run}/curated-search", SEARCH.schema).select("search_id", "search_dt", "keywords", "search_location")
    return jobs.join(found, "search_id", "left").select(*jobs.columns, "search_dt", "keywords", "search_location")


def pages_to_daily_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Jobs of a crawl per UTC day of scrape time, with their mean."""
    jobs = job_rows(spark, tables)
    return (
        jobs.select(utc_day(F.col("scrape_dt")).alias("scrape_dt"), "scrape_time")
        .groupBy("scrape_dt")
        .agg(F.count(F.lit(1)).alias("counts"), exact_mean(F.col("scrape_time")).alias("avg_scrape_time"))
    )
