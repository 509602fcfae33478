import datetime as dt

from pyspark.sql import functions as F

from jobtide.operators import crawl
from jobtide.operators.extract import (
    criteria,
    description_fragments,
    distinct_cards,
    extract_cards,
    extract_details,
    page_cards,
    posted_date,
)
from jobtide.operators.html import parse

# Made-up result page: two job cards, a promoted card and a card without company.
RESULT_PAGE = """
<html><body>
<script>var x = "</p>";</script>
<div class="base-card job-search-card">
  <a class="base-card__full-link" href="https://jobs.example.com/view/1?a=1&amp;b=2"></a>
  <h3 class="base-search-card__title">
    Data Analyst </h3>
  <h4 class="base-search-card__subtitle"><a>Acme &amp; Co</a></h4>
  <span class="job-search-card__location">NATION_8</span>
</div>
<div class="base-card promoted-card"><h3 class="base-search-card__title">Ad</h3></div>
<div class="job-search-card base-card">
  <h3 class="base-search-card__title">Engineer</h3>
  <span class="job-search-card__location">
  Remote
  </span>
</div>
<p>unclosed
</body></html>
"""

# Made-up posting page.
DETAIL_PAGE = """
<script type="application/ld+json">{"datePosted": "2023-12-31T09:00:00"}</script>
<script type="application/ld+json">{"datePosted": "2024-01-01T00:00:00"}</script>
<div class="show-more-less-html__markup">Lost text<ul><li>Write SQL</li></ul><br></div>
<ul class="description__job-criteria-list">
  <li><h3> Seniority
 level </h3><span> Entry level </span></li>
  <li><h3>Employment type</h3><span>Full-time</span></li>
  <li><h3>Job function</h3><span>Analytics</span></li>
  <li><h3>Industries</h3><span>Retail</span></li>
  <li><h3>Industries</h3><span>Banking</span></li>
  <li><h3>Only one child</h3></li>
</ul>
"""


def test_cards_follow_the_layout():
    cards = list(page_cards(RESULT_PAGE))
    assert cards == [
        (1, "Data Analyst", "Acme & Co", "NATION_8", "https://jobs.example.com/view/1?a=1&b=2"),
        (2, "Engineer", None, "Remote", None),
    ]
    assert list(page_cards(None)) == []
    assert list(page_cards("<html><p>Error 500</p>")) == []


def test_posting_page_details():
    doc = parse(DETAIL_PAGE)
    assert posted_date(doc) == "2023-12-31T09:00:00+00:00"
    assert description_fragments(doc) == ["<ul><li>Write SQL</li></ul>", "<li>Write SQL</li>", "<br/>"]
    # A new line inside a name becomes a space, and each space an underscore.
    assert dict(criteria(doc)) == {
        "seniority__level": "Entry level",
        "employment_type": "Full-time",
        "job_function": "Analytics",
        "industries": "Banking",
    }


def test_posted_date_rules():
    def date(script):
        return posted_date(parse(script))

    assert date('<script type="application/ld+json">{"datePosted": "2023-5-2T9:0:0"}</script>') == "2023-05-02T09:00:00+00:00"
    assert date('<script type="application/ld+json">{"datePosted": "2023-12-31T09:00:00.000Z"}</script>') == ""
    assert date('<script type="application/ld+json">{"datePosted": "2023-12-31T09:00:00Z"}</script>') == ""
    assert date('<script type="application/ld+json">{bad</script>') == ""
    assert date('<script type="application/ld+json">{"name": 1}</script><script type="application/ld+json">{"datePosted": "2023-12-31T09:00:00"}</script>') == ""
    assert date('<script type="application/ld+json">{"datePosted": "2023-13-31T09:00:00"}</script>') == ""
    assert date("<p>no script</p>") == ""
    assert posted_date(parse(None)) == ""


def test_extraction_on_spark(spark):
    fetched = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    pages = spark.createDataFrame(
        [("s1", "u?start=0", fetched, RESULT_PAGE), ("s1", "u?start=0", fetched, RESULT_PAGE), ("s1", "u?start=25", fetched, None)],
        "search_id string, page_url string, fetched_at timestamp, html string",
    )
    cards = distinct_cards(extract_cards(pages, ["search_id", "page_url", "fetched_at"]))
    assert sorted(r["position"] for r in cards.collect()) == [1, 2]
    details = spark.createDataFrame(
        [("l1", fetched, fetched + dt.timedelta(seconds=1.5), DETAIL_PAGE), ("l2", fetched, None, None)],
        "link string, fetch_start timestamp, fetch_end timestamp, html string",
    )
    got = {r["link"]: r for r in extract_details(details, ["link", "fetch_start"]).collect()}
    assert got["l1"]["job_date_posted"] == "2023-12-31T09:00:00+00:00"
    assert got["l1"]["criteria"]["industries"] == "Banking"
    assert got["l2"]["description"] == [] and got["l2"]["criteria"] == {} and got["l2"]["job_date_posted"] == ""


def test_latest_fetch_joins_each_card_once(spark):
    t0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    cards = spark.createDataFrame(
        [("s", "p", t0, 1, "l1"), ("s", "p", t0, 2, "l1"), ("s", "p", t0, 3, None), ("s", "p", t0, 4, "l9")],
        "search_id string, page_url string, fetched_at timestamp, position int, link string",
    )
    details = spark.createDataFrame(
        [("l1", t0, "old"), ("l1", t0 + dt.timedelta(days=3), "new")],
        "link string, fetch_start timestamp, job_date_posted string",
    )
    got = {r["position"]: r["job_date_posted"] for r in crawl.attach_details(cards, details).collect()}
    assert got == {1: "new", 2: "new", 3: None, 4: None}


def test_attach_search_drops_pages_nobody_requested(spark):
    cards = spark.createDataFrame(
        [("s1", "https://h/search?start=25", 1), ("s1", "https://h/other", 1), ("s9", "https://h/search?start=0", 1)],
        "search_id string, page_url string, position int",
    )
    requests = spark.createDataFrame(
        [("s1", 0, "https://h/search?start=0"), ("s1", 25, "https://h/search?start=25")],
        "search_id string, page_number int, page_url string",
    )
    got = [(r["search_id"], r["page_number"]) for r in crawl.attach_search(cards, requests).collect()]
    assert got == [("s1", 25)]


def test_job_ids_are_stable(spark):
    df = spark.createDataFrame([("s1", 25, 3)], "s string, p int, q int")
    first = df.select(crawl.job_id_for(F.col("s"), F.col("p"), F.col("q")).alias("id")).first()["id"]
    again = df.select(crawl.job_id_for(F.col("s"), F.col("p"), F.col("q")).alias("id")).first()["id"]
    assert first == again


def test_published_messages_give_back_the_rows(spark):
    import json

    from helpers import data_dir

    from jobtide.plans import crawl as plans

    folder = data_dir("sf0.01")
    published = {(r["record_type"], r["record_key"]): r for r in plans.crawl_publish(spark, folder).collect()}
    jobs = {r["job_id"]: r for r in plans.job_rows(spark, folder).collect()}
    searches = {r["search_id"]: r for r in plans.search_rows(spark, folder).collect()}
    assert len(published) == len(jobs) + len(searches)
    for (kind, key), row in published.items():
        message = json.loads(json.loads(row["body"])["Message"])
        assert json.loads(row["body"])["Message"] == row["message"]
        if kind == "search":
            assert message["url"] == searches[key]["url"] and message["url_params"] == searches[key]["url_params"]
        else:
            job = jobs[key]
            assert message["page_number"] == job["page_number"] and message.get("link") == job["link"]
            assert message.get("description") == job["description"]
            if job["scrape_time"] is not None:
                assert float(message["scrape_time"]) == job["scrape_time"]
