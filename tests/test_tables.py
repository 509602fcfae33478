"""The table-level jobs against plain Python over the same rows."""

import json
import pyarrow.parquet as pq
import pytest
from brute_force import python_query_params
from helpers import data_dir

from jobtide.operators.extract import criteria, page_cards, parse, posted_date
from jobtide.plans import crawl

SCALES = ["sf0.01", "odd"]


def naive(ts):
    return None if ts is None else ts.replace(tzinfo=None)


@pytest.mark.parametrize("scale", SCALES)
def test_page_url_params_match_urllib(spark, scale):
    folder = data_dir(scale)
    got = sorted((r["page_url"], tuple(sorted(r["params"].items()))) for r in crawl.parse_url_params(spark, folder).collect())
    rows = pq.read_table(f"{folder}/result_pages.parquet", columns=["page_url"]).to_pylist()
    expected = sorted((r["page_url"], tuple(sorted(python_query_params(r["page_url"]).items()))) for r in rows)
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_cards_and_details_match_the_page_helpers(spark, scale):
    folder = data_dir(scale)
    pages = pq.read_table(f"{folder}/result_pages.parquet").to_pylist()
    expected = {((p["search_id"], p["page_url"], naive(p["fetched_at"])) + card) for p in pages for card in page_cards(p["html"])}
    got = {tuple(r) for r in crawl.extract_job_cards(spark, folder).collect()}
    assert {(g[0], g[1], g[3], g[4], g[5], g[6], g[7]) for g in got} == {(e[0], e[1]) + e[3:] for e in expected}
    details = pq.read_table(f"{folder}/detail_pages.parquet").to_pylist()
    want = {(d["link"], naive(d["fetch_start"])): (posted_date(parse(d["html"])), dict(criteria(parse(d["html"])))) for d in details}
    posted = {(r["link"], r["fetch_start"]): r["job_date_posted"] for r in crawl.extract_posted_dates(spark, folder).collect()}
    found = {(r["link"], r["fetch_start"]): dict(r["criteria"]) for r in crawl.extract_criteria(spark, folder).collect()}
    assert {k: v[0] for k, v in want.items()} == posted
    assert {k: v[1] for k, v in want.items()} == found


@pytest.mark.parametrize("scale", SCALES)
def test_crawl_search_records(spark, scale):
    folder = data_dir(scale)
    rows = crawl.crawl_search_records(spark, folder).collect()
    runs = pq.read_table(f"{folder}/search_runs.parquet").to_pylist()
    assert len(rows) == len(runs)
    for r in rows:
        assert r["url_params"] == python_query_params(r["url"])
        assert r["search_dt"].endswith("+00:00")
        json.dumps(r.asDict())
