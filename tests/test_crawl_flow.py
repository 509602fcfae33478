"""Crawl jobs against plain Python over the same rows."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from helpers import data_dir

from jobtide.operators.history import versions
from jobtide.plans import api, crawl

SCALES = ["sf0.01", "odd"]


def utc(ts):
    return None if ts is None else (ts.astimezone(dt.timezone.utc) if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc))


def plain_versions(states):
    """(time, state) in order to (from, to, fetches, state, changed names)."""
    runs = []
    for time, state in states:
        if not runs or runs[-1][1] != state:
            runs.append([time, state, 0])
        runs[-1][2] += 1
    out = []
    for i, (start, state, n) in enumerate(runs):
        changed = sorted(k for k in state if runs[i - 1][1][k] != state[k]) if i else []
        out.append((i + 1, start, runs[i + 1][0] if i + 1 < len(runs) else None, n, state, changed))
    return out


def check_versions(got, fetches, details):
    states = defaultdict(list)
    for key, time, state in sorted(fetches, key=lambda f: (f[0] or "", f[1])):
        states[key].append((time, state))
    expected = {key: plain_versions(s) for key, s in states.items()}
    found = defaultdict(list)
    for r in sorted(got, key=lambda r: r["version"]):
        found[r[0]].append((r["version"], utc(r["valid_from"]), utc(r["valid_to"]), r["fetches"], {d: r[d] for d in details}, r["changed"]))
    assert found == expected


def test_details_that_return_begin_a_new_version(spark):
    """One link with very many fetches over three days, and one with two."""
    begin = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("busy", begin + dt.timedelta(minutes=i), {"a": "xyx"[i // 1500 % 3], "b": None if i % 2000 < 900 else "n"}) for i in range(4400)]
    rows += [("calm", begin, {"a": None, "b": "n"}), ("calm", begin + dt.timedelta(days=9), {"a": None, "b": "n"})]
    frame = spark.createDataFrame([(k, t, s["a"], s["b"]) for k, t, s in rows], "link string, at timestamp, a string, b string")
    check_versions(versions(frame, "link", "at", ["a", "b"]).collect(), rows, ["a", "b"])


@pytest.mark.parametrize("scale", SCALES)
def test_posting_changes(spark, scale):
    folder = data_dir(scale)
    posted = {(r["link"], r["fetch_start"]): r["job_date_posted"] for r in crawl.extract_posted_dates(spark, folder).collect()}
    criteria = {(r["link"], r["fetch_start"]): r for r in crawl.flatten_criteria_map(spark, folder).collect()}
    pages = pq.read_table(f"{folder}/detail_pages.parquet", columns=["link", "fetch_start", "html"]).to_pylist()
    fetched = {(p["link"], utc(p["fetch_start"])) for p in pages if p["html"] is not None}
    details = ["job_date_posted", *crawl.CRITERIA_KEYS]
    rows = []
    for (link, time), date in posted.items():
        if (link, utc(time)) in fetched:
            rows.append((link, utc(time), {"job_date_posted": date} | {k: criteria[link, time][k] for k in crawl.CRITERIA_KEYS}))
    check_versions(crawl.posting_changes(spark, folder).collect(), rows, details)


@pytest.mark.parametrize("scale", SCALES)
def test_fetch_backlog(spark, scale):
    folder = data_dir(scale)
    load = lambda name, *columns: pq.read_table(f"{folder}/{name}.parquet", columns=list(columns)).to_pylist()
    fetched = {(r["search_id"], r["page_url"]) for r in load("result_pages", "search_id", "page_url")}
    since = {r["search_id"]: r["search_dt"] for r in load("search_runs", "search_id", "search_dt")}
    requests = [tuple(r) for r in crawl.page_requests(spark, folder).collect()]
    expected = {("page", s, url, 1, utc(since[s])) for s, _, url in requests if (s, url) not in fetched}
    wanted = {(s, url) for s, _, url in requests}
    latest = {}
    for r in load("result_pages", "search_id", "page_url", "fetched_at"):
        page = r["search_id"], r["page_url"]
        latest[page] = max(latest.get(page, r["fetched_at"]), r["fetched_at"])
    known = {r["link"] for r in load("detail_pages", "link")}
    seen = defaultdict(set)
    for c in crawl.extract_job_cards(spark, folder).collect():
        page = c["search_id"], c["page_url"]
        if page in wanted and utc(latest[page]) == utc(c["fetched_at"]) and c["link"] and c["link"] not in known:
            seen[c["link"]].add((c["search_id"], utc(c["fetched_at"])))
    expected |= {("posting", None, link, len({s for s, _ in found}), min(t for _, t in found)) for link, found in seen.items()}
    got = [(r["kind"], r["search_id"], r["url"], r["searches"], utc(r["needed_since"])) for r in crawl.fetch_backlog(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_topics_are_read_back_in_order_and_without_gaps(spark, scale):
    folder = data_dir(scale)
    sent = api.route_to_topics(spark, folder).collect()
    got = api.topic_readback(spark, folder).collect()
    order = {r["request_id"]: r["received_at"] for r in pq.read_table(f"{folder}/api_requests.parquet", columns=["request_id", "received_at"]).to_pylist()}
    for topic in {r["topic"] for r in sent}:
        expected = [bytes(r["value"]) for r in sorted(sent, key=lambda r: (order[r["request_id"]], r["request_id"])) if r["topic"] == topic]
        found = sorted((r for r in got if r["topic"] == topic), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        assert [bytes(r["value"]) for r in found] == expected
        offsets = defaultdict(list)
        for r in found:
            offsets[r["partition"]].append(r["offset"])
        assert all(sorted(o) == list(range(len(o))) for o in offsets.values())
    assert len(got) == len(sent)


def test_whole_crawl_flow(spark):
    folder = data_dir("sf0.01")
    got = crawl.crawl_to_curated_tables(spark, folder).collect()
    jobs = crawl.job_rows(spark, folder).collect()
    values = lambda r, names: tuple(utc(r[n]) if isinstance(r[n], dt.datetime) else r[n] for n in names)
    same = ["search_id", "page_number", "job_id", "title", "company", "scrape_dt", "scrape_time"]
    assert Counter(values(r, [*same, "job_url", "job_location"]) for r in got) == Counter(values(r, [*same, "link", "location"]) for r in jobs if len(r["title"] or "") <= 255)
    assert all(r["keywords"] for r in got)
    assert {r["job_id"]: r["industries"] for r in got} == {r["job_id"]: (r["criteria"] or {}).get("industries") for r in jobs if len(r["title"] or "") <= 255}


def test_a_later_publish_goes_on_where_the_last_ended(spark, tmp_path):
    from jobtide.sources.topics import publish_files

    path = f"{tmp_path}/topics"
    batch = lambda rows: spark.createDataFrame([(t, None, v.encode(), i) for i, (t, v) in enumerate(rows)], "topic string, key binary, value binary, n int")
    stored = lambda: sorted(tuple(r) for r in spark.read.parquet(path).select("topic", "partition", "offset", "timestamp", "value").collect())
    publish_files(batch([("a", str(i)) for i in range(7)]), path, ["n"], partitions=3)
    first = stored()
    publish_files(batch([]), path, ["n"], partitions=3)
    publish_files(batch([("b", "x"), ("a", "7"), ("a", "8")]), path, ["n"], partitions=3)
    publish_files(batch([("a", "9")]), path, ["n"], partitions=3)
    after = stored()
    assert [r for r in after if r in first] == first
    offsets = Counter((r[0], r[1]) for r in after)
    assert {(r[0], r[1], r[2]) for r in after} == {(t, p, o) for (t, p), n in offsets.items() for o in range(n)}
    assert [r[4] for r in sorted(after, key=lambda r: (r[3], r[1], r[2])) if r[0] == "a"] == [str(i).encode() for i in range(10)]
