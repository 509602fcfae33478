"""Texts that nearly are what they should be."""

import time

from jobtide.operators.envelope import unwrap_envelope
from jobtide.operators.extract import posted_date
from jobtide.operators.html import parse
from jobtide.operators.messages import is_one_object, parse_job_messages
from jobtide.sources.archive import archive_rows
from pyspark.sql import functions as F

WHOLE = ['{"job_id":"a"}', ' {} \n', '{"Message":"x"}', '{"a":{"b":[1]}}']
NOT = ['{"job_id":"a"}]x', '{"job_id":"a"} x', '{"a":1}{"b":2}', '{"a":1},', '{"a":1}]', "[1]", "1", "", "{", '{"a":[1}', None, '{"a":1}],[1']


def test_only_one_whole_object_counts(spark):
    frame = spark.createDataFrame([(t,) for t in WHOLE + NOT], "value string")
    got = {r["value"]: r["ok"] for r in frame.select("value", is_one_object(F.col("value")).alias("ok")).collect()}
    assert {t for t, ok in got.items() if ok} == set(WHOLE)
    parsed = parse_job_messages(frame, keep=["value"]).collect()
    assert [r["job_id"] for r in parsed if r["job_id"]] == ["a"]
    assert {r["value"] for r in parsed if r["is_object"]} == set(WHOLE)
    bodies = spark.createDataFrame([(1, '{"Message":"x"}]x'), (2, '{"Message":"x"}')], "request_id long, body string")
    assert {r["request_id"]: r["reason"] for r in unwrap_envelope(bodies).collect()} == {1: "invalid_body", 2: None}


def test_text_after_a_message_gives_no_archive_day(spark):
    good = '{"scrape_dt":"2024-01-01T00:00:00Z"}'
    topic = spark.createDataFrame([(i, v.encode()) for i, v in enumerate([good, f"{good} trailing", f"{good}]x"])], "offset long, value binary")
    rows = archive_rows(topic.selectExpr("0 AS partition", "offset", "current_timestamp() AS timestamp", "value"), "job", "scrape_dt").collect()
    assert [r["day"] is not None for r in sorted(rows, key=lambda r: r["offset"])] == [True, False, False]


def test_years_before_1000_keep_four_digits():
    page = '<script type="application/ld+json">{"datePosted": "0999-01-02T03:04:05"}</script>'
    assert posted_date(parse(page)) == "0999-01-02T03:04:05+00:00"


def test_end_tags_without_a_partner_take_no_time():
    begin = time.process_time()
    root = parse("<b>" * 50_000 + "</i>" * 50_000 + "x")
    assert time.process_time() - begin < 5
    assert root.text() == "x"
    assert [n.tag for n in parse("<a><b><i>x</b>y</a>z").iter()] == ["a", "b", "i"]
