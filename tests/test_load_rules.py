"""Load rules on a small made-up topic."""

import datetime as dt
import json

from jobtide.operators.ingest import decoded_topic, job_candidates, new_rows, prepare_jobs, prepare_searches, search_candidates
from jobtide.schemas import TOPIC_SCHEMA

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
ID = "00000000-0000-4000-8000-0000000000{:02d}"


def job(n, **fields):
    # A made-up job message.
    message = {"job_id": ID.format(n), "search_id": ID.format(99), "page_number": 0, "scrape_dt": "2025-03-01T10:00:00+00:00",
               "title": "Engineer", "link": f"https://jobs.example.com/view/{n}", "scrape_time": "  1.23", "description": []}
    message.update(fields)
    return json.dumps(message)


def topic(spark, values):
    rows = [(None, None if v is None else v.encode(), "jobs", 0, i, T0 + dt.timedelta(seconds=i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def load(spark, values, loaded_ids=()):
    prepared = prepare_jobs(decoded_topic(topic(spark, values)), 7)
    loaded = spark.createDataFrame([(i,) for i in loaded_ids], "job_id string")
    inserted = {r["job_id"]: r for r in new_rows(job_candidates(prepared), loaded, "job_id").collect()}
    reasons = {r["offset"]: list(r["reasons"]) for r in prepared.collect()}
    return inserted, reasons


def test_load_rules(spark):
    values = [
        job(1, scrape_time="  1.23", job_date_posted=""),
        job(1, job_id=ID.format(1).upper(), scrape_time="  9.99"),  # same key again, later: ignored
        job(2, scrape_dt="2023-05-22T23:30:00-07:00"),  # lands on the UTC day after
        job(3, link="https://jobs.example.com/view/2"),  # same link, another id: its own row
        job(4, search_id=ID.format(77)),  # its search never arrived: loaded anyway
        job(5, job_id="N/A"),
        job(6, job_id=None),
        job(7, title="x" * 255),
        job(8, title="x" * 256),
        job(9, scrape_time="NaN"),
        job(10, page_number="25"),  # text page number: parsed as missing
        '{"job_id": "truncated',
        job(11, job_id="{" + ID.format(11) + "}"),
        job(12),  # already loaded
    ]
    inserted, reasons = load(spark, values, loaded_ids=[ID.format(12)])
    assert inserted[ID.format(1)]["scrape_time"] == 1.23 and inserted[ID.format(1)]["job_posted_dt"] is None
    assert inserted[ID.format(2)]["scrape_date"] == dt.date(2023, 5, 23)
    assert {ID.format(n) for n in (1, 2, 3, 4, 7, 10, 11)} == set(inserted)
    assert inserted[ID.format(10)]["page_number"] is None
    assert reasons[5] == ["invalid:job_id"] and reasons[6] == ["missing:job_id"]
    assert reasons[8] == ["too_long:title"] and reasons[9] == ["invalid:scrape_time"]
    assert reasons[11] == ["not_object"] and reasons[1] == [] and reasons[13] == []
    assert all(r["spark_epoch_id"] == 7 for r in inserted.values())


def test_search_rules(spark):
    def search(n, **params):
        # A made-up search message.
        url_params = {"keywords": "data", "location": "Here", "geoId": "100", "f_WT": "1"}
        url_params.update(params)
        return json.dumps({"search_id": ID.format(n), "search_dt": "2025-03-01T10:00:00Z", "url": "https://h/s?x=1", "url_params": url_params})

    values = [search(1), search(2, f_WT="1,2"), search(3, f_WT="40000"), search(4, geoId="10x"), search(5, geoId=""), search(1, keywords="other")]
    prepared = prepare_searches(decoded_topic(topic(spark, values)))
    reasons = {r["offset"]: list(r["reasons"]) for r in prepared.collect()}
    assert reasons == {0: [], 1: ["invalid:on_site_remote"], 2: ["invalid:on_site_remote"], 3: ["invalid:geo_id"], 4: ["invalid:geo_id"], 5: []}
    rows = search_candidates(prepared).collect()
    assert [(r["search_id"], r["keywords"], r["on_site_remote"]) for r in rows] == [(ID.format(1), "data", 1)]


def test_enforce_constraints_splits_every_record(spark):
    from jobtide.operators.messages import utf8_text
    from jobtide.operators.staging import staged_jobs_from_decoded
    from jobtide.operators.validate import enforce_constraints
    from pyspark.sql import functions as F

    values = [job(1), job(2, job_id="bad"), None]
    decoded = topic(spark, values).select("partition", "offset", utf8_text(F.col("value")).alias("value"))
    ok, bad = enforce_constraints(staged_jobs_from_decoded(decoded, 0, keep=["offset"]), "job")
    assert [r["offset"] for r in ok.collect()] == [0]
    assert sorted(r["offset"] for r in bad.collect()) == [1, 2]
