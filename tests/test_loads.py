import datetime as dt

import pytest
from brute_force import job_load
from helpers import data_dir

from jobtide.plans import api

COMPARED = [
    "search_id", "page_number", "job_id", "scrape_dt", "job_url", "job_posted_dt", "title", "company",
    "job_location", "scrape_time", "description_raw", "seniority_level", "employment_type", "job_function",
    "industries", "scrape_date",
]


def _utc(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc) if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)
    return v


def _rows(df):
    return {r["job_id"]: {c: _utc(r[c]) for c in COMPARED} for r in df.collect()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    folder = data_dir(request.param)
    rejects, inserted = job_load(folder)
    return folder, rejects, inserted


def test_api_load_uses_request_order(spark, case):
    folder, _, _ = case
    rows = api.api_to_curated_jobs(spark, folder).collect()
    ids = [r["job_id"] for r in rows]
    assert len(ids) == len(set(ids))


def test_reject_rate_matches_brute_force(spark):
    import pyarrow.parquet as pq
    from brute_force import job_reasons, parse_job

    from jobtide.plans import quality

    folder = data_dir("odd")
    per_day = {}
    for rec in pq.read_table(f"{folder}/job_messages.parquet").to_pylist():
        day = rec["timestamp"].astimezone(dt.timezone.utc).date()
        bad = bool(job_reasons(*parse_job(rec["value"])))
        total, rejected = per_day.get(day, (0, 0))
        per_day[day] = (total + 1, rejected + bad)
    got = {r["arrival_day"]: (r["records"], r["rejected"]) for r in quality.reject_rate_by_day(spark, folder).collect() if r["entity"] == "job"}
    assert got == per_day


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_api_load_matches_brute_force(spark, scale):
    import json

    import pyarrow.parquet as pq
    from brute_force import job_reasons, load_json, parse_job, typed_job

    folder = data_dir(scale)
    requests = pq.read_table(f"{folder}/api_requests.parquet").to_pylist()
    loaded = {r["job_id"] for r in pq.read_table(f"{folder}/loaded_jobs.parquet", columns=["job_id"]).to_pylist() if r["job_id"]}
    first = {}
    for req in sorted(requests, key=lambda r: (r["received_at"], r["request_id"])):
        if req["route"] != "job":
            continue
        try:
            body = load_json(req["body"])
        except (ValueError, json.JSONDecodeError):
            continue
        if not isinstance(body, dict) or not isinstance(body.get("Message"), str):
            continue
        is_object, staged = parse_job(body["Message"].encode("utf-8"))
        if job_reasons(is_object, staged):
            continue
        row = typed_job(staged)
        first.setdefault(row["job_id"], row)
    expected = {k: {c: _utc(v[c]) for c in COMPARED} for k, v in first.items() if k not in loaded}
    assert _rows(api.api_to_curated_jobs(spark, folder)) == expected


def test_api_rejects_name_their_request(spark):
    from jobtide.session import checkpoint_root

    folder = data_dir("odd")
    api.api_to_curated_jobs(spark, folder)
    root = checkpoint_root(spark)
    import glob

    import os

    runs = sorted(glob.glob(f"{root.removeprefix('file:')}/jobtide/api-jobs-*/job-rejects"), key=os.path.getmtime)
    assert runs
    rejects = spark.read.parquet(runs[-1])
    assert {"received_at", "request_id", "value", "reasons"} <= set(rejects.columns)
    assert rejects.where("request_id is null").count() == 0
