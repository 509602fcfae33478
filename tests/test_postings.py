import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from brute_force import job_load
from helpers import data_dir
from jobtide.plans import quality


def utc(v):
    return v.replace(tzinfo=v.tzinfo or dt.timezone.utc).astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v


def loaded(folder):
    return [{k: utc(v) for k, v in r.items()} for r in pq.read_table(f"{folder}/loaded_jobs.parquet").to_pylist()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_finds_what_differs(spark, scale):
    folder = data_dir(scale)
    held = defaultdict(list)
    for row in loaded(folder):
        held[row["job_id"]].append(row)
    missing = set(job_load(folder)[1])
    got = {r["job_id"]: r for r in quality.audit_curated_jobs(spark, folder).collect()}
    assert {k for k, r in got.items() if r["copies"] == 0} == missing
    for key, row in got.items():
        assert row["copies"] == len(held[key]) and (row["copies"] != 1 or row["differs"])
        assert row["differs"] == sorted(row["differs"]) and "spark_epoch_id" not in row["differs"]
        if row["copies"] > 1 and len({repr({c: v for c, v in h.items() if c != "spark_epoch_id"}) for h in held[key]}) > 1:
            assert row["differs"]
    assert Counter(r["copies"] for r in got.values())[0] == len(missing)
