"""Checks on physical plans: the properties the jobs rely on at scale."""

import datetime as dt
import re

from helpers import data_dir

from jobtide.operators.ingest import decoded_topic, job_candidates, new_rows, prepare_jobs
from jobtide.operators.load import curated_keys
from jobtide.plans import crawl
from jobtide.sources.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")


def executed(df):
    """The final adaptive plan, after the rows were computed."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def planned(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_batch_key_check_does_not_shuffle_the_target(spark):
    folder = data_dir("sf0.01")
    candidates = job_candidates(prepare_jobs(decoded_topic(read_table(spark, folder, "job_messages")), 0))
    target = curated_keys(read_table(spark, folder, "loaded_jobs"), "job_id")
    plan = executed(new_rows(candidates, target, "job_id", broadcast=True))
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 2


def test_only_the_latest_fetches_are_parsed(spark):
    # Below each pass over HTML, a semi-join leaves out superseded fetches.
    plan = planned(crawl.job_rows(spark, data_dir("sf0.01")))
    assert re.findall("MapInArrow|LeftSemi", plan) == ["MapInArrow", "LeftSemi"] * 2
