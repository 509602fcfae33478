import datetime as dt

import pytest
from helpers import  spark_rows

from jobtide.operators import reports as ops


def _jobs(spark, rows):
    schema = "job_id string, scrape_dt timestamp, job_location string, scrape_time double, title string, company string, description_raw string"
    return spark.createDataFrame(rows, schema)


def test_daily_reports_on_small_rows(spark):
    ts = dt.datetime(2025, 3, 3, 23, 30, tzinfo=dt.timezone.utc)
    rows = [
        ("a", ts, "X", 1.0, None, None, None),
        ("a", ts, "X", 2.0, None, None, None),  # repeated row counts again
        (None, ts, "X", None, None, None, None),  # null id does not count
        ("b", None, None, 0.5, None, None, None),  # null day is a group
        (None, ts + dt.timedelta(hours=1), "x", None, None, None, None),  # next day, other case
    ]
    jobs = _jobs(spark, rows)
    metrics = {r["scrape_dt"]: (r["counts"], r["avg_scrape_time"]) for r in ops.daily_metrics(jobs).collect()}
    assert metrics == {dt.date(2025, 3, 3): (2, 1.5), None: (1, 0.5), dt.date(2025, 3, 4): (0, None)}
    locs = sorted(spark_rows(ops.daily_locations(jobs)), key=repr)
    assert len(locs) == 3
    ranked = ops.by_location(ops.daily_locations(jobs)).orderBy("rank").collect()
    assert [r["job_location"] for r in ranked] == [None, "x", "X"]
    assert [r["rank"] for r in ranked] == [1, 2, 3]


def test_on_day_is_equality_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = dt.datetime(2025, 3, 3, 1, 0, tzinfo=dt.timezone.utc)
        jobs = _jobs(spark, [("a", ts, "X", 1.0, None, None, None), ("b", ts + dt.timedelta(days=1), "X", 1.0, None, None, None)])
        assert [r["job_id"] for r in ops.on_day(jobs, dt.date(2025, 3, 3)).collect()] == ["a"]
        assert [r["scrape_dt"] for r in ops.daily_metrics(jobs).collect()].count(dt.date(2025, 3, 3)) == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_keyword_search_rules(spark):
    rows = [
        ("1", None, None, None, "Data ENGINEER", None, None),
        ("2", None, None, None, "data", "Engineering Co", None),
        ("3", None, None, None, "data", None, None),
        ("4", None, None, None, "data\nengineer", None, None),
    ]
    jobs = _jobs(spark, rows)
    hits = sorted(r["job_id"] for r in ops.keyword_search(jobs, ["DATA", "engineer"]).collect())
    assert hits == ["1", "2", "4"]
    assert ops.keyword_search(jobs, []).count() == 4
    across = ops.keyword_search(jobs, ["data\nengineering"]).count()
    assert across == 0


def test_rank_is_distributed_and_total(spark):
    df = spark.range(0, 5000).selectExpr("id", "cast(id % 37 as int) as k")
    from pyspark.sql import functions as F

    from jobtide.operators.ordering import with_rank

    ranked = with_rank(df, [F.col("k").desc(), F.col("id").asc()], partitions=6)
    got = {r["id"]: r["rank"] for r in ranked.collect()}
    expected = sorted(range(5000), key=lambda i: (-(i % 37), i))
    assert got == {i: n + 1 for n, i in enumerate(expected)}


def test_rank_without_exchange_reuse_uses_a_checkpoint(spark):
    from pyspark.sql import functions as F

    from jobtide.operators.ordering import with_rank

    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(0, 3000).selectExpr("id", "cast(id % 11 as int) as k")
        got = {r["id"]: r["rank"] for r in with_rank(df, [F.col("k").asc(), F.col("id").desc()], partitions=5).collect()}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    expected = sorted(range(3000), key=lambda i: (i % 11, -i))
    assert got == {i: n + 1 for n, i in enumerate(expected)}
