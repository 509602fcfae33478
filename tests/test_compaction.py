import datetime as dt
import tempfile
from collections import Counter

import pytest

from jobtide.sources import files
from jobtide.sources.compaction import compact, compaction_report, day_sizes
from jobtide.sources.tables import read_curated
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("day", T.DateType())])
BUSY, QUIET = dt.date(2025, 3, 1), dt.date(2025, 3, 2)


def store(spark, batches):
    """A table as micro-batches leave it: a file per batch and day."""
    path = tempfile.mkdtemp(prefix="jobtide-compact-", dir="/tmp") + "/table"
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").partitionBy("day").parquet(path)
    return path


def rows_of(spark, path):
    return Counter(tuple(r) for r in read_curated(spark, path, SCHEMA).collect())


def batches():
    busy = [[(i * 10 + k, None if k == 3 else f"é{k}", BUSY) for k in range(10)] + [(1, "again", BUSY)] for i in range(7)]
    return busy + [[(5, "no day", None), (5, "no day", None)], [(None, "", None)], [(6, "x", None)]] + [[(7, "y", QUIET)]]


def names(spark, path):
    return {(d, f) for d in files.children(spark, path) for f in files.children(spark, f"{path}/{d}")}


def test_days_end_in_few_files_with_the_same_rows(spark):
    path = store(spark, batches())
    before = rows_of(spark, path)
    report = {r[0]: r[1:] for r in compaction_report(spark, path, SCHEMA, "day", max_rows=50).collect()}
    assert rows_of(spark, path) == before
    assert {d: r[:2] for d, r in report.items()} == {BUSY: (77, 7), None: (4, 3), QUIET: (1, 1)}
    # 77 rows need 2 files of 50.
    assert 2 <= report[BUSY][2] <= 4 and report[None][2] <= 2 and report[QUIET][2] == 1
    assert max(r["largest"] for r in day_sizes(read_curated(spark, path, SCHEMA), "day").collect()) <= 50
    stored = names(spark, path)
    compact(spark, path, SCHEMA, "day", max_rows=50)
    assert names(spark, path) == stored


@pytest.mark.parametrize("moves", [None, 0, 1, 5, 9])
def test_a_stopped_compaction_is_finished_by_the_next(spark, monkeypatch, moves):
    """Stops before the moves are written down (None), or after so many of them."""
    path = store(spark, batches())
    before = rows_of(spark, path)
    real, made = files.move, []

    def stopping(session, source, to):
        if source.endswith("moves.part"):
            if moves is None:
                raise InterruptedError
        elif len(made) == moves:
            raise InterruptedError
        else:
            made.append(source)
        real(session, source, to)

    monkeypatch.setattr(files, "move", stopping)
    with pytest.raises(InterruptedError):
        compact(spark, path, SCHEMA, "day", max_rows=50)
    monkeypatch.setattr(files, "move", real)
    compact(spark, path, SCHEMA, "day", max_rows=50)
    assert rows_of(spark, path) == before
    assert all(r["files"] <= 4 for r in day_sizes(read_curated(spark, path, SCHEMA), "day").collect())


def test_an_empty_table_stays_empty(spark):
    path = store(spark, [[]])
    assert compaction_report(spark, path, SCHEMA, "day").count() == 0
