"""Moving files of stored tables, on any storage that Spark reaches.

Plain Parquet tables have no transactions. A change of several files is
therefore first written down as a list of moves. The list is what commits the
change: a run that stops before it exists has changed nothing, and one that
stops later is finished by the next. Files that are replaced move to a hidden
folder of the table, where Spark doesn't read them; nothing is deleted."""

from __future__ import annotations

import json
import uuid
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

#: The hidden folder of a table where its changes are kept.
CHANGES = "_changes"


@lru_cache(maxsize=1)
def _path_class(context: SparkContext):
    """To look a class up by name takes far longer than to use it, which counts
    with many files."""
    return context._jvm.org.apache.hadoop.fs.Path


@lru_cache(maxsize=16)
def _file_system(context: SparkContext, root: str):
    return _path_class(context)(root).getFileSystem(context._jsc.hadoopConfiguration())


def _at(spark: SparkSession, path: str):
    """The file system and the path object of a path or URI."""
    scheme, found, rest = path.partition("://")
    root = f"{scheme}://{rest.partition('/')[0]}/" if found else path.partition("/")[0] + "/"
    return _file_system(spark.sparkContext, root), _path_class(spark.sparkContext)(path)


def exists(spark: SparkSession, path: str) -> bool:
    files, where = _at(spark, path)
    return files.exists(where)


def move(spark: SparkSession, source: str, to: str) -> None:
    """Move a file or folder to a path that doesn't exist yet."""
    files, where = _at(spark, source)
    target = _path_class(spark.sparkContext)(to)
    if files.exists(target):
        raise FileExistsError(to)
    files.mkdirs(target.getParent())
    if not files.rename(where, target):
        raise OSError(f"{source} could not be moved to {to}")


def children(spark: SparkSession, folder: str, hidden: bool = False) -> list[str]:
    """Names of what a folder holds, in order; none if it doesn't exist."""
    files, where = _at(spark, folder)
    if not files.exists(where):
        return []
    names = sorted(status.getPath().getName() for status in files.listStatus(where))
    return [name for name in names if hidden or name[0] not in "_."]


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    files, where = _at(spark, path)
    out = files.create(where, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def new_change(table: str, name: str = "change") -> str:
    """A new hidden folder of a table for the files of one change."""
    return f"{table.rstrip('/')}/{CHANGES}/{name}-{uuid.uuid4().hex}"


def was_made(spark: SparkSession, table: str, name: str) -> bool:
    """Whether a change of this name was made."""
    folder = f"{table.rstrip('/')}/{CHANGES}"
    return any(exists(spark, f"{folder}/{change}/moved") for change in children(spark, folder) if change.rpartition("-")[0] == name)


def arrivals(spark: SparkSession, table: str, change: str) -> list[tuple[str, str]]:
    """The moves that bring a change's new files, in folders by partition, into
    the table."""
    hidden = change.removeprefix(f"{table.rstrip('/')}/")
    folders = children(spark, f"{change}/new")
    return [(f"{hidden}/new/{folder}/{file}", f"{folder}/{file}") for folder in folders for file in children(spark, f"{change}/new/{folder}")]


def commit_change(spark: SparkSession, table: str, change: str, moves: list[tuple[str, str]]) -> None:
    """Write down a change's moves, as (from, to) relative to the table, and make them."""
    _write_text(spark, f"{change}/moves.part", "\n".join(json.dumps(m) for m in moves))
    move(spark, f"{change}/moves.part", f"{change}/moves")
    finish_changes(spark, table)


def finish_changes(spark: SparkSession, table: str) -> None:
    """Finish each change of a table whose moves were written down but not all
    made. Changes without such a list never began and are left alone."""
    table = table.rstrip("/")
    for name in children(spark, f"{table}/{CHANGES}"):
        change = f"{table}/{CHANGES}/{name}"
        if not exists(spark, f"{change}/moves"):
            continue
        lines = spark.read.text(f"{change}/moves").collect()
        moves = [json.loads(line["value"]) for line in lines]
        folders = {source.rpartition("/")[0] for source, _ in moves}
        left = {f"{folder}/{file}" for folder in folders for file in children(spark, f"{table}/{folder}", hidden=True)}
        for source, to in moves:
            if source in left:
                move(spark, f"{table}/{source}", f"{table}/{to}")
        move(spark, f"{change}/moves", f"{change}/moved")
