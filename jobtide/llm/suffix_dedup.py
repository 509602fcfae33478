"""Exact substring deduplication with longest-previous-factor arrays.

Sorting all suffixes brings equal beginnings together. For a suffix, the nearest
ones before and after it in that order that come from an earlier document have
the longest beginning in common with it of all earlier ones. Where that is at
least the least length, the passage is a later copy and is removed; the first
one stays. Suffixes are sorted per anchor (see repeats), so each task sorts only
passages that can match."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.repeats import VALUES, Units, without_repeats
from jobtide.sources.tables import read_table

#: The least length of a repeated passage, in bytes.
LENGTH = 50

BYTES = Units(
    values=lambda text: VALUES[np.frombuffer(text, "u1")],
    cut=lambda text, begin, end: text[begin:end],
    kept=lambda text, stays: text if stays.all() else np.frombuffer(text, "u1")[stays].tobytes(),
    gram=24,
)


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the nearest one before with a smaller value, or -1.
    Places that haven't found theirs jump to where their candidate points."""
    at = np.arange(-1, len(values) - 1)
    open_ = np.arange(len(values))
    while len(open_ := open_[(at[open_] >= 0) & (values[at[open_]] >= values[open_])]):
        at[open_] = at[at[open_]]
    return at


def longest_previous(text: bytes, starts: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each of starts, the longest beginning (length at most) that it has
    in common with a start of smaller order. length bytes must follow every
    start. Suffixes are sorted and compared by eight bytes at a time."""
    eights = np.ndarray(len(text) + 1, ">u8", text + bytes(8), strides=(1,))
    # The last eight may reach back into the ones before.
    steps = [*range(0, length - 8, 8), length - 8]
    keys = [eights[starts + step].astype("u8") for step in steps]
    suffixes = np.lexsort(keys[::-1])
    values = order[suffixes]
    before = _previous_smaller(values)
    after = len(values) - 1 - _previous_smaller(values[::-1])[::-1]
    best = np.zeros(len(starts), "i8")
    for other in (before, after):
        mine = np.flatnonzero((other >= 0) & (other < len(values)))
        a, b = suffixes[mine], suffixes[other[mine]]
        common, same = np.full(len(mine), length), np.arange(len(mine))
        for step, key in zip(steps, keys, strict=True):
            apart = key[a[same]] ^ key[b[same]]
            ends = apart != 0
            # Equal bytes stand before the highest bit that differs.
            common[same[ends]] = step + sum((apart[ends] < np.uint64(1 << 8 * n)).astype("i8") for n in range(1, 8))
            same = same[~ends]
        best[a] = np.maximum(best[a], common)
    return best


def _earlier_copies(length: int):
    def find(texts: list[bytes], anchors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        sizes = np.array(list(map(len, texts)))
        begins = np.cumsum(sizes) - sizes
        windows = sizes - length + 1
        context = np.repeat(np.arange(len(texts)), windows)
        offset = np.arange(len(context)) - np.repeat(np.cumsum(windows) - windows, windows)
        found = longest_previous(b"".join(texts), begins[context] + offset, ids[context], length)
        bits = np.where(found >= length, np.uint64(1) << offset.astype("u8"), np.uint64(0))
        return np.bitwise_or.reduceat(bits, np.cumsum(windows) - windows)

    return find


def remove_copies(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts without the bytes of passages of length bytes or more that an
    earlier document holds: id, n_units (bytes), n_removed, n_spans and kept
    (bytes, which may not be whole characters). See without_repeats for odd rows."""
    return without_repeats(docs, BYTES, length, _earlier_copies(length), id_column, text_column)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages of LENGTH bytes."""
    left = remove_copies(read_table(spark, folder, "documents"))
    return left.select(F.col("id").alias("doc_id"), F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
