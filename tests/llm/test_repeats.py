import re

import numpy as np
import pytest

from jobtide.llm import phrase_dedup, repeats, suffix_dedup
from jobtide.llm.phrase_dedup import remove_phrases
from jobtide.llm.suffix_dedup import remove_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def left_over(rows, length, join):
    """Units, removed units, runs of them and what is left, by looking at every window."""
    first, out = {}, []
    for i, units in sorted(rows, key=lambda r: r[0]):
        for k in range(len(units) - length + 1):
            first.setdefault(tuple(units[k : k + length]), i)
    for i, units in rows:
        gone = bytearray(len(units))
        for k in range(len(units) - length + 1):
            if first[tuple(units[k : k + length])] < i:
                gone[k : k + length] = b"\1" * length
        kept = join([u for u, g in zip(units, gone, strict=True) if not g])
        out.append((i, len(units), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept))
    return sorted(out)


@pytest.fixture
def rows(prose):
    shared, other = prose(1, 90), prose(2, 60)
    return [
        (5, f"{prose(3, 30)} {shared} {prose(4, 30)}"),
        (2, f"{prose(5, 10)} {shared} {other}"),
        (9, f"{shared[:200]}  {shared[200:]}\n{other} {shared}"),
        (7, "=" * 300),
        (8, "=" * 200 + "ü" * 40),
        (3, None),
        (4, ""),
        (9, f"{shared[:200]}  {shared[200:]}\n{other} {shared}"),
        *((i, f"{prose(i, 20)} {shared[:-50]}") for i in range(20, 60)),
    ]


@pytest.mark.parametrize("size", [2_000, 5_000_000])
def test_copies_and_phrases_match_brute_force(spark, documents, rows, monkeypatch, size):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", size)
    texts = [(i, text or "") for i, text in rows]
    got = remove_copies(documents(rows)).collect()
    assert sorted((*r[:4], bytes(r.kept)) for r in got) == left_over([(i, t.encode()) for i, t in texts], 50, bytes)
    got = remove_phrases(documents(rows)).collect()
    expected = left_over([(i, WORD.findall(t)) for i, t in texts], 50, lambda w: " ".join(w).encode())
    assert sorted((*r[:4], bytes(r.kept)) for r in got) == expected


def test_a_shared_passage_with_many_endings_is_dealt_out(documents, prose, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(repeats, "CROWDED", 30)
    shared = prose(1, 70)
    rows = [(i, f"{prose(i + 9, 12)} {shared} {prose(i + 999, 60)}") for i in range(300)]

    def bounded(find):
        def check(texts, anchors, ids):
            assert np.unique(anchors, return_counts=True)[1].max() <= 60
            return find(texts, anchors, ids)

        return check

    for units, finder, cut, join in (
        (suffix_dedup.BYTES, suffix_dedup._earlier_copies(50), str.encode, bytes),
        (phrase_dedup.WORDS, phrase_dedup._earlier_phrases(50), WORD.findall, lambda w: " ".join(w).encode()),
    ):
        got = repeats.without_repeats(documents(rows), units, 50, bounded(finder)).collect()
        assert sorted((*r[:4], bytes(r.kept)) for r in got) == left_over([(i, cut(t)) for i, t in rows], 50, join)


def test_an_empty_table_stays_empty(documents):
    assert remove_copies(documents([])).count() == remove_phrases(documents([])).count() == 0


def test_short_common_phrases_are_not_compared(documents, prose):
    def refuse(texts, anchors, ids):
        raise AssertionError(texts)

    rows = [(i, f"{prose(i, 12)} as well as the other {prose(i + 999, 12)}") for i in range(60)]
    got = repeats.without_repeats(documents(rows), suffix_dedup.BYTES, 50, refuse).collect()
    assert sorted((r.id, bytes(r.kept)) for r in got) == [(i, text.encode()) for i, text in rows]
