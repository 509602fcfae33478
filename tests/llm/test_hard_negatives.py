import math

import numpy as np
import pytest

from jobtide.llm import hard_negatives as h

SCHEMA = "id long, label int, vector array<double>, score string, rank int"


def plain(rows, every, scale=256):
    """Anchors against all rows, one by one. rows: id to (label, vector)."""
    whole = {i: (l, [math.floor(scale * x) for x in v]) for i, (l, v) in rows.items()}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    out = set()
    for a in whole:
        if a % every:
            continue
        ranked = sorted((-score(a, b), b) for b in whole if b != a)
        same = [(-s, b) for s, b in ranked if whole[b][0] == whole[a][0]][:5]
        for p, positive in same:
            fit = [(-s, b) for s, b in ranked if whole[b][0] != whole[a][0] and 50 * p <= -100 * s <= 95 * p]
            out |= {(a, positive, k, b, p, s) for k, (s, b) in enumerate(fit[:3], start=1)}
    return out


def run(spark, rows, every=5, extra=()):
    frame = spark.createDataFrame([(i, l, v, "x", 1) for i, (l, v) in rows.items()] + [(*r, "x", 1) for r in extra], SCHEMA)
    got = [tuple(r) for r in h.hard_negatives(frame, every).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("block, members, stride", [(8192, 512, 512), (60, 3, 7)])
def test_same_as_comparing_with_every_row(spark, monkeypatch, block, members, stride):
    for name, value in {"BLOCK_ROWS": block, "MEMBERS": members, "STRIDE": stride, "PER_CENTRE": 9}.items():
        monkeypatch.setattr(h, name, value)
    draw = np.random.default_rng(3)
    towards = draw.normal(size=(6, 5))
    rows = {i: (int(draw.integers(0, 4)), [float(np.float32(x)) for x in draw.normal(size=5) * 0.2 + towards[i % 6] * 0.3]) for i in range(-20, 380)}
    # A group of copies, some of other labels, and vectors of length zero.
    rows |= {i: (i % 3, rows[5][1]) for i in range(400, 520)} | {i: (1, [0.0] * 5) for i in range(520, 530)}
    assert run(spark, rows) == plain(rows, 5)


def test_odd_rows(spark):
    rows = {0: (1, [0.5, 0.5]), 1: (1, [0.5, 0.25]), 2: (2, [0.5]), 3: (2, [0.25, 0.25, 0.5]), 4: (2, [])}
    out = [(5, None, [1.0, 1.0]), (6, 2, None), (7, 2, [None, 1.0]), (8, 2, [float("nan"), 1.0]), (9, 2, [float("inf"), 1.0]), (None, 2, [0.5, 0.5]), (1, 1, [0.5, 0.25])]
    assert run(spark, rows, extra=out) == plain(rows, 5) != set()
    assert run(spark, {}) == set()
    assert run(spark, {1: (1, [1.0])}) == set()
    assert run(spark, {5: (1, [1.0])}) == set()
