"""All conversations in these tests are made up, and damaged on purpose."""

import hashlib
import random
from functools import cache

import pytest

from jobtide.llm.conversation_repair import repair, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, mark string"
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain(rows):
    """The report on one conversation by trying all edits, with whole strings."""
    rows = sorted(
        ((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1], hashlib.md5(row[2].encode()).digest()),
    )
    faults, seen = [], set()
    for _, role, text in rows:
        core = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else None)
        seen.add((role, text))

    @cache
    def best(i, last, inserts):
        """Least cost, its least edits, and the repaired turns, from row i on."""
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        new = "assistant" if last == "u" else "user"
        if inserts < 3:
            cost, edits, turns = best(i, new[0], inserts + 1)
            found.append((cost + 2, "I" + edits, ((new, ""), *turns)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, edits, turns = best(i + 1, last, 0)
            found.append((cost + 3, "D" + edits, turns))
            if faults[i] not in ("blank", "duplicate"):
                for letter, to, price in (("K", role, 0), ("R", new, 2)):
                    if (last, to[:1]) in FOLLOWS:
                        cost, edits, turns = best(i + 1, to[:1], 0)
                        found.append((cost + price + (faults[i] == "truncated"), letter + edits, ((to, text), *turns)))
        return min(found, default=(10**9, "", ()))

    cost, edits, turns = best(0, "", 0)
    numbers = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        edits,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest(),
    )


def check(spark, conversations):
    rows = [(c, *row, "x") for c, turns in conversations.items() for row in turns]
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {c: plain(turns) for c, turns in conversations.items()}


def test_repairs_are_the_cheapest_and_least(spark):
    draw = random.Random(5)
    conversations = {}
    for c in range(400):
        turns = []
        for t in range(draw.randint(1, 9)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            text = draw.choice(["Yes.", "No!", "why", "so?", " ", "", None, f"Line {t}.", f"é{t} \n", f"{c}.{t}"])
            turns += [(draw.choice([t, t, t, t + 1, None]), role, text)] * draw.choice([1, 1, 1, 2, 3])
        conversations[c] = turns
    check(spark, conversations)


def test_a_conversation_may_span_partitions(spark):
    """One conversation has most turns, so its piece of each partition is solved apart."""
    draw = random.Random(6)
    long = [(t, draw.choice(["user", "assistant", "system"]), draw.choice([f"{t}.", f"{t}", ""])) for t in range(220)]
    conversations = {1: [(0, "user", "Hi.")], 2: long, 3: [(0, "system", "Be kind."), (1, "user", "Hi")], 9: long[:7]}
    check(spark, conversations)
    parts = repair(spark.createDataFrame([(2, *row, "x") for row in long], SCHEMA)).selectExpr("spark_partition_id() AS p").distinct()
    assert parts.count() > 3


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
