"""Repairing conversations that lost, doubled or damaged turns.

A whole conversation is an optional system turn and then pairs of user and
assistant turns, or nothing. The cheapest edits that make it so are found over
four states: nothing yet, and after a system, a user or an assistant turn. Costs
from the front and from the back meet in the middle of a conversation; the state
where they are least is fixed, and each half is solved likewise (Hirschberg's
divide and conquer), so no more than four costs per direction are ever kept.

Among equal costs the edits' letters come least in ASCII order. They are settled
where the halves meet: after as many turns, no string of edits begins another,
so the order of what leads to a state is a mere rank.

Long conversations are cut where Spark's sorted partitions end. Each piece is
first summed up as costs between its end states, and the same search over these
sums fixes the states at the cuts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.session import checkpoint_root

SPACES = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: States: nothing yet, after system, after user, after assistant.
STATES = range(4)
#: The state that each role leads to, by state and the role's first letter.
TAKES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The role that may come next, and the state that it leads to.
NEXT = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}
#: Turns to insert after the last one, by its state.
MISSING = {0: 0, 1: 2, 2: 1, 3: 0}
GOOD, CUT, LOST = range(3)


class Way(NamedTuple):
    """One way from a state to another. Of equal costs, the least order wins."""

    cost: int
    order: str | int
    to: int


#: The best ways from each state.
Step = tuple[tuple[Way, ...], ...]


@lru_cache(maxsize=10_000)
def turn_step(initial: str, fault: int, copies: int) -> Step:
    """What may be done at a turn: up to two inserts before it is kept or gets
    another role, or its deletion. All further copies of it are deleted."""
    rest = copies - 1
    ways = []
    for state in STATES:
        found = [Way(DELETE, "D", state)]
        for inserts in range(3 if fault != LOST else 0):
            cost, letters = inserts * INSERT + (fault == CUT) * TRUNCATED, "I" * inserts
            if (state_then := inserted(state, inserts)[1], initial) in TAKES:
                found.append(Way(cost + KEEP, letters + "K", TAKES[state_then, initial]))
            found.append(Way(cost + REROLE, letters + "R", NEXT[state_then][1]))
        best = {way.to: way for way in sorted(found, reverse=True)}
        ways.append(tuple(Way(w.cost + rest * DELETE, w.order + "D" * rest, w.to) for w in best.values()))
    return tuple(ways)


def inserted(state: int, turns: int) -> tuple[list[str], int]:
    """The roles of so many inserted turns, and the state after them."""
    roles = []
    for _ in range(turns):
        role, state = NEXT[state]
        roles.append(role)
    return roles, state


Front = dict[int, tuple[int, int]]


def forward(front: Front, step: Step) -> Front:
    """front: per state that can be reached, the least cost and the rank of the
    edits that lead there. The same after one more step."""
    best: dict[int, tuple] = {}
    for state, (cost, rank) in front.items():
        for way in step[state]:
            found = cost + way.cost, rank, way.order
            if way.to not in best or found < best[way.to]:
                best[way.to] = found
    ranks = {key: i for i, key in enumerate(sorted(found[1:] for found in best.values()))}
    return {state: (found[0], ranks[found[1:]]) for state, found in best.items()}


def backward(costs: dict[int, int], step: Step) -> dict[int, int]:
    """Per state, the least cost to the end, one more step from it."""
    out = {}
    for state in STATES:
        if found := [way.cost + costs[way.to] for way in step[state] if way.to in costs]:
            out[state] = min(found)
    return out


def crossings(steps: Sequence[Step], begin: int, end: int) -> list[int]:
    """The state after each step on the best way from begin to end."""
    out, halves = [], [(0, len(steps), begin, end)]
    while halves:
        low, high, begin, end = halves.pop()
        if high - low < 2:
            out.extend([end] * (high - low))
            continue
        middle = (low + high) // 2
        front: Front = {begin: (0, 0)}
        for i in range(low, middle):
            front = forward(front, steps[i])
        costs = {end: 0}
        for i in range(high - 1, middle - 1, -1):
            costs = backward(costs, steps[i])
        crossing = min((front[s][0] + costs[s], front[s][1], s) for s in front if s in costs)[2]
        halves += [(middle, high, crossing, end), (low, middle, begin, crossing)]
    return out


def best_end(steps: Sequence[Step]) -> int:
    """The state after the last turn of a whole conversation's best repair."""
    front = reduce(forward, steps, {0: (0, 0)})
    return min((cost + MISSING[s] * INSERT, rank, s) for s, (cost, rank) in front.items())[2]


def summed(steps: Sequence[Step]) -> Step:
    """Many steps as one."""
    fronts = [reduce(forward, steps, {state: (0, 0)}) for state in STATES]
    return tuple(tuple(Way(cost, rank, to) for to, (cost, rank) in front.items()) for front in fronts)


def _classed(turns: DataFrame) -> DataFrame:
    """Turns without their texts: mark stands for the text, fault and copies say
    what is wrong. Equal turns are one row before anything is sorted."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    last = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    slim = turns.select("conv_id", "turn", role.alias("role"), F.unhex(F.md5(text)).alias("mark"), last.alias("last"))
    equal = slim.groupBy("conv_id", "turn", "role", "mark", "last").agg(F.count(F.lit(1)).alias("copies"))
    place = F.struct(F.col("turn").isNotNull(), "turn")
    first = equal.withColumn("first", F.expr("min(struct(turn is not null, turn)) over (partition by conv_id, role, mark)") == place)
    kind = (
        F.when(F.col("last") == "", F.lit("blank")).when(~F.col("first"), F.lit("duplicate")).when(~F.col("last").isin(".", "!", "?"), F.lit("truncated"))
    )
    return first.select("conv_id", "turn", "role", "mark", "copies", kind.alias("fault"))


def _step(row: dict) -> Step:
    fault = {None: GOOD, "truncated": CUT}.get(row["fault"], LOST)
    return turn_step(row["role"][:1], fault, row["copies"])


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last conversation of a partition, which others may share."""
    found = []
    for conversation, rows in _by_conversation(batches):
        steps = [_step(row) for row in rows]
        found[1:] = [(conversation, steps)]
    rows = [
        {"part": TaskContext.get().partitionId(), "conv_id": c, "ways": [[[w.cost, w.order, w.to] for w in ways] for ways in summed(steps)]}
        for c, steps in found
    ]
    yield pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), ("conv_id", pa.int64()), ("ways", pa.list_(pa.list_(pa.list_(pa.int64()))))]))


EDITS = pa.schema(
    [("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("mark", pa.binary()), ("copies", pa.int64()), ("fault", pa.string()),
     ("edits", pa.string()), ("before", pa.list_(pa.string())), ("new_role", pa.string()), ("after", pa.list_(pa.string()))]
)


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation whole.

    turns: conv_id, turn, role and text. Turns are in order of turn, null first,
    then role and the text's hash. Keeping a turn costs 0, giving it another
    role 2, deleting it 3, inserting an empty user or assistant turn 2, and a
    truncated text that stays 1. Blank turns and repetitions must go.

    Returns a row for each different turn: conv_id, turn, role, mark (MD5 of its
    text), copies; fault: blank, duplicate, truncated or null; edits: a letter
    each for inserts before the turn (I), what becomes of it (K, R or D), its
    further copies (D), and inserts after the last one; before and after: the
    roles of inserted turns; new_role: the role of a turn that stays.

    A null role or text counts as one space, and other columns are ignored. An
    empty table gives an empty one. The driver gets two sums per partition."""
    spark = turns.sparkSession
    checkpoint_root(spark)
    order = ["conv_id", "turn", "role", "mark"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries are drawn anew each time, so the sorted pieces are kept.
    pieces = _classed(turns).repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint()
    shared: dict[int, list] = {}
    for row in sorted(pieces.mapInArrow(_sums, "part int, conv_id long, ways array<array<array<long>>>").collect(), key=lambda r: r["part"]):
        step = tuple(tuple(Way(*way) for way in ways) for ways in row["ways"])
        shared.setdefault(row["conv_id"], []).append((row["part"], step))
    ends = {}
    for conversation, found in shared.items():
        if len(found) > 1:
            steps, state = [step for _, step in found], 0
            states = crossings(steps, 0, best_end(steps))
            for i, ((part, _), end) in enumerate(zip(found, states, strict=True), start=1):
                ends[part, conversation] = state, end, i == len(found)
                state = end

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, out = TaskContext.get().partitionId(), []
        for conversation, rows in _by_conversation(batches):
            rows = list(rows)
            steps = [_step(row) for row in rows]
            state, end, closes = ends.get((part, conversation)) or (0, best_end(steps), True)
            for i, (row, step, to) in enumerate(zip(rows, steps, crossings(steps, state, end), strict=True), start=1):
                edits = min(way for way in step[state] if way.to == to).order
                before, _ = inserted(state, len(edits) - len(edits.lstrip("I")))
                kept = edits.lstrip("I")[0]
                after = inserted(to, MISSING[to])[0] if closes and i == len(rows) else []
                new_role = {"K": row["role"], "R": {2: "user", 3: "assistant"}.get(to)}.get(kept)
                out.append(row | {"edits": edits + "I" * len(after), "before": before, "new_role": new_role, "after": after})
                state = to
                if len(out) == 10_000:
                    yield pa.RecordBatch.from_pylist(out, EDITS)
                    out = []
        yield pa.RecordBatch.from_pylist(out, EDITS)

    return pieces.mapInArrow(
        edit,
        "conv_id long, turn long, role string, mark binary, copies long, fault string, edits string, before array<string>, new_role string, after array<string>",
    )


FIELDS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
REPORT = pa.schema([("conv_id", pa.int64()), *[(f, pa.int64()) for f in FIELDS], ("audit", pa.string()), ("repaired_sha256", pa.string())])
COSTS = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}


class _Repaired:
    """One conversation's report, turn by turn."""

    def __init__(self, conversation: int):
        self.row = dict.fromkeys(FIELDS, 0) | {"conv_id": conversation}
        self.audit: list[str] = []
        self.digest, self.begun = hashlib.sha256(), False
        self.turns: list[int] = []  # first, last, and how many
        self.initial: str | None = None

    def _add(self, role: str, text: str) -> None:
        self.digest.update(("\n" * self.begun + f"{role}:{text}").encode("utf-8", "surrogatepass"))
        self.begun = True

    def add(self, turn: dict, text: str) -> None:
        row, copies, initial = self.row, turn["copies"], turn["role"][:1]
        if turn["turn"] is not None and (not self.turns or self.turns[1] != turn["turn"]):
            self.turns = [self.turns[0] if self.turns else turn["turn"], turn["turn"], self.turns[2] + 1 if self.turns else 1]
        if turn["fault"]:
            row[turn["fault"]] += 1
        row["blank" if turn["fault"] == "blank" else "duplicate"] += copies - 1
        if self.initial is not None:
            row["illegal"] += self.initial + initial not in ("su", "ua", "au")
        row["illegal"] += copies - 1
        self.initial = initial
        self.audit.append(turn["edits"])
        row["cost"] += sum(cost * turn["edits"].count(letter) for letter, cost in COSTS.items())
        row["cost"] += TRUNCATED * (turn["fault"] == "truncated" and turn["new_role"] is not None)
        for role in turn["before"]:
            self._add(role, "")
        if turn["new_role"] is not None:
            self._add(turn["new_role"], text)
        for role in turn["after"]:
            self._add(role, "")

    def result(self) -> dict:
        gaps = self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0
        return self.row | {"gaps": gaps, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done, now, turn = [], None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["edits"] is not None:
                turn = row  # its text follows
            elif turn is not None:
                if now is None or now.row["conv_id"] != turn["conv_id"]:
                    done += [now.result()] if now else []
                    now = _Repaired(turn["conv_id"])
                now.add(turn, row["text"])
                turn = None
        yield pa.RecordBatch.from_pylist(done, REPORT)
        done = []
    yield pa.RecordBatch.from_pylist([now.result()] if now else [], REPORT)


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: gaps in its turn numbers, blank, duplicate and truncated
    turns, illegal neighbours, the cost of its repair, all edits in order, and a
    checksum of the repaired turns. Turns as repair takes them.

    A checksum is made from front to back, so one task reads a conversation's
    texts; it keeps none of them."""
    order = ["conv_id", "turn", "role", "mark"]
    text = F.coalesce("text", F.lit(" "))
    texts = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.unhex(F.md5(text)).alias("mark"), text.alias("text"))
    both = repair(turns).unionByName(texts, allowMissingColumns=True)
    sorted_rows = both.repartition("conv_id").sortWithinPartitions(*order, F.col("edits").isNull())
    return sorted_rows.mapInArrow(
        _report,
        "conv_id long, " + ", ".join(f"{f} long" for f in FIELDS) + ", audit string, repaired_sha256 string",
    )
