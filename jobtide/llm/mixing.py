"""Mixing overlapping sources to target weights.

A document may belong to several sources, so how much of it serves which
source is a transport problem. Documents with the same memberships are summed
up into one node; a min-cost flow routes its words to the quotas of its
sources, where each further repetition of a node costs more than the one
before. Documents are then picked in a seeded order until each node's share of
the flow is used."""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.llm.words import word_count
from jobtide.session import run_folder
from jobtide.sources.tables import read_table

#: Source weights in order of name, repeating.
WEIGHTS = (5, 2, 1)
#: The mix's size as a percentage of all words, and how often a document may be taken.
PERCENT, REPEATS = 150, 2
#: Ranges of the seeded order that are summed up before single documents are looked at.
RANGES = 1024


def targets(sizes: dict, weights: dict, total: float, repeats: int = REPEATS) -> dict[object, float]:
    """Share total by weight; no source gets over repeats times its size, and
    what it can't take is shared by weight among the others."""
    open_, left, out = dict(weights), float(total), {}
    while open_:
        unit = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * unit > repeats * sizes[s]]
        if not full:
            return out | {s: w * unit for s, w in open_.items()}
        for s in full:
            out[s] = float(repeats * sizes[s])
            left -= out[s]
            del open_[s]
    return out


def route(supply: dict[tuple, int], quota: dict[object, int], repeats: int = REPEATS) -> dict[tuple, int]:
    """Words to take from each membership pattern so that quotas are met as
    far as possible at the least cost: the k-th repetition of a pattern's
    words costs k - 1 each.

    Successive cheapest paths; the graph has one node per pattern and source."""
    arcs: list[list] = []  # to, capacity left, cost; arc i ^ 1 is its reverse
    leaving: dict[object, list[int]] = {}

    def arc(a: object, b: object, capacity: int, cost: int) -> None:
        for x, y, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            leaving.setdefault(x, []).append(len(arcs))
            arcs.append([y, room, price])

    start, end = ("start",), ("end",)
    for pattern, size in supply.items():
        for k in range(repeats):
            arc(start, ("pattern", pattern), size, k)
        for source in pattern:
            arc(("pattern", pattern), ("source", source), repeats * size, 0)
    for source, words in quota.items():
        arc(("source", source), end, words, 0)
    while True:
        cost, by, queue = {start: 0}, {}, deque([start])
        while queue:
            node = queue.popleft()
            for i in leaving.get(node, ()):
                to, room, price = arcs[i]
                if room > 0 and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], by[to] = cost[node] + price, i
                    queue.append(to)
        if end not in by:
            break
        path, node = [], end
        while node != start:
            path.append(by[node])
            node = arcs[by[node] ^ 1][0]
        flow = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= flow
            arcs[i ^ 1][1] += flow
    taken = dict.fromkeys(supply, 0)
    for i in leaving.get(start, ()):
        taken[arcs[i][0][1]] += arcs[i ^ 1][1]
    return taken


def mix(docs: DataFrame, sources: str = "source", text: str = "text", key: str = "doc_id", seed: int = 7, keep: list[str] | None = None) -> DataFrame:
    """docs as a struct column doc (the columns keep, or all) with size (its
    words), source_size and target (of its source; of several, their sums) and
    copies: how often the mix takes the document, 0 to REPEATS.

    sources names a string column, or an array of strings where documents
    belong to several sources; null is a source of its own, last in order.
    A source's taken words differ from its target by half a document about,
    since documents are taken whole. The choice depends on key and seed alone,
    so reruns agree and rows with equal keys are taken alike. A null or empty
    text has size 0. An empty table gives an empty result.

    The driver gets one row per membership pattern. Documents are ordered by a
    hash, summed up in ranges of it per pattern, and only the range in which a
    pattern's share ends is looked at row by row, so a source with a third of
    all rows doesn't meet in one task."""
    spark = docs.sparkSession
    names = docs[sources] if docs.schema[sources].dataType.typeName() == "array" else F.array(docs[sources])
    names = F.array_sort(F.array_distinct(names))
    doc = F.struct(*[docs[c] for c in keep]) if keep else F.struct("*")
    pattern = F.to_json(F.struct(names.alias("s")))
    draw = F.xxhash64(docs[key].cast("string"), F.lit(seed))
    path = run_folder(spark, "mixing")
    docs.select(names.alias("names"), pattern.alias("pattern"), draw.alias("draw"), word_count(docs[text]).alias("size")).write.parquet(path)
    sized = spark.read.parquet(path).withColumn("range", F.shiftright("draw", 64 - RANGES.bit_length() + 1))
    rows = sized.groupBy("pattern").agg(F.first("names").alias("names"), F.sum("size").alias("size")).collect()
    supply = {tuple(r.names): int(r.size) for r in rows}
    sizes: dict = {}
    for members, size in supply.items():
        for source in members:
            sizes[source] = sizes.get(source, 0) + size
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    goal = targets(sizes, {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(ordered)}, sum(supply.values()) * PERCENT / 100)
    taken = route(supply, {s: round(words) for s, words in goal.items()})
    plan = spark.createDataFrame(
        [
            (r.pattern, sum(sizes[s] for s in r.names), float(sum(goal[s] for s in r.names)), *(divmod(taken[tuple(r.names)], int(r.size)) if r.size else (0, 0)))
            for r in rows
        ],
        "pattern string, source_size long, target double, whole int, rest long",
    )
    ranges = sized.groupBy("pattern", "range").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("pattern").orderBy("range"))
    edge = (
        ranges.select("pattern", "range", "words", upto.alias("upto"))
        .join(plan.where("rest > 0"), "pattern")
        .where("upto - words < rest and rest <= upto")
        .select("pattern", "range", (F.col("rest") - F.col("upto") + F.col("words")).alias("room"))
    )
    within = F.sum("size").over(Window.partitionBy("pattern", "range").orderBy("draw"))
    last = (
        sized.join(edge, ["pattern", "range"])
        .select("pattern", "range", "draw", "room", (within - F.col("size") / 2).alias("middle"))
        .groupBy("pattern", "range")
        # Without a document that fits, the order ends before the range.
        .agg(F.max(F.when(F.col("middle") <= F.col("room"), F.col("draw"))).alias("last"))
        .select("pattern", F.coalesce("last", F.shiftleft("range", 64 - RANGES.bit_length() + 1) - 1).alias("last"))
    )
    plan = plan.join(last, "pattern", "left").collect()
    plan = spark.createDataFrame(plan, "pattern string, source_size long, target double, whole int, rest long, last long")
    chosen = docs.select(doc.alias("doc"), pattern.alias("pattern"), draw.alias("draw"), word_count(docs[text]).alias("size")).join(plan, "pattern")
    extra = F.coalesce(F.col("draw") <= F.col("last"), F.lit(False)).cast("int")
    return chosen.select("doc", "size", "source_size", "target", (F.col("whole") + extra).alias("copies"))


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of docs as often as it is taken."""
    rows = mix(docs).where("copies > 0")
    return rows.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document."""
    chosen = mix(read_table(spark, folder, "documents"), keep=["doc_id"])
    return chosen.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
