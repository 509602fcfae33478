"""Hard negatives: for an anchor and a row like it, the rows of other labels that
come close, but not too close.

Scores are inner products. Anchors that point the same way form a cluster. No
row scores higher with any of them than its length times the cosine of its angle
to the cluster's centre, less the cluster's own width. Rows are sorted by this
bound once per cluster, and every member walks down the shared list until what
it has found beats the bound of all that is left. The list is cut into blocks of
rows; what members find in each is put together at the end."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block, about, and members of a cluster that walk together.
BLOCK_ROWS, MEMBERS = 8192, 512
#: Anchors that the cluster centres are fitted to, at most, and anchors per centre.
FITTED, PER_CENTRE = 4096, 64
#: Rows that members look at between two looks at the bound.
STRIDE = 512
MEMBER = "array<struct<id: long, label: long, vector: array<float>, positives: array<struct<id: long, score: long>>>>"


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def _vectors(lists: pa.ListArray, scale: float) -> np.ndarray:
    """Whole components, each rounded down; shorter vectors end in zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.floor(out * scale)


def _centres(vectors: np.ndarray) -> np.ndarray:
    """Directions that the anchors gather round."""
    unit = _unit(vectors)
    centres = unit[:: PER_CENTRE]
    for _ in range(5):
        nearest = (unit @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([unit[nearest == k].sum(axis=0) for k in range(len(centres))]))
    return centres


def _padded(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


class _Rows:
    """Rows that came as one array."""

    def __init__(self, rows: pa.StructArray, scale: float):
        fields = dict(zip([f.name for f in rows.type], rows.flatten(), strict=True))
        self.ids, self.labels = (fields[n].to_numpy(zero_copy_only=False) for n in ("id", "label"))
        self.vectors = _vectors(fields["vector"], scale)
        self.positives = fields["positives"].to_pylist()


def _walk(rows: _Rows, members: _Rows, centre: np.ndarray, wanted: int, band: tuple[int, int] | None, stride: int) -> Iterator[tuple]:
    """What members find among rows: (member, positive, positive's score, row,
    score), the first wanted per member and positive.
    Without a band, rows of the member's own label; with one, rows of other
    labels between so many percent of each positive's score."""
    vectors, anchors = _padded(rows.vectors, members.vectors)
    centre = np.pad(centre, (0, vectors.shape[1] - len(centre)))
    angle = lambda m: np.arccos(np.clip(_unit(m) @ centre, -1, 1))
    length = np.linalg.norm(vectors, axis=1)
    bound = length * np.cos(np.maximum(angle(vectors) - angle(anchors).max() - 1e-6, 0))
    listed = np.argsort(-bound, kind="stable")
    reach, spare = np.linalg.norm(anchors, axis=1), 1e-6 * (1 + length.max())

    # Per member and positive: the least and greatest score that counts.
    positives = [[(None, None)]] * len(anchors) if band is None else [[(p["id"], p["score"]) for p in found] for found in members.positives]
    most = max(map(len, positives))
    low, high = np.full((len(anchors), most), np.inf), np.full((len(anchors), most), -np.inf)
    for i, found in enumerate(positives):
        for k, (_, score) in enumerate(found):
            low[i, k], high[i, k] = (-np.inf, np.inf) if band is None else (score * band[0] / 100, score * band[1] / 100)
    scores = np.full((len(anchors), len(vectors)), np.nan)
    best = np.full((len(anchors), most, wanted), -np.inf)
    active = np.arange(len(anchors))
    for begin in range(0, len(listed), stride):
        some = listed[begin : begin + stride]
        # No row from here on scores more with a member than this.
        left = reach[active] * (bound[some[0]] + spare)
        settled = (best[active, :, -1] > left[:, None]) | (low[active] > left[:, None])
        active = active[~settled.all(axis=1)]
        if not len(active):
            break
        found = anchors[active] @ vectors[some].T
        same = members.labels[active, None] == rows.labels[some]
        counts = same & (members.ids[active, None] != rows.ids[some]) if band is None else ~same
        found[~counts] = np.nan
        scores[np.ix_(active, some)] = found
        for k in range(most):
            fits = np.where((found >= low[active, k, None]) & (found <= high[active, k, None]), found, -np.inf)
            both = np.concatenate([best[active, k], fits], axis=1)
            best[active, k] = -np.sort(np.partition(-both, wanted - 1, axis=1)[:, :wanted], axis=1)
    for k in range(most):
        least = np.maximum(best[:, k, -1], low[:, k])[:, None]
        i, j = np.nonzero((scores >= least) & (scores <= high[:, k, None]))
        order = np.lexsort((rows.ids[j], -scores[i, j], i))
        i, j = i[order], j[order]
        first = np.arange(len(i)) - np.searchsorted(i, i) < wanted
        for i, j in zip(i[first], j[first], strict=True):
            yield int(members.ids[i]), *positives[i][k], int(rows.ids[j]), int(scores[i, j])


FOUND = pa.schema([(n, pa.int64()) for n in ("anchor_id", "positive_id", "positive_score", "id", "score")])


def _search(blocks: DataFrame, members: DataFrame, count: int, centres: np.ndarray, scale: float, wanted: int, band) -> DataFrame:
    """All members against all rows: each block once, then every group of members."""
    stride = STRIDE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = None
        for batch in batches:
            for i in range(batch.num_rows):
                cluster, packed = batch.column("cluster")[i].as_py(), _Rows(batch.column("rows")[i].values, scale)
                if cluster is None:
                    rows = packed
                    continue
                found = list(_walk(rows, packed, centres[cluster], wanted, band, stride))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)] or [[]] * 5, schema=FOUND)

    sent = members.select(F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block"), "cluster", "rows")
    both = blocks.select("block", F.lit(None).cast("int").alias("cluster"), "rows").unionByName(sent)
    found = both.repartition(count, "block").sortWithinPartitions("block", F.col("cluster").asc_nulls_first()).mapInArrow(
        run, "anchor_id long, positive_id long, positive_score long, id long, score long"
    )
    place = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= wanted)


def hard_negatives(
    rows: DataFrame, every: int, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95), scale: float = 256
) -> DataFrame:
    """Per anchor and positive the first negatives.

    rows: id, label, vector. Anchors are the rows whose id is divisible by every.
    Components are taken times scale and rounded down, so scores are whole
    numbers and don't depend on the order of summing (up to 2^53; beyond, they
    are rounded). Higher scores come first, then smaller ids. An anchor's
    positives are its first other rows of the same label; negatives are the
    first rows of other labels whose score lies between the band's percentages
    of the positive's.

    Rows with a null id, label, vector or component, or one that isn't finite,
    take no part. Of rows with the same id the least stays. Shorter vectors end
    in zeros. Anchors without positives or negatives give no rows, as does an
    empty table. Other columns are ignored.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Every anchor is held against all rows, in blocks. The driver
    gets up to FITTED anchors."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<float>")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", odd)
    )
    count = max(1, -(-rows.count() // BLOCK_ROWS))
    single = whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.label", "r.vector")
    packed = lambda of, **more: F.collect_list(F.struct("id", "label", "vector", of.alias("positives"))).cast(MEMBER).alias("rows")
    blocks = single.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("block")).agg(packed(F.lit(None))).checkpoint()
    anchors = blocks.select(F.explode("rows").alias("r")).select("r.id", "r.label", "r.vector").where(F.col("id") % every == 0)
    some = anchors.orderBy(F.xxhash64("id")).limit(FITTED).select("vector").toArrow().column("vector").combine_chunks()
    if not len(some):
        return anchors.selectExpr(*[f"id AS {n}" for n in ("anchor_id", "positive_id")], "1 AS rank", *[f"id AS {n}" for n in ("negative_id", "positive_score", "negative_score")])
    centres = _centres(_vectors(some, scale))

    def cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, near = _padded(_vectors(batch.column("vector"), scale), centres)
            yield batch.append_column("cluster", pa.array((vectors @ near.T).argmax(axis=1), pa.int32()))

    clustered = anchors.mapInArrow(cluster, "id long, label long, vector array<float>, cluster int")
    # Large clusters walk in groups, which share their list's order all the same.
    groups = F.broadcast(clustered.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / MEMBERS).alias("groups")))  # a row per centre
    clustered = clustered.join(groups, "cluster").withColumn("part", F.pmod(F.xxhash64("id"), F.col("groups"))).drop("groups").checkpoint()
    grouped = lambda members, of: members.groupBy("cluster", "part").agg(packed(of))
    liked = _search(blocks, grouped(clustered, F.lit(None)), count, centres, scale, positives, None)
    own = liked.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = _search(blocks, grouped(clustered.join(own, "id"), F.col("positives")), count, centres, scale, negatives, band)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
