"""Connected components of a graph too large for one machine.

Links are turned step by step until every node points at the smallest node of
its component. A step joins each node's neighbours to the smallest of them,
first those above the node, then those below it; the number of steps grows with
the logarithm of the component's size, not with the length of its chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.session import checkpoint_root


def _to_smallest(links: DataFrame, above: bool) -> DataFrame:
    """links (a, b) with b < a. above: each node's larger neighbours are
    joined to the smallest of its neighbourhood; else its smaller ones and
    the node itself are."""
    if above:
        links = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = links.join(least, "a")
    if above:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    rest = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return rest.union(least.select("a", F.col("m").alias("b"))).distinct()


def smallest_reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """nodes (node, least) with least replaced by the smallest value of least
    in the node's component under links (a, b). Nodes without links keep
    theirs; nulls in least are passed over.

    Each step is cut off by a reliable checkpoint, so a lost executor costs
    one step at most."""
    checkpoint_root(nodes.sparkSession)  # sets a folder where the session has none
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        before, state = state, now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        now = _to_smallest(_to_smallest(now, True), False).checkpoint()
    rooted = nodes.join(now.withColumnRenamed("a", "node"), "node", "left").select(
        "node", "least", F.coalesce("b", "node").alias("root")
    )
    return rooted.join(rooted.groupBy("root").agg(F.min("least").alias("smallest")), "root").select(
        "node", F.col("smallest").alias("least")
    )
