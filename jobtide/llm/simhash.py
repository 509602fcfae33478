"""Near-duplicates by SimHash.

Each document has a 64-bit fingerprint; documents whose fingerprints differ in
few bits are linked. Pairs are found without comparing all with all. If two
fingerprints differ in at most d bits, then of d + 2 parts of the bits two at
least are equal, so only fingerprints that share two parts meet. Among those,
tables of distances to fixed reference fingerprints (pivots) decide: by the
triangle inequality the distances to any pivot differ by at most d. What passes
all pivots is compared bit by bit."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.components import smallest_reachable
from jobtide.session import run_folder
from jobtide.sources.tables import read_table

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Seeds both shingle hashes and pivots.
SEED = 42
#: Reference fingerprints; the first one also orders each group.
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 16, dtype="u8")


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text: A-Z lower-cased, words joined by single spaces,
    and a bit set where more than half of the shingles' hashes have it. Fewer
    words than a shingle count as one; without words it is 0."""
    data = b" ".join(WORD.findall((text or "").encode().translate(LOWER)))
    if not data:
        return 0
    at = np.flatnonzero(np.frombuffer(data, "u1") == 32)
    begins, ends = [0, *(at + 1).tolist()], [*at.tolist(), len(data)]
    spans = zip(begins, ends[shingle - 1 :] or ends[-1:], strict=False)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(data[a:b], SEED) for a, b in spans], ">u8")
    set_bits = np.zeros(64, "i8")
    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        set_bits += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1).sum(0, dtype="i8")
    return int.from_bytes(np.packbits(set_bits * 2 > len(hashes)).tobytes())


def with_fingerprints(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id and fingerprint (a signed long of the same bits) of each document."""
    rows = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text.as_py(), shingle) for text in batch.column("text")], "u8")
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bits.view("i8"))], names=["id", "fingerprint"])

    return rows.mapInArrow(sign, "id long, fingerprint long")


def _masks(distance: int) -> list[int]:
    """For each choice of two of distance + 2 parts, the bits of these parts."""
    edges = np.linspace(0, 64, distance + 3).astype(int).tolist()
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(parts, 2)]


def _near(bits: np.ndarray, tables: np.ndarray, one: int, others: np.ndarray, distance: int) -> np.ndarray:
    """Those of others that are within distance of one."""
    for table in tables:
        others = others[np.abs(table[others] - table[one]) <= distance]
    return others[np.bitwise_count(bits[others] ^ bits[one]) <= distance]


def _links(bits: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected within one group: each member is
    compared with those not reached yet, so a group of near copies gives as
    many links as members, not as many as pairs."""
    tables = np.bitwise_count(bits ^ PIVOTS[:, None]).astype("i1")
    left = np.argsort(tables[0], kind="stable")
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            # Ordered by the first pivot's distance, candidates are a range.
            a, b = np.searchsorted(tables[0][left], [tables[0][one] - distance, tables[0][one] + distance + 1])
            found = _near(bits, tables[1:], one, left[a:b], distance)
            if len(found):
                left = left[~np.isin(left, found)]
                reached += found.tolist()
                for other in found:
                    yield int(bits[one].view("i8")), int(bits[other].view("i8"))


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between the distinct values of prints.fingerprint that
    connect all that are connected by steps of at most distance bits."""
    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m - (m >> 63 << 64)).alias("m")) for i, m in enumerate(_masks(distance))])
    keyed = prints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.xxhash64("mask.i", F.col("fingerprint").bitwiseAND(F.col("mask.m"))).alias("key")
    )
    keyed = keyed.repartition("key").sortWithinPartitions("key")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups(keys: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
            begins = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1 if len(keys) else 0))
            ends = np.append(begins[1:], len(keys))
            pair = begins[ends - begins == 2]
            near = np.bitwise_count(bits[pair] ^ bits[pair + 1]) <= distance
            for pivot in PIVOTS:
                gap = np.bitwise_count(bits[pair] ^ pivot).astype("i1") - np.bitwise_count(bits[pair + 1] ^ pivot).astype("i1")
                near &= np.abs(gap) <= distance
            found = [*zip(bits[pair[near]].view("i8").tolist(), bits[pair[near] + 1].view("i8").tolist(), strict=True)]
            for a, b in zip(begins[ends - begins > 2], ends[ends - begins > 2], strict=True):
                found += _links(bits[a:b], distance)
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

        keys, bits = np.zeros(0, "i8"), np.zeros(0, "u8")
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            held.append((batch.column("key").to_numpy(), batch.column("fingerprint").to_numpy().view("u8")))
            if held[-1][0][-1] == held[0][0][0]:
                continue  # one group so far
            keys, bits = (np.concatenate(x) for x in zip(*held, strict=True))
            done = int(np.searchsorted(keys, keys[-1]))
            held = [(keys[done:], bits[done:])]
            yield groups(keys[:done], bits[:done])
        if held:
            yield groups(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return keyed.select("key", "fingerprint").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, fingerprint (a signed long) and component_id, the
    smallest id that is reachable over links of at most distance bits.

    Texts without words, null ones too, all have fingerprint 0. Rows with a
    null id are linked as others are, but name no component unless all ids in
    it are null. Repeated rows stay. An empty table gives an empty result.

    Equal fingerprints are one node from the start, so exact copies add no
    links. Fingerprints are written to a run folder once; links and
    components are joined and grouped by Spark and never reach the driver."""
    spark = docs.sparkSession
    path = run_folder(spark, "fingerprints")
    with_fingerprints(docs, shingle, id_column, text_column).write.parquet(path)
    signed = spark.read.parquet(path)
    nodes = signed.groupBy("fingerprint").agg(F.min("id").alias("least"))
    reached = smallest_reachable(nodes.select(F.col("fingerprint").alias("node"), "least"), near_links(nodes, distance))
    return signed.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint").select(
        "id", "fingerprint", F.col("least").alias("component_id")
    )


def first_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of docs without near-duplicates: of each component the
    document with the smallest id stays, with all columns. Of rows that repeat
    its id one stays. Rows with a null id can't be named and all stay."""
    found = near_duplicates(docs, shingle, distance, id_column, text_column)
    stays = found.where("id = component_id").select(F.col("id").alias(id_column)).distinct()
    named = docs.where(docs[id_column].isNotNull()).join(stays, id_column, "left_semi").select(*docs.columns).dropDuplicates([id_column])
    return named.unionByName(docs.where(docs[id_column].isNull()))


def document_near_duplicates(spark: SparkSession, folder: str, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and component of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle, distance)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")
