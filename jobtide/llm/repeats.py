"""Passages that an earlier document holds too, found exactly over any corpus.

A passage repeats if a window of so many units (bytes or words) also starts in a
document with a smaller id. Comparing every window would shuffle the corpus many
times over. Instead each window is filed under its least short hash, its anchor;
neighbouring windows mostly share one, and their joint text is a context. Equal
windows have equal anchors, so whatever repeats meets under one anchor.

1. Documents are grouped into blocks. Each block sends every different context
   once, as hashes: a passage in a third of all documents is one entry a block.
2. Per anchor, all but the earliest copy of a context repeat as a whole. Where
   different contexts share an anchor, their earliest copies are asked for.
3. Blocks send the text of those, and a finder compares them window by window.
4. Blocks apply both answers to their documents.

Where many documents share a passage but go on differently, its last anchors gather
a context from each. The texts of such crowded anchors would burden one finder, so
their windows are sent one by one under their own hashes: what doesn't recur stays
alone, and what does is one entry a block.

Only hashes, answers and disputed contexts travel; texts are shuffled once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text per block. A task holds one block, or the contexts of one bucket, at some
#: fifty bytes of memory per byte. There are as many buckets as blocks, so with
#: larger executors and corpora larger blocks mean fewer and longer messages.
BLOCK_BYTES = 5_000_000
#: Different contexts up to which an anchor's texts are compared together.
CROWDED = 1_000
#: Bytes kept of an anchor's and a context's hash, besides the bucket.
ANCHOR_BYTES, CONTEXT_BYTES = 4, 6

_random = np.random.default_rng(50)
VALUES = _random.integers(0, 2**64, 256, dtype="u8")
STEP = int(_random.integers(0, 2**62)) * 4 + 3
UNSTEP = pow(STEP, -1, 2**64)


@cache
def _powers(size: int, base: int) -> np.ndarray:
    factors = np.full(size + 1, base, "u8")
    factors[0] = 1
    return factors.cumprod(dtype="u8")


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(29))


class _Sums:
    """Running sums of values, from which the hash of any span follows."""

    def __init__(self, values: np.ndarray):
        size = 1 << int(len(values)).bit_length()
        self.sums, self.back = np.zeros(len(values) + 1, "u8"), _powers(size, UNSTEP)
        np.cumsum(values * _powers(size, STEP)[: len(values)], out=self.sums[1:])

    def spans(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[begins]) * self.back[begins] + (ends - begins).astype("u8"))

    def grams(self, size: int) -> np.ndarray:
        """Hashes of all spans of one size. Their highest bits are mixed best."""
        hashes = self.sums[size:] - self.sums[:-size]
        hashes *= self.back[: len(hashes)]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        return hashes


def span_hashes(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of values, the same wherever it stands."""
    return _Sums(values).spans(begins, ends)


@dataclass(frozen=True)
class Units:
    """What windows consist of. values: a hash per unit of a text; cut: the
    text from one unit to another; kept: the text of the units left; gram: units
    per anchor hash, so many that different passages rarely share one by chance."""

    values: Callable[[bytes], np.ndarray]
    cut: Callable[[bytes, int, int], bytes]
    kept: Callable[[bytes, np.ndarray], bytes]
    gram: int


#: Given contexts, their anchors and their documents, returns per context the
#: windows that a context of the same anchor and an earlier document holds, as bits.
Finder = Callable[[list[bytes], np.ndarray, np.ndarray], np.ndarray]


def _slide(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every width values in a row."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return values if done == width else np.minimum(values[: len(values) - width + done], values[width - done :])


@cache
def _places(size: int) -> np.ndarray:
    return np.arange(size, dtype="u8") & np.uint64(63)


def contexts(values: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """anchor, hash, first window and number of windows of each context."""
    if len(values) < window:
        return tuple(np.zeros(0, t) for t in ("u8", "u8", "i8", "i8"))
    sums, gram = _Sums(values), min(gram, -(-2 * window // 3))
    hashes = sums.grams(gram)
    # The place modulo 64 stands in the lowest bits, to tell which one was least.
    hashes &= ~np.uint64(63)
    hashes |= _places(1 << len(hashes).bit_length())[: len(hashes)]
    least = _slide(hashes, window - gram + 1)
    edges = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1, [len(least)]])
    first, count = edges[:-1], edges[1:] - edges[:-1]
    return _mixed(least[first] & ~np.uint64(63)) & ~np.uint64(63), sums.spans(first, edges[1:] + window - 1), first, count


def _pack(values: np.ndarray, width: int) -> bytes:
    return values.astype("<u8").view("u1").reshape(-1, 8)[:, :width].tobytes()


def _unpack(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), "u1")
    out[:, :width] = np.frombuffer(data, "u1").reshape(-1, width)
    return out.view("<u8").ravel()


def _shared(keys: np.ndarray) -> np.ndarray:
    """Where keys stand that occur more than once, in order of the keys."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    return order[same[1:] | same[:-1]]


def _parts(ends: np.ndarray) -> Iterable[tuple[int, slice]]:
    return ((b, slice(*ends[b : b + 2])) for b in np.flatnonzero(np.diff(ends)).tolist())


@dataclass(frozen=True)
class _Windows:
    """The windows of some contexts, in order: the context and offset of each,
    the number of its text, and whether the block has it in an earlier document.
    Then, per different text: hash, earliest document, text, and where buckets end."""

    context: np.ndarray
    offset: np.ndarray
    number: np.ndarray
    later: np.ndarray
    anchor: np.ndarray
    id: np.ndarray
    texts: list[bytes]
    ends: np.ndarray


class _Block:
    """The documents of a block by id, and their contexts. Different contexts are
    numbered by bucket and hash, so every reading numbers them alike."""

    def __init__(self, table: pa.Table, units: Units, window: int, buckets: int):
        ids = table.column("id").combine_chunks().fill_null(-(2**63)).to_numpy()
        order = np.argsort(ids)
        self.ids, self.given = ids[order], table.column("id").take(pa.array(order)).combine_chunks()
        texts = table.column("text").to_pylist()
        self.texts = [texts[i] for i in order.tolist()]
        self.units, self.window, self.buckets = units, window, np.uint64(buckets)
        sizes, found = [], []
        for text in self.texts:
            values = units.values(text)
            sizes.append(len(values))
            found.append(contexts(values, window, units.gram))
        self.sizes = np.array(sizes, "i8")
        anchor, context, self.first, self.count = (np.concatenate(x) for x in zip(*found, strict=True))
        self.row = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
        # A context's text implies its anchor, and so its bucket.
        bucket = (anchor >> np.uint64(6)) % self.buckets
        bits = np.uint64(buckets.bit_length())
        key = (bucket << (np.uint64(64) - bits)) | (context >> bits)
        order = np.argsort(key)
        key = key[order]
        new = np.ones(len(order), bool)
        new[1:] = key[1:] != key[:-1]
        self.number = np.empty(len(order), "i8")
        self.number[order] = np.cumsum(new) - 1
        #: Per different context its earliest occurrence, and from it the rest.
        self.earliest = np.minimum.reduceat(order, np.flatnonzero(new)) if len(order) else order
        self.anchor = anchor[self.earliest] >> np.uint64(64 - 8 * ANCHOR_BYTES)
        self.context = context[self.earliest] >> np.uint64(64 - 8 * CONTEXT_BYTES)
        self.id = self.ids[self.row[self.earliest]]
        self.ends = np.searchsorted(bucket[self.earliest], np.arange(buckets + 1, dtype="u8"))

    def parts(self) -> Iterable[tuple[int, slice]]:
        return _parts(self.ends)

    def texts_of(self, chosen: np.ndarray) -> list[bytes]:
        found = []
        for i in self.earliest[chosen].tolist():
            first = int(self.first[i])
            found.append(self.units.cut(self.texts[self.row[i]], first, first + int(self.count[i]) + self.window - 1))
        return found

    def windows(self, chosen: np.ndarray) -> _Windows:
        texts = self.texts_of(chosen)
        values = [self.units.values(text) for text in texts]
        sizes, count = np.array(list(map(len, values))), self.count[self.earliest[chosen]]
        context = np.repeat(np.arange(len(chosen)), count)
        offset = np.arange(len(context)) - np.repeat(np.cumsum(count) - count, count)
        at = (np.cumsum(sizes) - sizes)[context] + offset
        own, ids = span_hashes(np.concatenate(values), at, at + self.window), self.id[chosen][context]
        bucket = own % self.buckets
        order = np.lexsort((ids, own, bucket))
        new = np.diff(own[order], prepend=own[order[0]] + np.uint64(1)) != 0
        number = np.empty(len(order), "i8")
        number[order] = np.cumsum(new) - 1
        earliest = order[new]
        cut = [self.units.cut(texts[c], o, o + self.window) for c, o in zip(context[earliest].tolist(), offset[earliest].tolist(), strict=True)]
        ends = np.searchsorted(bucket[earliest], np.arange(int(self.buckets) + 1, dtype="u8"))
        return _Windows(context, offset, number, ids > ids[earliest][number], own[earliest] >> np.uint64(64 - 8 * ANCHOR_BYTES), ids[earliest], cut, ends)

    def answers(self, table: pa.Table, kind: int, type_: str) -> np.ndarray:
        """The answers of one kind, in order of the contexts they are for."""
        rows = sorted((r["bucket"], r["data"]) for r in table.to_pylist() if r["kind"] == kind)
        return np.frombuffer(b"".join(data for _, data in rows), type_)


WHOLE, ASKED, CROWD = 1, 2, 3
SENT = "block int, bucket int, low long, width int, anchor binary, context binary, ids binary"
TEXTS = "block int, bucket int, kind int, anchor binary, ids binary, sizes binary, text binary"
ANSWER = "block int, bucket int, kind int, data binary"


def _table(rows: list[tuple], types: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [(name, kinds[kind]) for name, kind in (field.split() for field in types.split(", "))]
    return pa.table([pa.array([r[i] for r in rows], t) for i, (_, t) in enumerate(fields)], schema=pa.schema(fields))


def _compare(table: pa.Table, crowded: int) -> pa.Table:
    """Per different context of each block, WHOLE if an earlier document
    elsewhere has it, ASKED if it is the earliest but others share its anchor, and
    CROWD instead if these are more than crowded."""
    rows = table.to_pylist()
    anchor = np.concatenate([_unpack(r["anchor"], ANCHOR_BYTES) for r in rows])
    context = np.concatenate([_unpack(r["context"], CONTEXT_BYTES) for r in rows])
    ids = np.concatenate([_unpack(r["ids"], r["width"]).view("i8") + r["low"] for r in rows])
    answer = np.zeros(len(anchor), "u1")
    shared = _shared(anchor)
    if len(shared):
        order = shared[np.lexsort((ids[shared], context[shared], anchor[shared]))]
        anchor, context, ids = anchor[order], context[order], ids[order]
        group = np.flatnonzero(np.diff(anchor, prepend=anchor[0] + np.uint64(1)))
        first = np.diff(context, prepend=context[0] + np.uint64(1)) != 0
        first[group] = True
        sizes = np.diff(group, append=len(anchor))
        different = np.add.reduceat(first, group, dtype="i8")
        several = (different > 1) & (np.minimum.reduceat(ids, group) < np.maximum.reduceat(np.where(first, ids, -(2**63)), group))
        answer[order] = np.where(first, np.repeat(several * np.where(different > crowded, CROWD, ASKED), sizes), WHOLE)
    ends = np.cumsum([len(r["anchor"]) // ANCHOR_BYTES for r in rows]).tolist()
    return _table([(r["block"], r["bucket"], 0, answer[a:b].tobytes()) for r, a, b in zip(rows, [0, *ends], ends, strict=False)], ANSWER)


def without_repeats(docs: DataFrame, units: Units, window: int, finder: Finder, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, n_units, n_removed (units covered by a window that also
    starts in a document with a smaller id), n_spans (runs of them) and
    kept (the rest, as bytes). Windows are judged on the input, not on what is left.

    A null text is empty. A null id is smaller than all others. Rows with
    equal ids aren't earlier than each other, so a repeated row removes
    nothing from its copy. An empty table gives an empty result."""
    rows = docs.select(docs[id_column].cast("long").alias("id"), F.coalesce(docs[text_column], F.lit("")).cast("binary").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    crowded = CROWDED
    read = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "text").groupBy("block")

    def send(table: pa.Table) -> pa.Table:
        block, number = _Block(table, units, window, blocks), table.column("block")[0].as_py()
        out = []
        for bucket, part in block.parts():
            low = int(block.id[part].min())
            width = max(1, -(-(int(block.id[part].max()) - low).bit_length() // 8))
            past = (block.id[part] - low).view("u8")
            out.append((number, bucket, low, width, _pack(block.anchor[part], ANCHOR_BYTES), _pack(block.context[part], CONTEXT_BYTES), _pack(past, width)))
        return _table(out, SENT)

    def supply(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return _table([], TEXTS)
        block, number = _Block(table, units, window, blocks), table.column("block")[0].as_py()
        answer, out = block.answers(answers, 0, "u1"), []

        def add(bucket: int, kind: int, anchor: np.ndarray, ids: np.ndarray, texts: list[bytes]) -> None:
            sizes = np.array(list(map(len, texts)), "<u4")
            out.append((number, bucket, kind, _pack(anchor, ANCHOR_BYTES), ids.tobytes(), sizes.tobytes(), b"".join(texts)))

        for bucket, part in block.parts():
            chosen = np.flatnonzero(answer[part] == ASKED) + part.start
            if len(chosen):
                add(bucket, ASKED, block.anchor[chosen], block.id[chosen], block.texts_of(chosen))
        if (answer == CROWD).any():
            single = block.windows(np.flatnonzero(answer == CROWD))
            for bucket, part in _parts(single.ends):
                add(bucket, CROWD, single.anchor[part], single.id[part], single.texts[part])
        return _table(out, TEXTS)

    def settle(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        texts = []
        for r in rows:
            ends = np.frombuffer(r["sizes"], "<u4").cumsum(dtype="i8").tolist()
            texts += [r["text"][a:b] for a, b in zip([0, *ends], ends, strict=False)]
        found = finder(texts, np.concatenate([_unpack(r["anchor"], ANCHOR_BYTES) for r in rows]), np.concatenate([np.frombuffer(r["ids"], "i8") for r in rows]))
        ends = np.cumsum([len(r["ids"]) // 8 for r in rows]).tolist()
        return _table([(r["block"], r["bucket"], r["kind"], found[a:b].astype("<u8").tobytes()) for r, a, b in zip(rows, [0, *ends], ends, strict=False)], ANSWER)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        out = pa.schema([("id", pa.int64()), ("n_units", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
        if not len(table):
            return out.empty_table()
        block = _Block(table, units, window, blocks)
        answer = block.answers(answers, 0, "u1")
        bits = np.zeros(len(answer), "<u8")
        bits[answer == ASKED] = block.answers(answers, ASKED, "<u8")
        if (answer == CROWD).any():
            single = block.windows(np.flatnonzero(answer == CROWD))
            gone = single.later | (block.answers(answers, CROWD, "<u8") != 0)[single.number]
            flags = np.where(gone, np.uint64(1) << single.offset.astype("u8"), np.uint64(0))
            bits[answer == CROWD] = np.bitwise_or.reduceat(flags, np.flatnonzero(single.offset == 0))
        # A gap between documents keeps their runs apart.
        begin = np.cumsum(block.sizes + 1) - block.sizes - 1
        at = block.first + begin[block.row]
        later = block.ids[block.row] > block.id[block.number]
        whole = (answer[block.number] == WHOLE) | later
        some = np.flatnonzero(~whole & (bits[block.number] != 0))
        flags = np.unpackbits(bits[block.number[some]].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        which, offset = np.nonzero(flags)
        cover = np.zeros(int((block.sizes + 1).sum()) + 1, "i8")
        np.add.at(cover, at[whole], 1)
        np.add.at(cover, at[whole] + block.count[whole] + window - 1, -1)
        np.add.at(cover, at[some][which] + offset, 1)
        np.add.at(cover, at[some][which] + offset + window, -1)
        gone = cover.cumsum() > 0
        removed, spans, kept = [], [], []
        for text, a, size in zip(block.texts, begin.tolist(), block.sizes.tolist(), strict=True):
            part = gone[a : a + size]
            removed.append(int(part.sum()))
            spans.append(int(part[:1].sum() + (part[1:] & ~part[:-1]).sum()))
            kept.append(units.kept(text, ~part))
        columns = [block.given, *(pa.array(x, pa.int64()) for x in (block.sizes, removed, spans)), pa.array(kept, pa.binary())]
        return pa.table(columns, schema=out)

    answers = read.applyInArrow(send, SENT).groupBy("bucket").applyInArrow(lambda table: _compare(table, crowded), ANSWER)
    texts = read.cogroup(answers.groupBy("block")).applyInArrow(supply, TEXTS)
    both = answers.unionAll(texts.groupBy("bucket").applyInArrow(settle, ANSWER))
    return read.cogroup(both.groupBy("block")).applyInArrow(remove, "id long, n_units long, n_removed long, n_spans long, kept binary")
