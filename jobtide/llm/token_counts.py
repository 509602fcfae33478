"""Exact token counts at every prefix of a text.

Truncation and budget questions ("how much of this text fits in 512 tokens",
"how many tokens come before this heading") need the token count of a prefix,
which isn't the number of the whole text's tokens that end before it. Encoding
every prefix again would cost the square of the length. The table is built by
dynamic programming instead: the encoding of a prefix is the encoding of a
shorter prefix plus one last token, and of all vocabulary entries that end
there exactly one fits behind the shorter encoding. So each count is an
earlier count plus one."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import cache
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.llm.chunks import ChunkMemo
from jobtide.sources.tables import read_table

#: How byte-level BPE vocabularies of this family cut text before merging.
PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: White space runs whose last character the following piece may take.
RUN = regex.compile(r"\s{2,}(?=\S)")
#: Pieces that a worker remembers before it starts afresh.
REMEMBERED = 300_000
#: Characters per Arrow batch sent back, which bounds a worker's memory.
BATCH_CHARS = 1 << 20


def byte_letters() -> dict[str, str]:
    """The letter that stands for each byte in the vocabulary file, mapped to
    the character of that code: visible Latin-1 characters stand for
    themselves, the other bytes take the letters from code 256 on, in order."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(b): chr(b) for b in visible} | {chr(256 + i): chr(b) for i, b in enumerate(hidden)}


class PrefixCounter:
    """Token counts of all prefixes under one byte-level BPE vocabulary.

    Byte strings are held as str with one character per byte."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = str.maketrans(byte_letters())
        self.tokens = {token.translate(letters) for token in spec["model"]["vocab"]}
        self.longest = max(map(len, self.tokens))
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rank = {(a.translate(letters), b.translate(letters)): i for i, (a, b) in enumerate(merges)}
        self.parts = {a + b: (a, b, i) for (a, b), i in reversed(self.rank.items())}
        self.special = [x["content"] for x in spec.get("added_tokens", [])]
        self.cut = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.edge = cache(self._edge)
        self.fits: dict[tuple[str, str], bool] = {}
        self.pieces: dict[str, list[int]] = {}
        #: The bytes, counts and last tokens of the piece merged last.
        self.merged: tuple[str, list[int], list[str]] = "", [0], [""]
        self.memo = ChunkMemo(self._learn)

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The pieces that stood at one end of a token while it was merged,
        each with the rank of the merge that took it up."""
        found, taken = [], float("inf")
        while True:
            found.append((token, taken))
            if token not in self.parts:
                return found
            *halves, taken = self.parts[token]
            token = halves[side]

    def _fits(self, left: str, right: str) -> bool:
        """Whether left and right stay two tokens when they meet: no merge
        across the border comes before both its halves are taken up. Equal
        ranks are merged from the left."""
        rank = self.rank
        for a, a_taken in self.edge(left, 1):
            for b, b_taken in self.edge(right, 0):
                r = rank.get((a, b))
                if r is not None and r < a_taken and r <= b_taken:
                    return False
        return True

    def _piece(self, piece: str) -> list[int]:
        """Counts after each character of one piece of the split pattern."""
        if (known := self.pieces.get(piece)) is None:
            for memo in (self.pieces, self.fits):
                if len(memo) > REMEMBERED:
                    memo.clear()
            known = self.pieces[piece] = self._merge(piece)
        return known

    def _merge(self, piece: str) -> list[int]:
        data = piece.encode()
        text, n = data.decode("latin-1"), len(data)
        before, counts, last = self.merged
        same = 0
        for a, b in zip(text, before):
            if a != b:
                break
            same += 1
        # What the piece before this one began with is known.
        counts, last = counts[: same + 1], last[: same + 1]
        self.merged = text, counts, last
        tokens, longest, fits = self.tokens, self.longest, self.fits
        for end in range(same + 1, n + 1):
            # Only one token fits, and most are short.
            for start in range(end - 1, end - longest - 1 if end > longest else -1, -1):
                token = text[start:end]
                if token in tokens:
                    if start:
                        pair = last[start], token
                        fit = fits.get(pair)
                        if fit is None:
                            fit = fits[pair] = self._fits(*pair)
                        if not fit:
                            continue
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        if n == len(piece):
            return counts[1:]
        return [counts[i] for i in range(1, n + 1) if i == n or data[i] & 0xC0 != 0x80]

    def _plain(self, text: str) -> list[int]:
        """Counts after each character of a text without special tokens."""
        out, before = [], 0
        for piece in PIECES.findall(text):
            out += [before + c for c in self._piece(piece)]
            before = out[-1]
        if (words := text.split(maxsplit=1)) and len(words[0]) >= len(text) - 1:
            return out  # one white space character at most
        for run in RUN.finditer(text):
            # A prefix that ends with the run has it as one piece.
            before = out[run.start() - 1] if run.start() else 0
            out[run.end() - 1] = before + self._piece(run.group())[-1]
        return out

    def counts(self, text: str) -> list[int]:
        """The token count of text[:k] for k = 1 .. len(text). A special
        token counts as one once it is complete; its beginnings are ordinary
        text."""
        if not any(special in text for special in self.special):
            return self._plain(text)
        out, begin, before = [], 0, 0
        for found in self.cut.finditer(text):
            part = self._plain(text[begin : found.end()])
            whole = self._plain(text[begin : found.start()])
            part[-1] = (whole[-1] if whole else 0) + 1
            out += [before + c for c in part]
            begin, before = found.end(), out[-1]
        return out + [before + c for c in self._plain(text[begin:])]

    def _learn(self, chunks: list[str]) -> list[bytes]:
        """The steps of each chunk, worked out in order of text, so that
        neighbours share their beginnings."""
        steps = {chunk: self._steps(chunk) for chunk in sorted(set(chunks))}
        return [steps[chunk] for chunk in chunks]

    def _steps(self, chunk: str) -> bytes:
        # A word of letters is one piece.
        word = chunk[1:].isalpha() and chunk[0] == " " and not self.cut.search(chunk)
        counts = self._merge(chunk) if word else self.counts(chunk)
        return array("i", map(sub, counts, [0, *counts])).tobytes()

    def table(self, texts: list[str]) -> list[np.ndarray]:
        """counts() of each text with a leading 0, from remembered chunks."""
        return [np.frombuffer(b"\0\0\0\0" + steps, "i4").cumsum(dtype="i4") for steps in self.memo.values(texts)]


@cache
def _counter(vocabulary: str) -> PrefixCounter:
    """The worker's counter, which keeps what it has learnt between tasks."""
    return PrefixCounter(vocabulary)


def prefix_token_counts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id_column, n_bytes (UTF-8), n_tokens and prefix_tokens,
    an array whose element k is the exact token count of the first k
    characters.

    vocabulary is the text of a tokenizers .json file with byte-level BPE.
    Texts are taken whole. A null text counts as empty: 0 bytes, 0 tokens,
    prefix_tokens [0]. Repeated rows give repeated results, an empty table an
    empty result; other columns of docs are ignored. No shuffle: every row is
    worked on where it is read."""
    rows = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    fields = T.StructType(
        [
            T.StructField(id_column, docs.schema[id_column].dataType),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("prefix_tokens", T.ArrayType(T.IntegerType())),
        ]
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            texts, begin = batch.column("text").to_pylist(), 0
            while begin < len(texts):
                end, chars = begin, 0
                while end < len(texts) and (end == begin or chars + len(texts[end]) <= BATCH_CHARS):
                    chars += len(texts[end])
                    end += 1
                tables = counter.table(texts[begin:end])
                offsets = np.cumsum([0, *map(len, tables)], dtype="i4")
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(begin, end - begin),
                        pa.array([len(text.encode()) for text in texts[begin:end]], pa.int64()),
                        pa.array([int(table[-1]) for table in tables], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(tables))),
                    ],
                    names=fields.names,
                )
                begin = end

    return rows.mapInArrow(count, fields)


def tokens_before(prefix_tokens: Column | str, position: Column | int) -> Column:
    """The token count of the first position characters; null beyond the text."""
    return F.get(F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens, position)


def characters_within(prefix_tokens: Column | str, budget: int) -> Column:
    """The length of the longest prefix that takes at most budget tokens."""
    table = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    fits = F.transform(table, lambda count: count <= budget)
    return (F.size(table) - F.array_position(F.reverse(fits), True)).cast("int")


def document_token_counts(spark: SparkSession, folder: str, limit: int = 512, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents and whether each is over the limit.

    tokenizer is the path of the vocabulary file, byte_bpe_50k.json in
    TOKENIZER_DIR by default."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        counted = prefix_token_counts(read_table(spark, folder, "documents"), file.read())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
