"""Substring deduplication with Aho-Corasick automata of repeated phrases.

Phrases that recur are confirmed first (see repeats: only those that several
documents share under one anchor are sent on). They are compiled into automata,
one per bucket of anchors, whose letters are words. Every document's
candidate passages then stream through the automaton of their bucket, which
reports each occurrence of each phrase in one pass."""

from __future__ import annotations

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.repeats import VALUES, Units, span_hashes, without_repeats
from jobtide.sources.tables import read_table

#: Words per phrase.
PHRASE = 50
#: Phrases per automaton, which bounds its memory; more are searched in turn.
COMPILED = 50_000
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


def _spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text begin and end."""
    edges = np.diff(SPACES[np.frombuffer(text, "u1")].astype("i1"), prepend=1, append=1)
    return np.flatnonzero(edges < 0), np.flatnonzero(edges > 0)


def _values(text: bytes) -> np.ndarray:
    return span_hashes(VALUES[np.frombuffer(text, "u1")], *_spans(text))


def _cut(text: bytes, begin: int, end: int) -> bytes:
    begins, ends = _spans(text)
    return b" ".join(text[a:b] for a, b in zip(begins[begin:end].tolist(), ends[begin:end].tolist(), strict=True))


def _kept(text: bytes, stays: np.ndarray) -> bytes:
    begins, ends = _spans(text)
    return b" ".join(text[a:b] for a, b in zip(begins[stays].tolist(), ends[stays].tolist(), strict=True))


WORDS = Units(_values, _cut, _kept, gram=16)


def _earlier_phrases(phrase: int):
    def find(texts: list[bytes], anchors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        letters: dict[bytes, int] = {}
        passages = [tuple(letters.setdefault(word, len(letters)) for word in text.split(b" ")) for text in texts]
        bits = np.zeros(len(texts), "u8")
        # Phrases only recur under their anchor, so automata may split between anchors.
        order = np.lexsort((-ids, anchors))
        ends = np.flatnonzero(np.diff(anchors[order], append=anchors[order[-1]] + np.uint64(1))) + 1
        begin, sizes = 0, np.cumsum([len(passages[i]) - phrase + 1 for i in order])
        for end, after in zip(ends.tolist(), [*ends[1:].tolist(), None], strict=True):
            if after and sizes[after - 1] - (sizes[begin - 1] if begin else 0) <= COMPILED:
                continue
            chosen, begin = order[begin:end].tolist(), end
            automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
            # Latest documents first, so that the earliest one's id stays.
            for i in sorted(chosen, key=lambda i: -ids[i]):
                for at in range(len(passages[i]) - phrase + 1):
                    automaton.add_word(passages[i][at : at + phrase], int(ids[i]))
            automaton.make_automaton()
            for i in chosen:
                mine = int(ids[i])
                for last, earliest in automaton.iter(passages[i]):
                    if earliest < mine:
                        bits[i] |= np.uint64(1 << (last - phrase + 1))
        return bits

    return find


def remove_phrases(docs: DataFrame, phrase: int = PHRASE, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts without the words of phrases (so many words in a row) that an
    earlier document holds: id, n_units (words), n_removed, n_spans and kept
    (the other words joined by single spaces, as UTF-8 bytes). See
    without_repeats for odd rows."""
    return without_repeats(docs, WORDS, phrase, _earlier_phrases(phrase), id_column, text_column)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated phrases of PHRASE words."""
    left = remove_phrases(read_table(spark, folder, "documents"))
    return left.select(F.col("id").alias("doc_id"), F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
