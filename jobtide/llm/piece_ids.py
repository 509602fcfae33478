"""Token ids of whole texts, with every different piece of text encoded once.

A byte-level BPE tokenizer splits text by a pattern and merges only inside the
parts. Wherever a letter meets an ASCII character that is none, and before white
space that follows something else, such a part always ends. So texts are cut
there, all at a time, and only pieces that a worker doesn't know go to the
tokenizer, and plain words go straight to its merges. Places that can't be told apart by a few bytes stay uncut, which costs
time but changes no id."""

from __future__ import annotations

import json
import os
import re
from array import array
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from jobtide.llm.text_bytes import text_bytes
from jobtide.llm.token_counts import byte_letters

#: Pieces after which a worker begins to forget those that haven't come up since.
REMEMBERED = 1 << 19
#: The longest piece remembered, in bytes.
LONGEST = 100
#: Pieces given to the tokenizer at a time.
ENCODED = 1000
#: What no splitting pattern of this kind takes apart: Latin letters, after a space or not.
WORD = re.compile("\x20?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")
#: From the character of each byte's code to the letter for it in vocabularies.
LETTERS = {ord(byte): letter for letter, byte in byte_letters().items()}


def _table(*ranges: tuple[int, int]) -> np.ndarray:
    """Which bytes are in one of the ranges, ends included."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


SPACE = _table((0x09, 0x0D), (0x20, 0x20))
VISIBLE = _table((0x21, 0x7E))
LETTER = _table((0x41, 0x5A), (0x61, 0x7A))
NO_LETTER = _table((0x00, 0x7F)) & ~LETTER
#: First bytes of two-byte letters: Latin (but for two signs) and Cyrillic.
LETTER_BEGIN = _table((0xC3, 0xC8), (0xD0, 0xD1))
#: The last byte but one of white space outside ASCII, and of other characters.
MAYBE_SPACE = _table((0x80, 0x81), (0x9A, 0x9A), (0xC2, 0xC2))


def piece_begins(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text, whether it may be cut before it."""
    before, byte = data[:-1], data[1:]
    letter, solid, begins = LETTER[data], VISIBLE[data], np.zeros(len(data), bool)
    sign = (before == 0xC3) & (byte | 0x20 == 0xB7)  # the signs for times and divided by
    letter[1:] |= LETTER_BEGIN[before] & ~sign
    solid[1:] |= (byte >= 0x80) & ~MAYBE_SPACE[before]
    begins[1:] = letter[:-1] & NO_LETTER[byte] | solid[:-1] & SPACE[byte]
    return begins


class PieceIds:
    """Encodes texts as the tokenizers library does with a vocabulary (the text of
    its .json file), without truncation, padding or tokens of its own. Texts
    are cut only if it has plain byte-level splitting."""

    def __init__(self, vocabulary: str):
        # Tasks keep all cores busy as it is.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.bits = max(self.tokenizer.get_vocab_size(with_added_tokens=True) - 1, 1).bit_length()
        self.type = np.dtype("u4" if self.bits > 16 else "u2")
        spec = json.loads(vocabulary)
        split, added = spec.get("pre_tokenizer") or {}, spec.get("added_tokens") or []
        self.added = [token["content"].encode() for token in added]
        self.plain = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space", True)
            and not spec.get("normalizer")
            and not any(token.get(rule) for token in added for rule in ("lstrip", "rstrip", "single_word"))
        )
        self.direct = self.plain and not any(WORD.fullmatch(token["content"]) for token in added)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _encode(self, pieces: list[bytes]) -> list[bytes]:
        code, merge = "I" if self.bits > 16 else "H", self.tokenizer.model.tokenize
        pack = lambda ids: array(code, ids).tobytes()
        texts = [piece.decode() for piece in pieces]
        words = [self.direct and WORD.fullmatch(text) for text in texts]
        others = (text for text, word in zip(texts, words, strict=True) if not word)
        encoded = (pack(x.ids) for some in batched(others, ENCODED) for x in self.tokenizer.encode_batch_fast(some, add_special_tokens=False))
        return [
            pack([token.id for token in merge(piece.decode("latin-1").translate(LETTERS))]) if word else next(encoded)
            for piece, word in zip(pieces, words, strict=True)
        ]

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of different pieces."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        missing = [piece for piece in pieces if piece not in known]
        known.update((piece, older[piece]) for piece in missing if piece in older)
        new = [piece for piece in missing if piece not in older]
        known.update(zip(new, self._encode(new), strict=True))
        found = [known[piece] for piece in pieces]
        for piece in new:
            if len(piece) > LONGEST:
                del known[piece]
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and where each text's begin, with the end of the last."""
        data, ends = text_bytes(texts)
        if not ends[-1]:
            return np.zeros(0, self.type), ends
        letters = np.frombuffer(data, "u1")
        begins = piece_begins(letters) if self.plain else np.zeros(len(letters), bool)
        raw = data.to_pybytes() if self.added else b""
        for token in filter(None, self.added):
            at = raw.find(token)
            while at >= 0:
                begins[at + 1 : at + len(token)] = False
                at = raw.find(token, at + 1)
        begins[ends[ends < len(letters)]] = True
        cuts = np.append(np.flatnonzero(begins), len(letters))
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), data]).dictionary_encode()
        ids = pa.array(self._ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(pieces.indices)
        stops = np.frombuffer(ids.buffers()[1], "i8", len(ids) + 1)
        return np.frombuffer(ids.buffers()[2], self.type, stops[-1] // self.type.itemsize), stops[np.searchsorted(cuts, ends)] // self.type.itemsize
