"""Cutting text where a byte-level BPE tokenizer always starts a new piece.

The tokenizer's split pattern lets a word take the one space before it and
never lets a piece run on from a non-space character into a space. So the
text may be cut before every space that stands between two non-space
characters, and each chunk encodes on its own as it does inside the text.
Chunks repeat a lot, so whatever is computed per chunk is computed once per
worker and looked up afterwards."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Bytes of chunks and values that a worker remembers before the older half goes.
REMEMBERED = 200_000_000
#: What an entry takes besides its text and value, and the longest text kept.
ENTRY, LONGEST = 220, 200


class ChunkMemo:
    """Remembers work(chunks), one bytes value per chunk, across texts. What has
    not come up for long is forgotten first."""

    def __init__(self, work: Callable[[list[str]], Iterable[bytes]]):
        self.work = work
        #: By the chunk without its leading space; None marks a piece that
        #: begins or ends in white space, which can't be cut there.
        self.known: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}
        self.taken = 0

    def _learn(self, pieces: Iterable[str]) -> list[str]:
        """Add the values of pieces that known lacks. Returns the long ones."""
        new, recalled, long = [], {}, []
        for piece in dict.fromkeys(pieces):
            if piece in self.older:
                recalled[piece] = self.older[piece]
            elif not piece or piece[0].isspace() or piece[-1].isspace():
                recalled[piece] = None
            else:
                new.append(piece)
                if len(piece) > LONGEST:
                    long.append(piece)
        recalled.update(zip(new, self.work([f" {piece}" for piece in new]), strict=True))
        self.known.update(recalled)
        self.taken += len(recalled) * ENTRY + sum(map(len, recalled)) + sum(len(value) for value in recalled.values() if value)
        return long

    def values(self, texts: list[str]) -> list[bytes]:
        """Per text, the values of its chunks joined."""
        if self.taken > REMEMBERED / 2:
            self.known, self.older, self.taken = {}, self.known, 0
        cut = [text.split(" ") for text in texts]
        known = self.known
        missing = [piece for pieces in cut for piece in pieces[1:] if piece not in known]
        long = self._learn(missing) if missing else []
        first, out = [], []
        for text, pieces in zip(texts, cut, strict=True):
            found = list(map(known.get, pieces[1:]))
            begin = pieces[0]
            if None in found or begin != begin.rstrip():
                begin, *rest = SINGLE_SPACE.split(text)
                if unknown := [piece for piece in rest if known.get(piece) is None]:
                    # A chunk may hold white space inside, but begins and ends without.
                    fresh = dict(zip(unknown, self.work([f" {piece}" for piece in unknown]), strict=True))
                    found = [known.get(piece) or fresh[piece] for piece in rest]
                else:
                    found = list(map(known.get, rest))
            first.append(begin)
            out.append(b"".join(found))
        for piece in long:  # not worth their memory
            self.taken -= ENTRY + len(piece) + len(known.pop(piece))
        return [a + b for a, b in zip(self.work(first), out, strict=True)]
