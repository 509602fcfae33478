"""The bytes of many texts at a time, for work on whole Arrow columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def text_bytes(texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """The UTF-8 bytes of texts without nulls in a row, and where each text
    begins, with the end of the last."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return pa.py_buffer(b""), np.zeros(1, "i8")
    ends = np.frombuffer(texts.buffers()[1], "i8", len(texts) + 1, 8 * texts.offset)
    return (texts.buffers()[2] or pa.py_buffer(b""))[ends[0] : ends[-1]], ends - ends[0]
