"""Terms of Arrow text columns: runs of letters, and of digits where wanted, A-Z in lower case.

Every character beyond ASCII counts as a letter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tablewright.llm.words import text_bytes

_LETTERS = np.full(256, ord(" "), np.uint8)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
_LETTERS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_ALPHANUMERIC = _LETTERS.copy()
_ALPHANUMERIC[ord("0") : ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)


def as_terms(column: pa.Array, digits: bool = False) -> pa.Array:
    """The texts with a space for every byte that belongs to no term, so that terms are words."""
    raw, bounds = text_bytes(column)
    data = (_ALPHANUMERIC if digits else _LETTERS)[raw[bounds[0] : bounds[-1]]]
    offsets = np.ascontiguousarray(bounds - bounds[0])
    return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets), pa.py_buffer(data))


def spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of ``data`` as strings."""
    offsets = np.append(0, np.cumsum(ends - starts))
    at = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    strings = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[at]))
    return strings.cast(pa.string())
