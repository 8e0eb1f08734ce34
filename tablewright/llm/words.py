"""Words and word shingles of Arrow text columns, found with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  All six are single bytes in UTF-8, so the text is
searched as bytes and never decoded.  Work goes through the column in blocks of
whole texts, which bounds the temporary arrays whatever the batch size; a text
longer than a block makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


@dataclass
class Block:
    """Some whole texts of a column and the words in them.

    ``rows`` is the slice of the column; word ``w`` covers
    ``data[starts[w]:ends[w]]``; text ``i`` of the block has the bytes
    ``edges[i]`` to ``edges[i + 1] - 1`` and the words ``first[i]`` to
    ``first[i + 1] - 1``.
    """

    rows: slice
    data: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, bounds


def blocks(column: pa.Array, lower: bool = False, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string column into blocks of whole texts with their words."""
    if len(column) == 0:
        return
    raw, bounds = text_bytes(column)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1
        end = min(max(end, at + 1), len(column))
        data = raw[bounds[at] : bounds[end]]
        if lower:
            data = _LOWER[data]
        edges = bounds[at : end + 1] - bounds[at]
        yield Block(slice(at, end), data, edges, *_words(data, edges))
        at = end


def _words(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = ~_IS_SPACE[data]
    filled = edges[:-1] < edges[1:]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    text_starts = edges[:-1][filled]
    begins[text_starts] = inside[text_starts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    text_ends = edges[1:][filled] - 1
    ends[text_ends] = inside[text_ends]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, edges)


def count_words(texts: pa.Array) -> pa.Array:
    """Number of words of each text; 0 for null."""
    counts = [b.counts for b in blocks(texts)]
    return pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64), pa.int64())


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX[1]
    values ^= values >> np.uint64(29)
    values *= _MIX[2]
    values ^= values >> np.uint64(32)
    return values


def hash_words(block: Block) -> np.ndarray:
    """A 64-bit hash of each word, taken eight bytes at a time."""
    padded = np.zeros(len(block.data) + 8, np.uint8)
    padded[: len(block.data)] = block.data
    eights = np.ndarray((len(block.data) + 1,), np.dtype("<u8"), padded, strides=(1,))
    left = block.ends - block.starts
    hashes = left.astype(np.uint64) * _MIX[0]
    at, rows = block.starts, slice(None)
    while len(left):
        unused = (8 * (8 - np.minimum(left, 8))).astype(np.uint64)
        chunk = eights[at] << unused
        hashes[rows] = mix(hashes[rows] + chunk)
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return hashes


def hash_shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, text by text.

    A text with fewer words has one run, all its words; a text without words
    has none.  Returns the hashes and, per text, where its own begin.
    """
    words = hash_words(block)
    counts = block.counts
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(counts)), runs)
    at = block.first[:-1][text] + np.arange(len(text)) - first[:-1][text]
    length = np.minimum(counts, size)[text]
    out = length.astype(np.uint64)
    if len(text):
        for k in range(size):
            has = length > k
            if has.all():
                out = mix(out + words[at + k])
            else:
                out[has] = mix(out[has] + words[at[has] + k])
    return out, first
