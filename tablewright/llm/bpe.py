"""Token ids of whole Arrow text columns for word-bounded BPE vocabularies.

The vocabulary file is one of the ``tokenizers`` library, with white space dropped
and words lower-cased.  No token then spans white space, so the ids of a text are
those of its words in turn.  A distinct word is encoded once and looked up by its hash
afterwards; merges run for many words at a time in numpy.  The words are forgotten when a
task ends, because Spark keeps its Python workers for the tasks of later jobs.
Words with unusual characters are left to the library itself.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from tablewright.llm.words import Block, blocks, hash_words

# Printable ASCII without "<" (which begins special tokens) and the letters U+00C0 to
# U+023F, by their first bytes.  Words with any other byte go to the library.
_UNUSUAL = np.ones(256, bool)
_UNUSUAL[0x21:0x7F] = False
_UNUSUAL[ord("<")] = True
_UNUSUAL[0x80:0xC0] = False
_UNUSUAL[0xC3:0xC9] = False
_PIECES = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_LONGEST = 48
_BLOCK_BYTES = 1 << 21
_MAX_WORDS = 600_000
_SLOTS = 1 << 20
_SPREAD = 0x9E3779B97F4A7C15
_NONE = np.iinfo(np.int64).max


class _Merges:
    """Rank and result of each merge, in a table addressed by the pair's hash."""

    def __init__(self, vocab: dict[str, int], merges: list):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.keys = np.full(_SLOTS, -1, np.int64)
        self.values = np.full(_SLOTS, _NONE, np.int64)
        for rank, (a, b) in enumerate(pairs):
            key = vocab[a] << 20 | vocab[b]
            slot = (key * _SPREAD & (1 << 64) - 1) >> 44
            while self.keys[slot] != -1:
                slot = (slot + 1) % _SLOTS
            self.keys[slot] = key
            self.values[slot] = rank << 20 | vocab[a + b]

    @staticmethod
    def _slot(keys):
        return (keys.view(np.uint64) * np.uint64(_SPREAD) >> np.uint64(44)).view(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``rank << 20 | merged id`` of each pair, or a very large number."""
        keys = left << 20 | right
        slots = self._slot(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.values[slots], _NONE)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            at = np.unravel_index(open_, keys.shape)
            slots[at] = (slots[at] + 1) % _SLOTS
            found = self.keys[slots[at]]
            hit = found == keys[at]
            out[tuple(i[hit] for i in at)] = self.values[slots[at]][hit]
            open_ = open_[~hit & (found != -1)]
        return out


class WordEncoder:
    """Encodes text columns with the vocabulary file at ``path``."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = False
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        vocab = model["vocab"]
        self.merges = _Merges(vocab, model["merges"])
        # Each byte stands as one printable character in the vocabulary.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {b: chr(b) for b in shown}
        hidden = (b for b in range(256) if b not in letters)
        letters |= {b: chr(256 + n) for n, b in enumerate(hidden)}
        suffix = model["end_of_word_suffix"]
        self.inner = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        self.final = np.array([vocab[letters[b] + suffix] for b in range(256)], np.int64)
        self._forget()

    def release(self) -> None:
        """Forget all words and give the memory back; the next text is encoded as before."""
        self._forget()
        pa.default_memory_pool().release_unused()

    def _forget(self) -> None:
        # Words by hash, in order, with their ids at words.begin in self.ids.
        self.hashes = np.zeros(0, np.uint64)
        self.begin = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, column: pa.Array):
        """Yield, block by block, the rows, all token ids and where each row's begin."""
        for block in blocks(column, size=_BLOCK_BYTES):
            hashes, first_at, word = np.unique(
                hash_words(block), return_index=True, return_inverse=True
            )
            at = self._places(block, hashes, first_at)[word]
            ids, ends = _gather(self.ids, self.begin[at], self.length[at])
            yield block.rows, ids, ends[block.first]

    def _places(self, block: Block, hashes: np.ndarray, first_at: np.ndarray) -> np.ndarray:
        """Where each distinct word stands in the memory, after adding those not there."""
        if len(self.hashes) > _MAX_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        if known.all():
            return at
        new = np.flatnonzero(~known)
        starts, ends = block.starts[first_at[new]], block.ends[first_at[new]]
        unusual = np.concatenate([[0], np.cumsum(_UNUSUAL[block.data])])
        plain = unusual[starts] == unusual[ends]
        raw = block.data.tobytes()
        ids = np.zeros(0, np.uint32)
        begin, length = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64)
        if plain.any():
            words = [raw[a:b] for a, b in zip(starts[plain].tolist(), ends[plain].tolist())]
            ids, bounds = self._encode_plain(b"\n".join(words).decode("utf-8"), len(words))
            begin[plain], length[plain] = bounds[:-1], np.diff(bounds)
        rest = np.flatnonzero(~plain)
        if len(rest):
            words = [raw[starts[i] : ends[i]].decode("utf-8", "replace") for i in rest]
            encoded = self._by_library(words)
            length[rest] = [len(e) for e in encoded]
            begin[rest] = len(ids) + np.cumsum(length[rest]) - length[rest]
            ids = np.concatenate([ids, *encoded])
        self.hashes = np.insert(self.hashes, at[new], hashes[new])
        self.begin = np.insert(self.begin, at[new], begin + len(self.ids))
        self.length = np.insert(self.length, at[new], length)
        self.ids = np.concatenate([self.ids, ids])
        return np.searchsorted(self.hashes, hashes)

    def _by_library(self, words: list[str]) -> list[np.ndarray]:
        encoded = self.library.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in encoded]

    def _encode_plain(self, lines: str, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``count`` words, one per line, and where each word's begin."""
        pieces = _PIECES.findall(lines.lower())
        known, begin, length, ids = self._encode_pieces([p for p in dict.fromkeys(pieces) if p != "\n"])
        numbers = np.array([known.get(p, -1) for p in pieces], np.int64)
        line_ends = np.flatnonzero(numbers < 0)
        ids, ends = _gather(ids, begin[numbers], np.where(numbers < 0, 0, length[numbers]))
        return ids, np.concatenate([[0], ends[line_ends], [len(ids)]])

    def _encode_pieces(self, pieces: list[str]) -> tuple[dict[str, int], np.ndarray, np.ndarray, np.ndarray]:
        """The number of each piece, where the ids of each number begin, how many they are, and all ids."""
        by_length: dict[int, list[str]] = {}
        for piece in pieces:
            by_length.setdefault(len(piece.encode()), []).append(piece)
        numbers: dict[str, int] = {}
        begin, count, out, size = [], [], [], 0
        for length, group in by_length.items():
            numbers.update(zip(group, range(len(numbers), len(numbers) + len(group))))
            if length > _LONGEST:
                encoded = self._by_library(group)
                lengths = np.array([len(e) for e in encoded], np.int64)
                begins, ids = np.cumsum(lengths) - lengths, np.concatenate(encoded)
            else:
                symbols = np.frombuffer("".join(group).encode(), np.uint8).reshape(-1, length)
                tokens = self.inner[symbols]
                tokens[:, -1] = self.final[symbols[:, -1]]
                begins, lengths, ids = self._merge(tokens)
            begin.append(begins + size)
            count.append(lengths)
            out.append(ids)
            size += len(ids)
        return numbers, np.concatenate(begin), np.concatenate(count), np.concatenate(out)

    def _merge(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply to each row its lowest-ranked merge, leftmost first, until none is left."""
        begins, lengths = np.zeros((2, len(tokens)), np.int64)
        rows, out, size = np.arange(len(tokens)), [], 0
        while len(rows):
            width = tokens.shape[1]
            if width > 1:
                found = self.merges.find(tokens[:, :-1], tokens[:, 1:])
                at = found.argmin(1)
                best = found[np.arange(len(rows)), at]
                left = best != _NONE
            else:
                left = np.zeros(len(rows), bool)
            done = rows[~left]
            begins[done] = size + width * np.arange(len(done))
            lengths[done] = width
            out.append(tokens[~left].astype(np.uint32).ravel())
            size += out[-1].size
            if not left.any():
                break
            rows, tokens, at, best = rows[left], tokens[left], at[left], best[left]
            column = np.arange(width - 1)
            tokens = np.take_along_axis(tokens, column + (column > at[:, None]), 1)
            tokens[np.arange(len(rows)), at] = best & 0xFFFFF
        return begins, lengths, np.concatenate(out)


def _gather(values: np.ndarray, begin: np.ndarray, length: np.ndarray):
    """The runs ``values[begin:begin + length]`` one after the other, and their bounds."""
    ends = np.concatenate([[0], np.cumsum(length)])
    return values[np.repeat(begin - ends[:-1], length) + np.arange(ends[-1])], ends


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, made once per Python process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
