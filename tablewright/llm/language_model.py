"""Score documents by masked pseudo-likelihood.

A small network predicts every word from the two words on each side of it.  The sum of the
log-probabilities of all words, each given its neighbours, scores a document: text that
reads like the corpus scores high, noise scores low.

Every word that occurs often enough is a symbol of its own.  The number of occurrences it
takes rises with the square root of the corpus, so the vocabulary grows with the corpus, but
more slowly.  The rare words share 64 symbols by their endings, each equally likely among the
words of its symbol.  Symbols are numbered by frequency and put into groups of 1, 2, 4, 8 and so
on.  The network predicts the group, then the way to the symbol down a binary tree over the group.
So a prediction costs few outputs, fewest for frequent words, and all words of a step are worked
on at once.

Every task trains on the documents it reads, starting from the same weights; the weights are
then averaged in groups of bounded size, weighted by the words seen.  Each round takes its
share of the words of every document, and all rounds together take every word once.

Defined results
---------------
* Windows end at the borders of a document.  A text without words, or null, has no score:
  ``words`` is 0 and the likelihoods are null.
* Rows that share an id are scored one by one.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import stored
from tablewright.llm.vocabulary import ENDINGS, word_counts, word_endings
from tablewright.llm.words import Block, blocks, hash_words
from tablewright.sources.scan import read_table

# A word has its own symbol from this many occurrences, or from sqrt(words of the corpus) / 200.
LEAST_COUNT = 5
OFFSETS = (-2, -1, 1, 2)
WIDTH, HIDDEN = 12, 24
MINIBATCH = 1024
# Weights travel in slices of this many numbers, of which at most MERGE are averaged at once.
SLICE = 1 << 18
MERGE = 64


@lru_cache
def _node_starts(symbols: int) -> tuple[np.ndarray, int]:
    """The first node of each group and depth, and the number of nodes."""
    groups = symbols.bit_length()
    starts, total = np.zeros((groups, groups), np.int64), 0
    for group in range(groups):
        for depth in range(group):
            starts[group, depth] = total
            total += min(1 << depth, (symbols >> (group - depth)) - (1 << depth) + 1)
    return starts, total


def _shapes(symbols: int) -> dict[str, tuple[int, ...]]:
    return {
        # The last row stands for places beyond the ends of a text.
        "embed": (symbols + 1, WIDTH),
        "inner": (len(OFFSETS) * WIDTH + 1, HIDDEN),
        "groups": (HIDDEN + 1, symbols.bit_length()),
        "nodes": (_node_starts(symbols)[1], HIDDEN + 1),
    }


def _unpacked(flat: np.ndarray, symbols: int) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name, shape in _shapes(symbols).items():
        size = int(np.prod(shape))
        out[name] = flat[at : at + size].reshape(shape)
        at += size
    return out


def _first_weights(symbols: int) -> np.ndarray:
    size = sum(int(np.prod(shape)) for shape in _shapes(symbols).values())
    return np.random.default_rng(3).normal(0, 0.1, size).astype(np.float32)


class Symbols:
    """Turns the words of a block into symbols; ``frequent`` holds word hashes, most frequent first."""

    def __init__(self, frequent: np.ndarray):
        self.order = np.argsort(frequent)
        self.hashes = frequent[self.order]
        self.count = ENDINGS + len(frequent)

    def of(self, block: Block) -> np.ndarray:
        out = word_endings(block)
        hashes = hash_words(block)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            known = self.hashes[at] == hashes
            out[known] = ENDINGS + self.order[at[known]]
        return out


def _contexts(block: Block, symbols: np.ndarray, chosen: np.ndarray, border: int) -> np.ndarray:
    """The neighbours of the chosen words, ``border`` beyond the ends of their text."""
    counts = block.counts
    text = np.searchsorted(block.first, chosen, "right") - 1
    low, high = block.first[text], block.first[text] + counts[text]
    near = chosen[:, None] + np.array(OFFSETS)
    inside = (near >= low[:, None]) & (near < high[:, None])
    return np.where(inside, symbols[np.where(inside, near, 0)], border)


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((*x.shape[:-1], 1), np.float32)], -1)


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(-1, keepdims=True))
    return z / z.sum(-1, keepdims=True)


def _hidden(w: dict[str, np.ndarray], near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x = _with_one(w["embed"].take(near, 0).reshape(len(near), -1))
    return x, _with_one(np.tanh(x @ w["inner"]))


def _groups(symbols: np.ndarray) -> np.ndarray:
    """Group ``g`` has the symbols from ``2**g - 1`` on, ``2**g`` of them or what is left."""
    return np.frexp((symbols + 1).astype(np.float64))[1] - 1


def _way(symbols: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nodes passed on the way to each of some sorted symbols, all of a depth together.

    Returns the index of the symbol, the node, the side taken there (0 or 1), and where each
    depth begins and ends.  Equal nodes stand next to each other.
    """
    groups = _groups(symbols)
    depths = int(groups[-1])
    # Later symbols have longer ways, so those that reach a depth are the last ones.
    first = np.searchsorted(groups, np.arange(depths), "right")
    edges = np.concatenate([[0], np.cumsum(len(symbols) - first)])
    depth = np.repeat(np.arange(depths), np.diff(edges))
    at = np.arange(edges[-1]) - (edges[1:] - len(symbols))[depth]
    left, place = groups[at] - depth, symbols[at] + 1
    node = _node_starts(count)[0][groups[at], depth] + (place >> left) - (1 << depth)
    return at, node, (place >> (left - 1)) & 1, edges


def log_probabilities(w: dict[str, np.ndarray], near: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Log-probability of each symbol given its neighbours."""
    out = np.zeros(len(symbols), np.float32)
    order = np.argsort(symbols, kind="stable")
    for part in np.array_split(order, -(-len(order) // MINIBATCH)) if len(order) else []:
        _, h = _hidden(w, near[part])
        p = _softmax(h @ w["groups"])[np.arange(len(part)), _groups(symbols[part])]
        at, node, side, _ = _way(symbols[part], len(w["embed"]) - 1)
        z = np.einsum("ij,ij->i", h.take(at, 0), w["nodes"].take(node, 0))
        steps = np.logaddexp(0, np.where(side == 1, -z, z))
        out[part] = np.log(np.maximum(p, 1e-30)) - np.bincount(at, steps, len(part))
    return out


def _learn(
    w: dict[str, np.ndarray], squares: dict[str, np.ndarray], near: np.ndarray, symbols: np.ndarray, rate: float
) -> None:
    """One Adagrad step on words in order of their symbols.

    A node or an embedding moves by the mean slope over the words that use it, so rare words
    learn as fast as frequent ones.
    """

    def move(name: str, slope: np.ndarray) -> None:
        squares[name] += slope * slope
        w[name] -= rate * slope / np.sqrt(squares[name])

    def move_rows(name: str, rows: np.ndarray, slopes: np.ndarray) -> None:
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        times = np.diff(starts, append=len(rows)).astype(np.float32)
        rows, slopes = rows[starts], np.add.reduceat(slopes, starts)
        # A row has one step width, from the mean square of its slopes.
        mean = np.einsum("ij,ij->i", slopes, slopes) / (times * times * slopes.shape[1])
        total = squares[name][rows] + mean
        squares[name][rows] = total
        slopes *= (rate / (times * np.sqrt(total)))[:, None]
        w[name][rows] = w[name].take(rows, 0) - slopes

    x, h = _hidden(w, near)
    p = _softmax(h @ w["groups"])
    p[np.arange(len(p)), _groups(symbols)] -= 1
    back = p @ w["groups"].T
    move("groups", h.T @ p / len(p))
    at, node, side, edges = _way(symbols, len(w["embed"]) - 1)
    if len(at):
        into, nodes = h.take(at, 0), w["nodes"].take(node, 0)
        miss = (0.5 + 0.5 * np.tanh(0.5 * np.einsum("ij,ij->i", into, nodes)) - side).astype(np.float32)[:, None]
        nodes *= miss
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            back[len(back) - (b - a) :] += nodes[a:b]
        into *= miss
        move_rows("nodes", node, into)
    back = (back * (1 - h * h))[:, :-1]
    into = (back @ w["inner"].T)[:, :-1].reshape(-1, WIDTH)
    move("inner", x.T @ back / len(x))
    order = np.argsort(near.ravel())
    move_rows("embed", near.ravel()[order], into.take(order, 0))


def train(
    flat: np.ndarray, count: int, samples: Iterator[tuple[np.ndarray, np.ndarray]], rate: float = 0.1
) -> int:
    """Train ``flat`` in place on neighbours and symbols, of which there are ``count``; returns the words seen."""
    w, seen = _unpacked(flat, count), 0
    squares = {k: np.full(len(v) if k in ("embed", "nodes") else v.shape, 1e-2, np.float32) for k, v in w.items()}
    for near, symbols in samples:
        mixed = np.random.default_rng(seen).permutation(len(symbols))
        for at in range(0, len(symbols), MINIBATCH):
            part = mixed[at : at + MINIBATCH]
            part = part[np.argsort(symbols[part], kind="stable")]
            _learn(w, squares, near[part], symbols[part], rate)
        seen += len(symbols)
    return seen


_MODELS = "slice int, words bigint, weights binary"


def _averaged(models: DataFrame, start: np.ndarray) -> np.ndarray:
    """Mean of the weights in ``models``, slice by slice; ``start`` if there are none."""

    def merge(group: pa.Table) -> pa.Table:
        words = group["words"].to_numpy()
        total = 0.0
        for share, weights in zip(words / words.sum(), group["weights"]):
            total = total + share * np.frombuffer(weights.as_buffer(), np.float32)
        row = {
            "slice": pa.array([group["slice"][0].as_py()], pa.int32()),
            "words": pa.array([int(words.sum())], pa.int64()),
            "weights": pa.array([total.astype(np.float32).tobytes()], pa.binary()),
        }
        return pa.table(row)

    slices = -(-len(start) // SLICE)
    models = stored(models, "window-models")
    while (count := models.count()) > slices:
        groups = -(-count // (slices * MERGE))
        dealt = models.withColumn("group", F.pmod(F.xxhash64("weights"), F.lit(groups)))
        models = stored(dealt.groupBy("slice", "group").applyInArrow(merge, _MODELS), "window-models")
    rows = sorted(models.collect(), key=lambda r: r["slice"])
    return np.concatenate([np.frombuffer(r["weights"], np.float32) for r in rows]) if rows else start


@dataclass
class LanguageModel:
    """``frequent``: hashes of the words with a symbol of their own, most frequent first.
    ``shared``: log of the number of words behind each symbol.  ``weights``: of the network."""

    frequent: np.ndarray
    shared: np.ndarray
    weights: np.ndarray


def frequent_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words with a symbol of their own, and the number of words behind each symbol."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    own = F.col("n") >= max(LEAST_COUNT, math.isqrt(total) // 200)
    found = counts.where(own).orderBy(F.desc("n"), "hash").select("hash").toArrow()
    frequent = found["hash"].to_numpy().view(np.uint64)
    behind = np.ones(ENDINGS + len(frequent))
    for ending, words in counts.where(~own).groupBy("ending").agg(F.count("*")).collect():
        behind[ending] = words
    return frequent, behind


def train_language_model(texts: DataFrame, rounds: int = 2) -> LanguageModel:
    """Learn from all rows of a one-column table of texts."""
    counts = stored(word_counts(texts), "word-counts")
    frequent, behind = frequent_words(counts)
    flat = _first_weights(len(behind))
    # Each task returns all weights, so it gets texts of about twice their size at least.
    tasks = max(1, 6 * (counts.agg(F.sum("n")).first()[0] or 0) // (2 * flat.nbytes))
    for turn in range(rounds):
        flat = _averaged(_trained(texts.coalesce(tasks), frequent, flat, turn, rounds), flat)
    return LanguageModel(frequent, np.log(behind), flat)


def _trained(texts: DataFrame, frequent: np.ndarray, start: np.ndarray, turn: int, rounds: int) -> DataFrame:
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols_of, flat = Symbols(frequent), start.copy()

        def samples() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in batches:
                for block in blocks(batch.column(0)):
                    symbols = symbols_of.of(block)
                    place = np.arange(len(symbols)) - np.repeat(block.first[:-1], block.counts)
                    chosen = np.flatnonzero(place % rounds == turn)
                    yield _contexts(block, symbols, chosen, symbols_of.count), symbols[chosen]

        seen = train(flat, symbols_of.count, samples())
        for number in range(-(-len(flat) // SLICE) if seen else 0):
            part = flat[number * SLICE : (number + 1) * SLICE].tobytes()
            columns = [pa.array([number], pa.int32()), pa.array([seen], pa.int64()), pa.array([part], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["slice", "words", "weights"])

    return texts.mapInArrow(learn, _MODELS)


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on all of ``docs`` and score each row.

    Returns ``doc_id``, ``words``, ``log_likelihood`` (the sum over its words) and
    ``mean_log_likelihood``.
    """
    chosen = docs.select(
        F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text")
    )
    model = train_language_model(chosen.select("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols_of = Symbols(model.frequent)
        w = _unpacked(model.weights, symbols_of.count)
        for batch in batches:
            for block in blocks(batch.column(1)):
                symbols = symbols_of.of(block)
                near = _contexts(block, symbols, np.arange(len(symbols)), symbols_of.count)
                logs = log_probabilities(w, near, symbols) - model.shared[symbols]
                summed = np.concatenate([[0], np.cumsum(logs)])
                total, words = np.diff(summed[block.first]), block.counts
                none = words == 0
                columns = [
                    batch.column(0)[block.rows.start : block.rows.stop],
                    pa.array(words, pa.int64()),
                    pa.array(total, mask=none),
                    pa.array(total / np.maximum(words, 1), mask=none),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "words", "log_likelihood", "mean_log_likelihood"])

    return chosen.mapInArrow(
        score, "doc_id bigint, words bigint, log_likelihood double, mean_log_likelihood double"
    )


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pseudo-likelihood of all ``documents`` under a model trained on them."""
    return score_documents(read_table(spark, base_dir, "documents"))
