"""Ranked full-text search with bit-sliced Bloom signatures.

The index holds documents in blocks.  A block has a bitmap with a column for each document and
as many rows as its largest document needs.  A term sets ``HASHES`` bits of its document's
column, and does so anew at each of the ``LEVELS`` that its count reaches.  Documents are
sorted by their number of terms first, so that a block's columns are filled alike.

For a query, the rows of a term ANDed give the documents that may hold it, never too few.
Adding up the weights of the query's terms over these slices gives an upper bound of each
document's score.  A document is scored exactly, from its list of terms, unless its bound is
below the score of ``k`` others; so the ranking is exact.  Each task ranks its own blocks, and
the best of all tasks are ranked again.

With ``N`` documents that hold terms, ``L`` terms in all, ``n`` in the document, ``df`` documents
that hold a term and ``tf`` occurrences, a term adds
``floor(1000 ln((2N + 2) / (2df + 1))) * floor(10^9 tf / (1000 tf + 12 m))`` with
``m = 75 + floor(25 n N / L)``, for each time that the query names it.

Defined results
---------------
* A term is a run of letters and digits; only A-Z are lower-cased.  Null texts have no terms.
* Documents are ranked row by row, repeated or not; equal scores by smaller id.  Those with a
  null id count in the statistics but are never returned.
* Each different query row has its own ranking; equal rows have one.
* No documents, no queries or no match give an empty result.  Other columns are never read.
* Queries are taken in blocks of ``QUERY_TERMS`` terms, which is what passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.storage import stored
from tablewright.llm.terms import as_terms
from tablewright.llm.words import blocks, hash_words, mix
from tablewright.sources.scan import read_table

K = 20
HASHES = 4
LEVELS = (1, 2, 4, 16)
FILL = 0.3  # share of the bits set in the fullest column
BLOCK_DOCS, BLOCK_TERMS = 1024, 1 << 15
BATCH_DOCS = 1024  # texts that are split into terms at a time, which bounds a task's memory
QUERY_TERMS = 1 << 16

INDEX = (
    "n_docs bigint, n_filled bigint, n_terms bigint, n_rows int, ids binary, known binary, "
    "lengths binary, ends binary, terms binary, counts binary, slices binary"
)


def bitmap_rows(terms: np.ndarray, level: int, n_rows: int) -> np.ndarray:
    """The ``HASHES`` bitmap rows of each term at a level."""
    key = mix(terms + np.uint64(level))
    step = (key >> np.uint64(32)) | np.uint64(1)
    low = key & np.uint64(0xFFFFFFFF)
    return np.stack([((low + np.uint64(i) * step) % np.uint64(n_rows)).astype(np.int64) for i in range(HASHES)])


def signatures(terms: np.ndarray, counts: np.ndarray, ends: np.ndarray) -> tuple[int, np.ndarray]:
    """The bitmap of some documents: number of rows, and the bits, packed row by row."""
    size = np.diff(ends, prepend=0)
    doc = np.repeat(np.arange(len(size)), size)
    reached = [np.flatnonzero(counts >= level) for level in LEVELS]
    fullest = np.bincount(np.concatenate([doc[r] for r in reached]), minlength=1).max()
    n_rows = max(64, math.ceil(fullest * HASHES / -math.log(1 - FILL)))
    bits = np.zeros((n_rows, len(size)), bool)
    for level, mine in zip(LEVELS, reached):
        bits[bitmap_rows(terms[mine], level, n_rows), doc[mine]] = True
    return n_rows, np.packbits(bits, axis=1)


def signature_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of a table of documents, one row per block; stored for any number of searches."""
    texts = docs.select(
        F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text")
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, BATCH_DOCS) for b in batches for at in range(0, b.num_rows, BATCH_DOCS)):
            for block in blocks(as_terms(batch["text"], digits=True), size=4 << 20):
                hashes, first = hash_words(block), block.first.tolist()
                found = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
                size = np.array([len(terms) for terms, _ in found])
                ids = batch["doc_id"][block.rows]
                known = ids.is_valid().to_numpy(zero_copy_only=False)
                ids = ids.fill_null(0).to_numpy()
                order = np.argsort(size, kind="stable")
                until, at = np.cumsum(size[order]), 0
                while at < len(order):
                    full = np.searchsorted(until, (until[at - 1] if at else 0) + BLOCK_TERMS, "right")
                    end = min(max(int(full), at + 1), at + BLOCK_DOCS)
                    mine = order[at:end]
                    terms = np.concatenate([found[i][0] for i in mine])
                    counts = np.concatenate([found[i][1] for i in mine]).astype(np.uint32)
                    ends, lengths = np.cumsum(size[mine]), block.counts[mine]
                    n_rows, slices = signatures(terms, counts, ends)
                    parts = (ids[mine], known[mine], lengths, ends, terms, counts, slices)
                    totals = (len(mine), int((lengths > 0).sum()), int(lengths.sum()), n_rows)
                    row = [[v] for v in (*totals, *(part.tobytes() for part in parts))]
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(v, pa.int64()) for v in row[:3]), pa.array(row[3], pa.int32()),
                         *(pa.array(v, pa.binary()) for v in row[4:])],
                        [field.split()[0] for field in INDEX.split(", ")],
                    )
                    at = end

    return stored(texts.mapInArrow(build, INDEX), "signature-index")


class Query:
    """A query's terms, as numbers in a list shared by a block of queries, and their weights."""

    def __init__(self, item_id: int | None, number: int, terms: np.ndarray, times: np.ndarray):
        self.item_id, self.number, self.terms, self.times = item_id, number, terms, times
        self.weights = times


def query_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[np.ndarray, list[Query]]]:
    """The different queries of a table, in blocks: the terms of a block, and its queries."""
    rows = items.select(
        F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text")
    ).distinct()
    waiting, size = [], 0

    def block() -> tuple[np.ndarray, list[Query]]:
        terms = np.unique(np.concatenate([q.terms for q in waiting]))
        for query in waiting:
            query.terms = np.searchsorted(terms, query.terms)
        return terms, list(waiting)

    for number, row in enumerate(rows.toLocalIterator()):
        words = [hash_words(b) for b in blocks(as_terms(pa.array([row.text], pa.string()), digits=True))]
        terms, times = np.unique(np.concatenate(words), return_counts=True)
        if len(terms):
            waiting.append(Query(row.id, number, terms, times))
            size += len(terms)
        if size >= QUERY_TERMS:
            yield block()
            waiting, size = [], 0
    if waiting:
        yield block()


def document_frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents of the index each of ``terms`` (sorted) occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for row in batch["terms"]:
                mine = np.frombuffer(row.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(terms, mine), len(terms) - 1)
                total += np.bincount(at[terms[at] == mine], minlength=len(terms))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "df"])

    counted = index.select("terms").mapInArrow(count, "term bigint, df bigint")
    out = np.zeros(len(terms), np.int64)
    for row in counted.groupBy("term").agg(F.sum("df").alias("df")).collect():
        out[row.term] = row.df
    return out


def gains(tf: np.ndarray | int, m: np.ndarray) -> np.ndarray:
    """What an occurrence count is worth in documents of the given relative lengths."""
    return 10**9 * tf // (1000 * tf + 12 * m)


class Ranking:
    """The best documents of a query so far."""

    def __init__(self, k: int):
        self.k = k
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document must reach to be ranked."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores[scores > 0]), np.append(self.ids, ids[scores > 0])
        best = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[best], ids[best]


class IndexBlock:
    """One row of the index, ready to be searched for a block of queries."""

    def __init__(self, row: dict, terms: np.ndarray, n_docs: int, n_terms: int):
        def column(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(row[name], kind)

        self.ids, self.known, self.ends = column("ids", np.int64), column("known", bool), column("ends", np.int64)
        self.terms, self.counts = column("terms", np.uint64), column("counts", np.uint32)
        self.m = 75 + 25 * column("lengths", np.int64) * n_docs // n_terms
        self.asked = terms
        slices = column("slices", np.uint8).reshape(row["n_rows"], -1)
        self.held = [np.bitwise_and.reduce(slices[bitmap_rows(terms, level, row["n_rows"])]) for level in LEVELS]
        # The most that a count below the next level is worth, beyond what the level before gave.
        most = [gains(level - 1, self.m) for level in LEVELS[1:]] + [np.full(len(self.m), 10**6)]
        self.steps = np.diff(np.stack(most), axis=0, prepend=0).astype(np.float64)

    def bounds(self, query: Query) -> np.ndarray:
        """An upper bound of every document's score."""
        weights = query.weights.astype(np.float64)
        total = np.zeros(len(self.ids))
        for held, step in zip(self.held, self.steps):
            total += step * (weights @ np.unpackbits(held[query.terms], axis=1, count=len(self.ids)))
        return np.where(self.known, total * (1 + 1e-9), 0)

    def occurrences(self, docs: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """The asked terms in each of ``docs``, sorted, with their counts."""
        found = {}
        for doc in docs.tolist():
            mine = slice(self.ends[doc - 1] if doc else 0, self.ends[doc])
            at = np.minimum(np.searchsorted(self.terms[mine], self.asked), self.terms[mine].size - 1)
            held = np.flatnonzero(self.terms[mine][at] == self.asked)
            found[doc] = held, self.counts[mine][at[held]]
        return found

    def score(self, wanted: list[tuple[Query, Ranking, np.ndarray]]) -> None:
        """Score the wanted documents of each query exactly and rank them."""
        docs = np.unique(np.concatenate([d for _, _, d in wanted])) if wanted else np.zeros(0, np.int64)
        step = max(1, (1 << 22) // len(self.asked))
        for at in range(0, len(docs), step):
            chunk = docs[at : at + step]
            tf = np.zeros((len(chunk), len(self.asked)), np.int64)
            for i, (held, counts) in enumerate(self.occurrences(chunk).values()):
                tf[i, held] = counts
            for query, ranking, mine in wanted:
                mine = mine[(mine >= chunk[0]) & (mine <= chunk[-1])]
                worth = gains(tf[np.searchsorted(chunk, mine)[:, None], query.terms], self.m[mine][:, None])
                ranking.add(worth @ query.weights, self.ids[mine])


def search_index(index: DataFrame, items: DataFrame, k: int = K, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of each query: ``item_id, rank, doc_id, score``."""
    n_docs, n_terms = index.agg(F.sum("n_filled"), F.sum("n_terms")).first()
    ranked = [index.sparkSession.createDataFrame([], "item_id bigint, number bigint, doc_id bigint, score bigint")]
    for terms, queries in query_blocks(items, id_col, text_col) if n_terms else ():
        df = document_frequencies(index, terms)
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()])
        for query in queries:
            query.weights = query.times * weight[query.terms]

        def rank(
            batches: Iterator[pa.RecordBatch], terms: np.ndarray = terms, queries: list[Query] = queries
        ) -> Iterator[pa.RecordBatch]:
            rankings = [Ranking(k) for _ in queries]
            for batch in batches:
                for i in range(batch.num_rows):
                    block = IndexBlock({n: batch[n][i].as_py() for n in batch.schema.names}, terms, n_docs, n_terms)
                    limits = [block.bounds(query) for query in queries]
                    # A ranking that isn't full yet starts with the most promising documents.
                    first = [np.argsort(-bound, kind="stable")[: 2 * k] if r.least == 1 else np.zeros(0, np.int64)
                             for bound, r in zip(limits, rankings)]
                    first = [d[bound[d] > 0] for bound, d in zip(limits, first)]
                    block.score([(q, r, np.sort(d)) for q, r, d in zip(queries, rankings, first) if len(d)])
                    rest = []
                    for query, ranking, bound, done in zip(queries, rankings, limits, first):
                        bound[done] = 0
                        open_ = np.flatnonzero(bound >= ranking.least)
                        if len(open_):
                            rest.append((query, ranking, open_))
                    block.score(rest)
            rows = [(q, r) for q, r in zip(queries, rankings) if len(r.ids)]
            columns = [
                pa.array([q.item_id for q, r in rows for _ in r.ids], pa.int64()),
                pa.array([q.number for q, r in rows for _ in r.ids], pa.int64()),
                pa.array([i for _, r in rows for i in r.ids.tolist()], pa.int64()),
                pa.array([s for _, r in rows for s in r.scores.tolist()], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "number", "doc_id", "score"])

        searched = index.select("n_rows", "ids", "known", "lengths", "ends", "terms", "counts", "slices")
        ranked.append(stored(searched.mapInArrow(rank, ranked[0].schema), "search-results"))
    best_first = Window.partitionBy("item_id", "number").orderBy(F.col("score").desc(), "doc_id")
    out = reduce(DataFrame.unionByName, ranked).withColumn("rank", F.row_number().over(best_first))
    return out.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 ``documents`` most like each ``benchmark`` item."""
    return search_index(signature_index(read_table(spark, base_dir, "documents")), read_table(spark, base_dir, "benchmark"))
