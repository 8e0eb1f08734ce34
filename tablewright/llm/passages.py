"""Delete passages that repeat earlier text, found by relative Lempel-Ziv parsing.

A document is written as a row of factors, stretches of words that also stand earlier in the
corpus, and of words that don't.  Factors of at least ``window`` words are duplicates.

1. All texts are cut into reference blocks.  The rarest-looking run of ``GRAM`` words in a
   window, the one with the smallest hash, is its anchor; neighbouring windows with the same
   anchor make a block.  So equal passages are cut alike wherever they stand.
2. The blocks are indexed by anchor and by the hash of all their words, each with its first
   place in the corpus.  Every document is compared with every indexed block by joining on these.
3. A block that also stands earlier is taken whole.  Blocks that follow each other both here
   and at their source grow into one factor.
4. Where a factor ends, its last block is cut differently from the source's.  The blocks that
   share an anchor but not all words are therefore compared window by window.

The anchor and the block or window must agree in 64 bits each.

Defined results
---------------
* Earlier means a smaller document id, or the same document and an earlier word.  Null ids
  come last.  All windows are judged on the input, not on what is left.
* Rows that share an id and a text are one document; of different texts under one id, the one
  with the smaller text hash is earlier.
* A null text has no words and becomes the empty text.  Texts may have any length; one text
  is held by one task.
* An empty table gives an empty result.  Other columns are neither read nor returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import stored
from tablewright.llm.words import Block, blocks, hash_words, mix
from tablewright.sources.scan import read_table

WINDOW = 20
GRAM = 8
LAST_ID = 2**63 - 1

# An odd number and its inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RunHashes:
    """Hashes of any run of words of a block, each from two sums over the words before."""

    def __init__(self, block: Block):
        words = hash_words(block)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * _powers(_BASE, len(words)), out=self.sums[1:])
        self.shift = _powers(_INVERSE, len(words))

    def of(self, at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hashes of the ``length`` words from each place in ``at``."""
        total = (self.sums[at + length] - self.sums[at]) * self.shift[at]
        return mix(total + np.asarray(length, np.uint64))


def smallest_places(values: np.ndarray, width: int) -> np.ndarray:
    """Where in each ``width`` neighbouring values the smallest stands; of equal ones the first."""
    least = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[: len(least) - step], least[step:])
        covered += step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def cut_blocks(block: Block, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """The reference blocks of some texts: text number, first word, windows, anchor, content."""
    n_windows = np.maximum(block.counts - window + 1, 0)
    if not n_windows.any():
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    runs = RunHashes(block)
    gram = min(GRAM, window)
    grams = runs.of(np.arange(len(block.starts) - gram + 1), gram)
    before = np.cumsum(n_windows) - n_windows
    text = np.repeat(np.arange(len(n_windows)), n_windows)
    at = (block.first[:-1] - before)[text] + np.arange(len(text))
    anchor = smallest_places(grams, window - gram + 1)[at]
    new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    n = np.diff(np.append(new, len(at)))
    content = runs.of(at[new], n + window - 1)
    return text[new], at[new] - block.first[text[new]], n, grams[anchor[new]], content


def reference_blocks(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """All blocks of a table of ``doc_id, mark, text``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                text, at, n, anchor, content = cut_blocks(block, window)
                rows = pa.array(text + block.rows.start)
                columns = [
                    batch["doc_id"].take(rows), batch["mark"].take(rows),
                    pa.array(at, pa.int32()), pa.array(n, pa.int32()),
                    pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "mark", "at", "n", "anchor", "content"])

    return texts.mapInArrow(cut, "doc_id bigint, mark int, at int, n int, anchor bigint, content bigint")


def window_hashes(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every window of the blocks listed in ``open`` of a table of ``doc_id, mark, text, open``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opened = batch["open"]
            ends, parts = opened.offsets.to_numpy(), opened.values
            places, counts = (parts.field(k).to_numpy() for k in (0, 1))
            anchors = parts.field(2)
            for block in blocks(batch["text"]):
                rows = np.arange(block.rows.start, block.rows.stop)
                mine = np.arange(ends[rows[0]], ends[rows[-1] + 1])
                text = np.repeat(rows, np.diff(ends[rows[0] : rows[-1] + 2]))
                n = counts[mine].astype(np.int64)
                each = np.repeat(np.arange(len(mine)), n)
                at = places[mine][each] + np.arange(len(each)) - (np.cumsum(n) - n)[each]
                found = RunHashes(block).of(block.first[text[each] - rows[0]] + at, window)
                columns = [
                    batch["doc_id"].take(pa.array(text[each])), batch["mark"].take(pa.array(text[each])),
                    pa.array(at, pa.int32()), pa.array(np.ones(len(at)), pa.int32()),
                    anchors.take(pa.array(mine[each])), pa.array(found.view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "mark", "at", "n", "anchor", "content"])

    return texts.mapInArrow(hashed, "doc_id bigint, mark int, at int, n int, anchor bigint, content bigint")


def _index(parts: DataFrame) -> DataFrame:
    """The first place of each content, and how often it stands in the corpus."""
    return parts.groupBy("anchor", "content").agg(
        F.min(F.struct("doc_id", "mark", "at", "n")).alias("source"), F.count("*").alias("times")
    )


def _copies(parts: DataFrame, index: DataFrame) -> DataFrame:
    """The blocks or windows that stand earlier too, with their first place."""
    later = F.struct("doc_id", "mark", "at") != F.struct("source.doc_id", "source.mark", "source.at")
    found = parts.join(index.where("times > 1"), ["anchor", "content"]).where(later)
    return found.select(
        "doc_id", "mark", "at", "n",
        F.col("source.doc_id").alias("source_id"), F.col("source.at").alias("source_at"),
    )


def copied_parts(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Blocks and single windows that repeat earlier text: place, number of windows and source."""
    cut = stored(reference_blocks(texts, window), "reference-blocks")
    repeated = cut.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    shared = stored(cut.join(repeated, "anchor", "left_semi"), "shared-blocks")
    index = stored(_index(shared), "block-index")
    varied = index.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1").select("anchor")
    opened = (
        index.join(varied, "anchor", "left_semi")
        .groupBy("source.doc_id", "source.mark")
        .agg(F.collect_list(F.struct("source.at", "source.n", "anchor")).alias("open"))
    )
    windows = stored(window_hashes(texts.join(opened, ["doc_id", "mark"]), window), "open-windows")
    return _copies(shared, index).unionByName(_copies(windows, _index(windows)))


def factors(at: np.ndarray, n: np.ndarray, source: np.ndarray, source_at: np.ndarray) -> np.ndarray:
    """Numbers of the parts that begin a factor; the others go on where the part before ended."""
    on = (at[1:] == at[:-1] + n[:-1]) & (source[1:] == source[:-1])
    on &= source_at[1:] - source_at[:-1] == n[:-1]
    return np.flatnonzero(np.append(True, ~on)[: len(at)])


FACTOR = "struct<begin:int,end:int,source_id:bigint,source_begin:int>"


def drop_repeated_passages(
    docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text``, ``n_words``, ``n_removed``, ``factors``.

    ``text`` has the words that are left, with one space between them.  ``factors`` lists the
    deleted stretches by word number, which may overlap, and where each stands first.
    """
    text = F.col(f"`{text_col}`").cast("string")
    own_id = F.col(f"`{id_col}`").cast("bigint")
    texts = docs.select(
        own_id.alias("own_id"), F.coalesce(own_id, F.lit(LAST_ID)).alias("doc_id"),
        F.hash(text).alias("mark"), F.coalesce(text, F.lit("")).alias("text"),
    )
    parts = F.struct("at", "n", "source_id", "source_at")
    # Rows that are equal in id and text bring the same blocks twice.
    one_each = texts.select("doc_id", "mark", "text")
    found = copied_parts(one_each, window).groupBy("doc_id", "mark").agg(
        F.array_sort(F.collect_set(parts)).alias("parts")
    )
    joined = texts.join(stored(found, "copied-parts"), ["doc_id", "mark"], "left").select("own_id", "text", "parts")

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed, deleted = [], [], [], []
            for text, found in zip(batch["text"], batch["parts"]):
                words = text.as_buffer().to_pybytes().split()
                n_words.append(len(words))
                spans = []
                if found.is_valid:
                    at, n, source, source_at = (found.values.field(k).to_numpy() for k in range(4))
                    new = factors(at, n, source, source_at)
                    last = np.append(new[1:], len(at)) - 1
                    begin, end = at[new], at[last] + n[last] + window - 1
                    bounds = np.bincount(begin, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
                    words = list(compress(words, np.cumsum(bounds)[:-1] == 0))
                    spans = [
                        dict(zip(("begin", "end", "source_id", "source_begin"), row))
                        for row in zip(begin.tolist(), end.tolist(), source[new].tolist(), source_at[new].tolist())
                    ]
                kept.append(b" ".join(words))
                n_removed.append(n_words[-1] - len(words))
                deleted.append(spans)
            fields = pa.struct(
                {"begin": pa.int32(), "end": pa.int32(), "source_id": pa.int64(), "source_begin": pa.int32()}
            )
            columns = [
                batch["own_id"], pa.array(kept, pa.binary()).cast(pa.string()),
                pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                pa.array(deleted, pa.list_(fields)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed", "factors"])

    schema = f"doc_id bigint, text string, n_words bigint, n_removed bigint, factors array<{FACTOR}>"
    return joined.mapInArrow(shorten, schema)


def documents_without_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of 20 words or more, and a digest of the rest."""
    left = drop_repeated_passages(read_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
