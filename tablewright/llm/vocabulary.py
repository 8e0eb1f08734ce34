"""Word counts of a corpus, added up per task before they are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import Block, blocks, hash_words


ENDINGS = 64


def word_endings(block: Block) -> np.ndarray:
    """One of ``ENDINGS`` numbers for the last two bytes of each word."""
    last = block.data[block.ends - 1].astype(np.int64)
    return (last * 31 + block.data[np.maximum(block.ends - 2, block.starts)]) % ENDINGS


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in a one-column table of texts: ``word``, ``hash``, ``ending``, ``n``.

    ``hash`` is that of the whole word, of which ``word`` has at most the first 40 bytes.
    ``ending`` numbers the last two bytes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0), size=8 << 20):
                hashes, at, counts = np.unique(hash_words(block), return_index=True, return_counts=True)
                raw = block.data.tobytes()
                spans = zip(block.starts[at].tolist(), block.ends[at].tolist())
                words = [raw[a : min(b, a + 40)].decode("utf-8", "ignore") for a, b in spans]
                columns = [
                    pa.array(words, pa.string()),
                    pa.array(hashes.view(np.int64)),
                    pa.array(word_endings(block)[at], pa.int32()),
                    pa.array(counts, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["word", "hash", "ending", "n"])

    counted = texts.mapInArrow(count, "word string, hash bigint, ending int, n bigint")
    return counted.groupBy("word", "hash", "ending").agg(F.sum("n").alias("n"))
