"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut into full sequences and a rest.  The pieces
are dealt by hash to groups of bounded size, and each group is packed on its own:
best-fit decreasing first, then a local search that tries to empty the emptiest
sequence.  It moves a document out, or exchanges one or two of its documents for a
smaller one elsewhere; every step fills a fuller sequence at the cost of the emptiest,
so the sum of squared fills rises until the sequence is empty or nothing helps.
Sequences that stay loosely filled are unpacked and packed again together, group by
group, until one group holds them all or packing them again saves less than one
sequence per group, as with many documents of just over half a sequence.

Defined results
---------------
* Every document ends with the end-of-text id, so a null or empty text is one token.
* Rows that share an id are packed one by one, each as its own document.
* An empty table gives an empty result.  Other columns are never read.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import stored
from tablewright.sources.scan import read_table

GROUP_PIECES = 16_384
LOOSE = 0.98

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    length: int = 4096,
    end_id: int = 1,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``length`` tokens.

    ``tokenizer`` is the path of a vocabulary file that every executor can read.
    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` (of the ids as
    little-endian 32-bit integers), and the ids themselves on request.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tablewright.llm.bpe import encoder

        words = encoder(tokenizer)
        try:
            for batch in batches:
                for rows, ids, first in words.encode(batch.column(1)):
                    doc_ids = batch.column(0)[rows.start : rows.stop]
                    yield _pieces(doc_ids, ids, first, length, end_id, with_ids)
        finally:
            words.release()

    chosen = docs.select(
        F.col(f"`{id_col}`").cast("bigint"), F.col(f"`{text_col}`").cast("string")
    ).toDF("doc_id", "text")
    return chosen.mapInArrow(cut, _PIECES + (", ids array<int>" if with_ids else ""))


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, first: np.ndarray, length: int, end_id: int, with_ids: bool
) -> pa.RecordBatch:
    """The pieces of some documents whose ids begin at ``first`` in ``ids``."""
    ends = first[1:]
    ids = np.insert(ids, ends, end_id).astype("<u4")
    begin = first[:-1] + np.arange(len(ends))
    total = np.diff(first) + 1
    count = -(-total // length)
    doc = np.repeat(np.arange(len(ends)), count)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    start = piece * length
    size = np.minimum(total[doc] - start, length)
    at = begin[doc] + start
    raw = memoryview(ids).cast("B")
    sums = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(at.tolist(), size.tolist())]
    columns = {
        "doc_id": doc_ids.take(pa.array(doc)),
        "piece": pa.array(piece, pa.int32()),
        "start": pa.array(start, pa.int64()),
        "length": pa.array(size, pa.int64()),
        "ids_crc32": pa.array(sums, pa.int64()),
    }
    if with_ids:
        bounds = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
        columns["ids"] = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.view(np.int32)))
    return pa.RecordBatch.from_pydict(columns)


def fill_sequences(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence number of each piece; sizes lie between 1 and ``capacity``."""
    bins = _best_fit(sizes, capacity)
    used = np.bincount(bins, sizes).astype(np.int64)
    least = -(-int(sizes.sum()) // capacity)
    while np.count_nonzero(used) > least:
        emptiest = int(np.where(used > 0, used, capacity + 1).argmin())
        before = bins.copy(), used.copy()
        if not _empty(emptiest, sizes, bins, used, capacity):
            bins, used = before
            break
    return np.unique(bins, return_inverse=True)[1]


def _best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Put each piece, largest first, where it leaves the least space."""
    bins = np.zeros(len(sizes), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s is set while some sequence has s tokens of space
    opened = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            number = by_space[space].pop()
            if not by_space[space]:
                spaces &= ~(1 << space)
        else:
            space, number = capacity, opened
            opened += 1
        bins[i] = number
        if space > size:
            by_space[space - size].append(number)
            spaces |= 1 << (space - size)
    return bins


def _empty(donor: int, sizes: np.ndarray, bins: np.ndarray, used: np.ndarray, capacity: int) -> bool:
    """Empty one sequence by moves and exchanges, in place; false if it can't be done."""

    def give(out: list[int], back: int | None, to: int) -> None:
        gain = int(sizes[out].sum()) - (int(sizes[back]) if back is not None else 0)
        bins[out] = to
        if back is not None:
            bins[back] = donor
        used[to] += gain
        used[donor] -= gain

    while used[donor]:
        own = np.flatnonzero(bins == donor)
        own = own[np.argsort(-sizes[own], kind="stable")]
        space = np.where(used > 0, capacity - used, -1)
        space[donor] = -1
        step = None
        for i in own.tolist():
            fits = np.where(space >= sizes[i], space, capacity + 1)
            to = int(fits.argmin())
            if fits[to] <= capacity:
                step = ([i], None, to)
                break
        if step is None:
            room = space[bins]
            largest = 0
            single = [[i] for i in own.tolist()]
            double = [[i, j] for k, i in enumerate(own.tolist()) for j in own[k + 1 :].tolist()]
            for out in single + double:
                gain = sizes[out].sum() - sizes
                gain = np.where((gain > 0) & (gain <= room), gain, 0)
                back = int(gain.argmax())
                if gain[back] > largest:
                    largest, step = gain[back], (out, back, int(bins[back]))
        if step is None:
            return False
        give(*step)
    return True


def pack(pieces: DataFrame, capacity: int = 4096, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``; all its columns are kept.
    """
    fields = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "length"], kind="stable", ignore_index=True)
        bins = fill_sequences(group["length"].to_numpy(), capacity)
        order = np.argsort(bins, kind="stable")
        size, of = group["length"].to_numpy()[order], bins[order]
        ends = np.cumsum(size)
        first = np.flatnonzero(np.diff(of, prepend=-1))
        begin = np.repeat((ends - size)[first], np.diff(np.append(first, len(of))))
        out = group.iloc[order].reset_index(drop=True)
        out["sequence_id"] = out.pop("__group") * 2**32 + of
        out["offset"] = ends - size - begin
        out["__fill"] = np.bincount(of, size)[of] / capacity
        return out

    done: DataFrame | None = None
    # The loosely filled sequences so far, and how many there are.
    loose, count = None, 0
    rest, turn = pieces, 0
    while True:
        groups = max(1, -(-rest.count() // group_pieces))
        dealt = F.pmod(F.xxhash64(F.lit(turn), "doc_id", "piece"), F.lit(groups))
        # Groups of one round are numbered after those of the rounds before.
        number = dealt + F.lit(turn * 2**24)
        packed = stored(
            rest.withColumn("__group", number)
            .groupBy("__group")
            .applyInPandas(place, f"{fields}, sequence_id bigint, offset bigint, __fill double"),
            "packed",
        )
        # Every sequence has one piece at its start.
        filled, open_ = packed.where("offset = 0").agg(
            F.count(F.when(F.col("__fill") >= LOOSE, 1)), F.count(F.when(F.col("__fill") < LOOSE, 1))
        ).first()
        saved = count - filled - open_
        last = groups == 1 or (loose is not None and saved < groups)
        if last:
            full = packed if loose is None or saved >= 0 else loose
        else:
            full = packed.where(F.col("__fill") >= LOOSE)
        full = full.drop("__fill")
        done = full if done is None else done.unionByName(full)
        if last:
            return done
        loose, count = packed.where(F.col("__fill") < LOOSE), open_
        rest = loose.drop("sequence_id", "offset", "__fill")
        turn += 1


def packed_documents(docs: DataFrame, tokenizer: str, length: int = 4096, **options) -> DataFrame:
    """Tokenize and pack ``docs``: one row per piece with its place in a sequence."""
    return pack(stored(token_pieces(docs, tokenizer, length, **options), "pieces"), length)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(read_table(spark, base_dir, "documents"), path)
