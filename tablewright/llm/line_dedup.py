"""Delete line runs that repeat across or within documents, with a suffix array.

Every line is a symbol, the hash of its bytes, and every line of a document begins a suffix:
the lines from there to the document's end.  Prefix doubling sorts the suffixes.  After
round k those that share 2^k lines form a class, numbered by its place in the sorted order
among the suffixes with the same first line; the next round splits classes by the class of
the suffix 2^k lines further on.  Suffixes alone in their class are settled and drop out, so
only repeated text is carried on.

Suffixes that share a run of lines stand next to each other in the sorted order.  The lines
that a suffix has in common with the one before it are a later copy; they are deleted if
they hold at least ``min_words`` words.  So of every repeated run, at any number of copies,
the one that comes first in suffix order stays, and no line disappears from the corpus
altogether.  Equal suffixes are ordered by document id and line.

Defined results
---------------
* Lines end at line feeds.  A null text has no lines and stays null; an empty text has one.
* Rows that share an id and a text are one document.  Of different texts under one id only
  the one that sorts last by its lines is judged; another stays whole if it has another number of lines.
* An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import stored
from tablewright.operators.prefix import running_sums
from tablewright.sources.scan import read_table

MIN_WORDS = 50


def _line_id(line: bytes) -> bytes:
    return hashlib.blake2b(line, digest_size=8).digest()


def line_table(texts: DataFrame) -> DataFrame:
    """Per row of ``doc_id, text``: hashes of its lines, and words before each line and in all."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, words = [], []
            for text in batch.column(1):
                parts = text.as_buffer().to_pybytes().split(b"\n") if text.is_valid else []
                ids.append(np.frombuffer(b"".join(map(_line_id, parts)), np.int64))
                words.append(np.cumsum([0, *(len(p.split()) for p in parts)]))
            columns = [
                batch.column(0),
                pa.array(ids, pa.list_(pa.int64())),
                pa.array(words, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lines", "words"])

    return texts.mapInArrow(lines, "doc_id bigint, lines array<bigint>, words array<bigint>")


def suffix_classes(lines: DataFrame) -> DataFrame:
    """Sort the suffixes that begin with a repeated line.

    Returns ``doc_id``, ``at`` (the line where the suffix begins), ``line`` (its first symbol),
    ``place`` (how many suffixes with that symbol sort before its class) and ``size`` (suffixes
    in the class; more than one only if they are equal to the end of their documents).
    """
    every = lines.select("doc_id", F.posexplode("lines").alias("at", "line"))
    repeated = every.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").select("line")
    open_ = stored(every.join(stored(repeated, "repeated-lines"), "line").select("doc_id", "at", "line"), "suffixes")
    # A suffix can meet a line that occurs once only right after repeated ones.
    after = open_.select("doc_id", (F.col("at") + 1).alias("at"))
    bounds = every.join(after.join(open_, ["doc_id", "at"], "left_anti"), ["doc_id", "at"], "left_semi")
    zero = F.lit(0).cast("bigint")
    open_ = open_.withColumn("place", zero)
    ranks = stored(open_.unionByName(bounds.select("doc_id", "at", "line", zero.alias("place"))), "ranks")
    done, step = [], 1
    while True:
        ahead = ranks.select(
            "doc_id",
            (F.col("at") - step).alias("at"),
            F.col("line").alias("next_line"),
            F.col("place").alias("next_place"),
        )
        keyed = stored(open_.join(ahead, ["doc_id", "at"], "left"), "keyed-suffixes")
        split = keyed.groupBy("line", "place", "next_line", "next_place").agg(F.count("*").alias("size"))
        # The end of a document sorts before any line.
        chunk = F.coalesce(F.shiftright("next_line", 52), F.lit(-(2**12)).cast("bigint"))
        order = [F.col("next_line").asc_nulls_first(), F.col("next_place").asc_nulls_first()]
        counted = running_sums(
            split.withColumn("__chunk", chunk), ["line", "place"], order, "__chunk", {"upto": F.col("size")}
        )
        classes = counted.select(
            F.col("line").alias("l"), F.col("place").alias("p"),
            F.col("next_line").alias("nl"), F.col("next_place").alias("np"),
            "size", (F.col("place") + F.col("upto") - F.col("size")).alias("new_place"),
        )
        classes = stored(classes, "suffix-classes")
        same = (
            (keyed["line"] == classes["l"]) & (keyed["place"] == classes["p"])
            & keyed["next_line"].eqNullSafe(classes["nl"]) & keyed["next_place"].eqNullSafe(classes["np"])
        )
        placed = stored(
            keyed.join(classes, same).select(
                "doc_id", "at", "line", F.col("new_place").alias("place"), "size",
                F.col("next_line").isNull().alias("ended"),
            ),
            "placed-suffixes",
        )
        settled = F.col("ended") | (F.col("size") == 1)
        done.append(placed.where(settled).drop("ended"))
        open_ = placed.where(~settled).select("doc_id", "at", "line", "place")
        if open_.isEmpty():
            break
        moved = placed.select("doc_id", "at", "line", "place")
        ranks = ranks.join(moved, ["doc_id", "at"], "left_anti").unionByName(moved)
        ranks = stored(ranks.join(open_.select("doc_id").distinct(), "doc_id", "left_semi"), "ranks")
        step *= 2
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def shared_lengths(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> np.ndarray:
    """How many symbols ``a`` from ``at_a`` and ``b`` from ``at_b`` have in common, pair by pair."""
    out = np.zeros(len(at_a), np.int64)
    shift = at_b - at_a
    for s in np.unique(shift):
        low, high = max(0, -s), min(len(a), len(b) - s)
        stops = np.append(np.flatnonzero(a[low:high] != b[low + s : high + s]) + low, high)
        mine = shift == s
        out[mine] = stops[np.searchsorted(stops, at_a[mine])] - at_a[mine]
    return out


def repeated_runs(lines: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The later copies among the lines of ``line_table``: ``doc_id``, ``begin``, ``end``."""
    suffixes = stored(suffix_classes(lines), "suffix-array")
    # One member stands for a class of equal suffixes: the first by document and line.
    first = F.min(F.struct("doc_id", "at"))
    heads = suffixes.groupBy("line", "place", "size").agg(first.alias("head"))
    heads = stored(heads, "class-heads")
    to_end = (
        suffixes.where("size > 1")
        .join(heads.select("line", "place", "head"), ["line", "place"])
        .where(F.struct("doc_id", "at") != F.col("head"))
        .groupBy("doc_id")
        .agg(F.min("at").cast("int").alias("begin"))
        .join(lines.select("doc_id", "words"), "doc_id")
        .select("doc_id", "begin", (F.size("words") - 1).alias("end"), "words")
        .where(F.get("words", F.col("end")) - F.get("words", F.col("begin")) >= min_words)
        .drop("words")
    )
    before = heads.select("line", (F.col("place") + F.col("size")).alias("place"), F.col("head").alias("other"))
    pairs = (
        heads.join(before, ["line", "place"])
        .groupBy(F.col("head.doc_id").alias("doc_id"), F.col("other.doc_id").alias("other_id"))
        .agg(F.collect_list(F.struct(F.col("head.at").alias("a"), F.col("other.at").alias("b"))).alias("starts"))
        .select("doc_id", "other_id", F.col("starts.a").alias("a"), F.col("starts.b").alias("b"))
    )
    others = lines.select(F.col("doc_id").alias("other_id"), F.col("lines").alias("other_lines"))
    both = pairs.join(lines, "doc_id").join(others, "other_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("lines", "other_lines", "words", "a", "b")
        for batch in batches:
            doc, begins, ends = [], [], []
            for i in range(batch.num_rows):
                mine, other, words, a, b = (batch[n][i].values.to_numpy() for n in names)
                end = a + shared_lengths(mine, other, a, b)
                long = words[end] - words[a] >= min_words
                order = np.argsort(a[long], kind="stable")
                begin, end = a[long][order], np.maximum.accumulate(end[long][order])
                new = np.ones(len(begin), bool)
                new[1:] = begin[1:] > end[:-1]
                last = np.append(new[1:], True)[: len(begin)]
                doc += [batch["doc_id"][i].as_py()] * int(new.sum())
                begins += begin[new].tolist()
                ends += end[last].tolist()
            columns = [pa.array(doc, pa.int64()), pa.array(begins, pa.int32()), pa.array(ends, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "begin", "end"])

    chosen = both.select("doc_id", "lines", "other_lines", "words", "a", "b")
    return to_end.unionByName(chosen.mapInArrow(compare, "doc_id bigint, begin int, end int"))


def drop_repeated_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``text`` without later copies of line runs, ``n_lines`` and ``removed_lines``."""
    texts = docs.select(
        F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text")
    )
    one_each = line_table(texts).groupBy("doc_id").agg(F.max(F.struct("lines", "words")).alias("judged"))
    lines = stored(one_each.where("doc_id IS NOT NULL").select("doc_id", "judged.*"), "document-lines")
    runs = repeated_runs(lines, min_words).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("runs")
    )
    judged = runs.join(lines.select("doc_id", F.size("lines").alias("judged_lines")), "doc_id")
    found = texts.join(stored(judged, "line-runs"), "doc_id", "left").withColumn("all", F.split("text", "\n", -1))

    def stays(line: Column, at: Column) -> Column:
        return ~F.exists("runs", lambda run: (run["begin"] <= at) & (at < run["end"]))

    whole = F.col("runs").isNull() | (F.col("judged_lines") != F.size("all"))
    left = F.when(whole, F.col("all")).otherwise(F.filter("all", stays))
    return found.select(
        "doc_id",
        F.array_join(left, "\n").alias("text"),
        F.coalesce(F.size("all"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("all") - F.size(left), F.lit(0)).alias("removed_lines"),
    )


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` without later copies of runs of at least 50 words."""
    return drop_repeated_runs(read_table(spark, base_dir, "documents"))
