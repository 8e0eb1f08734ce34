"""Compare the sources of a corpus by the words they use, with run-length encoded counts.

Each language has a vocabulary, the terms found in at least ``min_docs`` of its documents, and
each (language, source) group a column of counts over it.  The audit reports how far the
columns of two sources lie apart, and which terms set a source off from its language.

1. Terms are counted per group within each task, then added up.
2. Terms with the same counts in every source are put together, and the vocabulary is sorted by
   these counts.  Every column then has long runs of equal counts, zeros above all.
3. Each task takes a stretch of the sorted vocabulary and run-length encodes its columns.  For a
   pair of sources the run boundaries of both are merged; within a merged run all terms have the
   same two counts, so their distance is worked out once and multiplied by the run's length.

With the share ``p = 1 + floor(10^9 * (count + 1) / (all counts + terms))`` of a term in a group
and ``q`` in what it is compared with, the distance is ``floor((p - q)^2 / q)``.  All arithmetic
is on integers.

Defined results
---------------
* Null texts, languages and sources count as empty text.  A term is a run of letters; only A-Z
  are lower-cased.  Every row is a document, repeated or not.
* A group without terms is compared like any other.  A language without vocabulary has distance 0.
* An empty table gives an empty result.  Other columns are never read.
* One row for each group, not more, passes through the driver: the result has their square.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.storage import stored
from tablewright.llm.terms import as_terms, spelled
from tablewright.llm.words import blocks, hash_words
from tablewright.sources.scan import read_table

MIN_DOCS = 3
TOP_TERMS = 200


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each term by ``lang, source, text``: ``n`` and ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources = (pc.dictionary_encode(batch[k]) for k in ("lang", "source"))
            code = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            for group in np.unique(code):
                rows = np.flatnonzero(code == group)
                for block in blocks(as_terms(batch["text"].take(pa.array(rows))), size=8 << 20):
                    hashes = hash_words(block)
                    order = np.argsort(hashes, kind="stable")
                    doc = np.repeat(np.arange(len(block.counts)), block.counts)[order]
                    new = np.append(True, np.diff(hashes[order]) != 0)[: len(order)]
                    first = np.flatnonzero(new)
                    new_doc = new | np.append(True, np.diff(doc) != 0)[: len(order)]
                    at = order[first]
                    columns = [
                        pa.array([batch["lang"][int(rows[0])].as_py()] * len(first), pa.string()),
                        pa.array([batch["source"][int(rows[0])].as_py()] * len(first), pa.string()),
                        spelled(block.data, block.starts[at], block.ends[at]),
                        pa.array(np.diff(np.append(first, len(order)))),
                        pa.array(np.add.reduceat(new_doc, first, dtype=np.int64) if len(first) else first),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    counted = docs.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """``1 + floor(10^9 * (counts + 1) / total)`` by long division, which can't overflow."""
    rest, out = counts + 1, np.zeros(len(counts), np.int64)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digit
    return out + 1


def encode_runs(counts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal counts ends, and its count."""
    last = np.flatnonzero(np.append(counts[1:] != counts[:-1], True))
    return ends[last], counts[last]


def run_distance(p_runs: tuple[np.ndarray, np.ndarray], q_runs: tuple[np.ndarray, np.ndarray]) -> int:
    """The distance of two columns of shares over all terms under them."""
    bounds = np.union1d(p_runs[0], q_runs[0])
    p = p_runs[1][np.searchsorted(p_runs[0], bounds)]
    q = q_runs[1][np.searchsorted(q_runs[0], bounds)]
    return int(np.sum((p - q) ** 2 // q * np.diff(bounds, prepend=0)))


def pair_distances(vocabulary: DataFrame, totals: dict[str, dict[str, int]]) -> DataFrame:
    """Distances between all sources of a language, each part of the vocabulary in its own task.

    ``vocabulary`` has ``lang`` and ``counts``, the sources of a term with its count in each, and
    their sum ``lang_n``.  ``totals`` gives, by language and source, the sum of all counts and the
    size of the vocabulary.
    """
    runs = vocabulary.groupBy("lang", "lang_n", "counts").agg(F.count("*").alias("length"))
    # The hash splits the many terms with equal sums; Spark samples these three keys, not the counts.
    runs = runs.repartitionByRange("lang", "lang_n", F.xxhash64("counts")).sortWithinPartitions("lang", "counts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str, str], int] = defaultdict(int)
        for batch in batches:
            langs = pc.dictionary_encode(batch["lang"])
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                rows = np.flatnonzero(langs.indices.to_numpy() == code)
                counts = batch["counts"].take(pa.array(rows))
                ends = np.cumsum(batch["length"].to_numpy()[rows])
                term = np.repeat(np.arange(len(rows)), np.diff(counts.offsets.to_numpy()))
                entries = counts.flatten()
                source, n = pc.dictionary_encode(entries.field(0)), entries.field(1).to_numpy()
                codes = {name: i for i, name in enumerate(source.dictionary.to_pylist())}
                order = np.argsort(source.indices.to_numpy(), kind="stable")
                cuts = np.searchsorted(source.indices.to_numpy()[order], np.arange(len(codes) + 1))
                columns = {}
                for name, total in totals[lang].items():
                    column = np.zeros(len(rows), np.int64)
                    if name in codes:
                        mine = order[cuts[codes[name]] : cuts[codes[name] + 1]]
                        column[term[mine]] = n[mine]
                    until, values = encode_runs(column, ends)
                    columns[name] = until, shares(values, total)
                for a, p in columns.items():
                    for b, q in columns.items():
                        if a != b:
                            found[lang, a, b] += run_distance(p, q)
        rows = [(*key, value) for key, value in found.items()]
        names = ["lang", "source", "item", "value"]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(names, row)) for row in rows],
            pa.schema([*((k, pa.string()) for k in names[:3]), ("value", pa.int64())]),
        )

    parts = runs.mapInArrow(compare, "lang string, source string, item string, value bigint")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _share(count: str, total: str) -> str:
    return f"1 + (CAST({count} + 1 AS DECIMAL(20, 0)) * 1000000000) DIV {total}"


def source_divergence(
    docs: DataFrame,
    min_docs: int = MIN_DOCS,
    top_terms: int = TOP_TERMS,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Distances of each source to the others of its language, and the terms that set it off.

    Rows with ``part`` ``pair`` name another source as ``item``; those with ``term`` name one of
    the ``top_terms`` terms that are more frequent in the source than in its language.
    """
    texts = docs.select(
        *(
            F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")).alias(alias)
            for name, alias in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))
        )
    )
    counts = stored(term_counts(texts), "term-counts")
    vocabulary = counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"),
        F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"),
    )
    vocabulary = stored(vocabulary.where(F.col("docs") >= min_docs), "vocabulary")
    by_source = vocabulary.select("lang", "term", "lang_n", F.inline("counts"))

    sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("size"), F.sum("lang_n").alias("lang_sum"))
    sums = by_source.groupBy("lang", "source").agg(F.sum("n").alias("sum"))
    zero = F.lit(0).cast("bigint")
    size = F.coalesce("size", zero)
    groups = texts.select("lang", "source").distinct().join(sizes, "lang", "left").join(sums, ["lang", "source"], "left")
    groups = stored(
        groups.select(
            "lang", "source", (F.coalesce("sum", zero) + size).alias("total"),
            (F.coalesce("lang_sum", zero) + size).alias("lang_total"),
        ),
        "source-groups",
    )
    totals: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.collect():
        totals[row.lang][row.source] = row.total

    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where(F.col("source") != F.col("item"))
    distances = pair_distances(vocabulary, dict(totals))
    pairs = pairs.join(distances, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", zero).alias("value")
    )

    judged = by_source.join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        F.expr(_share("n", "total")).alias("p"), F.expr(_share("lang_n", "lang_total")).alias("q"),
    )
    terms = judged.where("p > q").withColumn("value", F.expr("(p - q) * (p - q) DIV q")).drop("p", "q")

    best_first = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    ranked_terms = terms.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(best_first)).unionByName(ranked_terms)


def divergence_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the sources of ``documents`` differ in their words, by language."""
    return source_divergence(read_table(spark, base_dir, "documents"))
