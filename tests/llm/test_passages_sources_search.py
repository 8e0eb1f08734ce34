"""Repeated passages, source divergence and ranked search against brute-force versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablewright.llm import divergence, passages, search

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
LETTERS = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
ALPHANUMERIC = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
# Names that the operators use for their own columns.
CLASHING = ["mark", "at", "n", "parts", "open", "anchor", "item", "part", "value", "rank", "term", "counts", "size", "p"]


@pytest.fixture(scope="session")
def crowded(documents):
    """The documents with shared passages, a repeated row, null ids and clashing column names."""
    spark = documents.sparkSession
    rng = random.Random(12)
    passage = [f"Word{i}" for i in range(70)]
    rows = []
    for i in range(200, 230):
        own = rng.choices(["lorem", "ipsum", "Dolor", "sit", "2024", "amet"], k=60)
        a = rng.randrange(40)
        own[rng.randrange(60) : 0] = passage[a : a + rng.randint(15, 30)]
        rows.append((i, " ".join(own), "de", f"s{i % 3}", 0))
    rows += [rows[3], (None, rows[4][1], "de", "s1", 0), (None, "x " * 50, None, None, 0)]
    return documents.unionByName(spark.createDataFrame(rows, documents.schema)).withColumns(
        {name: F.lit("clash") for name in CLASHING}
    )


def _terms(pattern, text):
    return [t.translate(LOWER) for t in pattern.findall(text or "")]


def test_repeated_passages(crowded):
    got = passages.drop_repeated_passages(crowded)
    seen, want = set(), Counter()
    different = sorted({(r.doc_id is None, r.doc_id or 0, r.text or "") for r in crowded.collect()})
    times = Counter((r.doc_id, r.text or "") for r in crowded.collect())
    # Of different texts under one id (here: no id) the smaller hash is earlier.
    marks = {r.text or "": r.mark for r in crowded.select("text", F.hash("text").alias("mark")).collect()}
    for no_id, doc_id, text in sorted(different, key=lambda r: (r[0], r[1], marks[r[2]])):
        words = text.encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        left = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        key = None if no_id else doc_id
        want[key, left, len(words), sum(gone)] += times[key, text]
    assert sum(k[3] for k in want) > 1000
    rows = got.collect()
    assert Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in rows) == want
    for r in rows:
        covered = {i for f in r.factors for i in range(f.begin, f.end)}
        assert len(covered) == r.n_removed and all(f.end - f.begin >= 20 for f in r.factors)


def _divergence(rows, min_docs, top):
    docs, tf = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = Counter(_terms(LETTERS, text))
        tf[lang or "", source or ""].update(found)
        docs[lang or ""].update(found.keys())
    want = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (a, s), c in tf.items() if a == lang}
        everything = sum(groups.values(), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return [1 + 10**9 * (counts[t] + 1) // total for t in kept]

        p = {s: shares(c) for s, c in groups.items()}
        q = shares(everything)
        for s in groups:
            pairs = [(-sum((a - b) ** 2 // b for a, b in zip(p[s], p[o])), o.encode(), o) for o in groups if o != s]
            terms = [
                (-((a - b) ** 2 // b), t.encode(), t) for t, a, b in zip(kept, p[s], q) if groups[s][t] and a > b
            ]
            for part, found in ("pair", sorted(pairs)), ("term", sorted(terms)[:top]):
                want |= {(lang, s, part, item, -v, k) for k, (v, _, item) in enumerate(found, 1)}
    return want


def test_source_divergence(crowded):
    got = divergence.source_divergence(crowded, top_terms=5).collect()
    want = _divergence(crowded.select("lang", "source", "text").collect(), 3, 5)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_shares_do_not_overflow():
    import numpy as np

    counts, total = np.array([0, 5, 10**13]), 3 * 10**13
    assert divergence.shares(counts, total).tolist() == [1 + 10**9 * (c + 1) // total for c in counts.tolist()]


def test_ranked_search(spark, crowded):
    items = [(1, "Word3 word4 WORD5 lorem ipsum 2024"), (1, "dolor"), (2, "word " * 3), (3, None), (4, "neverseen"), (2, "word " * 3)]
    items += [(9, " ".join(f"Word{i}" for i in range(70)))]
    table = spark.createDataFrame(items, "item_id int, text string").withColumn("score", F.lit("clash"))
    docs = [(r.doc_id, Counter(_terms(ALPHANUMERIC, r.text))) for r in crowded.collect()]
    docs = [(i, c, sum(c.values())) for i, c in docs if c]
    df = Counter(t for _, c, _ in docs for t in c)
    n_docs, n_terms = len(docs), sum(n for *_, n in docs)
    want = Counter()
    for item, text in set(items):
        scored = []
        for doc, counts, n in docs:
            m = 75 + 25 * n * n_docs // n_terms
            score = 0
            for term, times in Counter(_terms(ALPHANUMERIC, text)).items():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                score += times * weight * (10**9 * counts[term] // (1000 * counts[term] + 12 * m))
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        want.update((item, k, doc, -s) for k, (s, doc) in enumerate(sorted(scored)[:20], 1))
    got = search.search_index(search.signature_index(crowded.repartition(3)), table)
    assert Counter(tuple(r) for r in got.collect()) == want


def test_bounds_are_never_too_low(crowded):
    import numpy as np

    rng = np.random.default_rng(3)
    terms = [np.unique(rng.integers(0, 2**63, n, np.uint64)) for n in (0, 1, 30, 500)]
    counts = [rng.integers(1, 40, len(t)).astype(np.uint32) for t in terms]
    ends = np.cumsum([len(t) for t in terms])
    n_rows, slices = search.signatures(np.concatenate(terms), np.concatenate(counts), ends)
    for doc, (mine, times) in enumerate(zip(terms, counts)):
        for level in search.LEVELS:
            rows = search.bitmap_rows(mine[times >= level], level, n_rows)
            assert np.unpackbits(slices[rows], axis=2)[:, :, doc].all()


def test_empty_tables(spark, no_documents, documents):
    assert passages.drop_repeated_passages(no_documents).count() == 0
    assert divergence.source_divergence(no_documents).count() == 0
    queries = documents.select(F.col("doc_id").alias("item_id"), "text").limit(3)
    assert search.search_index(search.signature_index(no_documents), queries).count() == 0
    assert search.search_index(search.signature_index(documents), queries.limit(0)).count() == 0
    only_null = spark.createDataFrame([(1, None, None, None, 0)], no_documents.schema)
    assert passages.drop_repeated_passages(only_null).first()[:4] == (1, "", 0, 0)
    assert divergence.source_divergence(only_null).count() == 0
    assert search.search_index(search.signature_index(only_null), queries).count() == 0
