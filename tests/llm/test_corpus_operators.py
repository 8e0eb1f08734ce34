"""Operators on text corpora against brute-force versions, round trips and held-out labels."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm import (
    bpe, exact_dedup, language_model, line_dedup, mixing, near_dedup, neighbours, packing, quality, secrets, warc,
)
from tablewright.llm.storage import maybe_in
from tablewright.llm.vocabulary import word_counts
from tablewright.session import new_scratch_dir

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="session")
def rows(documents):
    return documents.collect()


def _index(spark):
    return exact_dedup.DigestIndex(spark, new_scratch_dir(spark, "test-index"), 4)


def test_exact_duplicates(spark, documents, rows):
    got = exact_dedup.find_duplicates(documents, _index(spark), "a").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.text or ""].append(r.doc_id)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:5]) for r in got} == want


def test_exact_duplicates_across_batches_and_reruns(spark, documents, no_documents):
    index = _index(spark)
    first = exact_dedup.drop_duplicates(documents, index, "a").count()
    assert exact_dedup.drop_duplicates(documents, index, "a").count() == first
    assert exact_dedup.drop_duplicates(documents, index, "b").count() == 0
    assert exact_dedup.drop_duplicates(no_documents, index, "c").count() == 0
    twice = documents.unionByName(documents).withColumn("digest", F.lit("x"))
    out = exact_dedup.drop_duplicates(twice, _index(spark), "a")
    assert out.count() == first and out.columns == twice.columns


def test_index_reopened_with_another_number_of_buckets(spark, documents):
    path = new_scratch_dir(spark, "test-index")
    exact_dedup.drop_duplicates(documents, exact_dedup.DigestIndex(spark, path, 8), "a").count()
    joins = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        index = exact_dedup.DigestIndex(spark, path, 4)
        assert index.buckets == 8 and exact_dedup.drop_duplicates(documents, index, "b").count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", joins)


def test_rows_with_repeated_or_null_ids_are_told_apart(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join(rng.choices("abcdefghijklmnop", k=60)) for _ in range(4))
    near = a + " end"
    fields = "doc_id long, text string, source string"
    docs = spark.createDataFrame([(1, a, "x"), (2, a, "x"), (1, b, "x"), (None, c, "y"), (None, a, "y"), (None, d, "y")], fields)
    index = _index(spark)
    left = exact_dedup.drop_duplicates(docs, index, "a")
    assert Counter(r.text for r in left.collect()) == Counter([a, b, c, d])
    assert exact_dedup.drop_duplicates(docs, index, "b").count() == 0
    docs = spark.createDataFrame([(1, near, "x"), (0, a, "x"), (1, b, "x"), (None, c, "y"), (None, near, "y"), (None, d, "y")], fields)
    assert Counter(r.text for r in near_dedup.drop_near_duplicates(docs).collect()) == Counter([a, b, c, d])
    docs = spark.createDataFrame([(1, a, "x"), (1, b, "x"), (None, c, "x"), (None, d, "x")], fields)
    assert Counter(r.text for r in mixing.mixed_documents(docs).collect()) == Counter([a, b, c, d])


def _shingles(text):
    words = [w.decode() for w in WORD.findall((text or "").encode())]
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _near_groups(rows):
    sets = {r.doc_id: _shingles(r.text) for r in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates(documents, no_documents, rows):
    assert {r[0]: tuple(r[1:]) for r in near_dedup.link_near_duplicates(documents).collect()} == _near_groups(rows)
    assert near_dedup.link_near_duplicates(no_documents).count() == 0


def test_near_duplicates_in_a_chain_of_edits(spark):
    """Made-up texts that drift apart: neighbours are alike, the ends of the chain are not."""
    rng = random.Random(6)
    words = [str(n) for n in range(200)]
    texts = []
    for i in range(90):
        words[(i * 67) % 200] = f"new{i}"
        words[(i * 67 + 31) % 200] = f"more{i}"
        texts.append(" ".join(words) if i % 30 else " ".join(rng.choices("abcdefghij", k=200)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = _near_groups(docs.collect())
    assert max(Counter(w[1] for w in want.values()).values()) > 50
    assert {r[0]: tuple(r[1:]) for r in near_dedup.link_near_duplicates(docs).collect()} == want


def test_a_large_group_is_not_compared_all_with_all(spark, monkeypatch):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]

    def edited(words, places):
        return [f"x{rng.random()}" if i in places else w for i, w in enumerate(words)]

    # Made-up edits: one word leaves a text close to the base, five take it just out of reach.
    texts = [base] + [edited(base, [rng.randrange(150)]) for _ in range(150)]
    far = [edited(base, [start + 30 * i for i in range(5)]) for start in rng.choices(range(5, 25), k=100)]
    texts += far + [edited(words, [149]) for words in far[:10]]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    compared, confirmed = [], near_dedup._confirmed

    def counted(pairs, *args):
        compared.append(pairs.count())
        return confirmed(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", counted)
    found = {r[0]: tuple(r[1:]) for r in near_dedup.link_near_duplicates(docs).collect()}
    assert found == _near_groups(docs.collect())
    assert len({group for _, group, _ in found.values()}) == 101
    # The first two comparisons are one for each member or bucket.
    assert sum(compared[2:]) < 2_000


def test_outsiders_of_a_large_bucket_meet_one_insider_each(spark):
    members = spark.range(500).crossJoin(spark.range(8).toDF("key"))
    placed = members.select("key", F.col("id").alias("node"), F.greatest(F.lit(0), F.col("id") - 299).alias("component"))
    pairs = near_dedup._partners(placed).collect()
    assert all(r.a >= 300 > r.b for r in pairs)
    assert max(Counter(r.a for r in pairs).values()) <= 8
    assert len({r.a for r in pairs}) > 190 and len({r.b for r in pairs}) > 100


def test_sketches_of_many_short_texts_take_little_memory():
    samples = np.random.default_rng(4).integers(0, 2**32, (1500, near_dedup.SAMPLES), np.uint32)
    tracemalloc.start()
    sketches = near_dedup.odd_sketches(samples)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20
    assert (sketches[[0, 700, 1499]] == near_dedup.odd_sketches(samples[[0, 700, 1499]])).all()


def test_bitmap_filter_loses_no_match(spark):
    rows = spark.range(100_000).toDF("key")
    found = spark.range(0, 200_000, 200).toDF("key")
    kept = maybe_in(rows, found, "key")
    assert kept.join(found, "key").count() == 500 and kept.count() < 510
    assert maybe_in(rows, found.limit(0), "key").count() == 0


def test_near_duplicates_of_texts_without_words(spark, no_documents):
    rows = [(1, None, None, None, 0), (2, " \n", None, None, 0)]
    docs = spark.createDataFrame(rows, no_documents.schema).repartition(2, "doc_id")
    assert sorted(tuple(r) for r in near_dedup.link_near_duplicates(docs).collect()) == [(1, 0, 1, True), (2, 0, 2, True)]


def test_equal_shingle_sets_have_equal_sums(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=50)) for _ in range(30)]
    table = [(i, t, i) for i, t in enumerate([texts[0], *texts[1:15], texts[0], *texts[15:], texts[0]])]
    signed = near_dedup.signatures(spark.createDataFrame(table, "node long, text string, doc_id long").coalesce(1))
    assert signed.select("set_a", "set_b", "n_shingles").distinct().count() == 30


def test_mixed_sources(documents, no_documents, rows):
    got = {r.doc_id: r for r in mixing.mix_sources(documents).collect()}
    again = {r.doc_id: r for r in mixing.mix_sources(documents.repartition(5)).collect()}
    assert got == again and len(got) == len(rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        size = len(WORD.findall((r.text or "").encode()))
        assert got[r.doc_id].size == size and got[r.doc_id].taken in (0, size, 2 * size, 3 * size)
        sizes[r.source] += size
        taken[r.source] += got[r.doc_id].taken
        targets[r.source] = got[r.doc_id].target
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(t <= 3 * sizes[s] + 1e-6 for s, t in targets.items())
    largest = max(r.size for r in got.values() if r.size < 9000)
    assert all(abs(taken[s] - targets[s]) <= 2 * largest for s in targets if s != "s2")
    assert mixing.mix_sources(no_documents).count() == 0


def test_packed_pieces_hold_the_tokens(documents, no_documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = packing.packed_documents(documents, path, 512, with_ids=True).collect()
    library, pieces, filled = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        filled[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for r in rows:
        own = sorted(pieces[r.doc_id], key=lambda p: p.piece)
        assert [i for p in own for i in p.ids] == [*library.encode(r.text or "", add_special_tokens=False).ids, 1]
        assert all(p.length == 512 for p in own[:-1]) and [p.start for p in own] == [512 * p.piece for p in own]
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    assert len(filled) <= math.ceil(sum(r.length for r in got) / 512) + 1
    assert packing.packed_documents(no_documents, path).count() == 0


def test_encoder_gives_its_memory_back():
    words = bpe.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up words, each another.
    texts = pa.array([" ".join(f"{i:x}q{j}" for j in range(1000)) for i in range(100)])
    tracemalloc.start()
    try:
        before = sum(int(ids.sum()) for _, ids, _ in words.encode(texts))
        held = tracemalloc.get_traced_memory()[0]
        words.release()
        left = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held > 3e6 and left < 3e5
    assert sum(int(ids.sum()) for _, ids, _ in words.encode(texts)) == before


def test_local_search_improves_on_best_fit():
    sizes = np.array([6, 5, 5, 4, 4, 3, 3])
    bins = packing.fill_sequences(sizes, 10)
    assert bins.max() + 1 == 3 and np.bincount(bins, sizes).max() <= 10


def test_packing_ends_when_pieces_leave_gaps(spark):
    # No two pieces of 6 fit a sequence of 10, and the pieces of 4 fill only some of the gaps.
    sizes = [6] * 300 + [4] * 50
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(sizes)], "doc_id long, piece int, length long")
    got = packing.pack(pieces, 10, group_pieces=64).collect()
    assert sorted(r.doc_id for r in got) == list(range(350))
    filled = Counter()
    for r in got:
        filled[r.sequence_id] += r.length
    assert len(filled) == 300 and max(filled.values()) == 10


def test_archives_round_trip(spark):
    # Made-up pages, some with line breaks that look like record borders.
    texts = ["", None, "a\r\n\r\nWARC/1.1\r\n\r\n", "é" * 5000, "x", "x", "x", ""]
    pages = spark.createDataFrame([(i, f"http://h/{i}", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    folder = new_scratch_dir(spark, "test-warc")
    manifest = warc.write_warc(pages, folder, shard_bytes=2000, file_bytes=300)
    got = {r.page_id: r for r in warc.read_warc(manifest, folder).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        last = max(j for j, t in enumerate(texts) if (t or "").encode() == data)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), digest)
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if last == i else ("revisit", last))
        assert got[i].payload == (data if last == i else None)
    assert warc.write_warc(pages.limit(0), new_scratch_dir(spark, "test-warc")).count() == 0


def test_archived_pages_that_share_an_id(spark):
    pages = spark.createDataFrame([(1, "u", "a"), (1, "v", "b"), (2, "w", "a")], "page_id long, url string, html string")
    folder = new_scratch_dir(spark, "test-warc")
    got = warc.read_warc(warc.write_warc(pages, folder), folder).collect()
    assert sorted((r.page_id, r.record_type, r.payload or b"") for r in got) == [
        (1, "response", b"b"), (1, "revisit", b""), (2, "response", b"a")]


@pytest.mark.parametrize("dims", [2, 8])
def test_nearest_vectors(spark, dims):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, dims)).astype(np.float32)
    vectors[100:400] = vectors[0]
    data = [(i, v.tolist()) for i, v in enumerate(vectors)]
    data += [(2000, None), (2001, [0.0] * dims), (2002, [math.nan] * dims), (2003, [None] * dims)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    index = neighbours.build_index(table, shard_vectors=500)
    got = defaultdict(dict)
    for r in neighbours.search(index, table.where("vec_id % 100 = 0")).collect():
        got[r.query_id][r.rank] = r.vec_id, r.score
    hits = 0
    for q in range(0, 1500, 100):
        apart = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(1500), apart)) if i != q][:10]
        assert sorted(got[q]) == list(range(1, 11)) and len({i for i, _ in got[q].values()}) == 10
        assert all(s == pytest.approx(apart[i], abs=1e-12) for i, s in got[q].values())
        hits += len({i for i, _ in got[q].values()} & set(best))
    assert hits >= 0.9 * 150 and set(got) == set(range(0, 1500, 100))


def test_repeated_runs(spark):
    rng = random.Random(2)
    docs = []
    for i in range(40):
        lines = [" ".join([rng.choice("abc")] * 3) for _ in range(rng.randint(0, 9))]
        docs.append((i, "\n".join(lines)))
    docs += [(40, None), (41, docs[3][1]), (42, docs[3][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_runs(table, min_words=6).collect()}
    lines = {i: t.split("\n") if t is not None else [] for i, t in docs}
    symbol = {l: int(np.frombuffer(line_dedup._line_id(l.encode()), np.int64)[0]) for own in lines.values() for l in own}
    suffixes = sorted(([symbol[l] for l in own[at:]], i, at) for i, own in lines.items() for at in range(len(own)))
    gone = set()
    heads = {}
    for keys, i, at in suffixes:
        heads.setdefault(tuple(keys), (i, at))
    for (before, *_), (keys, i, at) in zip(suffixes, suffixes[1:]):
        same = next((n for n, (a, b) in enumerate(zip(before, keys)) if a != b), min(len(before), len(keys)))
        if sum(len(l.split()) for l in lines[i][at : at + same]) >= 6:
            gone |= {(i, at + n) for n in range(same)}
    want = {i: None if t is None else "\n".join(l for n, l in enumerate(lines[i]) if (i, n) not in gone) for i, t in docs}
    assert got == want


def test_quality_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("documents", "labels"))
    held = labels.where("doc_id % 3 = 0")
    scores = quality.score_quality(docs, labels.where("doc_id % 3 != 0")).join(held, "doc_id").collect()
    good, bad = ([r.score for r in scores if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.8
    assert np.mean([r.kept for r in scores if r.quality == 1]) > 0.95
    unlabelled = quality.score_quality(docs.limit(20), labels.limit(0)).collect()
    assert len(unlabelled) == 20 and all(r.kept for r in unlabelled)


def test_threshold_ignores_one_wrong_label():
    scores = np.concatenate([np.full(40, 0.99), [0.001], np.linspace(0.01, 0.6, 20)])
    threshold = quality.best_threshold(scores, np.repeat([1, 0], [41, 20]))
    assert 0.6 < threshold < 0.99


def test_one_wrong_label_lets_no_bad_documents_through(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("documents", "labels"))
    known = sorted((r.doc_id, r.quality) for r in labels.join(docs.select("doc_id"), "doc_id").collect())
    good = [i for i, q in known if q == 1]
    # Every fifth good label is held out for the threshold; one of them is made wrong here.
    wrong = next(i for i, q in known if q == 0 and (sum(g < i for g in good) + 1) % 5 == 0)
    spoilt = labels.withColumn("quality", F.when(F.col("doc_id") == wrong, 1).otherwise(F.col("quality")))
    judged = {r.doc_id: r.kept for r in quality.score_quality(docs, spoilt).collect()}
    assert np.mean([judged[i] for i, q in known if q == 0]) < 0.1
    assert np.mean([judged[i] for i in good]) > 0.95


def test_likelihood_prefers_real_word_order(spark):
    # Made-up language in which each word is followed by the next in a cycle.
    words = ["alpha", "beta", "gamma", "delta", "omega", "sigma", "theta", "kappa"]
    rng = random.Random(3)
    ordered = [" ".join(words[(s + k) % 8] for k in range(400)) for s in range(60)]
    mixed = [" ".join(rng.sample(t.split(), 400)) for t in ordered[:3]]
    texts = [*ordered, *mixed, None, " "]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    got = {r.doc_id: r for r in language_model.score_documents(table).collect()}
    assert min(got[i].mean_log_likelihood for i in range(60)) > max(got[i].mean_log_likelihood for i in range(60, 63))
    assert got[63].words == got[64].words == 0 and got[63].log_likelihood is None


def test_steps_to_a_symbol_grow_with_the_logarithm_of_its_rank():
    count = 1000
    symbols = np.arange(count)
    at, node, side, _ = language_model._way(symbols, count)
    assert np.bincount(at, minlength=count).tolist() == [(s + 1).bit_length() - 1 for s in range(count)]
    assert len(set(zip(node.tolist(), side.tolist()))) >= count - 10 and np.all(np.unique(node) == np.arange(node.max() + 1))


def test_probabilities_of_all_symbols_add_up_to_one():
    count = 127  # all trees are full
    w = language_model._unpacked(language_model._first_weights(count), count)
    near = np.tile([3, 70, 126, count], (count, 1))
    assert np.exp(language_model.log_probabilities(w, near, np.arange(count))).sum() == pytest.approx(1, abs=1e-4)


def test_every_word_is_a_training_target(documents, rows):
    texts, seen = documents.select("text"), 0
    for turn in range(2):
        start = language_model._first_weights(64)
        seen += language_model._trained(texts, np.zeros(0, np.uint64), start, turn, 2).where("slice = 0").agg(F.sum("words")).first()[0]
    assert seen == sum(len(WORD.findall((r.text or "").encode())) for r in rows)


def test_vocabulary_grows_with_the_corpus(spark):
    # Long words that differ only in the middle are counted apart.
    words = [f"{'x' * 40}{i}{'y' * 5}" for i in range(3000)]
    texts = spark.createDataFrame([(" ".join(words),)] * 5 + [("rare " + words[0],)], "text string")
    frequent, behind = language_model.frequent_words(word_counts(texts))
    assert len(set(frequent.tolist())) == 3000 and behind.sum() == 64 + 3000


def test_assigned_values_are_proposed_whatever_they_hold():
    # Made-up credentials.
    cases = {
        'password = "hunter2secret"': "hunter2secret",
        "passphrase: correcthorsebatterystaple": "correcthorsebatterystaple",
        "DB_PASSWORD='p$ss w!rd'": "p$ss w!rd",
        "export API_KEY=9f86d081884c7d659a2f;": "9f86d081884c7d659a2f",
        '{"apiToken": "x!"}': "x!",
        "https://h/?token=ab!c&page=2": "ab!c",
        "BUILD=9f86d081884c7d659a2f": "9f86d081884c7d659a2f",
        "see QWxhZGRpbjpvcGVuIH1== there": "QWxhZGRpbjpvcGVuIH1==",
    }
    for text, value in cases.items():
        assert [text[a:b] for a, b in secrets.proposed_spans(text)] == [value], text
    assert secrets.proposed_spans("plain words, a short id4 and nothing else") == []


def test_secret_filter(spark):
    # Made-up credentials and addresses.
    rng = random.Random(5)
    texts = []
    for i in range(80):
        key = "".join(rng.choices("0123456789abcdef", k=40))
        texts.append(f'some words token = "{key}" more' if i % 2 else f"write to person.{i}@mail{i}.example.com today")
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate([*texts, None])], "doc_id long, text string, source string")
    found = secrets.propose(docs, secrets.common_words(docs.select("text")))
    model = secrets.train_filter(found.where("doc_id < 60").withColumn("label", F.col("doc_id") % 2))
    got = {r.doc_id: r.is_secret for r in secrets.filter_findings(found, model).collect()}
    assert got == {i: i % 2 == 1 for i in range(80)}
    assert all(r.is_secret for r in secrets.filter_findings(found, None).collect())
