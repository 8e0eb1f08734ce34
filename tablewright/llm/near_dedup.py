"""Near-duplicate documents by MinHash banding and odd sketches.

A document is the set of its distinct five-word shingles; two documents are linked
when their sets have a Jaccard similarity of at least the threshold.  The steps:

1. One pass over the texts takes 2048 MinHash samples of each set.  The first 128 make 32
   band keys of four samples.  All of them make an odd sketch: each flips one of 4096 bits,
   so the XOR of two sketches has few bits set exactly when the samples mostly agree.
2. Documents with equal sets form a class; only its smallest id goes on.
3. Every document is compared with the smallest one that it shares a band bucket with.
   Odd sketches discard the pairs that are clearly too different, and the full shingle
   sets decide the rest.  Connected components of these links join most of each large
   group of copies at the cost of one comparison per member.
4. In each bucket the members outside its largest component are each compared with one
   member of that component.  Partners are drawn by hash, another in each bucket, so a
   document that resembles a fair part of a large group meets a similar one.
5. Small buckets that still hold several components have their members compared across
   components, again by sketch first.
6. In larger ones, each member is compared with a typical one, the reference.  If a set isn't
   linked with the reference, a set that it is linked with differs from the reference in much
   the same shingles.  So only members that share enough of their differences are compared,
   not all with all.

So every pair of a bucket is either in one component already or decided on the full sets.

A pair at the threshold shares no bucket with a probability of 5e-6; more similar pairs
are missed less often.

Defined results
---------------
* A text with fewer than five words has one shingle, all its words.  A text without
  words, or null, has none and is linked with nothing.
* Rows that share an id are judged one by one, each by its own text.
* An empty table gives an empty result.  Other columns are never read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import matched, maybe_in, stored
from tablewright.llm.words import Block, blocks, hash_shingles, mix
from tablewright.operators.graph import connected_components
from tablewright.sources.scan import read_table

SAMPLES = 2048
BANDS, BAND_SAMPLES = 32, 4
SKETCH_BITS = 4096
# Rows sketched at once: short texts come by the thousand, and each needs some 150 KB meanwhile.
SKETCH_ROWS = 128
# Four standard deviations of the similarity that two sketches show when it is near 0.75.
SLACK = 0.054
# Buckets of more members than this are compared through a reference.
PAIRWISE = 32
WORDS = [f"s{i}" for i in range(SKETCH_BITS // 64)]

_RNG = np.random.default_rng(20)
_FACTOR = _RNG.integers(0, 2**31, SAMPLES, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _RNG.integers(0, 2**32, SAMPLES, np.uint32)


def shingle_sets(block: Block, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a block."""
    hashes, first = hash_shingles(block, size)
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def min_hashes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``SAMPLES`` minima for each non-empty set, one set per row."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), SAMPLES), np.uint32)
    for i in range(SAMPLES if len(starts) else 0):
        out[:, i] = np.minimum.reduceat(short * _FACTOR[i] + _SHIFT[i], starts)
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Fold each row of samples into the parities of ``SKETCH_BITS`` counters."""
    out = np.empty((len(samples), len(WORDS)), np.int64)
    for at in range(0, len(samples), SKETCH_ROWS):
        out[at : at + SKETCH_ROWS] = _parities(samples[at : at + SKETCH_ROWS])
    return out


def _parities(samples: np.ndarray) -> np.ndarray:
    numbered = samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))
    bit = (mix(numbered) % np.uint64(SKETCH_BITS)).astype(np.int64)
    cells = bit + SKETCH_BITS * np.arange(len(samples))[:, None]
    odd = np.bincount(cells.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1).view(np.int64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each row."""
    parts = samples[:, : BANDS * BAND_SAMPLES].astype(np.uint64).reshape(-1, BANDS, BAND_SAMPLES)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        keys = mix(keys + parts[:, :, i] * np.uint64(0x9E3779B97F4A7C15))
    return keys.view(np.int64)


def _node(id_col: str, text_col: str) -> Column:
    """A key of a row's id and text: ids alone may repeat or be null."""
    return F.xxhash64(F.col(f"`{id_col}`").cast("bigint"), F.col(f"`{text_col}`").cast("string"))


def signatures(docs: DataFrame, shingle: int = 5) -> DataFrame:
    """Per row of ``node, text, doc_id``: set size, two sums that identify the set, sketch, bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), lower=True):
                ids = batch.column(0)[block.rows]
                sets = shingle_sets(block, shingle)
                size = np.array([len(s) for s in sets], np.int64)
                shingles, bounds = np.concatenate(sets), np.concatenate([[0], np.cumsum(size)])
                filled = size > 0
                samples = min_hashes(shingles, bounds)
                sketch = np.zeros((len(size), len(WORDS)), np.int64)
                sketch[filled] = odd_sketches(samples)
                keys = pa.array(band_keys(samples).ravel())
                ends = np.concatenate([[0], np.cumsum(BANDS * filled)]).astype(np.int32)
                # A plain 0 in front would turn the sums into floats, which round.
                zero = np.zeros(1, np.uint64)
                total = np.concatenate([zero, np.cumsum(shingles)])[bounds]
                mixed = np.concatenate([zero, np.cumsum(mix(shingles))])[bounds]
                columns = {
                    "node": ids,
                    "doc_id": batch.column(2)[block.rows],
                    "n_shingles": pa.array(size),
                    "set_a": pa.array(np.diff(total).view(np.int64)),
                    "set_b": pa.array(np.diff(mixed).view(np.int64)),
                    **{name: pa.array(sketch[:, i]) for i, name in enumerate(WORDS)},
                    "bands": pa.ListArray.from_arrays(pa.array(ends), keys),
                }
                yield pa.RecordBatch.from_pydict(columns)

    longs = ", ".join(f"{n} bigint" for n in ["node", "doc_id", "n_shingles", "set_a", "set_b", *WORDS])
    return docs.mapInArrow(sign, f"{longs}, bands array<bigint>")


def _sketch(name: str) -> Column:
    return F.struct("n_shingles", *WORDS).alias(name)


def sketches_agree(a: str, b: str, threshold: float) -> Column:
    """Whether two odd sketches allow a similarity of ``threshold``.

    The expected number of differing bits at similarity J is n/2 (1 - exp(-4k(1 - J)/n))
    for k samples and n bits; the limit is that of a similarity ``SLACK`` lower.  Sets whose
    sizes alone rule the threshold out don't agree either.
    """
    apart = 4 * SAMPLES * (1 + SLACK - threshold) / SKETCH_BITS
    most = SKETCH_BITS / 2 * (1 - math.exp(-apart))
    bits = [F.bit_count(F.col(f"{a}.{w}").bitwiseXOR(F.col(f"{b}.{w}"))) for w in WORDS]
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    possible = F.least(*sizes) >= F.greatest(*sizes) * F.lit(threshold - 1e-9)
    return possible & (reduce(lambda x, y: x + y, bits) <= F.lit(int(most)))


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int, shingle: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough.

    The texts travel to the pairs, not their sets, which take several times the space.
    """

    def sets_of(column: pa.Array) -> Iterator[np.ndarray]:
        for block in blocks(column, lower=True):
            yield from shingle_sets(block, shingle)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(sets_of(batch["text_a"]), sets_of(batch["text_b"])):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint")


def _differences(near: DataFrame, texts: DataFrame, percent: int, shingle: int) -> DataFrame:
    """Compare each ``node`` with its ``reference``: are they ``linked``, and which shingles has only one of them?

    Sets a and b are linked if at most k (|a| + |b|) shingles are in only one of them, for
    k = (100 - percent) / (100 + percent).  Of x and y differences from one reference they share
    (x + y - k (|a| + |b|)) / 2 at least then: half of what ``excess``, x - k |a|, adds up to for both.
    ``least`` is the number that a node shares with any set linked with it but not with the reference,
    ``any_set`` the number that it shares with any set linked with it.
    """
    k = (100 - percent) / (100 + percent)

    def sets_of(column: pa.Array) -> Iterator[np.ndarray]:
        for block in blocks(column, lower=True):
            yield from shingle_sets(block, shingle)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for x, r in zip(sets_of(batch["text"]), sets_of(batch["text_r"])):
                own = np.setdiff1d(x, r, assume_unique=True)
                apart = np.concatenate([own, np.setdiff1d(r, x, assume_unique=True)])
                shared, total = len(x) - len(own), len(apart)
                linked = 100 * shared >= percent * (shared + total)
                # A set linked with x has at most 100 / percent times its size, and is nearly as far from r.
                any_set = max(1, math.ceil(total - k * len(x) * (1 + 100 / percent) - 1e-6))
                least = max(any_set, math.floor((total + k * (len(r) - len(x))) / 2) + 1)
                rows.append((linked, any_set, least, total - k * len(x), apart.view(np.int64)))
            types = pa.bool_(), pa.int32(), pa.int32(), pa.float64(), pa.list_(pa.int64())
            found = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
            names = ["reference", "node", "component"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in names), *found],
                [*names, "linked", "any_set", "least", "excess", "differences"],
            )

    both = near.join(texts.toDF("reference", "text_r"), "reference").join(texts.toDF("node", "text"), "node")
    return both.select("reference", "node", "component", "text", "text_r").mapInArrow(
        compare,
        "reference bigint, node bigint, component bigint, linked boolean, any_set int, least int, "
        "excess double, differences array<bigint>",
    )


def _pairs_by_reference(open_: DataFrame, texts: DataFrame, percent: int, shingle: int) -> DataFrame:
    """Pairs ``a, b`` across components that may be linked, from the members ``open_`` of large buckets."""
    # The most typical member is in the largest buckets.
    weights = open_.groupBy("node").agg(F.sum("members").alias("weight"))
    inside = open_.where("NOT outside").join(weights, "node")
    typical = inside.groupBy("component").agg(F.max(F.struct("weight", "node")).alias("top"))
    typical = typical.select(F.col("component").alias("main"), F.col("top.node").alias("reference"))
    near = open_.join(typical, "main").select("reference", "node", "component").distinct()
    compared = stored(_differences(stored(near, "reference-members"), texts, percent, shingle), "differences")

    # The first difference that two linked sets share is early in any order.  With rare ones first, few
    # others share it.  One node in eight shows which are frequent; that only sets the order.
    some = compared.where(F.pmod(F.xxhash64("node"), F.lit(8)) == 0)
    often = some.select("reference", F.explode("differences").alias("shingle")).groupBy("reference", "shingle")
    often = often.agg(F.count("*").alias("n")).where("n > 1").groupBy("reference")
    often = often.agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("often"))
    ordered = compared.join(often.select("reference", F.col("often.shingle").alias("often")), "reference", "left")
    ordered = ordered.withColumn("often", F.coalesce("often", F.array().cast("array<bigint>"))).withColumn(
        "ordered", F.concat(F.array_except("differences", "often"), F.array_intersect("often", "differences"))
    )
    early = F.size("differences") + 1 - F.when(F.col("linked"), F.col("least")).otherwise(F.col("any_set"))
    ranked = ordered.select(
        *("reference", "node", "component", "linked", "least", "excess", F.size("differences").alias("total")),
        F.posexplode(F.slice("ordered", F.lit(1), F.greatest(F.lit(0), early))).alias("place", "shingle"),
    )
    ranked = stored(ranked.withColumn("later", F.col("total") - F.col("place")), "ranked-differences")
    # Two sets share no more differences than follow the first shared one, itself included.
    a, b = ranked.where("NOT linked").alias("a"), ranked.where("later >= least").alias("b")
    same = (F.col("a.reference") == F.col("b.reference")) & (F.col("a.shingle") == F.col("b.shingle"))
    possible = 2 * F.least("a.later", "b.later") >= F.col("a.excess") + F.col("b.excess") - 1e-6
    met = a.join(b, same & (F.col("a.component") != F.col("b.component")) & possible)
    met = met.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
    direct = compared.where("linked AND node != reference").select(F.col("node").alias("a"), F.col("reference").alias("b"))
    return met.unionByName(direct).distinct()


def _placed(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The bucket members ``key, node`` with their ``component``, themselves if they have no link."""
    found = members.join(groups, "node", "left")
    return stored(found.select("key", "node", F.coalesce("component", "node").alias("component")), "placed-members")


def _largest_components(placed: DataFrame) -> DataFrame:
    """The buckets that hold several components: ``key``, the number of ``members``, and ``main``,
    the size ``n`` and name of the largest component."""
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key")
    parts = parts.agg(F.count("*").alias("parts"), F.sum("n").alias("members"), F.max(F.struct("n", "component")).alias("main"))
    return parts.where("parts > 1").drop("parts")


def _partners(placed: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of a member outside its bucket's largest component and one inside it.

    Both sides are dealt to as many slots as the component has members, and those of a slot
    meet its smallest insider: at most one pair for each outsider, whatever the bucket's size.
    """
    dealt = placed.join(_largest_components(placed), "key").select(
        "key",
        "node",
        F.pmod(F.xxhash64("key", "node"), F.col("main.n")).alias("slot"),
        (F.col("component") == F.col("main.component")).alias("inside"),
    )
    dealt = stored(dealt, "dealt-members")
    inside = dealt.where("inside").groupBy("key", "slot").agg(F.min("node").alias("b"))
    outside = dealt.where("NOT inside").select("key", "slot", F.col("node").alias("a"))
    return outside.join(inside, ["key", "slot"]).select("a", "b").distinct()


def link_near_duplicates(
    docs: DataFrame, percent: int = 75, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` per cent similar.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id of its group) and ``kept`` (whether it is that document).
    """
    return _linked(docs, percent, shingle, id_col, text_col).drop("node")


def _linked(docs: DataFrame, percent: int, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """The groups with the ``node`` of each row, which tells rows of one id apart."""
    texts = docs.select(_node(id_col, text_col).alias("node"), F.col(f"`{text_col}`").cast("string").alias("text"))
    named = docs.select(
        _node(id_col, text_col).alias("node"),
        F.col(f"`{text_col}`").cast("string").alias("text"),
        F.col(f"`{id_col}`").cast("bigint").alias("doc_id"),
    )
    signed = stored(signatures(named, shingle), "signatures")
    same = ["set_a", "set_b", "n_shingles"]
    filled = signed.where("n_shingles > 0")
    # The smallest id stands for its group, a null id only if there is no other.
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")).alias("first")
    classes = filled.groupBy(*same).agg(smallest).select(*same, "first.doc_id", "first.node")
    classes = stored(classes, "set-classes")
    first = filled.join(classes, [*same, "node"], "left_semi")

    keys = first.select("node", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last"))
    shared = stored(buckets.where("b < last").select("key", "b"), "band-buckets")
    members = stored(keys.join(shared, "key").distinct(), "band-members")
    # Most documents share no bucket and leave before the second join.
    wanted = stored(members.select("node").distinct(), "member-ids")
    met = filled.drop("bands").join(wanted, "node", "left_semi")
    met = met.join(classes, [*same, "node"], "left_semi").dropDuplicates(["node"])
    sketches = stored(met.select("node", _sketch("sketch")), "sketches")
    of_a = sketches.toDF("a", "sketch_a")
    of_b = sketches.toDF("b", "sketch_b")
    threshold = percent / 100

    def links_of(pairs: DataFrame, label: str) -> DataFrame:
        """The pairs ``a, b`` whose sketches agree and whose full sets are similar enough."""
        near = pairs.join(of_a, "a").join(of_b, "b").where(sketches_agree("sketch_a", "sketch_b", threshold))
        near = stored(near.select("a", "b"), f"{label}-pairs")
        return stored(_confirmed(near, full, percent, shingle), f"{label}-links")

    # The few other texts that the bitmap lets through meet no pair.  Joining with the wanted
    # ids here would make Spark do that first, and shuffle the texts of all documents for it.
    full = stored(maybe_in(texts, wanted, "node"), "member-texts")
    if full.count() > full.select("node").distinct().count():
        # Some rows share both id and text.
        full = stored(full.dropDuplicates(["node"]), "member-texts")
    # One comparison a document joins most of each large group.
    hubs = members.groupBy(F.col("node").alias("a")).agg(F.min("b").alias("b")).where("a != b")
    links = links_of(hubs, "hub")
    placed = _placed(members, connected_components(links, "a", "b"))
    # One comparison a bucket joins most of the others to the bulk of their group.
    links = links.unionByName(links_of(_partners(placed), "partner"))
    groups = connected_components(links, "a", "b")
    placed = _placed(members, groups)
    # Only members outside a bucket's largest component are compared with all the others.
    open_ = placed.join(_largest_components(placed), "key").select(
        "key",
        "node",
        "component",
        "members",
        F.col("main.component").alias("main"),
        (F.col("component") != F.col("main.component")).alias("outside"),
    )
    open_ = stored(open_, "open-buckets")
    large = open_.where(F.col("members") > PAIRWISE)
    open_ = open_.where(F.col("members") <= PAIRWISE).drop("members", "main")
    keys_of = open_.groupBy("node").agg(F.collect_list("key").alias("keys"))
    open_ = stored(open_.join(keys_of, "node").join(sketches, "node"), "open-members")
    left = open_.where("outside").drop("outside").toDF("a", "key", "component_a", "keys_a", "sketch_a")
    right = open_.toDF("b", "key", "component_b", "outside_b", "keys_b", "sketch_b")
    # A pair that meets in several buckets is taken in the first of them.
    across = left.join(right, "key").where(
        (F.col("component_a") != F.col("component_b"))
        & (~F.col("outside_b") | (F.col("component_a") < F.col("component_b")))
        & sketches_agree("sketch_a", "sketch_b", threshold)
        & (F.array_min(F.array_intersect("keys_a", "keys_b")) == F.col("key"))
    )
    across = stored(across.select("a", "b"), "cross-pairs")
    more = stored(_confirmed(across, full, percent, shingle), "cross-links")
    if not large.isEmpty():
        more = more.unionByName(links_of(_pairs_by_reference(large, full, percent, shingle), "reference"))
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more), "a", "b")

    linked = classes.join(groups, "node")
    leaders = linked.groupBy("component").agg(smallest)
    moved = linked.join(leaders, "component").select("node", "first")
    named = classes.join(moved, "node", "left").select(
        *same,
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        F.coalesce("first.node", "node").alias("leader"),
    )
    # Stored so that Spark can split the partition of a set that very many rows share.
    found = signed.select("node", "doc_id", *same).join(stored(named, "named-classes"), same, "left")
    alone = F.col("leader").isNull()
    return found.select(
        "node",
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (alone | (F.col("node") == F.col("leader"))).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept."""
    judged = stored(_linked(docs, percent, shingle, id_col, text_col), "near-judged")
    dropped = judged.where(~F.col("kept")).select("doc_id", "node").distinct()
    keys = [F.col(f"`{id_col}`").cast("bigint"), F.col("__node")]
    return matched(docs.withColumn("__node", _node(id_col, text_col)), dropped, keys, "left_anti").drop("__node")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` at a similarity of 75 per cent."""
    return link_near_duplicates(read_table(spark, base_dir, "documents"))
