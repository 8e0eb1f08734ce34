"""Mix sources to target weights by weighted fair queueing.

The documents of each source are shuffled by a seeded hash and queue up behind
each other.  A document's virtual finish time is the number of words its source
has sent up to and including it, divided by the source's target.  All documents
are then range-sorted by finish time and taken until the word budget is spent,
so every source has sent the same share of its target at any moment.  A source
that is smaller than its target queues its documents again, up to ``max_repeats``
times in all.

Running sums are taken per chunk of the shuffled order and carried over by chunk
totals, so a source with most of the documents is spread over many tasks.

Defined results
---------------
* A document's size is its number of words; a null or empty text has size 0.  Such
  documents are taken, at no cost, as often as their source passes them.
* Null is a source of its own.
* In :func:`mix_sources` rows that share an id are one document with the words of all its
  rows and the smallest of its sources; :func:`mixed_documents` takes them one by one.
* An empty table gives an empty result.  Ties in finish time are broken by id.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tablewright.llm.storage import stored
from tablewright.llm.words import count_words
from tablewright.operators.prefix import running_sums
from tablewright.sources.scan import read_table

CHUNKS = 4096


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    return count_words(texts)


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Share the total size of ``sources`` among them by weight.

    ``sources`` has ``source``, ``source_size`` and ``weight``.  No target exceeds
    ``max_repeats`` times the source's size; what is above goes to the others by
    weight, until none is above.  Adds ``target`` (double).
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = -1.0
    while True:
        capped = cap <= F.col("weight") * F.lit(level)
        full, open_weight = sources.agg(
            F.sum(F.when(capped, cap).otherwise(0.0)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if not open_weight:
            break
        raised = (total - full) / open_weight
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    max_repeats: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` has ``source`` and ``weight`` and covers every source; by default the
    sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on.  The
    budget is the size of the whole input.

    Returns per document ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``
    and ``taken`` (``copies`` times ``size``).
    """
    sized = stored(
        docs.select(
            F.col(f"`{id_col}`").alias("doc_id"),
            F.col(f"`{source_col}`").cast("string").alias("source"),
            word_count(F.col(f"`{text_col}`").cast("string")).alias("size"),
        )
        .groupBy("doc_id")
        .agg(F.min("source").alias("source"), F.sum("size").alias("size")),
        "mix-sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        # One row per source, not per document.
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
        sources = sources.withColumn("weight", ((place - 1) % 3 + 1).cast("double"))
    else:
        given = weights.select(F.col("source").alias("of"), F.col("weight").cast("double"))
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    targets = stored(source_targets(stored(sources, "mix-sources"), max_repeats), "mix-targets")

    at = F.xxhash64(F.lit(seed), F.col("doc_id"))
    queued = running_sums(
        sized.withColumn("__at", at).withColumn("__chunk", F.shiftright("__at", 52)),
        ["source"],
        [F.col("__at"), F.col("doc_id")],
        "__chunk",
        {"sent": F.col("size")},
    )
    shares = targets.select(F.col("source").alias("of"), "source_size", "target")
    # A source without words passes once.
    passes = F.greatest(F.lit(1), F.ceil(F.try_divide("target", "source_size")).cast("int"))
    sent = F.col("pass") * F.col("source_size") + F.col("sent")
    entries = (
        queued.join(shares, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), passes - 1)))
        .withColumn("finish", F.when(F.col("target") > 0, sent / F.col("target")).otherwise(0.0))
        .select("doc_id", "size", "source_size", "target", "pass", "finish")
        .withColumn("__step", F.floor(F.log2(F.col("finish") + 1) * CHUNKS))
    )
    budget = sized.agg(F.sum("size")).first()[0] or 0
    spent = running_sums(
        entries, [], [F.col("finish"), F.col("doc_id")], "__step", {"spent": F.col("size")}
    )
    copies = F.count(F.when(F.col("spent") <= budget, 1))
    return (
        spent.groupBy("doc_id", "size", "source_size", "target")
        .agg(copies.alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options
) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, all columns kept.

    Each row is a document of its own, whether or not its id is null or repeats; only rows
    with the same id, text and source are taken together.
    """
    key = F.xxhash64(*(F.col(f"`{name}`") for name in (id_col, source_col, text_col)))
    keyed = docs.withColumn("__mix_key", key)
    mixed = mix_sources(keyed, id_col="__mix_key", text_col=text_col, source_col=source_col, **options)
    plan = mixed.where("copies > 0").select(
        F.col("doc_id").alias("__mixed_key"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("__copy"),
    )
    # Hashing the keys spares a sort of the texts, which would spill.
    taken = keyed.join(plan.hint("shuffle_hash"), keyed["__mix_key"] == plan["__mixed_key"])
    return taken.drop("__mix_key", "__mixed_key", "__copy")


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a 1, 2, 3 weighted mix of all ``documents`` takes from each document."""
    mixed = mix_sources(read_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
