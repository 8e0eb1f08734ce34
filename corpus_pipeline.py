"""A training corpus from raw documents, in stages that each write their result.

``run`` takes the documents through a quality filter, exact and near de-duplication,
source mixing and packing into fixed-length token sequences.  Every stage reads what the
one before it wrote as Parquet below ``spark.checkpoint.dir``, so a lost executor or a
restart never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.exact_dedup import DigestIndex, drop_duplicates
from tablewright.llm.mixing import mixed_documents
from tablewright.llm.near_dedup import drop_near_duplicates
from tablewright.llm.packing import packed_documents
from tablewright.llm.quality import drop_low_quality
from tablewright.llm.storage import stored
from tablewright.session import new_scratch_dir
from tablewright.sources.scan import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    index = DigestIndex(spark, new_scratch_dir(spark, "digest-index"))
    return drop_duplicates(docs, index, "documents")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the documents of each source as often as its target asks for."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(docs, tokenizer)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
