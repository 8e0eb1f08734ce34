"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by digest.
A new batch is reduced to one row per digest, which a sort-merge anti-join
compares with the index without shuffling or sorting the index again; digests
not seen before are appended.  Only ids and digests are shuffled, never texts.

Defined results
---------------
* A null text counts as the empty text, and empty texts equal each other.
* Of equal texts in one batch the row with the largest id stays.  A text that an
  earlier batch brought is dropped in favour of that batch's row.
* Rows that share an id and a text are one document: they stay or go together
  in :func:`find_duplicates`, and :func:`drop_duplicates` keeps one of them.
* An empty table gives an empty result.  Other columns are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import matched, stored, text_digest
from tablewright.session import new_scratch_dir, unique_name
from tablewright.sources.scan import read_table


class DigestIndex:
    """The digests of all texts accepted so far, stored at ``path``.

    Opening a folder that already holds an index continues it, with the number of
    buckets that it was made with.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.buckets = self._stored_buckets(path, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
        self.table = unique_name("digest_index")
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )

    def _stored_buckets(self, path: str, buckets: int) -> int:
        # Readers of the index skip folders whose name begins with an underscore.
        layout = f"{path}/_layout"
        row = self.spark.range(1).select(F.lit(buckets).alias("buckets"))
        row.write.mode("ignore").parquet(layout)
        found = self.spark.read.schema(row.schema).parquet(layout).first()
        if found is None:  # an earlier run stopped before it had written the number
            row.write.mode("append").parquet(layout)
        return found[0] if found else buckets

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, found: DataFrame, batch: str) -> None:
        """Add digests under the name of their batch; a repeated call adds nothing."""
        known = self.rows().select("digest")
        fresh = found.join(known, "digest", "left_anti").select(
            "digest", "keep_id", F.lit(batch).alias("batch")
        )
        fresh.repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def find_duplicates(
    docs: DataFrame, index: DigestIndex, batch: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Judge every document of a batch and record its new texts in ``index``.

    ``batch`` names the batch.  Running a stopped batch again under its old name
    gives the same result, because its own digests do not count as seen before.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the row that
    stays for this text), ``group_size`` (rows of the batch with this text),
    ``kept``, ``text_sha256`` and ``rows_of_id`` (rows with the same id and text).
    """
    rows = stored(
        docs.select(
            F.col(f"`{id_col}`").cast("bigint").alias("doc_id"),
            text_digest(text_col).alias("digest"),
        ),
        "digests",
    )
    # Grouping by id first leaves at most one row per task of a widely copied text.
    groups = (
        rows.groupBy("digest", "doc_id")
        .agg(F.count("*").alias("copies"))
        .groupBy("digest")
        .agg(
            F.max(F.struct("doc_id", "copies")).alias("last"),
            F.sum("copies").alias("group_size"),
        )
        .select("digest", F.col("last.doc_id").alias("keep_id"), "last.copies", "group_size")
    )
    groups = stored(groups, "digest-groups")
    earlier = index.rows().where(F.col("batch") != batch)
    fresh = groups.join(earlier.select("digest"), "digest", "left_anti")
    index.append(fresh, batch)
    seen = earlier.select("digest", F.col("keep_id").alias("earlier_id"), F.lit(True).alias("earlier"))
    # Stored so that both sides of the last join are shuffled for it alone, and
    # Spark can split the partition of a text that a third of the rows share.
    verdicts = stored(groups.join(seen, "digest", "left"), "digest-verdicts")
    mine = F.col("earlier").isNull() & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return rows.join(verdicts, "digest").select(
        "doc_id",
        F.when(F.col("earlier"), F.col("earlier_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        "group_size",
        mine.alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        F.when(mine, F.col("copies")).otherwise(F.lit(1)).alias("rows_of_id"),
    )


def drop_duplicates(
    docs: DataFrame, index: DigestIndex, batch: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents of a batch whose text is new, one row per text, all columns kept."""
    judged = stored(find_duplicates(docs, index, batch, id_col, text_col), "exact-judged")
    marked = docs.withColumn("__text_digest", text_digest(text_col))
    keys = [F.col(f"`{id_col}`").cast("bigint"), F.col("__text_digest")]
    row = ["doc_id", F.unhex("text_sha256")]
    left = matched(marked, judged.where(~F.col("kept")).select(*row).distinct(), keys, "left_anti")
    repeated = judged.where("kept AND rows_of_id > 1").select(*row).distinct()
    if repeated.isEmpty():
        return left.drop("__text_digest")
    once = matched(left, repeated, keys, "left_anti")
    again = matched(left, repeated, keys, "left_semi").dropDuplicates([id_col, "__text_digest"])
    return once.unionByName(again).drop("__text_digest")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact copies among all ``documents``, judged as one batch on a new index."""
    index = DigestIndex(spark, new_scratch_dir(spark, "digest-index"))
    found = find_duplicates(read_table(spark, base_dir, "documents"), index, "documents")
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
