"""Merging duplicate accounts: one account per person or company, with payments moved to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.accounts import identity_clusters
from tablewright.session import new_scratch_dir
from tablewright.sources.scan import read_table

# Taken from the member changed last among those that have a value.
LATEST_FIELDS = ["name", "email", "phone", "country", "plan", "status", "parent_account_id"]


def merged_accounts(accounts: DataFrame, moves: DataFrame, n_payments: DataFrame) -> DataFrame:
    """One row per group of ``moves``, whose ``old_id`` leads to the merged ``new_id``.

    Parents are replaced first, by the merged account of the parent, or by NULL where that is
    the account itself.  All values come from aggregates, so a group may have any size.
    """
    parents = moves.toDF("__parent", "__new_parent")
    own = accounts.join(moves, accounts["account_id"] == moves["old_id"]).drop("old_id")
    moved = own.join(parents, F.col("parent_account_id") == F.col("__parent"), "left")
    parent = F.when(F.col("__parent").isNull(), F.col("parent_account_id")).when(
        F.col("__new_parent") != F.col("new_id"), F.col("__new_parent")
    )
    moved = moved.withColumn("parent_account_id", parent)
    # The greatest such struct is the latest change, and the smallest id among equal ones.
    latest = [
        F.max(F.when(F.col(c).isNotNull(), F.struct("updated_at", -F.col("account_id"), F.col(c).alias("value"))))["value"].alias(c)
        for c in LATEST_FIELDS
    ]
    groups = moved.groupBy("new_id").agg(
        F.min(F.struct("account_id", "account_ref"))["account_ref"].alias("account_ref"),
        *latest,
        F.sum("balance").cast("decimal(28,2)").alias("balance"),
        F.min("opened_at").alias("opened_at"),
        F.max("updated_at").alias("updated_at"),
        F.count("*").alias("n_accounts"),
    )
    return groups.join(n_payments, "new_id", "left").select(
        F.col("new_id").alias("account_id"), "account_ref", *LATEST_FIELDS, "balance", "opened_at", "updated_at",
        "n_accounts", F.coalesce("n_payments", F.lit(0)).cast("long").alias("n_payments"),
    )


def merge_accounts(accounts: DataFrame, payments: DataFrame, out_dir: str) -> DataFrame:
    """Merge accounts that share an email or phone, transitively, and move what belongs to them.

    Writes three tables below ``out_dir``, which must not hold them yet: ``moves`` leads from
    every old account id to the merged one, ``payments`` has the merged ids and is otherwise
    unchanged, and ``accounts`` has one row per group.  Returns the last one, read back.
    """
    spark = accounts.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")

    groups = identity_clusters(accounts)
    moves = written(groups.select(F.col("account_id").alias("old_id"), F.col("cluster_id").alias("new_id")), "moves")
    # Payments of unknown accounts, or of none, keep what they have.
    found = payments.join(moves, payments["account_id"] == moves["old_id"], "left")
    target = F.coalesce("new_id", "account_id").alias("account_id")
    moved = written(found.select(*[target if c == "account_id" else payments[c] for c in payments.columns]), "payments")
    counts = (
        moved.select("account_id", "payment_id").distinct()
        .groupBy(F.col("account_id").alias("new_id")).agg(F.count("payment_id").alias("n_payments"))
    )
    return written(merged_accounts(accounts, moves, counts), "accounts")


def merge_duplicate_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged accounts of all stored accounts and payments."""
    return merge_accounts(
        read_table(spark, base_dir, "accounts"), read_table(spark, base_dir, "payments"),
        new_scratch_dir(spark, "merged_accounts"),
    )
