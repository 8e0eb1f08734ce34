"""Account master jobs: validation, contact normalisation, change-feed apply,
history, hierarchy and identity resolution.

The account master is a snapshot (``accounts``) kept current from a change
feed (``account_changes``) that is delivered at least once and out of order.
Changes are ordered by ``change_seq``; rows with the same ``change_seq`` are
copies of one change.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.clean import collapse_space, email_key, empty_to_null, nfc, phone_digits, utrim
from tablewright.functions.time import seconds_between, utc_date
from tablewright.operators.graph import connected_components, transitive_closure
from tablewright.operators.latest import first_per_key
from tablewright.plans.payments import current_states
from tablewright.session import new_scratch_dir
from tablewright.sources.scan import read_table
from tablewright.sources.batches import BatchOutput

ACCOUNT_COLUMNS = [
    "account_id", "account_ref", "name", "email", "phone", "country", "plan", "status",
    "parent_account_id", "balance", "opened_at", "updated_at",
]
# Columns carried by each change image.
IMAGE_COLUMNS = [
    "name", "email", "phone", "country", "plan", "status", "parent_account_id", "balance",
]

# ---------------------------------------------------------------- validation

VALIDATION_RULES = ["ref", "email", "country", "parent", "balance"]


def account_rule_checks(accounts: DataFrame) -> DataFrame:
    """Add ``valid`` and ``failed_rules`` (names of broken rules, in rule order).

    The parent rule needs the set of existing ids; it is a join of the
    accounts with their distinct parent ids, which the planner broadcasts
    only when small enough and otherwise shuffles.
    """
    ids = accounts.select(F.col("account_id").alias("__pid")).where(F.col("__pid").isNotNull()).distinct()
    staged = accounts.join(ids, accounts["parent_account_id"] == ids["__pid"], "left")
    ok = {
        "ref": F.coalesce(F.col("account_ref").rlike(r"^ACC-[0-9]{10}\z"), F.lit(False)),
        "email": F.col("email").isNull() | F.col("email").rlike(r"(?U)^[^\s@]+@[^\s@]*\.[^\s@]*\z"),
        "country": F.col("country").isNull() | F.col("country").rlike(r"^[A-Z]{2}\z"),
        "parent": F.col("parent_account_id").isNull()
        | (F.col("__pid").isNotNull() & (F.col("parent_account_id") != F.col("account_id"))),
        "balance": F.col("balance").isNotNull(),
    }
    failed = F.array_compact(
        F.array(*[F.when(~F.coalesce(ok[r], F.lit(False)), F.lit(r)) for r in VALIDATION_RULES])
    )
    return (
        staged.withColumn("failed_rules", failed)
        .drop("__pid")
        .withColumn("valid", F.size("failed_rules") == 0)
    )


def validate_accounts_job(spark: SparkSession, accounts: DataFrame, out_dir: str) -> DataFrame:
    """Split ``accounts`` into a clean table and a quarantine, then read both back.

    ``out_dir/clean`` holds valid rows with their original columns;
    ``out_dir/quarantine`` holds invalid rows plus ``failed_rules``.  The
    checked rows are staged once so both outputs come from one evaluation.
    """
    checked = account_rule_checks(accounts)
    checked.write.mode("errorifexists").parquet(f"{out_dir}/_checked")
    staged = spark.read.parquet(f"{out_dir}/_checked")
    staged.where("valid").select(*accounts.columns).write.parquet(f"{out_dir}/clean")
    staged.where("NOT valid").select(*accounts.columns, "failed_rules").write.parquet(
        f"{out_dir}/quarantine"
    )
    clean = spark.read.parquet(f"{out_dir}/clean").select(
        "account_id", F.lit(True).alias("valid"), F.array().cast("array<string>").alias("failed_rules")
    )
    quarantine = spark.read.parquet(f"{out_dir}/quarantine").select(
        "account_id", F.lit(False).alias("valid"), "failed_rules"
    )
    return clean.unionByName(quarantine)


def validate_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid/quarantined split of the account master with the broken rules."""
    return validate_accounts_job(
        spark, read_table(spark, base_dir, "accounts"), new_scratch_dir(spark, "validate_accounts")
    )


# ----------------------------------------------------------- normalisation


def normalized_contacts(accounts: DataFrame) -> DataFrame:
    """Normalised reference, name, email and phone per account."""
    return accounts.select(
        "account_id",
        empty_to_null(F.upper(utrim("account_ref"))).alias("ref_norm"),
        empty_to_null(collapse_space(nfc(F.col("name")))).alias("name_norm"),
        email_key("email").alias("email_norm"),
        phone_digits("phone").alias("phone_digits"),
    )


def normalize_account_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account contacts normalised so that equal contacts compare equal."""
    return normalized_contacts(read_table(spark, base_dir, "accounts"))


# -------------------------------------------------------------- change feed


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per account the change with the highest ``change_seq`` (copies removed)."""
    keyed = changes.where(F.col("account_id").isNotNull()).dropDuplicates(["change_seq"])
    return first_per_key(keyed, ["account_id"], [F.col("change_seq").desc()])


def master_state(snapshot: DataFrame) -> DataFrame:
    """Account rows plus bookkeeping: the change applied last and a delete flag."""
    return snapshot.select(
        *ACCOUNT_COLUMNS,
        F.lit(None).cast("long").alias("_change_seq"),
        F.lit(False).alias("_deleted"),
    )


def merge_account_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a batch of changes into a master state; later ``change_seq`` wins.

    A change replaces the stored row only when no change with a higher
    ``change_seq`` was applied before, so deletes are kept as tombstones and
    late or repeated changes are harmless: merging in any order or twice
    gives the same state.  ``account_ref`` and ``opened_at`` stay those of
    the stored row (NULL for an id never seen).
    """
    latest = latest_changes(changes).select(
        F.col("account_id").alias("__cid"),
        F.col("op").alias("__op"),
        F.col("change_seq").alias("__seq"),
        F.col("changed_at").alias("__at"),
        *[F.col(c).alias(f"__new_{c}") for c in IMAGE_COLUMNS],
    )
    joined = latest.join(state, latest["__cid"] == state["account_id"], "left")
    wins = joined.where(F.col("_change_seq").isNull() | (F.col("__seq") > F.col("_change_seq")))
    deleted = F.col("__op") == "D"
    applied = wins.select(
        F.col("__cid").alias("account_id"),
        "account_ref",
        *[
            F.when(deleted, F.col(c)).otherwise(F.col(f"__new_{c}")).alias(c)
            for c in IMAGE_COLUMNS
        ],
        "opened_at",
        F.when(deleted, F.col("updated_at")).otherwise(F.col("__at")).alias("updated_at"),
        F.col("__seq").alias("_change_seq"),
        deleted.alias("_deleted"),
    )
    keys = applied.select(F.col("account_id").alias("__aid"))
    kept = state.join(keys, state["account_id"] == keys["__aid"], "left_anti")
    return kept.unionByName(applied)


def visible_accounts(state: DataFrame) -> DataFrame:
    """The account master as readers see it: no tombstones, no bookkeeping."""
    return state.where(~F.col("_deleted")).select(*ACCOUNT_COLUMNS)


def applied_accounts(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Account master after applying the whole change feed to the snapshot."""
    return visible_accounts(merge_account_changes(master_state(snapshot), changes))


def _newest_change(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, ["account_id"], [F.col("change_seq").desc()]).drop("batch")


def change_log(spark: SparkSession, table_root: str) -> BatchOutput:
    """Winning changes per run; readers keep each account's newest change."""
    return BatchOutput(spark, table_root, "log", _newest_change)


def read_master(spark: SparkSession, table_root: str) -> DataFrame:
    """The account master: the stored snapshot with the committed changes applied."""
    snapshot = spark.read.parquet(f"{table_root}/snapshot")
    log = change_log(spark, table_root).read()
    if log is None:
        return snapshot.select(*ACCOUNT_COLUMNS)
    return applied_accounts(snapshot, log)


def apply_account_changes_job(
    spark: SparkSession, snapshot: DataFrame, changes: DataFrame, table_root: str
) -> DataFrame:
    """Apply the changes that arrived since the last run; return the new master.

    The master is stored as the snapshot of the first run plus a log of
    winning changes.  Each run takes the changes ingested after the previous
    run's mark, keeps per account the one with the highest ``change_seq``,
    writes those (and the changes without an account id, as rejects) under
    its run id, records the run's ingestion mark and highest applied
    ``change_seq``, and then commits the run.  Readers see a run only once
    it is committed, and an older change never wins over a newer one, so
    late or repeated changes are harmless.
    """
    log = change_log(spark, table_root)
    try:
        spark.read.parquet(f"{table_root}/snapshot")
    except AnalysisException:
        snapshot.select(*ACCOUNT_COLUMNS).write.parquet(f"{table_root}/snapshot")
    last = log.last_committed()
    run = 0 if last is None else last + 1
    mark = None
    if last is not None:
        marks = spark.read.parquet(f"{table_root}/marks").where(F.col("run") <= last)
        mark = marks.agg(F.max("through_micros")).first()[0]
    fresh = changes if mark is None else changes.where(F.col("ingested_at") > F.timestamp_micros(F.lit(mark)))
    bounds = fresh.agg(
        F.max(F.unix_micros("ingested_at")).alias("through"),
        F.max(F.when(F.col("account_id").isNotNull(), F.col("change_seq"))).alias("seq"),
    ).first()
    if bounds.through is None:
        return read_master(spark, table_root)
    fresh.where(F.col("account_id").isNull()).write.mode("overwrite").parquet(
        f"{table_root}/rejects/run={run}"
    )
    winners = latest_changes(fresh).select("account_id", "change_seq", "op", "changed_at", *IMAGE_COLUMNS)
    log.write_rows(winners, run)
    spark.createDataFrame(
        [(run, bounds.through, bounds.seq)], "run long, through_micros long, max_change_seq long"
    ).write.mode("append").parquet(f"{table_root}/marks")
    log.commit(run)
    return read_master(spark, table_root)


APPLY_ACCOUNT_CHANGES_SQL = """
WITH ch AS (SELECT DISTINCT ON (change_seq) * FROM account_changes WHERE account_id IS NOT NULL),
last AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY change_seq DESC) AS rn FROM ch)
  WHERE rn = 1)
SELECT a.* FROM accounts a WHERE a.account_id NOT IN (SELECT account_id FROM last)
UNION ALL
SELECT l.account_id, a.account_ref, l.name, l.email, l.phone, l.country, l.plan, l.status,
       l.parent_account_id, l.balance, a.opened_at, l.changed_at AS updated_at
FROM last l LEFT JOIN accounts a ON a.account_id = l.account_id
WHERE l.op <> 'D'
"""


def apply_account_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current account master: snapshot plus the whole change feed, committed."""
    return apply_account_changes_job(
        spark,
        read_table(spark, base_dir, "accounts"),
        read_table(spark, base_dir, "account_changes"),
        new_scratch_dir(spark, "account_master"),
    )


def _master(spark: SparkSession, base_dir: str) -> DataFrame:
    return applied_accounts(
        read_table(spark, base_dir, "accounts"), read_table(spark, base_dir, "account_changes")
    )


SNAPSHOT_DIFF_COLUMNS = sorted(IMAGE_COLUMNS)


def snapshot_diff_of(old: DataFrame, new: DataFrame) -> DataFrame:
    """Accounts added, removed or changed between two versions of the master."""
    o = old.select(F.col("account_id").alias("__oid"), *[F.col(c).alias(f"__o_{c}") for c in IMAGE_COLUMNS])
    n = new.select(F.col("account_id").alias("__nid"), *[F.col(c).alias(f"__n_{c}") for c in IMAGE_COLUMNS])
    both = o.join(n, o["__oid"] == n["__nid"], "full_outer")
    differing = F.array_compact(
        F.array(
            *[
                F.when(~F.col(f"__o_{c}").eqNullSafe(F.col(f"__n_{c}")), F.lit(c))
                for c in SNAPSHOT_DIFF_COLUMNS
            ]
        )
    )
    kind = (
        F.when(F.col("__oid").isNull(), "added")
        .when(F.col("__nid").isNull(), "removed")
        .when(F.size(differing) > 0, "changed")
    )
    out = both.select(
        F.coalesce("__nid", "__oid").alias("account_id"),
        kind.alias("change_type"),
        F.when(kind == "changed", differing).alias("changed_columns"),
    )
    return out.where(F.col("change_type").isNotNull())


def snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot against the master after the change feed: what changed where."""
    return snapshot_diff_of(read_table(spark, base_dir, "accounts"), _master(spark, base_dir))


# ------------------------------------------------------------------ history


# Width, in change_seq units, of the slices an account's changes are cut into.
HISTORY_SEQ_SLICE = 1 << 16


def account_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Type-2 version history: snapshot versions, then one per insert/update.

    Events per account are the snapshot row followed by its changes in
    ``change_seq`` order.  A version opened by the snapshot or an I/U change
    ends when the next event happens (the next version, or a delete).

    An account's events are cut into ``change_seq`` slices so an account
    with very many changes is spread over tasks: version numbers continue
    across slices by per-slice counts, and the event after a slice's last
    one is the first event of the account's next slice.
    """
    snap = snapshot.select(
        "account_id",
        F.lit(0).alias("__kind"),
        F.lit(None).cast("long").alias("__seq"),
        F.lit("S").alias("__op"),
        F.col("updated_at").alias("__at"),
        *IMAGE_COLUMNS,
    )
    ch = (
        changes.where(F.col("account_id").isNotNull())
        .dropDuplicates(["change_seq"])
        .select(
            "account_id",
            F.lit(1).alias("__kind"),
            F.col("change_seq").alias("__seq"),
            F.col("op").alias("__op"),
            F.col("changed_at").alias("__at"),
            *IMAGE_COLUMNS,
        )
    )
    events = snap.unionByName(ch).withColumn(
        "__slice",
        F.when(F.col("__kind") == 0, F.lit(-(2**62))).otherwise(
            F.floor(F.col("__seq") / F.lit(HISTORY_SEQ_SLICE))
        ).cast("long"),
    )
    in_slice = Window.partitionBy("account_id", "__slice").orderBy("__kind", "__seq")
    opens = (F.col("__op") != "D").cast("long")
    local = events.select(
        "*",
        F.lead("__at").over(in_slice).alias("__next_at"),
        F.sum(opens).over(in_slice.rowsBetween(Window.unboundedPreceding, 0)).alias("__opened"),
    )
    slices = events.groupBy("account_id", "__slice").agg(
        F.min_by("__at", F.struct("__kind", "__seq")).alias("__first_at"),
        F.sum(opens).alias("__n_open"),
    )
    by_slice = Window.partitionBy("account_id").orderBy("__slice")
    carried = slices.select(
        F.col("account_id").alias("__aid"),
        F.col("__slice").alias("__sl"),
        F.lead("__first_at").over(by_slice).alias("__next_slice_at"),
        F.coalesce(
            F.sum("__n_open").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__opened_before"),
    )
    joined = local.join(
        carried, (local["account_id"] == carried["__aid"]) & (local["__slice"] == carried["__sl"])
    ).where(F.col("__op") != "D")
    valid_to = F.coalesce("__next_at", "__next_slice_at")
    return joined.select(
        "account_id",
        (F.col("__opened_before") + F.col("__opened")).cast("int").alias("version_no"),
        F.col("__at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *IMAGE_COLUMNS,
    )


ACCOUNT_HISTORY_SCD2_SQL = """
WITH ch AS (SELECT DISTINCT ON (change_seq) * FROM account_changes WHERE account_id IS NOT NULL),
ev AS (
  SELECT account_id, 0 AS kind, NULL::BIGINT AS seq, 'S' AS op, updated_at AS event_at,
         name, email, phone, country, plan, status, parent_account_id, balance FROM accounts
  UNION ALL
  SELECT account_id, 1, change_seq, op, changed_at AS event_at,
         name, email, phone, country, plan, status, parent_account_id, balance FROM ch),
v AS (SELECT *, lead(event_at) OVER (PARTITION BY account_id ORDER BY kind, seq) AS valid_to FROM ev)
SELECT account_id,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY kind, seq) AS INT) AS version_no,
       event_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       name, email, phone, country, plan, status, parent_account_id, balance
FROM v WHERE op <> 'D'
"""


def account_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full version history of every account, written by two incremental runs."""
    return account_history_scd2_incremental(spark, base_dir)


CHANGE_FEED_LAG_STATS_SQL = """
SELECT CAST(changed_at AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT change_seq) AS n_changes,
       count(*) - count(DISTINCT change_seq) AS n_redelivered,
       count(*) FILTER (WHERE account_id IS NULL) AS n_null_key,
       max(epoch_us(ingested_at) - epoch_us(changed_at)) / 1e6 AS max_lag_seconds
FROM account_changes GROUP BY 1
"""


def change_feed_lag_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily health of the change feed: volume, repeats, broken rows, lag."""
    changes = read_table(spark, base_dir, "account_changes")
    stats = changes.groupBy(utc_date("changed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("change_seq").alias("n_changes"),
        F.count(F.when(F.col("account_id").isNull(), 1)).alias("n_null_key"),
        F.max(seconds_between("changed_at", "ingested_at")).alias("max_lag_seconds"),
    )
    return stats.select(
        "day", "n_rows", "n_changes",
        (F.col("n_rows") - F.col("n_changes")).alias("n_redelivered"),
        "n_null_key", "max_lag_seconds",
    )


# --------------------------------------------------------------- hierarchy


def hierarchy_rollup(accounts: DataFrame, settled_per_account: DataFrame) -> DataFrame:
    """Root, depth, descendant count and settled payments per account subtree.

    ``settled_per_account`` has ``account_id`` and ``n`` (settled current
    states of that account).  Ancestor pairs come from a transitive closure
    of the child-to-parent edges; an account that reaches itself lies on a
    cycle.
    """
    ids = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    parents = accounts.select(F.col("account_id").alias("src"), F.col("parent_account_id").alias("dst"))
    parent_ids = ids.select(F.col("account_id").alias("dst"))
    edges = parents.where(F.col("src") != F.col("dst")).join(parent_ids, "dst")
    pairs = transitive_closure(edges, "src", "dst")  # src has dst among its ancestors
    on_cycle = pairs.where(F.col("src") == F.col("dst")).select(F.col("src").alias("account_id")).distinct()
    cyc = on_cycle.select(F.col("account_id").alias("dst"), F.lit(True).alias("__anc_cyc"))
    flagged = pairs.where(F.col("src") != F.col("dst")).join(cyc, "dst", "left")
    per_node = flagged.groupBy(F.col("src").alias("account_id")).agg(
        F.max("hops").alias("__depth"),
        F.max_by("dst", "hops").alias("__root"),
        F.max(F.coalesce("__anc_cyc", F.lit(False))).alias("__cyc_above"),
    )
    own = settled_per_account.select(F.col("account_id").alias("src"), F.col("n").alias("__own"))
    per_ancestor = (
        pairs.where(F.col("src") != F.col("dst"))
        .join(own, "src", "left")
        .groupBy(F.col("dst").alias("account_id"))
        .agg(
            F.count(F.lit(1)).alias("__desc"),
            F.sum(F.coalesce("__own", F.lit(0))).alias("__desc_settled"),
        )
    )
    cyc_flag = on_cycle.withColumn("__on_cycle", F.lit(True))
    own_by_id = settled_per_account.select("account_id", F.col("n").alias("__self"))
    out = (
        ids.join(per_node, "account_id", "left")
        .join(per_ancestor, "account_id", "left")
        .join(cyc_flag, "account_id", "left")
        .join(own_by_id, "account_id", "left")
    )
    on_cyc = F.coalesce("__on_cycle", F.lit(False))
    unresolved = on_cyc | F.coalesce("__cyc_above", F.lit(False))
    return out.select(
        "account_id",
        F.when(~unresolved, F.coalesce("__root", "account_id")).alias("root_account_id"),
        F.when(~unresolved, F.coalesce("__depth", F.lit(0))).cast("int").alias("depth"),
        F.when(~on_cyc, F.coalesce("__desc", F.lit(0))).cast("long").alias("n_descendants"),
        F.when(
            ~on_cyc, F.coalesce("__self", F.lit(0)) + F.coalesce("__desc_settled", F.lit(0))
        ).cast("long").alias("subtree_settled"),
    )


def account_hierarchy_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolve the parent hierarchy and roll settled payments up each subtree."""
    accounts = read_table(spark, base_dir, "accounts")
    settled = (
        current_states(read_table(spark, base_dir, "payments"))
        .where((F.col("status") == "settled") & F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return hierarchy_rollup(accounts, settled)


# ---------------------------------------------------------------- identity


def identity_clusters(accounts: DataFrame) -> DataFrame:
    """Cluster accounts linked transitively by a shared email or phone.

    Accounts sharing a contact are linked to the smallest account id of that
    contact (a star, never all pairs), then connected components merge the
    stars.  ``cluster_id`` is the smallest account id of the cluster.
    """
    contacts = accounts.select(
        "account_id", email_key("email").alias("email_k"), phone_digits("phone").alias("phone_k")
    ).where(F.col("account_id").isNotNull())
    keyed = contacts.select("account_id", F.concat(F.lit("e:"), "email_k").alias("k")).unionByName(
        contacts.select("account_id", F.concat(F.lit("p:"), "phone_k").alias("k"))
    ).where(F.col("k").isNotNull())
    hub = keyed.groupBy("k").agg(F.min("account_id").alias("hub"))
    edges = keyed.join(hub, "k").select(F.col("account_id").alias("src"), F.col("hub").alias("dst"))
    comps = connected_components(edges, "src", "dst")
    ids = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    labelled = ids.join(comps, ids["account_id"] == comps["node"], "left").select(
        "account_id", F.coalesce("component", "account_id").alias("cluster_id")
    )
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("account_id", "cluster_id", "cluster_size")


def account_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts grouped by shared email or phone, transitively."""
    return identity_clusters(read_table(spark, base_dir, "accounts"))


# ------------------------------------------------- payments against the master


def integrity_findings(states: DataFrame, master: DataFrame) -> DataFrame:
    """Current payment states whose account is NULL or not in the master."""
    known = master.select(F.col("account_id").alias("__aid")).distinct()
    missing = states.where(F.col("account_id").isNull()).select(
        "payment_id", "account_id", F.lit("null_account").alias("reason")
    )
    unknown = (
        states.where(F.col("account_id").isNotNull())
        .join(known, states["account_id"] == known["__aid"], "left_anti")
        .select("payment_id", "account_id", F.lit("unknown_account").alias("reason"))
    )
    return missing.unionByName(unknown)


def referential_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments whose current account is missing or unknown in the master."""
    states = current_states(read_table(spark, base_dir, "payments"))
    return integrity_findings(states, _master(spark, base_dir))


def erase_accounts_job(
    spark: SparkSession,
    accounts: DataFrame,
    payments: DataFrame,
    requests: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Erase the accounts in ``requests``: drop their payments, blank personal fields.

    Writes ``payments`` without the erased accounts' rows, ``accounts`` with
    name, email and phone set to NULL for them, and an ``audit`` table with
    one row per erased account (rows removed, erasure time).  Returns the
    audit rows read back.
    """
    erased = requests.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    counts = (
        payments.join(erased, "account_id", "left_semi")
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n_payment_rows"))
    )
    audit = erased.join(counts, "account_id", "left").select(
        "account_id",
        F.coalesce("n_payment_rows", F.lit(0)).cast("long").alias("n_payment_rows"),
        F.current_timestamp().alias("erased_at"),
    )
    audit.write.mode("errorifexists").parquet(f"{out_dir}/audit")
    payments.join(erased, "account_id", "left_anti").select(*payments.columns).write.parquet(
        f"{out_dir}/payments"
    )
    flag = erased.select(F.col("account_id").alias("__eid"))
    marked = accounts.join(flag, accounts["account_id"] == flag["__eid"], "left")
    hit = F.col("__eid").isNotNull()
    blanked = marked.select(
        *[
            F.when(hit, F.lit(None).cast(t)).otherwise(F.col(c)).alias(c)
            if c in ("name", "email", "phone")
            else F.col(c)
            for c, t in accounts.dtypes
        ]
    )
    blanked.write.parquet(f"{out_dir}/accounts")
    return spark.read.parquet(f"{out_dir}/audit").select("account_id", "n_payment_rows")


def erase_account_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Erase every closed account; report payment rows removed per account."""
    accounts = read_table(spark, base_dir, "accounts")
    requests = accounts.where(F.col("status") == "closed").select("account_id")
    return erase_accounts_job(
        spark,
        accounts,
        read_table(spark, base_dir, "payments"),
        requests,
        new_scratch_dir(spark, "erasure"),
    )


VALIDATE_ACCOUNTS_SQL = r"""
WITH c AS (
  SELECT account_id,
         coalesce(regexp_full_match(account_ref, 'ACC-[0-9]{10}'), false) AS ok_ref,
         email IS NULL OR regexp_full_match(email, '[^\s@]+@[^\s@]*\.[^\s@]*') AS ok_email,
         country IS NULL OR regexp_full_match(country, '[A-Z]{2}') AS ok_country,
         parent_account_id IS NULL OR (parent_account_id <> account_id
           AND parent_account_id IN (SELECT account_id FROM accounts)) AS ok_parent,
         balance IS NOT NULL AS ok_balance
  FROM accounts),
f AS (SELECT account_id, list_filter([
        CASE WHEN NOT ok_ref THEN 'ref' END, CASE WHEN NOT ok_email THEN 'email' END,
        CASE WHEN NOT ok_country THEN 'country' END, CASE WHEN NOT ok_parent THEN 'parent' END,
        CASE WHEN NOT ok_balance THEN 'balance' END], lambda x: x IS NOT NULL) AS failed_rules
      FROM c)
SELECT account_id, len(failed_rules) = 0 AS valid, failed_rules FROM f
"""

NORMALIZE_ACCOUNT_CONTACTS_SQL = r"""
WITH d AS (SELECT account_id, account_ref, name, email,
                  regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM accounts)
SELECT account_id,
       nullif(upper(trim(account_ref)), '') AS ref_norm,
       nullif(trim(regexp_replace(nfc_normalize(name), '\s+', ' ', 'g')), '') AS name_norm,
       nullif(lower(trim(email)), '') AS email_norm,
       nullif(CASE WHEN length(digits) = 11 AND digits LIKE '1%' THEN substr(digits, 2) ELSE digits END, '')
         AS phone_digits
FROM d
"""

CHANGE_APPLIED_CTE = """
ch AS (SELECT DISTINCT ON (change_seq) * FROM account_changes WHERE account_id IS NOT NULL),
last AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY change_seq DESC) AS rn FROM ch)
  WHERE rn = 1),
master AS (
  SELECT a.* FROM accounts a WHERE a.account_id NOT IN (SELECT account_id FROM last)
  UNION ALL
  SELECT l.account_id, a.account_ref, l.name, l.email, l.phone, l.country, l.plan, l.status,
         l.parent_account_id, l.balance, a.opened_at, l.changed_at
  FROM last l LEFT JOIN accounts a ON a.account_id = l.account_id WHERE l.op <> 'D')
"""

SNAPSHOT_DIFF_SQL = f"""
WITH {CHANGE_APPLIED_CTE},
j AS (SELECT o.account_id AS oid, n.account_id AS nid, list_filter([
        CASE WHEN o.balance IS DISTINCT FROM n.balance THEN 'balance' END,
        CASE WHEN o.country IS DISTINCT FROM n.country THEN 'country' END,
        CASE WHEN o.email IS DISTINCT FROM n.email THEN 'email' END,
        CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END,
        CASE WHEN o.parent_account_id IS DISTINCT FROM n.parent_account_id THEN 'parent_account_id' END,
        CASE WHEN o.phone IS DISTINCT FROM n.phone THEN 'phone' END,
        CASE WHEN o.plan IS DISTINCT FROM n.plan THEN 'plan' END,
        CASE WHEN o.status IS DISTINCT FROM n.status THEN 'status' END], lambda x: x IS NOT NULL) AS d
      FROM accounts o FULL JOIN master n ON o.account_id = n.account_id)
SELECT coalesce(nid, oid) AS account_id,
       CASE WHEN oid IS NULL THEN 'added' WHEN nid IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       CASE WHEN oid IS NOT NULL AND nid IS NOT NULL THEN d END AS changed_columns
FROM j WHERE oid IS NULL OR nid IS NULL OR len(d) > 0
"""

REFERENTIAL_INTEGRITY_CHECK_SQL = f"""
WITH {CHANGE_APPLIED_CTE},
cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
  FROM payments) WHERE rn = 1)
SELECT payment_id, account_id, 'null_account' AS reason FROM cur WHERE account_id IS NULL
UNION ALL
SELECT payment_id, account_id, 'unknown_account' FROM cur
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM master)
"""

ERASE_ACCOUNT_DATA_SQL = """
SELECT a.account_id, count(p.account_id) AS n_payment_rows
FROM accounts a LEFT JOIN payments p ON p.account_id = a.account_id
WHERE a.status = 'closed' GROUP BY a.account_id
"""


def _latest_account_versions(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy("account_id").agg(F.max("batch").alias("batch"))
    return rows.join(newest, ["account_id", "batch"], "left_semi").drop("batch")


def history_output(spark: SparkSession, table_root: str) -> BatchOutput:
    """Version rows per run; readers take each account's rows from its latest run."""
    return BatchOutput(spark, table_root, "versions", _latest_account_versions)


def account_history_job(
    spark: SparkSession,
    snapshot: DataFrame,
    changes: DataFrame,
    table_root: str,
    until_micros: int | None = None,
) -> DataFrame:
    """Write or extend the version history with changes that arrived since the last run.

    The first run builds the history from the snapshot and the changes
    ingested so far (up to ``until_micros`` since the epoch, when given).
    Later runs rebuild only the accounts touched by newly arrived changes -
    from the snapshot and all their changes, so late changes still fall into
    ``change_seq`` order - and write just those accounts' versions under the
    run's id.  Readers take each account's versions from its latest
    committed run, so every other account keeps its versions untouched.
    """
    out = history_output(spark, table_root)
    last = out.last_committed()
    mark = None
    if last is not None:
        marks = spark.read.parquet(f"{table_root}/marks").where(F.col("run") <= last)
        mark = marks.agg(F.max("through_micros")).first()[0]
    arrived = changes
    if until_micros is not None:
        arrived = arrived.where(F.col("ingested_at") <= F.timestamp_micros(F.lit(until_micros)))
    fresh = arrived if mark is None else arrived.where(F.col("ingested_at") > F.timestamp_micros(F.lit(mark)))
    through = fresh.agg(F.max(F.unix_micros("ingested_at"))).first()[0]
    if through is None:
        return out.read() if last is not None else account_history(snapshot, arrived)
    run = 0 if last is None else last + 1
    if last is None:
        rebuilt = account_history(snapshot, arrived)
    else:
        touched = fresh.where(F.col("account_id").isNotNull()).select("account_id").distinct()
        rebuilt = account_history(
            snapshot.join(touched, "account_id", "left_semi"),
            arrived.join(touched, "account_id", "left_semi"),
        )
    out.write_rows(rebuilt, run)
    spark.createDataFrame([(run, through)], "run long, through_micros long").write.mode("append").parquet(
        f"{table_root}/marks"
    )
    out.commit(run)
    return out.read()


def account_history_scd2_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """History written by a first run over half the arrivals, extended by a second."""
    snapshot = read_table(spark, base_dir, "accounts")
    changes = read_table(spark, base_dir, "account_changes")
    first, last = changes.agg(
        F.min(F.unix_micros("ingested_at")), F.max(F.unix_micros("ingested_at"))
    ).first()
    root = new_scratch_dir(spark, "account_history")
    if first is not None:
        account_history_job(spark, snapshot, changes, root, until_micros=(first + last) // 2)
    return account_history_job(spark, snapshot, changes, root)
