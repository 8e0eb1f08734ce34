"""Landed payment files: parsing raw lines and loading files exactly once.

Partners land CSV and JSON Lines files under ``landing/payments/YYYY/MM/DD``.
Each line is one record.  Parsing works on a DataFrame of raw lines
(``file_name``, ``line_no``, ``line``), so the same rules serve files read
from storage and lines already held in a table.

Rules, applied in Spark expressions on the text of each field:

* a trailing carriage return and a leading byte-order mark are dropped;
  blank lines and the CSV header are not records;
* CSV: comma separated, double-quote quoting with ``""`` inside quotes,
  exactly seven fields, an empty field is NULL; an unclosed quote is
  malformed;
* JSON: one object per line; unknown keys are ignored, a missing key or
  ``null`` is NULL; ids must be JSON integers; ``amount`` may be a number
  or a numeric string; truncated or malformed JSON is rejected;
* ``amount`` is required and a plain decimal (optional minus, at most two
  decimals) - an empty amount is as bad as ``N/A``;
  ``created_at`` is ISO (``T`` or space, optional fraction, optional ``Z``),
  read as UTC;
* a record breaking any rule, or without ``payment_id``, is rejected and
  keeps its cleaned text in ``raw``; its parsed fields are all NULL.

Loading (:func:`ingest_landed_files`) commits per batch: rows go to a batch
folder first and the load log, appended last, makes them visible.  A run
that stops half way leaves a batch folder nobody reads, and the next run
loads those files again under a new batch.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.jsontext import json_members

# Columns of a landed payment record, in file order.
LANDED_FIELDS = ["payment_id", "account_id", "amount", "currency", "method", "status", "created_at"]
CSV_HEADER = ",".join(LANDED_FIELDS)
RECORD_COLUMNS = [
    "file_name", "line_no", "payment_id", "account_id", "amount", "currency", "method",
    "status", "created_at", "rejected", "raw",
]

# The possessive quantifiers never backtrack, so a quoted field may have any length.
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_CSV_LINE = rf"^{_CSV_FIELD}" + rf",{_CSV_FIELD}" * 6 + r"\z"
_INTEGER = r"^-?[0-9]+\z"
_AMOUNT = r"^-?[0-9]+(?:\.[0-9]{1,2})?\z"
_TIMESTAMP = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)Z?\z"


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return and a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), r"^\x{FEFF}", "")


def file_format(file_name: Column) -> Column:
    """``csv`` or ``json`` from the file extension (NULL for others)."""
    ext = F.lower(F.regexp_extract(file_name, r"\.([^./]+)\z", 1))
    return F.when(ext.isin("csv", "json"), ext)


def _parse_integer(text: Column) -> tuple[Column, Column]:
    ok = text.isNull() | text.rlike(_INTEGER)
    value = F.when(text.isNotNull() & text.rlike(_INTEGER), text.try_cast("long"))
    return value, ok & (text.isNull() | value.isNotNull())


def _parse_amount(text: Column) -> tuple[Column, Column]:
    good = text.rlike(_AMOUNT)
    value = F.when(text.isNotNull() & good, text.try_cast("decimal(18,2)"))
    return value, good & value.isNotNull()


def _parse_timestamp(text: Column) -> tuple[Column, Column]:
    good = text.rlike(_TIMESTAMP)
    iso = F.concat(
        F.regexp_extract(text, _TIMESTAMP, 1), F.lit(" "), F.regexp_extract(text, _TIMESTAMP, 2), F.lit("+00:00")
    )
    value = F.when(
        text.isNotNull() & good,
        F.try_to_timestamp(iso, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX")),
    )
    return value, text.isNull() | (good & value.isNotNull())


def _csv_text(i: int) -> Column:
    """Text of CSV field ``i``: unquoted, empty as NULL."""
    raw = F.regexp_extract("raw", _CSV_LINE, i + 1)
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    value = F.when(raw.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(raw)
    return F.when(value != "", value)


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Parse raw landed lines into payment records with a reject flag.

    ``lines`` has ``file_name``, ``line_no`` and ``line``.  Blank lines and
    CSV headers are dropped; every other line gives one row with the
    columns of :data:`RECORD_COLUMNS`.  The work is staged in a few
    projections so each generated code unit stays small.
    """
    staged = lines.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        clean_line(F.col("line")).alias("raw"),
        file_format(F.col("file_name")).alias("__fmt"),
    )
    blank = F.regexp_replace("raw", r"(?U)\s", "") == ""
    staged = staged.where(~blank & ~((F.col("__fmt") == "csv") & (F.col("raw") == CSV_HEADER)))
    is_csv = F.col("__fmt") == "csv"
    is_json = F.col("__fmt") == "json"
    staged = staged.withColumns(
        {
            "__csv_ok": F.coalesce(F.col("raw").rlike(_CSV_LINE), F.lit(False)),
            "__j": json_members(F.when(is_json, F.col("raw"))),
        }
    )
    text_cols = {
        f"__t_{n}": F.when(is_csv, _csv_text(i)).when(is_json, F.col("__j")[n]["value"])
        for i, n in enumerate(LANDED_FIELDS)
    }
    quoted_id = F.coalesce(F.col("__j")["payment_id"]["quoted"], F.lit(False)) | F.coalesce(
        F.col("__j")["account_id"]["quoted"], F.lit(False)
    )
    json_ok = F.col("__j").isNotNull() & ~quoted_id
    text_cols["__shape_ok"] = F.when(is_csv, F.col("__csv_ok")).when(is_json, json_ok).otherwise(False)
    staged = staged.withColumns(text_cols)
    pid, ok_pid = _parse_integer(F.col("__t_payment_id"))
    aid, ok_aid = _parse_integer(F.col("__t_account_id"))
    amount, ok_amount = _parse_amount(F.col("__t_amount"))
    created, ok_created = _parse_timestamp(F.col("__t_created_at"))
    typed = staged.withColumns(
        {
            "__p_payment_id": pid,
            "__p_account_id": aid,
            "__p_amount": amount,
            "__p_created_at": created,
            "__ok": F.coalesce(ok_pid & ok_aid & ok_amount & ok_created, F.lit(False)),
        }
    )
    good = F.coalesce(F.col("__shape_ok"), F.lit(False)) & F.col("__ok") & F.col("__p_payment_id").isNotNull()
    flagged = typed.withColumn("rejected", ~good)
    keep = ~F.col("rejected")
    return flagged.select(
        "file_name",
        "line_no",
        F.when(keep, F.col("__p_payment_id")).cast("long").alias("payment_id"),
        F.when(keep, F.col("__p_account_id")).cast("long").alias("account_id"),
        F.when(keep, F.col("__p_amount")).cast("decimal(18,2)").alias("amount"),
        F.when(keep, F.col("__t_currency")).alias("currency"),
        F.when(keep, F.col("__t_method")).alias("method"),
        F.when(keep, F.col("__t_status")).alias("status"),
        F.when(keep, F.col("__p_created_at")).cast("timestamp").alias("created_at"),
        "rejected",
        "raw",
    )


def first_landing(landing_lines: DataFrame) -> DataFrame:
    """Lines of each file as first landed, each once: a name landed again is one file."""
    first = landing_lines.groupBy("file_name").agg(F.min("landed_at").alias("__first"))
    lines = landing_lines.join(first, "file_name").where(F.col("landed_at") == F.col("__first"))
    return lines.drop("__first").dropDuplicates(["file_name", "line_no"])


# ------------------------------------------------------------ file loading


# A URI scheme and the slashes after it, or the leading slashes of a path.
SCHEME_AND_SLASHES = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?/*"


def strip_scheme(path: str) -> str:
    return re.sub(SCHEME_AND_SLASHES, "", path).rstrip("/")


def read_landed_files(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """Raw lines of landed files: ``file_name`` relative to ``root``, ``line_no``, ``line``.

    Each file is read whole by one task (line numbers need the whole file)
    and split on newlines; many files are read in parallel.
    """
    reader = spark.read.format("text").option("wholetext", "true")
    if paths is None:
        df = reader.option("recursiveFileLookup", "true").load(root)
    else:
        df = reader.load(paths)
    prefix = strip_scheme(root) + "/"
    rel = F.regexp_replace(F.col("_metadata.file_path"), SCHEME_AND_SLASHES, "")
    name = F.when(rel.startswith(prefix), F.expr(f"substring(__rel, {len(prefix) + 1})"))
    staged = df.select(rel.alias("__rel"), "value").select(name.alias("file_name"), "value")
    return staged.select(
        "file_name", F.posexplode(F.split("value", "\n", -1)).alias("__pos", "line")
    ).select("file_name", (F.col("__pos") + 1).cast("int").alias("line_no"), "line")


@dataclass
class LandingTables:
    """Folders of a landed-file load: raw rows, quarantine and load log."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def log(self) -> str:
        return f"{self.root}/load_log"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def load_log(spark: SparkSession, tables: LandingTables) -> DataFrame | None:
    """Files recorded as loaded: file_name, batch, loaded_at, counts."""
    return _read_or_none(spark, tables.log)


# Stored layouts of the raw table and the quarantine; reading with them means
# a stray or partly written batch folder can never change what readers see.
RAW_SCHEMA = (
    "file_name string, line_no int, payment_id bigint, account_id bigint, amount decimal(18,2), "
    "currency string, method string, status string, created_at timestamp, raw string, batch string"
)
QUARANTINE_SCHEMA = "file_name string, line_no int, raw string, batch string"


def _committed(spark: SparkSession, tables: LandingTables, path: str, schema: str) -> DataFrame | None:
    try:
        rows = spark.read.schema(schema).parquet(path)
    except AnalysisException:
        rows = None
    log = load_log(spark, tables)
    if rows is None or log is None:
        return None
    batches = log.select("batch").distinct()
    return rows.join(batches, "batch", "left_semi").drop("batch")


def read_raw_payments(spark: SparkSession, tables: LandingTables) -> DataFrame | None:
    """Good records of committed batches only."""
    return _committed(spark, tables, tables.raw, RAW_SCHEMA)


def read_quarantine(spark: SparkSession, tables: LandingTables) -> DataFrame | None:
    """Rejected records (file name, line number, raw text) of committed batches."""
    return _committed(spark, tables, tables.quarantine, QUARANTINE_SCHEMA)


def ingest_landed_files(
    spark: SparkSession, landing_root: str, tables: LandingTables, max_files: int | None = None
) -> int:
    """Load files under ``landing_root`` not yet in the load log; return how many.

    Files are listed by name (no content is read for listing), files already
    logged are skipped, and the rest - at most ``max_files``, in name order
    - are parsed against the fixed schema.  Good records go to the raw table
    and rejects to the quarantine, both under a new batch folder; appending
    the files to the load log then commits the batch.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(landing_root)
        .select(F.col("path"))
    )
    prefix = strip_scheme(landing_root) + "/"
    rel = F.regexp_replace("path", SCHEME_AND_SLASHES, "")
    files = listing.select("path", rel.alias("__rel")).where(F.col("__rel").startswith(prefix))
    files = files.select("path", F.expr(f"substring(__rel, {len(prefix) + 1})").alias("file_name"))
    log = load_log(spark, tables)
    if log is not None:
        files = files.join(log.select("file_name"), "file_name", "left_anti")
    pending = files.orderBy("file_name")
    if max_files is not None:
        pending = pending.limit(max_files)
    todo = pending.collect()
    if not todo:
        return 0
    batch = uuid.uuid4().hex
    records = parse_landed_lines(read_landed_files(spark, landing_root, [r.path for r in todo]))
    records = records.withColumn("batch", F.lit(batch))
    records.write.mode("errorifexists").parquet(f"{tables.root}/_stage/batch={batch}")
    staged = spark.read.parquet(f"{tables.root}/_stage/batch={batch}")
    staged.where(~F.col("rejected")).drop("rejected").write.mode("overwrite").parquet(
        f"{tables.raw}/batch={batch}"
    )
    staged.where(F.col("rejected")).select("file_name", "line_no", "raw").write.mode(
        "overwrite"
    ).parquet(f"{tables.quarantine}/batch={batch}")
    counts = staged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("rejected"), 1)).alias("n_rejected"),
    )
    names = spark.createDataFrame([(r.file_name,) for r in todo], "file_name string")
    entries = names.join(counts, "file_name", "left").select(
        "file_name",
        F.lit(batch).alias("batch"),
        F.current_timestamp().alias("loaded_at"),
        F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
        F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected"),
    )
    entries.coalesce(1).write.mode("append").parquet(tables.log)
    return len(todo)
