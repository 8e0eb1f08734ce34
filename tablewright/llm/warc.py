"""Write web pages as WARC archives and read them back.

Records are range-sorted by page id.  Shard borders come from the byte counts of equal
ranges of ids, so they depend on the pages alone and a rerun writes the same files.  Each
shard is written by one task in id order as gzip members, one per record, and goes on in a
new file once a file reaches its compressed size.  Headers and digests are made anew.

Every attempt writes under temporary names of its own.  The manifest, a Parquet table
committed by Spark, lists the files of the successful attempts only; a second pass over it
gives them their final names and can be repeated.  Readers go by the manifest.

Of pages with the same payload, the one with the largest id is a ``response`` record and
the others are ``revisit`` records that refer to it.

Defined results
---------------
* A null payload counts as empty; a null URL is written as ``urn:page:<id>``.
* Pages without an id are not written.  Rows that share an id are written one by one.
* An empty table gives an empty manifest and no files.  Other columns are never read.

Files are opened with ``pyarrow.fs``, so the folder may be a path or a URI of any file
system that it knows, and every executor must reach it.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import new_scratch_dir
from tablewright.sources.scan import read_table

CELLS = 65_536
SHARD_BYTES = 64 << 20
FILE_BYTES = 32 << 20

_MANIFEST = "file string, temporary string, records bigint, bytes bigint"
_RECORDS = (
    "page_id bigint, url string, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint, payload binary"
)


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int, date: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{date}')}>"


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http if refers_to is not None else http + payload
    uri = " ".join((url or f"urn:page:{page_id}").split())
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, date),
        "WARC-Date": date,
        "WARC-Target-URI": uri or f"urn:page:{page_id}",
        "WARC-Page-ID": str(page_id),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = _record_id(refers_to, date)
        head["WARC-Refers-To-Page-ID"] = str(refers_to)
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(folder)


class _Shard:
    """Writes the records of one shard to a row of files."""

    def __init__(self, folder: str, number: int, file_bytes: int, date: str):
        self.system, self.path = open_folder(folder)
        self.number, self.file_bytes, self.date = number, file_bytes, date
        self.attempt, self.part, self.out = uuid.uuid4().hex, 0, None
        self.done: list[tuple[str, str, int, int]] = []

    def write(self, page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> None:
        if self.out is None:
            self.name = f"pages-{self.number:06d}-{self.part:04d}.warc.gz"
            self.temporary = f"_temporary/{self.attempt}-{self.name}"
            self.out = self.system.open_output_stream(
                posixpath.join(self.path, self.temporary), compression=None
            )
            info = f"software: tablewright\r\nformat: WARC File Format 1.1\r\n".encode()
            head = (
                f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Date: {self.date}\r\n"
                f"WARC-Filename: {self.name}\r\n"
                f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, self.name + self.date)}>\r\n"
                f"Content-Type: application/warc-fields\r\nContent-Length: {len(info)}\r\n\r\n"
            )
            first = _gzip(head.encode() + info + b"\r\n\r\n")
            self.out.write(first)
            self.records, self.bytes = 0, len(first)
        member = _gzip(_record(page_id, url, payload, refers_to, self.date))
        self.out.write(member)
        self.records += 1
        self.bytes += len(member)
        if self.bytes >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.done.append((self.name, self.temporary, self.records, self.bytes))
            self.out, self.part = None, self.part + 1


def write_warc(
    pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", min_revisit_bytes: int = 0,
    shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES,
    id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
) -> DataFrame:
    """Write one record per page below ``folder`` and return the manifest.

    Payloads of at least ``min_revisit_bytes`` bytes that repeat become revisit records.
    ``date`` is the WARC-Date of every record.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(f"`{id_col}`").cast("bigint").alias("page_id"),
        F.col(f"`{url_col}`").cast("string").alias("url"),
        F.coalesce(F.col(f"`{payload_col}`").cast("string"), F.lit("")).cast("binary").alias("payload"),
    ).where("page_id IS NOT NULL")
    sized = rows.select("page_id", F.length("payload").alias("bytes"), F.unhex(F.sha1("payload")).alias("sha1"))
    plan_dir = new_scratch_dir(spark, "warc-plan")
    sized.write.parquet(plan_dir)
    sized = spark.read.parquet(plan_dir)

    low, high = sized.agg(F.min("page_id"), F.max("page_id")).first()
    width = max(1, -(-((high or 0) - (low or 0) + 1) // CELLS))
    cell = F.floor((F.col("page_id") - F.lit(low or 0)) / F.lit(width)).cast("int")
    # At most CELLS rows, so neither the window nor the broadcast grows with the pages.
    before = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    shards = sized.groupBy(cell.alias("cell")).agg(F.sum(F.col("bytes") + 600).alias("bytes")).select(
        "cell",
        F.floor(F.coalesce(F.sum("bytes").over(before), F.lit(0)) / F.lit(shard_bytes)).cast("int").alias("shard"),
    )
    groups = sized.where(F.col("bytes") >= min_revisit_bytes).groupBy("sha1", "page_id").agg(
        F.count("*").alias("rows")
    )
    last = groups.groupBy("sha1").agg(F.max("page_id").alias("last"), F.sum("rows").alias("rows"))
    last_dir = new_scratch_dir(spark, "warc-payloads")
    last.where("rows > 1").select("sha1", "last").write.parquet(last_dir)
    revisits = sized.join(spark.read.parquet(last_dir), "sha1").where("page_id < last").select(
        "page_id", F.col("sha1").alias("payload"), F.col("last").alias("refers_to")
    )
    # Revisit notes are sorted in just before their page, so the payloads move only once.  A note
    # holds the digest of the payload it is for, as different pages may share an id.
    notes = revisits.distinct().select("page_id", F.lit(None).cast("string").alias("url"), "payload", "refers_to")
    noted = rows.withColumn("refers_to", F.lit(None).cast("bigint")).unionByName(notes)
    count = max(1, int(shards.agg(F.max("shard")).first()[0] or 0) + 1)
    dealt = noted.withColumn("cell", cell).join(F.broadcast(shards), "cell")
    sorted_ = dealt.select("shard", "page_id", F.col("refers_to").isNull().alias("page"), "url", "payload", "refers_to")
    sorted_ = sorted_.repartition(count, "shard").sortWithinPartitions("shard", "page_id", "page", "url", "payload")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, noted, notes = None, None, {}
        for batch in batches:
            for i in range(batch.num_rows):
                number, page_id, page, url, payload, refers_to = (c[i].as_py() for c in batch.columns)
                if shard is None or shard.number != number:
                    if shard is not None:
                        shard.close()
                        yield _listed(shard)
                    shard = _Shard(folder, number, file_bytes, date)
                if noted != page_id:
                    noted, notes = page_id, {}
                if not page:
                    notes[payload] = refers_to
                    continue
                shard.write(page_id, url, payload, notes.get(hashlib.sha1(payload).digest()) if notes else None)
        if shard is not None:
            shard.close()
            yield _listed(shard)

    system, path = open_folder(folder)
    system.create_dir(posixpath.join(path, "_temporary"), recursive=True)
    manifest_dir = new_scratch_dir(spark, "warc-manifest")
    sorted_.mapInArrow(write, _MANIFEST).write.parquet(manifest_dir)
    manifest = spark.read.parquet(manifest_dir)
    manifest.mapInArrow(_rename_in(folder), "file string").write.format("noop").mode("overwrite").save()
    return manifest.select("file", "records", "bytes")


def _listed(shard: _Shard) -> pa.RecordBatch:
    names = ["file", "temporary", "records", "bytes"]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*shard.done)], names)


def _rename_in(folder: str):
    """Gives files their final names; files that have them already are left alone."""

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for file, temporary in zip(batch["file"].to_pylist(), batch["temporary"].to_pylist()):
                source = posixpath.join(path, temporary)
                if system.get_file_info(source).type == fs.FileType.File:
                    system.move(source, posixpath.join(path, file))
            yield batch.select(["file"])

    return rename


def _members(system: fs.FileSystem, path: str) -> Iterator[bytes]:
    """The records of a file, one gzip member at a time."""
    with system.open_input_stream(path, compression=None) as source:
        packed, unpacker, parts = b"", zlib.decompressobj(31), []
        while True:
            packed = packed or source.read(1 << 20)
            if not packed:
                return
            parts.append(unpacker.decompress(packed))
            packed = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []


def _parsed(record: bytes) -> dict | None:
    """The page in a record; None for a record that holds none."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    if fields["WARC-Type"] not in ("response", "revisit"):
        return None
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(line for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and _digest(payload) != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    refers_to = fields.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": int(fields["WARC-Page-ID"]),
        "url": fields["WARC-Target-URI"],
        "payload_bytes": int(size.removeprefix("Content-Length: ")),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": int(refers_to) if refers_to else None,
        "payload": payload if refers_to is None else None,
    }


def read_warc(manifest: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The pages in the files of a manifest; the digests of payloads are checked.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload also for revisit
    records, whose own ``payload`` is null.
    """
    schema = _RECORDS if payloads else _RECORDS.rsplit(", ", 1)[0]
    names = [field.split(" ")[0] for field in schema.split(", ")]
    types = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}
    arrow = pa.schema([(n, types.get(n, pa.string())) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for file in batch["file"].to_pylist():
                found, size = [], 0
                for record in _members(system, posixpath.join(path, file)):
                    page = _parsed(record)
                    if page is not None:
                        found.append({n: page[n] for n in names})
                        size += len(record) if payloads else 200
                    if size > 16 << 20:
                        yield pa.RecordBatch.from_pylist(found, arrow)
                        found, size = [], 0
                if found:
                    yield pa.RecordBatch.from_pylist(found, arrow)

    files = manifest.select("file")
    spread = files.repartition(max(1, files.count()), "file")
    return spread.mapInArrow(read, schema)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``pages`` written to WARC files and read back from them."""
    folder = new_scratch_dir(spark, "warc")
    manifest = write_warc(read_table(spark, base_dir, "pages"), folder)
    return read_warc(manifest, folder, payloads=False)
