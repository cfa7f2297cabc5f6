"""WARC archives as a Spark data source, written and read in parallel.

Every record is a gzip member of its own.  Its gzip header carries the
record's compressed length in the ``sl`` field that the WARC standard
describes, so the reader unpacks a record's headers first, tests the pushed
filters on them and, where the record isn't wanted or no payload is asked
for, goes on to the next record without unpacking the rest.  Archives of other
tools, with or without a member per record, are read as one stream.

An archive that :class:`WarcWriter` wrote counts once a ``.committed`` list in
its folder names it, so what a failed write left is never read; move the lists
along with the archives.  All other archives of a folder are read.

``register(spark)`` makes the format known; then
``spark.read.format("warc").load(folder)`` gives one row per record, and
filters on ``record_type``, ``record_id``, ``target_uri``,
``payload_digest`` and ``refers_to`` run inside the reader.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    WriterCommitMessage)

from flockstat.session import scratch_path

#: Payloads of at least so many bytes are stored once.
LEAST_SHARED_BYTES = 1000

COLUMNS = ("record_type string, record_id string, target_uri string, date string, payload_digest string, "
           "refers_to string, payload_bytes long, payload binary")
#: The WARC header behind each column that filters can be pushed to.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Names of archives that the writer makes.
OWN_ARCHIVE = re.compile(r"records-[0-9a-f]{32}\.warc\.gz")
#: Bytes unpacked at first, and read at a time.
HEAD_BYTES, READ_BYTES = 4096, 1 << 20


def _line(value: str) -> str:
    """A header value on one line: control characters are percent-encoded."""
    return "".join(c if c >= " " and c != "\x7f" else f"%{ord(c):02X}" for c in value)


def pack_record(row: dict, date: str) -> bytes:
    """One record as a gzip member with its lengths in the header."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    headers = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": row.get("date") or date,
               "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
               "WARC-Refers-To": f"<{row['refers_to']}>" if row["refers_to"] else None,
               "WARC-Profile": REVISIT_PROFILE if revisit else None, "Content-Type": "application/http;msgtype=response"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [f"{k}: {_line(v)}" for k, v in headers.items() if v is not None] + [f"Content-Length: {len(block)}"]
    record = ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode("utf-8") + block + b"\r\n\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    packed = packer.compress(record) + packer.flush()
    size = 24 + len(packed) + 8
    sizes = (size, len(record)) if max(size, len(record)) < 2**32 else (0, 0)
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, *sizes) + packed
            + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip().strip("<>").removeprefix("sha1:") if name.lower().startswith("warc-") else value.strip()
            for name, value in pairs}


def _row(fields: dict[str, str], block: bytes, with_payload: bool) -> tuple:
    payload, http = block, {}
    if fields.get("content-type", "").startswith("application/http"):
        lines, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(lines)
    revisit = fields.get("warc-type") == "revisit"
    return (*(fields.get(HEADERS[c]) for c in ("record_type", "record_id", "target_uri")), fields.get("warc-date"),
            fields.get("warc-payload-digest"), fields.get("warc-refers-to"), int(http.get("content-length", len(payload))),
            payload if with_payload and not revisit else None)


def read_stream(stream, wanted, with_payload: bool) -> Iterator[tuple]:
    """Rows of unpacked records that follow each other, of those whose headers pass ``wanted``."""
    while line := stream.readline():
        if not line.strip():
            continue
        lines = [line]
        while (line := stream.readline()).strip():
            lines.append(line)
        fields = _fields(b"".join(lines))
        take, left, parts = wanted(fields), int(fields.get("content-length", 0)), []
        while left:
            part = stream.read(min(left, READ_BYTES))
            if not part:
                raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
            left -= len(part)
            if take:
                parts.append(part)
        if take:
            yield _row(fields, b"".join(parts), with_payload)


def read_records(file: pa.NativeFile, wanted, with_payload: bool) -> Iterator[tuple]:
    """Rows of the records of an archive whose headers pass ``wanted``."""
    start, size = 0, file.size()
    while start < size:
        file.seek(start)
        data = file.read(HEAD_BYTES)
        length = struct.unpack_from("<I", data, 16)[0] if data[3:4] == b"\x04" and data[12:14] == b"sl" else 0
        if not length:
            file.seek(start)
            yield from read_stream(gzip.GzipFile(fileobj=file) if data[:2] == b"\x1f\x8b" else io.BufferedReader(file), wanted, with_payload)
            return
        unpacker = zlib.decompressobj(31)
        head = unpacker.decompress(data, HEAD_BYTES)
        while b"\r\n\r\n" not in head and not unpacker.eof:
            more = unpacker.unconsumed_tail or file.read(READ_BYTES)
            if not more:
                raise ValueError(f"a record that starts at byte {start} is cut off")
            head += unpacker.decompress(more, HEAD_BYTES)
        lines, _, block = head.partition(b"\r\n\r\n")
        fields = _fields(lines)
        take = wanted(fields)
        parts = [block]
        need_rest = take and (with_payload or b"\r\n\r\n" not in block)
        while need_rest and not unpacker.eof:
            more = unpacker.unconsumed_tail or file.read(READ_BYTES)
            if not more:
                raise ValueError(f"a record that starts at byte {start} is cut off")
            parts.append(unpacker.decompress(more, READ_BYTES))
        start += length
        if take:
            yield _row(fields, b"".join(parts)[:int(fields.get("content-length", 0))], with_payload)


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """One partition per archive file; equality filters on header columns are tested before a record is unpacked."""

    def __init__(self, folder: str, with_payload: bool):
        self.folder, self.with_payload = folder, with_payload
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is not None and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                name = HEADERS[f.attribute[0]]
                self.wanted[name] = values & self.wanted.get(name, values)
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        files, root = fs.FileSystem.from_uri(self.folder)
        found = [i.path for i in files.get_file_info(fs.FileSelector(root)) if i.is_file]
        listed = {name for p in found if p.endswith(".committed") for name in json.loads(files.open_input_stream(p).read())}
        archives = [p for p in found if p.endswith((".warc.gz", ".warc"))]
        return [ArchiveFile(p) for p in sorted(archives) if (name := p.rpartition("/")[2]) in listed or not OWN_ARCHIVE.fullmatch(name)]

    def read(self, partition: ArchiveFile | None) -> Iterator[tuple]:
        if partition is None:
            return
        files, _ = fs.FileSystem.from_uri(self.folder)
        with files.open_input_file(partition.path) as file:
            yield from read_records(file, lambda h: all(h.get(k) in v for k, v in self.wanted.items()), self.with_payload)


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """One archive per task under a name of its own; the files of tasks that ended well are listed at the end."""

    def __init__(self, folder: str):
        self.folder = folder
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, root = fs.FileSystem.from_uri(self.folder)
        name, out = f"records-{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for row in range(batch.num_rows):
                out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                out.write(pack_record(batch.slice(row, 1).to_pylist()[0], self.date))
        if out is not None:
            out.close()
        return Written(name if out is not None else None)

    def commit(self, messages: list[Written | None]) -> None:
        files, root = fs.FileSystem.from_uri(self.folder)
        with files.open_output_stream(f"{root}/{uuid.uuid4().hex}.committed") as out:
            out.write(json.dumps([m.name for m in messages if m is not None and m.name]).encode())


class WarcSource(DataSource):
    """``format("warc")``; the option ``payload=false`` leaves payloads packed and returns null for them."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, not replaced")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session and let Spark push filters into it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, least_shared: int = LEAST_SHARED_BYTES) -> DataFrame:
    """WARC records of ``pages`` (``page_id``, ``url``, ``html``), in the columns of the source.

    Of equal payloads with ``least_shared`` bytes or more the one with the
    largest ``page_id`` is stored and the others are revisits of it; rows that
    repeat this ``page_id`` are stored too.  A null html is an empty payload; a
    null url leaves the header out.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select("page_id", F.col("url").cast("string").alias("target_uri"), payload.alias("payload"),
                         F.sha1(payload).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    shared = (pages.where(f"payload_bytes >= {least_shared}").groupBy("payload_digest")
              .agg(F.max("page_id").alias("stored"), F.min("page_id").alias("least")).where("stored > least").drop("least"))
    urn = lambda column: F.concat(F.lit("urn:page:"), column)
    revisit = F.coalesce(F.col("page_id") != F.col("stored"), F.lit(False))
    return pages.join(shared, "payload_digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), urn(F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        "target_uri", F.lit(None).cast("string").alias("date"), "payload_digest",
        F.when(revisit, urn("stored")).alias("refers_to"), "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives below the checkpoint folder and read their sizes, digests and links back."""
    register(spark)
    folder = scratch_path(spark, "pages")
    folder = folder if ":" in folder.split("/")[0] else f"file://{folder}"
    page_records(spark.read.parquet(f"{tables_dir}/pages.parquet")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder)
    page = lambda column: F.expr(f"try_cast(substring({column}, {len('urn:page:') + 1}) as bigint)")
    stored = F.col("payload").isNotNull()
    return records.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
