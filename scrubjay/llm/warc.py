"""WARC archives as a Spark data source.

Writing: ``df.write.format("warc")`` puts each task's records into ``.warc.gz`` files, one gzip
member for each record. Files get their final names when all tasks are done, so a task that ran
twice, or on an executor that was lost, leaves no copies.

Reading: ``spark.read.format("warc")`` plans partitions of whole files of about equal size. Each
record's headers are parsed first. Filters on the record type and other header fields are
applied to them, and the payload of a record that is not wanted is neither decoded nor returned.
The option ``payload=false`` leaves out all payloads.

A record with the payload of another one is stored as a ``revisit`` that refers to it.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, WriterCommitMessage,
)

from scrubjay.llm.tables import stored
from scrubjay.session import run_dir
from scrubjay.sources.parquet import scan_table

#: Columns of a record. All but the payload come from its headers.
COLUMNS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
#: Bytes of archives that one task reads, unless a single file is larger.
PARTITION_BYTES = 64 << 20
#: Bytes after which a task starts its next file.
FILE_BYTES = 256 << 20
#: Payload bytes that the reader gathers before it passes rows on.
BATCH_BYTES = 8 << 20
#: Smaller payloads are stored each time; a reference to another record would save nothing.
REVISIT_BYTES = 1000

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_FILTERS = ("record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path or URI, and the path in it. A path without a scheme is local.

    Stores are those that pyarrow knows: ``file``, ``hdfs``, ``s3`` and ``gs``, but not ``s3a``.
    """
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def full_path(spark: SparkSession, path: str) -> str:
    """A path with its scheme. Without one, Spark means its default store, which workers can't look up."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    return found.getFileSystem(settings).makeQualified(found).toString()


def header_value(value: str) -> str:
    """A value that fits in one header line: blanks and control characters are percent-encoded."""
    return "".join(quote(c) if c <= " " or c == "\x7f" else c for c in value)


def format_record(row: dict, date: str) -> bytes:
    """A record in WARC 1.1. A revisit holds the HTTP headers only."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{header_value(row['record_id'])}>",
        "WARC-Date": date,
        "WARC-Target-URI": row["target_uri"] and header_value(row["target_uri"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": row["refers_to"] and f"<{header_value(row['refers_to'])}>",
        "WARC-Profile": _PROFILE if row["record_type"] == "revisit" else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + len(payload)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"".join((b"WARC/1.1\r\n", head.encode("utf-8"), b"\r\n", http, payload, b"\r\n\r\n"))


class RecordStream:
    """Reads records from a file, plain or gzip, and can pass over what is not wanted."""

    def __init__(self, source: pa.NativeFile):
        self.source, self.buffer, self.inflater = source, b"", None
        self.buffer = source.read(2)
        if self.buffer == b"\x1f\x8b":
            self.inflater, self.raw, self.buffer = zlib.decompressobj(31), self.buffer, b""

    def _more(self) -> bytes:
        if self.inflater is None:
            return self.source.read(1 << 18)
        while True:
            if self.inflater.eof:  # the next member follows
                self.raw, self.inflater = self.inflater.unused_data, zlib.decompressobj(31)
            data = self.raw or self.source.read(1 << 18)
            self.raw = b""
            if not data:
                return b""
            if out := self.inflater.decompress(data):
                return out

    def headers(self) -> dict[str, str] | None:
        """Header fields of the next record by lower-case name, or None at the end."""
        block = self.until(b"\r\n\r\n")
        if not block.strip():
            return None
        lines = block.decode("utf-8", "replace").strip().split("\r\n")[1:]
        return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}

    def until(self, mark: bytes, limit: int | None = None) -> bytes:
        """Everything up to the end of ``mark``, or ``limit`` bytes if it isn't among them."""
        at = self.buffer.find(mark, 0, limit)
        while at < 0:
            if limit is not None and len(self.buffer) >= limit:
                found, self.buffer = self.buffer[:limit], self.buffer[limit:]
                return found
            if not (more := self._more()):
                found, self.buffer = self.buffer, b""
                return found
            start = max(0, len(self.buffer) - len(mark))
            self.buffer += more
            at = self.buffer.find(mark, start, limit)
        found, self.buffer = self.buffer[: at + len(mark)], self.buffer[at + len(mark) :]
        return found

    def take(self, size: int) -> bytes:
        parts, have = [self.buffer], len(self.buffer)
        while have < size and (more := self._more()):
            parts.append(more)
            have += len(more)
        data = b"".join(parts)
        self.buffer = data[size:]
        return data[:size]

    def skip(self, size: int) -> None:
        while size > len(self.buffer):
            size -= len(self.buffer)
            self.buffer = b""
            if self.inflater is None:
                self.source.seek(self.source.tell() + size)
                return
            if not (more := self._more()):
                return
            self.buffer = more
        self.buffer = self.buffer[size:]


def read_records(source: pa.NativeFile, wanted, payload: bool) -> Iterator[tuple]:
    """Rows of :data:`COLUMNS` for the records whose header columns are ``wanted``."""
    stream = RecordStream(source)
    while (head := stream.headers()) is not None:
        size = int(head.get("content-length", 0))
        http = b""
        if "application/http" in head.get("content-type", ""):
            http = stream.until(b"\r\n\r\n", size)
        sizes = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        algorithm, _, digest = head.get("warc-payload-digest", "").partition(":")
        if algorithm == "sha1" and len(digest) == 32:
            digest = base64.b32decode(digest).hex()
        row = {
            "record_id": head.get("warc-record-id", "").strip("<>") or None,
            "record_type": head.get("warc-type"),
            "target_uri": head.get("warc-target-uri"),
            "refers_to": head.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": digest or None,
            "payload_bytes": int(sizes[0]) if sizes else size - len(http),
        }
        keep = wanted(row)
        if keep and payload and row["record_type"] != "revisit":
            content = stream.take(size - len(http))
        else:
            stream.skip(size - len(http))
            content = None
        stream.skip(4)
        if keep:
            yield (*row.values(), content)


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.payload = options["path"], options.get("payload", "true").lower() != "false"
        self.filters: list[tuple[str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull)) else None
            if name not in _HEADER_FILTERS:
                yield f
            elif isinstance(f, EqualTo):
                self.filters.append((name, (f.value,)))
            elif isinstance(f, In):
                self.filters.append((name, tuple(f.value)))
            else:
                self.filters.append((name, ()))

    def wanted(self, row: dict) -> bool:
        return all(row[name] in values if values else row[name] is not None for name, values in self.filters)

    def partitions(self) -> list[Files]:
        store, path = file_system(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=True)) if store.get_file_info(path).type == fs.FileType.Directory else [store.get_file_info(path)]
        files = sorted((f for f in found if f.path.endswith((".warc", ".warc.gz"))), key=lambda f: -f.size)
        planned, room = [], 0
        for f in files:
            if f.size > room:
                planned.append(Files([]))
                room = PARTITION_BYTES
            planned[-1].paths.append(f.path)
            room -= f.size
        return planned or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = file_system(self.path)
        for path in partition.paths:
            with store.open_input_file(path) as source:
                rows, size = [], 0
                for row in read_records(source, self.wanted, self.payload):
                    rows.append(row)
                    size += 200 + len(row[-1] or b"")
                    if size > BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    columns = [column.split() for column in COLUMNS.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kinds[kind]) for values, (_, kind) in zip(zip(*rows), columns)], names=[name for name, _ in columns]
    )


@dataclass
class Written(WriterCommitMessage):
    files: list[tuple[str, str]]


class WarcWriter(DataSourceArrowWriter):
    """Writes files under hidden names; ``commit`` gives those of successful tasks their own."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, path = file_system(self.path)
        store.create_dir(path, recursive=True)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        files, out, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    files.append((f"{path}/.{name}.part", f"{path}/{name}"))
                    out, size = store.open_output_stream(files[-1][0], compression=None), 0
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                data = packer.compress(format_record(row, date)) + packer.flush()
                out.write(data)
                size += len(data)
                if size > FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = file_system(self.path)
        for message in messages:
            for part, name in message.files if message else ():
                store.move(part, name)

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = file_system(self.path)
        for message in messages:
            for part, _ in message.files if message else ():
                store.delete_file(part)


class WarcDataSource(DataSource):
    """``warc``: archives in a folder, or a single one. See the module for options and columns."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register_warc(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session, with filters passed on to it."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def write_pages(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Archive web pages, each payload of at least ``REVISIT_BYTES`` once.

    Of pages with equal payloads the one with the largest id holds it, and the others are revisits
    of that one. A null page counts as empty and a null address is left out. Ids should be
    unique: of rows that share id and payload each is a record of its own.
    """
    register_warc(pages.sparkSession)
    payload = F.coalesce(html, F.lit("")).cast("binary")
    records = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("target_uri"), payload.alias("payload")).withColumns(
        {"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")}
    )
    holders = stored(
        records.filter(F.col("payload_bytes") >= REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies"),
        "warc-copies",
    )
    revisits = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))

    def record_id(column: str):
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))

    records.join(holders, "payload_digest", "left").select(
        record_id("page_id").alias("record_id"),
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(revisits, record_id("holder")).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(~revisits, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(full_path(pages.sparkSession, path))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read back what the archives hold of each.

    Size and digest of a response are those of the payload as read; a revisit has no payload
    and takes them from its headers.
    """
    path = full_path(spark, run_dir(spark, "page-archives"))
    write_pages(scan_table(spark, tables_dir, "pages"), path)
    records = spark.read.format("warc").load(path)

    def number(column: str):
        return F.substring_index(column, ":", -1).try_cast("long")

    return records.select(
        number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )
