"""WARC archives as a Spark data source.

``spark.read.format("warc")`` plans partitions of whole files, reads each
record's headers first and drops it there when a pushed filter on its type or
headers rules it out. A payload that the schema does not ask for is skipped and
never decoded. Writing goes through the same source: tasks write files of their
own under names that no other attempt has, and the driver moves them into place
when all tasks are done, so a lost or repeated task leaves nothing behind.
"""

from __future__ import annotations

import base64
import gzip
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
_HEADERS = {
    "record_id": b"warc-record-id",
    "record_type": b"warc-type",
    "target_uri": b"warc-target-uri",
    "date": b"warc-date",
    "refers_to": b"warc-refers-to",
    "payload_digest": b"warc-payload-digest",
}
PARTITION_BYTES = 128_000_000
BATCH_BYTES = 8_000_000
_SKIP_BYTES = 1 << 20
_REVISIT_PROFILE = b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def _read_headers(lines) -> dict[bytes, bytes]:
    """Header lines up to the first empty one, by lower-case name."""
    headers: dict[bytes, bytes] = {}
    for line in iter(lines.readline, b""):
        name, colon, value = line.strip().partition(b":")
        if not colon:
            break
        headers[name.strip().lower()] = value.strip()
    return headers


def _plain(name: str, value: bytes | None) -> str | None:
    """A header's value; ids without their angle brackets and SHA-1 digests in hex."""
    if value is None:
        return None
    text = value.decode("utf-8", "replace")
    if name == "payload_digest" and text.lower().startswith("sha1:"):
        digest = text[5:]
        return base64.b32decode(digest.upper()).hex() if len(digest) == 32 else digest.lower()
    return text.strip("<>")


@dataclass
class FileGroup(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str], partition_bytes: int):
        self.path, self.columns, self.partition_bytes = path, columns, partition_bytes
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes over equality and IN on header columns; Spark applies the others."""
        for one in filters:
            column = one.attribute[0] if isinstance(one, (EqualTo, In)) and len(one.attribute) == 1 else None
            if column not in _HEADERS:
                yield one
                continue
            values = {one.value} if isinstance(one, EqualTo) else set(one.value)
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self) -> Sequence[InputPartition]:
        """Files in groups of about ``partition_bytes``; a larger file is a partition of its own."""
        system, path = _open(self.path)
        files = system.get_file_info(fs.FileSelector(path, recursive=True, allow_not_found=True))
        files = [f for f in files if f.is_file and f.base_name.endswith((".warc", ".warc.gz")) and "/_" not in f.path[len(path) :]]
        groups: list[FileGroup] = []
        held = self.partition_bytes
        for file in sorted(files, key=lambda f: f.path):
            if held + file.size > self.partition_bytes:
                groups.append(FileGroup([]))
                held = 0
            groups[-1].paths.append(file.path)
            held += file.size
        return groups or [FileGroup([])]

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        system, _ = _open(self.path)
        kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        schema = pa.schema([(c, kinds.get(c, pa.string())) for c in self.columns])
        rows: list[dict[str, Any]] = []
        held = 0
        for path in partition.paths:
            with system.open_input_stream(path, compression=None, buffer_size=1 << 20) as raw:
                for row in self._records(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw):
                    rows.append(row)
                    held += 200 + len(row.get("payload") or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, stream) -> Iterator[dict[str, Any]]:
        stream = stream if hasattr(stream, "peek") else _Lines(stream)
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            headers = _read_headers(stream)
            left = int(headers.get(b"content-length", 0))
            row = {c: _plain(c, headers.get(h)) for c, h in _HEADERS.items() if c in self.columns or c in self.wanted}
            if all(row[c] in values for c, values in self.wanted.items()):
                size = left
                if headers.get(b"content-type", b"").startswith(b"application/http"):
                    before = _Counted(stream, left)
                    http = _read_headers(before) if before.readline() else {}
                    left = before.left
                    size = int(http.get(b"content-length", left))
                row["payload_bytes"] = size
                if "payload" in self.columns:
                    row["payload"], left = stream.read(left), 0
                yield row
            while left > 0 and (skipped := len(stream.read(min(left, _SKIP_BYTES)))):
                left -= skipped


class _Counted:
    """Reads lines of a record's block and keeps count of the bytes left in it."""

    def __init__(self, stream, left: int):
        self.stream, self.left = stream, left

    def readline(self) -> bytes:
        line = self.stream.readline(self.left) if self.left else b""
        self.left -= len(line)
        return line


def _Lines(stream):
    import io

    return io.BufferedReader(stream, 1 << 20)


@dataclass
class Written(WriterCommitMessage):
    path: str | None


class WarcWriter(DataSourceArrowWriter):
    """Writes rows of the source's schema, each record a gzip member of its own."""

    def __init__(self, path: str, overwrite: bool):
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder")
        self.path, self.run = path, uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, path = _open(self.path)
        target = None
        stream = None
        for batch in iterator:
            if batch.num_rows and stream is None:
                folder = posixpath.join(path, f"_{self.run}")
                system.create_dir(folder, recursive=True)
                target = posixpath.join(folder, f"{uuid.uuid4().hex}.warc.gz")
                stream = system.open_output_stream(target, compression=None)
            for row in batch.to_pylist():
                stream.write(gzip.compress(_record(row), 1))
        if stream is not None:
            stream.close()
        return Written(target)

    def commit(self, messages: list[Written | None]) -> None:
        system, path = _open(self.path)
        system.create_dir(path, recursive=True)
        for message in messages:
            if message is not None and message.path:
                system.move(message.path, posixpath.join(path, posixpath.basename(message.path)))
        self._clear(system, path)

    def abort(self, messages: list[Written | None]) -> None:
        self._clear(*_open(self.path))

    def _clear(self, system: fs.FileSystem, path: str) -> None:
        """Remove this run's own folder with what failed attempts left in it."""
        folder = posixpath.join(path, f"_{self.run}")
        if system.get_file_info(folder).type == fs.FileType.Directory:
            system.delete_dir(folder)


def _record(row: dict[str, Any]) -> bytes:
    """One record: an HTTP response with its payload, or a revisit with the headers alone."""
    revisit = row["record_type"] == "revisit"
    payload = b"" if revisit else row["payload"] or b""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % row["payload_bytes"]
    headers = [
        (b"WARC-Type", row["record_type"]),
        (b"WARC-Record-ID", f"<{row['record_id']}>"),
        (b"WARC-Date", row["date"]),
        (b"WARC-Target-URI", row["target_uri"]),
        (b"WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()),
        (b"WARC-Refers-To", f"<{row['refers_to']}>" if row["refers_to"] else None),
        (b"WARC-Profile", _REVISIT_PROFILE.decode() if revisit else None),
        (b"Content-Type", "application/http; msgtype=response"),
        (b"Content-Length", str(len(http) + len(payload))),
    ]
    # A line break inside a value would end the header.
    lines = [name + b": " + " ".join(value.splitlines()).encode() for name, value in headers if value is not None]
    return b"WARC/1.1\r\n" + b"\r\n".join(lines) + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; a schema with fewer columns reads only those.

    Option ``partition_bytes`` sets how many bytes of files a task reads, about.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.fieldNames(), int(self.options.get("partition_bytes", PARTITION_BYTES)))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], overwrite)


def register(spark: SparkSession) -> None:
    """Make the source known to a session and let it take over filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_records(pages: DataFrame, id_prefix: str = "urn:page:", date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 1000) -> DataFrame:
    """A WARC record for each page (``page_id``, ``url``, ``html``), for the source to write.

    Payloads are the pages in UTF-8; a null page is an empty one. Of pages with
    equal payloads of at least ``min_revisit_bytes``, the one with the largest
    id is a response, and the others are revisits that refer to it. Shorter
    payloads are responses. Page ids must be unique and not null.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    own = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"))
    own = own.withColumn("payload_digest", F.sha1("payload")).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    groups = own.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n"))
    joined = own.join(groups.where("n > 1").drop("n"), "payload_digest", "left")
    again = F.coalesce(F.col("page_id") != F.col("response"), F.lit(False))
    return joined.select(
        F.concat(F.lit(id_prefix), "page_id").alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.lit(date).alias("date"),
        F.when(again, F.concat(F.lit(id_prefix), "response")).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(~again, F.col("payload")).alias("payload"),
    )
