"""Web archives (WARC) as a Spark data source, and archiving pages with repeats as revisits.

Reading plans a partition per archive file.  Filters on a record's type and
other header fields are pushed down: each record's header is parsed first, and
the payload of a record that they rule out is skipped, not decoded.  Writing
compresses each record by itself, as archives do, starts a new file past a
size, so that partitions stay small, and lists the files of tasks that
succeeded; files of lost attempts are never read.  Each write adds a list of its
own, and an archive is what all lists name.  A write that overwrites also names
the lists it found, and these no longer count.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)

from atmora.session import scratch_path

SCHEMA = (
    "record_id string, record_type string, record_date string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
#: Header field of each column that a header alone decides.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "record_date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
ARROW_SCHEMA = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
#: Lists of archive files start and end so.
FILE_LIST = ("_files", ".json")
#: An archive file ends with the record that takes it past this many bytes.
FILE_BYTES = 64_000_000
#: Payload bytes that are handed to Spark at a time.
BATCH_BYTES = 4_000_000


def _files(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _lists(system: fs.FileSystem, path: str) -> dict[str, list[str]]:
    """The lists in an archive's folder by name."""
    found = {}
    for info in system.get_file_info(fs.FileSelector(path)):
        if info.is_file and info.base_name.startswith(FILE_LIST[0]) and info.base_name.endswith(FILE_LIST[1]):
            with system.open_input_file(info.path) as f:
                found[info.base_name] = json.loads(f.read())
    return found


@dataclass
class ArchiveFile(InputPartition):
    path: str


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to the blank line, names in lower case."""
    found = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _value(fields: dict[str, str], column: str) -> str | None:
    value = fields.get(HEADERS[column])
    if value is None:
        return None
    return value.removeprefix("sha1:") if column == "payload_digest" else value.strip("<>")


def records(stream: io.BufferedIOBase, tests: list, payload: bool) -> Iterator[tuple]:
    """Rows of SCHEMA for the records whose header passes all tests (column, function)."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record should start here, not {line[:40]!r}")
        fields = _fields(stream)
        left = int(fields["content-length"])
        values = {c: _value(fields, c) for c in HEADERS}
        if not all(test(values[c]) for c, test in tests):
            stream.seek(left, io.SEEK_CUR)
            continue
        size = left
        if fields.get("content-type", "").startswith("application/http"):
            start = stream.tell()
            stream.readline()
            size = int(_fields(stream).get("content-length", -1))
            left -= stream.tell() - start
            size = left if size < 0 else size
        body = None
        if payload and values["record_type"] != "revisit":
            body = stream.read(left)
            if len(body) < left:
                raise ValueError(f"record {values['record_id']} is cut off")
        else:
            stream.seek(left, io.SEEK_CUR)
        yield (*values.values(), size, body)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() == "true"
        self.wanted: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        kinds = {EqualTo: "equal", In: "in", StringStartsWith: "start", IsNotNull: "known"}
        for f in filters:
            kind = kinds.get(type(f))
            if kind and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.wanted.append((f.attribute[0], kind, getattr(f, "value", None)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        system, path = _files(self.path)
        found = system.get_file_info(path)
        if not found.is_file and (lists := _lists(system, path)):
            replaced = {n for names in lists.values() for n in names if n in lists}
            named = (n for key, names in lists.items() if key not in replaced for n in names)
            return [ArchiveFile(f"{path}/{n}") for n in named if not n.endswith(FILE_LIST[1])]
        infos = [found] if found.is_file else system.get_file_info(fs.FileSelector(path, recursive=True))
        return [ArchiveFile(i.path) for i in infos if i.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        tests = {
            "equal": lambda v: lambda x: x == v,
            "in": lambda v: lambda x: x in v,
            "start": lambda v: lambda x: x is not None and x.startswith(v),
            "known": lambda v: lambda x: x is not None,
        }
        system, _ = _files(self.path)
        with system.open_input_file(partition.path) as raw:
            stream = io.BufferedReader(raw, 1 << 18)
            if partition.path.endswith(".gz"):
                stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
            rows, held = [], 0
            for row in records(stream, [(c, tests[kind](v)) for c, kind, v in self.wanted], self.payload):
                rows.append(row)
                held += 500 + len(row[-1] or b"")
                if held > BATCH_BYTES:
                    yield self._batch(rows)
                    rows, held = [], 0
            if rows:
                yield self._batch(rows)

    @staticmethod
    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), ARROW_SCHEMA)], schema=ARROW_SCHEMA)


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str], overwrite: bool):
        self.path = options["path"]
        self.overwrite = overwrite

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        system, path = _files(self.path)
        system.create_dir(path, recursive=True)
        names, out = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = system.open_output_stream(f"{path}/{names[-1]}", compression=None)
                out.write(gzip.compress(record(row), compresslevel=4, mtime=0))
                if out.tell() > FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        system, path = _files(self.path)
        system.create_dir(path, recursive=True)
        names = [n for m in messages if m for n in m.names]
        names += _lists(system, path) if self.overwrite else []
        with system.open_output_stream(f"{path}/{uuid.uuid4().hex.join(FILE_LIST)}") as out:
            out.write(json.dumps(names).encode())


def record(row: dict) -> bytes:
    """One WARC record; the payload of a revisit stays out, and its size is in the HTTP header."""
    payload = b"" if row["record_type"] == "revisit" else row["payload"] or b""
    head = f"HTTP/1.1 200 OK\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    fields = [
        "WARC/1.1",
        f"WARC-Type: {row['record_type']}",
        f"WARC-Record-ID: <{row['record_id']}>",
        f"WARC-Date: {row['record_date']}",
        f"WARC-Payload-Digest: sha1:{row['payload_digest']}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(head) + len(payload)}",
    ]
    if row["target_uri"]:
        fields.append("WARC-Target-URI: " + "".join(row["target_uri"].split()))
    if row["refers_to"]:
        fields.append(f"WARC-Refers-To: <{row['refers_to']}>")
        fields.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return b"".join(["\r\n".join(fields).encode(), b"\r\n\r\n", head, payload, b"\r\n\r\n"])


class WarcSource(DataSource):
    """Options: path (a file or a folder), payload (false leaves payloads undecoded)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: T.StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: T.StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options, overwrite)


def register(spark: SparkSession) -> None:
    """Make format("warc") known to the session and let Spark push filters into it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _base32(digests: DataFrame) -> DataFrame:
    """Replace the hexadecimal payload_digest by base32, the form that archives use."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("payload_digest")
            text = [b32encode(bytes.fromhex(x)).decode() for x in batch.column(at).to_pylist()]
            yield batch.set_column(at, "payload_digest", pa.array(text))

    return digests.mapInArrow(run, digests.schema)


def archive_pages(pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per page (page_id, url, html) to ``path`` and return the archive as read back.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the
    one with the largest page_id is stored as a response and the others as
    revisits that refer to it; smaller ones are all responses.  A null html is
    an empty payload.  Rows that repeat the largest page_id are responses each, and
    so are pages without a page_id, whose records are named urn:uuid instead of
    urn:page.
    A payload is compared by its SHA-1 digest, as archives do.
    """
    register(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"))
    pages = pages.withColumn("payload_digest", F.sha1("payload")).withColumn("payload_bytes", F.length("payload").cast("long"))
    latest = _base32(
        pages.groupBy("payload_digest").agg(F.max("page_id").alias("latest")).withColumn("digest", F.col("payload_digest"))
    ).toDF("base32", "latest", "digest")
    revisit = (F.col("payload_bytes") >= least_revisit_bytes) & F.coalesce(F.col("page_id") < F.col("latest"), F.lit(False))
    name = F.lit("urn:page:")
    rows = pages.join(latest, F.col("payload_digest") == F.col("digest")).select(
        F.coalesce(F.concat(name, F.col("page_id").cast("string")), F.concat(F.lit("urn:uuid:"), F.uuid())).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("record_date"),
        "target_uri",
        F.when(revisit, F.concat(name, F.col("latest").cast("string"))).alias("refers_to"),
        F.col("base32").alias("payload_digest"),
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
    rows.write.format("warc").mode("append").save(path)
    return pages.sparkSession.read.format("warc").load(path)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for an archive in the shared checkpoint folder."""
    return scratch_path(spark, "archive")
