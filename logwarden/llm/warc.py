"""WARC archives as a Spark data source, and jobs that write and read them.

Reading plans one partition per few files, checks record types and other header fields before a
payload is touched, and skips payloads that nobody asked for. Writing gives each task files of its
own that count only once the whole job has succeeded, so repeated tasks leave no records twice.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import re
import uuid
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
                                    IsNotNull, StringStartsWith, WriterCommitMessage)

from logwarden.llm.tables import corpus_table, join_small
from logwarden.session import ensure_checkpoint_dir, run_dir

#: Sizes at which a writer starts a new file, and that a reading task takes on.
FILE_BYTES = 256 << 20
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
READ_BYTES = 1 << 18
GZIP_LEVEL = 5
#: Ending of files whose job hasn't succeeded yet; readers don't see them.
UNFINISHED = ".part"

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, "
          "payload_length long, refers_to string, payload binary")
_NAMES = [part.split()[0] for part in SCHEMA.split(", ")]
_ARROW = pa.schema([(n, pa.int64() if n == "payload_length" else pa.binary() if n == "payload" else pa.string())
                    for n in _NAMES])
_FIELDS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path)


@dataclass
class _Files(InputPartition):
    paths: list


@dataclass
class _Written(WriterCommitMessage):
    paths: list


def _header(stream) -> dict[str, str] | None:
    """Fields of the next header by lower-case name; None at the end of the file."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


class WarcReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.filters = []

    def pushFilters(self, filters):
        """Take over conditions on header fields; the rest stays with Spark."""
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull)) and f.attribute[0] in _FIELDS:
                self.filters.append(f)
            else:
                yield f

    def _wanted(self, values: dict) -> bool:
        for f in self.filters:
            value = values[f.attribute[0]]
            if value is None or not (isinstance(f, IsNotNull) or isinstance(f, EqualTo) and value == f.value
                                     or isinstance(f, In) and value in f.value
                                     or isinstance(f, StringStartsWith) and value.startswith(f.value)):
                return False
        return True

    def partitions(self):
        system, top = _file_system(self.path)
        files = [f for f in system.get_file_info(pafs.FileSelector(top, recursive=True))
                 if f.is_file and re.search(r"\.warc(\.gz)?$", f.base_name)]
        groups, size = [[]], 0
        for file in sorted(files, key=lambda f: f.path):
            if groups[-1] and size + file.size > PARTITION_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(file.path)
            size += file.size
        return [_Files(paths) for paths in groups]

    def _records(self, partition):
        system, _ = _file_system(self.path)
        for path in partition.paths:
            with io.BufferedReader(system.open_input_file(path), READ_BYTES) as raw:
                stream = gzip.open(raw) if path.endswith(".gz") else raw
                while (header := _header(stream)) is not None:
                    values = {name: header.get(field) for name, field in _FIELDS.items()}
                    length = int(header["content-length"])
                    end = stream.tell() + length
                    if self._wanted(values):
                        yield self._row(stream, header, values, length)
                    stream.seek(end)

    def _row(self, stream, header, values, length) -> tuple:
        payload, size = None, header.get("x-payload-length")
        if values["record_type"] != "revisit" and (self.with_payload or size is None):
            payload = stream.read(length)
            if header.get("content-type", "").startswith("application/http"):
                payload = payload.partition(b"\r\n\r\n")[2]
            size = len(payload)
        return (values["record_id"], values["record_type"], values["target_uri"], values["payload_digest"],
                None if size is None else int(size), values["refers_to"], payload if self.with_payload else None)

    def read(self, partition):
        rows, size = [], 0
        for row in self._records(partition):
            rows.append(row)
            size += len(row[-1] or b"") + 500
            if size >= BATCH_BYTES:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)


def _line(name: str, value) -> str:
    """A header line, or nothing for null. Control characters would end the line early and are percent-encoded."""
    if value is None:
        return ""
    return f"{name}: {re.sub(r'[\x00-\x1f\x7f]', lambda c: f'%{ord(c[0]):02X}', str(value))}\r\n"


def record_bytes(row: dict) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit without."""
    body = b""
    if row["record_type"] != "revisit":
        payload = row["payload"] or b""
        body = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                f"Content-Length: {len(payload)}\r\n\r\n").encode() + payload
    head = "WARC/1.1\r\n" + "".join(_line(name, value) for name, value in (
        ("WARC-Type", row["record_type"]), ("WARC-Record-ID", row["record_id"]),
        ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", row["target_uri"]),
        ("WARC-Payload-Digest", row["payload_digest"]), ("WARC-Refers-To", row["refers_to"]),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
         if row["record_type"] == "revisit" else None),
        ("X-Payload-Length", row["payload_length"]), ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(body))))
    return head.encode() + b"\r\n" + body + b"\r\n\r\n"


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options):
        self.path = options["path"]
        self.compressed = options.get("compression", "gzip") == "gzip"

    def write(self, iterator):
        system, top = _file_system(self.path)
        system.create_dir(top, recursive=True)
        paths, out = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() > FILE_BYTES:
                    if out is not None:
                        out.close()
                    paths.append(posixpath.join(top, f"{uuid.uuid4().hex}.warc" + ".gz" * self.compressed))
                    out = system.open_output_stream(paths[-1] + UNFINISHED, compression=None)
                record = record_bytes(row)
                out.write(gzip.compress(record, GZIP_LEVEL) if self.compressed else record)
        if out is not None:
            out.close()
        return _Written(paths)

    def commit(self, messages):
        system, _ = _file_system(self.path)
        for message in messages:
            for path in message.paths if message else []:
                system.move(path + UNFINISHED, path)

    def abort(self, messages):
        system, _ = _file_system(self.path)
        for message in messages:
            for path in message.paths if message else []:
                system.delete_file(path + UNFINISHED)


class WarcDataSource(DataSource):
    """``format("warc")``: a folder of .warc and .warc.gz files; ``payload=false`` leaves payloads out."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options)

    def writer(self, schema, overwrite):
        return WarcWriter(self.options)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of the archives in a folder. Conditions on header fields are checked before payloads are read.

    Turns on Spark's filter pushdown for Python data sources in the session. ``payload_length`` and
    ``payload_digest`` of a revisit are those of the full payload it stands for.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archive_records(pages: DataFrame, min_payload: int = 0) -> DataFrame:
    """WARC records for ``pages(page_id, url, html, ...)``, equal payloads stored once.

    Of pages with equal html of at least ``min_payload`` bytes, the one with the smallest page_id
    becomes a response, the others revisits of it; a null page counts as empty. Rows that repeat
    the smallest page_id are responses too, and so are rows without a page_id.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = (pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"))
            .withColumn("content", F.sha2("payload", 256)))
    firsts = (rows.where(F.octet_length("payload") >= min_payload).groupBy("content")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
              .where("copies > 1").select("content", "first"))
    name = lambda page_id: F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))
    revisit = F.coalesce(F.col("page_id") > F.col("first"), F.lit(False))
    return join_small(rows, firsts, "content", "left").select(
        name(F.col("page_id")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.concat(F.lit("sha1:"), _base32_sha1(F.col("payload"))).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_length"),
        F.when(revisit, name(F.col("first"))).alias("refers_to"), F.when(~revisit, F.col("payload")).alias("payload"))


def _base32_sha1(payload):
    """SHA-1 in base 32: the 160 bits in 32 digits of five bits."""
    bits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)])
    return F.translate(F.upper(bits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Append records, as ``archive_records`` makes them, to the archives in a folder.

    Each record is a gzip member of its own, as is usual for archives; ``none`` leaves them plain.
    """
    records.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").option("compression", compression).mode("append").save(path)


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and list the records read back from there."""
    path = run_dir(spark, "warc")
    write_warc(archive_records(corpus_table(spark, data_dir, "pages")), path)
    number = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1)
    found = read_warc(spark, path).where(F.col("record_type").isin("response", "revisit"))
    digest = F.when(F.col("payload").isNull(), F.substring("payload_digest", 6, 32)).otherwise(_base32_sha1(F.col("payload")))
    return found.select(
        number("record_id").cast("long").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        digest.alias("payload_digest"), "record_type", number("refers_to").cast("long").alias("refers_to"), "target_uri")
