"""WARC archives: written by Spark's text writer, read by a Python data source.

A record ends in two line ends, which is what the text writer puts after every row, so archives can be
written to any store that Spark writes to. The reader plans one partition per file, reads a record's
headers first and skips over the payload of records that filters rule out or whose payload is not wanted.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith

from tessera.llm.tables import read
from tessera.session import work_path

#: Payloads under this many bytes are stored every time.
REVISIT_BYTES = 1000
_END = "\r\n"
_BATCH_BYTES = 8 << 20
_SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string,"
           " payload_bytes long, refers_to string, payload binary")
_HEADER = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record per page to archives under ``path``.

    Of equal payloads of ``REVISIT_BYTES`` or more, the page with the largest id is stored as a
    response and the others as revisits that refer to it, without payload. A null payload counts as
    empty, a null address is left out. Rows that repeat with one id are all stored; a page without
    an id is stored and never referred to. Other columns are not read.
    """
    rows = pages.selectExpr(f"CAST(`{key}` AS STRING) AS id", f"`{key}` AS sort_id", f"`{url}` AS url",
                            f"coalesce(`{html}`, '') AS html").withColumns({
        "bytes": F.octet_length("html"), "digest": F.sha1("html")})
    stored = pages.select(F.col(key).alias("id"), F.coalesce(html, F.lit("")).alias("html")).where(
        F.octet_length("html") >= REVISIT_BYTES).groupBy(F.sha1("html").alias("digest")).agg(
        F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(stored.select("digest", "first"), "digest", "left").withColumn(
        "revisit", F.expr("coalesce(sort_id < first, false)"))
    lines = {
        "WARC-Type": "IF(revisit, 'revisit', 'response')",
        "WARC-Record-ID": "concat('<urn:page:', id, '>')",
        "WARC-Refers-To": "IF(revisit, concat('<urn:page:', CAST(first AS STRING), '>'), NULL)",
        "WARC-Profile": "IF(revisit, 'http://netpreserve.org/warc/1.1/revisit/identical-payload-digest', NULL)",
        "WARC-Target-URI": r"regexp_replace(url, '[\r\n]+', '%0A')",
        "WARC-Date": "date_format(to_utc_timestamp(now(), current_timezone()), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")",
        "WARC-Payload-Digest": "concat('sha1:', digest)",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "CAST(octet_length(http) + IF(revisit, 0, bytes) AS STRING)",
    }
    http = r"concat('HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ', bytes, '\r\n\r\n')"
    headers = ", ".join(f"'{name}: ' || {value}" for name, value in lines.items())
    record = rf"concat('WARC/1.1\r\n', concat_ws('\r\n', {headers}), '\r\n\r\n', http, IF(revisit, '', html)) AS value"
    rows.withColumn("http", F.expr(http)).selectExpr(record).write.option("lineSep", _END * 2).text(path)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if len(urlsplit(path).scheme) > 1:
        if path.startswith("file:"):
            return fs.LocalFileSystem(), urlsplit(path).path
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; option ``payload=false`` leaves payloads unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")


class WarcReader(DataSourceReader):
    """Reads records by file; filters on header columns are applied before payloads are read."""

    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.filters: list[tuple[str, str, tuple[str, ...]]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if name in _HEADER and isinstance(f, EqualTo):
                self.filters.append((name, "in", (f.value,)))
            elif name in _HEADER and isinstance(f, In):
                self.filters.append((name, "in", tuple(f.value)))
            elif name in _HEADER and isinstance(f, StringStartsWith):
                self.filters.append((name, "starts", (f.value,)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, path = _store(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        return [InputPartition(f.path) for f in found
                if f.type == fs.FileType.File and f.size and posixpath.basename(f.path)[0] not in "._"]

    def wanted(self, row: dict[str, str | None]) -> bool:
        for name, kind, values in self.filters:
            value = row[name]
            if value is None or not (value in values if kind == "in" else value.startswith(values)):
                return False
        return True

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        # Spark asks once without a partition where there are no files.
        if partition is None:
            return
        store, _ = _store(self.path)
        schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
                            for n in (c.split()[0] for c in _SCHEMA.split(", "))])
        rows, held = [], 0
        with store.open_input_file(partition.value) as raw, pa.BufferedReader(raw) if hasattr(pa, "BufferedReader") else raw as file:
            for row in self._records(gzip.GzipFile(fileobj=file) if partition.value.endswith(".gz") else file):
                rows.append(row)
                held += 500 + len(row["payload"] or b"")
                if held >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, file) -> Iterator[dict]:
        import io

        stream = io.BufferedReader(file, 1 << 20)
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            headers = _headers(stream)
            size = int(headers["content-length"])
            row = {name: _plain(headers.get(header)) for name, header in _HEADER.items()}
            if not self.wanted(row):
                stream.seek(size, 1)
                continue
            http, rest = {}, size
            if headers.get("content-type", "").startswith("application/http"):
                before = stream.tell()
                stream.readline()
                http = _headers(stream)
                rest = size - (stream.tell() - before)
            row["payload_bytes"] = int(http.get("content-length", rest))
            row["payload"] = None
            if self.payload and row["record_type"] != "revisit":
                row["payload"] = stream.read(rest)
            else:
                stream.seek(rest, 1)
            yield row


def _headers(stream) -> dict[str, str]:
    out = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        out[name.lower()] = value.strip()
    return out


def _plain(value: str | None) -> str | None:
    """A header's value without the brackets and labels of ids and digests."""
    return value and re.sub(r"^(<urn:page:|sha1:)|>$", "", value)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all archives under ``path``; filters on header columns reach the reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives and read them back: per page the size and digest of its payload,
    its record type and, for a revisit, the page that holds the payload.

    Digests of responses are taken from the payload as read.
    """
    path = work_path(spark, "warc")
    write_archives(read(spark, folder, "pages"), path)
    records = read_archives(spark, path)
    return records.selectExpr(
        "CAST(record_id AS BIGINT) AS page_id", "coalesce(CAST(octet_length(payload) AS BIGINT), payload_bytes) AS payload_bytes",
        "coalesce(sha1(payload), payload_digest) AS payload_digest", "record_type", "CAST(refers_to AS BIGINT) AS refers_to",
        "target_uri AS url")
