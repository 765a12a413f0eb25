"""WARC archives: a Spark writer for pages and a data source that reads them.

The data source plans one task per group of files, takes filters on the record
type and other header fields, and reads headers first: the payload of a record
that a filter rejects, or that nobody asked for, is passed over undecoded.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLOCK = 1 << 16
#: Columns and the WARC header fields that they hold.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "target_uri": "warc-target-uri",
    "warc_date": "warc-date",
    "payload_digest": "warc-payload-digest",
}


def base32_sha1(data: str | Column) -> Column:
    """SHA-1 of text or bytes in upper-case base32, as WARC digests are written."""
    digits = F.sha1(data)
    # Five hexadecimal digits are four base32 digits.
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def warc_records(pages: DataFrame, captured_at: str = "1970-01-01T00:00:00Z", min_bytes: int = 0) -> DataFrame:
    """One WARC record, as text, per row of ``page_id, url, html``.

    Of pages with equal payloads of at least ``min_bytes`` bytes the one with
    the smallest id is stored as a response, the others as revisits of it,
    without their payload.  A null ``html`` is an empty payload, a null ``url``
    an empty address; rows that repeat an id are stored alike.
    """
    payload = F.coalesce("html", F.lit(""))
    read = pages.select("page_id", "url", payload.alias("html"), base32_sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    firsts = (
        read.where(F.col("size") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where("first < last")
        .drop("last")
    )
    revisit = F.coalesce((F.col("page_id") > F.col("first")) & (F.col("size") >= min_bytes), F.lit(False))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size").cast("string"),
        F.lit("\r\n\r\n"),
    )
    content = F.when(revisit, http).otherwise(F.concat(http, "html"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn("page_id")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("first"), F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("content").cast("string")),
    ]
    return read.join(firsts, "digest", "left").withColumn("content", content).select(
        F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), F.col("content")).alias("record")
    )


def write_warc(pages: DataFrame, path: str, **options) -> None:
    """Write pages as gzipped WARC files into a new folder of any file system Spark knows."""
    warc_records(pages, **options).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


@dataclass
class _Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    """Plans groups of files and reads the records that the filters let through."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() == "true"
        self.group_bytes = int(options.get("groupbytes", 64 << 20))
        self.equal: list[tuple[str, set]] = []
        self.prefixes: list[tuple[str, str]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if name in HEADER_COLUMNS and isinstance(f, (EqualTo, In)):
                self.equal.append((HEADER_COLUMNS[name], {f.value} if isinstance(f, EqualTo) else set(f.value)))
            elif name in HEADER_COLUMNS and isinstance(f, StringStartsWith):
                self.prefixes.append((HEADER_COLUMNS[name], f.value))
            else:
                yield f

    def partitions(self) -> list[_Files]:
        system, root = _file_system(self.path)
        found = system.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True))
        groups, size = [], 0
        for file in sorted(found, key=lambda f: f.path):
            if not file.is_file or file.base_name.startswith(("_", ".")):
                continue
            if not groups or size + file.size > self.group_bytes:
                groups.append([])
                size = 0
            groups[-1].append(file.path)
            size += file.size
        return [_Files(g) for g in groups] or [_Files([])]

    def _wanted(self, header: dict[str, str]) -> bool:
        return all(header.get(k) in v for k, v in self.equal) and all((header.get(k) or "").startswith(v) for k, v in self.prefixes)

    def read(self, partition: _Files) -> Iterator[tuple]:
        system, _ = _file_system(self.path)
        for path in partition.paths:
            with system.open_input_stream(path, compression=None) as raw:
                stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
                yield from self._records(stream)

    def _records(self, stream) -> Iterator[tuple]:
        reader = _Buffered(stream)
        while (line := reader.line()) is not None:
            if not line.startswith(b"WARC/"):
                continue  # the blank lines between records
            header = _header(reader)
            left = _length(header.get("content-length")) or 0
            if not self._wanted(header):
                reader.skip(left)
                continue
            size, payload = left, None
            if (header.get("content-type") or "").startswith("application/http"):
                end = reader.position + left
                reader.line(left)
                http = _header(reader, end)
                size = left = end - reader.position
                if header.get("warc-type") == "revisit":  # its payload lies elsewhere
                    given = _length(http.get("content-length"))
                    size = left if given is None else given
            if self.payload and header.get("warc-type") != "revisit":
                payload = reader.take(left)
            else:
                reader.skip(left)
            yield (*(header.get(k) for k in HEADER_COLUMNS.values()), size, payload)


def _length(text: str | None) -> int | None:
    """A length field; one that is repeated counts if all values agree."""
    values = {v.strip() for v in (text or "").split(",")}
    value = values.pop()
    return int(value) if not values and value.isascii() and value.isdigit() and len(value) < 19 else None


def _header(reader: _Buffered, end: int | None = None) -> dict[str, str]:
    """Fields up to a blank line, or to the place ``end`` of the stream."""
    fields = {}
    while line := reader.line(None if end is None else end - reader.position):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


class _Buffered:
    """Lines and byte counts of a stream, with bounded memory while skipping."""

    def __init__(self, stream):
        self.stream, self.held, self.at, self.position = stream, b"", 0, 0

    def _more(self) -> bool:
        data = self.stream.read(_BLOCK)
        self.held, self.at = self.held[self.at :] + data, 0
        return bool(data)

    def line(self, within: int | None = None) -> bytes | None:
        """The next line without its end; None at the end of the stream.

        A line that doesn't end ``within`` so many bytes is cut there.
        """
        while (end := self.held.find(b"\n", self.at)) < 0:
            if within is not None and len(self.held) - self.at >= within:
                break
            if not self._more():
                return None if within is None else self.take(within)
        if within is not None and not 0 <= end - self.at < within:
            return self.take(within)
        line = self.held[self.at : end]
        self.position += end + 1 - self.at
        self.at = end + 1
        return line.rstrip(b"\r")

    def take(self, n: int) -> bytes:
        parts = [self.held[self.at : self.at + n]]
        got = len(parts[0])
        self.at += got
        while got < n and (data := self.stream.read(min(n - got, _BLOCK))):
            parts.append(data)
            got += len(data)
        self.position += got
        return b"".join(parts)

    def skip(self, n: int) -> None:
        while n > 0 and (got := len(self.take(min(n, _BLOCK)))):
            n -= got


class WarcDataSource(DataSource):
    """``spark.read.format("warc")``; option ``payload=false`` leaves payloads out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{c} string" for c in HEADER_COLUMNS) + ", payload_bytes long, payload binary"

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all WARC files below ``path``, plain or gzipped.

    ``payload_bytes`` is the full payload's length, also of revisits, whose
    ``payload`` is null.  Turns on filter push-down for Python data sources.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def page_inventory(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of archived
    pages; the digest of a stored payload is computed anew from its bytes."""
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1)
    number = lambda c: F.when(page(c) != "", page(c)).cast("long")
    stored = F.when(F.col("payload").isNotNull(), base32_sha1("payload"))
    return records.select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(stored, F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )
