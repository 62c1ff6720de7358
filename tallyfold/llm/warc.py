"""Web archives (WARC) as a Spark data source named ``warc``.

Reading plans one partition per stretch of records, parses headers first, and
passes over the payload of every record that a pushed filter on its type or
headers excludes. Writing gives each task its own files; only files listed in
the manifest of a finished write are read back, so retried and lost tasks leave
no records twice. Files without a manifest are read whole, one partition each.

Filters are pushed down where ``spark.sql.python.filterPushdown.enabled`` is on;
``read_warc`` turns it on. Files are opened through pyarrow's file systems.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage
from pyspark.sql.types import StructType

from tallyfold.io import fresh_path
from tallyfold.llm.base import read

#: Columns that hold a header of the record, as text.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", http_length long, payload binary"
#: Bytes of records in one read partition, and of payload in one batch.
STRETCH, BATCH = 32 << 20, 8 << 20
MANIFEST = "_records"


def open_fs(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or plain path, and the path in it."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


@dataclass
class Stretch(InputPartition):
    """Consecutive records of one file; all up to its end where ``records`` is -1."""

    path: str
    offset: int = 0
    records: int = -1


@dataclass
class Written(WriterCommitMessage):
    """Stretches written by one task."""

    stretches: list[tuple[str, int, int]]


def parse_headers(stream: io.BufferedIOBase, first: bytes) -> dict[str, str]:
    """Header fields up to the next blank line; names in lower case, continued lines joined."""
    found: dict[str, str] = {}
    name, line = "", first
    while line.strip():
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text[:1] in " \t" and name:
            found[name] += " " + text.strip()
        elif ":" in text:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            found[name] = value.strip()
        line = stream.readline()
    return found


def records(stream: io.BufferedIOBase, count: int, wanted) -> Iterator[tuple[dict[str, str], int | None, bytes | None]]:
    """Header fields, length of the HTTP body and payload of each record for which ``wanted(fields)`` holds.

    Revisits have no payload of their own. A record that ends early ends the file.
    """
    while count:
        line = stream.readline()
        while line in (b"\r\n", b"\n"):
            line = stream.readline()
        if not line.startswith(b"WARC/"):
            return
        fields = parse_headers(stream, stream.readline())
        size = int(fields.get("content-length", "0"))
        count -= 1
        if not wanted(fields):
            stream.seek(size, io.SEEK_CUR)
            continue
        body = stream.read(size)
        if len(body) < size:
            return
        length = None
        if fields.get("content-type", "").startswith("application/http"):
            block = io.BytesIO(body)
            block.readline()
            http = parse_headers(block, block.readline())
            length, body = int(http.get("content-length", "-1")), body[block.tell() :]
            length = len(body) if length < 0 else length
        yield fields, length, None if fields.get("warc-type") == "revisit" else body


class WarcReader(DataSourceReader):
    """Plans stretches of records and reads those that pass the pushed filters."""

    def __init__(self, path: str):
        self.path, self.filters = path, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In | IsNotNull | StringStartsWith) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def wanted(self, fields: dict[str, str]) -> bool:
        """Whether a record's headers pass every pushed filter."""
        for f in self.filters:
            value = fields.get(HEADERS[f.attribute[0]].lower())
            if value is None:
                return False
            if isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value or isinstance(f, StringStartsWith) and not value.startswith(f.value):
                return False
        return True

    def partitions(self) -> list[Stretch]:
        system, root = open_fs(self.path)
        if system.get_file_info(root).type == fs.FileType.File:
            return [Stretch(self.path)]
        manifest = f"{root}/{MANIFEST}"
        if system.get_file_info(manifest).type == fs.FileType.File:
            with system.open_input_stream(manifest) as f:
                return [Stretch(f"{self.path}/{name}", at, n) for name, at, n in json.loads(f.read())] or [Stretch("", 0, 0)]
        found = sorted(x.base_name for x in system.get_file_info(fs.FileSelector(root)) if x.base_name.endswith((".warc", ".warc.gz")))
        return [Stretch(f"{self.path}/{name}") for name in found] or [Stretch("", 0, 0)]

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        if not partition.records:
            return
        system, path = open_fs(partition.path)
        kinds = [pa.string()] * len(HEADERS) + [pa.int64(), pa.binary()]
        names = [*HEADERS, "http_length", "payload"]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        with system.open_input_file(path) as raw:
            raw.seek(partition.offset)
            stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw, 1 << 20)
            rows, held = [], 0
            for fields, length, payload in records(stream, partition.records, self.wanted):
                rows.append((*(fields.get(h.lower()) for h in HEADERS.values()), length, payload))
                held += len(payload or b"")
                if held >= BATCH or len(rows) >= 10_000:
                    yield batch(rows)
                    rows, held = [], 0
            if rows:
                yield batch(rows)


class WarcWriter(DataSourceArrowWriter):
    """Writes each task's rows to one file; ``commit`` lists the files of the finished write."""

    def __init__(self, path: str, packed: bool):
        self.path, self.packed = path, packed

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = open_fs(self.path)
        system.create_dir(root, recursive=True)
        name, stretches, size = f"{uuid.uuid4().hex}.warc" + ".gz" * self.packed, [], STRETCH
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    if size >= STRETCH:
                        stretches.append([name, out.tell(), 0])
                        size = 0
                    record = self.record(row)
                    out.write(gzip.compress(record, 3) if self.packed else record)
                    stretches[-1][2] += 1
                    size += len(record)
        return Written([tuple(x) for x in stretches])

    @staticmethod
    def record(row: dict) -> bytes:
        """One record; a revisit has the HTTP headers of its page and no body."""
        payload = row["payload"] or b""
        length = row["http_length"] if row["http_length"] is not None else len(payload)
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
        block = http + (b"" if row["record_type"] == "revisit" else payload)
        fields = {HEADERS[c]: " ".join(row[c].split()) for c in HEADERS if row[c] is not None}
        fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
        head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
        return head.encode("utf-8", "replace") + block + b"\r\n\r\n"

    def commit(self, messages: list[Written | None]) -> None:
        system, root = open_fs(self.path)
        system.create_dir(root, recursive=True)
        with system.open_output_stream(f"{root}/{MANIFEST}") as out:
            out.write(json.dumps([x for m in messages if m for x in m.stretches]).encode())


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder_or_file)``; written with option ``compression`` none or gzip."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], self.options.get("compression", "none") == "gzip")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of an archive file or folder, with filters on header columns pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").load(path)


def write_warc(rows: DataFrame, path: str, compression: str = "none") -> None:
    """Write rows with the columns of SCHEMA as records under the new folder ``path``."""
    rows.sparkSession.dataSource.register(WarcSource)
    rows.select(*HEADERS, "http_length", "payload").write.format("warc").option("compression", compression).mode("append").save(path)


#: Shorter payloads are stored in full every time.
REVISIT_BYTES = 100
PAGE = "<urn:page:"


def page_records(pages: DataFrame) -> DataFrame:
    """Rows for ``write_warc`` from ``page_id, url, html``: later pages with an equal payload revisit the first.

    The first is the page with the smallest id. Null html is an empty payload. Rows that
    repeat an id are records of their own.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumns({"http_length": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    repeated = rows.where(F.col("http_length") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    rows = rows.join(repeated.where("n > 1 and first is not null").select("digest", "first"), "digest", "left")
    revisit = F.coalesce((F.col("http_length") >= REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))

    def urn(c: str) -> Column:
        return F.concat(F.lit(PAGE), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))

    return rows.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        urn("page_id").alias("record_id"),
        F.col("url").cast("string").alias("target_uri"),
        F.lit("2024-01-01T00:00:00Z").alias("date"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(revisit, urn("first")).alias("refers_to"),
        "http_length",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives, read them back, and report each page's record."""
    path = fresh_path(spark, "warc")
    write_warc(page_records(read(spark, sf_dir, "pages")), path, "gzip")
    own = F.col("record_type") == "response"

    def page(c: str) -> Column:
        return F.regexp_extract(c, "page:(-?[0-9]+)>", 1).try_cast("long")

    return read_warc(spark, path).select(
        page("record_id").alias("page_id"),
        F.when(own, F.octet_length("payload").cast("long")).otherwise(F.col("http_length")).alias("payload_bytes"),
        F.when(own, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
