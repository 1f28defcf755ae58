"""Web pages as WARC archives: writing them with Spark, reading them as a data source.

Each page is a record: WARC headers, the HTTP headers of the answer, the payload. Pages
whose payload another page already has are *revisits*: they name that page and leave the
payload out.

``read_archive`` is a PySpark data source. It deals files to partitions by size, parses the
headers of a record first, tests pushed filters on them, and passes over the payload of a
record that is filtered out or whose payload nobody asked for. Archives may be compressed
(``.gz``, also one member per record).

Of pages with one payload of at least ``REVISIT_BYTES``, those with the smallest ``page_id``
are responses (all of them, if it is repeated), the others revisit it. A null ``page_id``
comes after all others; where no page of a payload has one, all are responses. A null html
is an empty payload. Blanks and control characters in a url are written percent-encoded; a
null url has no header and is read back as null.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    IsNotNull, StringStartsWith)
from pyspark.sql.types import StructType

from marketlake.sources.scratch import scratch_dir

REVISIT_BYTES = 100
#: Rows of one payload are dealt to this many keys while they look for the first page.
SPREAD = 64
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Columns and the headers that they are read from.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "date": "warc-date", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"


def with_first_page(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html``, the payload's ``digest`` and ``size``, and ``first``: the
    page that a revisit refers to, null for responses."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"),
                        F.octet_length(payload).cast("long").alias("size"),
                        F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD)).alias("part"))
    parts = (rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest", "part")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")))
    firsts = (parts.groupBy("digest").agg(F.min("first").alias("first"), F.sum("n").alias("n"))
              .where("n > 1").drop("n"))
    found = rows.join(parts.drop("first", "n").join(firsts, "digest"), ["digest", "part"], "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return found.withColumn("first", F.when(revisit, F.col("first"))).drop("part")


def record(page: dict[str, Column], date: Column) -> Column:
    """The text of a page's record, without the blank lines behind it."""
    name = lambda page_id: F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))
    header = lambda key, value: F.concat(F.lit(f"{key}: "), value)
    revisit = page["first"].isNotNull()
    uri = F.regexp_replace(page["url"], r"\p{Cntrl}| ", "%20")
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                      page["size"].cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, answer).otherwise(F.concat(answer, F.coalesce(page["html"], F.lit(""))))
    # Null headers are left out.
    return F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", name(page["page_id"])), header("WARC-Target-URI", uri),
        header("WARC-Date", F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), page["digest"])),
        F.when(revisit, header("WARC-Profile", F.lit(REVISIT_PROFILE))),
        F.when(revisit, header("WARC-Refers-To", name(page["first"]))),
        F.lit("Content-Type: application/http;msgtype=response"),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit(""), block)


def write_archive(pages: DataFrame, path: str, date: Column | None = None,
                  compression: str = "gzip") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to the new folder ``path``.

    ``date`` is when a page was fetched, by default now. A record ends with two line ends,
    which is how Spark's text files separate lines here.
    """
    rows = with_first_page(pages)
    text = record({c: F.col(c) for c in rows.columns}, F.current_timestamp() if date is None else date)
    (rows.select(text.alias("value")).write.option("lineSep", "\r\n\r\n")
     .option("compression", compression).text(path))


@dataclass
class Files(InputPartition):
    paths: list[str]


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Where ``path`` lies; Hadoop writes local ones with a single slash."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def holds(test: Filter, row: dict[str, str | None]) -> bool:
    """Whether a pushed filter accepts the headers of a record."""
    value = row[test.attribute[0]]
    match test:
        case IsNotNull():
            return value is not None
        case EqualTo():
            return value is not None and value == test.value
        case In():
            return value is not None and value in test.value
        case StringStartsWith():
            return value is not None and value.startswith(test.value)
    raise ValueError(f"unexpected filter {test}")


def read_headers(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Header lines up to the blank one, and the bytes they take."""
    found, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        key, _, value = line.decode("utf-8", "replace").partition(":")
        found[key.strip().lower()] = value.strip()
    return found, size


def skip(stream: io.BufferedIOBase, size: int) -> None:
    if stream.seekable():
        stream.seek(size, io.SEEK_CUR)
    else:
        while size and (data := stream.read(min(size, BATCH_BYTES))):
            size -= len(data)


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]) -> None:
        self.path, self.columns, self.tests = path, columns, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keep the filters that headers can answer and return the others to Spark."""
        for test in filters:
            if isinstance(test, (EqualTo, In, IsNotNull, StringStartsWith)) and test.attribute[0] in HEADERS:
                self.tests.append(test)
            else:
                yield test

    def partitions(self) -> list[Files]:
        system, root = file_system(self.path)
        dealt, size = [Files([])], 0
        for file in system.get_file_info(fs.FileSelector(root, recursive=True)):
            if file.is_file and file.size and not file.base_name.startswith(("_", ".")):
                if size and size + file.size > PARTITION_BYTES:
                    dealt.append(Files([]))
                    size = 0
                dealt[-1].paths.append(file.path)
                size += file.size
        return dealt

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = file_system(self.path)
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(c, kinds.get(c, pa.string())) for c in self.columns])
        rows, size = [], 0
        for path in partition.paths:
            source = (system.open_input_stream(path, compression="gzip") if path.endswith(".gz")
                      else system.open_input_file(path))
            with io.BufferedReader(source, 1 << 16) as stream:
                for row in self.records(stream, path):
                    rows.append(row)
                    size += 1000 + len(row.get("payload") or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def records(self, stream: io.BufferedIOBase, path: str) -> Iterator[dict]:
        """The accepted records of an archive, with the wanted columns."""
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{path}: expected a record, found {line[:80]!r}")
            headers, _ = read_headers(stream)
            left = int(headers["content-length"])
            row = {column: headers.get(header) for column, header in HEADERS.items()}
            if all(holds(test, row) for test in self.tests):
                row["payload_bytes"] = left
                if headers.get("content-type", "").startswith("application/http"):
                    answer, size = read_headers(stream)
                    left -= size
                    row["payload_bytes"] = int(answer.get("content-length", left))
                if "payload" in self.columns and row["record_type"] != "revisit":
                    row["payload"] = stream.read(left)
                    left = 0
                yield {column: row.get(column) for column in self.columns}
            skip(stream, left)


class WarcSource(DataSource):
    """``spark.read.format("warc")``; a schema with fewer columns reads only these."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.fieldNames())


def read_archive(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The records below the folder ``path``: the columns of ``SCHEMA``, or those named.

    ``payload`` is null for revisits; their ``payload_bytes`` is what the full payload has.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    wanted = ", ".join(c for c in SCHEMA.split(", ") if columns is None or c.split()[0] in columns)
    return spark.read.format("warc").schema(wanted).load(path)


def run_warc(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Archive all pages and list them as the archives have them."""
    path = path or f"{scratch_dir(spark, 'warc')}/pages"
    write_archive(spark.read.parquet(f"{source_dir}/pages.parquet"), path)
    page = lambda name: F.regexp_extract(name, "<urn:page:(.*)>", 1).try_cast("long")
    response = F.col("record_type") == "response"
    return read_archive(spark, path).select(
        page("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256))
        .otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
