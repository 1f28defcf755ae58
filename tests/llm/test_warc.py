"""Archives of web pages: exact round trip, revisits, pushed filters and odd rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from marketlake.llm import warc

LONG = "<p>é " + "x" * 200 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n</p>"
PAGES = [(5, "http://a.com/1", LONG), (3, "http://b.com/\r\nWARC-Type: fake", LONG), (9, None, LONG),
         (3, "http://again.com", LONG), (None, "http://none.com", LONG), (1, "http://a.com", "short"),
         (2, "http://a.com", "short"), (4, "", None), (6, "http://c.com", ""), (7, "http://d.com", "y" * 100),
         (8, "http://d.com", "y" * 300_000)]


@pytest.fixture(scope="module")
def pages(spark):
    # The last columns bear the names of results.
    return spark.createDataFrame([(*p, "x", 1) for p in PAGES],
                                 "page_id long, url string, html string, digest string, first int")


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archive_returns_what_was_written(spark, pages, scratch, compression):
    warc.write_archive(pages, str(scratch / "w"), compression=compression)
    found = {(r.record_id, r.target_uri): r for r in warc.read_archive(spark, f"file:{scratch}/w").collect()}
    assert len(found) == len(PAGES)
    for page_id, url, html in PAGES:
        uri = url and url.replace("\r\n", "%20%20").replace(" ", "%20")
        name = f"<urn:page:{'' if page_id is None else page_id}>"
        row, data = found[name, uri], (html or "").encode()
        assert row.payload_digest == f"sha256:{hashlib.sha256(data).hexdigest()}"
        assert row.payload_bytes == len(data)
        revisit = html == LONG and page_id != 3
        assert (row.record_type, row.refers_to) == (
            ("revisit", "<urn:page:3>") if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == data


def test_filters_and_columns_reach_the_reader(spark, pages, scratch):
    warc.write_archive(pages, str(scratch / "w"))
    some = warc.read_archive(spark, str(scratch / "w"), ["record_type", "target_uri", "payload_bytes"])
    assert some.columns == ["record_type", "target_uri", "payload_bytes"]
    some = some.where((F.col("record_type") == "response") & F.col("target_uri").startswith("http://d")
                      & F.col("payload_bytes").between(200, 10 ** 6))
    assert [tuple(r) for r in some.collect()] == [("response", "http://d.com", 300_000)]
    reader = warc.WarcReader(str(scratch / "w"), ["record_id", "payload"])
    wanted = warc.EqualTo(("record_type",), "revisit")
    other = warc.EqualTo(("payload_bytes",), 5)
    assert list(reader.pushFilters([wanted, other])) == [other]
    rows = [r for part in reader.partitions() for batch in reader.read(part) for r in batch.to_pylist()]
    assert len(rows) == 3 and all(r["payload"] is None for r in rows)


def test_files_are_dealt_by_size(spark, pages, scratch, monkeypatch):
    warc.write_archive(pages.repartition(4), str(scratch / "w"))
    monkeypatch.setattr(warc, "PARTITION_BYTES", 1)
    reader = warc.WarcReader(str(scratch / "w"), ["record_id"])
    dealt = reader.partitions()
    assert all(len(part.paths) == 1 for part in dealt)
    assert sum(len(batch) for part in dealt for batch in reader.read(part)) == len(PAGES)


def test_no_pages_and_foreign_archives(spark, pages, scratch):
    warc.write_archive(pages.limit(0), str(scratch / "w"))
    assert warc.read_archive(spark, str(scratch / "w")).count() == 0
    (scratch / "other").mkdir()
    # A made-up archive: a record without HTTP headers, other spelling of header names.
    (scratch / "other" / "a.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n")
    row = warc.read_archive(spark, str(scratch / "other")).first()
    assert (row.record_type, row.payload_bytes, bytes(row.payload)) == ("warcinfo", 4, b"a: b")
