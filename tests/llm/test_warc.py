"""Archives are standard WARC, with streaming reads and writes. All test pages are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from itertools import groupby

import duckdb
import pytest

from moodwire.llm import warc
from moodwire.llm.queries import get_reference_sql
from moodwire.llm.warc_format import MalformedRecordError, read_chunks, write_chunks
from tests.comparison import rows
from tests.frames import START, make_df
from tests.llm import corpora

PAGES_SCHEMA = "page_id long, url string, html string"
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def record(payload: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        "WARC-Record-ID: <urn:a>",
        f"content-length: {len(payload)}",
        *headers,
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


@pytest.fixture(scope="module")
def pages(spark):
    texts = (
        ["é" * 500] * 30 + ["a" * 999] * 2 + [record(b"a record in a page").decode()]
    )
    data = [
        (page_id, "http://a.example/", html) for page_id, html in corpora.odd_rows()
    ]
    data += [
        (page_id, "http://b.example/", html) for page_id, html in enumerate(texts, 100)
    ]
    data += [(200, None, "x"), (201, "http://c.example/ \r\nWARC-Type: x", "y")]
    data += [(None, "", texts[0])]
    return corpora.with_clashing_columns(make_df(spark, PAGES_SCHEMA, data))


@pytest.fixture(scope="module")
def archives(pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archives")
    warc.archive_pages(pages, str(archive_dir), START, chunk_bytes=333)
    return archive_dir


def test_each_page_is_read_back_as_response_or_revisit(spark, pages, archives):
    report = warc.extract_page_metadata(
        warc.read_archives(spark, str(archives), chunk_bytes=100)
    )
    with duckdb.connect() as connection:
        connection.register("pages", pages.select("page_id", "html").toArrow())
        expected = connection.sql(get_reference_sql("warc_round_trip")).fetchall()
    assert rows(report, *REPORT_COLUMNS) == corpora.collect_sorted(expected)
    assert rows(
        report.filter("page_id IN (100, 129, 130)"), "record_type", "refers_to"
    ) == [
        ("response", None),
        ("response", None),
        ("revisit", 129),
    ]
    urls = rows(report.filter("page_id >= 200"), "url")
    assert urls == [("about:blank",), ("http://c.example/%20%20%20WARC-Type:%20x",)]


def test_chunks_have_bounded_size_and_running_digest(spark, archives):
    chunks = warc.read_archives(spark, str(archives), 250).orderBy(
        "record_id", "chunk_no"
    )
    for _, record_chunks in groupby(chunks.collect(), lambda chunk: chunk.record_id):
        payload = b""
        for chunk_no, chunk in enumerate(record_chunks):
            payload += chunk.data
            assert (chunk.chunk_no, chunk.bytes_so_far) == (chunk_no, len(payload))
            assert (
                len(chunk.data) <= 250
                and chunk.sha1_so_far == hashlib.sha1(payload).hexdigest()
            )
        assert chunk.is_last and chunk.digest_ok is not False


def test_index_points_to_one_gzip_member_per_record(spark, pages, archives):
    index = spark.read.parquet(str(archives / "index")).collect()
    assert len({entry.record_id for entry in index}) == pages.count()
    for entry in index:
        member = (archives / entry.file).read_bytes()[entry.offset :][: entry.length]
        decompressed = gzip.decompress(member)
        header, _, block = decompressed.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and entry.record_id.encode() in header
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))


def test_out_of_order_chunks_round_trip(spark, archives, tmp_path):
    warc.write_archives(
        warc.read_archives(spark, str(archives), 77).orderBy("data"), str(tmp_path)
    )
    original, rewritten = (
        warc.read_archives(spark, str(path)) for path in (archives, tmp_path)
    )
    assert rows(rewritten) == rows(original)


def test_large_record_is_streamed_with_bounded_memory():
    compressed = gzip.compress(record(bytes(64 << 20)), compresslevel=1)
    tracemalloc.start()
    chunks = read_chunks(gzip.open(io.BytesIO(compressed)), 1 << 16)
    assert len(list(write_chunks(chunks, io.BytesIO(), level=1))) == 1
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 << 20


def test_reads_records_from_third_party_writers():
    digest = f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(b'one').digest()).decode()}"
    stream = (
        record(b"one", digest, "Note: a", "\tb") + record(b"two", digest) + record(b"")
    )
    chunks = list(read_chunks(io.BytesIO(stream), 10))
    assert [chunk["digest_ok"] for chunk in chunks] == [True, False, None]
    assert chunks[0]["headers"][-1] == {"name": "Note", "value": "a b"}


@pytest.mark.parametrize(
    "stream", [record(b"cut off here")[:-8], b"HTTP/1.1\r\n", b"WARC/1.1\r\n"]
)
def test_rejects_malformed_archives(stream):
    with pytest.raises(MalformedRecordError):
        list(read_chunks(io.BytesIO(stream), 10))


@pytest.mark.parametrize("kept", [[0, 1], [1, 2], [0, 2], [0, 1, 1, 2]])
def test_rejects_missing_and_duplicate_chunks(kept):
    chunks = list(read_chunks(io.BytesIO(record(b"abc")), 1))
    with pytest.raises(MalformedRecordError):
        list(
            write_chunks([chunks[chunk_no] for chunk_no in kept], io.BytesIO(), level=1)
        )


def test_empty_table_produces_no_records(spark, tmp_path):
    warc.archive_pages(make_df(spark, PAGES_SCHEMA, []), str(tmp_path), START)
    assert warc.extract_page_metadata(
        warc.read_archives(spark, str(tmp_path))
    ).isEmpty()
