"""Read and write WARC archives as a chunk table, with one row per record id and chunk number.

Payloads of any size are streamed as bounded-size rows with a running digest, so no task has to
hold a full record in memory. See ``warc_format`` for the schema.
"""

import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    max_by,
    min_by,
    nullif,
    regexp_replace,
    row_number,
    sequence,
    sha1,
    sha2,
    struct,
    substr,
    to_json,
    when,
)

from moodwire.llm.columns import text_bytes, to_valid_utf8
from moodwire.llm.task_files import (
    created_whole,
    resolve_filesystem,
    create_output_folder,
)
from moodwire.llm.tasks import Batches, iter_rows, map_batches
from moodwire.llm.warc_format import CHUNK_SCHEMA, read_chunks, write_chunks
from moodwire.plans.joins import salted_join
from moodwire.plans.lineage import materialize

CHUNK_BYTES = 32 << 10
MIN_REVISIT_BYTES = 1000

_BATCH_BYTES = 32 << 20
_RECORDS_PER_BATCH = 10_000
_GZIP_LEVEL = 4
_WRITE_COLUMNS = ("record_id", "chunk_no", "is_last", "headers", "http_head", "data")
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a directory into a chunk table.

    A truncated or malformed file fails the job. A digest mismatch is only flagged in ``digest_ok``.
    """
    if chunk_bytes < 1:
        raise ValueError("a chunk holds at least one byte")
    rows_per_batch = min(_BATCH_BYTES // chunk_bytes + 1, _RECORDS_PER_BATCH)

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for file in iter_rows(batches):
            filesystem, file_path = resolve_filesystem(file["path"])
            with io.BufferedReader(
                filesystem.open_input_stream(file_path), 1 << 20
            ) as stream:
                chunks = read_chunks(stream, chunk_bytes)
                while batch := list(islice(chunks, rows_per_batch)):
                    yield pa.RecordBatch.from_pylist(batch, CHUNK_SCHEMA)

    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return map_batches(files.select("path"), read_partition, CHUNK_SCHEMA)


def write_archives(chunks: DataFrame, path: str) -> None:
    """Write a chunk table, sorted or not, as ``.warc.gz`` files in a new or empty directory.

    Also writes a Parquet table under ``index`` with each record's file, offset and length.
    """
    sorted_chunks = chunks.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    _write_ordered_chunks(sorted_chunks, path)


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row, treating null HTML as empty.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the highest
    id is stored as a response, and all others, including duplicates of that row, become revisit
    records. Null ids rank lowest. Spaces and control characters in URLs are replaced with ``%20``,
    and a missing URL defaults to ``about:blank``. Other columns are ignored. Empty input produces
    a directory with no archives.

    Payloads are shuffled once, keyed by page, so content shared by millions of pages causes no skew.
    """
    url = regexp_replace(to_valid_utf8("url"), r"[\x00-\x20\x7F]", "%20")
    page = struct(
        col("page_id").cast("long").alias("id"),
        coalesce(nullif(url, lit("")), lit("about:blank")).alias("url"),
        sha2(text_bytes("html"), 256).alias("content"),
    )
    payloads = pages.select(page.alias("page"), text_bytes("html").alias("payload"))
    originals = _find_original_records(
        payloads.filter(length("payload") >= min_revisit_bytes)
    )
    is_duplicate = (col("page") != col("original")) | (col("repeat") > 1)
    # Spark joins structs field by field. A scalar key lets the join and window share one shuffle.
    join_key = to_json("page")
    records = (
        payloads.withColumn("key", join_key)
        .join(
            originals.select(join_key.alias("key"), "original").hint("merge"),
            "key",
            "left",
        )
        .withColumn(
            "repeat", row_number().over(Window.partitionBy("key").orderBy("key"))
        )
        .withColumn("original", when(is_duplicate, col("original")))
    )
    _write_ordered_chunks(_build_page_chunks(records, captured_at, chunk_bytes), path)


def extract_page_metadata(chunks: DataFrame) -> DataFrame:
    """Extract page metadata from chunks written by ``archive_pages``, without shuffling payloads.

    Revisit records take ``payload_bytes`` and ``payload_digest`` from the response they reference,
    with that response's page id in ``refers_to``.
    """
    header_fields = struct(
        header("X-Page-Id").cast("long").alias("page_id"),
        header("WARC-Target-URI").alias("url"),
        header("WARC-Type").alias("record_type"),
        coalesce(header("WARC-Refers-To"), "record_id").alias("holder"),
    )
    records = materialize(
        chunks.filter("chunk_no = 0 OR is_last")
        .groupBy("record_id")
        .agg(
            min_by(header_fields, "chunk_no").alias("head"),
            F.max("bytes_so_far").alias("payload_bytes"),
            max_by("sha1_so_far", "chunk_no").alias("payload_digest"),
        )
    )
    responses = records.filter("head.record_type = 'response'").select(
        "head.holder",
        "payload_bytes",
        "payload_digest",
        col("head.page_id").alias("holder_page"),
    )
    refers_to = when(col("record_type") == "revisit", col("holder_page")).alias(
        "refers_to"
    )
    headers = records.select("record_id", "head.*")
    return salted_join(
        headers, responses, ["holder"], spread_by="record_id", how="left"
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to,
        "url",
        "record_id",
    )


def header(name: str) -> Column:
    """Return the value of a WARC header on a record's first chunk, or null on later chunks."""
    matches = F.filter("headers", lambda field: lower(field["name"]) == name.lower())
    return get(matches, 0)["value"]


def _find_original_records(payloads: DataFrame) -> DataFrame:
    """Map each ``page`` with a duplicated payload to the ``original`` page that stores it."""
    pages = materialize(payloads.groupBy("page").count().select("*", "page.content"))
    original = F.max("page").alias("original")
    copy_count = F.sum("count").alias("copies")
    content_groups = pages.groupBy("content").agg(original, copy_count)
    joined = salted_join(
        pages, content_groups.filter("copies > 1"), ["content"], spread_by="page"
    )
    return joined.select("page", "original")


def _record_id(page: Column | str, occurrence: Column | str) -> Column:
    """Derive a deterministic version 8 UUID from the row, so task retries write the same ids."""
    digest = sha2(concat_ws("#", to_json(page), occurrence), 256)
    uuid_pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _build_page_chunks(
    records: DataFrame, captured_at: datetime, chunk_bytes: int
) -> DataFrame:
    """Split each record into ordered chunks. A non-null ``original`` marks a revisit record."""
    is_revisit = col("original").isNotNull()
    body_size = when(is_revisit, 0).otherwise(length("payload"))
    warc_date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("page.url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original", lit(1))),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "X-Page-Id": col("page.id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (length("http_head") + body_size).cast("string"),
    }
    pairs = (
        (lit(name).alias("name"), value.alias("value"))
        for name, value in fields.items()
    )
    headers = array(*(struct(*pair) for pair in pairs))
    chunk_no = col("chunk_no")
    last_chunk_no = greatest(ceil(body_size / chunk_bytes) - 1, lit(0))
    offset = (chunk_no * chunk_bytes).cast("int")
    return (
        records.withColumn("record_id", _record_id("page", "repeat"))
        .withColumn(
            "http_head", format_string(_HTTP_HEAD, length("payload")).cast("binary")
        )
        .withColumn(
            "headers", F.filter(headers, lambda field: field["value"].isNotNull())
        )
        .withColumn("chunk_no", explode(sequence(lit(0), last_chunk_no)))
        .withColumn("is_last", chunk_no == last_chunk_no)
        .withColumn(
            "data", substr("payload", offset + 1, least(body_size, lit(chunk_bytes)))
        )
        .withColumns(
            {name: when(chunk_no == 0, col(name)) for name in ("headers", "http_head")}
        )
    )


def _write_ordered_chunks(chunks: DataFrame, path: str) -> None:
    """Stream each partition to one archive. A record's chunks must be contiguous and in order."""
    output_dir = create_output_folder(chunks.sparkSession, path)

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches)
        if (first_row := next(rows, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():07}.warc.gz"
        with created_whole(output_dir, file_name) as stream:
            index = write_chunks(chain([first_row], rows), stream, _GZIP_LEVEL)
            while batch := [
                entry | {"file": file_name}
                for entry in islice(index, _RECORDS_PER_BATCH)
            ]:
                yield pa.RecordBatch.from_pylist(batch, _INDEX_SCHEMA)

    map_batches(
        chunks.select(*_WRITE_COLUMNS), write_partition, _INDEX_SCHEMA
    ).write.parquet(f"{output_dir}/index")
