"""Store a corpus as a single token id stream, split across files of compressed byte planes.

Each task writes one file covering a range of document ids. The manifest is written last and lists
the files in order with their starting token offsets; a directory without it is incomplete.
"""

import json
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from moodwire.llm.columns import to_valid_utf8
from moodwire.llm.plane_format import PlaneReader, PlaneWriter
from moodwire.llm.task_files import (
    created_whole,
    resolve_filesystem,
    create_output_folder,
)
from moodwire.llm.tasks import Batches, iter_rows, map_batches, share
from moodwire.llm.word_cache import TOKEN_ID_DTYPE
from moodwire.llm.word_tokenizer import WordTokenizer
from moodwire.session import parallelism
from moodwire.sources.files import SharedPath

BLOCK_IDS = 65_536

_MANIFEST = "manifest.json"
_IDS_PER_BATCH = 1 << 20
_FILE_SCHEMA = pa.schema(
    {"name": pa.string(), "n_documents": pa.int64(), "n_tokens": pa.int64()}
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: WordTokenizer,
    end_id: int,
    block_ids: int = BLOCK_IDS,
    level: int = 3,
) -> None:
    """Tokenise each ``text`` in full, append ``end_id`` and write the ids in ``doc_id`` order.

    Null or empty text produces only ``end_id``. Null document ids sort first, ties are broken by
    a hash of the text, and duplicate rows are kept. A long document can span any number of blocks.
    Empty input produces a manifest with no files. Other columns are ignored. ``path`` must be new
    or empty; at most one file is written per shuffle partition.
    """
    spark = documents.sparkSession
    output_dir = create_output_folder(spark, path)
    shared_tokenizer = share(spark, tokenizer)
    eos = np.array(end_id, TOKEN_ID_DTYPE).tobytes()

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():07}.planes"
        index_parts = []
        with created_whole(output_dir, file_name) as stream:
            writer = PlaneWriter(stream, block_ids, level)
            for batch in chain([first_batch], batches):
                packed = shared_tokenizer.value.encode(batch["text"])
                writer.append(
                    np.frombuffer(eos.join([*packed.to_pylist(), b""]), TOKEN_ID_DTYPE)
                )
                lengths = (
                    pc.binary_length(packed).to_numpy() // TOKEN_ID_DTYPE.itemsize + 1
                )
                index_parts.append(
                    pa.table({"doc_id": batch["doc_id"], "n_tokens": lengths})
                )
            doc_index = pa.concat_tables(index_parts)
            writer.finish(doc_index)
        total_tokens = pc.sum(doc_index["n_tokens"]).as_py()
        yield pa.record_batch(
            [[file_name], [len(doc_index)], [total_tokens]], schema=_FILE_SCHEMA
        )

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        documents.select(col("doc_id").cast("long"), to_valid_utf8().alias("text"))
        .repartitionByRange(parallelism(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    files = sorted(map_batches(sorted_docs, write_partition, _FILE_SCHEMA).collect())
    offsets = accumulate((file.n_tokens for file in files), initial=0)
    manifest = [
        file.asDict() | {"start": offset} for file, offset in zip(files, offsets)
    ]
    (SharedPath(spark, output_dir) / _MANIFEST).write_text(
        json.dumps(manifest, indent=1)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and packed ``ids``.

    ``start`` is the document's token offset in the corpus. Each document includes its end token.
    """
    input_dir = SharedPath(spark, path)
    uri = input_dir.uri()
    files = json.loads((input_dir / _MANIFEST).read_text())

    def read_partition(file_indices: Batches) -> Iterator[pa.RecordBatch]:
        for entry in (files[row["id"]] for row in iter_rows(file_indices)):
            filesystem, file_path = resolve_filesystem(f"{uri}/{entry['name']}")
            with filesystem.open_input_file(file_path) as file:
                yield from _read_document_batches(PlaneReader(file), entry["start"])

    return map_batches(
        spark.range(len(files), numPartitions=len(files) or 1),
        read_partition,
        _DOCUMENT_SCHEMA,
    )


def _read_document_batches(
    reader: PlaneReader, file_offset: int
) -> Iterator[pa.RecordBatch]:
    """Yield a file's documents in batches of about ``_IDS_PER_BATCH`` token ids."""
    lengths = reader.documents["n_tokens"].to_numpy()
    doc_ids = reader.documents["doc_id"].combine_chunks()
    offsets = np.cumsum(lengths) - lengths
    _, batch_starts = np.unique(offsets // _IDS_PER_BATCH, return_index=True)
    for start, stop in pairwise([*batch_starts, len(lengths)]):
        rows = slice(start, stop)
        ids = reader.read(offsets[start], offsets[start] + lengths[rows].sum())
        packed = [
            part.tobytes() for part in np.split(ids, offsets[rows][1:] - offsets[start])
        ]
        columns = [doc_ids[rows], file_offset + offsets[rows], lengths[rows], packed]
        yield pa.record_batch(columns, schema=_DOCUMENT_SCHEMA)
