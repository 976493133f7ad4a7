"""Direct file I/O from tasks, for formats that Spark does not support."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from moodwire.sources.files import SharedPath, resolve_filesystem


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its URI. Raise ``FileExistsError`` if it is not empty."""
    folder = SharedPath(spark, path)
    if folder.children():
        raise FileExistsError(f"{path} is not empty")
    folder.make_folder()
    return folder.uri()


@contextmanager
def created_whole(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``name`` on success.

    Each task attempt writes its own hidden temporary file, so a lost executor leaves no partial
    output, and a retry overwrites the file with the same rows.
    """
    fs, path = resolve_filesystem(folder)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")
