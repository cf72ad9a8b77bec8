"""Direct binary file I/O from Spark tasks, on any filesystem PyArrow supports: HDFS, S3, GCS or a local mount."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from hearthscope.sources.filesystem import FileSystem


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its fully qualified path. Fail if it is not empty, to avoid overwrites."""
    filesystem = FileSystem(spark, path)
    if filesystem.names(path):
        raise FileExistsError(f"{path} is not empty")
    return filesystem.make_folder(path)


def open_file(address: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


@contextmanager
def whole_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it on success, so failed or retried tasks never expose partial output."""
    filesystem, path = _resolve_filesystem(address)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop path, which isn't percent-encoded and uses `s3a` for S3."""
    if address.startswith("/"):
        return fs.LocalFileSystem(), address
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", address), safe=":/@")
    )
