"""Save and load small trained models as a single file of named arrays, on any file system that Spark can read."""

from __future__ import annotations

import io

import numpy as np
from pyspark.sql import SparkSession

from hearthscope.sources.filesystem import FileSystem


def save_arrays(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    """Atomically write the arrays to a new compressed NumPy archive."""
    archive = io.BytesIO()
    np.savez_compressed(archive, **arrays)
    FileSystem(spark, path).create_bytes(path, archive.getvalue())


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(FileSystem(spark, path).read_bytes(path))))
