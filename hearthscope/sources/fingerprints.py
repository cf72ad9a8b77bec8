"""File and row fingerprints for change detection, so jobs can check whether their output is up to date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscope.functions.values import serialize_row

FILE_METADATA_COLUMNS = ("path", "length", "modificationTime")


def compute_fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate rows into an order-independent fingerprint: the row count and the sum of row hashes."""
    return F.concat_ws(
        ":",
        F.count("*"),
        F.sum(F.xxhash64(serialize_row(columns)).cast("decimal(38, 0)")),
    )


def list_file_metadata(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the path, size and modification time of each non-hidden file under `paths`, without opening it."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files.select(*FILE_METADATA_COLUMNS).coalesce(
        spark.sparkContext.defaultParallelism
    )


def file_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a file under `paths` is added, removed or rewritten."""
    return (
        list_file_metadata(spark, paths)
        .agg(compute_fingerprint(FILE_METADATA_COLUMNS))
        .first()[0]
        if paths
        else ""
    )
