"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthscope.llm.arrays import BLOCK_BYTES
from hearthscope.operators.joins import skew_join
from hearthscope.sources.workspace import materialize_as_table

# Broadcast threshold for tables of ids, digests and numbers, roughly 50 MB.
BROADCAST_ROWS = 500_000

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def as_long_id(column: str) -> Column:
    return F.col(column).cast("long")


def as_bytes(column: str) -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def as_valid_utf8(column: str) -> Column:
    """Return text that Python can decode, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def sha256(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))


def uniform_draw(*values: Column | str) -> Column:
    """Hash `values` to a uniform number strictly between 0 and 1, deterministic across task retries and reruns."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12).cast("double") + 0.5) / float(
        1 << 52
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few MB, unless the session already configures a size.

    The JVM and Python both buffer several copies of a batch off-heap, and the default is sixteen times as large.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BLOCK_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` on small batches, then release unused Arrow memory so idle Python workers don't hold it."""

    def map_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    limit_arrow_batches(df.sparkSession)
    return df.mapInArrow(map_and_release, schema)


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    n_rows: int | None = None,
) -> DataFrame:
    """Join `df` to a materialized lookup table of narrow, fixed-width rows. Pass `n_rows` to skip counting it.

    A small lookup table is broadcast to avoid shuffling the text in `df`. A larger one uses a shuffle join that
    splits skewed keys.
    """
    if (lookup_df.count() if n_rows is None else n_rows) <= BROADCAST_ROWS:
        return df.join(
            F.broadcast(lookup_df), on if isinstance(on, str) else list(on), how
        )
    return skew_join(df, lookup_df, on, how)


def bounded_sample(df: DataFrame, max_rows: int, per: str | None = None) -> DataFrame:
    """Sample at most `max_rows` distinct rows by content hash, for each value of `per` if given."""
    hashed_df = df.select(
        F.struct("*").alias("row"),
        F.xxhash64(per or F.lit(0)).alias("stratum"),
        uniform_draw(*df.columns).alias("draw"),
    )
    sizes_df = materialize_as_table(
        hashed_df.groupBy("stratum").agg(
            F.approx_count_distinct("draw").alias("n_rows")
        )
    )
    # Prefilter so that only about twice the requested number of rows is shuffled and ranked.
    candidates = (
        join_lookup_table(hashed_df, sizes_df, "stratum")
        .filter(F.col("draw") * F.col("n_rows") <= 2 * max_rows + 20)
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("stratum").orderBy("draw", "row")
    )
    return (
        candidates.withColumn("place", row_number)
        .filter(F.col("place") <= max_rows)
        .select("row.*")
    )


def apply_dedup_decisions(
    documents: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Return the documents whose fixed-width `key` is marked `kept` in `decisions`, which has one row per document.

    Rows sharing a kept key are deduplicated. Only dropped or duplicated keys are joined, as there are usually few.
    """
    key_decisions = decisions.groupBy("key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_keys = materialize_as_table(
        key_decisions.filter(~F.col("kept") | (F.col("n_rows") > 1)).select(
            "key", "kept"
        )
    )
    joined_df = join_lookup_table(
        documents.select(F.struct("*").alias("row"), key.alias("key")),
        affected_keys,
        "key",
        "left",
    )
    deduped_df = joined_df.filter(F.col("kept").isNull()).select("row")
    if not affected_keys.filter("kept").isEmpty():
        canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduped_df = deduped_df.union(
            joined_df.filter("kept").groupBy("key").agg(canonical_row).select("row")
        )
    return deduped_df.select("row.*")
