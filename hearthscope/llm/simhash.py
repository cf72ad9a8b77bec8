"""Near-duplicate detection with SimHash (Charikar, STOC 2002), comparing fingerprints by Hamming distance."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscope.llm.arrays import split_batches
from hearthscope.llm.frames import (
    join_lookup_table,
    as_bytes,
    as_long_id,
    apply_dedup_decisions,
    map_batches,
)
from hearthscope.llm.pigeonring import MAX_BUCKET_ROWS, find_spanning_edges
from hearthscope.operators.components import connected_components
from hearthscope.sources.workspace import materialize_as_table

SEED = 42

_WHITESPACE_PATTERN = re.compile(rb"\s")
_BYTES_PER_CHUNK = 1 << 16
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash as a signed integer: the bitwise strict majority of its shingles' XXH64 hashes."""
    words = chain.from_iterable(
        chunk.lower().split() for chunk in _iter_text_chunks(text)
    )
    first_words = list(islice(words, shingle_words))
    shifted = (
        islice(word_iter, offset, None)
        for offset, word_iter in enumerate(
            tee(chain(first_words, words), len(first_words))
        )
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(digests) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Split a text into chunks at whitespace to avoid holding all the words of a long text in memory."""
    start = 0
    while match := _WHITESPACE_PATTERN.search(text, start + _BYTES_PER_CHUNK):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, with no false negatives. Texts are
    split on ASCII whitespace with A-Z lowercased, and every shingle in the text counts, including repeats. A text
    shorter than `shingle_words` words forms a single shingle. Null or blank texts have fingerprint 0 and are matched
    like any other. Tied bits resolve to 0. Duplicate rows are preserved, and `component_id` is null only if every id
    in the component is null. Empty input returns no rows.
    """
    groups = _assign_groups(
        documents,
        as_long_id(id_col),
        text_col,
        shingle_words,
        max_distance,
        bucket_rows,
    )
    return groups.toDF("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one full row per `find_near_duplicate_groups` group: the one with the smallest id, nulls last."""
    key = F.struct(
        as_long_id(id_col).isNull().alias("no_id"),
        as_long_id(id_col).alias("id"),
        F.xxhash64(as_bytes(text_col)).alias("text"),
    )
    groups = _assign_groups(
        documents, key, text_col, shingle_words, max_distance, MAX_BUCKET_ROWS
    )
    return apply_dedup_decisions(
        documents,
        key,
        groups.select("key", (F.col("key") == F.col("least")).alias("kept")),
    )


def _assign_groups(
    documents: DataFrame,
    key: Column,
    text_col: str,
    shingle_words: int,
    max_distance: int,
    bucket_rows: int,
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and group minimum key (`least`), comparing only distinct fingerprints."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            fingerprints = [
                fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
            )

    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    texts = documents.select(key.alias("key"), as_bytes(text_col).alias("text"))
    fingerprinted = materialize_as_table(
        map_batches(
            texts,
            compute_fingerprints,
            texts.select("key").schema.add("fingerprint", "long"),
        )
    )
    distinct_fingerprints = materialize_as_table(
        fingerprinted.select("fingerprint").distinct()
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance, bucket_rows)
    )

    members = join_lookup_table(
        fingerprinted, components.toDF("fingerprint", "group"), "fingerprint", "left"
    )
    members = members.withColumn("group", F.coalesce("group", "fingerprint"))
    group_stats = members.groupBy("group").agg(
        F.min("key").alias("least"), F.count("*").alias("n_rows")
    )
    min_keys = materialize_as_table(
        group_stats.filter(F.col("n_rows") > 1).drop("n_rows")
    )
    with_min_keys = join_lookup_table(members, min_keys, "group", "left")
    return with_min_keys.select(
        "key", "fingerprint", F.coalesce("least", "key").alias("least")
    )
