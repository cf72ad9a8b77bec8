"""Exact deduplication against historical documents indexed by a minimal perfect hash.

The index has one slot per distinct historical text, holding its SHA-256 digest and canonical document id (`winner`).
A text is a historical duplicate if its digest matches the 32 bytes in its slot and the text is byte-identical to the
canonical document. Texts not found in the history are deduplicated against each other by digest.

Lookups shuffle only digests, each once per task that contains it. Byte-level verification reads the texts a second time.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.llm.frames import (
    join_lookup_table,
    as_bytes,
    as_long_id,
    apply_dedup_decisions,
    sha256,
)
from hearthscope.llm.perfect_hash import PerfectHash
from hearthscope.sources.workspace import materialize_as_table

# Each index shard is one row of about 10 MB. A task holds one shard and up to about SHARD_KEYS lookups at a time.
SHARD_KEYS = 1 << 18
MIN_SHARDS = 32

_DIGEST_WORDS = 4


class History(NamedTuple):
    """Historical `documents`, with the same id and text columns as the new ones, and their stored `index`."""

    documents: DataFrame
    index: DataFrame


def build_index(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_keys: int = SHARD_KEYS,
) -> DataFrame:
    """Build an index mapping each distinct text in `documents` to its largest id. Save it as Parquet for reuse.

    Rows with a null id cannot be looked up and are excluded.
    """
    return _build_index(
        _compute_digests(_texts(documents, id_col, text_col)), shard_keys
    )


def mark_duplicates(
    documents: DataFrame,
    history: History | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    check_texts: bool = True,
    shard_keys: int = SHARD_KEYS,
) -> DataFrame:
    """Return `doc_id`, `digest`, `keep_id`, `group_size` (within `documents`), `kept` and `in_history` for each row.

    A text found in the history keeps its historical canonical id, and its other rows are flagged `in_history`. If the
    text is new, or its canonical document has since been deleted or edited, its largest id is kept. Without a history,
    the upper half of the id range is indexed instead and all rows are looked up in it, so the largest id is always kept.

    Disabling `check_texts` relies on the 32-byte digest match alone, which avoids reading and joining the texts again.

    Texts are compared in full without normalisation, and null is treated as empty. A null id is kept only if all ids
    for that text are null. Rows with the same id and text are each returned and counted. Empty input returns no rows.
    """
    texts = _texts(documents, id_col, text_col)
    digests = _compute_digests(texts)
    n_rows, min_id, max_id = digests.agg(
        F.count("*"), F.min("doc_id"), F.max("doc_id")
    ).first()
    if history is None:
        upper_half = digests.filter(
            F.col("doc_id") >= ((min_id or 0) + (max_id or 0) + 1) // 2
        )
        history_texts = None
        index = materialize_as_table(_build_index(upper_half, shard_keys))
    else:
        history_texts = _texts(history.documents, id_col, text_col)
        index = history.index

    groups = digests.groupBy("digest").agg(
        F.max("doc_id").alias("own_winner"), F.count("*").alias("group_size")
    )
    lookup_results = _probe_index(groups, n_rows, index, shard_keys)
    # Most texts are unique or match only themselves in the history, and need no further processing.
    has_duplicates = (F.col("group_size") > 1) | ~F.col("own_winner").eqNullSafe(
        F.coalesce("winner", "own_winner")
    )
    duplicate_groups = materialize_as_table(lookup_results.filter(has_duplicates))
    if check_texts:
        verified_matches = _verify_matches(
            duplicate_groups.dropna(subset="winner").select("digest", "winner"),
            texts,
            history_texts,
        )
        duplicate_groups = materialize_as_table(
            duplicate_groups.drop("winner").join(verified_matches, "digest", "left")
        )

    keep_id = F.coalesce("winner", "own_winner", "doc_id")
    return join_lookup_table(digests, duplicate_groups, "digest", "left").select(
        "doc_id",
        "digest",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        (F.col("winner").isNotNull() & ~F.col("doc_id").eqNullSafe(keep_id)).alias(
            "in_history"
        ),
    )


def drop_duplicates(
    documents: DataFrame,
    history: History | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    check_texts: bool = True,
) -> DataFrame:
    """Return the full rows kept by `mark_duplicates`: at most one per text, even with null or duplicate ids."""
    decisions = mark_duplicates(
        documents, history, id_col=id_col, text_col=text_col, check_texts=check_texts
    )
    join_key = F.struct(
        as_long_id(id_col).alias("doc_id"), sha256(as_bytes(text_col)).alias("digest")
    )
    return apply_dedup_decisions(
        documents,
        join_key,
        decisions.select(F.struct("doc_id", "digest").alias("key"), "kept"),
    )


def _texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return documents.select(
        as_long_id(id_col).alias("doc_id"), as_bytes(text_col).alias("text")
    )


def _compute_digests(texts: DataFrame) -> DataFrame:
    return materialize_as_table(
        texts.select("doc_id", sha256(F.col("text")).alias("digest"))
    )


def _build_index(digests: DataFrame, shard_keys: int) -> DataFrame:
    def build_shard(entries: pa.Table) -> pa.Table:
        keys = _digests_to_keys(entries["digest"].to_pylist())
        perfect_hash = PerfectHash.build(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        return pa.table(
            {
                "shard": entries["shard"].slice(0, 1),
                "n_shards": [n_shards],
                "levels": [perfect_hash.levels],
                "digests": [keys[slot_order].tobytes()],
                "winners": [
                    entries["winner"].to_numpy()[slot_order].astype("<i8").tobytes()
                ],
            }
        )

    digests_with_id = digests.filter(F.col("doc_id").isNotNull())
    n_shards = max(MIN_SHARDS, math.ceil(digests_with_id.count() / shard_keys))
    return (
        digests_with_id.groupBy("digest")
        .agg(F.max("doc_id").alias("winner"))
        .withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(
            build_shard,
            "shard long, n_shards long, levels array<binary>, digests binary, winners binary",
        )
    )


def _probe_index(
    groups: DataFrame, max_groups: int, index: DataFrame, shard_keys: int
) -> DataFrame:
    """Add the historical `winner` id to rows with distinct digests, salting and replicating shards to bound task size."""

    def probe_shard(lookups: pa.Table, shard: pa.Table) -> pa.Table:
        canonical_ids = pa.nulls(lookups.num_rows, pa.int64())
        if shard.num_rows and lookups.num_rows:
            (shard_row,) = shard.to_pylist()
            keys = _digests_to_keys(lookups["digest"].to_pylist())
            slots = PerfectHash(shard_row["levels"]).slots(keys)
            is_member = (slots >= 0) & (
                _digests_to_keys([shard_row["digests"]])[slots] == keys
            ).all(axis=1)
            canonical_ids = pa.array(
                np.frombuffer(shard_row["winners"], "<i8")[slots], mask=~is_member
            )
        return lookups.drop_columns(["shard", "lane"]).append_column(
            "winner", canonical_ids
        )

    n_shards = index.agg(F.max("n_shards")).first()[0] or MIN_SHARDS
    n_salts = 1 + max_groups // (n_shards * shard_keys)
    lookups = groups.withColumns(
        {
            "shard": F.pmod(F.xxhash64("digest"), F.lit(n_shards)),
            "lane": F.pmod(F.hash("digest"), F.lit(n_salts)),
        }
    )
    replicated_shards = index.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    cogrouped = lookups.groupBy("shard", "lane").cogroup(
        replicated_shards.groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(
        probe_shard, "digest binary, own_winner long, group_size long, winner long"
    )


def _verify_matches(
    candidates: DataFrame, texts: DataFrame, history_texts: DataFrame | None
) -> DataFrame:
    """Keep (`digest`, `winner`) pairs whose canonical document, new or historical, is byte-identical to all duplicates."""
    n_candidates = candidates.count()
    matched_texts = join_lookup_table(
        texts.withColumn("digest", sha256(F.col("text"))),
        candidates,
        "digest",
        n_rows=n_candidates,
    )
    if history_texts is not None:
        matched_texts = matched_texts.unionByName(
            join_lookup_table(
                history_texts.withColumn("winner", history_texts.doc_id),
                candidates,
                "winner",
                n_rows=n_candidates,
            )
        )
    # Map-side aggregation combines duplicates, so a text with millions of copies is shuffled only once per task.
    is_canonical = F.bool_or(F.col("doc_id").eqNullSafe(F.col("winner"))).alias(
        "is_winner"
    )
    variants = matched_texts.groupBy("digest", "winner", "text").agg(is_canonical)
    return (
        variants.groupBy("digest", "winner")
        .agg(F.bool_and("is_winner").alias("same"))
        .filter("same")
        .drop("same")
    )


def _digests_to_keys(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, _DIGEST_WORDS)
