"""Link all 64-bit fingerprints within a Hamming distance, using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into a ring of m = distance + 1 segments. If two fingerprints are within the distance, there is a
start segment from which every chain of l consecutive segments differs in at most l * distance / m bits.

The chain of length one must therefore match exactly, which gives the initial bucket keys. An oversized bucket is split
by extending its chain: l segments differ in at most l - 1 bits, so one more half-segment must match, and each choice of
that half gives a smaller bucket. Large corpora and large groups of near-duplicates therefore get longer keys. Within a
bucket, candidate pairs are filtered by the distance budget of every longer chain before the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscope.llm.arrays import group_offsets, align_batches_to_groups
from hearthscope.llm.frames import join_lookup_table, map_batches
from hearthscope.sources.workspace import materialize_as_table

# Above this size, pairwise comparison costs more than splitting the bucket.
MAX_BUCKET_ROWS = 2048

_BUCKET_KEY = ["start", "mask", "bits"]
_TILE_KEY = [*_BUCKET_KEY, "tile"]


class Ring:
    """Segment bitmasks for a fingerprint and the distance budget for each chain length."""

    def __init__(self, max_distance: int) -> None:
        if not 0 <= max_distance < 32:
            raise ValueError("the distance must be from 0 to 31 bits")
        self.max_distance = max_distance
        self.n_segments = max_distance + 1
        boundaries = [
            32 * half // self.n_segments for half in range(2 * self.n_segments + 1)
        ]
        self.halves = np.array(
            [(1 << high) - (1 << low) for low, high in pairwise(boundaries)], np.uint64
        )
        segment_masks = self.halves[::2] | self.halves[1::2]
        # _chains[l - 1, start] is the bitmask of the l segments beginning at `start`.
        self._chains = np.bitwise_or.accumulate(
            [np.roll(segment_masks, -shift) for shift in range(self.n_segments)]
        )

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.n_segments

    def viable(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of candidates whose chains are all within budget. Assumes the first segment matches."""
        candidates = np.arange(len(differences))
        for length in range(2, self.n_segments):
            chain_distances = np.bitwise_count(
                differences[candidates] & self._chains[length - 1][starts[candidates]]
            )
            candidates = candidates[chain_distances <= self.budget(length)]
        return candidates

    def linked(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        candidates = self.viable(differences, starts)
        return candidates[
            np.bitwise_count(differences[candidates]) <= self.max_distance
        ]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return (`fingerprint`, `root`) edges spanning the connected components of fingerprints within `max_distance`.

    Each bucket emits a spanning forest of its distinct fingerprints rather than all pairs. `fingerprints` is scanned
    more than once. `max_bucket_rows` bounds the work per task and doesn't affect connectivity.
    """
    ring = Ring(max_distance)

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _link_buckets(batch, ring)
            for batch in align_batches_to_groups(batches, _TILE_KEY)
        )

    bucket_dfs = (
        df.select(*_TILE_KEY, "fingerprint")
        for df in _iter_bounded_buckets(fingerprints, ring, max_bucket_rows)
    )
    entries_df = (
        reduce(DataFrame.union, bucket_dfs)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
    )
    return map_batches(entries_df, link_batches, "fingerprint long, root long")


def _iter_bounded_buckets(
    fingerprints: DataFrame, ring: Ring, max_bucket_rows: int
) -> Iterator[DataFrame]:
    starts_df = fingerprints.select(
        "fingerprint", F.explode(F.lit(list(range(ring.n_segments)))).alias("start")
    )
    entries_df = _extend_bucket_key(
        starts_df.withColumns(
            {"mask": _half_segment_mask(ring, F.lit(0)), "half": F.lit(1)}
        ),
        ring,
    )
    for length in range(1, ring.n_segments + 1):
        oversized_df = materialize_as_table(
            entries_df.groupBy(*_BUCKET_KEY)
            .count()
            .filter(F.col("count") > max_bucket_rows)
        )
        n_oversized = oversized_df.count()
        if not n_oversized:
            yield entries_df.withColumn("tile", F.lit(0))
            return
        entries_df = materialize_as_table(
            join_lookup_table(
                entries_df, oversized_df, _BUCKET_KEY, "left", n_oversized
            )
        )
        yield entries_df.filter(F.col("count").isNull()).withColumn("tile", F.lit(0))
        entries_df = entries_df.filter(F.col("count").isNotNull())
        if length < ring.n_segments:
            next_matching_half = F.explode(
                F.sequence(F.col("half") + 1, F.lit(2 * length + 1))
            )
            entries_df = _extend_bucket_key(
                entries_df.select(
                    "fingerprint", "start", "mask", next_matching_half.alias("half")
                ),
                ring,
            )
    yield _tile_oversized_buckets(entries_df, max_bucket_rows)


def _half_segment_mask(ring: Ring, position: Column) -> Column:
    """Return the bitmask of the half-segment at `position` from the chain's start, wrapping around the ring."""
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in ring.halves.view(np.int64).tolist())
    )
    return masks[(2 * F.col("start") + position) % len(ring.halves)]


def _extend_bucket_key(entries_df: DataFrame, ring: Ring) -> DataFrame:
    """Extend each entry's bucket key with the bits of its latest matching `half`."""
    mask = F.col("mask").bitwiseOR(_half_segment_mask(ring, F.col("half")))
    return entries_df.withColumns(
        {"mask": mask, "bits": F.col("fingerprint").bitwiseAND(mask)}
    )


def _tile_oversized_buckets(entries_df: DataFrame, max_bucket_rows: int) -> DataFrame:
    """Hash-partition buckets still oversized at full chain length into slices, with one tile per pair of slices."""
    n_slices = F.ceil(2 * F.col("count") / max_bucket_rows)
    slice_id = F.pmod(F.xxhash64("fingerprint"), n_slices)
    replicated_df = entries_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_slices - 1))
    ).filter(F.col("other") != slice_id)
    return replicated_df.withColumn(
        "tile", F.least(slice_id, "other") * n_slices + F.greatest(slice_id, "other")
    )


def _link_buckets(batch: pa.RecordBatch, ring: Ring) -> pa.RecordBatch:
    """Build a spanning forest by comparing rows at increasing offsets within each bucket, vectorized across buckets."""
    fingerprints = batch["fingerprint"].to_numpy()
    starts = batch["start"].to_numpy()
    offsets = group_offsets(batch, _TILE_KEY)
    n_following = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(fingerprints)) - 1
    )
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    parents = np.arange(len(nodes))
    left = np.arange(len(fingerprints))
    for shift in range(1, n_following.max() + 1):
        left = left[n_following[left] >= shift]
        matches = left[
            ring.linked(
                (fingerprints[left] ^ fingerprints[left + shift]).view(np.uint64),
                starts[left],
            )
        ]
        _union_sets(parents, node_indices[matches], node_indices[matches + shift])
    roots = nodes[_find_roots(parents, np.arange(len(nodes)))]
    return pa.record_batch(
        {"fingerprint": nodes[roots != nodes], "root": roots[roots != nodes]}
    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
