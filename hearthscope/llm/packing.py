"""Best-fit bin packing of documents into training sequences, planned from a histogram of their lengths.

Pieces of equal length are interchangeable in best-fit-decreasing, so it can run on counts (Krell et al., 2021). The
plan maps each length and rank to a slot, and pieces are assigned to slots by joining to the plan. The result is as
compact as best-fit-decreasing over the whole corpus, and the plan's size is independent of the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.llm.arrays import lengths_to_offsets
from hearthscope.llm.frames import as_long_id, as_valid_utf8
from hearthscope.llm.tokens import Vocabulary, serialize_token_ids, map_token_ids
from hearthscope.operators.ranking import with_row_number
from hearthscope.sources.workspace import materialize_as_table

ID_BYTES = 4


class SlotRun(NamedTuple):
    """Slots for `n_pieces` of equal length in consecutive sequences, `per_sequence` each starting at `first_offset`."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize full texts into `doc_id`, zero-based `piece`, `start`, `length`, and `ids` as little-endian uint32.

    `end_id` is appended to each text, so null or empty text yields a single-token piece. Only documents longer than
    `capacity` are split, into full pieces plus a remainder. Duplicate rows each produce their own pieces, null ids are
    preserved, and empty input returns no rows.
    """

    def split_into_pieces(
        batch: pa.RecordBatch, token_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        n_pieces = -(-np.diff(offsets) // capacity)
        row_indices = np.repeat(np.arange(batch.num_rows), n_pieces)
        piece_indices = (
            np.arange(len(row_indices)) - lengths_to_offsets(n_pieces)[row_indices]
        )
        piece_offsets = np.append(
            offsets[row_indices] + piece_indices * capacity, len(token_ids)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids": serialize_token_ids(token_ids, piece_offsets, ID_BYTES),
            }
        )

    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    texts_df = documents.select(
        as_long_id(id_col).alias("doc_id"), as_valid_utf8(text_col).alias("text")
    )
    return map_token_ids(
        texts_df,
        vocabulary,
        end_id,
        split_into_pieces,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit-decreasing on a histogram of piece lengths.

    Sequences with the same placements are tracked as one range. Each length opens or splits at most two ranges, and
    filling a range more than halves its free space, so there are at most about 2 * capacity * log2(capacity) runs.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    runs: list[SlotRun] = []
    # Open ranges as (free space, first sequence, sequence count), sorted by free space. One holds the unused sequences.
    open_ranges = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            free_space, first_sequence, n_open = open_ranges.pop(
                bisect_left(open_ranges, (length,))
            )
            # A sequence that receives a piece remains the best fit, so fill it until no more pieces fit.
            per_sequence = min(free_space // length, count - n_placed)
            n_used = min(n_open, (count - n_placed) // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    n_placed,
                    n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            n_placed += n_used * per_sequence
            insort(
                open_ranges,
                (free_space - per_sequence * length, first_sequence, n_used),
            )
            if n_used < n_open:
                insort(
                    open_ranges, (free_space, first_sequence + n_used, n_open - n_used)
                )
    return runs


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` and `offset`, both contiguous from 0, to rows with `doc_id`, `piece` and `length`.

    Pieces of equal length are assigned slots in `doc_id`, `piece` order, and duplicate rows each get a slot. Other
    columns pass through, but existing `sequence_id` and `offset` columns are replaced. Drop `ids` first if only the
    plan is needed. Ranks are computed in slices, so skew towards one length doesn't cause a bottleneck.
    """
    df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), "length", "doc_id", "piece"
    )
    # The tiebreakers order rows that share an id, and let a heavily duplicated row be ranked across tasks.
    tiebreakers = {
        "content": F.xxhash64(F.to_json("row")),
        "serial": F.monotonically_increasing_id(),
    }
    df = materialize_as_table(df.withColumns(tiebreakers))
    histogram = dict(df.groupBy("length").count().take(capacity + 1))
    runs = np.array(plan_best_fit(histogram, capacity), np.int64).reshape(
        -1, len(SlotRun._fields)
    )
    plan_df = pieces.sparkSession.createDataFrame(
        pa.table(list(runs.T), SlotRun._fields)
    )

    index_in_run = F.col("rank") - 1 - F.col("first_rank")
    assigned_df = (
        with_row_number(df, ["length"], ["doc_id", "piece", *tiebreakers], "rank")
        .join(F.broadcast(plan_df), "length")
        .filter((index_in_run >= 0) & (index_in_run < F.col("n_pieces")))
    )
    # Assign ranks round-robin across the run's sequences to keep copies of a document apart.
    n_sequences = F.expr("n_pieces div per_sequence")
    return assigned_df.select(
        "row.*",
        (F.col("first_sequence") + index_in_run % n_sequences).alias("sequence_id"),
        (
            F.col("first_offset")
            + F.call_function("div", index_in_run, n_sequences) * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of `sequence_id`, `doc_ids`, `doc_tokens` and `ids`, ready for sharding.

    The input must still have its `ids` column. Each group holds at most one sequence's worth of tokens.
    """
    sorted_parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_parts)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").cast("array<int>").alias("doc_tokens"),
            token_ids.alias("ids"),
        )
    )
