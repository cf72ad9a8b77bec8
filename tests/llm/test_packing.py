"""Test histogram-based sequence packing against a per-piece best-fit-decreasing reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from hearthscope.llm.packing import tokenize_into_pieces, pack_pieces, plan_best_fit
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    make_texts_df,
)


def compute_best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + length)
    return sorted(loads)


def validate_and_get_loads(slots):
    """Assert that the (sequence, offset, length) slots have no overlaps or gaps, and return sorted sequence loads."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(slots):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@pytest.mark.parametrize("seed", range(25))
def test_plan_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 32, 100])
    lengths = [
        rng.randint(1, rng.choice([capacity, 1 + capacity // 4]))
        for _ in range(rng.randint(0, 400))
    ]
    runs = plan_best_fit(Counter(lengths), capacity)
    slots = [
        (
            run.first_sequence + n // run.per_sequence,
            run.first_offset + n % run.per_sequence * run.length,
            run.length,
        )
        for run in runs
        for n in range(run.n_pieces)
    ]
    assert validate_and_get_loads(slots) == compute_best_fit_loads(lengths, capacity)


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randint(1, 10**9) for length in range(1, 4097)}
    runs = plan_best_fit(histogram, 4096)
    assert sum(run.n_pieces for run in runs) == sum(histogram.values())
    assert len(runs) <= 2 * 4096 * math.log2(4096)


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError):
        plan_best_fit({9: 1}, 8)


def test_splits_and_packs_edge_case_documents_without_token_loss(
    spark, vocabulary, plain_ids, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((100 + seed, generate_text(seed, seed)) for seed in range(40)),
        (200, generate_text(0, 20_000)),
    ]
    rows += [
        (300, "a " * 47),
        (301, "a " * 48),
        (None, "no id"),
        *[(400, "the same row")] * 50,
    ]
    packed = pack_pieces(
        tokenize_into_pieces(make_texts_df(spark, rows), vocabulary, 48, 1), 48
    ).collect()
    expected = [
        (
            doc_id,
            start // 48,
            start,
            len(ids[start : start + 48]),
            np.array(ids[start : start + 48], "<u4").tobytes(),
        )
        for doc_id, ids in ((doc_id, [*plain_ids(text), 1]) for doc_id, text in rows)
        for start in range(0, len(ids), 48)
    ]
    assert collect_sorted(row[:5] for row in packed) == collect_sorted(expected)
    loads = validate_and_get_loads(
        (row.sequence_id, row.offset, row.length) for row in packed
    )
    assert loads == compute_best_fit_loads([row[3] for row in expected], 48)


def test_packs_document_copies_into_separate_sequences(spark):
    pieces = spark.range(400).selectExpr(
        "id div 2 AS doc_id", "0 AS piece", "10L AS length"
    )
    assert (
        pack_pieces(pieces, 100).select("doc_id", "sequence_id").distinct().count()
        == 400
    )


def test_empty_input_produces_no_pieces(spark, vocabulary):
    assert (
        pack_pieces(
            tokenize_into_pieces(make_texts_df(spark, []), vocabulary, 48, 1), 48
        ).collect()
        == []
    )
