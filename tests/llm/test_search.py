"""Tests for top-k search against a brute-force reference."""

import math
import random

import pytest

from hearthscope.llm.search import quantize, top_k_search
from tests.llm.corpora import collect_sorted, with_conflicting_columns

SPARSE_SCHEMA = "id long, terms array<long>, weights array<long>"


def make_vectors_df(spark, rows):
    return quantize(
        with_conflicting_columns(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        )
    )


@pytest.mark.parametrize("block_postings", [100, 1 << 19])
def test_search_matches_brute_force_for_any_block_size(spark, block_postings):
    rng = random.Random(0)
    rows = [
        (n, [rng.choice([0.0, 0.0, 0.5, -0.25, -1e-9]) for _ in range(6)])
        for n in range(-20, 150)
    ]
    rows += [
        (200, []),
        (201, [1.0]),
        (210, [0.001] * 300),
        *((n, [0.5] * 6) for n in range(300, 330)),
    ]
    invalid_rows = [
        (400, None),
        (410, [1.0, None]),
        (420, [math.nan]),
        (430, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = make_vectors_df(spark, [*rows, *invalid_rows, *rows[:30]])
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }
    expected = []
    for query_id in (vec_id for vec_id in quantized if vec_id % 10 == 0):
        ranked = sorted(
            (-sum(a * b for a, b in zip(quantized[query_id], quantized[n])), n)
            for n in quantized
            if n != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:10], 1)
        ]
    result_df = top_k_search(
        vectors_df.filter("id % 10 = 0"), vectors_df, 10, block_postings=block_postings
    )
    assert collect_sorted(result_df) == collect_sorted(expected)


def test_rows_without_shared_terms_are_ranked_and_large_scores_are_exact_or_clamped(
    spark,
):
    queries_df = spark.createDataFrame(
        [(1, [10**12, 5], [2**40, 2**40])], SPARSE_SCHEMA
    )
    rows = [
        (1, [5], [1]),
        (2, [7], [9]),
        (3, [5], [-1]),
        (4, [5, 10**12], [2**40 + 2, -(2**40)]),
        (5, [5], [2**40]),
    ]
    corpus_df = spark.createDataFrame(
        [*rows, (6, [5], None), (7, [5, 6], [1]), (8, [None], [1])], SPARSE_SCHEMA
    )
    result_df = (
        top_k_search(queries_df, corpus_df, 10, skip_own_id=False)
        .orderBy("rank")
        .select("vec_id", "score")
    )
    assert list(map(tuple, result_df.collect())) == [
        (5, 2**63 - 1),
        (4, 2**41),
        (1, 2**40),
        (2, 0),
        (3, -(2**40)),
    ]


def test_search_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(0, [1.0])])
    for queries_df, corpus_df in [
        (empty_df, empty_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert top_k_search(queries_df, corpus_df, 10).collect() == []
