"""Exact top-k inner product search with term-at-a-time scoring.

The corpus and queries are partitioned into blocks of bounded size, and every query block is paired with every corpus
block. For each pair, the corpus block is turned into an inverted index, and each query accumulates its terms' weighted
postings into a dense score array. A partial selection finds the block's top k rows, and Spark merges them per query.
Nothing is broadcast.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.llm.arrays import lengths_to_offsets
from hearthscope.llm.frames import as_long_id
from hearthscope.operators.ranking import top_k
from hearthscope.sources.workspace import materialize_as_table

BLOCK_POSTINGS = 1 << 19

_LONG = np.iinfo(np.int64)
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(
    vectors: DataFrame,
    scale: int = 1024,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Quantize dense vectors to sparse rows of `id`, `terms` and `weights`, keeping each non-zero floor(scale * x).

    Vectors that are null or contain a null, NaN or infinity are dropped. An empty vector yields a row with no terms.
    """
    dense_df = vectors.select(
        as_long_id(id_col).alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    finite_df = dense_df.filter(F.forall("vector", lambda x: F.abs(x) < float("inf")))
    entries = F.transform(
        "vector",
        lambda x, term: F.struct(
            term.alias("term"), F.floor(x * scale).alias("weight")
        ),
    )
    sparse_df = finite_df.select(
        "id", F.filter(entries, lambda entry: entry["weight"] != 0).alias("entries")
    )
    return sparse_df.select(
        "id",
        F.col("entries.term").alias("terms"),
        F.col("entries.weight").alias("weights"),
    )


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """Return up to `k` top-scoring corpus rows per query, as `query_id`, one-based `rank`, `vec_id` and `score`.

    Both inputs are sparse rows of integer `id`, `terms` and `weights`. Missing terms count as 0, so rows that share no
    terms with a query are still ranked, and vectors may differ in length. Ties go to the smaller id. Scores are exact,
    but clamped to the range of a long. Rows with any null, or with mismatched `terms` and `weights` lengths, are
    dropped. Identical rows are deduplicated, and different queries with the same id share one result list. Empty input
    returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_blocks_df, n_query_blocks = _assign_blocks(
        queries, "query_block", block_postings
    )
    corpus_blocks_df, n_corpus_blocks = _assign_blocks(
        corpus, "corpus_block", block_postings
    )
    query_groups = _replicate_across_blocks(
        query_blocks_df, "corpus_block", n_corpus_blocks
    ).groupBy("query_block", "corpus_block")
    corpus_groups = _replicate_across_blocks(
        corpus_blocks_df, "query_block", n_query_blocks
    ).groupBy("query_block", "corpus_block")
    hits_df = query_groups.cogroup(corpus_groups).applyInArrow(
        lambda left, right: _search_block(left, right, k, skip_own_id),
        "query_id long, vec_id long, score long",
    )
    top_hits_df = top_k(hits_df, ["query_id"], "score", "vec_id", k)
    return top_hits_df.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )


def _assign_blocks(
    df: DataFrame, block_col: str, block_postings: int
) -> tuple[DataFrame, int]:
    array_cols = [F.col(name).cast("array<long>") for name in ("terms", "weights")]
    is_valid = (F.size("terms") == F.size("weights")) & F.forall(
        F.concat("terms", "weights"), F.isnotnull
    )
    df = df.select(as_long_id("id"), *array_cols).distinct()
    df = materialize_as_table(df).filter(F.col("id").isNotNull() & is_valid)
    n_blocks = math.ceil(
        (df.agg(F.sum(F.size("terms") + 1)).first()[0] or 1) / block_postings
    )
    return (
        df.withColumn(
            block_col, F.pmod(F.hash("id", "terms", "weights"), F.lit(n_blocks))
        ),
        n_blocks,
    )


def _replicate_across_blocks(df: DataFrame, block_col: str, n_blocks: int) -> DataFrame:
    return df.withColumn(
        block_col, F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )


def _search_block(
    queries: pa.Table, corpus: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not queries.num_rows or not corpus.num_rows:
        return _HITS_SCHEMA.empty_table()
    corpus = corpus.sort_by("id")
    ids = corpus["id"].to_numpy()
    inverted_index = _InvertedIndex(corpus)
    terms, weights, offsets = _flatten_sparse_rows(queries)
    hits = []
    for query_id, (start, stop) in zip(queries["id"].to_pylist(), pairwise(offsets)):
        scores = inverted_index.accumulate(
            terms[start:stop].tolist(), weights[start:stop].tolist()
        )
        candidates = (
            np.flatnonzero(ids != query_id) if skip_own_id else np.arange(len(ids))
        )
        top_indices = candidates[_top_k_indices(scores[candidates], k)]
        hits.append(
            (np.full(len(top_indices), query_id), ids[top_indices], scores[top_indices])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)], schema=_HITS_SCHEMA
    )


class _InvertedIndex:
    """Maps each term in a corpus block to its posting list of row indices and weights."""

    def __init__(self, corpus: pa.Table) -> None:
        terms, weights, offsets = _flatten_sparse_rows(corpus)
        term_order = np.argsort(terms, kind="stable")
        row_indices = np.repeat(np.arange(corpus.num_rows), np.diff(offsets))[
            term_order
        ]
        unique_terms, starts = np.unique(terms[term_order], return_index=True)
        posting_lists = zip(
            np.split(row_indices, starts[1:]), np.split(weights[term_order], starts[1:])
        )
        self._lists = dict(zip(unique_terms.tolist(), posting_lists))
        self._n_rows = corpus.num_rows
        self._largest_weight = max(
            int(weights.max(initial=0)), -int(weights.min(initial=0))
        )

    def accumulate(self, terms: list[int], weights: list[int]) -> np.ndarray:
        """Score every row against one query, falling back to Python integers if int64 could overflow."""
        fits_int64 = self._largest_weight * sum(map(abs, weights)) <= _LONG.max
        scores = np.zeros(self._n_rows, np.int64 if fits_int64 else object)
        for term, weight in zip(terms, weights):
            if term in self._lists:
                row_indices, row_weights = self._lists[term]
                np.add.at(
                    scores,
                    row_indices,
                    row_weights.astype(scores.dtype, copy=False) * weight,
                )
        return (
            scores if fits_int64 else scores.clip(_LONG.min, _LONG.max).astype(np.int64)
        )


def _flatten_sparse_rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = table["terms"].combine_chunks()
    weights = table["weights"].combine_chunks()
    return (
        terms.flatten().to_numpy(),
        weights.flatten().to_numpy(),
        lengths_to_offsets(terms.value_lengths().to_numpy()),
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, unsorted. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    above_threshold = np.flatnonzero(scores > threshold)
    return np.concatenate(
        [
            above_threshold,
            np.flatnonzero(scores == threshold)[: k - len(above_threshold)],
        ]
    )
