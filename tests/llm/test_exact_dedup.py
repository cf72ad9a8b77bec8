"""Tests for perfect hashing and exact deduplication, with and without a history."""

import hashlib

import numpy as np
import pytest

from hearthscope.llm import exact_dedup
from hearthscope.llm.exact_dedup import (
    History,
    build_index,
    drop_duplicates,
    mark_duplicates,
)
from hearthscope.llm.perfect_hash import PerfectHash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    make_texts_df,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "in_history")


@pytest.mark.parametrize("n_keys", [0, 1, 2, 63, 64, 50_000])
def test_hash_is_minimal_perfect_and_compact(n_keys):
    keys, unknown_keys = np.random.default_rng(n_keys).integers(
        0, 1 << 64, (2, n_keys, 4), np.uint64
    )
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert all(-1 <= slot < n_keys for slot in perfect_hash.slots(unknown_keys))
    assert 8 * sum(map(len, perfect_hash.levels)) <= 3.5 * n_keys + 512


def test_hash_separates_keys_differing_by_one_bit_and_rejects_duplicates():
    keys = np.array([[0, 0, 0, 0], [0, 0, 0, 1], [1, 0, 0, 0]], np.uint64)
    assert sorted(PerfectHash.build(keys).slots(keys)) == [0, 1, 2]
    with pytest.raises(ValueError):
        PerfectHash.build(keys[[0, 0]])


def test_keeps_largest_id_per_text(spark):
    rows = [
        (doc_id, generate_text(doc_id % 150 if doc_id % 3 else 0, 5))
        for doc_id in range(400)
    ]
    rows += [
        (-n, text)
        for n, text in enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "One",
                "one ",
                *[generate_text(1, 200_000)] * 2,
            ],
            1,
        )
    ]
    rows += [
        rows[399],
        rows[1],
        (None, rows[2][1]),
        (None, "no id"),
        (None, "no id"),
        (398, "shares an id"),
    ]
    expected = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected.append(
            (
                doc_id,
                hashlib.sha256((text or "").encode()).digest(),
                keep_id,
                len(group_ids),
                doc_id == keep_id,
            )
        )
    marked = mark_duplicates(make_texts_df(spark, rows)).collect()
    assert collect_sorted(row[:5] for row in marked) == collect_sorted(expected)
    assert {row.in_history for row in marked if not row.kept} == {True, False}


def test_deduplicates_against_stored_history_then_within_batch(
    spark, tmp_path, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(exact_dedup, "MIN_SHARDS", 2)
    history_df = make_texts_df(
        spark,
        [(1, "old"), (2, "old"), (3, None), (None, "unlocated"), *enumerate("abcd", 5)],
    )
    build_index(history_df).write.parquet(str(tmp_path / "index"))
    history = History(history_df, spark.read.parquet(str(tmp_path / "index")))
    unseen_rows = [(n, f"stranger {n}") for n in range(100, 400)]
    batch_df = make_texts_df(
        spark,
        [
            (10, "old"),
            (11, ""),
            (12, "new"),
            (13, "new"),
            (14, "unlocated"),
            *unseen_rows,
        ],
    )
    assert collect_sorted(
        mark_duplicates(batch_df, history, shard_keys=50).select(*RESULT_COLUMNS)
    ) == collect_sorted(
        [
            (10, 2, 1, False, True),
            (11, 3, 1, False, True),
            (12, 13, 2, False, False),
            (13, 13, 2, True, False),
        ]
        + [(doc_id, doc_id, 1, True, False) for doc_id in (14, *range(100, 400))]
    )


def test_keeps_text_when_indexed_document_was_edited_or_removed(spark):
    index = build_index(
        make_texts_df(spark, [(1, "edited"), (2, "removed"), (3, "intact")])
    )
    history = History(
        make_texts_df(spark, [(1, "now something else"), (3, "intact")]), index
    )
    batch_df = make_texts_df(spark, [(11, "edited"), (12, "removed"), (13, "intact")])
    assert collect_sorted(drop_duplicates(batch_df, history).select("doc_id")) == [
        (11,),
        (12,),
    ]
    assert (
        mark_duplicates(batch_df, history, check_texts=False).filter("kept").isEmpty()
    )


def test_keeps_one_row_per_text_even_with_identical_rows(spark):
    df = make_texts_df(
        spark,
        [
            (1, "a"),
            (2, "a"),
            (2, "a"),
            (1, "b"),
            (None, "c"),
            (None, "c"),
            (3, None),
            (4, ""),
        ],
    )
    deduped_df = drop_duplicates(df)
    assert deduped_df.columns == df.columns
    assert collect_sorted(deduped_df.select("doc_id", "text")) == collect_sorted(
        [(2, "a"), (1, "b"), (None, "c"), (4, "")]
    )


def test_empty_input_has_no_duplicates(spark):
    assert mark_duplicates(make_texts_df(spark, [])).collect() == []
