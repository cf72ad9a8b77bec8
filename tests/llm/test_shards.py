"""Tests for training shards: the shuffle permutation, lossless round trips and resumable reads."""

from collections import Counter

import numpy as np
import pytest

from hearthscope.llm import packing, shards
from hearthscope.llm.permutation import FeistelPermutation
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    make_texts_df,
)

END_TOKEN_ID = 7
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((100 + seed, generate_text(seed, 5 + seed)) for seed in range(60)),
    (500, generate_text(1, 5000)),
    (501, "said twice"),
    (501, "said twice"),
    (None, "without an id"),
]


def write(df, path, vocabulary, key="key"):
    return shards.write_training_shards(
        df,
        str(path),
        key,
        vocabulary=vocabulary,
        end_id=END_TOKEN_ID,
        sequence_length=64,
        slots_per_shard=32,
    )


def read_shard_bytes(path):
    return {file.name: file.read_bytes() for file in sorted(path.glob("*.bin"))}


@pytest.fixture(scope="module", autouse=True)
def short_streams():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(shards, "DOCUMENTS_PER_STREAM", 16)
        yield


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    path = tmp_path_factory.mktemp("shards") / "with space"
    return path, write(make_texts_df(spark, ROWS), path, vocabulary)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(range(size))
    assert permutation.backward(slots).tolist() == list(range(size))


def test_permutation_shuffles_by_key_without_a_lookup_table():
    positions = np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(20_000, key).forward(positions) for key in "ab"
    )
    for left, right in [
        (positions, slots_a),
        (slots_a, slots_b),
        (slots_a[1:], slots_a[:-1]),
    ]:
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.03
    large_permutation = FeistelPermutation(10**15, "a")
    assert (
        large_permutation.backward(large_permutation.forward(positions)) == positions
    ).all()
    with pytest.raises(ValueError):
        large_permutation.forward(np.array([-1]))


def test_all_documents_round_trip_through_shards(spark, written, plain_ids):
    path, layout = written
    stored_tokens = np.frombuffer(
        b"".join(read_shard_bytes(path).values()), "<u2"
    ).reshape(layout.n_sequences, 64)
    index = shards.read_index(spark, str(path)).orderBy("sequence_id").collect()
    permutation = FeistelPermutation(layout.n_sequences, "key")
    assert [row.slot for row in index] == permutation.forward(
        np.arange(layout.n_sequences)
    ).tolist()
    actual, token_ids = Counter(), []
    for row in index:
        assert (stored_tokens[row.slot, row.n_tokens :] == END_TOKEN_ID).all()
        for doc_id, chunk in zip(
            row.doc_ids, np.split(stored_tokens[row.slot], np.cumsum(row.doc_tokens))
        ):
            token_ids += chunk.tolist()
            if token_ids[-1] == END_TOKEN_ID:
                actual[doc_id, *token_ids] += 1
                token_ids = []
    assert actual == Counter(
        (doc_id, *plain_ids(text), END_TOKEN_ID) for doc_id, text in ROWS
    )


def test_duplicate_documents_are_assigned_to_different_sequences(spark, vocabulary):
    docs_df = make_texts_df(
        spark, [(seed, generate_text(seed, 12)) for seed in range(15)] * 2
    ).select("doc_id", "text")
    sequences = shards.build_sequences(
        docs_df, vocabulary, END_TOKEN_ID, 64, 2
    ).collect()
    assert sequences and all(
        len(set(row.doc_ids)) == len(row.doc_ids) for row in sequences
    )


def test_all_shards_except_last_are_full(written):
    path, layout = written
    sizes = list(map(len, read_shard_bytes(path).values()))
    assert len(sizes) == layout.n_shards > 4 and set(sizes[:-1]) == {32 * 64 * 2}


@pytest.mark.parametrize("start", [0, 45, 64, 10**6])
def test_reading_resumes_at_any_slot(spark, written, start):
    path, layout = written
    remaining_bytes = b"".join(read_shard_bytes(path).values())[start * layout.stride :]
    assert (
        b"".join(
            row.ids
            for row in sorted(shards.read_shards(spark, str(path), start).collect())
        )
        == remaining_bytes
    )
    assert (
        b"".join(
            token_ids.tobytes()
            for _, token_ids in shards.iter_slots(str(path), layout, start, 10**9)
        )
        == remaining_bytes
    )


def test_shard_contents_depend_on_key_but_not_partitioning(
    spark, written, vocabulary, tmp_path, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    write(
        make_texts_df(spark, ROWS[::-1]).repartition(3), tmp_path / "same", vocabulary
    )
    write(make_texts_df(spark, ROWS), tmp_path / "other", vocabulary, key="other")
    assert (
        read_shard_bytes(written[0])
        == read_shard_bytes(tmp_path / "same")
        != read_shard_bytes(tmp_path / "other")
    )


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(
    spark, written, vocabulary, tmp_path
):
    assert write(make_texts_df(spark, []), tmp_path, vocabulary).n_shards == 0
    assert shards.read_shards(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write(make_texts_df(spark, []), written[0], vocabulary)


def test_invalid_sequence_ids_fail_without_committing_output(spark, tmp_path):
    sequences_df = spark.createDataFrame(
        [(0, b"ab"), (0, b"cd")], "sequence_id long, ids binary"
    )
    with pytest.raises(Exception, match="missing, repeated or too long"):
        shards.write_shards(sequences_df, str(tmp_path), shards.ShardLayout(2, "key"))
    assert not read_shard_bytes(tmp_path)
    with pytest.raises(FileNotFoundError):
        shards.read_layout(spark, str(tmp_path))


def test_packed_sequences_round_trip_through_shards(
    spark, vocabulary, plain_ids, tmp_path
):
    texts_by_id = {seed: generate_text(seed, 9) for seed in range(20)}
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(
            make_texts_df(spark, texts_by_id.items()), vocabulary, 64, END_TOKEN_ID
        ),
        64,
    )
    sequences_df = packing.assemble_sequences(packed_df)
    shards.write_shards(
        sequences_df,
        str(tmp_path),
        shards.ShardLayout(sequences_df.count(), "key", 64, packing.ID_BYTES),
    )
    slots = (
        shards.read_index(spark, str(tmp_path))
        .join(shards.read_shards(spark, str(tmp_path)), "slot")
        .collect()
    )
    assert sorted(doc_id for slot in slots for doc_id in slot.doc_ids) == list(
        texts_by_id
    )
    for slot in slots:
        token_ids = [
            token
            for doc_id in slot.doc_ids
            for token in (*plain_ids(texts_by_id[doc_id]), END_TOKEN_ID)
        ]
        assert np.frombuffer(slot.ids, "<u4").tolist() == token_ids + [0] * (
            64 - len(token_ids)
        )


def test_heavily_duplicated_rows_are_distributed_across_streams(
    spark, vocabulary, plain_ids, monkeypatch
):
    monkeypatch.setattr(shards, "DOCUMENTS_PER_STREAM", 50)
    rows = (
        [(7, "same")] * 501
        + [(None, "no id")] * 300
        + [(7, "other")]
        + [(n, "one") for n in range(100, 298)]
    )

    def collect_sequences(df):
        return shards.build_sequences(
            df.select("doc_id", "text"), vocabulary, 1, 4096, 2
        ).collect()

    streams = collect_sequences(make_texts_df(spark, rows))
    assert len(streams) == 21 and max(len(stream.doc_ids) for stream in streams) < 100
    actual = (
        (doc_id, token_ids.tolist())
        for row in streams
        for doc_id, token_ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, "<u2"), np.cumsum(row.doc_tokens)),
        )
    )
    assert collect_sorted(actual) == collect_sorted(
        (doc_id, [*plain_ids(text), 1]) for doc_id, text in rows
    )
    assert collect_sorted(
        collect_sequences(make_texts_df(spark, rows[::-1]).repartition(3))
    ) == collect_sorted(streams)
