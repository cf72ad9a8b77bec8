"""Tests for SimHash near-duplicate grouping against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from hearthscope.llm.pigeonring import Ring, find_spanning_edges
from hearthscope.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    make_texts_df,
)

ALL_BITS = (1 << 64) - 1


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def signed(value):
    return value - (value >> 63 << 64)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return components


def reference_close_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) & ALL_BITS).bit_count() <= max_distance
    ]


def flip_random_bits(value, n_bits, rng, bit_positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))


def make_corpus():
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "two\nwords"),
        (21, generate_text(99, 40_000)),
    ]
    for seed in range(12):
        words = generate_text(seed, 400).split()
        for step in range(6):
            rows.append((1000 - 10 * seed - step, " ".join(words)))
            words[50 * step] = "changed"
    return [
        *rows,
        rows[-1],
        (None, rows[-1][1]),
        (None, "only null ids"),
        (None, "only null ids"),
        (3, "shared id"),
    ]


def expected_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(
        set(fingerprints), reference_close_pairs(set(fingerprints), 4)
    )
    doc_fingerprints = [
        (doc_id, fingerprint) for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    by_id_desc = sorted(
        (row for row in doc_fingerprints if row[0] is not None), reverse=True
    )
    min_doc_ids = {
        member: doc_id
        for doc_id, fingerprint in by_id_desc
        for member in components[fingerprint]
    }
    return [
        (doc_id, fingerprint, min_doc_ids.get(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7, 31])
def test_pairs_within_hamming_distance_have_a_viable_chain(distance):
    ring = Ring(distance)
    rng = random.Random(distance)
    segment_masks = ring.halves[::2] | ring.halves[1::2]
    assert sum(segment_masks.tolist()) == ALL_BITS
    for _ in range(500):
        difference = np.uint64(flip_random_bits(0, distance, rng))
        chain_starts = np.flatnonzero(segment_masks & difference == 0)
        assert len(ring.linked(np.full(len(chain_starts), difference), chain_starts))


def test_chain_filter_prunes_nearly_all_false_positives():
    ring = Ring(4)
    differences = np.random.default_rng(0).integers(0, 1 << 64, 100_000, np.uint64) & ~(
        ring.halves[0] | ring.halves[1]
    )
    assert len(ring.viable(differences, np.zeros(100_000, int))) <= 1


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(4, 2048), (4, 4), (4, 1), (2, 6), (0, 2), (9, 2048)]
)
def test_bucket_splitting_preserves_connected_components(
    spark, configure, distance, bucket_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = random.Random(bucket_rows)
    centres = [rng.getrandbits(64) for _ in range(400)]
    fingerprints = {
        *centres,
        *(
            flip_random_bits(
                centre, rng.choice([distance, distance, distance + 1]), rng
            )
            for centre in centres
        ),
    }
    # These fingerprints share so many bits that the chain filter cannot separate them.
    fingerprints |= {
        flip_random_bits(centres[0], 7, rng, range(40, 58)) for _ in range(30)
    }
    fingerprints = set(map(signed, fingerprints))
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    ).coalesce(2)
    edges = find_spanning_edges(fingerprints_df, distance, bucket_rows).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_close_pairs(fingerprints, distance)
    )


def test_groups_match_brute_force(spark):
    rows = make_corpus()
    expected = expected_groups(rows)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 20
    assert collect_sorted(
        find_near_duplicate_groups(make_texts_df(spark, rows))
    ) == collect_sorted(expected)


def test_deduplication_keeps_one_complete_row_per_group(spark, without_broadcasts):
    base_text = generate_text(0, 2000)
    rows = [
        (5, base_text),
        (4, base_text + " more"),
        (4, base_text + " more"),
        (None, base_text),
        (7, None),
        (8, " "),
        (7, generate_text(1, 30)),
    ]
    input_df = make_texts_df(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == collect_sorted(
        [(4, base_text + " more"), (7, None), (7, generate_text(1, 30))]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_texts_df(spark, [])).collect() == []
