"""Test source mixing against targets computed by hand or by iteratively redistributing the budget."""

import math
import random
from collections import Counter, defaultdict

import pytest

from hearthscope.llm.mixing import Mix, assign_copies, mix_documents
from tests.llm.corpora import documents, collect_sorted

MIX = Mix((5, 2, 1), budget=1.5, max_copies=2)
# In code point order, which differs from UTF-16 order for the last two strings.
SOURCES = ["", "Z", "a", "hot", "é", "～", "😀", None]


def make_corpus():
    rng = random.Random(0)
    rows = [
        (
            n,
            "w\u00a0w\t" * int(rng.lognormvariate(3, 1)),
            None,
            rng.choice([*SOURCES, *["hot"] * 3, "Z"]),
        )
        for n in range(1500)
    ]
    return [
        *rows,
        rows[1],
        (None, "no id", None, "a"),
        (2000, None, None, "blank"),
        (2001, "w " * 15_000, None, "a"),
    ]


def compute_expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while capped := [
        name
        for name in weights
        if budget * weights[name] / sum(weights.values()) > 2 * sizes[name]
    ]:
        for name in capped:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]
    return targets | {
        name: budget * weight / sum(weights.values())
        for name, weight in weights.items()
    }


@pytest.fixture(scope="module")
def assigned(spark):
    return assign_copies(documents(spark, make_corpus()), MIX).collect()


@pytest.fixture(scope="module")
def by_source(assigned):
    groups = defaultdict(list)
    for row in assigned:
        groups[row.source].append(row)
    return groups


def test_sizes_and_targets_respect_weights_and_max_copies(assigned):
    sizes = Counter()
    for _, text, _, source in make_corpus():
        sizes[source] += len((text or "").encode().split())
    targets = compute_expected_targets(sizes)
    assert len(assigned) == len(make_corpus())
    for row in assigned:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source], rel=1e-12),
        )


def test_rates_use_one_exponential_tilt_per_source_and_meet_target(by_source):
    signs = set()
    for rows in by_source.values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-5, abs=0.5
        )
        tilts = [math.log(row.rate) / row.size for row in rows if 1e-200 < row.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        signs |= {tilt > 0 for tilt in tilts}
    assert signs == {True, False}


def test_copies_are_rounded_rates_and_approximate_target(by_source):
    for rows in by_source.values():
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in rows
        )
        abs_error = abs(sum(row.copies * row.size for row in rows) - rows[0].target)
        max_size = max(row.size for row in rows)
        assert abs_error <= (
            max_size / 2 + 1 if max_size > 10_000 else 0.005 * rows[0].target
        )


def test_mixed_rows_match_assigned_copies_regardless_of_partitioning(
    spark, assigned, configure, without_broadcasts
):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = documents(spark, make_corpus()[::-1]).repartition(5)
    mixed_df = mix_documents(df, MIX)
    assert mixed_df.columns == df.columns
    assert collect_sorted(mixed_df.select("doc_id")) == collect_sorted(
        (row.doc_id,) for row in assigned for _ in range(row.copies)
    )


def test_source_with_duplicate_rows_meets_target(spark):
    # The duplicates differ only in a column that mixing ignores.
    rows = [(7, "w " * 10, f"l{n}", "a") for n in range(300)] + [
        (None, "w " * 10, f"l{n}", None) for n in range(300)
    ]
    mix = Mix({"a": 7, None: 3})
    counts_df = (
        assign_copies(documents(spark, rows), mix).groupBy("source", "copies").count()
    )
    assert collect_sorted(counts_df) == collect_sorted(
        [("a", 1, 180), ("a", 2, 120), (None, 0, 120), (None, 1, 180)]
    )
    mixed_rows = collect_sorted(mix_documents(documents(spark, rows), mix))
    assert Counter(row[3] for row in mixed_rows) == {"a": 420, None: 180}
    assert (
        collect_sorted(mix_documents(documents(spark, rows[::-1]).repartition(5), mix))
        == mixed_rows
    )


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        (n, "w " * 10, None, source)
        for n, source in enumerate(["a"] * 10 + [None] * 10 + ["other"] * 20)
    ]
    assigned_df = assign_copies(
        documents(spark, rows), Mix({"a": 7, None: 1, "absent": 9}, max_copies=3)
    )
    assert dict(assigned_df.groupBy("source").sum("copies").collect()) == {
        "a": 30,
        None: 10,
        "other": 0,
    }


def test_assigns_no_copies_for_empty_input_or_null_text(spark):
    assert assign_copies(documents(spark, []), MIX).collect() == []
    assert collect_sorted(
        assign_copies(documents(spark, [(1, None, None, None)]), MIX)
    ) == [(1, None, 0, 0, 0.0, 0.0, 0)]


@pytest.mark.parametrize(
    "options",
    [{"weights": ()}, {"weights": (1, -1)}, {"budget": math.nan}, {"max_copies": 0}],
)
def test_rejects_invalid_mix_options(options):
    with pytest.raises(ValueError):
        Mix(**{"weights": (1,), **options})
