"""Tests comparing the generic operators with brute-force implementations across multiple partitions."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hearthscope.operators import components
from hearthscope.operators.itemsets import count_itemsets
from hearthscope.operators.ranking import with_row_number, rank_descending, rank_items
from hearthscope.operators.similarity import find_similar_sets
from tests.comparing import assert_rows_equal
from tests.tables import make_df


@pytest.fixture
def several_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def scores(spark):
    """Return a skewed DataFrame with one dominant group and tied or null scores."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["m"] * 20 + list("abcxyz")),
            f"i{n}",
            rng.choice([None, 1.0, 2.0, 3.5]),
        )
        for n in range(600)
    ]
    return make_df(spark, "home string, item string, score double", rows)


def test_row_numbers_are_consecutive_across_partitions(scores, several_partitions):
    order_by = [F.desc_nulls_last("score"), F.col("item")]
    expected = scores.withColumn(
        "n", F.row_number().over(Window.partitionBy("home").orderBy(*order_by))
    )
    assert_rows_equal(
        with_row_number(scores, ["home"], order_by, "n"), expected.collect()
    )


def test_rank_items_matches_dense_rank_for_large_and_small_groups(
    scores, several_partitions
):
    duplicated_df = scores.union(scores.filter("score = 2"))
    ranked = rank_items(
        duplicated_df, "home", "item", "score", "n", large_group_rows=100
    )
    window = Window.partitionBy("home").orderBy(F.desc_nulls_last("score"), "item")
    assert_rows_equal(
        ranked, duplicated_df.withColumn("n", F.dense_rank().over(window)).collect()
    )


def test_tied_values_get_same_rank(spark, several_partitions):
    values = [0] * 200 + [n // 3 for n in range(300)]
    ranked = rank_descending(
        make_df(spark, "value int", [(value,) for value in values]), "value", "place"
    )
    assert_rows_equal(
        ranked,
        [(value, 1 + sum(other > value for other in values)) for value in values],
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(1, 2), Fraction(1)])
def test_similarity_join_finds_all_pairs_meeting_threshold(spark, threshold):
    rng = random.Random(5)
    sets = {
        f"s{n:03d}": {int(40 * rng.random() ** 3) for _ in range(rng.randint(1, 9))}
        for n in range(250)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]
    items_df = make_df(
        spark,
        "set string, item int",
        [(name, item) for name in sets for item in sets[name]],
    )
    assert expected
    assert_rows_equal(find_similar_sets(items_df, threshold), expected)


def test_similarity_join_avoids_candidate_explosion_on_common_item(spark):
    # A self-join on the item common to every set would generate five billion candidate pairs.
    items_df = spark.range(100_000).select(
        F.col("id").alias("set"), F.explode(F.array("id", F.lit(-1))).alias("item")
    )
    assert find_similar_sets(items_df, Fraction(1, 2)).isEmpty()


def test_connected_components_on_chain_star_and_random_graphs(spark, monkeypatch):
    rng = random.Random(7)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:]))
    edges += [(1999, leaf) for leaf in range(1000, 1200)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ] + [(5000, 5000)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    materialize_calls = []
    materialize = components.materialize_as_table
    monkeypatch.setattr(
        components,
        "materialize_as_table",
        lambda df: materialize_calls.append(df) or materialize(df),
    )
    result = components.connected_components(make_df(spark, "a int, b int", edges))
    assert_rows_equal(
        result,
        [
            (node, min(nodes))
            for node, nodes in component_by_node.items()
            if node != min(nodes)
        ],
    )
    assert len(materialize_calls) <= 12


def test_itemset_counts_are_summed_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    rng = random.Random(9)
    vocab = ["é", "", *"abcdefg"]
    baskets = [rng.sample(vocab, rng.randint(0, 7)) for _ in range(120)]
    expected = Counter(
        items
        for basket in baskets
        for n in (1, 2, 3)
        for items in combinations(sorted(basket), n)
    )
    df = make_df(
        spark,
        "items array<string>",
        [([*basket, "not counted"],) for basket in baskets],
    ).repartition(2)
    assert_rows_equal(
        count_itemsets(df, [*vocab, "unsold"]),
        [(list(items), count) for items, count in expected.items()],
    )
