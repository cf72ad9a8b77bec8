"""Association rule mining for dense baskets, with one or two items per antecedent.

FP-growth can't limit itemset length, and dense baskets have exponentially many long itemsets. Exploding each basket
into triples would multiply the row count by hundreds. Instead, each task encodes a batch of baskets as a binary matrix
and computes pair and triple counts by matrix multiplication, so only partial counts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.values import string_array_literal
from hearthscope.sources.workspace import materialize


def association_rules(
    basket_items: DataFrame, min_support: Fraction, min_confidence: Fraction
) -> DataFrame:
    """Mine rules from distinct (`basket`, `item`) rows, returning sorted `conditions`, a `consequence` and metrics."""
    basket_items = materialize(basket_items)
    n_baskets = basket_items.select("basket").distinct().count()
    is_frequent = F.col("n_baskets") >= math.ceil(min_support * n_baskets)
    supports = basket_items.groupBy("item").agg(F.count("*").alias("n_baskets"))
    # At most (mean basket size / min_support) items can be frequent, which bounds this list and every basket.
    frequent_items = [row.item for row in supports.filter(is_frequent).collect()]
    frequent_rows = basket_items.filter(
        F.array_contains(string_array_literal(frequent_items), F.col("item"))
    )
    baskets = frequent_rows.groupBy("basket").agg(F.collect_list("item").alias("items"))
    itemsets = materialize(count_itemsets(baskets, frequent_items).filter(is_frequent))

    rules = itemsets.filter(F.array_size("items") > 1).select(
        "*", F.explode("items").alias("consequence")
    )
    rules = rules.withColumn(
        "conditions", F.array_remove("items", F.col("consequence"))
    )
    singletons = itemsets.filter(F.array_size("items") == 1).select(
        F.get("items", 0), "n_baskets"
    )
    confidence = F.col("n_baskets") / F.col("n_conditions")
    return (
        rules.join(itemsets.toDF("conditions", "n_conditions"), "conditions")
        .join(singletons.toDF("consequence", "n_consequence"), "consequence")
        .filter(
            F.col("n_baskets") * min_confidence.denominator
            >= F.col("n_conditions") * min_confidence.numerator
        )
        .select(
            "conditions",
            "consequence",
            "n_baskets",
            confidence.alias("confidence"),
            (confidence * n_baskets / F.col("n_consequence")).alias("lift"),
        )
    )


def count_itemsets(baskets: DataFrame, candidate_items: Sequence[str]) -> DataFrame:
    """Return each sorted itemset of up to three candidate items that occurs in a basket, with its `n_baskets`."""
    vocabulary = sorted(candidate_items)
    index_cols = ["first", "second", "third"]

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_lists = batch.column(0)
            codes = pc.index_in(
                item_lists.flatten(), pa.array(vocabulary, pa.string())
            ).fill_null(len(vocabulary))
            incidence = np.zeros((len(item_lists), len(vocabulary) + 1), dtype=bool)
            incidence[
                item_lists.value_parent_indices().to_numpy(), codes.to_numpy()
            ] = True
            for first in range(len(vocabulary)):
                # For baskets with `first`: (0, 0) counts the item, row 0 its pairs and the upper triangle its triples.
                submatrix = incidence[
                    incidence[:, first], first : len(vocabulary)
                ].astype(np.float64)
                counts = np.triu(submatrix.T @ submatrix, 1).astype(np.int64)
                counts[0, 0] = len(submatrix)
                second, third = np.nonzero(counts)
                columns = [
                    np.full(len(second), first),
                    first + second,
                    first + third,
                    counts[second, third],
                ]
                yield pa.record_batch(columns, names=[*index_cols, "n_baskets"])

    itemset = F.array_distinct(
        F.array(
            *(
                F.get(string_array_literal(vocabulary), F.col(index_col).cast("int"))
                for index_col in index_cols
            )
        )
    )
    return (
        baskets.select("items")
        .mapInArrow(
            compute_partial_counts,
            "first long, second long, third long, n_baskets long",
        )
        .groupBy(*index_cols)
        .agg(F.sum("n_baskets").alias("n_baskets"))
        .select(itemset.alias("items"), "n_baskets")
    )
