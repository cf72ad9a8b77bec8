"""An exact Jaccard similarity join using prefix and positional filtering (Xiao et al., WWW 2008)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscope.operators.joins import skew_join
from hearthscope.operators.ranking import rank_items
from hearthscope.sources.workspace import materialize


def find_similar_sets(set_items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs `set_a < set_b` with Jaccard similarity >= `threshold`, given distinct (`set`, `item`) rows.

    With items ordered by ascending frequency, the overlap of two sets is bounded by the length of either set's suffix
    starting at their rarest shared item. Candidate pairs are generated only from items where that bound can meet the
    threshold. A very frequent item sorts last, so it only pairs sets that are similar because of it. Sets are never
    collected into arrays, so they may be of any size. `set_items` is read several times.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"threshold must lie above 0 and at most at 1, not {threshold}"
        )

    def reaches_threshold(overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap * threshold.denominator
            >= (size + other_size - overlap) * threshold.numerator
        )

    frequencies = (
        set_items.groupBy("item")
        .agg(F.count("*").alias("frequency"))
        .filter(F.col("frequency") > 1)
    )
    sizes = set_items.groupBy("set").agg(F.count("*").alias("size"))
    shared = materialize(
        skew_join(skew_join(set_items, frequencies, "item"), sizes, "set")
    )
    ranked = rank_items(shared, "set", "item", "frequency", "remaining").select(
        "item", "set", "size", "remaining"
    )

    # Prefix filter: at best, the larger set pairs with exactly its suffix, and the smaller with a set of equal size.
    size = F.col("size")
    remaining = F.col("remaining")
    large_prefixes = ranked.filter(reaches_threshold(remaining, size, remaining)).toDF(
        "item", "large", "n_large", "large_rest"
    )
    small_prefixes = ranked.filter(reaches_threshold(remaining, size, size)).toDF(
        "item", "small", "n_small", "small_rest"
    )
    n_small = F.col("n_small")
    n_large = F.col("n_large")
    pair_cols = ["small", "large", "n_small", "n_large"]
    candidates = (
        skew_join(large_prefixes, small_prefixes, "item")
        .filter(
            (n_small < n_large)
            | ((n_small == n_large) & (F.col("small") < F.col("large")))
        )
        .filter(
            reaches_threshold(F.least("small_rest", "large_rest"), n_small, n_large)
        )
        .select(*pair_cols)
        .distinct()
    )

    small_items = skew_join(
        candidates, shared.select(F.col("set").alias("small"), "item"), "small"
    )
    intersection = skew_join(
        small_items,
        shared.select(F.col("set").alias("large"), "item"),
        ["large", "item"],
        "left_semi",
    )
    n_shared = F.col("n_shared")
    return (
        intersection.groupBy(*pair_cols)
        .agg(F.count("*").alias("n_shared"))
        .filter(reaches_threshold(n_shared, n_small, n_large))
        .select(
            F.least("small", "large").alias("set_a"),
            F.greatest("small", "large").alias("set_b"),
            n_shared,
            (n_shared / (n_small + n_large - n_shared)).alias("jaccard"),
        )
    )
