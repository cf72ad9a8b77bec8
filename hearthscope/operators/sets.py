"""Aggregate per distinct set of values instead of per owner, for low-cardinality values such as segments or carriers.

Set size is bounded by the column's cardinality, regardless of how many rows an owner has, and there are far fewer
distinct sets than owners. Never use high-cardinality values such as ids as items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.values import row_digest


def count_identical_sets(
    df: DataFrame,
    owner_cols: Sequence[str],
    item_col: Column | str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return each distinct sorted set of non-null `items` and `n_owners`, the count of owners with exactly that set."""
    sets = df.groupBy(*within, *owner_cols).agg(
        F.sort_array(F.collect_set(item_col)).alias("items")
    )
    return sets.groupBy(*within, "items").agg(F.count("*").alias("n_owners"))


def count_shared_owners(
    df: DataFrame, owner_cols: Sequence[str], item_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Count owners of both items as `n_owners`, for each pair `item_a <= item_b`. Self-pairs give per-item counts."""
    sets = count_identical_sets(df, owner_cols, item_col, within).select(
        "*", F.posexplode("items").alias("position", "item_a")
    )
    remaining_items = F.slice("items", F.col("position") + 1, F.array_size("items"))
    return (
        sets.select(
            *within, "item_a", F.explode(remaining_items).alias("item_b"), "n_owners"
        )
        .groupBy(*within, "item_a", "item_b")
        .agg(F.sum("n_owners").alias("n_owners"))
    )


def distinct_count_cube(
    df: DataFrame, dimensions: Sequence[str], owner_col: str, output_col: str
) -> DataFrame:
    """Compute the exact distinct owner count for every cell of a cube. `rolled_up` is the cell's grouping id.

    A standard cube shuffles each owner once per grouping set. Owners with the same dimension combinations fall in the
    same cells, so they are pre-aggregated before the cube is computed.
    """
    sets = count_identical_sets(df, [owner_col], F.struct(*dimensions))
    combinations = sets.select(
        row_digest(["items"]).alias("set_id"), "n_owners", F.inline("items")
    )
    grouping_sets = [
        [dimension for bit, dimension in enumerate(dimensions) if mask >> bit & 1]
        + ["set_id"]
        for mask in range(2 ** len(dimensions))
    ]
    cells = combinations.groupingSets(grouping_sets, "set_id", *dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.max("n_owners").alias("n_owners"),
    )
    return cells.groupBy("rolled_up", *dimensions).agg(
        F.sum("n_owners").alias(output_col)
    )
