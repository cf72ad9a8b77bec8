"""Top-k, row number and rank operators that never sort a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthscope.operators.joins import skew_join
from hearthscope.sources.workspace import materialize, materialize_as_table

# Groups with more rows than this are ranked across range partitions instead of in a single task.
LARGE_GROUP_ROWS = 50_000


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: Column | str,
    key: str,
    k: int | None,
) -> DataFrame:
    """Return each group's top `k` rows by measure, ranked in `place`. Ties break by ascending key, nulls first."""
    return _rank_and_limit(
        df, group_cols, [F.desc_nulls_last(measure), F.asc_nulls_first(key)], k
    )


def top_k_by_key(
    df: DataFrame, group_cols: Sequence[str], key: str, k: int | None
) -> DataFrame:
    """Return each group's first `k` rows by ascending key, nulls first, ranked in `place`."""
    return _rank_and_limit(df, group_cols, [F.asc_nulls_first(key)], k)


def _rank_and_limit(
    df: DataFrame, group_cols: Sequence[str], order_by: list[Column], k: int | None
) -> DataFrame:
    # Spark also applies the row number filter before the shuffle, so each task shuffles at most k rows per group.
    ranked = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked if k is None else ranked.filter(F.col("place") <= k)


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add each group's cumulative sum of `amount`, for groups of any size. `order_by` must have no ties in a group.

    Rows are range-partitioned and each partition computes a local running total. A group that spans partitions then
    adds its total from the preceding partitions as an offset.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    partitioned = materialize(partitioned)
    partition_keys = ["_slice", *group_cols]
    # This window processes only one subtotal per partition of a group, not the individual rows.
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(F.sum(amount).alias("_subtotal"))
        .select(
            *partition_keys, F.sum("_subtotal").over(offset_window).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    local_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Only one group can cross each partition boundary, so `offsets` has at most one row per partition.
    return partitioned.join(F.broadcast(offsets), partition_keys, "left").select(
        *df.columns,
        (F.sum(amount).over(local_window) + F.coalesce("_carried", F.lit(0))).alias(
            output_col
        ),
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. Groups may be of any size, but their keys must not be null."""
    return with_running_total(df, group_cols, order_by, F.lit(1), output_col)


def rank_items(
    df: DataFrame,
    group_col: str,
    item_col: str,
    measure: str,
    output_col: str,
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Add each item's dense rank within its group, ordered by measure descending (nulls last), then by item.

    An item may have several rows, all with the same measure. Group sizes are checked first: small groups use a single
    window, and only large ones incur the cost of range partitioning. `df` is read more than once.
    """
    order_by = [F.desc_nulls_last(measure), F.col(item_col)]
    window_rank = (
        F.dense_rank()
        .over(Window.partitionBy(group_col).orderBy(*order_by))
        .cast("long")
    )
    large_groups = materialize_as_table(
        df.groupBy(group_col)
        .count()
        .filter(F.col("count") > large_group_rows)
        .select(group_col)
    )
    if large_groups.isEmpty():
        return df.withColumn(output_col, window_rank)
    small_df, large_df = (
        skew_join(df, large_groups, group_col, how)
        for how in ("left_anti", "left_semi")
    )
    ranks = with_row_number(
        large_df.select(group_col, item_col, measure).distinct(),
        [group_col],
        order_by,
        output_col,
    ).drop(measure)
    return small_df.withColumn(output_col, window_rank).unionByName(
        skew_join(large_df, ranks, [group_col, item_col])
    )


def rank_descending(df: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Add a global descending rank (with gaps) by non-null measure. Ties are pre-aggregated, as there may be many."""
    value_counts = df.groupBy(measure).agg(F.count("*").alias("_ties"))
    value_counts = with_running_total(
        value_counts, [], [F.desc(measure)], F.col("_ties"), "_at_or_above"
    )
    ranks = value_counts.select(
        measure, (F.col("_at_or_above") - F.col("_ties") + 1).alias(output_col)
    )
    return skew_join(df, ranks, measure).select(*df.columns, output_col)
