"""A join that keeps tasks balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have hot keys, to `lookup_df`, which has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly from a shuffle and
    no downstream operator relies on their partitioning. An aggregation on the join key, before or after the join,
    silently disables this. Also joining on a hash of the key forces dedicated shuffles, so the optimization always
    applies. Spark still broadcasts `lookup_df` if it is small enough.

    Each join key must have the same type on both sides, except that integer types may differ in width.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    key_hash = F.xxhash64(
        *(_align_join_key(key, left_types[key], right_types[key]) for key in keys)
    ).alias("_route")
    return (
        df.select("*", key_hash)
        .join(lookup_df.select("*", key_hash), ["_route", *keys], how)
        .drop("_route")
    )


def _align_join_key(key: str, left_type: str, right_type: str) -> Column:
    if left_type == right_type or "void" in (left_type, right_type):
        return F.col(key)
    if {left_type, right_type} <= {"tinyint", "smallint", "int", "bigint"}:
        return F.col(key).cast("long")
    raise TypeError(
        f"the join key {key} is {left_type} on one side and {right_type} on the other"
    )
