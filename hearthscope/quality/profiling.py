"""Data quality profiling of the sources: per-delivery metrics, coverage, prediction accuracy and ID retention."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthscope.functions.periods import month_index
from hearthscope.functions.values import (
    OPT_OUT_ID,
    finite_or_null,
    is_addressable,
    is_blank,
    is_empty_list,
    row_digest,
    share_within_group,
    total,
)
from hearthscope.segments.rules import AGE_BANDS
from hearthscope.sources.schemas import AFFLUENCE, AGES, APPS, TELCO, Source

DEVICE_SOURCES = (AGES, TELCO, AFFLUENCE, APPS)

# A row is late if it arrives more than this long after its delivery's first row.
LATE_AFTER_HOURS = 72


def has_bad_value(source: Source) -> Column:
    """Return a condition that is true when the source's main value column is missing or invalid."""
    validity_checks = {
        AGES.name: F.col("prediction").isin(*AGE_BANDS),
        TELCO.name: ~is_empty_list("status_quintuples"),
        AFFLUENCE.name: finite_or_null("final_score").isNotNull(),
        APPS.name: F.col("brq_count") >= 0,
    }
    return ~F.coalesce(validity_checks[source.name], F.lit(False))


def profile_deliveries(df: DataFrame, source: Source) -> DataFrame:
    """Count a source's rows, devices, missing IDs, duplicates, late rows and invalid values per country and period."""
    delivery_keys = ["country", source.period]
    arrival_micros = F.unix_micros("loaded_at")
    # Safe to broadcast: there is only one row per country and period.
    first_arrivals = F.broadcast(
        df.groupBy(*delivery_keys).agg(F.min(arrival_micros).alias("first_arrival"))
    )
    is_late = (
        arrival_micros - F.col("first_arrival") > LATE_AFTER_HOURS * 3600 * 1_000_000
    )
    # Hash the remaining columns to avoid shuffling arrays and long strings.
    content_hash = row_digest(
        [
            name
            for name in df.columns
            if name not in (*delivery_keys, "ifa", "loaded_at")
        ]
    )
    distinct_rows = (
        df.join(first_arrivals, delivery_keys)
        .groupBy(
            *delivery_keys,
            "ifa",
            has_bad_value(source).alias("is_bad"),
            content_hash.alias("content"),
        )
        .agg(F.count("*").alias("copies"), F.count_if(is_late).alias("late_copies"))
    )

    def count_rows_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("copies")))

    return distinct_rows.groupBy(
        F.lit(source.name).alias("source_name"),
        "country",
        F.col(source.period).alias("data_period"),
    ).agg(
        F.sum("copies").alias("n_rows"),
        count_rows_where(is_blank("ifa")).alias("n_missing_id"),
        count_rows_where(F.col("ifa") == OPT_OUT_ID).alias("n_zero_id"),
        F.count_distinct(F.when(is_addressable(), F.col("ifa"))).alias("n_devices"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
        F.sum("late_copies").alias("n_late"),
        count_rows_where(F.col("is_bad")).alias("n_bad_value"),
    )


def source_coverage(
    segment_devices: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each segment's devices: in total, present in each source (`n_with_<name>`), and present in all sources."""
    tagged_dfs = [
        df.select("ifa", F.lit(1 << bit).alias("source"))
        for bit, df in enumerate(sources.values())
    ]
    source_masks = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("ifa")
        .agg(F.bit_or("source").alias("known_to"))
    )
    return (
        segment_devices.join(source_masks, "ifa", "left")
        .groupBy("segment")
        .agg(
            F.count("*").alias("n_devices"),
            *(
                F.count_if(F.bit_get("known_to", F.lit(bit)) == 1).alias(f"n_with_{n}")
                for bit, n in enumerate(sources)
            ),
            F.count_if(F.bit_count("known_to") == len(sources)).alias("n_with_all"),
        )
    )


def compute_age_confusion(ages: DataFrame) -> DataFrame:
    """Compute the confusion matrix of declared vs. predicted age bands per model run, with row and column shares."""
    run_keys = ["country", "run_date"]
    return (
        ages.filter(
            is_addressable()
            & F.col("prediction").isin(*AGE_BANDS)
            & F.col("label").isin(*AGE_BANDS)
        )
        .groupBy(
            *run_keys,
            F.col("label").alias("declared_band"),
            F.col("prediction").alias("predicted_band"),
        )
        .agg(F.count_distinct("ifa").alias("n_devices"))
        .select(
            "*",
            share_within_group("n_devices", *run_keys, "declared_band").alias(
                "share_of_declared"
            ),
            share_within_group("n_devices", *run_keys, "predicted_band").alias(
                "share_of_predicted"
            ),
        )
    )


def compute_id_retention(monthly_sources: Sequence[DataFrame]) -> DataFrame:
    """Compute monthly device ID retention by first-seen month. A device is retained if it appears in any source."""
    device_months = reduce(
        DataFrame.union, (df.select("ifa", "data_month") for df in monthly_sources)
    )
    cohort_size = F.max("n_devices").over(Window.partitionBy("first_month"))
    return (
        device_months.filter(is_addressable())
        .groupBy("ifa")
        .agg(F.collect_set("data_month").alias("months"))
        .select(
            F.array_min("months").alias("first_month"),
            F.explode("months").alias("data_month"),
        )
        .groupBy("first_month", "data_month")
        .agg(F.count("*").alias("n_devices"))
        .select(
            "first_month",
            "data_month",
            (month_index("data_month") - month_index("first_month")).alias(
                "months_later"
            ),
            "n_devices",
            (F.col("n_devices") / cohort_size).alias("retention"),
        )
    )
