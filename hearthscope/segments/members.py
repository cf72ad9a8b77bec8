"""Eligible households, their member devices, and those devices' age bands."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.values import is_addressable
from hearthscope.operators.joins import skew_join
from hearthscope.segments.rules import AGE_BANDS, MAX_SIZE, MIN_SIZE
from hearthscope.sources.schemas import SchemaError


def filter_eligible_households(
    households: DataFrame, min_size: int = MIN_SIZE, max_size: int = MAX_SIZE
) -> DataFrame:
    """Keep rows with a non-null id and `household_size` in range, regardless of the member array's length."""
    return households.filter(
        F.col("household_id").isNotNull()
        & F.col("household_size").between(min_size, max_size)
    )


def explode_members(
    households: DataFrame, members: Column | str = "household_members"
) -> DataFrame:
    """Explode the member array into one row per non-null `ifa`, keeping all household columns."""
    return households.select("*", F.explode(members).alias("ifa")).filter(
        F.col("ifa").isNotNull()
    )


def addressable_members(members: DataFrame) -> DataFrame:
    """Return distinct (`household_id`, `ifa`) pairs, excluding placeholder ids shared by unrelated devices."""
    return members.filter(is_addressable()).select("household_id", "ifa").distinct()


def select_valid_bands(ages: DataFrame, band_column: str = "prediction") -> DataFrame:
    """Select `ifa`, `age_band` and `run_date` from rows with a non-null device id and a valid age band."""
    if band_column not in ages.columns:
        raise SchemaError(f"the age rows have no column {band_column}")
    valid_ages = ages.filter(
        F.col("ifa").isNotNull() & F.col(band_column).isin(*AGE_BANDS)
    )
    return valid_ages.select("ifa", F.col(band_column).alias("age_band"), "run_date")


def supersede_bands(fallback: DataFrame, preferred: DataFrame) -> DataFrame:
    """Return all `preferred` bands, plus the `fallback` bands of devices missing from `preferred`."""
    return skew_join(
        fallback, preferred.select("ifa").distinct(), "ifa", "left_anti"
    ).unionByName(preferred)


def aggregate_band_evidence(bands: DataFrame) -> DataFrame:
    """Return the row count and latest run date for each device and age band."""
    return bands.groupBy("ifa", "age_band").agg(
        F.count("*").alias("n_rows"), F.max("run_date").alias("last_run_date")
    )


def band_mask(bands: Iterable[str]) -> int:
    """Encode a set of age bands as a bitmask, with one bit per band."""
    return sum(1 << AGE_BANDS.index(band) for band in set(bands))


def build_device_band_masks(bands: DataFrame) -> DataFrame:
    """Aggregate age bands into one `band_mask` per device, so duplicate age rows cannot cause join fan-out."""
    bit = F.coalesce(
        *(F.when(F.col("age_band") == band, band_mask([band])) for band in AGE_BANDS)
    )
    return bands.groupBy("ifa").agg(F.bit_or(bit).alias("band_mask"))


def has_any_band(bands: Iterable[str]) -> Column:
    """Check whether `band_mask` contains at least one of `bands`."""
    return F.col("band_mask").bitwiseAND(band_mask(bands)) != 0
