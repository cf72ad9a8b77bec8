"""Train each model on the raw sources in `data_dir` and return its scores.

The model and its holdout metrics are saved to `output`, which must be a new path. It defaults to a new workspace folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscope.learning import devices, features, households
from hearthscope.plans.market import Market
from hearthscope.segments.assignment import diff_assignments, segment_households
from hearthscope.segments.members import supersede_bands, select_valid_bands
from hearthscope.settings import DEFAULTS, Settings
from hearthscope.sources.schemas import AGES
from hearthscope.sources.workspace import new_run_folder


def learn_age_bands(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Predict an age band for every device with app usage, so those with no upstream prediction can be segmented."""
    market = Market.open(spark, data_dir, settings)
    declared_bands = select_valid_bands(
        market.sources.read(AGES, settings.country), "label"
    )
    device_features = features.union_features(
        features.build_app_features(market.apps),
        features.build_handset_features(market.telco, settings.as_of),
    )
    return devices.predict_age_bands(
        market.apps,
        declared_bands,
        device_features,
        output or new_run_folder(spark, "age-model"),
    )


def extend_segments_with_learned_ages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Return the segment membership changes from imputing missing age bands with high-confidence predictions."""
    market = Market.open(spark, data_dir, settings)
    confident_predictions = learn_age_bands(spark, data_dir, settings).filter(
        F.col("confidence") >= min_confidence
    )
    predicted_bands = confident_predictions.select(
        "ifa", F.col("predicted_band").alias("age_band")
    )
    bands = supersede_bands(predicted_bands, market.bands.select("ifa", "age_band"))
    return diff_assignments(
        market.segments, segment_households(market.households, bands, settings.rules)
    )


def learn_affluence_scores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Predict an affluence score for every segmented device, since role assignment requires a score."""
    market = Market.open(spark, data_dir, settings).keep("segments")
    output = output or new_run_folder(spark, "affluence-model")
    return devices.predict_affluence(
        market.segments,
        market.latest_affluence,
        _build_non_affluence_features(market),
        output,
    )


def learn_carrier_churn(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Predict each device's risk of switching its primary mobile carrier in the month after the last telco month."""
    market = Market.open(spark, data_dir, settings)
    output = output or new_run_folder(spark, "churn-model")
    return devices.predict_churn(
        market.connection_history, market.members, max(settings.telco_months), output
    )


def learn_home_wifi(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Predict each segmented household's home Wi-Fi probability instead of assuming unobserved households have it."""
    market = Market.open(spark, data_dir, settings).keep("segments")
    device_features = features.union_features(
        features.build_app_features(market.apps),
        features.build_age_band_features(market.bands),
        features.build_affluence_features(market.latest_affluence),
    )
    household_features = features.build_household_features(
        market.segments, device_features
    )
    return households.predict_wifi(
        market.wifi, household_features, output or new_run_folder(spark, "wifi-model")
    )


def learn_lookalike_households(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Score each segmented household's similarity to households with an `ultra_high` affluence decision maker."""
    market = Market.open(spark, data_dir, settings).keep("segments")
    household_features = features.build_household_features(
        market.segments, _build_non_affluence_features(market)
    )
    output = output or new_run_folder(spark, "lookalike-model")
    return households.score_lookalikes(
        market.segments, market.decision_makers, household_features, output
    )


def learn_usage_clusters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Assign eligible households to seven app usage clusters, a behavioural counterpart to the life-stage segments."""
    market = Market.open(spark, data_dir, settings)
    usage = households.aggregate_household_usage(market.members, market.categories_used)
    return households.cluster_by_usage(
        usage, output or new_run_folder(spark, "usage-clusters")
    )


def _build_non_affluence_features(market: Market) -> DataFrame:
    return features.union_features(
        features.build_app_features(market.apps),
        features.build_handset_features(market.telco, market.settings.as_of),
        features.build_network_features(market.connections),
        features.build_age_band_features(market.bands),
    )
