"""Device-level models for age band, affluence score and carrier churn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthscope.enrichment.sims import aggregate_carrier_volumes
from hearthscope.functions.ordering import first_by, desc_sort_key
from hearthscope.functions.periods import month_index, shift_month
from hearthscope.functions.values import is_addressable
from hearthscope.learning.features import (
    categorical_feature,
    explode_features,
    build_home_features,
    numeric_feature,
    union_features,
)
from hearthscope.learning.training import (
    Classification,
    Regression,
    StoredModel,
    is_held_out,
)
from hearthscope.operators.joins import skew_join
from hearthscope.segments.members import addressable_members, build_device_band_masks
from hearthscope.segments.rules import AGE_BANDS
from hearthscope.sources.workspace import materialize

AGE_TASK = Classification(len(AGE_BANDS))
# Affluence scores range from about 1 to 100.
AFFLUENCE_TASK = Regression(fallback=50.0)
CHURN_TASK = Classification()

DEVICE_MONTH = ["ifa", "data_month"]


def predict_age_bands(
    devices: DataFrame, declared_bands: DataFrame, features: DataFrame, output: str
) -> DataFrame:
    """Predict an age band for each addressable `ifa` in `devices`, training on those with exactly one declared band."""
    single_band = build_device_band_masks(declared_bands).filter(
        F.bit_count("band_mask") == 1
    )
    # With a single bit set, bit_count(mask - 1) gives that bit's position, which is the band index.
    labels = single_band.select(
        "ifa", F.bit_count(F.col("band_mask") - 1).alias("label")
    )
    examples = (
        devices.filter(is_addressable())
        .select("ifa")
        .distinct()
        .join(labels, "ifa", "left")
    )
    examples = examples.withColumn(
        "held_out", F.col("label").isNotNull() & is_held_out("ifa", "age")
    )
    predictions = StoredModel(devices.sparkSession, output, AGE_TASK).learn(
        examples, features, ["ifa"]
    )
    bands = F.lit(list(AGE_BANDS))
    return predictions.select(
        "ifa",
        F.get(bands, F.col("label").cast("int")).alias("known_band"),
        "held_out",
        F.get(bands, F.col("prediction").cast("int")).alias("predicted_band"),
        F.array_max("probabilities").alias("confidence"),
    )


def predict_affluence(
    segments: DataFrame, latest_affluence: DataFrame, features: DataFrame, output: str
) -> DataFrame:
    """Predict the affluence score of each addressable segmented device from device and household features.

    Housemate scores are also a feature. The device's own score and held-out scores are excluded to avoid label leakage.
    """
    members = materialize(addressable_members(segments))
    examples = materialize(
        members.select("ifa")
        .distinct()
        .join(
            latest_affluence.select("ifa", F.col("final_score").alias("label")),
            "ifa",
            "left",
        )
        .withColumn(
            "held_out", F.col("label").isNotNull() & is_held_out("ifa", "affluence")
        )
    )
    train_df = examples.filter(~F.col("held_out"))
    all_features = union_features(
        features,
        build_home_features(segments, "ifa"),
        _compute_housemate_scores(members, train_df),
    )
    predictions = StoredModel(segments.sparkSession, output, AFFLUENCE_TASK).learn(
        examples, all_features, ["ifa"]
    )
    # Linear predictions are unbounded, so clip them to the range of the training labels.
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    clipped_score = F.least(
        F.greatest("prediction", F.lit(min_label)), F.lit(max_label)
    )
    return predictions.select(
        "ifa",
        F.col("label").alias("known_score"),
        "held_out",
        clipped_score.alias("predicted_score"),
    )


def _compute_housemate_scores(members: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute each device's leave-one-out mean `label` by subtracting its contribution from its households' totals."""
    member_scores = skew_join(members, scores, "ifa", "left")
    household_totals = member_scores.groupBy("household_id").agg(
        F.sum("label").alias("total"), F.count("label").alias("n_scores")
    )
    housemate_mean = F.try_divide(
        F.sum(F.col("total") - F.coalesce("label", F.lit(0.0))),
        F.sum(F.col("n_scores") - F.col("label").isNotNull().cast("long")),
    )
    device_means = (
        skew_join(member_scores, household_totals, "household_id")
        .groupBy("ifa")
        .agg(housemate_mean.alias("mean"))
        .dropna()
    )
    return explode_features(
        device_means,
        ["ifa"],
        numeric_feature("housemate_score", F.col("mean")),
        numeric_feature("has_housemate_score", F.lit(1)),
    )


def predict_churn(
    connections: DataFrame, members: DataFrame, month: str, output: str
) -> DataFrame:
    """Predict the probability that each device switches its primary carrier in the month after `month`.

    The model trains on switches up to `month`. The following month, if available, is used only for evaluation.
    """
    volumes = aggregate_carrier_volumes(
        connections.filter(F.col("data_month") <= shift_month(month, 1))
    ).repartition("ifa")
    device_window = Window.partitionBy("ifa").orderBy(month_index("data_month"))

    def carrier_differs_at(month_offset: int) -> Column:
        return (
            F.first("carrier").over(
                device_window.rangeBetween(month_offset, month_offset)
            )
            != F.col("carrier")
        ).cast("int")

    history = materialize(
        volumes.groupBy(*DEVICE_MONTH)
        .agg(
            first_by("carrier", desc_sort_key("sum_brq"), F.col("carrier")).alias(
                "carrier"
            ),
            F.count("*").alias("n_carriers"),
            F.max("sum_brq").alias("main_brq"),
            F.sum(F.abs("sum_brq")).alias("all_brq"),
        )
        .withColumns(
            {"just_switched": carrier_differs_at(-1), "label": carrier_differs_at(1)}
        )
        .filter(F.col("data_month") <= month)
    )
    device_features = explode_features(
        history,
        DEVICE_MONTH,
        categorical_feature("carrier", "carrier"),
        categorical_feature("just_switched", "just_switched"),
        numeric_feature("has_other_carrier", F.col("n_carriers") > 1),
        numeric_feature("share_elsewhere", 1 - F.try_divide("main_brq", "all_brq")),
        numeric_feature("volume", F.log1p("main_brq")),
    )
    examples = history.select(
        *DEVICE_MONTH,
        "carrier",
        "label",
        (F.col("data_month") == month).alias("held_out"),
    )
    all_features = union_features(
        device_features,
        _compute_housemate_carrier_share(addressable_members(members), history),
    )
    predictions = StoredModel(members.sparkSession, output, CHURN_TASK).learn(
        examples, all_features, DEVICE_MONTH
    )
    return predictions.filter("held_out").select(
        "ifa",
        "carrier",
        F.col("label").cast("int").alias("switched"),
        F.col("probabilities")[1].alias("switch_probability"),
    )


def _compute_housemate_carrier_share(
    members: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute the fraction of each device's housemates that use the same carrier in the same month."""
    household_month_key = ["household_id", "data_month"]
    member_carriers = materialize(
        skew_join(members, history.select(*DEVICE_MONTH, "carrier"), "ifa")
    )
    counts = member_carriers.groupBy(*household_month_key, "carrier").agg(
        F.count("*").alias("n_same")
    )
    counts = counts.withColumn(
        "n_all", F.sum("n_same").over(Window.partitionBy(*household_month_key))
    )
    device_shares = (
        skew_join(
            member_carriers,
            counts.filter(F.col("n_all") > 1),
            [*household_month_key, "carrier"],
        )
        .groupBy(*DEVICE_MONTH)
        .agg((F.sum(F.col("n_same") - 1) / F.sum(F.col("n_all") - 1)).alias("share"))
    )
    return explode_features(
        device_shares,
        DEVICE_MONTH,
        numeric_feature("housemates_on_carrier", F.col("share")),
        numeric_feature("has_housemates", F.lit(1)),
    )
