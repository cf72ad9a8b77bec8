"""Household-level models for home Wi-Fi prediction, premium audience lookalike scoring and usage clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.learning.training import (
    Classification,
    StoredModel,
    index_features,
    is_held_out,
    with_vectors,
)
from hearthscope.operators.joins import skew_join
from hearthscope.segments.members import addressable_members
from hearthscope.sources.stored import StoredTable
from hearthscope.sources.workspace import materialize, materialize_as_table

BINARY_TASK = Classification()
HOUSEHOLD_KEY = ["household_id"]


def predict_wifi(wifi: DataFrame, features: DataFrame, output: str) -> DataFrame:
    """Predict the probability that each household has home Wi-Fi, training on observed households.

    `features` must not be derived from telco data, which is missing for unobserved households.
    """
    examples = wifi.select(
        "household_id",
        F.when(F.col("observed"), F.col("has_wifi")).alias("label"),
        (F.col("observed") & is_held_out("household_id", "wifi")).alias("held_out"),
    )
    predictions = StoredModel(wifi.sparkSession, output, BINARY_TASK).learn(
        examples, features, HOUSEHOLD_KEY
    )
    return predictions.select(
        "household_id",
        F.col("label").cast("int").alias("known_wifi"),
        "held_out",
        F.col("probabilities")[1].alias("wifi_probability"),
    )


def score_lookalikes(
    segments: DataFrame,
    decision_makers: DataFrame,
    features: DataFrame,
    output: str,
    seed_class: str = "ultra_high",
) -> DataFrame:
    """Score each segmented household's similarity to the seed households, whose decision maker is in `seed_class`."""
    households = (
        segments.select("household_id")
        .distinct()
        .join(decision_makers, "household_id", "left")
    )
    examples = households.select(
        "household_id",
        F.col("final_affluence").eqNullSafe(seed_class).alias("label"),
        is_held_out("household_id", "lookalike").alias("held_out"),
    )
    predictions = StoredModel(segments.sparkSession, output, BINARY_TASK).learn(
        examples, features, HOUSEHOLD_KEY
    )
    return predictions.select(
        "household_id",
        (F.col("label") == 1).alias("is_seed"),
        "held_out",
        F.col("probabilities")[1].alias("lookalike_score"),
    )


def aggregate_household_usage(
    members: DataFrame, categories_used: DataFrame
) -> DataFrame:
    """Sum app row counts (`n_rows`) by household and category over distinct addressable devices."""
    usage = skew_join(addressable_members(members), categories_used, "ifa")
    return usage.groupBy("household_id", "app_l1_name").agg(
        F.sum("n_rows").alias("n_rows")
    )


def cluster_by_usage(
    usage: DataFrame, output: str, n_clusters: int = 7, seed: int = 0
) -> DataFrame:
    """Cluster households by usage share per category with k-means. `distance` is measured to the cluster centroid.

    Each cluster's size and mean share per category are written to `output`.
    """
    usage = materialize(usage)
    share = F.col("n_rows") / F.col("n_app_rows")
    household_totals = usage.groupBy("household_id").agg(
        F.sum("n_rows").alias("n_app_rows")
    )
    features = skew_join(usage, household_totals, HOUSEHOLD_KEY).withColumns(
        {"feature": F.col("app_l1_name"), "value": share}
    )
    feature_index = materialize_as_table(
        index_features(usage.select(F.col("app_l1_name").alias("feature")))
    )
    assignments = _run_kmeans(
        with_vectors(household_totals, features, HOUSEHOLD_KEY, feature_index),
        n_clusters,
        seed,
    )

    shares = materialize(
        skew_join(usage, assignments, HOUSEHOLD_KEY).withColumn("share", share)
    )
    share_totals = shares.groupBy("cluster_no", "app_l1_name").agg(
        F.sum("share").alias("total")
    )
    cluster_sizes = assignments.groupBy("cluster_no").agg(
        F.count("*").alias("n_households")
    )
    mean_share = F.col("total") / F.col("n_households")
    centroids = StoredTable(usage.sparkSession, output)
    centroids.replace(
        cluster_sizes.join(share_totals, "cluster_no")
        .withColumn("mean_share", mean_share)
        .drop("total")
    )
    return _compute_centroid_distances(shares, centroids.read())


def _run_kmeans(vectors: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    # Seeded initialisation depends on row order, which is nondeterministic after a shuffle.
    vectors = materialize(vectors.sortWithinPartitions(*HOUSEHOLD_KEY))
    if vectors.isEmpty():
        return vectors.withColumn("cluster_no", F.lit(0)).drop("features")
    # The block solver fails when there are fewer distinct vectors than clusters.
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=20, solver="row", predictionCol="cluster_no"
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def _compute_centroid_distances(shares: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each household's Euclidean distance to its cluster centroid from its sparse category shares."""
    squared_mean = F.col("mean_share") ** 2
    centroid_norms = centroids.groupBy("cluster_no").agg(
        F.sum(squared_mean).alias("squared_length"), F.count("*").alias("width")
    )
    used_sq_distance = F.sum((F.col("share") - F.col("mean_share")) ** 2)
    # Unused categories, if any, have a share of 0 and contribute the remainder of the centroid's squared norm.
    unused_sq_distance = F.when(
        F.count("*") < F.max("width"), F.max("squared_length") - F.sum(squared_mean)
    )
    return (
        skew_join(shares, centroids, ["cluster_no", "app_l1_name"])
        # Safe to broadcast: one row per cluster.
        .join(F.broadcast(centroid_norms), "cluster_no")
        .groupBy("household_id", "n_app_rows", "cluster_no")
        .agg(
            F.sqrt(used_sq_distance + F.greatest(unused_sq_distance, F.lit(0.0))).alias(
                "distance"
            )
        )
    )
