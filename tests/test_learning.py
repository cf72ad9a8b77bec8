"""Tests for model quality on the holdout set and for leakage of holdout or future data."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hearthscope.equivalents import build_equivalent_sql
from hearthscope.functions.values import OPT_OUT_ID
from hearthscope.learning import queries
from hearthscope.learning.households import cluster_by_usage
from hearthscope.learning.training import Classification, Regression, StoredModel
from hearthscope.segments.rules import AGE_BANDS
from hearthscope.sources.stored import StoredTable
from tests.comparing import assert_rows_equal, connect_duckdb, fetch_sql_rows
from tests.tables import age, make_df, household, app_usage_row, write_tables


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


def fetch_sql_df(data_dir: str, query_name: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).execute(build_equivalent_sql(query_name)).df()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_age_band_model_beats_majority_class_baseline(spark, data_dir, tmp_path):
    result = (
        queries.learn_age_bands(spark, data_dir, output=str(tmp_path))
        .toPandas()
        .set_index("ifa")
    )
    assert sorted(result.index) == sorted(
        set(fetch_sql_df(data_dir, "load_app_usage").ifa) - {"", OPT_OUT_ID}
    )
    declared = connect_duckdb(data_dir).execute(
        "SELECT ifa, min(label) FROM ages WHERE country = 'MY' AND label IN ?"
        " GROUP BY ifa HAVING min(label) = max(label)",
        [list(AGE_BANDS)],
    )
    labelled = result.dropna(subset="known_band")
    assert labelled.known_band.to_dict() == {
        ifa: band for ifa, band in declared.fetchall() if ifa in result.index
    }
    assert (
        result.held_out.sum()
        == labelled.held_out.sum()
        == pytest.approx(len(labelled) / 5, rel=0.25)
    )
    assert (
        result.confidence.between(0.25, 1).all()
        and result.predicted_band.isin(AGE_BANDS).all()
    )

    held_out = result[result.held_out]
    accuracy = (held_out.known_band == held_out.predicted_band).mean()
    assert accuracy >= held_out.known_band.value_counts(normalize=True).max() + 0.1
    assert json.loads((tmp_path / "quality.json").read_text())[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_predicted_bands_only_impute_missing_source_bands(
    spark, messy_data, messy_rows, tmp_path
):
    source_ifas = {ifa for ifa, *_ in fetch_sql_rows(messy_data, "load_age_bands")}
    confident = (
        queries.learn_age_bands(spark, messy_data).where("confidence >= 0.6").collect()
    )
    ages = [
        *messy_rows["ages"],
        *(
            age(row.ifa, row.predicted_band)
            for row in confident
            if row.ifa not in source_ifas
        ),
    ]
    imputed_data = write_tables(
        tmp_path, households=messy_rows["households"], ages=ages
    )
    before, after = (
        set(fetch_sql_rows(path, "stream_segment_assignments"))
        for path in (messy_data, imputed_data)
    )
    expected = [(*row, "added") for row in after - before] + [
        (*row, "removed") for row in before - after
    ]
    assert expected
    assert_rows_equal(
        queries.extend_segments_with_learned_ages(spark, messy_data), expected
    )


def test_affluence_model_beats_mean_baseline(spark, data_dir):
    result = queries.learn_affluence_scores(spark, data_dir).toPandas().set_index("ifa")
    assert sorted(result.index) == sorted(
        set(fetch_sql_df(data_dir, "build_segments").ifa) - {"", OPT_OUT_ID}
    )
    scores = (
        fetch_sql_df(data_dir, "load_latest_affluence").set_index("ifa").final_score
    )
    np.testing.assert_array_equal(result.known_score, scores.reindex(result.index))
    assert np.isfinite(result.predicted_score).all()
    held_out = result[result.held_out]
    rmse = np.sqrt(((held_out.predicted_score - held_out.known_score) ** 2).mean())
    assert rmse <= 0.9 * held_out.known_score.std(ddof=0)


def test_held_out_scores_do_not_leak_into_predictions(
    spark, messy_data, messy_rows, tmp_path
):
    baseline = (
        queries.learn_affluence_scores(spark, messy_data).drop("known_score").collect()
    )
    held_out_ifas = {row.ifa for row in baseline if row.held_out}
    perturbed = [
        (
            row | {"final_score": row["final_score"] + 500}
            if row["ifa"] in held_out_ifas and row["final_score"]
            else row
        )
        for row in messy_rows["affluence"]
    ]
    result = queries.learn_affluence_scores(
        spark, write_tables(tmp_path, **{**messy_rows, "affluence": perturbed})
    )
    assert held_out_ifas
    assert_rows_equal(result.drop("known_score"), baseline)


def test_wifi_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, data_dir, tmp_path
):
    result = (
        queries.learn_home_wifi(spark, data_dir, output=str(tmp_path))
        .toPandas()
        .set_index("household_id")
    )
    wifi = (
        fetch_sql_df(data_dir, "household_wifi").set_index("household_id").sort_index()
    )
    np.testing.assert_array_equal(
        result.known_wifi.sort_index(), wifi.has_wifi.where(wifi.observed)
    )
    assert result.wifi_probability.between(0, 1).all()
    held_out = result[result.held_out]
    auc = area_under_roc(held_out.wifi_probability, held_out.known_wifi)
    assert auc >= 0.65
    assert held_out.wifi_probability.mean() == pytest.approx(
        held_out.known_wifi.mean(), abs=0.1
    )
    assert json.loads((tmp_path / "quality.json").read_text())[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.01)


def test_lookalike_scores_identify_held_out_seeds(spark, data_dir):
    result = queries.learn_lookalike_households(spark, data_dir).toPandas()
    assert sorted(result.household_id) == sorted(
        fetch_sql_df(data_dir, "household_wifi").household_id
    )
    seeds = fetch_sql_df(data_dir, "decision_makers").query(
        "final_affluence == 'ultra_high'"
    )
    assert set(result[result.is_seed].household_id) == set(seeds.household_id)
    held_out = result[result.held_out]
    assert area_under_roc(held_out.lookalike_score, held_out.is_seed) >= 0.65


def test_churn_model_predicts_next_month_carrier_switches(spark, data_dir):
    result = queries.learn_carrier_churn(spark, data_dir)
    carriers = {
        (ifa, month): carrier
        for ifa, month, carrier, *_ in fetch_sql_rows(data_dir, "monthly_main_carrier")
    }
    expected = [
        (
            ifa,
            carrier,
            (
                int(carriers[ifa, "202106"] != carrier)
                if (ifa, "202106") in carriers
                else None
            ),
        )
        for (ifa, month), carrier in carriers.items()
        if month == "202105"
    ]
    assert_rows_equal(result.drop("switch_probability"), expected)
    labelled = result.dropna().toPandas()
    assert area_under_roc(labelled.switch_probability, labelled.switched) >= 0.62


def test_future_months_do_not_leak_into_churn_scores(
    spark, messy_data, messy_rows, tmp_path
):
    through_may = [row for row in messy_rows["telco"] if row["data_month"] <= "202105"]
    df = queries.learn_carrier_churn(
        spark, write_tables(tmp_path, **{**messy_rows, "telco": through_may})
    )
    assert_rows_equal(
        df.drop("switched"),
        queries.learn_carrier_churn(spark, messy_data).drop("switched").collect(),
    )


def test_usage_clusters_are_compact_with_correct_centroid_distances(
    spark, data_dir, tmp_path
):
    result = queries.learn_usage_clusters(
        spark, data_dir, output=str(tmp_path)
    ).toPandas()
    result = result.set_index("household_id").sort_index()
    usage = fetch_sql_df(data_dir, "addressable_members").merge(
        fetch_sql_df(data_dir, "categories_used")
    )
    counts = usage.pivot_table(
        "n_rows", "household_id", "app_l1_name", "sum", fill_value=0
    )
    assert result.n_app_rows.to_dict() == counts.sum(axis=1).to_dict()

    vectors = counts.div(counts.sum(axis=1), axis=0)
    centroids = vectors.groupby(result.cluster_no).mean()
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(7))
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(result)), result.cluster_no], atol=1e-7
    )
    assert (distances.argmin(axis=1) == result.cluster_no).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.75 * (
        (vectors - vectors.mean()) ** 2
    ).to_numpy().sum()

    for row in StoredTable(spark, str(tmp_path)).read().collect():
        assert row.n_households == (result.cluster_no == row.cluster_no).sum()
        assert row.mean_share == pytest.approx(
            centroids.loc[row.cluster_no, row.app_l1_name]
        )


def test_clustering_uses_rare_categories_in_high_cardinality_input(spark, tmp_path):
    common = spark.range(700 * 520).selectExpr(
        "id % 700 AS home", "string(id div 700) AS category", "1L AS n_rows"
    )
    rare = spark.range(700).selectExpr("id", "concat('rare ', id % 7)", "2000 + id")
    usage = common.union(rare).toDF("household_id", "app_l1_name", "n_rows")
    result = (
        cluster_by_usage(usage, str(tmp_path))
        .toPandas()
        .set_index("household_id")
        .sort_index()
    )

    counts = usage.toPandas().pivot_table(
        "n_rows", "household_id", "app_l1_name", "sum", fill_value=0
    )
    vectors = counts.div(counts.sum(axis=1), axis=0)
    centroids = vectors.groupby(result.cluster_no).mean()
    nearest = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert len(centroids) == 7 and (nearest == result.cluster_no).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.01 * (
        (vectors - vectors.mean()) ** 2
    ).to_numpy().sum()


def test_regression_fits_coefficient_for_rare_feature(spark, tmp_path):
    examples = spark.range(30_000).selectExpr(
        "id", "if(id < 5, 100, 0) AS label", "false AS held_out"
    )
    common = spark.range(5, 30_000).selectExpr(
        "id", "string(id % 5000) AS feature", "1D AS value"
    )
    model = StoredModel(spark, str(tmp_path), Regression(fallback=0.0))
    scored = model.learn(
        examples, common.union(spark.range(5).selectExpr("id", "'rare'", "1D")), ["id"]
    )
    assert model.index().count() == 5001
    assert scored.where("abs(prediction - label) > 10").isEmpty()


def test_clustering_handles_fewer_distinct_vectors_than_clusters(spark, tmp_path):
    usage = {"a": ["games"], "b": ["games", "games"], "c": ["games", "news", None]}
    apps = [
        app_usage_row(ifa, category, 1)
        for ifa, categories in usage.items()
        for category in categories
    ]
    data_dir = write_tables(
        tmp_path, households=[household(ifa, [ifa]) for ifa in "abcd"], apps=apps
    )
    a, b, c = sorted(queries.learn_usage_clusters(spark, data_dir).collect())
    assert a.cluster_no == b.cluster_no != c.cluster_no
    assert [(row.n_app_rows, row.distance) for row in (a, b, c)] == [
        (1, 0),
        (2, 0),
        (2, 0),
    ]


def test_stored_model_scores_rows_with_missing_and_unseen_features(spark, tmp_path):
    examples = spark.range(60).select(
        "id", (3.0 * F.col("id") + 10).alias("label"), F.lit(False).alias("held_out")
    )
    features = spark.range(60).select(
        "id", F.lit("x").alias("feature"), F.col("id").cast("double").alias("value")
    )
    StoredModel(spark, str(tmp_path), Regression(fallback=0.0)).learn(
        examples, features, ["id"]
    )

    new_features = make_df(
        spark,
        "id long, feature string, value double",
        [(0, "x", 20.0), (0, "novel", 7.0)],
    )
    scored = StoredModel(spark, str(tmp_path), Regression(fallback=0.0)).score(
        spark.range(2), new_features, ["id"]
    )
    assert dict(scored.collect()) == pytest.approx({0: 70, 1: 10}, abs=0.5)


def test_classifier_without_labels_returns_uniform_probabilities(spark, tmp_path):
    examples = make_df(
        spark, "id long, label int, held_out boolean", [(1, None, False)]
    )
    model = StoredModel(spark, str(tmp_path), Classification(4))
    scored = model.learn(
        examples, make_df(spark, "id long, feature string, value double", []), ["id"]
    )
    assert scored.first().probabilities == pytest.approx([0.25] * 4)
    assert model.quality() == {"n_rows": 0}
