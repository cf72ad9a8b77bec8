"""Test approximate queries against exact results, on messy data and inputs large enough for sketches to compress."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hearthscope.estimates import distributions, queries, reach
from tests.comparing import fetch_sql_rows


def assert_close_counts(actual: list, expected: list, n_keys: int) -> None:
    estimates = {tuple(row[:n_keys]): row[n_keys:] for row in actual}
    assert len(actual) == len(expected) > 0
    for row in expected:
        for estimate, count in zip(
            estimates[tuple(row[:n_keys])], row[n_keys:], strict=True
        ):
            assert estimate >= 1 and abs(estimate - count) <= max(3, 0.05 * count)


def assert_quantile(
    estimate: float, values: list, percentile: float, slack: float
) -> None:
    assert estimate in values
    assert 100 * sum(value <= estimate for value in values) >= (
        percentile - slack
    ) * len(values)
    assert 100 * sum(value < estimate for value in values) <= (
        percentile + slack
    ) * len(values)


def assert_frequent(actual: list, counts: Counter) -> None:
    n_rows = counts.total()
    assert {row.app_bundle for row in actual} >= {
        app for app, count in counts.items() if count >= 0.005 * n_rows
    }
    for row in actual:
        assert row.month_rows == n_rows and counts[row.app_bundle] >= 0.004 * n_rows
        assert abs(row.est_rows - counts[row.app_bundle]) <= 0.001 * n_rows


def test_segment_reach(spark, messy_data):
    actual = queries.approx_segment_reach(spark, messy_data).collect()
    assert_close_counts(
        actual, fetch_sql_rows(messy_data, "exact_segment_reach"), n_keys=2
    )


def test_carrier_reach(spark, messy_data):
    actual = queries.approx_carrier_reach(spark, messy_data).collect()
    assert_close_counts(
        actual, fetch_sql_rows(messy_data, "exact_carrier_reach"), n_keys=4
    )


def test_sketches_have_bounded_size_and_deduplicate_devices_across_months(spark):
    connections_df = spark.range(400_000).selectExpr(
        "string(id % 300000) AS ifa",
        "if(id < 200000, '202112', '202201') AS data_month",
        "'X' AS carrier",
        "'WIFI' AS carrier_con_type",
    )
    sketches_df = reach.build_monthly_carrier_sketches(connections_df)
    assert sketches_df.agg(F.max(F.length("devices"))).first()[0] < 33_000
    expected = [
        ("202112", "202112", 200_000),
        ("202201", "202201", 200_000),
        ("202112", "202201", 300_000),
    ]
    assert_close_counts(
        reach.estimate_carrier_reach(sketches_df).drop(*reach.NETWORK_KEY).collect(),
        expected,
        n_keys=2,
    )


def test_affluence_quantiles(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    cohorts = defaultdict(dict)
    for _, ifa, segment, _, _, _, score, *_, decision_maker in fetch_sql_rows(
        data_dir, "build_roles"
    ):
        if score is not None:
            cohorts[segment, decision_maker][ifa] = score
    actual = queries.approx_affluence_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, pct) for key in cohorts for pct in (10, 25, 50, 75, 90)
    )
    for row in actual:
        scores = list(cohorts[row.segment, row.decision_maker].values())
        assert row.n_devices == len(scores)
        assert_quantile(row.est_score, scores, row.pct, slack=1)


def test_top_apps(spark, messy_data, messy_rows):
    counts_by_month = defaultdict(Counter)
    for row in messy_rows["apps"]:
        if row["country"] == "MY" and row["app_bundle"] is not None:
            counts_by_month[row["data_month"]][row["app_bundle"]] += 1
    actual = queries.approx_top_apps(spark, messy_data).collect()
    for month, counts in counts_by_month.items():
        assert_frequent([row for row in actual if row.data_month == month], counts)


def test_top_apps_when_cardinality_exceeds_sketch_capacity(spark):
    app_expr = (
        "if(id % 3 = 0, concat('é', int(sqrt(id / 30))), string(id)) AS app_bundle"
    )
    apps_df = spark.range(0, 300_000, numPartitions=6).selectExpr(
        "'202104' AS data_month", app_expr
    )
    actual = distributions.find_frequent_apps(apps_df).collect()
    assert actual
    assert_frequent(actual, Counter(apps_df.toArrow()["app_bundle"].to_pylist()))


def test_heavy_devices(spark, messy_data, messy_rows):
    totals_by_month = defaultdict(Counter)
    for row in messy_rows["apps"]:
        if row["country"] == "MY" and row["ifa"] is not None:
            totals_by_month[row["data_month"]][row["ifa"]] += row["brq_count"] or 0
    actual = queries.approx_heavy_devices(spark, messy_data).collect()
    for month, totals in totals_by_month.items():
        (threshold,) = {row.threshold for row in actual if row.data_month == month}
        assert_quantile(threshold, list(totals.values()), 99, slack=0.2)
        flagged = {row.ifa: row.sum_brq for row in actual if row.data_month == month}
        assert flagged == {
            ifa: total for ifa, total in totals.items() if total >= threshold
        }


def test_heavy_devices_are_about_one_percent_of_large_input(spark):
    apps_df = spark.range(200_000).selectExpr(
        "'202104' AS data_month", "string(id) AS ifa", "id AS brq_count"
    )
    assert 1600 <= distributions.find_heavy_devices(apps_df).count() <= 2400
