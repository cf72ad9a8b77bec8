"""Tests for segments, roles and reports against hand-calculated results for twelve synthetic households."""

from datetime import date

import pytest

from hearthscope import Market
from hearthscope.enrichment.connections import compute_device_ages
from hearthscope.enrichment.roles import rank_in_household
from hearthscope.enrichment.sims import multi_sim_devices
from hearthscope.enrichment.wifi import household_wifi, with_wifi_flag
from hearthscope.reports import apps, handsets, households, networks
from hearthscope.reports.cohorts import select_cohort
from tests.comparing import assert_rows_equal
from tests.tables import (
    age,
    affluence_row,
    household,
    record,
    app_usage_row,
    write_tables,
)


def devices(first: int, last: int) -> list[str]:
    return [f"d{i:02d}" for i in range(first, last + 1)]


def handset(release_date: str | None, cellular_count: int, wifi_count: int) -> dict:
    return {
        "device_year_released": release_date,
        "cel_connections_count": cellular_count,
        "wifi_connections_count": wifi_count,
    }


BANDS = {
    "18-24": ["d09", "d16", "d23"],
    "25-34": ["d02", "d08", "d12", "d15", "d22", "d24"],
    "35-49": ["d07", "d25", "d27"],
    "50+": ["d01", "d13", "d21"],
}

TABLES = {
    "households": [
        household("h01", devices(1, 6)),
        household("h02", devices(7, 11)),
        household("h03", devices(12, 14), home_state="None"),
        household("h04", devices(15, 20), home_state=None),
        household("h05", devices(21, 22)),
        household("h06", ["d23"]),
        household("h07", ["d23"]),
        household("h08", ["d24"]),
        household("h09", devices(25, 26)),
        household("h10", devices(27, 36)),
        household("h11", []),
        household("h12", None, household_size=1),
    ],
    "ages": [
        age(ifa, band) for band, device_ids in BANDS.items() for ifa in device_ids
    ],
    "telco": [
        record("d01", [("A", "CELLULAR", 5), ("B", "CELLULAR", 3), ("X", "WIFI", 2)])
        | handset("2019_september", 10, 4),
        record("d02", [("A", "CELLULAR", 1), ("B", "CELLULAR", 1.5)])
        | handset("2020_may", 6, 0),
        record("d12", [("A", "CELLULAR", 4), ("B", "CELLULAR", 1e21)])
        | handset("2018", 7, 0),
        record("d21", []) | handset(None, 0, 0),
        record("d23", [("A", None, 1)]) | handset("2021_January", 1, 0),
    ],
    "affluence": [
        affluence_row("d01", 90),
        affluence_row("d02", 50, data_month="202105"),
        *(
            affluence_row(ifa, score, data_month="202106")
            for ifa, score in {
                "d01": 10,
                "d07": 70,
                "d09": 80,
                "d12": 60,
                "d13": 60,
                "d21": None,
                "d22": 5,
            }.items()
        ),
    ],
    "apps": [
        app_usage_row("d02", "games", 5),
        app_usage_row("d02", "games", 7),
        app_usage_row("d02", "social", 12),
        app_usage_row("d01", "social", 3),
    ],
}


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory) -> Market:
    market = Market.open(
        spark, write_tables(tmp_path_factory.mktemp("worked"), **TABLES)
    )
    return market.keep("segments").keep("scored_members")


def test_family_segments_include_all_members_and_others_only_matching_members(market):
    expected = {
        ("h01", "extended_family"): devices(1, 6),
        ("h02", "nuclear_family"): devices(7, 11),
        ("h02", "housemates"): ["d09"],
        ("h03", "starting_family"): devices(12, 14),
        ("h04", "starting_family"): devices(15, 20),
        ("h05", "empty_nesters"): ["d21"],
        ("h05", "couples"): ["d22"],
        ("h06", "singles"): ["d23"],
        ("h07", "singles"): ["d23"],
    }
    segments_df = market.segments.select("household_id", "segment", "ifa")
    assert_rows_equal(
        segments_df,
        [(*key, ifa) for key, members in expected.items() for ifa in members],
    )


def test_totals_count_a_shared_device_once(market):
    assert_rows_equal(
        households.segment_totals(market.members, market.segments), [(9, 25, 7, 23)]
    )


def test_mean_size_by_member_and_by_household(market):
    sizes_df = select_cohort(
        households.avg_household_size(market.segments), "starting_family"
    )
    assert_rows_equal(sizes_df, [("starting_family", 5.0, 4.5)])


def test_segment_without_known_states_is_excluded(market):
    assert select_cohort(
        households.known_state_households(market.segments), "starting_family"
    ).isEmpty()


def test_device_age_is_null_for_invalid_release_date(market):
    ages_df = compute_device_ages(market.telco, date(2021, 10, 1)).select(
        "ifa", "device_age"
    )
    assert_rows_equal(
        ages_df, [("d01", 25.0), ("d02", 17.0), ("d12", None), ("d23", None)]
    )


def test_device_age_uses_fractional_months_and_as_of_defaults_to_today(market):
    def get_first_device_age(as_of):
        return (
            compute_device_ages(market.telco, as_of)
            .filter("ifa = 'd01'")
            .first()
            .device_age
        )

    assert get_first_device_age(date(2021, 10, 16)) == pytest.approx(25 + 15 / 31)
    assert get_first_device_age(None) == pytest.approx(
        get_first_device_age(date.today()), abs=0.2
    )


@pytest.mark.parametrize("unobserved", [1, 0, None])
def test_wifi_default_applies_only_to_unobserved_households(market, unobserved):
    flags_df = household_wifi(market.segments, market.connections, unobserved).drop(
        "observed"
    )
    observed_flags = {"h01": 1, "h03": 0, "h06": 0, "h07": 0}
    assert dict(flags_df.collect()) == observed_flags | dict.fromkeys(
        ["h02", "h04", "h05"], unobserved
    )


def test_wifi_flag_join_preserves_row_count(market):
    assert with_wifi_flag(market.segments, market.wifi).count() == 25


def test_decision_maker_has_highest_latest_score_with_id_tiebreak_and_nulls_last(
    market,
):
    decision_makers_df = select_cohort(market.roles, decision_maker=1).select(
        "household_id", "ifa", "segment"
    )
    expected = [
        ("h01", "d02", "extended_family"),
        ("h02", "d09", "nuclear_family"),
        ("h02", "d09", "housemates"),
        ("h03", "d12", "starting_family"),
        ("h05", "d22", "couples"),
    ]
    assert_rows_equal(decision_makers_df, expected)
    assert market.roles.count() == 9


def test_rank_in_household_matches_market_roles(market):
    assert_rows_equal(
        rank_in_household(market.scored_members).select(*market.roles.columns),
        market.roles.collect(),
    )


def test_household_is_multi_sim_if_any_device_is_multi_sim(market):
    assert_rows_equal(
        multi_sim_devices(market.connections),
        [("d01", 2, 1), ("d02", 2, 1), ("d12", 2, 1)],
    )
    report_df = networks.multi_sim_households(market.segments, market.networks)
    assert_rows_equal(report_df, [("extended_family", 1, 1), ("starting_family", 1, 0)])


def test_connection_counts_and_avg_device_age_at_both_grains(market):
    families_df = select_cohort(market.segment_devices, "extended_family")
    assert_rows_equal(
        networks.connection_counts(families_df, market.handsets),
        [("extended_family", 12, 42, 4, 16)],
    )
    assert_rows_equal(
        handsets.avg_device_age(families_df, market.handsets),
        [("extended_family", 21.8, 21.0)],
    )


def test_request_sums_round_half_up_and_are_null_on_overflow(market):
    expected = [
        ("extended_family", "CELLULAR", 11),
        ("extended_family", "WIFI", 2),
        ("singles", None, 2),
        ("starting_family", "CELLULAR", None),
    ]
    assert_rows_equal(
        networks.requests_by_connection_type(market.segment_devices, market.networks),
        expected,
    )


def test_top_k_breaks_ties_by_name_and_totals_include_all_categories(market):
    decision_makers_df = select_cohort(market.role_devices, decision_maker=1)
    assert_rows_equal(
        apps.top_app_categories(decision_makers_df, market.app_requests, k=1),
        [("extended_family", 1, "games", 12, 1)],
    )
    assert (
        apps.top_app_categories(decision_makers_df, market.app_requests, k=None).count()
        == 2
    )
    totals_df = apps.app_request_totals(market.role_devices, market.app_requests)
    assert_rows_equal(
        totals_df, [("extended_family", 1, 24), ("extended_family", 0, 3)]
    )
