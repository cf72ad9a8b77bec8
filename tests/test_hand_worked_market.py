"""Test reports, carrier analyses, quality checks and audiences against hand-computed results for a synthetic market."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hearthscope.catalog import discover_queries
from hearthscope.functions.values import OPT_OUT_ID
from tests.comparing import assert_rows_equal
from tests.tables import (
    NAN,
    age,
    affluence_row,
    household,
    record,
    app_usage_row,
    utc,
    write_tables,
)

FAMILY = "nuclear_family"
SINGLES = "singles"
CELL = "CELLULAR"
HANDSETS = {
    "f1": ("V", "ios", "phone", "2019_october"),
    "f2": ("W", None, "phone", "2021_january"),
    "g1": ("Z", "android", "tablet", None),
    "g2": (None, "android", None, "2019_november"),
    "s1": ("V", "ios", "phone", "2015_january"),
    "s2": ("W", "android", "phone", "junk"),
}


def seen(ifa, month, *networks):
    handset_fields = zip(
        ("device_vendor", "platform", "device_category", "device_year_released"),
        HANDSETS.get(ifa, ()),
    )
    return record(ifa, list(networks), data_month=month, **dict(handset_fields))


# f1, g2, s1 and s2 are the decision makers. f3, g3 and s3 have no affluence row, so no role. F2 and S1 lack Wi-Fi.
MARKET = {
    "households": [
        household("F1", ["f1", "f2", "f3"]),
        household("F2", ["g1", "g2", "g3"], home_state="south"),
        household("S1", ["s1"], home_state="None"),
        household("S2", ["s2"], home_state=None),
        household("S3", ["s3"]),
    ],
    "ages": [
        age("f1", "35-49", label="35-49"),
        age("g1", "35-49", label="50+"),
        age("s1", "18-24", label="18-24"),
        age("s2", "18-24", label="35-49"),
        age("s3", "18-24"),
    ],
    "affluence": [
        affluence_row("f1", 90, final_affluence="high"),
        affluence_row("f2", 50),
        affluence_row("g1", 20, final_affluence="low"),
        affluence_row("g2", 70, final_affluence=None),
        affluence_row("s1", 10, final_affluence="low"),
        affluence_row("s2", 30),
    ],
    "telco": [
        seen("f1", "202104", ("A", CELL, 10), ("A", "WIFI", 30)),
        seen("f2", "202104", ("B", CELL, 5)),
        seen("g1", "202104", ("A", CELL, 4), ("B", CELL, 2)),
        seen("g2", "202104", ("B", CELL, 8)),
        seen("g3", "202104", ("A", CELL, 1)),
        seen("s1", "202104", ("A", CELL, 3), ("X", "wifi", 1)),
        seen("s2", "202104", (None, "WIFI", 6)),
        seen("f1", "202105", ("A", CELL, 10)),
        seen("g1", "202105", ("B", CELL, 6)),
        seen("s1", "202105", ("C", CELL, 9)),
    ],
    "apps": [
        app_usage_row("f1", "games", 1),
        app_usage_row("f1", "news", 1),
        app_usage_row("f2", "games", 1),
        app_usage_row("s1", "news", 1, data_month="202106"),
        app_usage_row("s3", None, 1),
    ],
}

# These reports use distinct counts, so duplicate input rows must not change their results.
DUPLICATE_INSENSITIVE_REPORTS = {
    "role_counts": [(FAMILY, 1, 2, 2), (FAMILY, 0, 2, 2), (SINGLES, 1, 2, 2)],
    "segment_sizes": [(FAMILY, 2, 6), (SINGLES, 3, 3)],
    "segment_totals": [(5, 9, 5, 9)],
    "avg_household_size": [(FAMILY, 3.0, 3.0), (SINGLES, 1.0, 1.0)],
    "known_state_households": [(FAMILY, 2), (SINGLES, 1)],
    "multi_sim_households": [(FAMILY, 1, 0), (SINGLES, 1, 0)],
    "build_segments_all_countries": [
        ("MY", FAMILY, "202109", 6, 2, 6),
        ("MY", SINGLES, "202109", 3, 3, 3),
    ],
    "affluence_mix": [
        *(
            (FAMILY, name, 1, rank)
            for rank, name in enumerate([None, "high", "low", "mid"], 1)
        ),
        *[(SINGLES, "low", 1, 1), (SINGLES, "mid", 1, 2)],
    ],
    "top_states": [
        (FAMILY, "north", 1, 1),
        (FAMILY, "south", 1, 2),
        (SINGLES, None, 1, 1),
        (SINGLES, "None", 1, 2),
    ],
    "mobile_carriers": [
        *[
            (FAMILY, 1, "A", 1, 1),
            (FAMILY, 1, "B", 1, 2),
            (FAMILY, 0, "B", 2, 1),
            (FAMILY, 0, "A", 1, 2),
        ],
        *[(SINGLES, 1, "A", 1, 1), (SINGLES, 1, "C", 1, 2)],
    ],
    "home_isps": [(FAMILY, "A", 1, 1), (SINGLES, None, 1, 1)],
    "no_wifi_connection_types": [(FAMILY, CELL), (SINGLES, CELL), (SINGLES, "wifi")],
    "no_wifi_reach": [(FAMILY, 3, 1), (SINGLES, 1, 1)],
    "multi_sim_or_switcher": [("g1", 1, 1, 0, "mixed"), ("s1", 0, 1, 1, "switcher")],
    "carrier_pairs": [
        (FAMILY, "A", "B", 1, 1 / 3, 1 / 3),
        (SINGLES, "A", "C", 1, 1.0, 1.0),
    ],
    "source_coverage": [(FAMILY, 6, 2, 5, 4, 2, 1), (SINGLES, 3, 3, 2, 2, 2, 1)],
    "age_prediction_accuracy": [
        ("MY", "2021-09-06", "35-49", "35-49", 1, 0.5, 0.5),
        ("MY", "2021-09-06", "35-49", "18-24", 1, 0.5, 0.5),
        ("MY", "2021-09-06", "50+", "35-49", 1, 1.0, 0.5),
        ("MY", "2021-09-06", "18-24", "18-24", 1, 1.0, 0.5),
    ],
    "device_id_retention": [
        ("202104", f"20210{4 + offset}", offset, n, n / 8)
        for offset, n in enumerate([8, 3, 1])
    ],
    "app_affinity_index": [
        (FAMILY, "games", 2, 1.0, 150.0),
        (FAMILY, "news", 1, 0.5, 75.0),
        (SINGLES, "news", 1, 1.0, 150.0),
    ],
    "export_audiences": [
        *[
            (FAMILY, 1, 1, "f1", 1),
            (FAMILY, 0, 1, "f2", 1),
            (FAMILY, 1, 0, "g2", 1),
            (FAMILY, 0, 0, "g1", 1),
        ],
        *[(SINGLES, 1, 0, "s1", 1), (SINGLES, 1, 1, "s2", 1)],
    ],
}
DUPLICATE_SENSITIVE_REPORTS = {
    "device_category_mix": [
        *[(FAMILY, 1, None, 1, 1, 1), (FAMILY, 1, "phone", 1, 3, 2)],
        *[
            (FAMILY, 0, "phone", 1, 1, 1),
            (FAMILY, 0, "tablet", 1, 3, 2),
            (SINGLES, 1, "phone", 2, 4, 1),
        ],
    ],
    "device_vendor_mix": [
        *[
            (FAMILY, 1, None, 1, 1, 1),
            (FAMILY, 1, "V", 1, 3, 2),
            (FAMILY, 0, "Z", 1, 3, 1),
            (FAMILY, 0, "W", 1, 1, 2),
        ],
        *[(SINGLES, 1, "V", 1, 3, 1), (SINGLES, 1, "W", 1, 1, 2)],
    ],
    "platform_mix": [
        *[(FAMILY, 1, "android", 1, 1, 1), (FAMILY, 1, "ios", 1, 3, 2)],
        *[(FAMILY, 0, None, 1, 1, 1), (FAMILY, 0, "android", 1, 3, 2)],
        *[(SINGLES, 1, "android", 1, 1, 1), (SINGLES, 1, "ios", 1, 3, 2)],
    ],
    "carrier_switch_matrix": [("202105", "A", carrier, 1, 1 / 3) for carrier in "ABC"],
    "project_carrier_shares": [
        *((FAMILY, month, "A", 0.4 / 3**month) for month in range(13)),
        *((FAMILY, month, "B", 0.8 - 0.2 / 3**month) for month in range(13)),
        *((FAMILY, month, "C", 0.2 - 0.2 / 3**month) for month in range(1, 13)),
        *((SINGLES, month, "C", 1.0) for month in range(13)),
    ],
    "carrier_share_by_state": [
        *[(FAMILY, "north", "A", 1, 0.5, 1), (FAMILY, "north", "B", 1, 0.5, 1)],
        *[(FAMILY, "south", "B", 2, 2 / 3, 1), (FAMILY, "south", "A", 1, 1 / 3, 2)],
    ],
    "fixed_mobile_bundles": [
        ("A", "A", 1, 3, 1.0, True),
        ("B", None, 1, 3, 1.0, False),
        ("C", None, 1, 1, 1.0, False),
    ],
    "wifi_offload_trend": [
        *[
            (FAMILY, "202104", 30.0, 30.0, 0.5, None),
            (FAMILY, "202105", 0.0, 16.0, 0.0, 0.5),
        ],
        *[
            (SINGLES, "202104", 6.0, 3.0, 2 / 3, None),
            (SINGLES, "202105", 0.0, 9.0, 0.0, 2 / 3),
        ],
    ],
    "broadband_prospects": [
        ("F2", "g2", None, 3, 21.0, 1),
        ("S1", "s1", "low", 1, 12.0, 2),
    ],
    "handset_upgrade_audience": [
        (FAMILY, "f1", 24.0, "high", "A", 1),
        (SINGLES, "s1", 81.0, "low", "C", 1),
    ],
    "family_plan_prospects": [
        ("F1", FAMILY, "f1", "A", 0, 1, "B"),
        ("F2", FAMILY, "g2", "B", 1, 1, "A"),
    ],
}
EXPECTED = DUPLICATE_INSENSITIVE_REPORTS | DUPLICATE_SENSITIVE_REPORTS
CASES = [
    *((name, False) for name in EXPECTED),
    *((name, True) for name in DUPLICATE_INSENSITIVE_REPORTS),
]


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Run the selected cases in a thread pool, since Spark overhead dominates queries on small tables."""
    duplicated_tables = {
        source: rows + rows[::2] * 2 for source, rows in MARKET.items()
    }
    data_dirs = [
        write_tables(tmp_path_factory.mktemp("market"), **tables)
        for tables in (MARKET, duplicated_tables)
    ]

    def run_query(name, with_repeats):
        return discover_queries()[name](spark, data_dirs[with_repeats]).collect()

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "answers" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["with_repeats"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "with_repeats"), CASES)
def test_query_matches_hand_computed_result(answers, name, with_repeats):
    assert_rows_equal(answers[name, with_repeats].result(), EXPECTED[name])


@pytest.mark.parametrize(
    "name",
    "affluence_mix top_states mobile_carriers home_isps device_vendor_mix device_category_mix platform_mix".split(),
)
def test_top_k_breaks_ties_by_code_point_with_nulls_first(spark, tmp_path, name):
    tied_values = [None, "", *"ABCDEFGHIJKLMNOP", "～", "\U0001f600"]
    tables = {source: [] for source in ("households", "ages", "affluence", "telco")}
    for i, value in enumerate([*tied_values, "\U0001f680", "\U0001f680"]):
        ifa = f"d{i}"
        handset_fields = dict.fromkeys(
            ("device_vendor", "device_category", "platform"), value
        )
        tables["households"].append(household(ifa, [ifa], home_state=value))
        tables["ages"].append(age(ifa, "18-24"))
        tables["affluence"].append(affluence_row(ifa, 1, final_affluence=value))
        tables["telco"].append(
            record(ifa, [(value, CELL, 1), (value, "WIFI", 1)], **handset_fields)
        )
    report_df = discover_queries()[name](spark, write_tables(tmp_path, **tables)).drop(
        "segment", "decision_maker"
    )
    expected = (
        tied_values
        if name in ("device_category_mix", "platform_mix")
        else ["\U0001f680", *tied_values[:19]]
    )
    assert_rows_equal(
        report_df.select("place", report_df.columns[0]), enumerate(expected, 1)
    )


def test_invalid_household_rows_get_first_matching_rejection_reason(spark, tmp_path):
    invalid_rows = {
        "missing_id": household("", []),
        "size_out_of_range": household("big", None, household_size=10),
        "no_members": household("empty", [], household_size=1),
        "bad_member": household("untracked", [OPT_OUT_ID, OPT_OUT_ID]),
        "repeated_member": household("twice", ["a", "a"], household_size=3),
        "size_mismatch": household("torn", ["a"], household_size=2),
        "conflicting_rows": household("torn", ["a"]),
    }
    data_dir = write_tables(
        tmp_path, households=[*invalid_rows.values(), *[household("copied", ["a"])] * 2]
    )
    rejected_df = discover_queries()["validate_households"](spark, data_dir).select(
        "reason", "household_id"
    )
    assert_rows_equal(
        rejected_df,
        [(reason, row["household_id"]) for reason, row in invalid_rows.items()],
    )


def test_quality_report_distinguishes_duplicates_from_near_duplicates(spark, tmp_path):
    network_x = ("X", CELL, 0.0)
    network_y = ("Y", CELL, NAN)
    network_lists = [
        [network_x, network_y],
        [("X", CELL, -0.0), network_y],
        [network_y, network_x],
        [],
        None,
    ]
    apps = [
        app_usage_row("a", "games", 1),
        app_usage_row("a", "games", 1, loaded_at=utc("2021-05-05")),
        app_usage_row("a", "games", 1, loaded_at=utc("2021-05-05T00:00:00.000001")),
        app_usage_row("a", "games", 1, seen_at=utc("2021-04-10T00:00:00.000001")),
        app_usage_row("", "games", -1),
        app_usage_row(OPT_OUT_ID, "games", None),
    ]
    data_dir = write_tables(
        tmp_path, telco=[record("a", networks) for networks in network_lists], apps=apps
    )
    expected = [
        ("telco", "MY", "202104", 5, 0, 0, 1, 1, 0, 2),
        ("apps", "MY", "202104", 6, 1, 1, 1, 2, 1, 2),
    ]
    assert_rows_equal(
        discover_queries()["source_quality_report"](spark, data_dir), expected
    )
