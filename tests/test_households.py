"""Test raking against a brute-force reference, and household identity resolution on synthetic histories."""

from collections import Counter, defaultdict

import pytest

from hearthscope.functions.values import OPT_OUT_ID
from hearthscope.households import queries
from tests.comparing import assert_rows_equal, fetch_sql_rows
from tests.tables import affluence_row, household, record, write_tables

JULY = "202107"
AUGUST = "202108"
SEPTEMBER = "202109"

# Each household's devices in July, August and September.
HISTORIES = {
    "steady": ["a1 a2", "a1 a2 a3", "a2 a3"],
    "old_id": ["b1 b2 b3", "", ""],
    "new_id": ["", "b1 b2", "b1 b2"],
    "away": ["c1", "", "c1"],
    "parents": ["d1 d2 d3 d4", "d1 d2", "d1 d2"],
    "children": ["", "d3 d4", "d3 d4"],
    "host": ["e1 e2", "e1 e2", "e1 e2 e3"],
    "guest": ["e3", "e3", ""],
    "twin_1": ["f1 f2 f3", "", ""],
    "twin_2": ["f1 f2 f3 f4", "f1 f2 f3 f4", ""],
    "reset": ["g1", "g2", ""],
    "coast": [f"h1 h2 traveller {OPT_OUT_ID}", "", ""],
    "big_house": ["i1 i2 i3 lodger", "", ""],
    "small_house": ["j1 lodger", "", ""],
    "workplace": ["", "k1 k2 k3 k4 a1", ""],
}


@pytest.fixture(scope="module")
def identities(spark, tmp_path_factory) -> list:
    household_rows = [
        household(household_id, members.split(), snapshot_month=month)
        for household_id, history in HISTORIES.items()
        for month, members in zip((JULY, AUGUST, SEPTEMBER), history)
        if members
    ]
    household_rows += [
        household(
            "hills",
            ["m1", "traveller", OPT_OUT_ID],
            snapshot_month=JULY,
            home_state="up",
        )
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("identities"),
        households=household_rows,
        affluence=[affluence_row("traveller", 1, state_only="up")],
        telco=[
            record(ifa, [(isp, "WIFI", 1)])
            for ifa, isp in {"lodger": "X", "j1": "X", "i1": "Y"}.items()
        ],
    )
    return queries.resolve_household_identities(spark, data_dir).collect()


@pytest.mark.parametrize(
    ("month", "household_id", "home_id", "event"),
    [
        (JULY, "steady", "202107/steady", "new"),
        (SEPTEMBER, "steady", "202107/steady", "continued"),
        (AUGUST, "new_id", "202107/old_id", "renamed"),
        (SEPTEMBER, "new_id", "202107/old_id", "continued"),
        (SEPTEMBER, "away", "202107/away", "returned"),
        (AUGUST, "parents", "202107/parents", "continued"),
        (AUGUST, "children", "202108/children", "split"),
        (SEPTEMBER, "host", "202107/host", "merged"),
        (AUGUST, "guest", "202107/guest", "continued"),
        (JULY, "twin_2", "202107/twin_1", "new"),
        (AUGUST, "twin_2", "202107/twin_1", "continued"),
        (AUGUST, "reset", "202107/reset", "continued"),
        (AUGUST, "workplace", "202108/workplace", "new"),
    ],
)
def test_home_ids_are_stable_across_snapshots(
    identities, month, household_id, home_id, event
):
    member_rows = [
        row
        for row in identities
        if (row.snapshot_month, row.household_id) == (month, household_id)
    ]
    assert {(row.home_id, row.home_event) for row in member_rows} == {(home_id, event)}


@pytest.mark.parametrize(
    ("month", "ifa", "household_id", "evidence"),
    [
        (JULY, "traveller", "hills", "same_state"),
        (JULY, "lodger", "small_house", "same_wifi_provider"),
        (AUGUST, "a1", "steady", "listed_earlier"),
        (JULY, "f1", "twin_2", "larger_listing"),
        (JULY, "c1", "away", "only_claim"),
    ],
)
def test_shared_devices_are_assigned_by_strongest_evidence(
    identities, month, ifa, household_id, evidence
):
    memberships = [
        row for row in identities if (row.snapshot_month, row.ifa) == (month, ifa)
    ]
    assert [
        (row.household_id, row.settled_by) for row in memberships if row.is_resident
    ] == [(household_id, evidence)]


def test_home_id_is_stable_when_household_id_changes_every_month(spark, tmp_path):
    household_rows = [
        household(f"id_{month}", ["a"], snapshot_month=f"20210{month}")
        for month in range(1, 7)
    ]
    identities_df = queries.resolve_household_identities(
        spark, write_tables(tmp_path, households=household_rows)
    )
    assert [row.home_id for row in identities_df.collect()] == ["202101/id_1"] * 6


def test_each_device_resolves_to_one_home_regardless_of_later_snapshots(
    spark, messy_data, messy_rows, tmp_path
):
    identity_rows = queries.resolve_household_identities(spark, messy_data).collect()
    members = fetch_sql_rows(messy_data, "load_household_members")
    memberships = {
        (month, household_id, ifa)
        for household_id, month, _, _, ifa in members
        if ifa not in ("", OPT_OUT_ID)
    }
    assert sorted(row[:3] for row in identity_rows) == sorted(memberships)
    resident_counts = Counter(
        (row.snapshot_month, row.ifa) for row in identity_rows if row.is_resident
    )
    assert resident_counts == Counter({(month, ifa) for month, _, ifa in memberships})

    earlier_households = [
        row for row in messy_rows["households"] if row["snapshot_month"] <= SEPTEMBER
    ]
    earlier_data_dir = write_tables(
        tmp_path, **{**messy_rows, "households": earlier_households}
    )
    earlier_identities_df = queries.resolve_household_identities(
        spark, earlier_data_dir
    )
    assert_rows_equal(
        earlier_identities_df,
        [row for row in identity_rows if row.snapshot_month <= SEPTEMBER],
    )


@pytest.fixture(scope="module")
def raked_one_by_one(messy_data) -> list[tuple]:
    connected_ids = {
        row[0] for row in fetch_sql_rows(messy_data, "load_connections")
    } - {"", OPT_OUT_ID}
    sizes = defaultdict(list)
    states = defaultdict(list)
    weights = {}
    for household_id, _, size, state, ifa in fetch_sql_rows(
        messy_data, "load_household_members"
    ):
        sizes[household_id].append(size)
        states[household_id] += [] if state in (None, "None") else [state]
        if ifa in connected_ids:
            weights[household_id] = 1.0
    size_by_id = {household_id: max(values) for household_id, values in sizes.items()}
    state_by_id = {
        household_id: min(values, default=None)
        for household_id, values in states.items()
    }
    for category_by_id in [size_by_id, state_by_id] * 25:
        population_totals = Counter(category_by_id.values())
        weighted_totals = Counter()
        for household_id, weight in weights.items():
            weighted_totals[category_by_id[household_id]] += weight
        for household_id in weights:
            weights[household_id] *= (
                population_totals[category_by_id[household_id]]
                / weighted_totals[category_by_id[household_id]]
            )
    return [
        (household_id, size_by_id[household_id], state_by_id[household_id], weight)
        for household_id, weight in weights.items()
    ]


def test_raking_matches_brute_force_reference(spark, messy_data, raked_one_by_one):
    assert_rows_equal(
        queries.rake_household_weights(spark, messy_data), raked_one_by_one
    )


def test_weighted_penetration_counts_each_household_once(
    spark, messy_data, raked_one_by_one
):
    weights = {household_id: weight for household_id, _, _, weight in raked_one_by_one}
    households_by_ifa = defaultdict(set)
    households_by_network = defaultdict(set)
    for household_id, ifa in fetch_sql_rows(messy_data, "addressable_members"):
        households_by_ifa[ifa].add(household_id)
    for ifa, _, carrier, connection_type, _ in fetch_sql_rows(
        messy_data, "load_narrow_connections"
    ):
        if (
            carrier is not None
            and connection_type in ("CELLULAR", "WIFI")
            and ifa in households_by_ifa
        ):
            households_by_network[connection_type, carrier] |= households_by_ifa[ifa]
    estimates = {
        network: sum(map(weights.get, household_ids))
        for network, household_ids in households_by_network.items()
    }
    expected = [
        (*network, len(households_by_network[network]), n, n / sum(weights.values()))
        for network, n in estimates.items()
    ]
    assert_rows_equal(queries.weighted_network_penetration(spark, messy_data), expected)
