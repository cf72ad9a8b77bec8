"""Tests comparing the weight-based reconciliation with reports computed from physically duplicated rows."""

import pytest

from hearthscope.equivalents import build_equivalent_sql
from hearthscope.reports.queries import reconcile_legacy_reports
from tests.comparing import assert_rows_equal, connect_duckdb, fetch_sql_rows

LEGACY_TABLES = {
    "load_connections": """
        SELECT * EXCLUDE (network), unnest(network)
        FROM (SELECT *, unnest(status_quintuples) AS network FROM telco)
        WHERE country = 'MY' AND data_month IN ('202104', '202105')
    """,
    "build_segments": """
        WITH repeats AS (
            SELECT household_id
            FROM plain_segments JOIN load_connections USING (ifa)
            QUALIFY count(*) FILTER (carrier_con_type = 'WIFI') OVER (PARTITION BY household_id) = 0
        )
        SELECT * FROM plain_segments LEFT JOIN repeats USING (household_id)
    """,
    "build_roles": """
        WITH latest AS (
            SELECT * FROM affluence
            WHERE country = 'MY' AND data_month BETWEEN '202104' AND '202106'
            QUALIFY row_number() OVER (
                PARTITION BY ifa
                ORDER BY data_month DESC, if(isfinite(final_score), final_score, NULL) DESC,
                         final_affluence, state_only, final_score
            ) = 1
        )
        SELECT *, (row_number() OVER (PARTITION BY household_id ORDER BY final_score DESC, ifa, segment) = 1)::INT
                  AS decision_maker
        FROM build_segments JOIN latest USING (ifa)
    """,
    "top_states": """
        SELECT s.segment, r.home_state, count(DISTINCT r.household_id) AS n_households,
               row_number() OVER (PARTITION BY s.segment ORDER BY n_households DESC, r.home_state NULLS FIRST) AS place
        FROM plain_segments s JOIN build_roles r USING (ifa)
        GROUP BY s.segment, r.home_state
        QUALIFY place <= 20
    """,
}


def filter_legacy_figures(figures: list[tuple]) -> list[tuple]:
    def is_legacy_figure(
        report, _segment, decision_maker, _dimension, measure, *_
    ) -> bool:
        if report in ("device_category_mix", "device_vendor_mix", "platform_mix"):
            return measure == ("n_devices" if decision_maker else "n_rows")
        return not measure.endswith(("_by_record", "_by_household", "_two_plus"))

    return [figure for figure in figures if is_legacy_figure(*figure)]


@pytest.fixture(scope="module")
def reconciled(spark, messy_data) -> list:
    return reconcile_legacy_reports(spark, messy_data).collect()


def extract_reconciled_side(
    reconciled: list, side: str, other_side: str
) -> list[tuple]:
    rows = [
        row
        for row in reconciled
        if row.status != f"{other_side}_only" and (row[f"{side}_place"] or 1) <= 20
    ]
    return [(*row[:5], row[f"{side}_place"], row[f"{side}_amount"]) for row in rows]


def test_legacy_figures_match_reports_over_duplicated_rows(reconciled, messy_data):
    connection = connect_duckdb(messy_data)
    for name, statement in {
        "plain_segments": build_equivalent_sql("build_segments"),
        **LEGACY_TABLES,
    }.items():
        connection.execute(f"CREATE TABLE {name} AS {statement}")
    expected = connection.execute(
        build_equivalent_sql("build_report_pack", given=LEGACY_TABLES)
    ).fetchall()
    assert_rows_equal(
        extract_reconciled_side(reconciled, "legacy", "rebuilt"),
        filter_legacy_figures(expected),
    )


def test_rebuilt_figures_match_report_pack(reconciled, messy_data):
    assert_rows_equal(
        extract_reconciled_side(reconciled, "rebuilt", "legacy"),
        filter_legacy_figures(fetch_sql_rows(messy_data, "build_report_pack")),
    )


def test_every_difference_has_a_cause(reconciled):
    assert {row.status for row in reconciled} == {
        "same",
        "differs",
        "legacy_only",
        "rebuilt_only",
    }
    assert all(
        (row.status == "same") == (row.possible_causes is None) for row in reconciled
    )
