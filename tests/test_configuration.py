"""Tests for rule sets and settings, which are validated before any data is read."""

import json

import pytest

from hearthscope import LIFE_STAGES, Market, RuleSet, Settings
from hearthscope.segments.rules import RuleError
from tests.comparing import assert_rows_equal
from tests.tables import age, household, write_tables

SENIORS_RULE = {
    "name": "seniors",
    "min_size": 1,
    "max_size": 9,
    "bands": ["50+"],
    "scope": "household",
    "priority": 1,
}


@pytest.mark.parametrize(
    "config",
    [
        [],
        [SENIORS_RULE, SENIORS_RULE | {"priority": 2}],
        [SENIORS_RULE, SENIORS_RULE | {"name": "others"}],
        [SENIORS_RULE | {"name": "a+b"}],
        [SENIORS_RULE | {"min_size": 0}],
        [SENIORS_RULE | {"max_size": 10}],
        [SENIORS_RULE | {"min_size": 5, "max_size": 4}],
        [SENIORS_RULE | {"min_size": "1"}],
        [SENIORS_RULE | {"bands": []}],
        [SENIORS_RULE | {"bands": "50+"}],
        [SENIORS_RULE | {"bands": ["50 +"]}],
        [SENIORS_RULE | {"scope": "street"}],
        [SENIORS_RULE | {"priority": None}],
        [SENIORS_RULE | {"scope": "member"}],
        [SENIORS_RULE | {"colour": "red"}],
        [{"name": "seniors"}],
        ["seniors"],
    ],
)
def test_malformed_rule_sets_are_rejected(config):
    with pytest.raises(RuleError):
        RuleSet.from_config(config)


def test_rules_round_trip_through_json():
    assert (
        RuleSet.from_config(json.loads(json.dumps(LIFE_STAGES.to_config())))
        == LIFE_STAGES
    )


def test_segment_depends_on_own_rule_and_higher_priority_rules():
    assert LIFE_STAGES.deciding("nuclear_family").names == [
        "extended_family",
        "nuclear_family",
    ]
    assert LIFE_STAGES.deciding("housemates").names == ["housemates"]
    with pytest.raises(RuleError):
        LIFE_STAGES.deciding("students")


def test_custom_rules_are_ordered_by_priority_not_position(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        households=[
            household("both", ["old", "young"]),
            household("one", ["old", "ageless"]),
        ],
        ages=[age("old", "50+"), age("young", "18-24")],
    )
    rules = RuleSet.from_config(
        [
            SENIORS_RULE,
            SENIORS_RULE | {"name": "juniors", "bands": ["18-24"], "priority": 0},
        ]
    )
    segments_df = Market.open(spark, data_dir, Settings(rules=rules)).segments.select(
        "household_id", "ifa", "segment"
    )
    junior_rows = [("both", ifa, "juniors") for ifa in ("old", "young")]
    assert_rows_equal(
        segments_df,
        junior_rows + [("one", ifa, "seniors") for ifa in ("old", "ageless")],
    )


@pytest.mark.parametrize(
    "options",
    [
        {"country": "my"},
        {"band_column": "age"},
        {"top_k": 0},
        {"snapshot": "2021-09"},
        {"app_months": ("202113",)},
    ],
)
def test_malformed_settings_are_rejected(options):
    with pytest.raises(ValueError):
        Settings(**options)
