"""Tests comparing expected segment sizes with a brute-force enumeration of true age band combinations."""

import math
from collections import Counter
from itertools import product

from hearthscope import LIFE_STAGES
from hearthscope.quality.queries import segment_reliability
from tests.comparing import assert_rows_equal
from tests.tables import age, household, write_tables

HOUSEHOLD_LISTINGS = {
    "big": [(6, "abx"), (3, "ayz"), (2, "y")],
    "pair": [(2, "xz"), (1, "z")],
    "alone": [(1, "c")],
}
PREDICTED_BANDS = {"a": "35-49", "b": "35-49", "c": "18-24", "x": "35-49", "y": "25-34"}
DECLARED_BANDS = {"a": "25-34", "c": "18-24", "d": "50+", "e": "35-49", "f": "18-24"}
# Of the devices with a declared band, a, d and e are predicted as 35-49, none as 25-34, and f has no prediction.
BAND_PROBABILITIES = {
    **{ifa: {DECLARED_BANDS[ifa]: 1} for ifa in "ac"},
    **dict.fromkeys("bx", dict.fromkeys(["25-34", "50+", "35-49"], 1 / 3)),
    "y": {"18-24": 0.4, "25-34": 0.2, "35-49": 0.2, "50+": 0.2},
    "z": {"18-24": 1},
}


def reference_segments(listings, bands):
    def matches(rule):
        eligible_member_lists = [
            members
            for size, members in listings
            if rule.min_size <= size <= rule.max_size
        ]
        return any(
            bands.get(ifa) in rule.bands
            for members in eligible_member_lists
            for ifa in members
        )

    first_household_match = list(filter(matches, LIFE_STAGES.household_rules))[:1]
    return {
        rule.name
        for rule in (*first_household_match, *filter(matches, LIFE_STAGES.member_rules))
    }


def test_expected_segment_sizes_match_brute_force_enumeration(spark, tmp_path):
    households = [
        household(hh_id, [*ids], household_size=size)
        for hh_id, rows in HOUSEHOLD_LISTINGS.items()
        for size, ids in rows
    ]
    ages = [
        age(ifa, band)
        for ifa, band in (PREDICTED_BANDS | dict.fromkeys("de", "35-49")).items()
    ]
    labels = [
        *DECLARED_BANDS.items(),
        ("b", "50+"),
        ("b", "18-24"),
        ("x", "undisclosed"),
        (None, "50+"),
    ]
    ages += [age(ifa, None, label=band, run_date="2021-08-23") for ifa, band in labels]

    assigned = {
        hh_id: reference_segments(listings, PREDICTED_BANDS)
        for hh_id, listings in HOUSEHOLD_LISTINGS.items()
    }
    expected, correct = Counter(), Counter()
    for bands in (
        dict(zip(BAND_PROBABILITIES, combination))
        for combination in product(*BAND_PROBABILITIES.values())
    ):
        probability = math.prod(
            BAND_PROBABILITIES[ifa][band] for ifa, band in bands.items()
        )
        for hh_id, listings in HOUSEHOLD_LISTINGS.items():
            expected.update(
                dict.fromkeys(reference_segments(listings, bands), probability)
            )
            correct.update(
                dict.fromkeys(
                    reference_segments(listings, bands) & assigned[hh_id], probability
                )
            )
    assert_rows_equal(
        segment_reliability(
            spark,
            write_tables(tmp_path, households=households * 2, ages=ages + ages[::2]),
        ),
        [
            (
                name,
                sum(name in segments for segments in assigned.values()),
                float(expected[name]),
                float(correct[name]),
            )
            for name in LIFE_STAGES.names
        ],
    )


def test_reliability_is_empty_without_declared_bands_and_zero_without_households(
    spark, tmp_path
):
    no_labels_dir = write_tables(
        tmp_path / "a", households=[household("h", ["a"])], ages=[age("a", "50+")]
    )
    assert segment_reliability(spark, no_labels_dir).isEmpty()
    no_households_dir = write_tables(
        tmp_path / "b", ages=[age("a", "50+", label="50+")]
    )
    assert_rows_equal(
        segment_reliability(spark, no_households_dir),
        [(name, 0, 0.0, 0.0) for name in LIFE_STAGES.names],
    )
