"""Size campaign audiences, assign control groups, and export device lists."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.values import is_addressable
from hearthscope.operators.ranking import with_row_number
from hearthscope.operators.sets import distinct_count_cube
from hearthscope.reports.cohorts import select_cohort
from hearthscope.segments.assignment import concat_segments
from hearthscope.sources.stored import StoredTable

AUDIENCE_COLUMNS = ["segment", "decision_maker", "has_wifi"]
CUBE_DIMENSIONS = ["segment", "home_state", "final_affluence", "decision_maker"]


def build_audience_cube(roles: DataFrame) -> DataFrame:
    """Count distinct households and devices by segment, state, affluence class and role, with all subtotals.

    `rolled_up` is a bitmask of the rolled-up dimensions, from 8 for segment to 1 for role, which distinguishes
    subtotals from nulls in the data. `roles` is read twice.
    """
    household_counts = distinct_count_cube(
        roles, CUBE_DIMENSIONS, "household_id", "n_households"
    )
    device_counts = distinct_count_cube(roles, CUBE_DIMENSIONS, "ifa", "n_devices")
    return (
        household_counts.unionByName(device_counts, allowMissingColumns=True)
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(
            F.max("n_households").alias("n_households"),
            F.max("n_devices").alias("n_devices"),
        )
    )


def assign_control_groups(
    segments: DataFrame, control_share: Fraction = Fraction(1, 10), seed: int = 0
) -> DataFrame:
    """Assign each household to the `control` or `target` arm using stratified systematic sampling.

    A stratum is a combination of segments, and its control group is within one household of the exact share.
    Households are ordered by a seeded hash and sampled at regular intervals from a seeded offset, so the split is
    deterministic and the selection probability is the same even in very small strata.
    """
    if not 0 <= control_share <= 1:
        raise ValueError(f"control_share must lie between 0 and 1, not {control_share}")
    strata = segments.groupBy("household_id").agg(concat_segments().alias("stratum"))
    hashed = strata.withColumn("draw", F.xxhash64(F.lit(seed), "household_id"))
    numbered = with_row_number(
        hashed, ["stratum"], ["draw", "household_id"], "position"
    )
    step = control_share.numerator
    modulus = F.lit(control_share.denominator)
    offset = F.pmod(F.xxhash64(F.lit(seed), "stratum"), modulus)
    is_control = F.pmod(F.col("position") * step + offset, modulus) < step
    return numbered.select(
        "household_id",
        "stratum",
        F.when(is_control, "control").otherwise("target").alias("arm"),
    )


def export_audience_lists(
    roles: DataFrame,
    output_dir: str,
    segment: str | None = None,
    decision_maker: int | None = None,
    has_wifi: int | None = None,
) -> DataFrame:
    """Export the addressable devices of each audience that matches the filters, and return the stored lists.

    `roles` must include `has_wifi`. Device ids are written to `<output_dir>/lists`, partitioned by audience, and
    `<output_dir>/manifest` records each audience's size and partition path. Any existing manifest is truncated first
    so that a stale manifest never describes the new lists.
    """
    lists_table = StoredTable(
        roles.sparkSession, f"{output_dir}/lists", partition_by=AUDIENCE_COLUMNS
    )
    manifest = StoredTable(roles.sparkSession, f"{output_dir}/manifest")
    audience = select_cohort(roles, segment, decision_maker, has_wifi).filter(
        is_addressable()
    )
    if manifest.exists():
        manifest.replace(manifest.read().limit(0))
    lists_table.replace(audience.select(*AUDIENCE_COLUMNS, "ifa").distinct())
    partition_path = F.concat_ws(
        "/",
        F.lit(lists_table.path),
        *(F.concat(F.lit(f"{key}="), key) for key in AUDIENCE_COLUMNS),
    )
    manifest.replace(
        lists_table.read()
        .groupBy(*AUDIENCE_COLUMNS)
        .agg(F.count("*").alias("audience_size"), partition_path.alias("folder"))
    )
    # The manifest is small enough to broadcast: at most four audiences per segment.
    return lists_table.read().join(
        F.broadcast(manifest.read().drop("folder")), AUDIENCE_COLUMNS
    )
