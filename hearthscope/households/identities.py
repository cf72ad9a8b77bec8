"""Identity resolution: derive stable home ids from household ids that get duplicated, split, merged and reissued.

A *listing* is a household id in one snapshot, and a *claim* links a listing to one of its addressable devices.

1. Resolve conflicts so that each device is assigned to one listing per snapshot.
2. Deduplicate listings. A listing is a duplicate of another if most of its devices were assigned there; together they
   form a *dwelling*.
3. Link each dwelling to its successor: the next dwelling with its household id or at least half of its devices. A chain
   of dwellings is a *home*, identified by its first listing.

A device belongs to one dwelling at a time, so every step is linear in the number of claims, however many households
list a device. No step depends on later snapshots, so adding a snapshot never changes previously assigned ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthscope.enrichment.connections import WIFI, is_connection_type
from hearthscope.functions.ordering import first_by, desc_sort_key
from hearthscope.functions.values import is_addressable, known_state_or_null
from hearthscope.operators.components import connected_components
from hearthscope.operators.joins import skew_join
from hearthscope.sources.workspace import materialize, materialize_as_table

DEVICE_SNAPSHOT_KEY = ["ifa", "snapshot_month"]
# Criteria for ranking conflicting claims, in priority order.
EVIDENCE_COLUMNS = (
    "same_state",
    "same_wifi_provider",
    "listed_earlier",
    "larger_listing",
)


def resolve_identities(
    members: DataFrame,
    latest_affluence: DataFrame,
    networks: DataFrame,
    snapshots: Sequence[str],
) -> DataFrame:
    """Return one row per claim, with its listing's `home_id` and `home_event`, and whether the device `is_resident`.

    `home_event` is `new`, `continued`, `returned` (after a gap), `renamed`, `merged` or `split`. `settled_by` names the
    criterion that determined which listing the device was assigned to.
    """
    claims = materialize(_build_claims(members))
    conflicts = materialize(_find_conflicting_claims(claims))
    resolutions = materialize_as_table(
        _resolve_conflicts(
            _collect_evidence(
                conflicts, latest_affluence, _get_main_providers(networks)
            )
        )
    )
    dwellings = _group_listings_into_dwellings(
        _apply_resolutions(conflicts, resolutions)
    )
    resolved_claims = skew_join(
        _apply_resolutions(claims, resolutions), dwellings, "listing", "left"
    ).select(
        *DEVICE_SNAPSHOT_KEY,
        "household_id",
        F.coalesce("dwelling", "listing").alias("dwelling"),
        (F.col("settled_in") == F.col("listing")).alias("is_resident"),
        "settled_by",
    )
    resolved_claims = materialize(resolved_claims)
    return skew_join(
        resolved_claims, _assign_home_ids(resolved_claims, snapshots), "dwelling"
    ).select(
        "snapshot_month",
        "household_id",
        "ifa",
        "home_id",
        "home_event",
        "is_resident",
        "settled_by",
    )


def _build_claims(members: DataFrame) -> DataFrame:
    return (
        members.filter(is_addressable())
        .groupBy("snapshot_month", "household_id", "ifa")
        .agg(F.min(known_state_or_null()).alias("home_state"))
        .withColumn("listing", F.concat_ws("/", "snapshot_month", "household_id"))
    )


def _find_conflicting_claims(claims: DataFrame) -> DataFrame:
    """Return all claims of the households that share a device within any snapshot, with an `is_contested` flag.

    Only this small subset needs conflict resolution.
    """
    contested_devices = (
        claims.groupBy(*DEVICE_SNAPSHOT_KEY)
        .agg((F.count("*") > 1).alias("is_contested"))
        .filter("is_contested")
    )
    flagged = skew_join(
        claims, materialize_as_table(contested_devices), DEVICE_SNAPSHOT_KEY, "left"
    )
    households = materialize_as_table(
        flagged.filter("is_contested").select("household_id").distinct()
    )
    return skew_join(flagged, households, "household_id", "left_semi").fillna(
        {"is_contested": False}
    )


def _get_main_providers(networks: DataFrame) -> DataFrame:
    providers = networks.filter(
        is_connection_type(WIFI) & F.col("carrier").isNotNull()
    ).groupBy("ifa")
    return providers.agg(
        first_by("carrier", desc_sort_key("connection_brq"), F.col("carrier")).alias(
            "provider"
        )
    )


def _collect_evidence(
    claims: DataFrame, latest_affluence: DataFrame, providers: DataFrame
) -> DataFrame:
    """Compute the evidence columns for each contested claim.

    Listings are ranked by whether they are in the state where the device is mostly seen, then by whether their
    uncontested members use its Wi-Fi provider, then by which household listed it first, then by descending size, then
    by id.
    """
    listing_providers = (
        skew_join(claims.filter(~F.col("is_contested")), providers, "ifa")
        .select("listing", "provider", F.lit(True).alias("has_provider"))
        .distinct()
    )
    contested = skew_join(
        claims.filter("is_contested"),
        latest_affluence.select("ifa", "state_only"),
        "ifa",
        "left",
    )
    contested = skew_join(contested, providers, "ifa", "left")
    contested = skew_join(contested, listing_providers, ["listing", "provider"], "left")
    contested = skew_join(
        contested,
        claims.groupBy("listing").agg(F.count("*").alias("larger_listing")),
        "listing",
    )
    first_listed = claims.groupBy("household_id", "ifa").agg(
        F.min(_parse_listing_month("listing")).alias("first_listed")
    )
    evidence = contested.join(first_listed, ["household_id", "ifa"]).withColumns(
        {
            "same_state": F.coalesce(
                F.col("home_state") == F.col("state_only"), F.lit(False)
            ),
            "same_wifi_provider": F.col("has_provider").isNotNull(),
            "listed_earlier": -F.col("first_listed"),
        }
    )
    return materialize(
        evidence.select(*DEVICE_SNAPSHOT_KEY, "listing", *EVIDENCE_COLUMNS)
    )


def _resolve_conflicts(evidence: DataFrame) -> DataFrame:
    """Select the `winner` listing per device and snapshot, with the criterion that ranked it above the runner-up."""
    sort_keys = [desc_sort_key(F.col(name).cast("long")) for name in EVIDENCE_COLUMNS]
    winners = evidence.groupBy(*DEVICE_SNAPSHOT_KEY).agg(
        first_by(
            F.struct("listing", *EVIDENCE_COLUMNS), *sort_keys, F.col("listing")
        ).alias("best")
    )
    first_mismatch_index = F.coalesce(
        *(
            F.when(F.col(name) != F.col("best")[name], index)
            for index, name in enumerate([*EVIDENCE_COLUMNS, "listing"])
        )
    )
    return (
        skew_join(evidence, winners, DEVICE_SNAPSHOT_KEY)
        .groupBy(*DEVICE_SNAPSHOT_KEY, F.col("best.listing").alias("winner"))
        .agg(
            F.get(
                F.lit([*EVIDENCE_COLUMNS, "smallest_id"]), F.max(first_mismatch_index)
            ).alias("settled_by")
        )
    )


def _apply_resolutions(claims: DataFrame, resolutions: DataFrame) -> DataFrame:
    resolved_claims = skew_join(
        claims, resolutions, DEVICE_SNAPSHOT_KEY, "left"
    ).fillna({"settled_by": "only_claim"})
    return resolved_claims.withColumn("settled_in", F.coalesce("winner", "listing"))


def _group_listings_into_dwellings(claims: DataFrame) -> DataFrame:
    """Map duplicate listings to their `dwelling`, omitting the canonical listing that provides the dwelling's id."""
    majority_links = (
        claims.groupBy("listing", "settled_in")
        .count()
        .groupBy("listing")
        .agg(
            F.max_by("settled_in", "count").alias("by"),
            (2 * F.max("count") > F.sum("count")).alias("is_majority"),
        )
        .filter("is_majority")
    )
    return connected_components(majority_links.select("listing", "by")).toDF(
        "listing", "dwelling"
    )


def _assign_home_ids(claims: DataFrame, snapshots: Sequence[str]) -> DataFrame:
    """Assign a `home_id` and `home_event` to each dwelling."""
    flows = materialize(_compute_device_flows(claims))
    dwelling_sizes = flows.groupBy("dwelling").agg(
        F.sum("n_devices").alias("size"),
        F.bool_or(F.col("origin").isNotNull()).alias("has_past"),
    )
    match_sort_keys = (~F.col("same_id"), desc_sort_key("n_devices"))
    successors = (
        skew_join(
            flows,
            dwelling_sizes.select(F.col("dwelling").alias("origin"), "size"),
            "origin",
        )
        .filter(F.col("same_id") | (2 * F.col("n_devices") >= F.col("size")))
        .groupBy("origin")
        .agg(
            first_by(
                F.struct("dwelling", "same_id", "n_devices"),
                _parse_listing_month("dwelling"),
                *match_sort_keys,
                F.col("dwelling"),
            ).alias("heir")
        )
        .select("origin", "heir.*")
    )
    predecessors = materialize(
        successors.groupBy("dwelling").agg(
            first_by("origin", *match_sort_keys, F.col("origin")).alias("origin"),
            F.count("*").alias("n_origins"),
            F.bool_or("same_id").alias("same_id"),
        )
    )
    home_ids = _find_root_dwellings(predecessors, len(snapshots))
    snapshot_months = F.lit([int(month) for month in snapshots]).cast("array<int>")
    gap = F.array_position(
        snapshot_months, _parse_listing_month("dwelling")
    ) - F.array_position(snapshot_months, _parse_listing_month("origin"))
    event = (
        F.when(
            F.col("origin").isNull(),
            F.when(F.col("has_past"), "split").otherwise("new"),
        )
        .when(F.col("n_origins") > 1, "merged")
        .when(~F.col("same_id"), "renamed")
        .when(gap > 1, "returned")
        .otherwise("continued")
    )
    return (
        dwelling_sizes.join(predecessors, "dwelling", "left")
        .join(home_ids, "dwelling", "left")
        .select(
            "dwelling",
            F.coalesce("home_id", "dwelling").alias("home_id"),
            event.alias("home_event"),
        )
    )


def _find_root_dwellings(predecessors: DataFrame, n_snapshots: int) -> DataFrame:
    """Map each dwelling that has a predecessor to the root of its chain, as `home_id`.

    Uses pointer jumping: chains never branch, and each join doubles the number of hops covered.
    """
    ancestors = predecessors.select("dwelling", F.col("origin").alias("home_id"))
    n_hops = 1
    while n_hops < n_snapshots - 1:
        next_ancestors = ancestors.join(
            ancestors.toDF("home_id", "earlier"), "home_id", "left"
        )
        ancestors = materialize_as_table(
            next_ancestors.select(
                "dwelling", F.coalesce("earlier", "home_id").alias("home_id")
            )
        )
        n_hops *= 2
    return ancestors


def _compute_device_flows(claims: DataFrame) -> DataFrame:
    """Count the devices each dwelling received from each `origin`, and flag whether a household id carried over."""
    devices = claims.filter("is_resident").select(
        "dwelling", F.lit(True).alias("is_device"), F.col("ifa").alias("id")
    )
    household_ids = claims.select("dwelling", F.lit(False), "household_id").distinct()
    origin = F.lag("dwelling").over(
        Window.partitionBy("is_device", "id").orderBy("dwelling")
    )
    return (
        devices.union(household_ids)
        .withColumn("origin", origin)
        .groupBy("dwelling", "origin")
        .agg(
            F.count_if("is_device").alias("n_devices"),
            F.bool_or(~F.col("is_device")).alias("same_id"),
        )
    )


def _parse_listing_month(listing_col: str) -> Column:
    return F.substring_index(listing_col, "/", 1).cast("int")
