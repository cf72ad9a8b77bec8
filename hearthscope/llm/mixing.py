"""Resample sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame functions.

Each document gets a sampling rate: its expected number of copies. The rates minimize relative entropy from a uniform
rate of 1, subject to each source's target word count and a cap on the rate. The solution is an exponential tilt,
rate = min(max_copies, exp(tilt * size)), with one dual variable per source. Newton's method solves for the tilts, and
the rates are then rounded to integer copy counts. The tilt moves long documents further from one copy than short ones.

Documents only join a lookup table with one row per source, which avoids shuffling their text. The one exception is a
group of duplicate rows that get different copy counts, and each source has at most one such group.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscope.llm.frames import (
    join_lookup_table,
    as_bytes,
    as_long_id,
    sha256,
    uniform_draw,
)
from hearthscope.operators.ranking import with_row_number, with_running_total
from hearthscope.sources.workspace import materialize_as_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Newton's method stops within half a word or this relative tolerance of the target. Rounding absorbs the residual.
_TOLERANCE = 1e-5
_MAX_STEPS = 100
# Large enough in magnitude to saturate the rate at 0 or `max_copies`, even for a one-word document.
_MAX_TILT = 1000.0


@dataclass(frozen=True)
class Mix:
    """Mixing config: sources share `budget` times the corpus word count, with at most `max_copies` per document.

    `weights` maps sources to weights, and unlisted sources default to 0. A sequence is instead assigned round-robin to
    the sources in code point order, nulls last. `seed` selects among equally good roundings.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not any(values) or not all(
            0 <= value < math.inf for value in [*values, self.budget]
        ):
            raise ValueError(
                "weights and budget must be finite and not negative, and some weight must be positive"
            )
        if not isinstance(self.max_copies, int) or self.max_copies < 1:
            raise ValueError("max_copies must be a whole number from 1")


def assign_copies(
    documents: DataFrame,
    mix: Mix,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return `doc_id`, `source`, `size` in words, `source_size`, `target`, `rate` and `copies` for each input row.

    A target is capped at `max_copies` times its source's size, and the excess is redistributed by weight. Each source's
    word count then deviates from its target by at most half a document, and usually by a few words. The result is
    deterministic regardless of partitioning.

    Null is treated as a regular source. Null or blank text has size 0 and gets no copies. Duplicate rows (same id, text
    and source) are counted separately, and get equal copy counts unless the target requires rounding up only some of
    them. Empty input returns no rows.
    """
    metrics_df = materialize_as_table(
        documents.select(_document_metric_columns(mix, id_col, text_col, source_col))
    )
    return _with_copies(metrics_df, _build_sampling_plan(metrics_df, mix), mix).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        _sampling_rate(mix).alias("rate"),
        "copies",
    )


def mix_documents(
    documents: DataFrame,
    mix: Mix,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Replicate each row of `documents` by its copy count from `assign_copies`, preserving all columns and ids."""
    metric_cols = _document_metric_columns(mix, id_col, text_col, source_col)
    plan_df = _build_sampling_plan(
        materialize_as_table(documents.select(metric_cols)), mix
    )
    copies_df = _with_copies(
        documents.select(F.struct("*").alias("row"), *metric_cols), plan_df, mix
    )
    return copies_df.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def _document_metric_columns(
    mix: Mix, id_col: str, text_col: str, source_col: str
) -> list[Column]:
    """Build the per-document columns. The join `key` is the source's digest, which is fixed-width and never null."""
    source = F.col(source_col).cast("string")
    return [
        as_long_id(id_col).alias("doc_id"),
        source.alias("source"),
        F.coalesce(sha256(source), F.lit(b"")).alias("key"),
        F.regexp_count(as_bytes(text_col).cast("string"), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
        uniform_draw(F.lit(mix.seed), as_long_id(id_col), as_bytes(text_col)).alias(
            "draw"
        ),
    ]


def _sampling_rate(mix: Mix) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(mix.max_copies))
    )
    return F.when(F.col("size") > 0, capped_rate).otherwise(0.0)


def _rounding_priority(mix: Mix) -> Column:
    """Return the Pareto sampling priority for rounding up: larger fractions sort earlier; null for integer rates."""
    fraction = _sampling_rate(mix) % 1.0
    return F.when(
        fraction > 0,
        F.log(F.col("draw") / (1 - F.col("draw")))
        + F.log1p(-fraction)
        - F.log(fraction),
    )


def _with_copies(df: DataFrame, plan_df: DataFrame, mix: Mix) -> DataFrame:
    """Join the plan and add `copies`. Duplicates share a priority, so they are ranked when only some are rounded up."""

    def apply_rounding(subset_df: DataFrame, should_round_up: Column) -> DataFrame:
        copies = (
            F.floor(_sampling_rate(mix)) + F.when(should_round_up, 1).otherwise(0)
        ).cast("int")
        return subset_df.select(*joined_df.columns, copies.alias("copies"))

    n_sources, n_split_groups = plan_df.agg(F.count("*"), F.count("n_fillers")).first()
    joined_df = join_lookup_table(df, plan_df, "key", n_rows=n_sources)
    is_filler = _rounding_priority(mix) == F.col("filler_turn")
    should_round_up = (_rounding_priority(mix) <= F.col("last_turn")) | is_filler
    if not n_split_groups:
        return apply_rounding(joined_df, should_round_up)
    in_split_group = F.col("n_fillers").isNotNull() & is_filler.eqNullSafe(True)
    # The tiebreakers order rows that differ in other columns, and let a very large group be ranked across tasks.
    tiebreakers = {
        "content": F.xxhash64(F.to_json(F.struct(*df.columns))),
        "serial": F.monotonically_increasing_id(),
    }
    ranked_df = with_row_number(
        materialize_as_table(joined_df.filter(in_split_group).withColumns(tiebreakers)),
        ["key"],
        list(tiebreakers),
        "place",
    )
    return apply_rounding(joined_df.filter(~in_split_group), should_round_up).union(
        apply_rounding(ranked_df, F.col("place") <= F.col("n_fillers"))
    )


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that the result doesn't depend on row order."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")


def _build_sampling_plan(metrics_df: DataFrame, mix: Mix) -> DataFrame:
    """Materialize each source's `key`, `source_size`, `target`, `tilt`, `last_turn`, `filler_turn` and `n_fillers`."""
    sources_df = materialize_as_table(
        metrics_df.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    )
    n_sources = sources_df.count()
    # Documents with the same source and size share a rate, so the solver only needs a histogram.
    histogram_df = materialize_as_table(
        metrics_df.groupBy("key", "size").agg(F.sum("size").alias("words"))
    )
    tilts_df = _solve_tilts(
        histogram_df, _allocate_targets(sources_df, mix), n_sources, mix
    )
    return _plan_rounding(metrics_df, tilts_df, n_sources, mix)


def _with_source_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        max_weight = max(weights.values())
        pairs = [
            F.struct(F.lit(name).cast("string"), F.lit(weight / max_weight))
            for name, weight in weights.items()
        ]
        matches = F.filter(
            F.array(*pairs), lambda pair: pair["col1"].eqNullSafe(F.col("source"))
        )
        return sources_df.withColumn(
            "weight", F.coalesce(F.get(matches, 0)["col2"], F.lit(0.0))
        )
    ranked_df = with_row_number(sources_df, [], [F.asc_nulls_last("source")], "rank")
    return ranked_df.withColumn(
        "weight",
        F.lit([float(weight) for weight in weights])[
            (F.col("rank") - 1) % len(weights)
        ],
    )


def _allocate_targets(sources_df: DataFrame, mix: Mix) -> DataFrame:
    """Allocate word targets by water-filling, redistributing the excess of capped sources to the others by weight."""
    weighted_df = materialize_as_table(
        _with_source_weights(sources_df, mix.weights).select(
            "key", "source_size", "weight"
        )
    )
    max_words = F.col("source_size") * mix.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_words
        total_words, capped_words, uncapped_weight = weighted_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            _exact_sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_words_per_weight = (
            (mix.budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return weighted_df.select(
                "key",
                "source_size",
                F.least(F.col("weight") * words_per_weight, max_words).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _solve_tilts(
    histogram_df: DataFrame, targets_df: DataFrame, n_sources: int, mix: Mix
) -> DataFrame:
    """Solve for each source's `tilt`, and compute its `shortfall` in words if all rates were rounded down.

    The dual's gradient is the excess word count and its Hessian is diagonal, so one aggregation performs a Newton step
    for all sources. The rate cap makes the gradient non-smooth, so a step outside the bracket falls back to bisection.
    """
    ratio = F.try_divide("target", "source_size")
    initial_tilt = (
        F.when(ratio >= mix.max_copies, _MAX_TILT)
        .when(ratio == 0, -_MAX_TILT)
        .otherwise(0.0)
    )
    state_df = targets_df.withColumns(
        {
            "tilt": initial_tilt,
            "low": F.least(F.log(ratio), F.lit(0.0)) - 1,
            "high": F.lit(math.log(mix.max_copies)),
        }
    )
    rate = _sampling_rate(mix)
    tilt = F.col("tilt")
    words = F.col("words")
    gradient = F.col("expected") - F.col("target")
    converged = F.abs(gradient) <= F.greatest(F.col("target") * _TOLERANCE, F.lit(0.5))
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide(gradient, F.col("curvature"))
    next_tilt = (
        F.when(converged, tilt)
        .when((newton_tilt > low) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    for _ in range(_MAX_STEPS):
        moments = join_lookup_table(
            histogram_df, state_df, "key", n_rows=n_sources
        ).groupBy(*state_df.columns)
        moments = materialize_as_table(
            moments.agg(
                _exact_sum(words * rate).alias("expected"),
                _exact_sum(
                    F.when(rate < mix.max_copies, words * rate * F.col("size"))
                ).alias("curvature"),
                F.sum(words * F.floor(rate)).alias("rounded_down"),
            )
        )
        if moments.filter(~converged).isEmpty():
            break
        state_df = moments.withColumns(
            {"tilt": next_tilt, "low": low, "high": high}
        ).select(*state_df.columns)
    shortfall = (F.col("target") - F.col("rounded_down")).alias("shortfall")
    return moments.select("key", "source_size", "target", "tilt", shortfall)


def _plan_rounding(
    metrics_df: DataFrame, tilts_df: DataFrame, n_sources: int, mix: Mix
) -> DataFrame:
    """Round documents up in priority order while they fit the shortfall, then fill the gap with the best remaining fit.

    If that document has duplicates and only some of them are needed, `n_fillers` is the number to round up.
    """
    candidates_df = (
        join_lookup_table(metrics_df, tilts_df, "key", n_rows=n_sources)
        .withColumn("turn", _rounding_priority(mix))
        .dropna(subset="turn")
    )
    priorities_df = candidates_df.groupBy("key", "shortfall", "turn").agg(
        F.sum("size").alias("words"), F.count("*").alias("n_rows")
    )
    priorities_df = materialize_as_table(priorities_df)
    cumulative_df = with_running_total(
        priorities_df, ["key"], ["turn"], F.col("words"), "reached"
    )
    within_shortfall = cumulative_df.filter(
        F.col("reached") <= F.col("shortfall")
    ).groupBy("key")
    cutoffs_df = tilts_df.join(
        within_shortfall.agg(
            F.max("turn").alias("last_turn"), F.max("reached").alias("reached")
        ),
        "key",
        "left",
    )
    cutoffs_df = materialize_as_table(
        cutoffs_df.withColumn(
            "gap", F.col("shortfall") - F.coalesce("reached", F.lit(0))
        )
    )

    doc_size = F.col("words") / F.col("n_rows")
    n_needed = F.least(F.floor(F.col("gap") / doc_size + 0.5), F.col("n_rows"))
    residual = F.abs(F.col("gap") - n_needed * doc_size)
    n_fillers = F.when(n_needed < F.col("n_rows"), n_needed).alias("n_fillers")
    fillers_df = (
        join_lookup_table(
            priorities_df,
            cutoffs_df.select("key", "last_turn", "gap"),
            "key",
            n_rows=n_sources,
        )
        .filter(
            (F.col("last_turn").isNull() | (F.col("turn") > F.col("last_turn")))
            & (residual < F.col("gap"))
        )
        .groupBy("key")
        .agg(
            F.min(
                F.struct(residual, n_fillers, F.col("turn").alias("filler_turn"))
            ).alias("best")
        )
        .select("key", "best.filler_turn", "best.n_fillers")
    )
    plan_df = cutoffs_df.select(
        "key", "source_size", "target", "tilt", "last_turn"
    ).join(fillers_df, "key", "left")
    return materialize_as_table(plan_df)
