"""Build roles and the report pack from a stored segment table, or run the resumable end-to-end pipeline."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscope.enrichment.roles import rank_in_household
from hearthscope.enrichment.wifi import with_wifi_flag
from hearthscope.jobs.segment_job import run_segment_job
from hearthscope.jobs.stages import Stage, get_pending_stages, run_stages
from hearthscope.plans.market import Market
from hearthscope.reports import queries as single_reports
from hearthscope.reports.pack import REPORTS, unpivot_reports, prepared
from hearthscope.settings import DEFAULTS, Settings
from hearthscope.sources.fingerprints import file_fingerprint
from hearthscope.sources.readers import Sources
from hearthscope.sources.schemas import AFFLUENCE, APPS, TELCO
from hearthscope.sources.stored import StoredTable, read_segments

ROLE_COLUMNS = (
    "household_id",
    "ifa",
    "segment",
    "household_size",
    "home_state",
    "has_wifi",
    "final_score",
    "final_affluence",
    "state_only",
    "data_month",
    "affluence_rank",
    "decision_maker",
)


def build_role_table(
    sources: Sources, segments_path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return stored segment rows that have affluence data, adding home Wi-Fi, latest affluence, rank and role."""
    market = Market(
        sources, settings, read_segments(sources.spark, segments_path)
    ).keep("scored_members")
    return with_wifi_flag(rank_in_household(market.scored_members), market.wifi).select(
        *ROLE_COLUMNS
    )


def run_report_job(
    sources: Sources,
    segments_path: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
    resume: bool = False,
) -> dict[str, DataFrame]:
    """Write each report to `<output_dir>/reports/<name>` and return the stored reports by name.

    With `resume`, skip reports already built from the same segment files and parameters.
    """
    spark = sources.spark
    market = Market(sources, settings, read_segments(spark, segments_path))
    market.check_inputs("telco", "affluence", "apps")
    parameters = {
        "segments": file_fingerprint(spark, segments_path),
        **market.provenance(TELCO, AFFLUENCE, APPS),
        "as_of": settings.as_of.isoformat(),
        "top_k": settings.top_k,
    }
    stages = {
        name: Stage(
            StoredTable(spark, f"{output_dir}/reports/{name}"),
            parameters,
            partial(build, market),
        )
        for name, build in REPORTS.items()
    }
    if pending_stages := get_pending_stages(list(stages.values()), resume):
        with prepared(market):
            run_stages(pending_stages)
    return {name: stage.table.read() for name, stage in stages.items()}


def build_single_report(
    sources: Sources,
    segments_path: str,
    name: str,
    settings: Settings = DEFAULTS,
    as_of: date | None = None,
) -> DataFrame:
    """Build one of the eighteen reports from any Parquet segment table, with handset ages at `as_of` (default: today).

    Reads only the sources the report needs, and never the household or age sources.
    """
    if name not in REPORTS:
        raise ValueError(
            f"there is no report {name!r}; choose from {', '.join(REPORTS)}"
        )
    settings = replace(
        settings, as_of=as_of or date.today(), stored_segments=segments_path
    )
    return getattr(single_reports, name)(sources.spark, sources, settings)


def run_both_jobs(
    sources: Sources, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the segment and report jobs on the raw sources and return one summary row per segment.

    All inputs are validated before anything is written. After an interruption, a rerun executes only unfinished stages.
    """
    Market(sources, settings).check_inputs(
        "households", "bands", "telco", "affluence", "apps"
    )
    run_segment_job(sources, output_dir, settings, resume=True)
    reports = run_report_job(
        sources, f"{output_dir}/segments", output_dir, settings, resume=True
    )
    segment_sizes = StoredTable(
        sources.spark, f"{output_dir}/reports/segment_sizes"
    ).read()
    return summarize_reports({**reports, "segment_sizes": segment_sizes})


def summarize_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of key metrics per segment, using only decision-maker rows from reports grouped by role."""
    count_metrics = {
        "n_decision_makers": ("role_counts", "n_devices"),
        "n_multi_sim_households": ("multi_sim_households", "n_households"),
        "n_no_wifi_households": ("no_wifi_reach", "n_households"),
    }
    ranking_reports = {
        "top_state": "top_states",
        "top_isp": "home_isps",
        "top_carrier": "mobile_carriers",
        "top_app_category": "top_app_categories",
    }

    def get_amount(report: str, measure: str) -> Column:
        return F.max(
            F.when(
                (F.col("report") == report) & (F.col("measure") == measure),
                F.col("amount"),
            )
        )

    def get_count(report: str, measure: str) -> Column:
        return F.coalesce(get_amount(report, measure).cast("long"), F.lit(0))

    def get_top_dimension(report: str) -> Column:
        return F.max(
            F.when(
                (F.col("report") == report) & (F.col("place") == 1), F.col("dimension")
            )
        )

    required_reports = [
        "segment_sizes",
        "avg_household_size",
        *(report for report, _ in count_metrics.values()),
        *ranking_reports.values(),
    ]
    metrics = unpivot_reports(
        {name: reports[name] for name in required_reports}
    ).filter(~F.col("decision_maker").eqNullSafe(0))
    return metrics.groupBy("segment").agg(
        get_count("segment_sizes", "n_households").alias("n_households"),
        get_count("segment_sizes", "n_devices").alias("n_devices"),
        get_amount("avg_household_size", "avg_size").alias("avg_size"),
        *(get_count(*metric).alias(name) for name, metric in count_metrics.items()),
        *(
            get_top_dimension(report).alias(name)
            for name, report in ranking_reports.items()
        ),
    )
