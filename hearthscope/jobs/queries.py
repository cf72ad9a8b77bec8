"""Ad hoc runs of the scheduled jobs on the raw sources in `data_dir`.

Each run builds any prerequisite tables, writes its output to a new workspace folder and returns the stored result.
The CLI runs the same jobs against a persistent output folder.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscope.jobs.backfill import aggregate_category_totals, run_backfill
from hearthscope.jobs.erasure import DeviceStore, erase_devices
from hearthscope.jobs.refresh import refresh_segment_table
from hearthscope.jobs.report_job import (
    build_single_report,
    build_role_table,
    run_both_jobs,
    run_report_job,
)
from hearthscope.jobs.segment_job import (
    run_segment_job,
    segment_all_countries,
    build_segment_stage,
)
from hearthscope.jobs.snapshots import merge_snapshots
from hearthscope.plans.market import Market
from hearthscope.reports.cohorts import BY_ROLE
from hearthscope.reports.pack import unpivot_reports
from hearthscope.settings import DEFAULTS, Settings
from hearthscope.sources.filesystem import FileSystem
from hearthscope.sources.layout import prepare_delivery_folders
from hearthscope.sources.readers import open_sources
from hearthscope.sources.schemas import AFFLUENCE, AGES, ALL_SOURCES, HOUSEHOLDS, TELCO
from hearthscope.sources.stored import StoredTable
from hearthscope.sources.workspace import new_run_folder


def build_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the segment job and return the stored table of household members and their life-stage segments."""
    sources = prepare_delivery_folders(spark, data_dir, settings, HOUSEHOLDS, AGES)
    return run_segment_job(sources, new_run_folder(spark, "segments"), settings)


def build_roles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return stored segment rows enriched with home Wi-Fi, latest affluence and each household's decision maker."""
    sources = prepare_delivery_folders(
        spark, data_dir, settings, HOUSEHOLDS, AGES, TELCO, AFFLUENCE
    )
    segments_path = new_run_folder(spark, "segments")
    build_segment_stage(Market(sources, settings), segments_path).run()
    return build_role_table(sources, segments_path, settings)


def build_report_pack(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the report job, writing all eighteen reports separately and returning them in long format."""
    sources = prepare_delivery_folders(spark, data_dir, settings, *ALL_SOURCES)
    output_dir = new_run_folder(spark, "report-pack")
    build_segment_stage(Market(sources, settings), f"{output_dir}/segments").run()
    return unpivot_reports(
        run_report_job(sources, f"{output_dir}/segments", output_dir, settings)
    )


def report_from_stored_segments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    report: str = "avg_device_age",
    snapshot: str = "202108",
    as_of: date = date(2021, 10, 19),
) -> DataFrame:
    """Publish a segment table, overwrite it with the segments for `snapshot` and build one report from it."""
    sources = open_sources(spark, data_dir)
    segments_path = new_run_folder(spark, "segments")
    for run_settings in (settings, replace(settings, snapshot=snapshot)):
        StoredTable(spark, segments_path).replace(
            Market(sources, run_settings).segment_table
        )
    report_df = build_single_report(sources, segments_path, report, settings, as_of)
    cohort_columns = [name for name in report_df.columns if name in BY_ROLE]
    return report_df.select(
        *cohort_columns,
        F.lit(as_of).alias("as_of"),
        *report_df.drop(*cohort_columns).columns,
    )


def run_end_to_end(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the segment and report jobs as one resumable pipeline and return a summary row per segment."""
    sources = prepare_delivery_folders(spark, data_dir, settings, *ALL_SOURCES)
    return run_both_jobs(sources, new_run_folder(spark, "end-to-end"), settings)


def build_segments_all_countries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write a segment table for each country's latest snapshot and return the segment sizes."""
    return segment_all_countries(
        open_sources(spark, data_dir), new_run_folder(spark, "countries"), settings
    )


def refresh_segments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    age_period: str = "2021-10",
) -> DataFrame:
    """Apply a later period's age runs to the stored segment table and return the membership changes."""
    sources = open_sources(spark, data_dir)
    output_dir = new_run_folder(spark, "refresh")
    build_segment_stage(Market(sources, settings), f"{output_dir}/segments").run()
    return refresh_segment_table(sources, output_dir, age_period, settings)


def merge_household_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all snapshots and return each household's latest values, snapshot range and active flag."""
    households = merge_snapshots(
        open_sources(spark, data_dir), new_run_folder(spark, "households")
    )
    return households.drop("household_members", "snapshots")


def backfill_app_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly app usage per category after deduplicating rows and merging late arrivals."""
    return aggregate_category_totals(
        run_backfill(open_sources(spark, data_dir), new_run_folder(spark, "app-months"))
    )


def erase_opted_out_devices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Erase devices with an undisclosed age from stored copies of all tables and return the audit counts."""
    sources = open_sources(spark, data_dir)
    store = DeviceStore(spark, new_run_folder(spark, "erasure"), settings)
    store.load(sources)
    audit = erase_devices(
        store, sources.read(AGES).filter(F.col("label") == "undisclosed")
    )
    # This run created the entire store, so it can safely delete the old table versions.
    for folder in store.superseded_folders():
        FileSystem(spark, folder).remove_own(folder)
    return audit
