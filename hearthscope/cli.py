"""Run the jobs, streams and named queries from a shell or a scheduler."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from hearthscope.campaigns.audiences import export_audience_lists
from hearthscope.catalog import discover_queries
from hearthscope.enrichment.wifi import with_wifi_flag
from hearthscope.jobs import queries as job_queries
from hearthscope.jobs.backfill import aggregate_category_totals, run_backfill
from hearthscope.jobs.erasure import DeviceStore, erase_devices
from hearthscope.jobs.refresh import refresh_segment_table
from hearthscope.jobs.report_job import build_role_table, run_both_jobs, run_report_job
from hearthscope.jobs.segment_job import run_segment_job, segment_all_countries
from hearthscope.jobs.snapshots import merge_snapshots
from hearthscope.plans.market import Market
from hearthscope.quality.validation import run_validation
from hearthscope.segments.rules import RuleSet
from hearthscope.session import build_session
from hearthscope.settings import BAND_COLUMNS, Settings
from hearthscope.sources.layout import write_deliveries
from hearthscope.sources.readers import FolderSources, Sources, open_sources
from hearthscope.sources.schemas import ALL_SOURCES
from hearthscope.sources.stored import StoredTable, read_segments
from hearthscope.streaming.devices import (
    CarrierAffluence,
    LatestAffluence,
    MultiSimDevices,
)
from hearthscope.streaming.households import (
    DailySegmentUsage,
    HouseholdWifi,
    SegmentAssignments,
    SegmentedStreamJob,
)
from hearthscope.streaming.ingest import ConnectionIngest
from hearthscope.streaming.runner import N_BUCKETS

STREAMS = {
    "connections": ConnectionIngest,
    "latest-affluence": LatestAffluence,
    "multi-sim": MultiSimDevices,
    "carrier-affluence": CarrierAffluence,
    "assignments": SegmentAssignments,
    "wifi": HouseholdWifi,
    "daily-usage": DailySegmentUsage,
}


def segments(sources: Sources, settings: Settings, args: argparse.Namespace) -> None:
    """Build the segment table, and report its totals and sizes."""
    run_segment_job(sources, args.output, settings)
    for name in ("segment_totals", "segment_sizes"):
        _show(
            StoredTable(sources.spark, f"{args.output}/reports/{name}").read(),
            args,
            name,
        )


def roles(sources: Sources, settings: Settings, args: argparse.Namespace) -> None:
    """Store the segment rows with Wi-Fi, affluence and roles."""
    table = StoredTable(sources.spark, f"{args.output}/roles")
    table.replace(build_role_table(sources, _segments_path(args), settings))
    _show(table.read(), args)


def reports(sources: Sources, settings: Settings, args: argparse.Namespace) -> None:
    """Build all per-segment reports from a stored segment table."""
    for name, report in run_report_job(
        sources, _segments_path(args), args.output, settings
    ).items():
        order = [
            column
            for column in ("segment", "decision_maker", "place")
            if column in report.columns
        ]
        _show(report.orderBy(*order), args, name)


def run(sources: Sources, settings: Settings, args: argparse.Namespace) -> None:
    """Build segments and then reports, skipping what an earlier run finished."""
    _show(run_both_jobs(sources, args.output, settings).orderBy("segment"), args)


def countries(sources: Sources, settings: Settings, args: argparse.Namespace) -> None:
    """Build one segment table per country from its latest snapshot."""
    _show(
        segment_all_countries(sources, args.output, settings, args.redo).orderBy(
            "country", "segment"
        ),
        args,
    )


def refresh(sources: Sources, settings: Settings, args: argparse.Namespace) -> None:
    """Apply a later age run to the stored segment table."""
    changes = refresh_segment_table(sources, args.output, args.new_age_period, settings)
    _show(
        changes.groupBy("segment", "change_type")
        .count()
        .orderBy("segment", "change_type"),
        args,
    )


def snapshots(sources: Sources, settings: Settings, args: argparse.Namespace) -> None:
    """Upsert the household snapshots that are new or changed."""
    _show(
        merge_snapshots(sources, f"{args.output}/households")
        .groupBy("country", "is_active")
        .count(),
        args,
    )


def backfill(sources: Sources, settings: Settings, args: argparse.Namespace) -> None:
    """Bring monthly app usage up to date with new, late and resent rows."""
    _show(
        aggregate_category_totals(run_backfill(sources, f"{args.output}/app_months")),
        args,
    )


def validate(sources: Sources, settings: Settings, args: argparse.Namespace) -> None:
    """Split household rows into accepted and quarantined ones."""
    _show(
        run_validation(sources, f"{args.output}/validated_households")
        .groupBy("reason")
        .count(),
        args,
    )


def store(sources: Sources, settings: Settings, args: argparse.Namespace) -> None:
    """Copy all sources into tables from which devices can be erased, and build their segment table."""
    DeviceStore(sources.spark, args.output, settings).load(sources)


def erase(sources: Sources, settings: Settings, args: argparse.Namespace) -> None:
    """Erase devices from the tables that `store` made, and name the folders that must then be deleted."""
    tables = DeviceStore(sources.spark, args.data, settings)
    audit = StoredTable(sources.spark, f"{args.output}/audit")
    audit.replace(erase_devices(tables, sources.spark.read.parquet(args.devices)))
    _show(audit.read(), args)
    print(
        "Erased ids remain in earlier versions until you delete:",
        *tables.superseded_folders(),
        sep="\n",
    )


def export(sources: Sources, settings: Settings, args: argparse.Namespace) -> None:
    """Export device lists for campaigns from a stored segment table."""
    market = Market(
        sources, settings, read_segments(sources.spark, _segments_path(args))
    ).keep("scored_members")
    output = f"{args.output}/audiences"
    export_audience_lists(
        with_wifi_flag(market.roles, market.wifi),
        output,
        args.segment,
        args.decision_maker,
        args.has_wifi,
    )
    _show(StoredTable(sources.spark, f"{output}/manifest").read(), args)


def stream(sources: Sources, settings: Settings, args: argparse.Namespace) -> None:
    """Keep a table current as deliveries arrive."""
    job_class = STREAMS[args.name]
    output = f"{args.output}/streams/{args.name}"
    fixed = (
        [read_segments(sources.spark, _segments_path(args))]
        if issubclass(job_class, SegmentedStreamJob)
        else []
    )
    job = job_class(sources, output, *fixed, settings, n_buckets=args.buckets)
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        _show(job.catch_up(), args)


def unpack(sources: Sources, settings: Settings, args: argparse.Namespace) -> None:
    """Lay flat tables out as delivery folders."""
    for source in ALL_SOURCES:
        write_deliveries(sources.read(source), source, args.output)


def query(sources: Sources, settings: Settings, args: argparse.Namespace) -> None:
    """Run a named query, and store its result if an output folder is given."""
    function = discover_queries()[args.name]
    if settings.stored_segments and function.__module__ == job_queries.__name__:
        raise ValueError(
            f"{args.name} builds its own tables; give --segments to the job's own command instead"
        )
    options = (
        {"settings": settings}
        if "settings" in inspect.signature(function).parameters
        else {}
    )
    result = function(sources.spark, sources, **options)
    if args.output:
        table = StoredTable(sources.spark, f"{args.output}/{args.name}")
        table.replace(result)
        result = table.read()
    _show(result, args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthscope", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def add(handler: Callable, reads_segments: bool = False) -> argparse.ArgumentParser:
        command = commands.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        command.add_argument(
            "--data",
            required=True,
            help="the root of the delivery folders or flat tables",
        )
        command.add_argument(
            "--source",
            action="append",
            metavar="NAME=PATH",
            help="a source whose period folders lie elsewhere, such as ages=s3a://feeds/{country}/age",
        )
        command.add_argument(
            "--output",
            required=handler is not query,
            help="the folder for stored tables",
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print per table"
        )
        if reads_segments:
            command.add_argument(
                "--segments", help="the segment table (default: OUTPUT/segments)"
            )
        _add_settings(command)
        return command

    for handler in (segments, run, snapshots, backfill, validate, unpack, store):
        add(handler)
    for handler in (roles, reports):
        add(handler, reads_segments=True)
    add(countries).add_argument(
        "--redo",
        nargs="*",
        default=(),
        metavar="COUNTRY",
        help="rebuild even if finished",
    )
    add(refresh).add_argument(
        "--new-age-period", required=True, help="a prefix of the later run dates"
    )
    add(erase).add_argument(
        "--devices",
        required=True,
        help="Parquet with the opted-out devices in a column ifa",
    )
    querying = add(query)
    querying.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    querying.add_argument(
        "--segments",
        dest="stored_segments",
        help="a segment table for reports to start from",
    )
    exporting = add(export, reads_segments=True)
    exporting.add_argument("--segment")
    exporting.add_argument("--decision-maker", type=int, choices=(0, 1))
    exporting.add_argument("--has-wifi", type=int, choices=(0, 1))
    streaming = add(stream, reads_segments=True)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--every",
        help="keep running at an interval such as '10 minutes' (default: catch up once)",
    )
    streaming.add_argument(
        "--buckets",
        type=int,
        default=N_BUCKETS,
        help="hash buckets of a new stream's tables",
    )
    return parser


def _add_settings(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group("settings", argument_default=argparse.SUPPRESS)
    group.add_argument("--country")
    group.add_argument(
        "--snapshot", metavar="yyyyMM", help="one household snapshot (default: all)"
    )
    group.add_argument(
        "--age-period", help="a prefix of the age runs' dates, such as 2021-09"
    )
    group.add_argument("--band-column", choices=BAND_COLUMNS)
    for source in ("telco", "affluence", "app"):
        group.add_argument(
            f"--{source}-months",
            type=lambda text: tuple(text.split(",")),
            metavar="yyyyMM,...",
        )
    group.add_argument(
        "--as-of",
        type=date.fromisoformat,
        metavar="yyyy-MM-dd",
        help="for handset ages; default today",
    )
    group.add_argument(
        "--top-k",
        type=lambda text: int(text) or None,
        help="rows per cohort in reports; 0 for all",
    )
    group.add_argument(
        "--rules", type=Path, metavar="FILE", help="a JSON list of segment rules"
    )


def parse_settings(args: argparse.Namespace) -> Settings:
    given = {
        field.name: getattr(args, field.name)
        for field in fields(Settings)
        if field.name in args
    }
    if "rules" in given:
        given["rules"] = RuleSet.from_config(
            json.loads(given["rules"].read_text(encoding="utf-8"))
        )
    return Settings(**{"as_of": date.today(), **given})


def main(arguments: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(arguments)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hearthscope").setLevel(logging.INFO)
    try:
        settings = parse_settings(args)
        args.handler(_open_sources(args), settings, args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"hearthscope: {error}", file=sys.stderr)
        return 1
    return 0


def _open_sources(args: argparse.Namespace) -> Sources:
    spark = build_session()
    if args.source:
        return FolderSources(
            spark, args.data, dict(entry.partition("=")[::2] for entry in args.source)
        )
    return open_sources(spark, args.data)


def _segments_path(args: argparse.Namespace) -> str:
    return args.segments or f"{args.output}/segments"


def _show(rows: DataFrame, args: argparse.Namespace, title: str | None = None) -> None:
    if args.show:
        if title:
            print(title)
        rows.show(args.show, truncate=False)
