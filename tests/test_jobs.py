"""Tests for batch job recovery, idempotency and incremental processing."""

import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from hearthscope import Market, Settings, open_sources
from hearthscope.jobs.backfill import aggregate_category_totals, run_backfill
from hearthscope.jobs.queries import report_from_stored_segments
from hearthscope.jobs.refresh import refresh_segment_table
from hearthscope.jobs.report_job import run_both_jobs
from hearthscope.jobs.segment_job import (
    run_segment_job,
    segment_all_countries,
    build_segment_stage,
)
from hearthscope.jobs.snapshots import merge_snapshots
from hearthscope.quality.validation import run_validation
from hearthscope.reports.pack import REPORTS
from hearthscope.segments.rules import AGE_BANDS
from hearthscope.sources.schemas import HOUSEHOLDS, SchemaError
from hearthscope.sources.stored import StoredTable, read_segments
from tests.comparing import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.tables import age, deliver, household, app_usage_row, utc, write_tables


def list_commits(output: Path) -> set[str]:
    return {
        str(file.relative_to(output)) for file in output.glob("**/_commits/[0-9]*.json")
    }


def tables_written_since(commits_before: set[str], output: Path) -> set[str]:
    return {
        commit.partition("/_commits")[0]
        for commit in list_commits(output) - commits_before
    }


def test_interrupted_run_resumes_only_unfinished_stage(
    spark, messy_rows, messy_data, tmp_path, stopped_before_commit
):
    sources = open_sources(spark, deliver(tmp_path / "raw", **messy_rows))
    output = tmp_path / "out"
    with stopped_before_commit("reports/top_states"):
        run_both_jobs(sources, str(output))
    commits_before = list_commits(output)
    assert_matches_sql(
        run_both_jobs(sources, str(output)), messy_data, "run_end_to_end"
    )
    assert tables_written_since(commits_before, output) == {"reports/top_states"}
    assert {folder.name for folder in (output / "reports").iterdir()} == {
        *REPORTS,
        "segment_totals",
        "segment_sizes",
    }
    segments = StoredTable(spark, str(output / "segments"))
    assert segments.note()["n_rows"] == segments.read().count()


def test_missing_input_fails_before_writing_output(spark, messy_rows, tmp_path):
    root = deliver(
        tmp_path / "raw", **{**messy_rows, "apps": [app_usage_row("a", "games", 1)]}
    )
    with pytest.raises(FileNotFoundError, match="apps/MY/202105"):
        run_both_jobs(open_sources(spark, root), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_changed_settings_or_inputs_invalidate_stage(spark, tmp_path):
    root = deliver(
        tmp_path / "raw",
        households=[household("h", ["a"])],
        ages=[age("a", "18-24", label="50+")],
    )

    def build_stage(**options):
        return build_segment_stage(
            Market.open(spark, root, Settings(**options)), str(tmp_path / "segments")
        )

    build_stage().run()
    assert build_stage().is_finished() and build_stage(top_k=3).is_finished()
    assert not build_stage(band_column="label").is_finished()
    deliver(tmp_path / "raw", "late", ages=[age("a", "50+")])
    assert not build_stage().is_finished()


def test_rerun_overwrites_complete_or_partial_segment_table(
    spark, tmp_path, stopped_before_commit
):
    root = deliver(
        tmp_path / "raw",
        households=[household("h", ["a"])],
        ages=[age("a", "18-24", label="50+")],
    )
    sources = open_sources(spark, root)
    output = str(tmp_path / "out")
    with stopped_before_commit("out/segments"):
        run_segment_job(sources, output)
    with pytest.raises(FileNotFoundError):
        read_segments(spark, f"{output}/segments")
    run_segment_job(sources, output)
    run_segment_job(sources, output, Settings(band_column="label"))
    for table in (
        read_segments(spark, f"{output}/segments"),
        spark.read.parquet(f"{output}/segments"),
    ):
        assert_rows_equal(table, [("north", "h", ["a"], 1, "a", "empty_nesters")])
    assert_rows_equal(
        spark.read.parquet(f"{output}/reports/segment_sizes"), [("empty_nesters", 1, 1)]
    )


@pytest.mark.parametrize("write", [deliver, write_tables])
def test_detects_corrected_file_with_same_name_and_row_count(spark, tmp_path, write):
    households = [household("h", ["a"])]
    output = str(tmp_path / "out")
    sources = open_sources(
        spark, write(tmp_path / "raw", households=households, ages=[age("a", "18-24")])
    )
    run_segment_job(sources, output, resume=True)
    write(tmp_path / "raw", households=households, ages=[age("a", "50+")])
    assert_rows_equal(
        run_segment_job(sources, output, resume=True).select("segment"),
        [("empty_nesters",)],
    )


def test_read_segments_accepts_plain_parquet_with_valid_schema(
    spark, messy_data, tmp_path
):
    segments = Market.open(spark, messy_data).segment_table
    segments.write.parquet(str(tmp_path / "whole"))
    loaded_df = read_segments(spark, str(tmp_path / "whole"))
    assert_matches_sql(loaded_df, messy_data, "build_segments")
    loaded_df.drop("segment").write.parquet(str(tmp_path / "unlabelled"))
    with pytest.raises(SchemaError, match="segment is missing"):
        read_segments(spark, str(tmp_path / "unlabelled"))


def test_report_reads_only_latest_segment_table_after_overwrite(
    spark, messy_rows, messy_data, tmp_path
):
    july = [
        row for row in messy_rows["households"] if row["snapshot_month"] == "202107"
    ]
    month_start_rows = fetch_sql_rows(
        write_tables(tmp_path, **{**messy_rows, "households": july}), "avg_device_age"
    )
    expected = [
        (
            segment,
            role,
            date(2021, 10, 19),
            *(None if mean is None else mean + 18 / 31 for mean in means),
        )
        for segment, role, *means in month_start_rows
    ]
    assert_rows_equal(
        report_from_stored_segments(spark, messy_data, snapshot="202107"), expected
    )


def test_countries_are_committed_and_reprocessed_independently(
    spark, messy_data, tmp_path, stopped_before_commit
):
    sources = open_sources(spark, messy_data)
    with stopped_before_commit("/MY/"):
        segment_all_countries(sources, str(tmp_path))
    commits_before = list_commits(tmp_path)
    segment_all_countries(sources, str(tmp_path))
    assert tables_written_since(commits_before, tmp_path) == {"MY/202110"}
    commits_before = list_commits(tmp_path)
    counts = segment_all_countries(sources, str(tmp_path), redo=["ID"])
    assert tables_written_since(commits_before, tmp_path) == {"ID/202110"}
    assert_matches_sql(counts, messy_data, "build_segments_all_countries")
    parquet_counts = (
        spark.read.parquet(str(tmp_path / "ID/202110")).groupBy("segment").count()
    )
    assert_rows_equal(
        parquet_counts,
        counts.filter("country = 'ID'").select("segment", "n_rows").collect(),
    )


def test_refresh_matches_full_rebuild_and_is_atomic_and_idempotent(
    spark, messy_rows, messy_data, tmp_path, stopped_before_commit
):
    sources = open_sources(spark, messy_data)
    output = tmp_path / "out"
    table = StoredTable(spark, str(output / "segments"))
    build_segment_stage(Market(sources), table.path).run()
    with stopped_before_commit("out/segments"):
        refresh_segment_table(sources, str(output), "2021-10")
    assert_matches_sql(table.read(), messy_data, "build_segments")

    refresh_segment_table(sources, str(output), "2021-10")
    ages = [
        row
        for row in messy_rows["ages"]
        if row["country"] == "MY" and row["prediction"] in AGE_BANDS
    ]
    october = [
        row | {"run_date": "2021-09-30"}
        for row in ages
        if row["run_date"].startswith("2021-10")
    ]
    unchanged = [
        row for row in ages if row["ifa"] not in {update["ifa"] for update in october}
    ]
    rebuilt_dir = write_tables(
        tmp_path / "rebuilt",
        households=messy_rows["households"],
        ages=october + unchanged,
    )
    assert_matches_sql(table.read(), rebuilt_dir, "build_segments")

    commits_before = list_commits(output)
    assert_matches_sql(
        refresh_segment_table(sources, str(output), "2021-10"),
        messy_data,
        "refresh_segments",
    )
    assert list_commits(output) == commits_before
    with pytest.raises(ValueError, match="other deliveries or settings"):
        refresh_segment_table(
            sources, str(output), "2021-10", replace(Settings(), band_column="label")
        )


def test_refresh_ingests_late_arriving_files_for_earlier_month(spark, tmp_path):
    raw = tmp_path / "raw"
    output = str(tmp_path / "out")
    ages = [
        age("a", "18-24"),
        age("b", "18-24"),
        age("a", "50+", run_date="2021-10-04"),
    ]
    sources = open_sources(
        spark,
        deliver(
            raw, households=[household("A", ["a"]), household("B", ["b"])], ages=ages
        ),
    )
    build_segment_stage(Market(sources), f"{output}/segments").run()
    refresh_segment_table(sources, output, "2021-10")
    deliver(
        raw,
        "late",
        ages=[
            age("b", "50+", run_date="2021-10-04"),
            age("a", "18-24", run_date="2021-11-01"),
        ],
    )
    refresh_segment_table(sources, output, "2021-11")
    segments = read_segments(spark, f"{output}/segments").select("ifa", "segment")
    assert_rows_equal(segments, [("a", "singles"), ("b", "empty_nesters")])


def test_merge_handles_out_of_order_snapshots(
    spark, messy_rows, messy_data, tmp_path, stopped_before_commit
):
    def in_first_batch(row: dict) -> bool:
        return (row["country"], row["snapshot_month"]) == ("MY", "202109")

    output = tmp_path / "out"
    deliver(
        tmp_path / "raw",
        households=[row for row in messy_rows["households"] if in_first_batch(row)],
    )
    sources = open_sources(spark, tmp_path / "raw")
    merge_snapshots(sources, str(output))
    deliver(
        tmp_path / "raw",
        households=[row for row in messy_rows["households"] if not in_first_batch(row)],
    )
    with stopped_before_commit("0000000003.json"):
        merge_snapshots(sources, str(output))
    merge_snapshots(sources, str(output))
    commits_before = list_commits(output)
    merged = merge_snapshots(sources, str(output))
    assert list_commits(output) == commits_before
    assert merged.filter("NOT n_members <=> array_size(household_members)").isEmpty()
    assert_matches_sql(
        merged.drop("household_members", "snapshots"),
        messy_data,
        "merge_household_snapshots",
    )


def test_merging_late_and_corrected_snapshot_files_matches_full_rebuild(
    spark, tmp_path
):
    raw = tmp_path / "raw"
    august = {"snapshot_month": "202108"}
    sources = open_sources(
        spark,
        deliver(
            raw, households=[household("A", ["old"], **august), household("A", ["a"])]
        ),
    )
    merge_snapshots(sources, str(tmp_path / "out"))
    for file_name, rows, expected in [
        (
            "late",
            [household("A", ["a", "b"]), household("B", ["b"])],
            [("A", 2, True), ("B", 1, True)],
        ),
        ("late", [household("C", ["c"])], [("A", 1, True), ("C", 1, True)]),
        ("part", [household("C", ["c", "d"])], [("A", 1, False), ("C", 2, True)]),
    ]:
        deliver(raw, file_name, households=rows)
        merged = merge_snapshots(sources, str(tmp_path / "out"))
        assert_rows_equal(
            merged.select("household_id", "household_size", "is_active"), expected
        )
    assert_rows_equal(
        merged, merge_snapshots(sources, str(tmp_path / "fresh")).collect()
    )


def corrupt_preserving_metadata(file: Path) -> None:
    """Zero out a test file, preserving its size and mtime so it looks unchanged but fails on read."""
    file_stat = file.stat()
    file.write_bytes(bytes(file_stat.st_size))
    os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


@pytest.mark.parametrize(
    ("write", "file"),
    [(deliver, "apps/MY/202104/part.parquet"), (write_tables, "apps.parquet")],
)
def test_backfill_reads_no_app_files_when_inputs_are_unchanged(
    spark, tmp_path, write, file
):
    raw = write(tmp_path / "raw", apps=[app_usage_row("a", "games", 5)])
    initial_rows = run_backfill(
        open_sources(spark, raw), str(tmp_path / "out")
    ).collect()
    corrupt_preserving_metadata(Path(raw, file))
    assert_rows_equal(
        run_backfill(open_sources(spark, raw), str(tmp_path / "out")), initial_rows
    )


def test_backfill_applies_correction_without_reading_other_months(spark, tmp_path):
    raw = tmp_path / "raw"
    late = app_usage_row("b", "games", 100, loaded_at=utc("2021-06-01"))
    deliver(
        raw,
        apps=[
            app_usage_row("a", "games", 5),
            late,
            app_usage_row("a", "games", 7, data_month="202105"),
        ],
    )
    run_backfill(open_sources(spark, raw), str(tmp_path / "out"))
    corrupt_preserving_metadata(raw / "apps/MY/202105/part.parquet")
    for april, requests in ([app_usage_row("a", "games", 6), late], 106), (
        [app_usage_row("a", "games", 6)],
        6,
    ):
        run_backfill(
            open_sources(spark, deliver(raw, apps=april)), str(tmp_path / "out")
        )
        monthly_totals = (
            spark.read.parquet(str(tmp_path / "out"))
            .groupBy("data_month")
            .sum("sum_brq")
        )
        assert_rows_equal(monthly_totals, [(202104, requests), (202105, 7)])


def test_backfill_rewrites_only_partitions_with_new_data(
    spark, tmp_path, stopped_before_commit
):
    raw, output = tmp_path / "raw", tmp_path / "out"
    april = app_usage_row("a", "games", 5)
    may = app_usage_row("a", "games", 7, data_month="202105")

    def backfill():
        return aggregate_category_totals(
            run_backfill(open_sources(spark, raw), str(output))
        )

    deliver(raw, apps=[april, may])
    backfill()
    (may_file,) = output.glob("country=MY/data_month=202105/*.parquet")
    late_arrival = {"loaded_at": utc("2021-05-08")}
    deliver(
        raw,
        "late",
        apps=[april | late_arrival, app_usage_row("b", "games", 100, **late_arrival)],
    )
    backfill()
    assert may_file.exists()

    # An on-time row triggers a reload of April. Interrupt the job before it re-merges April's late-arriving rows.
    deliver(
        raw,
        "straggler",
        apps=[app_usage_row("c", "games", None, loaded_at=utc("2021-05-07T23:59:59"))],
    )
    with stopped_before_commit("0000000005.json"):
        backfill()
    may_totals = ("MY", "202105", "games", 1, 0, 1, 7, 0)
    on_time_totals = aggregate_category_totals(StoredTable(spark, str(output)).read())
    assert_rows_equal(
        on_time_totals, [("MY", "202104", "games", 2, 0, 2, 5, 0), may_totals]
    )
    backfill()
    commits_before = list_commits(output)
    assert_rows_equal(
        backfill(), [("MY", "202104", "games", 3, 1, 3, 105, 100), may_totals]
    )
    assert list_commits(output) == commits_before


def test_validation_splits_all_input_rows_into_accepted_and_quarantined(
    spark, messy_data, tmp_path
):
    sources = open_sources(spark, messy_data)
    assert (
        run_validation(sources, str(tmp_path)).select("reason").distinct().count() == 7
    )
    stored_df = StoredTable(spark, str(tmp_path)).read()
    assert_rows_equal(
        stored_df.drop("reason", "verdict"), sources.read(HOUSEHOLDS).collect()
    )
    assert {folder.name for folder in tmp_path.glob("verdict=*")} == {
        "verdict=accepted",
        "verdict=quarantine",
    }
