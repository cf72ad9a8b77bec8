"""Tests for streaming jobs across micro-batches, covering late files, interruptions and batch replay."""

import os

import pytest

from hearthscope import Market, Settings, open_sources
from hearthscope.sources.stored import StoredTable
from hearthscope.streaming.devices import (
    CarrierAffluence,
    LatestAffluence,
    MultiSimDevices,
)
from hearthscope.streaming.households import (
    DailySegmentUsage,
    HouseholdWifi,
    SegmentAssignments,
)
from hearthscope.streaming.ingest import ConnectionIngest
from hearthscope.streaming.runner import ROCKSDB_PROVIDER, STATE_STORE_CONFIG_KEY
from tests.comparing import assert_rows_equal
from tests.tables import NAN, age, deliver, affluence_row, household, record, utc

JOBS = {
    "stream_connection_ingest": ConnectionIngest,
    "stream_latest_affluence": LatestAffluence,
    "stream_multi_sim_devices": MultiSimDevices,
    "stream_carrier_affluence": CarrierAffluence,
    "stream_segment_assignments": SegmentAssignments,
    "stream_household_wifi": HouseholdWifi,
    "stream_daily_segment_usage": DailySegmentUsage,
}


@pytest.fixture(scope="module")
def segments(spark, messy_data):
    return Market.open(spark, messy_data).keep("segments").segments


def test_higher_priority_family_segment_replaces_previous_assignment(
    spark, tmp_path, stopped_before_commit
):
    raw_dir = tmp_path / "raw"
    members = ["a", "b", "c"]
    deliver(raw_dir, households=[household("h", members)], ages=[age("a", "25-34")])
    job = SegmentAssignments(open_sources(spark, raw_dir), str(tmp_path / "out"))
    assert_rows_equal(
        job.catch_up(), [("h", ifa, "starting_family") for ifa in members]
    )
    deliver(raw_dir, "later", ages=[age("b", "35-49")])
    with stopped_before_commit("out/assignments"):
        job.catch_up()
    assert_rows_equal(job.catch_up(), [("h", ifa, "nuclear_family") for ifa in members])
    job.assignments._compact_after = 1
    job.assignments.upsert(job.assignments.read().limit(0))
    assert spark.read.parquet(job.assignments.path).count() == len(members)
    assert_rows_equal(job.result(), [("h", ifa, "nuclear_family") for ifa in members])


def test_only_new_and_changed_multi_sim_devices_are_published(spark, tmp_path):
    def make_cellular_record(ifa, carrier, month):
        return record(ifa, [(carrier, "CELLULAR", 1)], data_month=month)

    raw_dir = tmp_path / "raw"
    deliver(
        raw_dir,
        telco=[
            make_cellular_record(ifa, *carrier_month)
            for ifa in "ab"
            for carrier_month in (("X", "202104"), ("Y", "202106"))
        ],
    )
    job = MultiSimDevices(open_sources(spark, raw_dir), str(tmp_path / "out"))
    assert_rows_equal(job.catch_up(), [("a", 2, "202106"), ("b", 2, "202106")])
    deliver(
        raw_dir,
        "late",
        telco=[
            make_cellular_record("a", "Y", "202103"),
            make_cellular_record("b", "X", "202105"),
        ],
    )
    assert_rows_equal(job.catch_up(), [("a", 2, "202104"), ("b", 2, "202106")])
    published_df = spark.read.parquet(job.table.path).select("ifa", "since_month")
    assert_rows_equal(published_df, [("a", "202106"), ("b", "202106"), ("a", "202104")])


def test_file_with_old_mtime_is_processed_without_overwriting_newer_scores(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    deliver(raw_dir, affluence=[affluence_row("a", 10, data_month="202106")])
    job = LatestAffluence(open_sources(spark, raw_dir), str(tmp_path / "out"))
    job.catch_up()
    deliver(raw_dir, "late", affluence=[affluence_row("a", 99), affluence_row("b", 5)])
    old_mtime = utc("2021-05-01").timestamp()
    os.utime(raw_dir / "affluence/MY/202104/late.parquet", (old_mtime, old_mtime))
    assert_rows_equal(
        job.catch_up().select("ifa", "final_score"), [("a", 10.0), ("b", 5.0)]
    )


def test_ingest_deduplicates_resent_records_and_keeps_near_duplicates(spark, tmp_path):
    first_network = ("X", "WIFI", NAN, "502", 1)
    second_network = ("X", "WIFI", NAN, "502", 2)
    network_lists = (
        [first_network, second_network],
        [second_network, first_network],
        [None],
        [(None, None, None)],
    )
    records = [
        *(record("a", networks) for networks in network_lists),
        record("a", []),
        record("", [first_network]),
    ]
    deliver(tmp_path / "raw", telco=records)
    deliver(
        tmp_path / "raw",
        "resent",
        telco=[row | {"loaded_at": utc("2022-01-01")} for row in records],
    )
    job = ConnectionIngest(
        open_sources(spark, tmp_path / "raw"), str(tmp_path / "out"), files_per_batch=1
    )
    assert_rows_equal(
        job.catch_up(),
        [("MY", "202104", "WIFI", 4, 1, 0.0), ("MY", "202104", None, 2, 1, 0.0)],
    )
    quarantined_df = (
        StoredTable(spark, str(tmp_path / "out/quarantine"))
        .read()
        .select("ifa", "reason")
    )
    assert_rows_equal(quarantined_df, [("a", "no_networks"), ("", "unusable_id")])


def test_stream_restart_rejects_changed_settings(spark, tmp_path):
    sources = open_sources(
        spark, deliver(tmp_path / "raw", affluence=[affluence_row("a", 10)])
    )
    LatestAffluence(sources, str(tmp_path / "out")).catch_up()
    with pytest.raises(ValueError, match="other settings"):
        LatestAffluence(
            sources, str(tmp_path / "out"), Settings(country="ID")
        ).catch_up()


@pytest.mark.parametrize("job_class", [HouseholdWifi, DailySegmentUsage])
def test_stream_restart_rejects_changed_segments(spark, segments, tmp_path, job_class):
    sources = open_sources(spark, tmp_path / "raw")
    output_dir = str(tmp_path / "out")
    job_class(sources, output_dir, segments).catch_up()
    with pytest.raises(ValueError, match="other segments"):
        job_class(sources, output_dir, segments.filter("ifa != 'd1'")).catch_up()


def test_segment_assignments_restart_rejects_changed_households(spark, tmp_path):
    sources = open_sources(
        spark, deliver(tmp_path / "raw", households=[household("h", ["a"])])
    )
    assert SegmentAssignments(sources, str(tmp_path / "out")).catch_up().isEmpty()
    deliver(tmp_path / "raw", "late", households=[household("new", ["b"])])
    with pytest.raises(ValueError, match="other households"):
        SegmentAssignments(sources, str(tmp_path / "out")).catch_up()


def test_households_default_to_having_wifi_until_telco_data_arrives(spark, tmp_path):
    raw_dir = deliver(
        tmp_path / "raw", households=[household("h", ["a"])], ages=[age("a", "18-24")]
    )
    job = HouseholdWifi(
        open_sources(spark, raw_dir),
        str(tmp_path / "out"),
        Market.open(spark, raw_dir).segments,
    )
    assert_rows_equal(job.catch_up(), [("h", 1, None, None)])
    deliver(tmp_path / "raw", telco=[record("a", [("X", "CELLULAR", 1)])])
    assert_rows_equal(job.catch_up(), [("h", 0, None, "202104")])


@pytest.mark.parametrize(
    "job_class", [SegmentAssignments, MultiSimDevices, ConnectionIngest]
)
def test_single_device_batch_scans_one_bucket_per_table(
    spark, tmp_path, monkeypatch, job_class
):
    def deliver_batch(file_name, device_ids, band, carriers):
        telco_records = [
            record(ifa, [(carrier, "CELLULAR", 1) for carrier in carriers])
            for ifa in device_ids
        ]
        deliver(
            tmp_path / "raw",
            file_name,
            ages=[age(ifa, band) for ifa in device_ids],
            telco=telco_records,
        )

    device_ids = [f"d{i}" for i in range(100)]
    raw_dir = deliver(
        tmp_path / "raw",
        households=[household(f"home of {ifa}", [ifa]) for ifa in device_ids],
    )
    deliver_batch("first", device_ids, "18-24", "XY")
    job = job_class(open_sources(spark, raw_dir), str(tmp_path / "out"))
    initial_rows = job.catch_up().collect()

    original_scan = StoredTable._scan
    dirs_per_scan = []

    def spy_on_scan(table, *args):
        df = original_scan(table, *args)
        dirs_per_scan.append({os.path.dirname(file) for file in df.inputFiles()})
        return df

    deliver_batch("second", ["d7"], "50+", "Z")
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "_scan", spy_on_scan)
        job.start().awaitTermination()
    assert dirs_per_scan and all(len(bucket_dirs) == 1 for bucket_dirs in dirs_per_scan)
    assert len(set(job.result().collect()) - set(initial_rows)) == 1


def test_running_stream_discovers_new_partitions_and_uses_rocksdb_state_store(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "out"
    job = MultiSimDevices(
        open_sources(
            spark, deliver(raw_dir, telco=[record("a", [("X", "CELLULAR", 1)])])
        ),
        str(output_dir),
    )
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.result().isEmpty()
        deliver(
            tmp_path / "next",
            telco=[record("a", [("Y", "CELLULAR", 1)], data_month="202105")],
        )
        (tmp_path / "next/telco/MY/202105").rename(raw_dir / "telco/MY/202105")
        # Wait twice: the first call may return after a file listing that started before the new partition existed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.result(), [("a", 2, "202105")])
    assert ROCKSDB_PROVIDER in (output_dir / "checkpoint/offsets/0").read_text()
    assert spark.conf.get(STATE_STORE_CONFIG_KEY, None) is None
