"""Test device erasure against baseline sources with the devices already removed."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from hearthscope import open_sources
from hearthscope.functions.values import OPT_OUT_ID
from hearthscope.jobs import queries
from hearthscope.jobs.erasure import DeviceStore, erase_devices
from hearthscope.sources.schemas import ALL_SOURCES, APPS, HOUSEHOLDS
from tests.comparing import assert_rows_equal, fetch_sql_rows
from tests.tables import age, make_df, household, app_usage_row, write_tables


def collect_device_lists(tables, data_dir):
    """Return each row's device IDs, grouped by partition: (table, country, period or segment)."""
    partitions = defaultdict(list)
    for source in ALL_SOURCES:
        for row in tables[source.name]:
            device_ids = (
                row["household_members"] or [] if source is HOUSEHOLDS else [row["ifa"]]
            )
            partitions[source.name, row["country"], row[source.period]].append(
                device_ids
            )
    for *_, ifa, segment in fetch_sql_rows(data_dir, "build_segments"):
        partitions["segments", "MY", segment].append([ifa])
    return partitions


def test_erasure_reports_exact_audit_counts_and_removes_ids_from_all_files(
    spark, messy_rows, tmp_path, monkeypatch
):
    ids_to_erase = {f"d{i}" for i in range(0, 260, 7)}
    opt_out_rows = [
        age(ifa, "50+", label="undisclosed", country="ID")
        for ifa in (*ids_to_erase, None, "", OPT_OUT_ID)
    ]
    input_tables = {**messy_rows, "ages": [*messy_rows["ages"], *opt_out_rows]}
    erased_tables = {
        name: [row for row in rows if row.get("ifa") not in ids_to_erase]
        for name, rows in input_tables.items()
    }
    erased_tables["households"] = [
        row
        | {
            "household_members": (members := row["household_members"])
            and [m for m in members if m not in ids_to_erase]
        }
        for row in input_tables["households"]
    ]
    before = collect_device_lists(
        input_tables, write_tables(tmp_path / "whole", **input_tables)
    )
    after = collect_device_lists(
        erased_tables, write_tables(tmp_path / "erased", **erased_tables)
    )
    partitions = {*before, *after}

    def count_distinct_devices(device_lists):
        return len({ifa for device_ids in device_lists for ifa in device_ids} - {None})

    monkeypatch.setattr(queries, "new_run_folder", lambda *_: str(tmp_path / "store"))
    expected = [
        (
            *key,
            *(
                count(state[key])
                for count in (len, count_distinct_devices)
                for state in (before, after)
            ),
        )
        for key in partitions
    ]
    assert_rows_equal(
        queries.erase_opted_out_devices(spark, str(tmp_path / "whole")), expected
    )
    rows = [
        row
        for file in tmp_path.glob("store/**/part-*")
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    stored_ids = {
        ifa
        for row in rows
        for ifa in (row.get("ifa"), *(row.get("household_members") or ()))
    }
    assert stored_ids and not stored_ids & ids_to_erase


def test_interrupted_erasure_completes_on_retry_and_skips_unaffected_partitions(
    spark, tmp_path, stopped_before_commit
):
    raw_dir = write_tables(
        tmp_path / "raw",
        households=[household("h", ["gone", None, "b", "gone", "a"])],
        ages=[age("gone", "35-49"), age("a", "25-34")],
        apps=[
            app_usage_row("gone", "games", 1),
            app_usage_row("a", "games", 2),
            app_usage_row("a", "games", 3, data_month="202105"),
        ],
    )
    store = DeviceStore(spark, str(tmp_path / "store"))
    ids_to_erase_df = make_df(spark, "ifa string", [("gone",)])
    store.load(open_sources(spark, raw_dir))
    (unaffected_file,) = Path(store.location(APPS)).glob(
        "country=MY/data_month=202105/part-*"
    )
    with stopped_before_commit("ages.parquet"):
        erase_devices(store, ids_to_erase_df)
    erase_devices(store, ids_to_erase_df)
    assert unaffected_file.exists()
    assert_rows_equal(store.read(APPS).select("brq_count"), [(2,), (3,)])
    assert_rows_equal(
        store.segments.read(),
        [("north", "h", [None, "b", "a"], 5, ifa, "starting_family") for ifa in "ab"],
    )

    superseded_dirs = store.superseded_folders()
    assert (
        erase_devices(store, ids_to_erase_df)
        .filter("rows_before != rows_after")
        .isEmpty()
    )
    assert store.superseded_folders() == superseded_dirs
