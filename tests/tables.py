"""Builders for small source tables used in tests. All IDs, names and data quality issues are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthscope.functions.values import OPT_OUT_ID
from hearthscope.segments.rules import AGE_BANDS
from hearthscope.sources.schemas import ALL_SOURCES

NAN, INFINITY = float("nan"), float("inf")

Tables = Mapping[str, Sequence[dict]]


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def household(household_id, members, **overrides) -> dict:
    row = {
        "household_id": household_id,
        "household_size": len(members or ()),
        "household_members": members,
    }
    return {
        **row,
        "home_state": "north",
        "country": "MY",
        "snapshot_month": "202109",
        **overrides,
    }


def age(ifa, band, **overrides) -> dict:
    return _device_row(ifa, prediction=band, run_date="2021-09-06") | overrides


def record(ifa, networks, **overrides) -> dict:
    """Build a telco row. Each network is a (carrier, connection type, volume) tuple or None."""
    fields = ("carrier", "carrier_con_type", "connection_brq", "mcc", "days_seen")
    statuses = networks and [
        network and dict(zip(fields, network)) for network in networks
    ]
    return _device_row(ifa, status_quintuples=statuses) | overrides


def affluence_row(ifa, score, **overrides) -> dict:
    return _device_row(ifa, final_score=score, final_affluence="mid") | overrides


def app_usage_row(ifa, category, request_count, **overrides) -> dict:
    return (
        _device_row(
            ifa,
            app_l1_name=category,
            brq_count=request_count,
            seen_at=utc("2021-04-10"),
        )
        | overrides
    )


def _device_row(ifa, **columns) -> dict:
    return {
        "ifa": ifa,
        "country": "MY",
        "data_month": "202104",
        "loaded_at": utc("2021-05-02"),
        **columns,
    }


def write_rows(path: Path, schema: StructType, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_tables(root: Path, **tables: Sequence[dict]) -> str:
    """Write all five source tables as unpartitioned Parquet files. Omitted tables are written empty."""
    for source in ALL_SOURCES:
        write_rows(
            root / f"{source.name}.parquet", source.schema, tables.get(source.name, ())
        )
    return str(root)


def deliver(root: Path, file_name: str = "part", **tables: Sequence[dict]) -> str:
    """Append rows to the country/period delivery partitions, writing one file per affected partition."""
    for source in ALL_SOURCES:
        rows_by_partition: dict[Path, list[dict]] = {}
        for row in tables.get(source.name, ()):
            rows_by_partition.setdefault(
                root / source.name / row["country"] / row[source.period], []
            ).append(row)
        for partition_dir, rows in rows_by_partition.items():
            write_rows(partition_dir / f"{file_name}.parquet", source.file_schema, rows)
    return str(root)


def generate_messy_tables(seed: int) -> Tables:
    """Generate random low-cardinality tables so that ties, shared devices, conflicts and invalid values are common."""
    rng = random.Random(seed)
    choice = rng.choice
    devices = [f"d{i}" for i in range(260)]
    edge_case_ids = [None, "", OPT_OUT_ID, OPT_OUT_ID, "D1", "d1", "d1"]
    # The last two values sort differently by code point than by UTF-16 code unit.
    edge_case_names = [None, "", "a ", "A", "o'x, y/z", "～", "\U0001f600"]
    states = [
        "north",
        "north",
        "south",
        "east",
        "None",
        "None",
        "none",
        *edge_case_names,
    ]
    months = [
        "202012",
        "202101",
        "202103",
        *["202104", "202105"] * 3,
        "202106",
        "202107",
    ]

    def random_name(prefix: str, cardinality: int) -> str | None:
        return (
            choice(edge_case_names)
            if rng.random() < 0.15
            else f"{prefix}{int(cardinality * rng.random() ** 3)}"
        )

    def random_device_id() -> str | None:
        return choice(edge_case_ids) if rng.random() < 0.08 else choice(devices)

    def random_country() -> str:
        return choice(["MY"] * 7 + ["ID"])

    def random_load_metadata(month: str) -> dict:
        cutoff = (utc(f"{month[:4]}-{month[4:]}-28") + timedelta(days=5)).replace(day=8)
        delay = choice([timedelta(days=days) for days in (-6, -6, -6, -3, 0, 40)])
        delay += timedelta(microseconds=choice([0, 0, -1, 1]))
        return {
            "country": random_country(),
            "data_month": month,
            "loaded_at": cutoff + delay,
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        duplicates = [dict(row) for row in rng.sample(rows, len(rows) // 8)]
        for row in duplicates[::2]:
            row["loaded_at"] = row.get("loaded_at", utc("2021-01-01")) + timedelta(
                days=20
            )
        return rng.sample(rows + duplicates, len(rows) + len(duplicates))

    households = []
    for household_id in [
        None,
        "",
        "H1",
        "～",
        "\U0001f600",
        *(f"h{i}" for i in range(110)),
    ]:
        members = [
            random_device_id()
            for _ in range(choice([0, 1, 1, 1, 2, 2, 2, 3, 3, 4, 5, 6, 9, 10]))
        ]
        state = choice(states)
        if households and rng.random() < 0.12:
            members = [*(households[-1]["household_members"] or []), random_device_id()]
        for snapshot in rng.choices(
            ["202106", "202107", "202109", "202110"], k=choice([1, 2, 3, 5])
        ):
            if rng.random() < 0.3:
                members = rng.sample([*members, random_device_id()], len(members))
                state = choice([state, choice(states)])
            size = choice([len(members)] * 20 + [None, 0, -1, 2, 6, -(2**31)])
            overrides = {
                "country": random_country(),
                "snapshot_month": snapshot,
                "home_state": state,
            }
            households.append(
                household(
                    household_id,
                    choice([members] * 30 + [None]),
                    household_size=size,
                    **overrides,
                )
            )
    households += [
        household(None, ["d1"], snapshot_month="202108"),
        household("h1", ["d1"], country="SG"),
    ]

    bands = [*AGE_BANDS, *AGE_BANDS, None, "unknown", "50 +"]
    run_dates = ["2021-08-23", "2021-09-06", "2021-09-06", "2021-09-20", "2021-10-04"]
    ages = [
        age(
            random_device_id(),
            choice(bands),
            label=choice(bands),
            run_date=choice(run_dates),
            **random_load_metadata("202109"),
        )
        for _ in range(520)
    ]

    def random_network() -> tuple | None:
        connection_type = choice(
            ["CELLULAR"] * 8 + ["WIFI", "WIFI", "wifi", "WIFI ", None]
        )
        volume = choice(
            [0.0, 1.0, 1.0, 2.0, 2.5, 7.25, -3.0, None, NAN, INFINITY, -INFINITY]
        )
        return (
            None
            if rng.random() < 0.04
            else (
                random_name("net", 28),
                connection_type,
                volume,
                choice(["502", None]),
                choice([1, 2]),
            )
        )

    release_dates = [
        "2019_september",
        "2016-june",
        "2019_10",
        "2022_march",
        "2018_september_refresh",
        "2017\U0001f600may",
    ]
    release_dates += [
        None,
        "",
        "2018",
        "2021_January",
        "2020_may ",
        "2019_9",
        "2019_13",
    ]
    release_dates += ["0999_may", "٢٠١٩_may", "2019_01,02"]
    telco = [
        record(
            random_device_id(),
            choice(
                [None]
                + [[random_network() for _ in range(choice([0, 1, 1, 2, 3, 4]))]] * 20
            ),
            device_year_released=choice(release_dates),
            platform=random_name("os", 3),
            device_vendor=random_name("maker", 30),
            device_category=random_name("kind", 25),
            device_model=random_name("model", 5),
            cel_connections_count=choice([None, 0, 3, 11]),
            wifi_connections_count=choice([None, None, 0, 5]),
            **random_load_metadata(choice(months)),
        )
        for _ in range(900)
    ]

    scores = [10.0, 10.0, 55.5, 90.0, 0.0, -1.0, None, NAN, INFINITY]
    affluence_classes = ["low", "mid", "ultra_high", "Mid", None]
    affluence = [
        affluence_row(
            random_device_id(),
            choice(scores),
            final_affluence=choice(affluence_classes),
            state_only=choice(states),
        )
        | random_load_metadata(choice(months))
        for _ in range(800)
    ]

    event_times = [
        None,
        utc("2021-03-31T23:59:59.999999"),
        utc("2021-04-01"),
        utc("2021-05-17T13:00"),
    ]
    apps = [
        app_usage_row(
            random_device_id(),
            random_name("topic", 26),
            choice([None, 0, 1, 1, 5, -2, 400]),
            **random_load_metadata(choice(months)),
        )
        | {"app_bundle": random_name("app", 400), "seen_at": choice(event_times)}
        for _ in range(1500)
    ]
    tables = {
        "households": households,
        "ages": ages,
        "telco": telco,
        "affluence": affluence,
        "apps": apps,
    }
    return {source: add_duplicates(rows) for source, rows in tables.items()}
