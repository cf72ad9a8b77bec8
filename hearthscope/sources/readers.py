"""Read the raw sources by country and period, from delivery folders or from flat tables."""

from __future__ import annotations

import operator
import posixpath
import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hearthscope.functions.periods import extract_period_from_path
from hearthscope.plans.parallel import run_concurrently
from hearthscope.sources.filesystem import FileSystem
from hearthscope.sources.fingerprints import (
    FILE_METADATA_COLUMNS,
    file_fingerprint,
    list_file_metadata,
    compute_fingerprint,
)
from hearthscope.sources.schemas import ALL_SOURCES, Source, check_schema, empty_table

Periods = Sequence[str] | None

# Valid both as a glob and as a regular expression, like `Source.period_pattern`.
COUNTRY_PATTERN = "[A-Z][A-Z]"


class Delivery(NamedTuple):
    country: str
    period: str

    def is_chosen(self, country: str | None, periods: Periods) -> bool:
        return country in (None, self.country) and (
            periods is None or self.period.startswith(tuple(periods))
        )


class Sources(ABC):
    """Base reader for the raw sources on any Hadoop-compatible file system.

    `periods` are prefixes, so `2021-09` matches every run in that month. None selects all countries or periods.
    Returned rows always include `country` and the source's period column.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    @abstractmethod
    def location(self, source: Source) -> str:
        """Return the path or path template of a source."""

    @abstractmethod
    def read(
        self, source: Source, country: str | None = None, periods: Periods = None
    ) -> DataFrame:
        """Read the selected deliveries after validating them against the declared schema."""

    @abstractmethod
    def deliveries(
        self, source: Source, country: str | None = None, periods: Periods = None
    ) -> list[Delivery]:
        """List the existing deliveries that match the filters, sorted by country and then period."""

    @abstractmethod
    def fingerprints(
        self, source: Source, country: str | None = None, periods: Periods = None
    ) -> dict[Delivery, str]:
        """Return a fingerprint per selected delivery that changes when a late or corrected file changes its rows."""

    @abstractmethod
    def file_fingerprint(self, source: Source) -> str:
        """Return a fingerprint that changes when any of the source's files does. Lists files without reading rows."""

    @abstractmethod
    def stream(self, source: Source, files_per_batch: int) -> DataFrame:
        """Stream all existing and future files of a source using its declared schema."""

    def read_deliveries(
        self, source: Source, deliveries: Collection[Delivery]
    ) -> DataFrame:
        """Read only the given deliveries, or return an empty DataFrame if there are none."""
        country_dfs = [
            self.read(
                source,
                country,
                sorted(d.period for d in deliveries if d.country == country),
            )
            for country in sorted({d.country for d in deliveries})
        ]
        return (
            reduce(DataFrame.unionByName, country_dfs)
            if country_dfs
            else empty_table(self.spark, source.schema)
        )

    def _stream_reader(self, files_per_batch: int) -> DataStreamReader:
        # By default Spark skips files over a week older than the newest one, which could drop late deliveries.
        return self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )


class TableSources(Sources):
    """One Parquet table per source, `<root>/<source>.parquet`, with country and period as columns or partitions."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._schemas: dict[str, StructType] = {}

    def location(self, source: Source) -> str:
        return f"{self.root}/{source.name}.parquet"

    def read(
        self, source: Source, country: str | None = None, periods: Periods = None
    ) -> DataFrame:
        df = self._table(source)
        if country is not None:
            df = df.filter(F.col("country") == country)
        if periods is not None:
            df = df.filter(
                reduce(
                    operator.or_,
                    map(F.col(source.period).startswith, periods),
                    F.lit(False),
                )
            )
        return df

    def deliveries(
        self, source: Source, country: str | None = None, periods: Periods = None
    ) -> list[Delivery]:
        rows = (
            self.read(source, country, periods)
            .select("country", source.period)
            .distinct()
            .collect()
        )
        return sorted(Delivery(*row) for row in rows)

    def fingerprints(
        self, source: Source, country: str | None = None, periods: Periods = None
    ) -> dict[Delivery, str]:
        """Hash file metadata, or the rows if periods share files, since metadata can't show which period changed."""
        df = self.read(source, country, periods)
        if self._is_partitioned(source):
            metadata_columns = (
                f"_metadata.file_{field}"
                for field in ("path", "size", "modification_time")
            )
            df = df.select("country", source.period, *metadata_columns).distinct()
        return _fingerprint_deliveries(df, source, df.columns)

    def file_fingerprint(self, source: Source) -> str:
        return file_fingerprint(self.spark, self.location(source))

    def stream(self, source: Source, files_per_batch: int) -> DataFrame:
        path = self.location(source)
        fs = FileSystem(self.spark, path)
        missing_columns = (
            set(source.schema.names) - set(self._table(source).columns)
            if fs.names(path)
            else ()
        )
        # Streaming a single or not-yet-created file needs a glob, but partition discovery needs a plain folder path.
        if not fs.exists(path) or fs.is_file(path):
            path = f"{self.root}/{{{source.name}.parquet}}"
        return (
            self._stream_reader(files_per_batch)
            .schema(source.schema)
            .parquet(path)
            .drop(*missing_columns)
        )

    def _table(self, source: Source) -> DataFrame:
        """Read the table's current files, using the schema validated and cached on first access."""
        if source.name not in self._schemas:
            schema = self.spark.read.parquet(self.location(source)).schema
            # Spark infers partition values such as `data_month=202104` as numbers or dates, so use the declared type.
            if self._is_partitioned(source):
                schema = StructType(
                    [
                        source.schema[f.name] if f.name == source.period else f
                        for f in schema
                    ]
                )
            check_schema(schema, source.schema, self.location(source), source.optional)
            self._schemas[source.name] = schema
        return self.spark.read.schema(self._schemas[source.name]).parquet(
            self.location(source)
        )

    def _is_partitioned(self, source: Source) -> bool:
        path = self.location(source)
        return FileSystem(self.spark, path).has_match(
            f"{path}/{{{source.period}=*,*=*/{source.period}=*}}"
        )


class FolderSources(Sources):
    """Deliveries stored as `<root>/<source>/<country>/<period><any suffix>/`, identified only by their paths.

    `locations` overrides the parent path of the period folders by source name, such as `s3a://feeds/{country}/age`.
    Requesting a period with no folder raises an error, unless `missing_is_empty` is set to treat it as empty. A folder
    without files is a delivery in progress: a stream waits for it, and a batch read raises an error with its path.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        locations: Mapping[str, str] | None = None,
        missing_is_empty: bool = False,
    ) -> None:
        super().__init__(spark, root)
        self.missing_is_empty = missing_is_empty
        self._locations = {
            source.name: f"{self.root}/{source.name}/{{country}}"
            for source in ALL_SOURCES
        }
        for name, location in (locations or {}).items():
            if name not in self._locations or f"{location}/".count("/{country}/") != 1:
                raise ValueError(
                    f"{name}={location} must name a source and have one folder called {{country}}"
                )
            self._locations[name] = location.rstrip("/")
        self._columns: dict[str, list[str]] = {}

    def location(self, source: Source) -> str:
        return self._locations[source.name]

    def read(
        self, source: Source, country: str | None = None, periods: Periods = None
    ) -> DataFrame:
        folders = self._folders(source, country, periods)
        for prefix in ("",) if periods is None else periods:
            if not (
                self.missing_is_empty
                or any(d.period.startswith(prefix) for d in folders.values())
            ):
                raise FileNotFoundError(
                    f"no folder matches {self._country_folder(source, country or '*')}/{prefix}*"
                )
        if not folders:
            return empty_table(self.spark, source.schema)
        if empty_folders := sorted(
            set(folders) - set(self._check_folders(source, folders))
        ):
            raise FileNotFoundError(
                f"no file has arrived yet in {', '.join(empty_folders)}"
            )
        missing_columns = self._absent_columns(source, folders)
        country_dfs = [
            self._scan(
                source,
                country_code,
                [folder for folder, d in folders.items() if d.country == country_code],
            )
            for country_code in sorted({d.country for d in folders.values()})
        ]
        return reduce(DataFrame.unionByName, country_dfs).drop(*missing_columns)

    def deliveries(
        self, source: Source, country: str | None = None, periods: Periods = None
    ) -> list[Delivery]:
        return sorted(set(self._folders(source, country, periods).values()))

    def fingerprints(
        self, source: Source, country: str | None = None, periods: Periods = None
    ) -> dict[Delivery, str]:
        if not (folders := self._folders(source, country, periods)):
            return {}
        metadata_df = list_file_metadata(self.spark, list(folders)).select(
            "*", *self._delivery_of(source, "path")
        )
        return _fingerprint_deliveries(metadata_df, source, FILE_METADATA_COLUMNS)

    def file_fingerprint(self, source: Source) -> str:
        return file_fingerprint(self.spark, *self._folders(source, None, None))

    def stream(self, source: Source, files_per_batch: int) -> DataFrame:
        non_empty_folders = self._check_folders(
            source, self._folders(source, None, None)
        )
        missing_columns = (
            self._absent_columns(source, non_empty_folders) if non_empty_folders else ()
        )
        reader = (
            self._stream_reader(files_per_batch)
            .schema(source.file_schema)
            .option("recursiveFileLookup", True)
        )
        pattern = f"{self._period_prefix(source)}{source.period_pattern}*"
        df = reader.parquet(
            f"{self._country_folder(source, COUNTRY_PATTERN)}/{pattern}"
        )
        return df.select("*", *self._delivery_of(source, "_metadata.file_path")).drop(
            *missing_columns
        )

    def _period_prefix(self, source: Source) -> str:
        return ""

    def _delivery_of(self, source: Source, path: str) -> list[Column]:
        separator = re.escape(
            f"{self.location(source).partition('{country}')[2]}/{self._period_prefix(source)}"
        )
        pattern = (
            f".*[/=]({COUNTRY_PATTERN}){separator}({source.period_pattern})[^/]*(?:/|$)"
        )
        return [
            F.regexp_extract(path, pattern, i).alias(name)
            for i, name in enumerate(["country", source.period], 1)
        ]

    def _country_folder(self, source: Source, country: str) -> str:
        return self.location(source).replace("{country}", country)

    def _folders(
        self, source: Source, country: str | None, periods: Periods
    ) -> dict[str, Delivery]:
        base_path, _, country_prefix = (
            self.location(source).partition("{country}")[0].rpartition("/")
        )
        fs = FileSystem(self.spark, base_path)
        deliveries = {
            f"{self._country_folder(source, country_code)}/{name}": Delivery(
                country_code, period_match[0]
            )
            for country_code in (
                name.removeprefix(country_prefix) for name in fs.names(base_path)
            )
            if re.fullmatch(country or COUNTRY_PATTERN, country_code)
            for name in fs.names(self._country_folder(source, country_code))
            if (
                period_match := re.match(
                    source.period_pattern,
                    name.removeprefix(self._period_prefix(source)),
                )
            )
        }
        return {
            folder: delivery
            for folder, delivery in deliveries.items()
            if delivery.is_chosen(country, periods)
        }

    def _check_folders(self, source: Source, folders: Collection[str]) -> list[str]:
        """Validate each folder's schema and return the folders that contain files."""
        unchecked = [folder for folder in folders if folder not in self._columns]
        run_concurrently(
            self.spark,
            [partial(self._check_folder, source, folder) for folder in unchecked],
        )
        return [folder for folder in folders if folder in self._columns]

    def _check_folder(self, source: Source, folder: str) -> None:
        try:
            actual_schema = (
                self.spark.read.option("recursiveFileLookup", True)
                .parquet(folder)
                .schema
            )
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return
            raise
        check_schema(actual_schema, source.file_schema, folder, source.optional)
        self._columns[folder] = actual_schema.names

    def _absent_columns(self, source: Source, folders: Collection[str]) -> set[str]:
        """Return optional columns that no folder has. Dropping them makes dependent jobs fail instead of read nulls."""
        return set(source.file_schema.names).difference(
            *(self._columns[folder] for folder in folders)
        )

    def _scan(self, source: Source, country: str, folders: list[str]) -> DataFrame:
        df = (
            self.spark.read.schema(source.file_schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )
        parent = posixpath.basename(self._country_folder(source, country))
        path = F.col("_metadata.file_path")
        period_length = len(source.period_format)
        period = extract_period_from_path(
            path, parent, period_length, self._period_prefix(source)
        )
        return df.select(
            "*", F.lit(country).alias("country"), period.alias(source.period)
        )


class PartitionedSources(FolderSources):
    """Deliveries stored as Hive-style partitions: `<root>/<source>/country=<country>/<column>=<period>/`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, missing_is_empty=True)

    def location(self, source: Source) -> str:
        return f"{self.root}/{source.name}/country={{country}}"

    def _period_prefix(self, source: Source) -> str:
        return f"{source.period}="


def _fingerprint_deliveries(
    df: DataFrame, source: Source, columns: Sequence[str]
) -> dict[Delivery, str]:
    rows = (
        df.groupBy("country", source.period).agg(compute_fingerprint(columns)).collect()
    )
    return {
        Delivery(country, period): fingerprint
        for country, period, fingerprint in sorted(rows)
    }


def open_sources(spark: SparkSession, root: str | Sources) -> Sources:
    """Detect whether `root` uses the table or the folder layout and return the matching reader.

    An existing `Sources` instance is returned unchanged, so any query can run on sources with custom locations.
    """
    if isinstance(root, Sources):
        return root
    names = FileSystem(spark, str(root)).names(str(root))
    if any(f"{source.name}.parquet" in names for source in ALL_SOURCES):
        return TableSources(spark, root)
    return FolderSources(spark, root)
