"""Shared infrastructure for streaming jobs: output folder, checkpointing and exactly-once sinks."""

from __future__ import annotations

import json
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthscope.settings import DEFAULTS, Settings
from hearthscope.sources.filesystem import FileSystem
from hearthscope.sources.readers import Sources
from hearthscope.sources.schemas import Source, empty_table
from hearthscope.sources.stored import VERSION, MergedTable

STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

N_BUCKETS = 16
# Batch id for rows written before the first micro-batch.
INITIAL_BATCH_ID = -1

_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Incrementally updates the tables in `output` as source files arrive.

    The checkpoint is stored in the same folder, so a job restarted on that folder resumes where it stopped. No job sets
    a watermark: deliveries arrive months late and must still be included. Tables are split into `n_buckets` by key,
    and a batch reads only the buckets that it affects.
    """

    def __init__(
        self,
        sources: Sources,
        output: str,
        settings: Settings = DEFAULTS,
        files_per_batch: int = 10_000,
        n_buckets: int = N_BUCKETS,
    ) -> None:
        self.spark = sources.spark
        self.sources = sources
        self.output = str(output).rstrip("/")
        self.settings = settings
        self.files_per_batch = files_per_batch
        self.n_buckets = n_buckets

    @abstractmethod
    def updates(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. After a restart, Spark may replay the last batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result from its stored tables, as of the last completed batch."""

    def fixed_inputs(self) -> dict:
        """Return fingerprints of the static tables, which must not change while the job uses its output folder."""
        return {}

    def prepare(self) -> None:
        """Write any initial data needed before the first batch, unless an earlier run already did."""

    def merged_table(
        self,
        name: str,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        within: Sequence[str] = (),
    ) -> MergedTable:
        return MergedTable(
            self.spark,
            f"{self.output}/{name}",
            merge,
            key,
            self.n_buckets,
            within=within,
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Poll for new files every `interval` (e.g. `10 minutes`), or if omitted, process available files and stop."""
        self._claim_output()
        self.prepare()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.updates()
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        with _START_LOCK, _use_rocksdb_state_store(self.spark):
            return writer.option(
                "checkpointLocation", f"{self.output}/checkpoint"
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available files, if any, and return the result."""
        self.start().awaitTermination()
        if not FileSystem(self.spark, self.output).names(
            f"{self.output}/checkpoint/commits"
        ):
            self.store(empty_table(self.spark, self.updates().schema), INITIAL_BATCH_ID)
        return self.result()

    def arrivals(self, source: Source, country: str | None = None) -> DataFrame:
        stream_df = self.sources.stream(source, self.files_per_batch)
        return (
            stream_df
            if country is None
            else stream_df.filter(F.col("country") == country)
        )

    def _claim_output(self) -> None:
        """Reject a folder initialized with a different job, settings or static table, to avoid mixing their rows."""
        settings = self.settings
        path = f"{self.output}/job.json"
        setting_values = [
            settings.country,
            settings.snapshot,
            settings.age_period,
            settings.band_column,
        ]
        metadata = {
            "job": type(self).__name__,
            "settings": setting_values,
            "rules": settings.rules.to_config(),
        }
        metadata_json = json.dumps(metadata | self.fixed_inputs())
        fs = FileSystem(self.spark, path)
        if not fs.exists(path):
            fs.create_text(path, metadata_json)
        stored_metadata = json.loads(fs.read_text(path))
        if changed := [
            key
            for key, value in json.loads(metadata_json).items()
            if value != stored_metadata.get(key)
        ]:
            raise ValueError(
                f"{self.output} was begun with other {' and '.join(changed)}; start in a new folder"
            )


def upsert_once(table: MergedTable, changes: DataFrame, batch_id: int) -> None:
    """Upsert a batch's changes idempotently. The batch id is recorded in the same commit, so a replay is skipped."""
    if table.note().get("batch_id") != batch_id:
        table.upsert(changes, {"batch_id": batch_id})


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate rows across versions, for use as an insert-only `MergedTable` merge function."""
    return rows.drop(VERSION).distinct()


def make_last_write_wins_merge(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a `MergedTable` merge function that keeps the most recently written row for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        values = F.struct(
            *(name for name in rows.columns if name not in (*keys, VERSION))
        )
        return (
            rows.groupBy(*keys)
            .agg(F.max_by(values, VERSION).alias("newest"))
            .select(*keys, "newest.*")
        )

    return merge


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started here unless a state store is configured, as state grows with the device count."""
    if spark.conf.get(STATE_STORE_CONFIG_KEY, None) is not None:
        yield
        return
    spark.conf.set(STATE_STORE_CONFIG_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_CONFIG_KEY)
