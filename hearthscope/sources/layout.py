"""Import flat extracts into the delivery folders that the scheduled jobs read."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscope.plans.parallel import run_concurrently
from hearthscope.settings import Settings
from hearthscope.sources.filesystem import FileSystem
from hearthscope.sources.readers import (
    FolderSources,
    PartitionedSources,
    Sources,
    open_sources,
)
from hearthscope.sources.schemas import Source
from hearthscope.sources.workspace import new_run_folder


def write_deliveries(df: DataFrame, source: Source, root: str) -> None:
    """Write `df` to `<root>/<source>/<country>/<period><suffix>/`, in one pass and without a shuffle.

    The files omit the country and period partition columns. Each delivery is published atomically, and an existing
    delivery raises `FileExistsError`.
    """
    fs = FileSystem(df.sparkSession, root)
    staging_dir = f"{root}/_incoming/{source.name}-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy("country", source.period).parquet(staging_dir)
    for country_dir in fs.names(staging_dir):
        for period_dir in fs.names(f"{staging_dir}/{country_dir}"):
            country = country_dir.partition("=")[2]
            period = period_dir.partition("=")[2]
            target_dir = (
                f"{root}/{source.name}/{country}/{period}{source.folder_suffix}"
            )
            fs.move(f"{staging_dir}/{country_dir}/{period_dir}", target_dir)


def prepare_delivery_folders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    *required_sources: Source,
    also: Collection[str] = (),
) -> Sources:
    """Return a reader for the delivery folders in `data_dir`, or for workspace copies of its flat tables.

    Only the country and periods in `settings` are copied, directly to their partition directories. Optional columns
    are dropped, except for the configured band column and those in `also`.
    """
    sources = open_sources(spark, data_dir)
    if isinstance(sources, FolderSources):
        return sources
    root = new_run_folder(spark, "deliveries")

    def build_write_task(source: Source) -> Callable[[], None]:
        df = sources.read(source, settings.country, settings.periods_of(source))
        df = _drop_unused_fields(
            df, source, set(source.optional) - {settings.band_column, *also}
        )
        return partial(
            df.write.partitionBy("country", source.period).parquet,
            f"{root}/{source.name}",
        )

    # Validate every table's schema before starting any writes.
    run_concurrently(
        spark,
        run_concurrently(
            spark, [partial(build_write_task, source) for source in required_sources]
        ),
    )
    return PartitionedSources(spark, root)


def _drop_unused_fields(
    df: DataFrame, source: Source, unused: Collection[str]
) -> DataFrame:
    """Select the columns in the source schema, dropping `unused` columns and struct fields nested in arrays."""
    df = df.select(
        [
            name
            for name in source.schema.names
            if name in df.columns and name not in unused
        ]
    )
    for column in df.columns:
        if fields := [
            name.removeprefix(f"{column}.")
            for name in unused
            if name.startswith(f"{column}.")
        ]:
            df = df.withColumn(
                column, F.transform(column, lambda element: element.dropFields(*fields))
            )
    return df
