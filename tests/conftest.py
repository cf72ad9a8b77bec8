from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hearthscope import build_session
from hearthscope.sources.filesystem import FileSystem
from tests.tables import Tables, generate_messy_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # On tiny inputs the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the folder containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_rows() -> Tables:
    return generate_messy_tables(seed=1)


@pytest.fixture(scope="session")
def messy_data(messy_rows: Tables, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_rows)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable]:
    """Override session options for the duration of one test."""
    original_values: dict[str, str | None] = {}

    def set_options(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_values.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def stopped_before_commit() -> Callable:
    """Return a context manager that fails the job between writing a table's files and committing to a matching path."""

    @contextmanager
    def fail_before_commit(path_fragment: str) -> Iterator[None]:
        create_text = FileSystem.create_text

        def create_text_or_fail(fs: FileSystem, path: str, text: str) -> None:
            if path_fragment in path:
                raise InterruptedError("stopped by the test")
            create_text(fs, path, text)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(FileSystem, "create_text", create_text_or_fail)
            yield

    return fail_before_commit
