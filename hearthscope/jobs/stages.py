"""Model job outputs as stages so that a resumed job can skip completed work."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hearthscope.plans.parallel import run_concurrently
from hearthscope.sources.stored import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """An output table, the parameters that determine its content, and the function that builds it."""

    table: StoredTable
    parameters: dict
    build: Callable[[], DataFrame]

    def is_finished(self) -> bool:
        return self.table.is_published() and self.table.note().get(
            "parameters"
        ) == normalize_parameters(self.parameters)

    def run(self) -> None:
        """Commit the rows, parameters and row count atomically, so a partial write is never treated as finished."""
        commit = self.table.replace(
            self.build(), {"parameters": self.parameters}, count_rows=True
        )
        log.info("stored %d rows in %s", commit.note["n_rows"], self.table.path)


def normalize_parameters(parameters: dict) -> dict:
    """Round-trip parameters through JSON to match commit metadata, where tuples are stored as lists."""
    return json.loads(json.dumps(parameters))


def get_pending_stages(stages: Sequence[Stage], resume: bool) -> list[Stage]:
    return [stage for stage in stages if not (resume and stage.is_finished())]


def run_stages(stages: Sequence[Stage], resume: bool = False) -> None:
    """Run independent stages concurrently, skipping finished ones if `resume` is set."""
    if pending_stages := get_pending_stages(stages, resume):
        run_concurrently(
            pending_stages[0].table.spark, [stage.run for stage in pending_stages]
        )
