"""DuckDB reference SQL that defines the expected result of each exact query under the default settings.

The statements live in a `sql` directory next to the code they describe. They favour readability over performance
and share no logic with the Spark plans, so the tests can cross-check the two implementations.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_equivalent(name: str) -> bool:
    return name in _load_statements()


def build_equivalent_sql(name: str, given: Collection[str] = ()) -> str:
    """Build the named statement with its dependencies as CTEs, ready to run on views of the five flat tables.

    Statements named in `given` are omitted, and the caller must supply them as tables.
    """
    cte_names = dict.fromkeys(_resolve_dependencies(name, given))
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{_load_statements()[cte]})" for cte in cte_names)
        + f"\nSELECT * FROM {name}"
    )


def _resolve_dependencies(name: str, given: Collection[str]) -> Iterator[str]:
    for table in dict.fromkeys(
        re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_statements()[name])
    ):
        if has_equivalent(table) and table not in given:
            yield from _resolve_dependencies(table, given)
    yield name
