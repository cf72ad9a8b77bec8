"""Run configuration: country, source periods and reporting options."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from hearthscope.segments.rules import LIFE_STAGES, RuleSet
from hearthscope.sources.schemas import AFFLUENCE, AGES, APPS, HOUSEHOLDS, TELCO, Source

BAND_COLUMNS = ("prediction", "label")


@dataclass(frozen=True)
class Settings:
    """Parameters of a run. The sources are delivered on different schedules, so each has its own period.

    Attributes:
        country: Two-letter uppercase country code.
        snapshot: The household snapshot to read (`yyyyMM`), or None for all snapshots.
        age_period: A prefix of the age model's run dates, such as a month.
        band_column: Source column for age bands: the model's `prediction` or the declared `label`.
        telco_months, affluence_months, app_months: The months to read (`yyyyMM`).
        as_of: Reference date for calculating handset ages.
        top_k: Rows kept per cohort in ranked reports, or None for all.
        rules: The segment definitions.
        stored_segments: A precomputed segment table for analyses to read instead of applying the rules.
    """

    country: str = "MY"
    snapshot: str | None = None
    age_period: str = "2021-09"
    band_column: str = "prediction"
    telco_months: tuple[str, ...] = ("202104", "202105")
    affluence_months: tuple[str, ...] = ("202104", "202105", "202106")
    app_months: tuple[str, ...] = ("202104", "202105", "202106")
    as_of: date = date(2021, 10, 1)
    top_k: int | None = 20
    rules: RuleSet = LIFE_STAGES
    stored_segments: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch("[A-Z]{2}", self.country):
            raise ValueError(
                f"country must be two capital letters, not {self.country!r}"
            )
        if self.band_column not in BAND_COLUMNS:
            raise ValueError(
                f"band_column must be one of {BAND_COLUMNS}, not {self.band_column!r}"
            )
        if self.top_k is not None and self.top_k < 1:
            raise ValueError(f"top_k must be positive or None, not {self.top_k}")
        for source in (HOUSEHOLDS, TELCO, AFFLUENCE, APPS):
            for month in self.periods_of(source) or ():
                if not re.fullmatch("[0-9]{4}(0[1-9]|1[0-2])", month):
                    raise ValueError(f"months are written yyyyMM, not {month!r}")

    def periods_of(self, source: Source) -> tuple[str, ...] | None:
        """Return the period prefixes to read for `source`, or None for all periods."""
        return {
            HOUSEHOLDS.name: None if self.snapshot is None else (self.snapshot,),
            AGES.name: (self.age_period,),
            TELCO.name: self.telco_months,
            AFFLUENCE.name: self.affluence_months,
            APPS.name: self.app_months,
        }[source.name]


DEFAULTS = Settings()
