"""Declarative segment rules, validated on construction."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace

# Age bands in ascending order, and the `household_size` range eligible for segmentation.
AGE_BANDS = ("18-24", "25-34", "35-49", "50+")
MIN_SIZE, MAX_SIZE = 1, 9

HOUSEHOLD, MEMBER = "household", "member"


class RuleError(ValueError):
    """Raised when a rule or rule set is invalid."""


@dataclass(frozen=True)
class Rule:
    """A segment rule that matches members with a `household_size` in range and any of the given age bands.

    A `household`-scoped rule labels all members if any member matches. Each household gets at most one such label,
    from the matching rule with the lowest `priority` value. A `member`-scoped rule labels only the matching members,
    regardless of their other labels.
    """

    name: str
    min_size: int
    max_size: int
    bands: tuple[str, ...]
    scope: str
    priority: int | None = None

    def __post_init__(self) -> None:
        self._require(
            isinstance(self.name, str) and self.name.isidentifier(),
            "the name must be a single word",
        )
        self._require(
            type(self.min_size) is int and type(self.max_size) is int,
            "sizes must be whole numbers",
        )
        self._require(
            MIN_SIZE <= self.min_size <= self.max_size <= MAX_SIZE,
            f"sizes must form a range within {MIN_SIZE} to {MAX_SIZE}",
        )
        self._require(
            isinstance(self.bands, (list, tuple))
            and self.bands
            and all(band in AGE_BANDS for band in self.bands),
            f"bands must be a list of some of {AGE_BANDS}",
        )
        self._require(
            self.scope in (HOUSEHOLD, MEMBER),
            f"the scope must be {HOUSEHOLD!r} or {MEMBER!r}",
        )
        if self.scope == HOUSEHOLD:
            self._require(
                type(self.priority) is int,
                "a household rule needs a whole number as its priority",
            )
        else:
            self._require(self.priority is None, "a member rule takes no priority")
        object.__setattr__(self, "bands", tuple(self.bands))

    def _require(self, condition: object, message: str) -> None:
        if not condition:
            raise RuleError(f"rule {self.name!r}: {message}")


@dataclass(frozen=True)
class RuleSet:
    rules: tuple[Rule, ...]

    def __post_init__(self) -> None:
        if not self.rules:
            raise RuleError("a rule set needs at least one rule")
        if len(set(self.names)) < len(self.rules):
            raise RuleError("rule names must differ")
        if len({rule.priority for rule in self.household_rules}) < len(
            self.household_rules
        ):
            raise RuleError("household rules must have different priorities")

    @classmethod
    def from_config(cls, config: Iterable[Mapping]) -> RuleSet:
        """Build a rule set from plain mappings, such as parsed JSON, with the fields of `Rule`."""
        try:
            return cls(tuple(Rule(**entry) for entry in config))
        except TypeError as error:
            raise RuleError(f"malformed rule set: {error}") from error

    def to_config(self) -> list[dict]:
        return [asdict(rule) for rule in self.rules]

    def amend(self, name: str, **changes: object) -> RuleSet:
        """Return a copy with `changes` applied to the named rule."""
        if name not in self.names:
            raise RuleError(f"there is no rule {name!r}")
        return RuleSet(
            tuple(
                replace(rule, **changes) if rule.name == name else rule
                for rule in self.rules
            )
        )

    def deciding(self, name: str) -> RuleSet:
        """Return the rules needed to evaluate a segment: its own rule and any that take precedence over it."""
        if name not in self.names:
            raise RuleError(f"there is no rule {name!r}")
        target = next(rule for rule in self.rules if rule.name == name)
        preceding = (
            self.household_rules[: self.household_rules.index(target)]
            if target.scope == HOUSEHOLD
            else []
        )
        return RuleSet((*preceding, target))

    @property
    def names(self) -> list[str]:
        return sorted(rule.name for rule in self.rules)

    @property
    def household_rules(self) -> list[Rule]:
        """The household-scoped rules in precedence order (lowest `priority` value first)."""
        return sorted(
            (rule for rule in self.rules if rule.scope == HOUSEHOLD),
            key=lambda rule: rule.priority,
        )

    @property
    def member_rules(self) -> list[Rule]:
        return [rule for rule in self.rules if rule.scope == MEMBER]


# The seven life stages: name, minimum and maximum household size, age bands, scope and priority.
LIFE_STAGES = RuleSet(
    (
        Rule("extended_family", 6, 9, ("35-49", "50+"), HOUSEHOLD, priority=1),
        Rule("nuclear_family", 3, 9, ("35-49",), HOUSEHOLD, priority=2),
        Rule("starting_family", 3, 9, ("25-34",), HOUSEHOLD, priority=3),
        Rule("empty_nesters", 1, 2, ("50+",), MEMBER),
        Rule("housemates", 3, 5, ("18-24",), MEMBER),
        Rule("couples", 2, 2, ("18-24", "25-34"), MEMBER),
        Rule("singles", 1, 1, ("18-24",), MEMBER),
    )
)

# Candidate rules that lower the minimum extended family size to 5 and the minimum empty nester age to 35.
WIDER_LIFE_STAGES = LIFE_STAGES.amend("extended_family", min_size=5).amend(
    "empty_nesters", bands=("35-49", "50+")
)
