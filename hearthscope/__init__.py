"""Household life-stage segments and telco audience analytics on Apache Spark."""

from hearthscope.plans.market import Market
from hearthscope.segments.rules import LIFE_STAGES, Rule, RuleSet
from hearthscope.session import build_session
from hearthscope.settings import Settings
from hearthscope.sources.readers import open_sources

__all__ = [
    "LIFE_STAGES",
    "Market",
    "Rule",
    "RuleSet",
    "Settings",
    "build_session",
    "open_sources",
]
