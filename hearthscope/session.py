"""SparkSession setup and tuning. Results don't depend on these settings; any classic (non-Connect) session works."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Options that can only be set before the session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults applied only to options that the deployment hasn't set.
TUNING_CONFIG = {
    # The reports share most of their generated code, so let them reuse it from the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    # Prefer shuffled hash join to sort-merge join when every partition on one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Hot keys compress well, so a skewed partition has more rows than its byte size suggests.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

# AQE skew join handling requires both options, which are enabled by default.
SKEW_JOIN_CONFIG_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("hearthscope").config(
        map={**STARTUP_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for option, value in TUNING_CONFIG.items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, value)
    for option in SKEW_JOIN_CONFIG_KEYS:
        if spark.conf.get(option).lower() != "true":
            log.warning(
                "%s is off, so a join will send all rows of a hot key to one task",
                option,
            )
    return spark
