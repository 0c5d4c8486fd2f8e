"""SparkSession setup for the CLI. Library functions work with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge when all build-side partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Batched jobs repeat their plans; the default cache size of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each table is written as one partition of its layer; this avoids a sort by partition column.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    If ``master`` is omitted, it is taken from ``spark-submit`` or ``spark-defaults.conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
