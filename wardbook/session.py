"""SparkSession builder with defaults tuned for this library. Any other session also works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reduce planning and codegen overhead, as a monthly job has a few hundred small stages.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Every aggregation and sort allocates at least one memory page, regardless of row count. The
    # default page size is up to 64 MB; this smaller size still lets a task use 32 GB.
    "spark.buffer.pageSize": "4m",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource settings are left to ``spark-submit``."""
    conf = {**DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName("wardbook").config(map=conf).getOrCreate()
