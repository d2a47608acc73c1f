"""Spark session configuration tuned for the jobs.

Results are the same on any session, regardless of time zone or ANSI mode; these settings only affect performance,
memory usage and cleanup.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default codegen cache holds, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SPARK_CONF`. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tillcast").config(
        map={**SPARK_CONF, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
