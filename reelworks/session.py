"""SparkSession factory with the default configuration for the jobs."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this requires an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load compiles more classes than the default cache holds, so every load would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing Python call sites adds milliseconds of overhead per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation enabled, each stream gets its own class loader and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, config_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("reelworks").config(
        map=SPARK_CONFIG | (config_overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
