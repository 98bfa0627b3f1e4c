"""Build a Spark session with the settings that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Adaptive execution sizes shuffles, re-evaluates broadcasts and handles join skew at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative fits checkpoint at every step, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A study compiles several hundred generated classes, many of which are reused across stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Aggregates are wide and high-cardinality, so a first-level hash map only adds codegen overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds custom classes, so generated code can be compiled without artifact class lookups.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}
# Favour throughput over short GC pauses for batch jobs. Cluster JVM options are not overridden.
LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    " -XX:InitialRAMPercentage=10 -XX:MetaspaceSize=512m"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("spendpanel")
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.extraJavaOptions", LOCAL_JVM_OPTIONS)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
