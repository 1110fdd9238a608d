"""Spark session setup for the CLI. Library functions use the session passed by the caller."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Settings tuned for these jobs. They don't affect results.
RECOMMENDED_SETTINGS = {
    # Ids are strings with long common prefixes, so they sort slowly. Let AQE use a shuffled hash
    # join instead of a sort-merge join when every partition of one side is within this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # Recording the Python call site of every column doubles the JVM calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended settings, which the caller can configure further."""
    conf = SparkConf().setAll(list(RECOMMENDED_SETTINGS.items()))
    return SparkSession.builder.appName("reelbook").config(conf=conf)
