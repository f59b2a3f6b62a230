"""Default SparkSession configuration for starsift jobs."""

from pyspark.sql import SparkSession


def session_builder(name: str = "starsift") -> SparkSession.Builder:
    """Return a builder that leaves master, memory and partitions to spark-submit or the caller."""
    return SparkSession.builder.appName(name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Clean up unreferenced checkpoints so they don't accumulate in long-running streams.
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Jobs with many steps exceed the default of 100 and would recompile generated code.
            "spark.sql.codegen.cache.maxEntries": "1000",
            # Recording the Python call site of every expression makes building plans much slower.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )
