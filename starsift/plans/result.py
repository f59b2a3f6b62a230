"""Common return type for jobs."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from starsift.sources.stages import write_report


@dataclass(frozen=True)
class JobResult:
    """A job's output rows and its named, lazily evaluated reports."""

    rows: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)

    def save_reports(self, output_dir: str) -> "JobResult":
        """Write all reports concurrently to `<output_dir>/<name>` and return the saved versions."""
        with_local_properties = inheritable_thread_target(self.rows.sparkSession)
        with ThreadPoolExecutor() as pool:
            # Each thread needs its own copy of the caller's job group and other local properties.
            futures = {
                name: pool.submit(
                    with_local_properties(write_report), report, f"{output_dir}/{name}"
                )
                for name, report in self.reports.items()
            }
        return JobResult(
            self.rows, {name: future.result() for name, future in futures.items()}
        )


def build_observed_counts_report(
    spark: SparkSession, observation: Observation
) -> DataFrame:
    """Build a single-row report from counts observed during a write. Null counts become 0.

    Only observe rows after the last shuffle. In the result stage, Spark counts each partition
    exactly once even if its task is retried; earlier stages have no such guarantee.
    """
    count_columns = (
        lit(count or 0).cast("long").alias(name)
        for name, count in observation.get.items()
    )
    return spark.range(1, numPartitions=1).select(*count_columns)
