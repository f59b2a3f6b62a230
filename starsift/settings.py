"""Limits and sizes, read from the Spark session config so that they can be tuned per cluster."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_BROADCAST_BYTES = "spark.starsift.maxBroadcastBytes"
MAX_INLINE_ENTRIES = "spark.starsift.maxInlineEntries"
HOT_KEY_ROWS = "spark.starsift.hotKeyRows"
FILE_BLOCK_BYTES = "spark.starsift.fileBlockBytes"
MAX_RECORD_BYTES = "spark.starsift.maxRecordBytes"
BUCKET_BYTES = "spark.starsift.bucketBytes"
CATALOG_DATABASE = "spark.starsift.catalogDatabase"

_DEFAULTS = {
    MAX_BROADCAST_BYTES: 64 * 2**20,
    MAX_INLINE_ENTRIES: 50_000,
    HOT_KEY_ROWS: 25_000,
    FILE_BLOCK_BYTES: 2**17,
    MAX_RECORD_BYTES: 2**28,
    BUCKET_BYTES: 2**28,
}


def limit(spark: SparkSession, key: str) -> int:
    """Return the configured value of a limit, or its default if unset."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM (local mode)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config options, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
