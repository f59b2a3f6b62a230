"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from starsift import settings
from starsift.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Rows can hold megabytes, so the writer must check its buffers early and keep row groups small.
_WIDE_ROWS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Apply and return `spark.checkpoint.dir`, defaulting to the active checkpoint directory.

    If neither is set, use a temporary directory in local mode and raise ValueError otherwise.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starsift-")
    if not active_dir or urlparse(checkpoint_dir).path.rstrip("/") not in active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly evaluate the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Delete shuffle files as each query in this context ends, instead of at garbage collection."""
    return settings.overridden(spark, _SHUFFLE_CLEANUP_CONF)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new Parquet directory and read it back.

    Unlike a checkpoint, a table supports column pruning and has accurate size statistics. Size
    estimates would otherwise multiply with every join in a loop.
    """
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.options(**_WIDE_ROWS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkArea:
    """Allocates unique scratch paths under one directory."""

    def __init__(self, folder: str):
        self._paths = (f"{folder}/{index}" for index in count())

    def path(self) -> str:
        return next(self._paths)

    def table(self, df: DataFrame) -> DataFrame:
        return write_table(df, self.path())


@contextmanager
def work_area(spark: SparkSession, label: str) -> Iterator[WorkArea]:
    """Yield a work area on shared storage, deleted on exit. Checkpoint any results needed later."""
    with files.temporary_folder(
        spark, f"{get_checkpoint_dir(spark).rstrip('/')}/{label}"
    ) as temp_dir:
        yield WorkArea(temp_dir)
