"""Shared streaming runtime: file sources, checkpoints and exactly-once batch processing."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from starsift import schemas, settings
from starsift.sources import files, pages, raw_files, stages
from starsift.sources.table import Table

BatchHandler = Callable[[DataFrame, str], None]

_LINES = schemas.record(value=schemas.STRING)

# These jobs never evict keys, so store their state on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job. Restarting with the same checkpoint resumes the job.

    With a trigger `interval` such as "1 minute", the job runs until stopped. Otherwise it processes
    all available data and exits. `max_files` limits the batch size. `partitions` is the number of
    state partitions; it defaults to the session's shuffle partitions and is fixed by the first run.
    """

    spark: SparkSession
    checkpoint_dir: str
    interval: str | None = None
    max_files: int | None = None
    partitions: int | None = None

    def read_stage(self, folder: str, schema: StructType) -> DataFrame:
        """Read a stage's files as a stream."""
        reader = self._reader(schema, *stages.read_format(folder))
        return reader.load(files.require_path(self.spark, folder))

    def read_stages(
        self, parent_dir: str, pattern: str, schema: StructType
    ) -> DataFrame:
        """Read all stages in `parent_dir` that match a glob pattern as one stream."""
        reader = self._reader(schema, *stages.read_format(pattern))
        return reader.load(f"{files.require_path(self.spark, parent_dir)}/{pattern}")

    def read_pages(self, folder: str) -> DataFrame:
        """Read app store pages as a stream, validating each line."""
        reader = self._reader(_LINES, "text", {})
        return pages.validate_lines(
            raw_files.read_lines(reader, files.require_path(self.spark, folder))
        )

    def stopped_in_batch(self) -> bool:
        """Return whether the last run left an uncommitted batch, which will be replayed first."""
        log_dirs = (f"{self.checkpoint_dir}/{name}" for name in ("offsets", "commits"))
        started, committed = (
            map(int, files.children(self.spark, path, "[0-9]*")) for path in log_dirs
        )
        return max(started, default=-1) > max(committed, default=-1)

    def start_stateful(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        mode: str = "update",
        only_into: Table | None = None,
    ) -> StreamingQuery:
        """Like `start`, for a stateful stream whose batches must be fully evaluated exactly once.

        Each batch is cached to ensure this. If `handler` only writes the whole batch once to the
        table `only_into`, caching is needed only for a replayed batch that the table will skip.
        """

        def process_stateful_batch(batch: DataFrame, tag: str) -> None:
            if only_into and not only_into.has_tag(tag):
                handler(batch, tag)
                return
            batch.persist().count()
            try:
                handler(batch, tag)
            finally:
                batch.unpersist()

        return self.start(stream, process_stateful_batch, mode)

    def start(
        self, stream: DataFrame, handler: BatchHandler, mode="update"
    ) -> StreamingQuery:
        """Start a query that calls `handler(batch, tag)` with each batch's new or updated rows.

        A batch replayed after a restart keeps its tag, which tables use as an idempotency key.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            metadata = json.loads(
                files.read_bytes(self.spark, f"{self.checkpoint_dir}/metadata")
            )
            handler(batch, f"{metadata['id']}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        options = {
            k: v for k, v in _STATE_DEFAULTS.items() if not self.spark.conf.get(k, None)
        }
        if self.partitions:
            options["spark.sql.shuffle.partitions"] = str(self.partitions)
        with settings.overridden(self.spark, options):
            return writer.option("checkpointLocation", self.checkpoint_dir).start()

    def _reader(
        self, schema: StructType, file_format: str, options: Mapping
    ) -> DataStreamReader:
        reader = (
            self.spark.readStream.schema(schema).format(file_format).options(**options)
        )
        return (
            reader.option("maxFilesPerTrigger", self.max_files)
            if self.max_files
            else reader
        )


@dataclass(frozen=True)
class ChainedQuery:
    """Two running queries managed as one, where the second consumes the output of the first."""

    first: StreamingQuery
    second: StreamingQuery

    @property
    def isActive(self) -> bool:
        return self.first.isActive and self.second.isActive

    def processAllAvailable(self) -> None:
        self.first.processAllAvailable()
        self.second.processAllAvailable()

    def awaitTermination(self) -> None:
        """Wait for the second query to terminate. If either fails, stop both and raise."""
        try:
            while not self.second.awaitTermination(1):
                if error := self.first.exception():
                    raise error
        finally:
            self.stop()

    def stop(self) -> None:
        self.first.stop()
        self.second.stop()
