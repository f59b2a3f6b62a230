"""Read plain and gzipped text files as byte-exact, line-aligned blocks, with per-file faults.

Spark's built-in readers either fail on a corrupt archive or silently keep its first lines. Here the
text reader only fetches raw bytes, one split at a time from any file system, and tasks decompress
them and split them into blocks. Data loss is detected by reconciling bytes read with the file size.
Task memory is bounded by one block plus one line, and only archives must be read by a single task.

A block is a row of `file_id`, `file_name`, `block`, `content`, `is_whole` and `fault`. In `block`
order, a valid file's blocks concatenate to its uncompressed bytes. A bad file is one empty block.
"""

import hashlib
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    endswith,
    every,
    isnull,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    substr,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from starsift import schemas, settings
from starsift.operators.joins import lookup_join
from starsift.scratch import materialize
from starsift.sources import files

UNREADABLE = "unreadable"
GZIP_SUFFIX = ".gz"

_PASSTHROUGH_OPTIONS = {
    "lineSep": "\n",
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": GZIP_SUFFIX,
    # The same option under the key used by Hadoop's shaded client.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": GZIP_SUFFIX,
}
_TOLERANT_SCAN_OPTIONS = {
    "ignoreCorruptFiles": True,
    "ignoreMissingFiles": True,
    # Disable partition discovery, or a subfolder like `day=1` would hide its sibling files.
    "recursiveFileLookup": True,
}
_MAX_LINE_LENGTH_KEY = "mapreduce.input.linerecordreader.line.maxlength"
_SCAN_SCHEMA = (
    "file_id string, file_name string, block array<long>, content binary, size long"
)
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_DECOMPRESS_CHUNK_BYTES = 2**20
_TASK_BYTES = 2**24


def read_blocks(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read a folder's top-level files that match a glob pattern into blocks.

    A file's id is its URI. It is marked `UNREADABLE` if it is a corrupt archive, if the read is
    incomplete, or if a line exceeds `MAX_RECORD_BYTES`. Files for which Spark returns no lines are
    omitted: hidden files, files it cannot open, and files that are empty apart from a BOM.
    """
    max_line_bytes = settings.limit(spark, settings.MAX_RECORD_BYTES)
    reader = spark.read.options(
        **_PASSTHROUGH_OPTIONS,
        **_TOLERANT_SCAN_OPTIONS,
        **{_MAX_LINE_LENGTH_KEY: max_line_bytes},
    )
    lines_df = reader.text(files.require_path(spark, folder), pathGlobFilter=pattern)
    path = regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
    max_depth = urlparse(files.full_uri(spark, folder)).path.rstrip("/").count("/") + 1
    split_cols = (
        f"_metadata.file_{field}" for field in ("block_start", "size", "path")
    )
    top_level_df = lines_df.filter(regexp_count(path, lit("/")) <= max_depth).select(
        concat_ws(" ", *split_cols).alias("split"),
        col("value").cast("binary").alias("line"),
    )
    to_blocks = partial(
        _lines_to_blocks,
        block_bytes=settings.limit(spark, settings.FILE_BLOCK_BYTES),
        most=max_line_bytes,
    )
    # Scanning small files takes many tasks, so coalesce by data size once they are read.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, files.size(spark, folder) // _TASK_BYTES
    )
    return _reconcile_file_sizes(
        materialize(top_level_df.mapInArrow(to_blocks, _SCAN_SCHEMA)).coalesce(
            num_partitions
        )
    )


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read each `line` in a folder with its `file` (batch or stream), tolerating corrupt gzip.

    A corrupt archive yields the complete lines decompressed before the error, then one row flagged
    `breaks_off` with the partial next line. The same applies to an archive with a line longer than
    `MAX_RECORD_BYTES`. Lines end in LF or CRLF. Only gzipped files pass through Python.
    """
    raw_df = reader.options(**_PASSTHROUGH_OPTIONS).load(folder, "text")
    file = col("_metadata.file_path")
    line = col("value").cast("binary").alias("line")
    is_archive = col("_metadata.file_name").endswith(GZIP_SUFFIX)
    max_line_bytes = settings.limit(raw_df.sparkSession, settings.MAX_RECORD_BYTES)
    lines_df = (
        raw_df.filter(is_archive)
        .select(concat_ws(" ", "_metadata.file_size", file).alias("archive"), line)
        .mapInArrow(
            partial(_decompress_lines, most=max_line_bytes),
            "file string, line binary, breaks_off boolean",
        )
        .union(raw_df.filter(~is_archive).select(file, line, lit(False)))
    )
    length = F.length("line") - endswith("line", lit(b"\r")).cast("int")
    return lines_df.withColumn("line", substr("line", lit(1), length).cast("string"))


def _decompress_lines(
    batches: Iterator[pa.RecordBatch], most: int
) -> Iterator[pa.RecordBatch]:
    for archive_key, chunks in _group_consecutive_chunks(batches, b"\n"):
        file_size, uri = archive_key.split(" ", 1)
        for batch_index, (lines, is_truncated) in enumerate(
            _split(_decompress_gzip(chunks, int(file_size)), most)
        ):
            if not batch_index:
                lines[0] = lines[0].removeprefix(BOM_UTF8)
            columns = [
                [uri] * len(lines),
                pa.array(lines, pa.binary()),
                [is_truncated] * len(lines),
            ]
            yield pa.record_batch(columns, ["file", "line", "breaks_off"])


def _split(
    chunks: Iterable[bytes | None], most: int
) -> Iterator[tuple[list[bytearray], bool]]:
    """Yield `(lines, is_truncated)` batches, flagging the partial line left by a read error."""
    buffer = bytearray()
    for chunk in chunks:
        if chunk is None or len(buffer) > most:
            yield [buffer], True
            return
        buffer += chunk
        if b"\n" in chunk:
            *lines, buffer = buffer.split(b"\n")
            yield lines, False
    if buffer:
        yield [buffer], False


def _group_consecutive_chunks(
    batches: Iterable[pa.RecordBatch], terminator: bytes
) -> Iterator[tuple[object, Iterator]]:
    """Group consecutive (key, bytes) rows by key, appending `terminator` to each row's bytes."""

    def concat_by_key(batch: pa.RecordBatch) -> Iterator[tuple]:
        key_runs = pc.run_end_encode(batch[0])
        grouped_values = pa.ListArray.from_arrays(
            [0, *key_runs.run_ends.to_pylist()], batch[1]
        )
        chunks = pc.binary_join(grouped_values, pa.scalar(terminator, batch[1].type))
        return zip(key_runs.values.to_pylist(), chunks.to_pylist())

    keyed_chunks = (chunk for batch in batches for chunk in concat_by_key(batch))
    for key, group in groupby(keyed_chunks, itemgetter(0)):
        yield key, (chunk + terminator for _, chunk in group)


def _lines_to_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int, most: int
) -> Iterator[pa.RecordBatch]:
    """Group lines into blocks. Archives have a null `size`, and null `content` on a read error."""
    for split_key, chunks in _group_consecutive_chunks(batches, b"\n"):
        split_offset, file_size, uri = split_key.split(" ", 2)
        expected_size = None if uri.endswith(GZIP_SUFFIX) else int(file_size)
        content = chunks if expected_size else _decompress_gzip(chunks, int(file_size))
        for block_index, block in enumerate(
            _split_at_line_boundaries(content, block_bytes, most)
        ):
            yield pa.record_batch(
                {
                    "file_id": [uri],
                    "file_name": [unquote(uri.rpartition("/")[2])],
                    "block": [[int(split_offset), block_index]],
                    "content": pa.array([block], pa.binary()),
                    "size": pa.array([expected_size], pa.int64()),
                }
            )


def _decompress_gzip(chunks: Iterable[bytes], size: int) -> Iterator[bytes | None]:
    """Decompress the gzip members in the first `size` bytes, ending with None if one is corrupt."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    for chunk in chunks:
        data = chunk[: max(size, 0)]
        size = size - len(chunk)
        while data := data.lstrip(b"\0") if decompressor.eof else data:
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_FORMAT)
            try:
                yield decompressor.decompress(data, _DECOMPRESS_CHUNK_BYTES)
            except zlib.error:
                yield None
                return
            data = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if not decompressor.eof:
        yield None


def _split_at_line_boundaries(
    chunks: Iterable[bytes | None], size: int, most: int
) -> Iterator[bytes | None]:
    """Yield at least one block, splitting at the first LF from `size` bytes on. None is a fault."""
    buffer, is_first = bytearray(), True
    for chunk in chunks:
        if chunk is None or len(buffer) > size + most:
            yield None
            return
        search_offset = len(buffer)
        buffer += chunk
        while end := buffer.find(b"\n", max(size - 1, search_offset)) + 1:
            yield bytes(buffer[:end])
            del buffer[:end]
            search_offset, is_first = 0, False
    if buffer or is_first:
        yield bytes(buffer)


def _reconcile_file_sizes(blocks_df: DataFrame) -> DataFrame:
    """Reconcile the bytes read from each file with its size.

    The line reader strips the BOM and does not report whether the file ends in a newline. These
    cause differences of 3 and -1 bytes, which are corrected here. Any other means data loss.
    """
    length = F.length("content")
    file_stats_df = blocks_df.groupBy("file_id").agg(
        F.min("block").alias("first"),
        F.max("block").alias("last"),
        when(every(length.isNotNull()), F.sum(length)).alias("n_read"),
    )
    joined_df = lookup_join(
        blocks_df,
        materialize(file_stats_df.filter("first < last")),
        ["file_id"],
        "left",
    )
    is_single_block = isnull("first")
    block = col("block")
    bytes_read = when(is_single_block, length).otherwise(col("n_read"))
    size_diff = coalesce("size", bytes_read) - bytes_read
    is_first = is_single_block | (block == col("first"))
    is_last = is_single_block | (block == col("last"))
    is_unreadable = ~size_diff.isin(-1, 0, 2, 3).eqNullSafe(True)

    bom = when(is_first & (size_diff > 0), lit(BOM_UTF8)).otherwise(lit(b""))
    content = substr(
        "content", lit(1), length - (is_last & size_diff.isin(-1, 2)).cast("int")
    )
    return joined_df.filter(is_first | ~is_unreadable).select(
        "file_id",
        "file_name",
        "block",
        when(is_unreadable, lit(b"")).otherwise(concat(bom, content)).alias("content"),
        (is_single_block | is_unreadable).alias("is_whole"),
        when(is_unreadable, UNREADABLE).alias("fault"),
    )


def compute_file_digests(blocks_df: DataFrame) -> DataFrame:
    """Return each `file_id` with its `digest`, the hex-encoded SHA-256 of its content.

    SHA-256 cannot be parallelized. Each multi-block file is sorted on disk and streamed through a
    single task, so pass only the files that need a digest.
    """
    single_block_digests_df = blocks_df.filter("is_whole").select(
        "file_id", sha2("content", 256).alias("digest")
    )
    multi_block_df = blocks_df.filter("NOT is_whole").select(
        "file_id", "block", "content"
    )
    sorted_df = (
        multi_block_df.repartition("file_id")
        .sortWithinPartitions("file_id", "block")
        .drop("block")
    )
    output_schema = schemas.record(
        file_id=blocks_df.schema["file_id"].dataType, digest=schemas.STRING
    )
    return single_block_digests_df.union(
        sorted_df.mapInArrow(_hash_files, output_schema)
    )


def _hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_id, chunks in _group_consecutive_chunks(batches, b""):
        hasher = hashlib.sha256()
        for chunk in chunks:
            hasher.update(chunk)
        yield pa.record_batch({"file_id": [file_id], "digest": [hasher.hexdigest()]})
