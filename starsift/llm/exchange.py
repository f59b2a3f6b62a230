"""Corpus-wide lookups for large numbers of small keys, such as every shingle of every document.

One Spark row per key would shuffle several times the corpus size. Instead, documents are hash
partitioned into blocks. Each block sends its distinct keys to their shards in packed messages and
receives the responses in the same order. A shard sees even a hot key only once per block.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, octet_length, pmod, xxhash64

from starsift import settings
from starsift.llm.arrays import run_starts

BLOCK_BYTES = 8 * 2**20
BLOCKS_PER_TASK = 8
FAN_OUT = 512
MESSAGES = "target long, source long, payload binary"


class BlockRequest(NamedTuple):
    """A block's lookup request and the callback that builds its output from the responses.

    `questions` holds the request columns, as non-negative integers. Rows with equal `routes` go to
    the same shard. Neither may depend on the block's row order, which can change on a task retry.
    """

    routes: np.ndarray
    questions: Sequence[np.ndarray]
    conclude: Callable[..., pa.Table]


def count_blocks(
    df: DataFrame,
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
    least: int | None = None,
) -> int:
    """Return the block count needed for about `block_bytes` of text per block.

    `least` sets the minimum and defaults to the number of shuffle partitions.
    """
    n_bytes = df.agg(F.sum(octet_length(text))).first()[0] or 0
    least = least or settings.shuffle_partitions(df.sparkSession)
    return max(math.ceil(n_bytes / block_bytes), least)


def assign_blocks(df: DataFrame, n_blocks: int, *hash_cols: str) -> DataFrame:
    return df.withColumn("block", pmod(xxhash64(*hash_cols), lit(n_blocks)))


def group_by_partition_id(df: DataFrame, id_col: str, n_groups: int) -> GroupedData:
    """Group by an id below `n_groups`, cast to `int`, and assign groups to tasks round-robin.

    Hash partitioning would skew task sizes, and a fixed partition count would let them grow
    without bound.
    """
    min_tasks = min(n_groups, settings.shuffle_partitions(df.sparkSession))
    n_tasks = max(min_tasks, math.ceil(n_groups / BLOCKS_PER_TASK))
    keyed_df = df.withColumn(id_col, col(id_col).cast("int"))
    return keyed_df.repartitionById(n_tasks, id_col).groupBy(id_col)


@dataclass(frozen=True)
class Routing:
    """Routes integer rows from numbered sources to `n_targets` targets, in the `MESSAGES` schema.

    All-to-all messages would carry fewer and fewer rows as the corpus grows. Instead, a task writes
    at most `fan_out` messages, each for a range of targets, and further shuffles merge and split
    them again. Row order is preserved for each source and target pair.
    """

    n_targets: int
    fan_out: int
    relays: int

    @classmethod
    def to(cls, n_targets: int) -> "Routing":
        hops = max(1, math.ceil(math.log(n_targets, FAN_OUT)))
        return cls(n_targets, math.ceil(n_targets ** (1 / hops)), hops - 1)

    def send(
        self, source: int, routes: np.ndarray, columns: Sequence[np.ndarray]
    ) -> pa.Table:
        """Build the messages that send each row to `route % n_targets`. Runs on executors."""
        routed_columns = [
            routes % self.n_targets,
            np.full(len(routes), source),
            *columns,
        ]
        return _build_messages(source, routed_columns, self.fan_out**self.relays)

    def deliver(self, messages_df: DataFrame) -> DataFrame:
        """Shuffle and split messages until each is addressed to a single `target`."""
        for remaining_hops in reversed(range(self.relays)):
            merged_df = messages_df.withColumn(
                "source", floor(col("source") / self.fan_out)
            )
            messages_df = _split_messages(merged_df, self.fan_out**remaining_hops)
        return messages_df


def receive(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack messages into source ids and data columns, sorted by source. Runs on executors."""
    routed_columns = _unpack_messages(messages.sort_by("source"))
    order = _stable_argsort(routed_columns[1])
    return routed_columns[1, order], routed_columns[2:].take(order, axis=1)


def exchange(
    blocks: DataFrame,
    n_blocks: int,
    build_request: Callable[[pa.Table], BlockRequest],
    lookup: Callable[..., Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Run a sharded lookup for each `block` of rows and build its output from the responses.

    Each shard responds with `lookup(shard, *questions)`. There are as many shards as blocks.
    """
    routing = Routing.to(n_blocks)

    def send_requests(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        request = build_request(block)
        return routing.send(key[0].as_py(), request.routes, request.questions)

    def send_responses(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
        shard, (sources, request_columns) = key[0].as_py(), receive(messages)
        return routing.send(shard, sources, lookup(shard, *request_columns))

    def finalize(block: pa.Table, messages: pa.Table) -> pa.Table:
        request = build_request(block)
        if not len(request.routes):
            return request.conclude(*lookup(0, *request.questions))
        _, responses_by_shard = receive(messages)
        responses = np.empty_like(responses_by_shard)
        responses[:, _stable_argsort(request.routes % routing.n_targets)] = (
            responses_by_shard
        )
        return request.conclude(*responses)

    by_block = group_by_partition_id(blocks, "block", n_blocks)
    requests_df = routing.deliver(by_block.applyInArrow(send_requests, MESSAGES))
    responses_df = routing.deliver(
        group_by_partition_id(requests_df, "target", n_blocks).applyInArrow(
            send_responses, MESSAGES
        )
    )
    return by_block.cogroup(
        group_by_partition_id(responses_df, "target", n_blocks)
    ).applyInArrow(finalize, schema)


def _split_messages(messages_df: DataFrame, targets_per_message: int) -> DataFrame:
    def split_group(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
        return _build_messages(
            key[0].as_py(), _unpack_messages(messages), targets_per_message
        )

    return messages_df.groupBy("source", "target").applyInArrow(split_group, MESSAGES)


def _build_messages(
    source: int, routed_columns: Sequence[np.ndarray], targets_per_message: int
) -> pa.Table:
    """Build one message per non-empty range of targets. The first column holds the target ids."""
    order = _stable_argsort(routed_columns[0])
    targets = routed_columns[0][order].astype(np.int64) // targets_per_message
    starts = run_starts(targets)
    payloads = (
        pack([column[idx] for column in routed_columns])
        for idx in np.split(order, starts)[1:]
    )
    columns = [
        targets[starts],
        np.full(len(starts), source),
        pa.array(payloads, pa.binary()),
    ]
    return pa.table(columns, ["target", "source", "payload"])


def _unpack_messages(messages: pa.Table) -> np.ndarray:
    return np.hstack([unpack(payload.as_buffer()) for payload in messages["payload"]])


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress integer columns by byte plane, delta encoding those sorted in ascending order."""
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    header = [len(columns)]
    body = []
    for column in columns:
        values = column.astype("<u8")
        is_sorted = bool((values[1:] >= values[:-1]).all())
        if is_sorted:
            values[1:] -= values[:-1].copy()
        width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
        header += [width, is_sorted]
        for plane in values.view(np.uint8).reshape(-1, 8).T[:width]:
            body.append(stream.compress(np.ascontiguousarray(plane)))
            body.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([bytes(header), *body, stream.flush()])


def unpack(payload: bytes | pa.Buffer) -> np.ndarray:
    """Decompress a `pack` payload into an int64 matrix with one row per packed column."""
    payload = memoryview(payload).cast("B")
    header = payload[1 : 1 + 2 * payload[0]]
    body = (
        zstandard.ZstdDecompressor()
        .decompressobj()
        .decompress(payload[1 + len(header) :])
    )
    n_rows = len(body) // sum(header[::2])
    planes = iter(np.frombuffer(body, np.uint8).reshape(sum(header[::2]), n_rows))
    columns = np.zeros((payload[0], n_rows), "<i8")
    for column, width, is_sorted in zip(columns, header[::2], header[1::2]):
        for byte_idx in range(width):
            column.view(np.uint8)[byte_idx::8] = next(planes)
        if is_sorted:
            np.cumsum(column, out=column)
    return columns
