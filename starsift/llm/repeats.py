"""Exact deduplication of long substrings using sharded suffix arrays.

A window is any `min_bytes` consecutive bytes of a text. Its anchor, the long substring starting at
its minimizer, depends only on its content, so equal windows have equal anchors. Adjacent windows
with the same anchor form a segment. The corpus's suffix array can thus be partitioned by anchor:

- an anchor that occurs once has no duplicates, and is not sorted;
- identical segments are counted by fingerprint, and at most one of them is sorted;
- the distinct segments of an anchor go into one suffix array, which finds the repeated windows;
- the segments of a crowded anchor (a hot key) are first repartitioned by longer anchors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
)

from starsift.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    distinct_rows,
    uint64_windows,
    hash_spans,
    concat_ranges,
    run_lengths,
    run_starts,
    text_bytes,
    iter_text_slices,
)
from starsift.llm.exchange import BlockRequest, count_blocks, exchange, assign_blocks
from starsift.llm.frames import attach, row_key
from starsift.llm.suffix_array import compute_longest_repeats
from starsift.scratch import materialize, work_area

# Verdicts that a shard can return for a segment. A witness is the representative copy of a repeated
# segment, which is sorted along with the segments that have to be compared.
_UNIQUE, _REPEATED, _COMPARE, _WITNESS, _CROWDED = range(5)

_SPANS_SCHEMA = "row binary, start long, end long"
_SEGMENTS_SCHEMA = (
    f"{_SPANS_SCHEMA}, verdict long, anchor long, lead long, content binary"
)

_CHUNK_BYTES = 2**18
_SYMBOLS_PER_BATCH = 2**13


def find_repeats(
    docs: DataFrame, min_bytes: int = 200, spread: int = 48, crowd: int = 2048
) -> DataFrame:
    """Add or replace `repeats`: the maximal spans (`start`, `end`) of repeated UTF-8 bytes.

    A byte is repeated if it lies in a substring of `min_bytes` bytes that also occurs elsewhere, in
    the same text or another. All occurrences are marked, so duplicate rows are marked in full. A
    null text has no spans, and ids may be null or duplicated. Empty input gives empty output. Very
    long texts are searched in full, as overlapping chunks distributed across tasks.

    `spread` is the number of candidate anchor positions in a window. An anchor with more than
    `crowd` distinct segments is treated as a hot key. Neither parameter affects the result.
    """
    chunks = _split_into_chunks(docs, min_bytes)
    spread = min(spread, min_bytes - 7)
    spans = docs.sparkSession.createDataFrame([], _SPANS_SCHEMA).limit(0)
    with work_area(docs.sparkSession, "repeats") as scratch:
        while not chunks.isEmpty():
            n_blocks = count_blocks(chunks, "content")
            anchoring = _Anchoring(min_bytes, max(1, spread), crowd, n_blocks)
            blocks = assign_blocks(chunks, n_blocks, "row", "start")
            classified = exchange(
                blocks, n_blocks, anchoring.inquire, anchoring.answer, _SEGMENTS_SCHEMA
            )
            segments, verdict = scratch.table(classified), col("verdict")
            shard = pmod("anchor", lit(n_blocks)).alias("shard")
            candidates = segments.filter(verdict.isin(_COMPARE, _WITNESS)).select(
                "*", shard
            )
            spans = spans.union(_compare_shards(candidates, anchoring))
            spans = spans.union(
                segments.filter(verdict == _REPEATED).select(*spans.columns)
            )
            chunks = segments.filter(verdict == _CROWDED).select(*chunks.columns)
            spread //= 8
        spans_by_row = materialize(_merge_overlapping_spans(spans))
    annotated = attach(docs, spans_by_row, {"row": row_key()})
    return annotated.withColumn("repeats", coalesce("repeats", array()))


def remaining_bytes(
    text: Column | str = "text", spans: Column | str = "repeats"
) -> Column:
    """Concatenate the bytes outside the spans. A span can end inside a multi-byte character."""
    return _remove_spans(text, spans, b"".join, pa.binary())


def remaining_text(
    text: Column | str = "text", spans: Column | str = "repeats"
) -> Column:
    """Concatenate the characters that lie entirely outside the spans."""

    def decode_and_concat(parts: list[bytes]) -> str:
        return "".join(part.decode(errors="ignore") for part in parts)

    return _remove_spans(text, spans, decode_and_concat, pa.string())


def _remove_spans(
    text: Column | str, spans: Column | str, concat: Callable, dtype: pa.DataType
) -> Column:
    def remove_from_row(content: bytes, row_spans: list[dict]):
        offsets = [
            0,
            *(offset for span in row_spans for offset in span.values()),
            len(content),
        ]
        return concat(
            [content[start:end] for start, end in zip(offsets[::2], offsets[1::2])]
        )

    def remove_from_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, batch_spans in batches:
            spans_iter = iter(batch_spans.to_pylist())
            for text_slice in iter_text_slices(texts):
                rows = zip(text_slice.cast(pa.binary()).to_pylist(), spans_iter)
                yield pa.array(
                    [None if row[0] is None else remove_from_row(*row) for row in rows],
                    dtype,
                )

    return arrow_udf(remove_from_batches, str(dtype))(text, spans)


def _split_into_chunks(docs: DataFrame, window_bytes: int) -> DataFrame:
    """Split long texts into overlapping chunks so that every window lies in exactly one chunk."""
    last_start = (octet_length("text") - window_bytes).cast("long")
    overlap = window_bytes - 1
    start = explode(sequence(lit(0), last_start, lit(_CHUNK_BYTES))).alias("start")
    texts = docs.filter(last_start >= 0).select(row_key().alias("row"), "text")
    content = substring(
        col("text").cast("binary"), col("start") + 1, _CHUNK_BYTES + overlap
    )
    return texts.select("*", start).select("row", "start", content.alias("content"))


def _compare_shards(segments: DataFrame, anchoring: "_Anchoring") -> DataFrame:
    def compare_shard(shard: pa.Table) -> pa.Table:
        return anchoring.compare(shard)

    return segments.groupBy("shard").applyInArrow(compare_shard, _SPANS_SCHEMA)


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each row."""
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = spans.withColumn("gap", col("start") > prev_max_end)
    runs = runs.withColumn("run", count_if("gap").over(window_spec)).groupBy(
        "row", "run"
    )
    merged = runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).groupBy(
        "row"
    )
    return merged.agg(sort_array(collect_list(struct("start", "end"))).alias("repeats"))


@dataclass(frozen=True)
class _Anchoring:
    """One duplicate detection pass, with `spread` candidate anchor positions per window."""

    window: int
    spread: int
    crowd: int
    n_blocks: int

    @property
    def anchor_bytes(self) -> int:
        return self.window - self.spread + 1

    def inquire(self, block: pa.Table) -> BlockRequest:
        """Build a request with one entry per distinct segment, but only one per hot anchor."""
        texts = text_bytes(block["content"])
        starts, ends, anchor_starts, anchors, fingerprints = self._fingerprints(
            block["content"]
        )
        is_hot = np.zeros(len(starts), bool)
        if self.spread > 1:
            anchor_ids = distinct_rows(anchors)[1]
            n_distinct = np.bincount(
                anchor_ids[distinct_rows(fingerprints)[0]], minlength=len(starts)
            )
            # A block is a random sample, so exceeding twice its share of `crowd` marks a hot key.
            is_hot = n_distinct[anchor_ids] > max(3, 2 * self.crowd // self.n_blocks)
            fingerprints[is_hot] = 0
        first_idx, inverse = distinct_rows(anchors, fingerprints)
        counts = np.where(is_hot[first_idx], 0, np.minimum(np.bincount(inverse), 2))

        def handle_responses(responses: np.ndarray) -> pa.Table:
            verdicts = responses[inverse]
            chunk_ids = np.searchsorted(texts.bounds, starts, "right") - 1
            is_repeated = np.isin(verdicts, (_REPEATED, _WITNESS))
            repeated_spans = _merge_sorted_intervals(
                chunk_ids[is_repeated], starts[is_repeated], ends[is_repeated]
            )
            emit_mask = np.isin(verdicts, (_COMPARE, _CROWDED))
            emit_mask[first_idx[responses == _WITNESS]] = True
            lengths = (ends - starts)[emit_mask]
            content = Ragged(
                texts.values[concat_ranges(starts[emit_mask], lengths)],
                lengths_to_bounds(lengths),
            )
            segment_cols = {
                "verdict": verdicts[emit_mask],
                "anchor": anchors[emit_mask].view(np.int64),
                "lead": (anchor_starts - starts)[emit_mask],
                "content": content.to_binary(),
            }
            repeated_cols = _build_span_columns(block, texts.bounds, *repeated_spans)
            tables = [
                _build_span_columns(
                    block,
                    texts.bounds,
                    chunk_ids[emit_mask],
                    starts[emit_mask],
                    ends[emit_mask],
                )
                | segment_cols,
                repeated_cols
                | {"verdict": np.full(len(repeated_cols["row"]), _REPEATED)},
            ]
            return pa.concat_tables(map(pa.table, tables), promote_options="default")

        return BlockRequest(
            anchors[first_idx],
            [anchors[first_idx] >> 32, fingerprints[first_idx], counts],
            handle_responses,
        )

    def answer(
        self,
        shard: int,
        anchors: np.ndarray,
        fingerprints: np.ndarray,
        counts: np.ndarray,
    ) -> list[np.ndarray]:
        anchor_ids = distinct_rows(anchors)[1]
        segment_ids = distinct_rows(anchor_ids, fingerprints.view(np.uint64))[1]
        is_first = np.zeros(len(anchors), bool)
        is_first[np.unique(segment_ids, return_index=True)[1]] = True
        is_repeated = np.bincount(segment_ids, counts)[segment_ids] > 1
        n_distinct, n_singletons, n_hot_flags = (
            np.bincount(anchor_ids, flag)[anchor_ids]
            for flag in (is_first, ~is_repeated, counts == 0)
        )
        conditions = {
            _CROWDED: (n_hot_flags > 0)
            | ((n_distinct > self.crowd) & (self.spread > 1)),
            _WITNESS: is_repeated & is_first & (n_singletons > 0),
            _REPEATED: is_repeated,
            _COMPARE: n_distinct > 1,
        }
        return [np.select(list(conditions.values()), list(conditions), _UNIQUE)]

    def compare(self, segments: pa.Table) -> pa.Table:
        """Find the repeated windows in a shard's segments, using suffix arrays batched by anchor.

        Every window of a segment contains the full anchor, so the anchor is encoded as one symbol.
        """
        segments = segments.sort_by("anchor")
        contents = text_bytes(segments["content"])
        prefix_lengths = segments["lead"].to_numpy()
        anchor_starts = contents.bounds[:-1] + prefix_lengths
        suffix_lengths = contents.lengths - prefix_lengths - self.anchor_bytes
        anchors = [
            contents.values[pos : pos + self.anchor_bytes].tobytes()
            for pos in anchor_starts.tolist()
        ]

        bounds = lengths_to_bounds(prefix_lengths + suffix_lengths + 2)
        symbols = np.empty(bounds[-1], np.int64)
        anchor_slots = bounds[:-1] + prefix_lengths
        symbols[concat_ranges(bounds[:-1], prefix_lengths)] = contents.values[
            concat_ranges(contents.bounds[:-1], prefix_lengths)
        ]
        symbols[anchor_slots] = (
            256 + pa.array(anchors).dictionary_encode().indices.to_numpy()
        )
        suffix_idx = concat_ranges(anchor_starts + self.anchor_bytes, suffix_lengths)
        symbols[concat_ranges(anchor_slots + 1, suffix_lengths)] = contents.values[
            suffix_idx
        ]
        symbols[bounds[1:] - 1] = -1 - np.arange(len(prefix_lengths))

        group_starts = bounds[run_starts(segments["anchor"].to_numpy())]
        batches = np.split(
            symbols, group_starts[run_starts(group_starts // _SYMBOLS_PER_BATCH)][1:]
        )
        starts = np.flatnonzero(
            np.concatenate(
                [compute_longest_repeats(batch) >= self.spread for batch in batches]
            )
        )
        segment_ids = np.searchsorted(bounds, starts, "right") - 1
        return pa.table(
            _build_span_columns(
                segments,
                bounds,
                *_merge_sorted_intervals(segment_ids, starts, starts + self.window),
            )
        )

    def _fingerprints(self, contents: pa.ChunkedArray) -> list[np.ndarray]:
        """Return each segment's start, end, anchor position, anchor hash and content hash."""
        results, offset = [], 0
        for texts in map(text_bytes, iter_text_slices(contents, _CHUNK_BYTES)):
            starts, ends, anchor_starts = self._segments(texts)
            anchors = hash_spans(
                texts.values, anchor_starts, anchor_starts + self.anchor_bytes
            )
            fingerprints = hash_spans(texts.values, starts, ends)
            results.append(
                (
                    starts + offset,
                    ends + offset,
                    anchor_starts + offset,
                    anchors,
                    fingerprints,
                )
            )
            offset += len(texts.values)
        return [np.concatenate(column) for column in zip(*results)]

    def _segments(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Segment texts by minimizer: each window's first candidate with the lowest 8-byte hash."""
        n_bytes = len(texts.values)
        minimizers = uint64_windows(texts.values)[:n_bytes] * 0x9E3779B97F4A7C15
        minimizers &= 0xFFFFFFFF00000000
        minimizers |= np.arange(n_bytes, dtype=np.uint64)
        covered = 1
        while covered < self.spread:
            step = min(covered, self.spread - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        anchor_starts = (minimizers & 0xFFFFFFFF).view(np.int64)
        for end in texts.bounds[1:].tolist():
            anchor_starts[end - self.window + 1 : end] = -1
        starts = run_starts(anchor_starts)
        ends = starts + run_lengths(starts, len(anchor_starts)) + self.window - 1
        is_valid = anchor_starts[starts] >= 0
        return starts[is_valid], ends[is_valid], anchor_starts[starts[is_valid]]


def _merge_sorted_intervals(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each group. Spans must be in ascending order."""
    is_run_start = np.ones(len(group_ids), bool)
    is_run_start[1:] = (group_ids[1:] != group_ids[:-1]) | (starts[1:] > ends[:-1])
    return (
        group_ids[is_run_start],
        starts[is_run_start],
        ends[np.roll(is_run_start, -1)],
    )


def _build_span_columns(
    chunks: pa.Table,
    bounds: np.ndarray,
    chunk_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict:
    """Convert offsets in chunks concatenated at `bounds` to per-row `_SPANS_SCHEMA` columns."""
    shifts = (chunks["start"].to_numpy() - bounds[:-1])[chunk_ids]
    return {
        "row": chunks["row"].take(chunk_ids),
        "start": starts + shifts,
        "end": ends + shifts,
    }
