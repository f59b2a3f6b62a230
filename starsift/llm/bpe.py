"""Byte-level BPE encoding and decoding with a given vocabulary.

A regex splits text into pre-tokens, which are looked up in batches with a minimal perfect hash.
Pre-tokens not in the vocabulary go through BPE merging, using a heap over a linked list. There are
no special tokens, and no shuffle is required. Characters added after a pinned Unicode version are
treated as neither letters nor numbers, so token ids stay stable across `regex` package upgrades.
"""

import base64
import re
import sys
from array import array
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starsift.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    hash_spans,
    list_values,
    iter_slices,
    text_bytes,
)
from starsift.llm.frames import map_texts, share
from starsift.llm.perfect_hash import PerfectHash
from starsift.sources import files

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Unicode version that tiktoken uses to classify letters and numbers.
UNICODE_VERSION = "16.0"

# Per-worker merge cache limits: maximum number of entries and maximum pre-token size in bytes.
_REMEMBERED, _REMEMBERED_BYTES = 2**20, 32
_IDS_PER_SLICE = 2**18


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one `<Base64 token> <rank>` entry per line."""
    lines = files.read_bytes(spark, files.require_path(spark, path)).splitlines()
    entries = (line.rpartition(b" ") for line in lines if line)
    return {base64.b64decode(token): int(rank) for token, _, rank in entries}


def unassigned_characters(spark: SparkSession, version: str = UNICODE_VERSION) -> str:
    """Build a regex class of code points unassigned in a Unicode version, from Spark's ICU data."""
    assigned = getattr(spark._jvm, "com.ibm.icu.text.UnicodeSet")(f"[:Age={version}:]")
    # A negated class rejects common characters in one lookup. Remove the last code point (a
    # noncharacter) so that ICU emits the assigned ranges rather than their complement.
    return "[^" + assigned.remove(sys.maxunicode).toPattern(True).removeprefix("[")


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply all BPE merges, lowest rank first and leftmost on ties, and return the token ids."""
    size, get_rank = len(piece), ranks.get
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = [
        (r, i, i + 2)
        for i in range(size - 1)
        if (r := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if next_pos[middle] != end:
            continue
        # Point the removed node at `size` so that the check above skips its stale heap entries.
        next_pos[start], next_pos[middle], prev_pos[end] = end, size, start
        if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], end))
        if end < size and (rank := get_rank(piece[start : next_pos[end]])) is not None:
            heappush(heap, (rank, start, next_pos[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class Vocabulary:
    """Lookup tables for encoding and decoding inside tasks. A token's id is its rank.

    Pre-tokenization treats characters in the `unassigned` character class as symbols.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], unassigned: str, pattern: str = SPLIT_PATTERN
    ):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._unassigned = re.compile(unassigned)
        self._tokens = text_bytes(
            pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())
        )
        ids = np.fromiter(id_to_token, np.int32)
        keys = _hash_rows(self._tokens)[ids]
        self._hash = PerfectHash.build(keys)
        self._id_in_slot = ids[np.argsort(self._hash.slots(keys))]
        self._merged: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Ragged:
        split_texts = [self._split(text or "") for text in texts.to_pylist()]
        pieces = pa.array(split_texts, pa.list_(pa.string()))
        distinct = pieces.values.dictionary_encode()
        ids = self._encode_pieces(distinct.dictionary).take(distinct.indices.to_numpy())
        return Ragged(ids.values, ids.bounds[pieces.offsets.to_numpy()])

    def decode(self, ids: Ragged) -> Ragged:
        if not ((ids.values >= 0) & (ids.values < len(self._tokens.lengths))).all():
            raise ValueError(
                "Cannot decode an id that is null or outside the vocabulary"
            )
        token_bytes = self._tokens.take(ids.values)
        return Ragged(token_bytes.values, token_bytes.bounds[ids.bounds])

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not self._unassigned.search(text):
            return self._pattern.findall(text, concurrent=False)
        masked = self._unassigned.sub("\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        piece_bytes = text_bytes(pieces)
        candidate_ids = self._id_in_slot[self._hash.slots(_hash_rows(piece_bytes))]
        needs_merge = ~_equal_rows(piece_bytes, self._tokens.take(candidate_ids))
        unmatched = (
            pieces.filter(needs_merge).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        merged = [self._merged.get(piece) or self._merge(piece) for piece in unmatched]
        values = np.concatenate(
            [candidate_ids, np.frombuffer(b"".join(merged), np.int32)]
        )
        sizes = np.fromiter(map(len, merged), np.int64, len(merged)) // values.itemsize
        combined = Ragged(
            values,
            lengths_to_bounds(np.concatenate([np.ones(len(pieces), np.int64), sizes])),
        )
        merged_indices = len(pieces) + needs_merge.cumsum() - 1
        return combined.take(
            np.where(needs_merge, merged_indices, np.arange(len(pieces)))
        )

    def _merge(self, piece: bytes) -> bytes:
        packed = array("i", merge_bytes(piece, self._ranks)).tobytes()
        if len(piece) <= _REMEMBERED_BYTES:
            if len(self._merged) >= _REMEMBERED:
                self._merged.clear()
            self._merged[piece] = packed
        return packed


def _hash_rows(rows: Ragged) -> np.ndarray:
    return hash_spans(rows.values, rows.bounds[:-1], rows.bounds[1:])


def _equal_rows(left: Ragged, right: Ragged) -> np.ndarray:
    return pc.equal(left.to_binary(), right.to_binary()).to_numpy(zero_copy_only=False)


class Tokenizer:
    """Column functions backed by a broadcast vocabulary, whose size is independent of the corpus.

    Null text is treated as empty, rows are encoded independently, and empty input yields no rows.
    Each text is encoded in a single task, which can use up to about 30 times its size in memory.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._vocabulary = share(spark, vocabulary)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        ranks = read_ranks(spark, path)
        return cls(spark, Vocabulary(ranks, unassigned_characters(spark), pattern))

    def encode(self, text: Column | str) -> Column:
        """Encode each text as token ids. Duplicate texts within a slice are encoded only once."""
        broadcast_vocab = self._vocabulary

        def encode_distinct(texts: pa.Array) -> pa.Array:
            distinct = texts.fill_null("").dictionary_encode()
            return (
                broadcast_vocab.value.encode(distinct.dictionary)
                .to_lists()
                .take(distinct.indices)
            )

        return map_texts(text, encode_distinct, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null lists are treated as empty; unknown ids raise an error."""
        broadcast_vocab = self._vocabulary

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for chunk in iter_slices(
                    batch, list_values(batch).bounds, _IDS_PER_SLICE
                ):
                    yield broadcast_vocab.value.decode(list_values(chunk)).to_binary()

        return arrow_udf(decode_batches, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning `ids` (little-endian uint32) and `decoded`."""
        broadcast_vocab = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = broadcast_vocab.value.encode(texts)
            packed = Ragged(ids.values.astype("<u4"), ids.bounds)
            columns = [
                packed.to_binary(),
                broadcast_vocab.value.decode(ids).to_binary(),
            ]
            return pa.StructArray.from_arrays(columns, ["ids", "decoded"])

        return map_texts(text, encode_and_decode, "ids binary, decoded binary")


def tokenize(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize `text`, adding or replacing the `token_ids` and `n_tokens` columns."""
    encoded = docs.withColumn("token_ids", tokenizer.encode("text"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))
