"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import os
import struct
import subprocess
import sys
from hashlib import sha256
from itertools import batched

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starsift.llm import bpe, queries
from starsift.llm.arrays import list_values
from starsift.llm.frames import share
from tests.llm.samples import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="module")
def ranks(spark) -> dict[bytes, int]:
    return bpe.read_ranks(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary(spark, ranks) -> bpe.Vocabulary:
    return bpe.Vocabulary(ranks, bpe.unassigned_characters(spark))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def test_lowest_rank_merges_first_and_leftmost_on_ties():
    ranks = {b"a": 0, b"b": 1, b"ab": 2, b"aa": 3, b"aab": 4}
    assert bpe.merge_bytes(b"aaa", ranks) == [3, 0]
    assert bpe.merge_bytes(b"aabaaab", ranks) == [4, 3, 2]


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("a's'll \n\t\x1c\x85\xa0é1²<|>"), min_size=1))
def test_encode_matches_tiktoken_on_arbitrary_text(vocabulary, expected_ids, texts):
    encoded = vocabulary.encode(pa.array(texts)).to_lists()
    assert encoded.to_pylist() == list(map(expected_ids, texts))


def test_encode_matches_tiktoken_on_every_code_point(vocabulary, expected_ids):
    surrogates = range(0xD800, 0xE000)
    characters = (
        chr(code) for code in range(sys.maxunicode + 1) if code not in surrogates
    )
    texts = [f"{"'s".join(batch)}'s" for batch in batched(characters, 256)]
    encoded = vocabulary.encode(pa.array(texts)).to_lists().to_pylist()
    assert not [
        hex(ord(text[0]))
        for text, ids in zip(texts, encoded)
        if ids != expected_ids(text)
    ]


@pytest.mark.parametrize("ids", [[-1], [10**6], [None]])
def test_decode_rejects_out_of_vocabulary_ids(vocabulary, ids):
    with pytest.raises(ValueError, match="outside the vocabulary"):
        vocabulary.decode(list_values(pa.array([ids], pa.list_(pa.int32()))))


def test_broadcast_vocabulary_unpickles_without_starsift_installed(
    spark, vocabulary, tmp_path
):
    broadcast = share(spark, vocabulary)
    unpickle_code = (
        f"import pickle; pickle.load(open({broadcast._path!r}, 'rb')).encode"
    )
    block_import_code = "import sys; sys.modules['starsift'] = None"
    subprocess.run(
        [sys.executable, "-c", f"{block_import_code}; {unpickle_code}"],
        cwd=tmp_path,
        check=True,
    )


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "ab" * 20_000,
        "one two " * 300_000,
        None,
    ]
    docs = documents(spark, ((None, text) for text in texts)).withColumn(
        "n_tokens", lit("old")
    )
    tokenizer = bpe.Tokenizer(spark, vocabulary)
    encoded = bpe.tokenize(docs, tokenizer).withColumn(
        "decoded", tokenizer.decode("token_ids")
    )
    for row, text in zip(encoded.collect(), texts, strict=True):
        assert row.token_ids == expected_ids(text or "") and row.n_tokens == len(
            row.token_ids
        )
        assert row.decoded.decode() == (text or "")


def test_token_digests_match_reference_on_sample_corpus(spark, snapshots, expected_ids):
    def compute_digests(text: str) -> tuple:
        ids = expected_ids(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return len(ids), *(sha256(payload).hexdigest() for payload in payloads)

    docs = sorted(queries.read_table(spark, snapshots["sample"], "documents").collect())
    actual = sorted(queries.token_digests(spark, snapshots["sample"]).collect())
    assert actual == [(doc.doc_id, *compute_digests(doc.text)) for doc in docs]
