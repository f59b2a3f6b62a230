"""Tests for the operators' underlying data structures against pure-Python references."""

import bisect
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from starsift.llm import elias_fano, exchange
from starsift.llm.array_files import map_arrays, write_arrays
from starsift.llm.arrays import distinct_rows, word_hashes
from starsift.llm.components import connected_components
from starsift.llm.exchange import BlockRequest, Routing, pack, unpack
from starsift.llm.lattice import E8_ROOTS, nearest_e8
from starsift.llm.perfect_hash import PerfectHash
from starsift.llm.suffix_array import compute_longest_repeats, build_suffix_array
from starsift.scratch import WorkArea
from tests.llm.samples import EDGE_CASE_TEXTS, groups_of, tokenize

no_deadline = settings(deadline=None, database=None)


def test_word_hashes_are_equal_iff_normalised_words_are_equal():
    texts = [
        *EDGE_CASE_TEXTS,
        "abcdefgh abcdefghi abcdefgh\x00 ABCDEFGH",
        "x" * 48 + " " + "X" * 49,
    ] * 2
    hashed = word_hashes(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in tokenize(text)]
    assert hashed.lengths.tolist() == [len(tokenize(text)) for text in texts]
    assert (
        len(set(zip(words, hashed.values)))
        == len(set(words))
        == len(set(hashed.values))
    )


@no_deadline
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 7, 2**31, 2**35, 2**62])] * 3)))
def test_row_ranking_and_packing_handle_any_bit_width(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    first_indices, ranks = distinct_rows(*columns)
    assert [rows[index] for index in first_indices] == sorted(set(rows))
    assert [rows[first_indices[rank]] for rank in ranks] == rows
    for matrix in (columns, columns[:, first_indices], -columns):
        assert unpack(pack(matrix)).tolist() == matrix.tolist()


@no_deadline
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 63, 1000, 2**40]), min_size=1, max_size=300)
)
def test_elias_fano_access_and_successor(gaps):
    values = np.cumsum(gaps)
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    targets = np.concatenate([values, values + 1, values // 2, [0, 2**60]])
    positions, is_match = sequence.successor(targets)
    assert positions.tolist() == [
        bisect.bisect_left(values, target) for target in targets
    ]
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_is_compact():
    values = np.cumsum(np.random.default_rng(0).integers(0, 64, 100_000))
    assert 8 * elias_fano.encode(values).nbytes / len(values) < 9


@pytest.mark.parametrize("size", [1, 2, 3, 10, 20_000])
def test_perfect_hash_fills_every_slot_once(size):
    keys = np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(size))


def test_suffix_array_matches_naive_sort_on_short_strings():
    for size in range(8):
        for letters in product((1, 2, 3), repeat=size):
            text = [*letters, 0]
            suffix_array, _ = build_suffix_array(np.array(text))
            assert suffix_array == sorted(range(size + 1), key=lambda i: text[i:])


@no_deadline
@given(st.lists(st.sampled_from(["a", "ab", "aab", "ba", "c", "abab"]), max_size=25))
def test_longest_repeats(parts):
    text = "".join(parts)

    def get_longest_repeat(start: int) -> int:
        substrings = (text[start:end] for end in range(start + 1, len(text) + 1))
        return sum(
            text.find(substring) != text.rfind(substring) for substring in substrings
        )

    symbols = np.array([ord(letter) for letter in text], np.int64)
    assert compute_longest_repeats(symbols).tolist() == [
        get_longest_repeat(start) for start in range(len(text))
    ]


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    decoded = nearest_e8(points)
    assert len(E8_ROOTS) == 240
    assert not (decoded.sum(axis=1) % 2).any() and not np.ptp(decoded % 1, axis=1).any()
    assert ((points - decoded) @ E8_ROOTS.T).max() <= 1


def test_array_files_are_memory_mapped_without_copying(tmp_path):
    arrays = {
        "odd": np.arange(3, dtype=np.uint8),
        "none": np.empty(0),
        "wide": np.arange(10**6),
    }
    uri = (tmp_path / "a folder" / "arrays").as_uri()
    write_arrays(uri, arrays)
    bytes_before = pa.total_allocated_bytes()
    mapped = map_arrays(uri)
    assert (
        pa.total_allocated_bytes() - bytes_before < 1000
        and not mapped["wide"].flags.owndata
    )
    assert all(np.array_equal(mapped[name], arrays[name]) for name in arrays)


def test_connected_components_of_chains_cycles_and_stars(spark, tmp_path):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(60, 90)), (95, 95)]
    edges += [(90, 91), (91, 92), (92, 90), (90, 91)]
    components = enumerate(groups_of(100, edges))
    edges_df = spark.createDataFrame(edges, "a long, b long")
    actual = connected_components(edges_df, WorkArea(str(tmp_path))).collect()
    assert sorted(actual) == [
        (node, min(members)) for node, members in components if len(members) > 1
    ]


def test_exchange_routes_responses_back_through_relays(spark, monkeypatch):
    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    assert Routing.to(20) == Routing(20, fan_out=3, relays=2)
    assert len(Routing.to(20).send(0, np.arange(1000), [])) == 3

    def build_request(block: pa.Table) -> BlockRequest:
        keys = np.unique(block["key"].to_numpy())
        return BlockRequest(
            keys * 7, [keys], lambda counts: pa.table({"key": keys, "blocks": counts})
        )

    def count_blocks(shard: int, keys: np.ndarray) -> list[np.ndarray]:
        return [np.bincount(keys)[keys]]

    rng = random.Random(0)
    rows = {(rng.randrange(20), rng.randrange(200)) for _ in range(1000)}
    blocks = spark.createDataFrame(sorted(rows), "block long, key long")
    actual = exchange.exchange(
        blocks, 20, build_request, count_blocks, "key long, blocks long"
    ).collect()
    assert sorted(actual) == sorted(
        (key, sum(key == k for _, k in rows)) for _, key in rows
    )


@pytest.mark.parametrize(("n_blocks", "n_tasks"), [(3, 3), (16, 8), (160, 20)])
def test_blocks_per_task_are_balanced_and_bounded(spark, n_blocks, n_tasks):
    blocks = exchange.group_by_partition_id(spark.range(n_blocks), "id", n_blocks)
    partitioned_df = blocks.applyInArrow(lambda block: block, "id int")
    partition_counts = partitioned_df.groupBy(spark_partition_id()).count().collect()
    assert [count for _, count in partition_counts] == [n_blocks // n_tasks] * n_tasks


def test_partitioned_blocks_are_not_reshuffled(spark):
    def build_request(block: pa.Table) -> BlockRequest:
        ids = np.sort(block["id"].to_numpy())
        return BlockRequest(ids, [ids], lambda echoed: pa.table({"id": echoed}))

    blocks = exchange.assign_blocks(spark.range(9), 160, "id")
    result_df = exchange.exchange(
        blocks, 160, build_request, lambda shard, ids: [ids], "id long"
    )
    plan = result_df._jdf.queryExecution().executedPlan()
    assert (
        plan.toString().count("Exchange") == 4
        and "hashpartitioning" not in plan.toString()
    )
    assert sorted(row.id for row in result_df.collect()) == list(range(9))
    assert "ReusedExchange" in plan.toString()
