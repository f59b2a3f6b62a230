"""Exact top-k BM25 search over a sharded inverted index.

Documents are randomly assigned to shards. Every shard scores with corpus-wide document frequencies
and mean length, so merging the per-shard top hits gives the exact result. Queries are distributed
to the shards in batches of bounded size, as files in the shared folder.

Shards are searched in two passes. A query's k-th best score in the small first pass is a lower
bound on the score of every final hit, which lets the second pass skip most postings.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    log1p,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from starsift.llm.array_files import map_arrays, write_shards
from starsift.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    distinct_rows,
    list_values,
    find_sorted_positions,
    word_hashes,
)
from starsift.llm.exchange import (
    group_by_partition_id,
    count_blocks,
    assign_blocks,
    pack,
    unpack,
)
from starsift.llm.frames import map_texts
from starsift.llm.wand import Query, Shard
from starsift.operators.ordering import top_per_group
from starsift.scratch import materialize, work_area, write_table
from starsift.sources import files

SHARD_BYTES = 16 * 2**20
BATCH_TERMS = 2**20

_SHARD_SCHEMA = (
    "shard long, n_docs long, n_words long, terms array<long>, doc_counts array<long>, "
    "docs binary, postings binary"
)
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "score": pa.float64(), "doc_id": pa.int64()}
)

# The first pass searches every Nth shard.
_INITIAL_PASS_SHARDS = 8


@dataclass(frozen=True)
class SearchIndex:
    """Inverted index with one row of posting lists per shard and per-term document frequencies."""

    shards: DataFrame
    terms: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SearchIndex":
        return cls(
            spark.read.parquet(f"{folder}/shards"),
            spark.read.parquet(f"{folder}/terms"),
        )


def build_index(docs: DataFrame, folder: str) -> SearchIndex:
    """Build an inverted index of all ASCII-lowercased words in `text`, in a new `folder`.

    A null text is an empty document, duplicate rows are separate documents, and rows with a null
    `doc_id` are dropped. Other columns are ignored, and empty input gives an index with no hits.
    A very long text is indexed in full by one task, using up to about 30 times its size in memory.
    """
    valid_docs = docs.select(col("doc_id").cast("long"), "text").filter(
        isnotnull("doc_id")
    )
    # Every query fans out to all shards, so use only as many as memory and parallelism require.
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = count_blocks(valid_docs, "text", SHARD_BYTES, parallelism)
    blocks = group_by_partition_id(
        assign_blocks(valid_docs, n_shards, "doc_id", "text"), "block", n_shards
    )
    shards = write_table(
        blocks.applyInArrow(_build_inverted_index, _SHARD_SCHEMA), f"{folder}/shards"
    )
    doc_freqs = shards.select(inline(arrays_zip("terms", "doc_counts"))).toDF(
        "term", "n"
    )
    terms = doc_freqs.groupBy("term").agg(F.sum("n").alias("doc_count"))
    return SearchIndex(shards, write_table(terms, f"{folder}/terms"))


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    batch_terms: int = BATCH_TERMS,
) -> DataFrame:
    """Return the top k documents (`rank`, `doc_id`, `score`) for each query (`query_id`, `text`).

    Each distinct query term counts once, with idf = ln(1 + (N - n + 0.5) / (n + 0.5)). Ties are
    broken by lowest `doc_id`. Only documents that share a term with the query match, so a null text
    has no hits. Rows with the same id form one query, and rows with a null id are skipped. Long
    queries are not truncated, other columns are ignored, and empty input gives empty output.
    """
    totals = index.shards.agg(F.sum("n_docs"), F.sum("n_words")).first()
    n_docs, n_words = (total or 1 for total in totals)
    bm25 = _Bm25(k1, b, n_words / n_docs)
    with work_area(queries.sparkSession, "search") as scratch:
        weighted_queries = scratch.table(
            _compute_query_weights(queries, index.terms, n_docs)
        )
        n_terms = weighted_queries.agg(F.sum(size("terms"))).first()[0] or 1
        n_batches = math.ceil(n_terms / batch_terms)

        def run_search_pass(shards: DataFrame, query_df: DataFrame) -> DataFrame:
            folder = files.full_uri(queries.sparkSession, scratch.path())
            batch_id = pmod(xxhash64("query_id"), lit(n_batches))
            write_shards(
                query_df.withColumn("shard", batch_id),
                n_batches,
                _build_query_arrays,
                folder,
            )
            return _search_shards(
                shards, [f"{folder}/{n}" for n in range(n_batches)], bm25, k
            )

        def select_top_k(hits: DataFrame) -> DataFrame:
            return top_per_group(
                hits, ["query_id"], [desc("score"), "doc_id"], k, "rank"
            )

        in_first_pass = col("shard") % _INITIAL_PASS_SHARDS == 0
        first_pass_hits = scratch.table(
            select_top_k(
                run_search_pass(index.shards.filter(in_first_pass), weighted_queries)
            )
        )
        thresholds = first_pass_hits.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        with_thresholds = weighted_queries.join(thresholds, "query_id", "left").fillna(
            {"floor": 0}
        )
        second_pass_hits = run_search_pass(
            index.shards.filter(~in_first_pass), with_thresholds
        )
        hits = select_top_k(second_pass_hits.unionByName(first_pass_hits.drop("rank")))
        return materialize(hits.select("query_id", "rank", "doc_id", "score"))


def _build_inverted_index(block: pa.Table) -> pa.Table:
    words = word_hashes(block["text"])
    doc_ids = block["doc_id"].to_numpy()
    # Documents of similar length have similar impacts, so this order keeps block maxima tight.
    order = np.lexsort((doc_ids, words.lengths))
    doc_numbers = np.empty(len(block), np.int64)
    doc_numbers[order] = np.arange(len(block))
    first_idx, keys = distinct_rows(words.values.view(np.int64))
    keys = keys * len(block) + np.repeat(doc_numbers, words.lengths)
    keys, term_freqs = np.unique(keys, return_counts=True)
    row_bounds = np.array([0, len(first_idx)])
    return pa.table(
        {
            "shard": block["block"][:1].cast(pa.int64()),
            "n_docs": [len(block)],
            "n_words": [len(words.values)],
            "terms": Ragged(
                words.values[first_idx].view(np.int64), row_bounds
            ).to_lists(),
            "doc_counts": Ragged(
                np.bincount(keys // len(block)), row_bounds
            ).to_lists(),
            "docs": [pack([doc_ids[order], words.lengths[order]])],
            "postings": [pack([keys % len(block), term_freqs])],
        }
    )


@dataclass(frozen=True)
class _Bm25:
    k1: float
    b: float
    mean_length: float

    def open(self, row: pa.RecordBatch) -> Shard:
        doc_ids, doc_lengths = unpack(row["docs"][0].as_buffer())
        doc_numbers, term_freqs = unpack(row["postings"][0].as_buffer())
        length_norms = self.k1 * (1 - self.b + self.b * doc_lengths / self.mean_length)
        postings = Ragged(
            doc_numbers, lengths_to_bounds(list_values(row["doc_counts"]).values)
        )
        impacts = term_freqs * (self.k1 + 1) / (term_freqs + length_norms[doc_numbers])
        return Shard(doc_ids, postings, impacts)


def _compute_query_weights(
    queries: DataFrame, terms: DataFrame, n_docs: int
) -> DataFrame:
    """Return each query's indexed `terms` in ascending order, with their IDF as `weights`."""

    def hash_terms(texts: pa.Array) -> pa.Array:
        words = word_hashes(texts)
        return Ragged(words.values.view(np.int64), words.bounds).to_lists()

    term = explode(array_distinct(map_texts("text", hash_terms, "array<long>"))).alias(
        "term"
    )
    query_terms = queries.filter(isnotnull("query_id")).select(
        col("query_id").cast("long"), term
    )
    idf = log1p((n_docs - col("doc_count") + 0.5) / (col("doc_count") + 0.5)).alias(
        "idf"
    )
    pairs = sort_array(collect_set(struct("term", idf))).alias("pairs")
    grouped = query_terms.join(terms, "term").groupBy("query_id").agg(pairs)
    return grouped.selectExpr("query_id", "pairs.term AS terms", "pairs.idf AS weights")


def _build_query_arrays(queries: pa.Table) -> dict[str, np.ndarray]:
    terms, bounds = list_values(queries["terms"])
    first_idx, term_ids = distinct_rows(terms)
    scalar_cols = queries.drop_columns(["terms", "weights"])
    scalar_arrays = {
        name: scalar_cols[name].to_numpy() for name in scalar_cols.column_names
    }
    weights = list_values(queries["weights"]).values
    return dict(
        scalar_arrays,
        vocabulary=terms[first_idx],
        terms=term_ids,
        weights=weights,
        bounds=bounds,
    )


def _search_shards(
    shards: DataFrame, batch_files: list[str], bm25: _Bm25, k: int
) -> DataFrame:
    """Return each shard's top k hits per query, using `floor` as the minimum score if present."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            shard = bm25.open(row)
            terms = list_values(row["terms"]).values
            for queries in map(map_arrays, batch_files):
                if hits := list(_iter_shard_hits(shard, terms, queries, k)):
                    yield pa.record_batch(list(zip(*hits)), _HIT_SCHEMA)

    return shards.mapInArrow(
        search_partition, "query_id long, score double, doc_id long"
    )


def _iter_shard_hits(
    shard: Shard, terms: np.ndarray, batch: dict[str, np.ndarray], k: int
) -> Iterator[tuple]:
    list_ids = find_sorted_positions(terms, batch["vocabulary"])[batch["terms"]]
    bounds = lengths_to_bounds(list_ids >= 0)[batch["bounds"]]
    columns = (
        Ragged(column[list_ids >= 0], bounds).rows()
        for column in (list_ids, batch["weights"])
    )
    min_scores = batch.get("floor", np.zeros(len(batch["query_id"])))
    for query_id, query, min_score in zip(
        batch["query_id"], map(Query, *columns), min_scores
    ):
        yield from ((query_id, *hit) for hit in shard.search(query, min_score, k))
