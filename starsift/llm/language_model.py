"""A corpus-scale trigram language model, stored as sharded Elias-Fano tries.

Texts are tokenized into words, with A-Z lowercased, plus one end token per text. Every unigram,
bigram and trigram in the training data is kept. Probabilities use Dirichlet smoothing (MacKay and
Peto, 1995): trigrams are interpolated with bigrams, and bigrams with add-0.5 smoothed unigrams.

The model is a folder of files that tasks memory-map. Vocabulary shards map word hashes to ids,
assigned by descending frequency. Trie shards partition the trigrams by leading bigram, except that
the trigrams of a hot (very frequent) bigram are spread over all shards. N-gram lookups are routed
to the shards, so the model is never broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from starsift.llm.array_files import map_arrays, write_arrays, write_shards
from starsift.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    distinct_rows,
    mix64,
    find_sorted_positions,
    iter_text_slices,
    word_hashes,
)
from starsift.llm.exchange import (
    BLOCK_BYTES,
    MESSAGES,
    BlockRequest,
    Routing,
    count_blocks,
    exchange,
    assign_blocks,
    pack,
    receive,
    unpack,
)
from starsift.llm.ngram_trie import PROBABILITIES, build_trie, look_up
from starsift.operators.ordering import number_rows
from starsift.scratch import WorkArea, materialize, work_area
from starsift.sources import files

PRIORS = (10_000.0, 1_000.0)

_END_HASH = 0
_TOKEN_BLOCKS_SCHEMA = "block int, doc_ids array<long>, texts binary, ids binary"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# A bigram is hot if it exceeds 1 / _SPREAD_PAIRS of all bigrams, so at most this many are hot.
_SPREAD_PAIRS = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Lightweight model metadata sent to every task, including the location of the shards.

    Word counts are run-length encoded: ids in the run starting at `count_steps[i]` occur
    `step_counts[i]` times. A corpus of N tokens has fewer than sqrt(2N) distinct counts.
    Out-of-vocabulary words share the id after the last known word.
    """

    folder: str
    n_shards: int
    priors: np.ndarray
    count_steps: np.ndarray
    step_counts: np.ndarray
    spread_pairs: np.ndarray
    spread_counts: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        folder = files.full_uri(spark, folder)
        arrays = map_arrays(f"{folder}/summary")
        return cls(folder, int(arrays.pop("n_shards")[0]), **arrays)

    def save(self) -> None:
        arrays = {name: np.atleast_1d(value) for name, value in vars(self).items()}
        write_arrays(f"{arrays.pop('folder')[0]}/summary", arrays)

    def open(self, subdir: str, route: int) -> dict[str, np.ndarray]:
        return map_arrays(f"{self.folder}/{subdir}/{route % self.n_shards}")

    @property
    def n_words(self) -> int:
        return int(self.count_steps[-1])

    @property
    def n_tokens(self) -> int:
        return int(np.diff(self.count_steps) @ self.step_counts[:-1])

    def word_counts(self, ids: np.ndarray) -> np.ndarray:
        return self.step_counts[np.searchsorted(self.count_steps, ids, "right") - 1]

    def pair_counts(
        self, first: np.ndarray, second: np.ndarray, shard_counts: np.ndarray
    ) -> np.ndarray:
        """Return corpus-wide bigram counts, given their counts in one shard."""
        hot_idx = find_sorted_positions(
            self.spread_pairs, _common_pair_key(first, second)
        )
        return np.maximum(shard_counts, np.append(self.spread_counts, 0)[hot_idx])

    def routes(
        self, first: np.ndarray, second: np.ndarray, third: np.ndarray
    ) -> np.ndarray:
        is_hot = np.isin(_common_pair_key(first, second), self.spread_pairs)
        bigram_hash = mix64(mix64(first.view(np.uint64)) + second.view(np.uint64))
        return mix64(bigram_hash + (third * is_hot).view(np.uint64))


def _common_pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack two frequent word ids into one key. Return -1 for other bigrams, which cannot be hot."""
    return np.where(
        np.maximum(first, second) < _SPREAD_PAIRS, first * _SPREAD_PAIRS + second, -1
    )


def fit_language_model(
    docs: DataFrame, folder: str, priors: tuple[float, float] = PRIORS
) -> LanguageModel:
    """Fit a model on the `text` column and write it to a new `folder` on shared storage.

    `priors` are the smoothing weights, in tokens, that one-word and two-word contexts give to the
    lower-order model. Null text is treated as empty, and duplicate rows each count.
    """
    if files.exists(docs.sparkSession, folder):
        raise FileExistsError(f"A model needs a new folder: {folder}")
    with work_area(docs.sparkSession, "language-model") as area:
        return _fit(docs, lit(True), folder, priors, area)[0]


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` and two log10 probabilities for each row's `text`.

    `score` uses the full model and `base_score` only its unigrams. Null text is scored as a single
    end token. Ids may be null or duplicated, and other columns are ignored. A model with no
    training data has only the unknown word, so it scores everything 0. Empty input returns no rows.
    A very long text is scored whole by one task, using up to about 30 times its size in memory.
    """
    # Round up to a multiple of the shard count so that several tasks split each shard's lookups.
    n_blocks = model.n_shards * math.ceil(count_blocks(docs) / model.n_shards)
    with work_area(docs.sparkSession, "language-model") as area:
        tokens = area.table(_encode(docs, lit(False), model, n_blocks))
        return materialize(_score(tokens, model, n_blocks))


def fit_and_score(
    docs: DataFrame, is_training: Column, priors: tuple[float, float] = PRIORS
) -> DataFrame:
    """Fit a temporary model on the rows matching `is_training`, then score all rows.

    Returns the `score_texts` columns plus `train_tokens`. Texts are encoded once for both steps.
    A training text is scored against its own counts, so it scores far higher than a held-out one.
    When filtering by score, compare training and held-out rows separately, or fit on other data.
    """
    with work_area(docs.sparkSession, "language-model") as area:
        model, tokens = _fit(
            docs, is_training.eqNullSafe(True), area.path(), priors, area
        )
        scores = materialize(_score(tokens, model, model.n_shards))
    return scores.withColumn("train_tokens", lit(model.n_tokens).cast("long"))


def _fit(
    docs: DataFrame,
    is_training: Column,
    folder: str,
    priors: tuple[float, float],
    area: WorkArea,
) -> tuple[LanguageModel, DataFrame]:
    folder = files.full_uri(docs.sparkSession, folder)
    n_blocks = count_blocks(docs)
    count_runs = _write_vocabulary(docs.filter(is_training), folder, n_blocks, area)
    model = LanguageModel(
        folder, n_blocks, np.array(priors), *count_runs, *np.empty((2, 0), np.int64)
    )
    tokens = area.table(_encode(docs, is_training, model, n_blocks))
    model = _with_spread_pairs(tokens, model)
    _write_tries(tokens, model)
    model.save()
    return model, tokens


def _token_hashes(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    words = word_hashes(texts)
    with_end_tokens = np.insert(words.values, words.bounds[1:], _END_HASH)
    return Ragged(with_end_tokens, lengths_to_bounds(words.lengths + 1))


def _write_vocabulary(
    docs: DataFrame, folder: str, n_shards: int, area: WorkArea
) -> tuple[np.ndarray, np.ndarray]:
    """Assign word ids, write the vocabulary shards, and return `count_steps` and `step_counts`."""
    routing = Routing.to(n_shards)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for batch in batches:
            for texts in iter_text_slices(batch["text"], 2 * BLOCK_BYTES):
                words, counts = np.unique(
                    _token_hashes(texts).values, return_counts=True
                )
                yield from routing.send(
                    partition_id, words, [words, counts]
                ).to_batches()

    def merge_counts(messages: pa.Table) -> pa.Table:
        _, (words, counts) = receive(messages)
        unique_idx, inverse = distinct_rows(words)
        shard = pa.repeat(messages["target"][0], len(unique_idx))
        totals = np.bincount(inverse, counts)
        return pa.table(
            {"shard": shard, "word": words[unique_idx], "n": totals.astype(np.int64)}
        )

    def build_shard(words: pa.Table) -> dict[str, np.ndarray]:
        words = words.sort_by("word")
        return {name: words[name].to_numpy() for name in ("word", "id")}

    partial_counts = routing.deliver(
        docs.select("text").mapInArrow(count_words, MESSAGES)
    )
    totals = partial_counts.groupBy("target").applyInArrow(
        merge_counts, "shard long, word long, n long"
    )
    ranked = number_rows(area.table(totals), [desc("n"), "word"], "id", start=0)
    write_shards(ranked, n_shards, build_shard, f"{folder}/words")
    count_runs = ranked.groupBy("n").agg(F.max("id") + 1).collect()
    counts, run_ends = (
        np.array(sorted(count_runs, reverse=True), np.int64).reshape(-1, 2).T
    )
    return np.append(0, run_ends), np.append(counts, 0)


def _encode(
    docs: DataFrame, is_training: Column, model: LanguageModel, n_blocks: int
) -> DataFrame:
    """Encode texts as `_TOKEN_BLOCKS_SCHEMA` rows of token ids, text lengths and training flags."""

    def build_request(block: pa.Table) -> BlockRequest:
        tokens = _token_hashes(block["text"])
        unique_idx, inverse = distinct_rows(tokens.values)

        def build_token_block(ids: np.ndarray) -> pa.Table:
            doc_ids = pa.array([block["doc_id"].to_pylist()], pa.list_(pa.int64()))
            text_metadata = pack([tokens.lengths, block["training"].to_numpy()])
            columns = [
                block["block"][:1],
                doc_ids,
                [text_metadata],
                [pack([ids[inverse]])],
            ]
            return pa.table(columns, ["block", "doc_ids", "texts", "ids"])

        return BlockRequest(
            tokens.values[unique_idx], [tokens.values[unique_idx]], build_token_block
        )

    def look_up_ids(shard: int, words: np.ndarray) -> list[np.ndarray]:
        vocab = model.open("words", shard)
        return [
            np.append(vocab["id"], model.n_words)[
                find_sorted_positions(vocab["word"], words)
            ]
        ]

    input_df = docs.select(
        col("doc_id").cast("long"), "text", is_training.alias("training")
    )
    blocks = assign_blocks(input_df, n_blocks, "doc_id", "text")
    return exchange(blocks, n_blocks, build_request, look_up_ids, _TOKEN_BLOCKS_SCHEMA)


def _extract_trigrams(
    block: pa.Table | pa.RecordBatch, only_training: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram centred on each token in a block, and each text's start offset.

    The end token pads the missing neighbour of a text's first and last token.
    """
    lengths, is_training = unpack(block["texts"][0].as_buffer())
    (ids,) = unpack(block["ids"][0].as_buffer())
    if only_training:
        ids = ids[np.repeat(is_training > 0, lengths)]
        lengths = lengths[is_training > 0]
    trigrams = np.stack([np.roll(ids, 1), ids, np.roll(ids, -1)])
    bounds = lengths_to_bounds(lengths)
    trigrams[2, bounds[1:] - 1] = ids[bounds[1:] - 1]
    return trigrams, bounds[:-1]


def _training_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        yield block["block"][0].as_py(), _extract_trigrams(block, only_training=True)[0]


def _with_spread_pairs(tokens: DataFrame, model: LanguageModel) -> LanguageModel:
    hot_threshold = model.n_tokens / _SPREAD_PAIRS
    n_frequent = np.count_nonzero(
        model.word_counts(np.arange(_SPREAD_PAIRS)) > hot_threshold
    )

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_frequent * _SPREAD_PAIRS, np.int64)
        for _, (first, second, _) in _training_blocks(batches):
            is_frequent = np.maximum(first, second) < n_frequent
            np.add.at(
                counts, _common_pair_key(first[is_frequent], second[is_frequent]), 1
            )
        yield pa.record_batch({"pair": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokens.mapInArrow(count_bigrams, "pair long, n long")
    totals = partial_counts.groupBy("pair").agg(F.sum("n").alias("n"))
    hot_bigrams = sorted(totals.filter(col("n") > hot_threshold).collect())
    bigram_keys, counts = np.array(hot_bigrams, np.int64).reshape(-1, 2).T
    return replace(model, spread_pairs=bigram_keys, spread_counts=counts)


def _write_tries(tokens: DataFrame, model: LanguageModel) -> None:
    routing = Routing.to(model.n_shards)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, trigrams in _training_blocks(batches):
            unique_idx, inverse = distinct_rows(*trigrams)
            unique_trigrams = trigrams.take(unique_idx, axis=1)
            payload = [*unique_trigrams, np.bincount(inverse)]
            yield from routing.send(
                block_id, model.routes(*unique_trigrams), payload
            ).to_batches()

    def build_shard(messages: pa.Table) -> dict[str, np.ndarray]:
        # Any shard may receive a lookup for a hot bigram, even if it holds none of its trigrams.
        rows = np.zeros((4, len(model.spread_pairs)), np.int64)
        rows[:2] = np.divmod(model.spread_pairs, _SPREAD_PAIRS)
        if len(messages):
            rows = np.hstack([rows, receive(messages)[1]])
        unique_idx, inverse = distinct_rows(*rows[:3])
        trigrams = rows[:3].take(unique_idx, axis=1)
        counts = np.bincount(inverse, rows[3])
        return build_trie(
            trigrams, counts, model.word_counts, model.pair_counts, model.priors
        )

    partial_counts = routing.deliver(tokens.mapInArrow(count_trigrams, MESSAGES))
    by_shard = partial_counts.withColumnRenamed("target", "shard")
    write_shards(by_shard, model.n_shards, build_shard, f"{model.folder}/tries")


def _score(tokens: DataFrame, model: LanguageModel, n_blocks: int) -> DataFrame:
    def build_request(block: pa.Table) -> BlockRequest:
        trigrams, text_starts = _extract_trigrams(block, only_training=False)
        unique_idx, inverse = distinct_rows(*trigrams)

        def compute_scores(*codes: np.ndarray) -> pa.Table:
            bigram_term, backoff, trigram_term = (
                PROBABILITIES[code][inverse] for code in codes
            )
            counts = model.word_counts(trigrams[1])
            unigram = (counts + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1))
            bigram = bigram_term + unigram * model.priors[0] / (
                np.roll(counts, 1) + model.priors[0]
            )
            trigram = np.roll(trigram_term, 1) + bigram * np.roll(backoff, 1)
            trigram[text_starts] = bigram[text_starts]
            terms = {
                "n_tokens": np.ones_like(counts),
                "n_known": np.minimum(counts, 1),
                "base_score": np.log10(unigram),
                "score": np.log10(np.minimum(trigram, 1)),
            }
            sums = {
                name: np.add.reduceat(term, text_starts) for name, term in terms.items()
            }
            return pa.table({"doc_id": block["doc_ids"][0].values, **sums})

        unique_trigrams = trigrams.take(unique_idx, axis=1)
        return BlockRequest(
            model.routes(*unique_trigrams), unique_trigrams, compute_scores
        )

    def look_up_trigrams(shard: int, *trigrams: np.ndarray) -> list[np.ndarray]:
        return look_up(model.open("tries", shard), *trigrams)

    return exchange(tokens, n_blocks, build_request, look_up_trigrams, _SCORES_SCHEMA)
