"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a binary codeword. For each bit, a binary classifier over hashed byte
n-grams separates the languages with that bit set from the rest. The predicted language is the one
whose codeword has the lowest loss, with each bit weighted by its accuracy on that language
(Escalera et al., 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    lit,
    posexplode,
    struct,
    when,
)

from starsift.functions.expressions import nested_literal, named_struct
from starsift.llm.arrays import Ragged, lower_ascii, text_bytes, iter_text_slices
from starsift.llm.frames import map_texts, share

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_NGRAM_BYTE_SIZES = (2, 3, 4)
_BUCKET_BITS = 17
_MAX_EXHAUSTIVE_LANGUAGES = 6

# Additive smoothing: the mass spread evenly over all buckets of each class's n-gram distribution.
_SMOOTHING = 0.05

# Scales margins so that monolingual text scores near 1 while an even bilingual mix stays ambiguous.
_SHARPNESS = 2


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a code matrix with one row of +1 and -1 per language.

    Uses an exhaustive code for a few languages, and otherwise the best of 100 random codes.
    """
    if n_languages == 1:
        return np.ones((1, 1), np.int64)
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** (n_languages - 1))
        return 1 - 2 * (splits >> np.arange(n_languages)[:, None] & 1)
    n_bits = math.ceil(10 * math.log2(n_languages))
    rng = np.random.default_rng(0)
    balanced_code = np.tile(1 - 2 * (np.arange(n_languages)[:, None] % 2), n_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _hash_ngrams(column: pa.Array) -> Ragged:
    """Return hash buckets for the n-grams ending at each byte of each text or a trailing space."""
    texts = text_bytes(column)
    normalized = np.maximum(lower_ascii(texts.values), ord(" "))
    pad_width = max(_NGRAM_BYTE_SIZES) - 1
    padded = np.insert(normalized, np.repeat(texts.bounds, pad_width), ord(" "))
    windows = np.ndarray(len(padded) - pad_width, "<u4", padded, strides=(1,))
    buckets = np.empty((len(windows), len(_NGRAM_BYTE_SIZES)), np.int32)
    for i, size in enumerate(_NGRAM_BYTE_SIZES):
        buckets[:, i] = (windows >> (32 - 8 * size)) * 0x9E3779B1 >> (32 - _BUCKET_BITS)
    bounds = texts.bounds + pad_width * np.arange(len(texts.bounds))
    return Ragged(buckets.ravel(), bounds * len(_NGRAM_BYTE_SIZES))


def _margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Compute each bit's log odds, averaged over n-grams so length does not inflate confidence."""

    def sum_weights(buckets: np.ndarray) -> np.ndarray:
        if len(buckets) > len(weights):
            return np.bincount(buckets, minlength=len(weights)) @ weights
        return np.ones(len(buckets), np.float32) @ weights.take(buckets, axis=0)

    ngrams = _hash_ngrams(texts)
    return (
        _SHARPNESS
        * np.array([sum_weights(row) for row in ngrams.rows()])
        / ngrams.lengths[:, None]
    )


@dataclass(frozen=True)
class LanguageIdModel:
    """A fitted language classifier. Its size depends on the number of languages, not the corpus."""

    languages: list[str]
    code: np.ndarray
    gram_weights: np.ndarray
    bit_weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the weighted logistic loss of its codeword."""
        losses = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.bit_weights * (self.code == sign)).T
            for sign in (-1, 1)
        )
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_id_model(train_df: DataFrame) -> LanguageIdModel | None:
    """Fit a model on rows with a non-null `lang` and at least one letter in `text`.

    Returns None if no rows qualify. Languages are weighted equally regardless of how much text they
    have. Rows are not deduplicated.
    """
    valid_df = train_df.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    languages = sorted(row.lang for row in valid_df.select("lang").distinct().collect())
    if not languages:
        return None
    label_idx = (
        array_position(nested_literal(languages, "array<string>"), col("lang")) - 1
    )
    labelled_df = valid_df.select(label_idx.cast("int").alias("language"), "text")
    code = build_codewords(len(languages))
    gram_weights = _fit_bit_classifiers(labelled_df, code)
    return LanguageIdModel(
        languages,
        code,
        gram_weights,
        _compute_bit_weights(labelled_df, code, gram_weights),
    )


def identify_languages(
    docs: DataFrame, model: LanguageIdModel | None, min_prob_margin: float = 0.5
) -> DataFrame:
    """Classify `text`, adding or replacing `lang_pred`, `score` (its probability) and `ambiguous`.

    A row is ambiguous if its top two probabilities differ by less than `min_prob_margin`. Ties go
    to the first language in code point order. Text that is null or has no letters is labelled
    `UNDETERMINED`, marked ambiguous and scored 0, as is all text when `model` is None. Duplicate
    rows get identical results, and empty input returns no rows. Even a very long text is processed
    in full, using up to about 30 times its size in memory.
    """
    result = named_struct(lang_pred=UNDETERMINED, score=lit(0.0), ambiguous=True)
    if model is not None:
        model_bc = share(docs.sparkSession, model)

        def predict(texts: pa.Array) -> pa.Array:
            probs = model_bc.value.decode(_margins(texts, model_bc.value.gram_weights))
            second_prob, top_prob = np.sort(np.pad(probs, ((0, 0), (1, 0))))[:, -2:].T
            language = pa.array(model_bc.value.languages).take(probs.argmax(axis=1))
            columns = [
                language,
                pa.array(top_prob),
                pa.array(top_prob - second_prob < min_prob_margin),
            ]
            return pa.StructArray.from_arrays(
                columns, ["lang_pred", "score", "ambiguous"]
            )

        prediction = map_texts(
            "text", predict, "lang_pred string, score double, ambiguous boolean"
        )
        result = when(col("text").rlike(_LETTER), prediction).otherwise(result)
    return docs.withColumns(
        {name: result[name] for name in ("lang_pred", "score", "ambiguous")}
    )


def _fit_bit_classifiers(labelled_df: DataFrame, code: np.ndarray) -> np.ndarray:
    """Fit naive Bayes per bit and return each n-gram's log frequency ratio between the classes."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                hashed_slices = (
                    _hash_ngrams(text_slice).values
                    for text_slice in iter_text_slices(texts)
                )
                counts = sum(
                    np.bincount(ngrams, minlength=2**_BUCKET_BITS)
                    for ngrams in hashed_slices
                )
                nonzero_idx = np.flatnonzero(counts)
                columns = [
                    pa.repeat(language, len(nonzero_idx)),
                    nonzero_idx,
                    counts[nonzero_idx],
                ]
                yield pa.record_batch(columns, ["language", "bucket", "n"])

    partial_counts_df = labelled_df.mapInArrow(
        count_ngrams, "language int, bucket long, n long"
    )
    totals_df = partial_counts_df.groupBy("language", "bucket").agg(
        F.sum("n").alias("n")
    )
    histograms_df = totals_df.groupBy("language").agg(
        collect_list(struct("bucket", "n")).alias("cells")
    )
    class_freqs = np.zeros((2, 2**_BUCKET_BITS, code.shape[1]))
    profiles_df = histograms_df.select("language", "cells.bucket", "cells.n")
    for language, buckets, counts in profiles_df.toLocalIterator():
        for freqs, sign in zip(class_freqs, (-1, 1)):
            freqs[buckets] += np.outer(
                np.divide(counts, sum(counts)), code[language] == sign
            )
    likelihoods = class_freqs / np.maximum(class_freqs.sum(axis=1, keepdims=True), 1)
    log_prob_neg, log_prob_pos = np.log(likelihoods + _SMOOTHING / 2**_BUCKET_BITS)
    return (log_prob_pos - log_prob_neg).astype(np.float32)


def _compute_bit_weights(
    labelled_df: DataFrame, code: np.ndarray, gram_weights: np.ndarray
) -> np.ndarray:
    """Compute each bit's accuracy per language, normalized to the same total for every language."""
    weights_bc = share(labelled_df.sparkSession, gram_weights)

    def predict_signs(texts: pa.Array) -> pa.Array:
        signs = np.sign(_margins(texts, weights_bc.value)).astype(np.int32)
        return Ragged(
            signs.ravel(), np.arange(len(texts) + 1) * signs.shape[1]
        ).to_lists()

    predictions_df = labelled_df.select(
        "language", map_texts("text", predict_signs, "array<int>").alias("signs")
    )
    bits_df = predictions_df.select(
        "language", posexplode("signs").alias("bit", "sign")
    )
    n_correct = np.ones(code.shape)
    n_total = np.full(code.shape, 2.0)
    for language, bit, sign, count in (
        bits_df.groupBy(*bits_df.columns).count().collect()
    ):
        n_total[language, bit] += count
        n_correct[language, bit] += count * (sign == code[language, bit])
    accuracy = n_correct / n_total
    # Two codewords differ in about half their bits, so a total of 2 preserves the log-odds scale.
    return 2 * accuracy / accuracy.sum(axis=1, keepdims=True)
