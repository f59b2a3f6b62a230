"""Compare queries with no SQL equivalent to Python references, using production settings."""

import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from starsift.llm import language_model, queries
from tests.llm.samples import EDGE_CASE_TEXTS, random_text, tokenize
from tests.llm.test_language_model import build_reference_scorer

# Synthetic languages and sources, used only for testing.
SYLLABLES_BY_LANG = {
    "ka": "ka to mi ré su",
    "lo": "lon ba ß fe ka",
    "ny": "ny gu to zo fe",
}
SOURCES = ["B", "a", "a", "a", "é", None, None, None]


def generate_rows() -> list[tuple]:
    """Generate (doc_id, text, lang, source) rows. Every fourth text is low quality."""
    rng, rows = random.Random(0), []
    for n in range(150):
        lang = rng.choice(list(SYLLABLES_BY_LANG))
        text = random_text(
            rng, 20_000 if n == 1 else rng.randrange(5, 80), SYLLABLES_BY_LANG[lang]
        )
        noisy_text = text.replace(" ", " # ", rng.randrange(4))
        rows.append((n, text if n % 4 else noisy_text, lang, rng.choice(SOURCES)))
    return [
        *rows,
        rows[2],
        *((n, text, None, "a") for n, text in enumerate(EDGE_CASE_TEXTS, 150)),
    ]


ROWS = generate_rows()
TEXTS = {doc_id: text for doc_id, text, *_ in ROWS}


def training_rows(held_out_fold: int = 0) -> list[tuple]:
    return [
        row for row in ROWS if zlib.crc32(str(row[0]).encode()) % 5 != held_out_fold
    ]


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("plain")
    labels = [(n, int(n % 4 > 0)) for n in range(150)]
    docs = spark.createDataFrame(
        ROWS, "doc_id long, text string, lang string, source string"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, ["doc_id", "quality"]).write.parquet(
        f"{data_dir}/labels.parquet"
    )

    def run_query(query) -> list:
        rows = query(spark, str(data_dir)).collect()
        assert len(rows) == len(ROWS)
        return rows

    return run_query


def statistics(text: str | None) -> list[float]:
    text, words, punctuation = text or "", tokenize(text), ".,;:'\"()-"
    symbols = set(string.punctuation) - set(punctuation)
    n_bytes = len(text.encode()) + 48
    n_words = len(words) + 8
    charsets = string.ascii_uppercase, string.digits, "\n", punctuation, symbols
    trigrams = list(zip(words, words[1:], words[2:]))
    word_counts = [
        sum(len(word.encode()) <= 3 and word not in symbols for word in words),
        sum(word in symbols for word in words),
        max(Counter(words).values(), default=1) - 1,
        len(words) - len(set(words)),
        len(trigrams) - len(set(trigrams)),
    ]
    ratios = [
        (sum(char in charset for char in text) + 0.5) / n_bytes for charset in charsets
    ]
    ratios += [(count + 0.5) / n_words for count in word_counts]
    return [*np.log1p([len(words), n_bytes / n_words]), *np.arcsin(np.sqrt(ratios))]


def test_quality_scores_match_reference(result_of):
    examples = [
        (n % 4 > 0, statistics(text)) for n, text, lang, _ in training_rows() if lang
    ]
    classes = [
        np.array([point for is_good, point in examples if is_good == label])
        for label in (0, 1)
    ]
    pooled_cov = sum(
        len(points) * np.cov(points.T, bias=True) for points in classes
    ) / len(examples)
    scale = np.vstack(classes).var(axis=0) + 1e-4

    def log_density(points: np.ndarray, text: str | None) -> float:
        blended_cov = 0.4 * np.cov(points.T, bias=True) + 0.6 * pooled_cov
        shrunk_cov = 0.95 * blended_cov + np.diag(
            0.05 * scale * np.mean(np.diag(blended_cov) / scale) + 1e-4
        )
        centered = statistics(text) - points.mean(axis=0)
        deviance = (
            np.linalg.slogdet(shrunk_cov)[1]
            + centered @ np.linalg.inv(shrunk_cov) @ centered
        )
        return math.log(len(points) + 1) - deviance / 2

    for row in result_of(queries.quality_scores):
        log_neg, log_pos = (
            log_density(points, TEXTS[row.doc_id]) for points in classes
        )
        assert row.score == pytest.approx(
            0.5 + 0.5 * math.tanh((log_pos - log_neg) / 2), abs=1e-7
        )


def test_language_model_scores_match_reference(result_of):
    def quantise_probability(prob: float) -> float:
        code = round(254 * math.sqrt(-math.log(prob) / 36)) if prob else math.inf
        return math.exp(-36 * (code / 254) ** 2)

    training_texts = [text for _, text, *_ in training_rows(1)]
    reference_scorer = build_reference_scorer(
        training_texts, language_model.PRIORS, quantise_probability
    )
    for row in result_of(queries.language_model_scores):
        n_tokens, n_known, base_score, score = reference_scorer(TEXTS[row.doc_id])
        assert (row.n_tokens, row.n_known) == (n_tokens, n_known)
        assert row.base_score == pytest.approx(base_score, rel=1e-12)
        assert row.score == pytest.approx(score, rel=1e-9)


def test_source_mix_matches_reference(result_of):
    weights = {"B": 3, "a": 1, "é": 2, None: 3}
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(tokenize(text))
    capped = {}
    for _ in weights:
        remaining, uncapped = (
            1.5 * sizes.total() - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        quotas = {
            s: remaining * weights[s] / sum(map(weights.get, uncapped))
            for s in uncapped
        }
        capped |= {
            s: 2 * sizes[s] for s, quota in quotas.items() if quota > 2 * sizes[s]
        }

    rows = result_of(queries.source_mix)
    assert capped and all(row.size == len(tokenize(TEXTS[row.doc_id])) for row in rows)
    for source, target in (quotas | capped).items():
        source_rows, rate = [
            row for row in rows if row.source == source
        ], target / sizes[source]
        assert all(
            row[2:4] == (sizes[source], pytest.approx(target)) for row in source_rows
        )
        assert all(
            abs(row.copies - rate) < 1 and row.taken == row.copies * row.size
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def ngram_frequencies(text: str) -> np.ndarray:
    padded = b"   " + bytes(max(byte, 32) for byte in text.encode().lower()) + b"   "
    ngrams = (
        padded[end - size : end]
        for end in range(4, len(padded) + 1)
        for size in (2, 3, 4)
    )
    buckets = [
        int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 15 for ngram in ngrams
    ]
    return np.bincount(buckets, minlength=2**17) / len(buckets)


def test_language_predictions_match_reference(result_of):
    codewords = np.array([[-1, 1, -1], [1, -1, -1], [1, 1, 1]])
    examples = [
        [text for _, text, label, _ in training_rows() if label == lang]
        for lang in SYLLABLES_BY_LANG
    ]
    counts = np.array(
        [sum(ngram_frequencies(t) * (len(t.encode()) + 3) for t in e) for e in examples]
    )
    profiles = counts / counts.sum(axis=1, keepdims=True) + 0.05 / 2**17
    weights = [
        np.log(profiles[bit > 0].mean(0) / profiles[bit < 0].mean(0))
        for bit in codewords.T
    ]

    def compute_margins(text: str) -> np.ndarray:
        return 2 * np.dot(weights, ngram_frequencies(text))

    correct = [
        [compute_margins(text) * code > 0 for text in texts]
        for code, texts in zip(codewords, examples)
    ]
    accuracy = np.array(
        [(np.sum(bits, axis=0) + 1) / (len(bits) + 2) for bits in correct]
    )
    bit_weights = 2 * accuracy / accuracy.sum(axis=1, keepdims=True)
    for row in result_of(queries.languages):
        expected = "und", 0
        if re.search(r"[^\W\d_]", TEXTS[row.doc_id] or ""):
            scores = np.prod(
                (1 + np.exp(-codewords * compute_margins(TEXTS[row.doc_id])))
                ** -bit_weights,
                axis=1,
            )
            expected = list(SYLLABLES_BY_LANG)[scores.argmax()], pytest.approx(
                scores.max() / scores.sum(), abs=1e-4
            )
        assert (row.lang_pred, row.score) == expected
