"""Tests for the trie language model against a pure-Python reference with the same smoothing."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from starsift.llm import exchange, language_model, queries
from starsift.llm.language_model import LanguageModel
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_text, tokenize

PRIORS = (20.0, 3.0)
END = " "


def build_reference_scorer(
    train_texts: list[str | None], priors: tuple[float, float] = PRIORS, quantise=float
):
    """Build a trigram scorer, applying `quantise` to the probabilities the trie stores in one byte."""

    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = [END, *tokenize(text), END]
        return [tuple(tokens[max(0, i - 2) : i + 1]) for i in range(1, len(tokens))]

    train_ngrams = [ngram for text in train_texts for ngram in extract_ngrams(text)]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def estimate_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / (len(train_ngrams) + 0.5 * (vocab_size + 1))
        prior = priors[len(ngram) - 2]
        discounted, backoff = (
            weight / (counts[ngram[:-1]] + prior) for weight in (counts[ngram], prior)
        )
        backoff = quantise(backoff) if len(ngram) == 3 else backoff
        return quantise(discounted) + backoff * estimate_probability(ngram[1:])

    def score(text: str | None) -> tuple:
        ngrams = extract_ngrams(text)
        base_score = sum(
            math.log10(estimate_probability(ngram[-1:])) for ngram in ngrams
        )
        n_known = sum(ngram[-1:] in counts for ngram in ngrams)
        return (
            len(ngrams),
            n_known,
            base_score,
            sum(math.log10(estimate_probability(ngram)) for ngram in ngrams),
        )

    return score


def test_saved_model_matches_reference_scores(spark, tmp_path, configure, monkeypatch):
    monkeypatch.setattr(exchange, "FAN_OUT", 4)
    rng = random.Random(0)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(60)) for _ in range(300)),
    ]
    train_texts += [f"of the {n} " * 3 for n in range(300)] + [random_text(rng, 50_000)]
    texts = [
        *train_texts[::7],
        *EDGE_CASE_TEXTS,
        "never seen",
        "of the unseen of the ka",
        random_text(rng, 500),
    ]
    model_dir = str(tmp_path / "model")
    language_model.fit_language_model(
        documents(spark, enumerate(train_texts)), model_dir, PRIORS
    )

    configure({"spark.sql.shuffle.partitions": 11})
    model = LanguageModel.load(spark, model_dir)
    reference_scorer = build_reference_scorer(train_texts)
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
    rows = language_model.score_texts(docs.withColumn("block", lit(1)), model).collect()
    assert len(rows) == len(texts) + 2 and len(model.spread_pairs)
    for row in rows:
        n_tokens, n_known, base_score, score = reference_scorer(texts[row.doc_id or 0])
        assert (row.n_tokens, row.n_known) == (n_tokens, n_known)
        assert row.base_score == pytest.approx(base_score, rel=1e-12)
        assert row.score == pytest.approx(score, abs=0.01 * n_tokens + 0.02)
    with pytest.raises(FileExistsError):
        language_model.fit_language_model(docs, model_dir)


def test_empty_training_set_and_empty_input(spark):
    docs = documents(spark, [(1, "two words")])
    assert language_model.fit_and_score(docs, lit(False)).collect() == [
        (1, 3, 0, 0.0, 0.0, 0)
    ]
    assert language_model.fit_and_score(docs.limit(0), lit(True)).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, snapshots):
    rows = queries.language_model_scores(spark, snapshots["sample"]).collect()
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    gains = sorted(row.score - row.base_score for row in rows if row.held_out)
    assert gains[len(gains) // 4] > 0
