"""Tests for user-supplied, ONNX-exported and trained models."""

import json
import math
import os
from datetime import date
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from starsift import schemas
from starsift.models import transformer
from starsift.models.bayes import RatingModel, train_sentiment
from starsift.models.sentiment import BatchModel, TokenWeightModel
from starsift.operators.sentiment import score_reviews
from starsift.plans import training
from starsift.sources.snapshot import read_table
from tests.compare import assert_same_rows
from tests.helpers import collect_column, make_df, group_rows, texts

HELD_OUT_FROM = date(2025, 9, 1)


@pytest.mark.parametrize("batch_size", [1, 2, 32])
def test_scores_with_custom_python_model(spark, batch_size):
    def load_model():
        return lambda batch: np.array(
            [[text.count("?"), text.count("!")] for text in batch]
        )

    reviews = texts(spark, ["wow!!", "why??", None, "wow!!", "?!"]).coalesce(1)
    labels = collect_column(
        score_reviews(reviews, BatchModel(load_model, batch_size)), "sentiment_label"
    )
    assert labels == ["POSITIVE", "NEGATIVE", "NEUTRAL", "POSITIVE", "NEUTRAL"]


def test_rejects_model_without_exactly_two_logits(spark):
    model = BatchModel(lambda: lambda batch: np.zeros((len(batch), 3)))
    with pytest.raises(Exception, match="Expected two logits"):
        score_reviews(texts(spark, ["app"]), model).collect()


def test_token_limit_and_neutral_threshold_are_configurable(spark):
    weights = spark.createDataFrame([("good", 0.0, 1.0)], schemas.TOKEN_WEIGHTS)
    reviews = texts(spark, ["x " * 125 + "good", "x " * 126 + "good"])

    def predict_labels(model, **options):
        return collect_column(
            score_reviews(reviews, model, **options), "sentiment_label"
        )

    assert predict_labels(TokenWeightModel(weights)) == ["POSITIVE", "NEUTRAL"]
    assert predict_labels(TokenWeightModel(weights, max_tokens=None)) == [
        "POSITIVE",
        "POSITIVE",
    ]
    assert predict_labels(TokenWeightModel(weights), neutral_below=0.8) == [
        "NEUTRAL",
        "NEUTRAL",
    ]


def test_transformer_input_is_truncated_padded_and_masked(monkeypatch, tmp_path):
    onnxruntime, tokenizers = map(pytest.importorskip, ("onnxruntime", "tokenizers"))
    vocab = {"[UNK]": 0, "[CLS]": 1, "[SEP]": 2, "good": 3, "[PAD]": 4}
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordPiece(vocab, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.BertProcessing(
        ("[SEP]", 2), ("[CLS]", 1)
    )
    tokenizer.enable_padding(pad_id=4)
    # Stub the inference session to return its inputs instead of running a model.
    stub_session = SimpleNamespace(
        get_inputs=lambda: [
            SimpleNamespace(name=name) for name in ("input_ids", "attention_mask")
        ],
        run=lambda _, feeds: [
            {name: values.tolist() for name, values in feeds.items()}
        ],
    )
    monkeypatch.setattr(onnxruntime, "InferenceSession", lambda *_, **__: stub_session)
    tokenizer.save(str(tmp_path / transformer.TOKENIZER_FILE))
    predict = transformer.load_onnx_predictor(tmp_path, max_length=4)
    assert predict(["good bad good", ""]) == {
        "input_ids": [[1, 3, 0, 2], [1, 2, 4, 4]],
        "attention_mask": [[1, 1, 1, 1], [1, 1, 0, 0]],
    }


@pytest.mark.parametrize(
    ("classes", "expected"),
    [
        (None, ["POSITIVE", "NEGATIVE", "NEUTRAL"]),
        ({"1": "positive", "0": "negative"}, ["POSITIVE", "NEGATIVE", "NEUTRAL"]),
        ({"0": "POSITIVE", "1": "NEGATIVE"}, ["NEGATIVE", "POSITIVE", "NEUTRAL"]),
    ],
)
def test_load_transformer_reads_class_order_from_config(
    spark, tmp_path, classes, expected
):
    pytest.importorskip("onnxruntime")
    export = pytest.importorskip("tests.onnx_export").export
    model_files = export([("good", 0.0, 2.0), ("bad", 2.0, 0.0)])
    for name, content in model_files.items():
        (tmp_path / name).write_bytes(content)
    if classes:
        (tmp_path / transformer.CONFIG_FILE).write_text(
            json.dumps({"id2label": classes})
        )
    model = transformer.load_transformer(spark, str(tmp_path))
    scored = score_reviews(texts(spark, ["very good", "bad", None]).coalesce(1), model)
    assert collect_column(scored, "sentiment_label") == expected


def test_load_transformer_rejects_missing_model_and_invalid_class_labels(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError, match="model.onnx"):
        transformer.load_transformer(spark, str(tmp_path))
    for name in (
        transformer.MODEL_FILE,
        transformer.TOKENIZER_FILE,
        transformer.CONFIG_FILE,
    ):
        (tmp_path / name).write_text(
            json.dumps({"id2label": {"0": "ham", "1": "spam"}})
        )
    with pytest.raises(ValueError, match="must name the classes"):
        transformer.load_transformer(spark, str(tmp_path))


def test_model_is_loaded_once_per_worker(spark, tmp_path):
    def load():
        (tmp_path / str(os.getpid())).touch(exist_ok=False)
        return lambda batch: np.zeros((len(batch), 2))

    reviews = spark.range(200, numPartitions=200).withColumn(
        "review", col("id").cast("string")
    )
    assert len(score_reviews(reviews, BatchModel(load)).collect()) > len(
        list(tmp_path.iterdir())
    )


def test_trained_model_matches_naive_bayes_after_save_and_load(spark, tmp_path):
    rows = [
        ("good good app", "POSITIVE"),
        (None, "POSITIVE"),
        ("bad bad app", "NEGATIVE"),
    ]
    rows += [("good rare", "NEGATIVE"), ("bad", "NEGATIVE"), ("good " * 9, "NEUTRAL")]
    labelled = spark.createDataFrame(rows, "review string, sentiment_label string")
    train_sentiment(labelled).save(str(tmp_path))
    model = TokenWeightModel.load(spark, str(tmp_path))
    reviews = texts(spark, ["", "rare " * 200 + "good"])
    margins = [
        pos - neg
        for neg, pos in collect_column(model.with_logits(reviews, "review"), "logits")
    ]
    prior, good, rare = (
        math.log(odds) for odds in (3 / 4, (3 / 7) / (2 / 10), (1 / 7) / (2 / 10))
    )
    assert margins == pytest.approx([prior, prior + 200 * rare + good])


def test_rare_tokens_are_retained_and_determine_predictions(spark):
    filler = "app " * 50_000
    rows = [(f"{filler}splendid", "POSITIVE", 5), (f"{filler}dire", "NEGATIVE", 1)]
    labelled = spark.createDataFrame(
        rows, "review string, sentiment_label string, rating int"
    )
    reviews = texts(spark, ["splendid", "dire", "app"])
    scored = score_reviews(reviews, train_sentiment(labelled))
    assert collect_column(scored, "sentiment_label") == [
        "POSITIVE",
        "NEGATIVE",
        "NEUTRAL",
    ]
    assert RatingModel.train(labelled, "review").weights.count() == 3


def is_held_out(row) -> bool:
    return row.review_date is not None and row.review_date >= HELD_OUT_FROM


def test_sentiment_model_is_accurate_on_held_out_reviews(rows_of, table_rows):
    rows = rows_of("train_sentiment_model", "sample")
    held_out = filter(is_held_out, table_rows("scored_reviews", "sample"))
    assert_same_rows(
        [row[:2] for row in rows], [(r.ingest_seq, r.sentiment_label) for r in held_out]
    )
    for _, _, p, predicted in rows:
        polarity = "POSITIVE" if p > 0.5 else "NEGATIVE"
        assert predicted == ("NEUTRAL" if max(p, 1 - p) < 0.6 else polarity)
    eval_rows = [row for row in rows if row.sentiment_label in ("POSITIVE", "NEGATIVE")]
    correct = [
        (row.p_positive > 0.5) == (row.sentiment_label == "POSITIVE")
        for row in eval_rows
    ]
    assert len(eval_rows) >= 200 and np.mean(correct) >= 0.8


def test_held_out_reviews_do_not_leak_into_sentiment_model(
    spark, rows_of, snapshots, tmp_path
):
    scored = read_table(spark, snapshots["awkward"], "scored_reviews")
    override = when(col("review_date") >= HELD_OUT_FROM, "NEGATIVE")
    relabelled = scored.withColumn(
        "sentiment_label", override.otherwise(col("sentiment_label"))
    )
    result = training.train_sentiment_model(
        relabelled.repartition(3), str(tmp_path), HELD_OUT_FROM
    )
    expected = {
        row[0]: row.p_positive for row in rows_of("train_sentiment_model", "awkward")
    }
    assert {row.ingest_seq: row.p_positive for row in result.rows.collect()} == expected
    negative_rate = pytest.approx(np.mean([p <= 0.5 for p in expected.values()]))
    assert tuple(result.reports["held_out_accuracy"].first()) == (
        len(expected),
        negative_rate,
    )


@pytest.mark.parametrize("snapshot", ["sample", "awkward"])
def test_predicts_ratings_for_all_unrated_and_held_out_facts(
    rows_of, table_rows, snapshot
):
    rows = rows_of("predict_missing_ratings", snapshot)
    expected = [
        (
            fact.review_id,
            "held_out" if fact.rating in range(1, 6) else "unrated",
            fact.rating,
        )
        for fact in table_rows("stored_reviews", snapshot)
        if fact.rating not in range(1, 6) or is_held_out(fact)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert {row.predicted_rating for row in rows} <= {1, 2, 3, 4, 5}


def test_rating_model_outperforms_best_constant_baseline(rows_of):
    held_out = group_rows(rows_of("predict_missing_ratings", "sample"), "subset")[
        "held_out"
    ]
    actual, predicted = np.array(
        [(row.rating, row.predicted_rating) for row in held_out]
    ).T
    baseline_mae = min(np.abs(actual - rating).mean() for rating in range(1, 6))
    assert (
        len(actual) >= 200 and np.abs(actual - predicted).mean() <= 0.85 * baseline_mae
    )


def test_held_out_facts_do_not_leak_into_rating_model(spark):
    train_rows = [{"review_text": "fine", "rating": 5}] * 9
    held_out_rows = [
        {"review_text": "fine", "rating": 1, "review_date": HELD_OUT_FROM}
    ] * 30
    facts = make_df(spark, schemas.FACTS, train_rows + held_out_rows)
    result = training.predict_missing_ratings(facts, HELD_OUT_FROM)
    assert result.reports["held_out_error"].collect() == [(30, 4.0)]


def test_rating_model_predicts_midpoint_without_training_data(spark):
    model = RatingModel.train(make_df(spark, schemas.SCORED), "review")
    predicted = model.predict(texts(spark, ["app", None]), "review")
    assert collect_column(predicted, "predicted_rating") == [3, 3]
