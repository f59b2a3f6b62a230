"""Language identification on held-out text. The small languages here are made up for the test."""

import random
import string

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starsift.llm import language_id, queries
from starsift.llm.language_id import LanguageIdModel, build_codewords
from tests.llm.samples import documents, random_text

EXAMPLES_SCHEMA = "lang string, text string"


@pytest.mark.parametrize(("n_languages", "n_wrong"), [(2, 0), (4, 1), (6, 7), (40, 7)])
def test_decoding_corrects_bit_errors(n_languages, n_wrong):
    codewords = build_codewords(n_languages)
    flips = np.where(np.arange(codewords.shape[1]) < n_wrong, -1, 1)
    probabilities = LanguageIdModel(
        [], codewords, np.empty(0), np.ones(codewords.shape)
    ).decode(5.0 * codewords * flips)
    assert probabilities.argmax(axis=1).tolist() == list(range(n_languages))


def test_many_languages_mixed_text_and_text_without_letters(spark):
    rng = random.Random(0)
    letters = string.ascii_lowercase + "абвгдеж"
    syllables_by_lang = [
        " ".join("".join(rng.choices(letters, k=2)) for _ in range(12))
        for _ in range(9)
    ]
    rows = [
        (f"l{n}", random_text(rng, 50, syllables_by_lang[n]))
        for n in [*range(9), *[0] * 9] * 10
    ]
    invalid_rows = [(None, "no label"), ("digits", "123"), ("none", None)]
    model = language_id.fit_language_id_model(
        spark.createDataFrame(rows + invalid_rows, EXAMPLES_SCHEMA)
    )

    texts = [
        *(random_text(rng, 15, s) for s in syllables_by_lang),
        random_text(rng, 300_000, syllables_by_lang[4]),
        "語",
    ]
    texts.append(" ".join(random_text(rng, 5000, syllables_by_lang[n]) for n in (1, 2)))
    docs = documents(spark, enumerate([*texts, None, "", "1 + 2 😀"]))
    docs = docs.withColumn("score", lit("replaced"))
    predictions = language_id.identify_languages(docs, model).collect()
    *known, unseen, mixed, null, empty, digits = predictions
    assert [row.lang_pred for row in known] == [f"l{n}" for n in [*range(9), 4]]
    assert all(0.5 < row.score <= 1 and not row.ambiguous for row in known)
    assert unseen.ambiguous and unseen.lang_pred in model.languages
    assert mixed.ambiguous and mixed.lang_pred in ("l1", "l2")
    assert {(row.lang_pred, row.score) for row in (null, empty, digits)} == {("und", 0)}


@pytest.mark.parametrize(
    ("rows", "predicted"), [([], "und"), ([("only", "a")], "only")]
)
def test_training_on_zero_or_one_language(spark, rows, predicted):
    model = language_id.fit_language_id_model(
        spark.createDataFrame(rows, EXAMPLES_SCHEMA)
    )
    docs = documents(spark, [(1, "word")])
    assert language_id.identify_languages(docs, model).first().lang_pred == predicted
    assert language_id.identify_languages(docs.limit(0), model).isEmpty()


def test_held_out_accuracy(spark, snapshots):
    docs = queries.read_table(spark, snapshots["sample"], "documents")
    rows = queries.languages(spark, snapshots["sample"]).join(docs, "doc_id").collect()
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.99
