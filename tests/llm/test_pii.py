"""Tests for PII detection: rules against reference regexes, and the model on held-out texts.

All names, addresses, numbers and keys in this file are synthetic.
"""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starsift.llm import pii, queries
from starsift.llm.pii_labelers import LABELERS, find_candidates
from starsift.llm.pii_rules import certain_spans
from starsift.llm.weak_supervision import fit_label_model
from tests.llm.samples import EDGE_CASE_TEXTS, documents, joined_digest, random_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TRICKY_TEXTS = [
    "😀 é a@b.c_d@e.f, a@b@c.d and a@b.",
    "1.2.3.4.5.6.7.8 256.1.1.1.1 0000255.0.0.1 ١.٢.٣.٤",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111111111111111 1, 000000000000",
    "+1 (202) 555-0143. +12345678 +000000000000 +1.22.33.44.55@10.0.0.1",
]


def is_luhn_valid(digits: list[int]) -> bool:
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(doubled[d] if i % 2 else d for i, d in enumerate(reversed(digits))) % 10
        == 0
    )


def reference_spans(text: str | None) -> list[str]:
    spans = []
    for rank, (kind, pattern) in enumerate(REFERENCE_PATTERNS.items()):
        for match in re.finditer(pattern, text or ""):
            digits = list(map(int, re.findall("[0-9]", match[0])))
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card" and 12 <= len(digits) <= 19 and is_luhn_valid(digits)
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append(
                    (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
                )
    return [span for *_, span in sorted(spans)]


def test_rules_match_reference_regexes_on_random_strings():
    rng = random.Random(1)
    fragments = [*"01259..  -+@@()_aé", "00", "255.", "1.1", "0000 ", "a.b", "+1"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(40)))
        spans = sorted(certain_spans(text), key=lambda span: span.start)
        assert [f"{s.kind}:{s.start}:{s.end}" for s in spans] == reference_spans(
            text
        ), text


def assert_contains_required_spans(result: list, texts: dict) -> None:
    for row in result:
        required, spans = reference_spans(texts[row.doc_id]), (
            row.spans.split(",") if row.spans else []
        )
        counts = [
            sum(span.startswith(kind) for span in required)
            for kind in REFERENCE_PATTERNS
        ]
        assert row[1:6] == (*counts, joined_digest(required))
        assert [span for span in spans if span in required] == required
        assert spans == sorted(spans, key=lambda span: int(span.split(":")[1]))


def test_query_handles_edge_case_rows(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS + TRICKY_TEXTS), (None, "x@y.z")]
    rows += [(99, f"{'word ' * 200_000}last@example.org")] * 2
    colliding_cols = dict.fromkeys(
        ["pii", "spans", "kind", "n", "n_email"], lit("extra")
    )
    documents(spark, rows).withColumns(colliding_cols).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.personal_data(spark, str(tmp_path)).collect()
    assert len(result) == len(rows)
    assert_contains_required_spans(result, dict(rows))


def test_query_adds_only_secrets_and_cards_missed_by_greedy_matching(spark, snapshots):
    docs = queries.read_table(spark, snapshots["sample"], "documents")
    texts = dict(docs.select("doc_id", "text").collect())
    result = queries.personal_data(spark, snapshots["sample"]).collect()
    assert_contains_required_spans(result, texts)
    for row in result:
        text = texts[row.doc_id] or ""
        keys, numbers = (
            re.finditer(pattern, text) for pattern in ("[0-9a-f]{40}", r"\b[0-9]{16}\b")
        )
        expected = reference_spans(text) + [
            f"secret:{key.start()}:{key.end()}" for key in keys
        ]
        expected += [
            f"card:{n.start()}:{n.end()}"
            for n in numbers
            if is_luhn_valid(list(map(int, n[0])))
        ]
        assert set(row.spans.split(",")) - {""} == set(expected)
    assert any("secret" in row.spans for row in result)


def test_empty_table_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.personal_data(spark, str(tmp_path)).collect() == []


def test_label_model_recovers_labeler_accuracy_without_ground_truth():
    rng = np.random.default_rng(1)
    y_true = rng.random(200_000) < 0.3
    accuracy = np.array([0.95, 0.85, 0.7, 0.55])
    correct = rng.random((len(y_true), 4)) < accuracy
    votes = np.where(correct == y_true[:, None], 1, -1) * (
        rng.random(correct.shape) < 0.8
    )
    model = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), [(0.75, 0.75)] * 4
    )
    assert model.prevalence == pytest.approx(0.3, abs=0.03)
    for estimate in (model.sensitivity, model.specificity):
        assert (np.diff(estimate) < 0).all() and estimate == pytest.approx(
            accuracy, abs=0.04
        )
    model_pred = model.log_odds(votes) > 0
    majority_pred = votes.sum(axis=1) > 0
    assert (model_pred == y_true).mean() > (majority_pred == y_true).mean() + 0.02


def make_labelled_sentence(rng: random.Random) -> tuple[str, tuple | None]:
    """Return a text containing one value, and its (kind, start, end) span or None if not PII."""

    def fill_template(template: str) -> str:
        charsets = {"#": "0123456789", "%": "234567", "~": "0123456789abcdef"}
        return "".join(rng.choice(charsets.get(char, char)) for char in template)

    surname, bban = random_text(rng, 1).title() + "son", fill_template("#" * 18)
    iban = f"DE{98 - int(bban + '131400') % 97:02}{bban}"
    kind, contexts, value = rng.choice(
        [
            ("email", ["write to", "ask"], f"{surname.lower()} [at] example [dot] org"),
            ("phone", ["call", "ring us on"], fill_template("(%##) 555-01##")),
            ("phone", ["phone", "mobile"], fill_template("0%## 5550 1##")),
            ("ip", ["client", "seen from"], fill_template("2001:db8:~~~~::%~~~")),
            ("account", ["iban", "pay to"], iban),
            ("identity", ["ssn", "filed under"], fill_template("%0#-%#-%###")),
            ("secret", ["token =", "password:"], fill_template("a%" + "~" * 38)),
            ("birth", ["born on"], fill_template("19%#-0%-1#")),
            ("address", ["lives at", "see"], fill_template(f"%# {surname} Street")),
            (
                "name",
                ["thanks to", "Dear"],
                f"{rng.choice(['Anna', 'Pierre', 'Juan'])} {surname}",
            ),
            (None, ["order", "invoice"], fill_template("%#########")),
            (None, ["commit", "checksum"], fill_template("a%" + "~" * 38)),
            (None, ["printed on", "release of"], fill_template("20%#-0%-1#")),
            (None, ["ask"], f"{surname} University"),
            (None, ["visit"], f"Great {surname}"),
            (None, ["at"], fill_template("1#:%#:%#")),
        ]
    )
    prefix = f"{random_text(rng, 5)} {rng.choice(contexts)} "
    return f"{prefix}{value} {random_text(rng, 5)}", kind and (
        kind,
        len(prefix),
        len(prefix) + len(value),
    )


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(2)
    return documents(spark, [(n, make_labelled_sentence(rng)[0]) for n in range(3000)])


@pytest.fixture(scope="module")
def model(training):
    return pii.fit_pii_model(training)


def test_held_out_precision_and_recall(spark, model):
    rng = random.Random(3)
    texts, labels = zip(*(make_labelled_sentence(rng) for _ in range(1000)))
    rows = pii.find_pii(documents(spark, enumerate(texts)), model).collect()
    actual = {(row.doc_id, *span[:3]) for row in rows for span in row.pii}
    expected = {(n, *label) for n, label in enumerate(labels) if label}
    assert not any(map(certain_spans, texts))
    assert len(actual & expected) >= 0.97 * max(len(actual), len(expected))


def test_classifier_detects_span_when_all_labelers_abstain(spark, model):
    text = "ring us on 0301 5550 123"
    assert [any(candidate.votes) for candidate in find_candidates(text)] == [False]
    assert [span[:3] for span in pii.detect_spans([text], model)[0]] == [
        ("phone", 11, 24)
    ]
    assert pii.detect_spans([text], pii.fit_pii_model(documents(spark, []))) == [[]]


def test_contradicted_labeler_is_downweighted(spark):
    texts = [f"serial 9{n:03}.0000.1111.222{n % 10}" for n in range(300)]
    label_model = pii.fit_pii_model(documents(spark, enumerate(texts)))["card"].labels
    specificity = dict(zip(LABELERS, label_model.specificity))
    assert specificity["regex"] == 0.5 and specificity["context"] > 0.98


def test_label_model_uses_all_rows_and_sampling_is_partition_independent(
    training, model
):
    sampled, repartitioned = (
        pii.fit_pii_model(docs, 20) for docs in (training, training.repartition(7))
    )
    for kind, classifier in sampled.items():
        assert classifier.labels.prevalence == model[kind].labels.prevalence
        assert classifier.weights == repartitioned[kind].weights


def test_redact_replaces_only_pii_spans(spark, model):
    texts = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        "😀 Dear Anna Kaloson, mail a@example.org.": "😀 Dear [NAME], mail [EMAIL].",
        "+000000000000 is both": "[PHONE] is both",
    }
    redacted = pii.redact(documents(spark, enumerate(texts)), model)
    assert sorted(redacted.collect()) == list(enumerate(texts.values()))


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "+1", "a@", "a.", "a1-", "Aa", "1:", "( "]
)
def test_detection_runs_in_linear_time_on_repetitive_input(model, unit):
    start_time = time.process_time()
    (spans,) = pii.detect_spans([f"{unit * 200_000}, x@y.z"], model)
    assert spans[-1].kind == "email" and time.process_time() - start_time < 10
