"""End-to-end tests for the pipeline stages on a synthetic corpus seeded with known cases."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from starsift.llm import queries
from starsift.scratch import materialize
from tests.helpers import Stop
from tests.llm.samples import EDGE_CASE_TEXTS, edited, random_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "size",
    "copies",
    "repeats",
    "others",
    "statistics",
    "row",
    "key",
)

CLEAN, JUNK = range(100), range(100, 130)
COPY, NEAR_COPY, QUOTING, ALSO_QUOTING, ONLY_QUOTE = range(130, 135)
QUOTE = random_text(random.Random(1), 60)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [random_text(rng, rng.randrange(50, 300)) for _ in CLEAN]
    texts += [random_text(rng, 100).replace(" ", "$$$ ") for _ in JUNK]
    texts += [texts[0], edited(rng, texts[1], 1)]
    texts += [
        f"{random_text(rng, 90)}:{QUOTE}",
        f"{QUOTE};{random_text(rng, 90)}",
        QUOTE,
        *EDGE_CASE_TEXTS,
    ]
    sources = [None, "a", "b"]
    rows = [
        (n, t, None, sources[n % 3], len(t) if t else None) for n, t in enumerate(texts)
    ]
    docs = spark.createDataFrame(
        [*rows, rows[2], (None, None, None, None, None)], DOCUMENTS_SCHEMA
    )
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(n, int(n in CLEAN)) for n in [*CLEAN, *JUNK]]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_applies_its_transform_and_preserves_other_data(spark, corpus):
    docs = queries.read_table(spark, corpus, "documents")
    original_by_id = {row.doc_id: row for row in docs.collect()}
    input_dtypes = docs.dtypes
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus))
        stage_outputs.append(docs.collect())
        assert {
            row[name] for row in stage_outputs[-1] for name in CONFLICTING_COLUMNS
        } == {"mine"}
    filtered, deduped, span_deduped, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )

    assert filtered.keys() >= {
        *CLEAN,
        *range(COPY, ONLY_QUOTE + 1),
    } and not filtered.keys() & {*JUNK}
    assert {n for n in filtered - deduped if n <= ONLY_QUOTE} == {2, COPY, NEAR_COPY}

    cleaned_by_id = {row.doc_id: row for row in stage_outputs[2]}
    assert (
        all(cleaned_by_id[n] == original_by_id[n] for n in CLEAN)
        and ONLY_QUOTE not in span_deduped
    )
    for n in (QUOTING, ALSO_QUOTING):
        assert cleaned_by_id[n].text == original_by_id[n].text.replace(QUOTE, "")
        assert cleaned_by_id[n].n_chars == len(cleaned_by_id[n].text)

    n_cleaned_words, n_mixed_words = (
        sum(len((row.text or "").split()) for row in rows)
        for rows in stage_outputs[2:4]
    )
    assert (
        n_mixed_words == pytest.approx(1.5 * n_cleaned_words, rel=0.02)
        and max(mixed.values()) == 2
    )

    assert encoded == mixed
    decoded = docs.select(
        "doc_id", queries.load_tokenizer(spark).decode("token_ids")
    ).collect()
    assert all(
        content.decode() == (cleaned_by_id[doc_id].text or "")
        for doc_id, content in decoded
    )


def test_empty_corpus_produces_empty_output(spark, corpus, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, corpus, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.isEmpty() and "token_ids" in tokens.columns


def test_very_long_document_is_not_truncated(spark, corpus, tmp_path):
    long_text = random_text(random.Random(2), 300_000)
    rows = [(1, long_text, None, "a", 0), (2, f"{long_text} !", None, "a", 0)]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    queries.read_table(spark, corpus, "labels").limit(0).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    decoded = tokens.select(
        "doc_id", queries.load_tokenizer(spark).decode("token_ids")
    ).collect()
    assert {(doc_id, content.decode() == long_text) for doc_id, content in decoded} == {
        (1, True)
    }


def test_interrupted_run_resumes_from_incomplete_stage(
    spark, corpus, tmp_path, monkeypatch, stop_before_commit
):
    started_stages = []
    stage_names = [name for name, _ in corpus_pipeline.STAGES]

    def make_filter_stage(doc_id: int):
        def stage(spark, docs, sf_dir):
            started_stages.append(stage_names[doc_id])
            return docs.filter(~col("doc_id").eqNullSafe(doc_id))

        return stage

    stages = [
        (name, make_filter_stage(index)) for index, name in enumerate(stage_names)
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    dirs = str(tmp_path / "encoded"), str(tmp_path / "run")
    stop_before_commit("_encoded")
    with pytest.raises(Stop):
        corpus_pipeline.run(spark, corpus, *dirs)
    assert not (tmp_path / "encoded").exists()
    resumed = corpus_pipeline.run(spark, corpus, *dirs).collect()
    assert started_stages == [*stage_names, "tokens"]
    assert Counter(resumed) == Counter(corpus_pipeline.run(spark, corpus).collect())
