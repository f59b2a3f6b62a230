"""Tests for the built-in corpus queries: parity with reference SQL, and null or empty input."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift.llm import queries
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_documents, queries.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (queries.similar_documents, queries.SIMILAR_DOCUMENTS_SQL),
        (queries.embedding_clusters, queries.EMBEDDING_CLUSTERS_SQL),
        (queries.compressed_embeddings, queries.COMPRESSED_EMBEDDINGS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql(spark, snapshots, query, statement):
    assert_matches_sql(
        query(spark, snapshots["sample"]), statement, snapshots["sample"]
    )


@pytest.fixture(scope="module")
def one_blank_document(snapshots, tmp_path_factory) -> str:
    """Write a snapshot with no labels and one ID-only document with colliding extra columns."""
    data_dir = tmp_path_factory.mktemp("blank")
    for name, rows in {"documents": [{"doc_id": 9}], "labels": []}.items():
        table = pa.Table.from_pylist(
            rows, pq.read_schema(f"{snapshots['sample']}/{name}.parquet")
        )
        for col_name in (
            "score",
            "held_out",
            "size",
            "label",
            "block",
            "training",
            "row",
        ):
            table = table.append_column(
                col_name, pa.array(["extra"] * len(rows), pa.string())
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.quality_scores, {"score": 0.5, "predicted": 1}),
        (
            queries.near_duplicate_documents,
            {"n_shingles": 0, "component_id": 9, "n_links": 0},
        ),
        (
            queries.language_model_scores,
            {"n_tokens": 1, "n_known": 1, "train_tokens": 1},
        ),
        (queries.source_mix, {"size": 0, "source_size": 0, "target": 0.0, "taken": 0}),
        (queries.repeated_passages, {"n_bytes": 0, "n_removed": 0, "n_spans": 0}),
        (queries.token_digests, {"n_tokens": 0}),
        (queries.languages, {"lang_pred": "und", "score": 0.0}),
    ],
)
def test_blank_document_returns_one_row(spark, one_blank_document, query, expected):
    (row,) = query(spark, one_blank_document).collect()
    assert row.asDict().items() >= expected.items()


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.near_duplicate_documents,
        queries.source_mix,
        queries.repeated_passages,
        queries.token_digests,
    ],
)
def test_empty_tables_return_no_rows(spark, snapshots, tmp_path, query):
    for name in ("documents.parquet", "labels.parquet"):
        schema = pq.read_schema(f"{snapshots['sample']}/{name}")
        pq.write_table(schema.empty_table(), tmp_path / name)
    assert query(spark, str(tmp_path)).collect() == []
