"""Queries for CSV import and export."""

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.plans import collect
from starsift.queries import sql
from starsift.queries.workspace import Workspace
from starsift.sources.stages import read_stage, write_stage

CSV_RECORDS = r"""(
    WITH lines AS (
        SELECT file_id, unnest(found) AS line, generate_subscripts(found, 1) AS place
        FROM (SELECT file_id, regexp_extract_all(
                  regexp_replace(body, '^\x{feff}', ''), '(?:[^"\n]|"[^"]*")*\n?') AS found
              FROM review_files WHERE len(string_split(body, '"')) % 2 = 1))
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY place) - 2 AS row_index,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(bare || ',', '((?:[^",]|"[^"]*")*),', 1)] AS fields
    FROM (SELECT *, regexp_replace(line, '\r?\n$', '') AS bare FROM lines) WHERE bare <> '')"""
_FILE_RECORDS = f"""(
    SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY row_index) AS header
    FROM {CSV_RECORDS}
    QUALIFY row_index >= 0 AND max(len(fields)) OVER (PARTITION BY file_id) = len(header))"""


def _field_sql(*headers: str, default: str = "NULL") -> str:
    cases = (
        f"WHEN '{name}' IN header THEN "
        + sql.null_if_missing(f"fields[list_position(header, '{name}')]")
        for name in headers
    )
    return f"(CASE {' '.join(cases)} ELSE {default} END)"


_RATING = rf"try_cast(regexp_extract({_field_sql('rating')}, '^([+-]?\d+)(\.0+)?$', 1) AS INT)"


def read_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the input CSV files into typed records. Malformed files are quarantined in full."""
    workspace = Workspace(spark, data_dir)
    return collect.read_files(workspace.files(), workspace.output("quarantine")).rows


READ_REVIEW_FILES_SQL = f"""
    SELECT file_id, row_index, {_field_sql("review_id")} AS review_id, {_field_sql("review")} AS review,
           {_RATING} AS rating, {sql.day(_field_sql("date"))} AS review_date,
           {_field_sql("bank")} AS bank, {_field_sql("source")} AS source
    FROM {_FILE_RECORDS}"""


def conform_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the input files to the fact table schema, using defaults for missing columns."""
    workspace = Workspace(spark, data_dir)
    return workspace.report(
        collect.conform_files(workspace.files(), workspace.output("quarantine"))
    ).rows


def _load_rows_sql(default_id_expr: str) -> str:
    return rf"""
    SELECT file_id, row_index,
           {_field_sql("review_id", default=default_id_expr)} AS review_id,
           {_field_sql("bank", "bank_name", "source_bank")} AS bank_name,
           {_field_sql("review", "review_text", default="''")} AS review_text,
           {_RATING} AS rating, {sql.day(_field_sql("date", "review_date"))} AS review_date,
           {_field_sql("sentiment_label", default="'NEUTRAL'")} AS sentiment_label,
           try_cast(regexp_extract({_field_sql("sentiment_score", default="'0.5'")},
                                   '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS sentiment_score,
           {_field_sql("identified_theme", default="'Other'")} AS identified_theme,
           'Google Play' AS source
    FROM {_FILE_RECORDS} JOIN review_files USING (file_id)
    WHERE list_has_any(header, ['bank', 'bank_name', 'source_bank'])"""


CONFORM_LOAD_FILES_SQL = _load_rows_sql("'review_' || row_index")
FILE_ROWS_WITH_CONTENT_IDS = _load_rows_sql(
    "'review_' || sha256(body) || '_' || row_index"
)


def export_reviews_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the scored reviews as CSV, overwriting any previous export, and read them back."""
    workspace = Workspace(spark, data_dir)
    folder = folder or workspace.output("export")
    write_stage(workspace.table("scored_reviews"), folder, schemas.SCORED)
    return read_stage(spark, folder, schemas.SCORED, keep_empty_text=False)


EXPORT_REVIEWS_CSV_SQL = """
    SELECT ingest_seq, nullif(review_id, '') AS review_id, nullif(review, '') AS review, rating,
           review_date, nullif(bank, '') AS bank, nullif(source, '') AS source,
           nullif(sentiment_label, '') AS sentiment_label, sentiment_score
    FROM scored_reviews"""
