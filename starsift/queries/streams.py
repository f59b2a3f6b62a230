"""Queries that replay a table through a streaming job and return the job's output table.

Input files land in three batches, and the job is stopped and resumed after each one.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.queries import sql
from starsift.queries.cleaning import CLEAN_REVIEWS_SQL
from starsift.queries.collection import CURRENT_RECORDS
from starsift.queries.keywords import TERM_VOCABULARY_SQL
from starsift.queries.loading import LOAD_REVIEW_FACTS_SQL
from starsift.queries.workspace import Workspace
from starsift.sources import files
from starsift.sources.pages import append_pages
from starsift.sources.stages import write_stage
from starsift.streaming import ingest, monitors
from starsift.streaming.replay import ReplayStep, build_replay_steps, replay
from starsift.streaming.runtime import StreamRun

_INPUT_BYTES_PER_PARTITION = 256 * 2**20


class _StreamReplay(Workspace):
    """A workspace with the paths and stream settings needed to replay one table."""

    def __init__(self, spark: SparkSession, data_dir: str, source: str):
        super().__init__(spark, data_dir)
        self.landing, self.tables = self.output("landing.parquet"), self.output(
            "tables"
        )
        self.history = self.table(source)
        partitions_by_size = (
            files.size(spark, self.table_path(source)) // _INPUT_BYTES_PER_PARTITION
        )
        partitions = max(partitions_by_size, spark.sparkContext.defaultParallelism)
        self.run = StreamRun(spark, self.output("checkpoint"), partitions=partitions)

    def waves(self) -> list[ReplayStep]:
        return _build_stage_batches(self.history, "ingest_seq", self.landing)


def _build_stage_batches(
    history_df: DataFrame, order_col: str, folder: str
) -> list[ReplayStep]:
    return build_replay_steps(
        history_df, order_col, lambda df: write_stage(df, folder, df.schema, "append")
    )


def stream_collect_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream review pages and return the latest version of each review for registered apps."""
    workspace = _StreamReplay(spark, data_dir, "review_pages")
    pages_dir = workspace.output("pages")
    registry_df = workspace.table("bank_apps")
    batches = build_replay_steps(
        workspace.history, "page_id", lambda df: append_pages(df, pages_dir)
    )
    replay(
        lambda: ingest.collect_pages(
            workspace.run, pages_dir, workspace.tables, registry_df
        ),
        batches,
    )
    return ingest.current_reviews_table(spark, workspace.tables).read()


STREAM_COLLECT_PAGES_SQL = f"""
    SELECT bank, review_id, review, rating, review_date, page_id, fetched_at
    FROM {CURRENT_RECORDS} JOIN bank_apps USING (app_id) WHERE review_id IS NOT NULL"""


def stream_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw reviews incrementally and return the cleaned table."""
    workspace = _StreamReplay(spark, data_dir, "raw_reviews")
    batches = workspace.waves()
    replay(
        lambda: ingest.clean_reviews(
            workspace.run, workspace.landing, workspace.tables
        ),
        batches,
    )
    return ingest.cleaned_table(spark, workspace.tables).read()


STREAM_CLEAN_REVIEWS_SQL = CLEAN_REVIEWS_SQL


def stream_enrich_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming raw review with a sentiment label, confidence score and theme."""
    workspace = _StreamReplay(spark, data_dir, "raw_reviews")
    models = workspace.sentiment_model(), workspace.table("saved_themes")
    batches = workspace.waves()
    replay(
        lambda: ingest.enrich_reviews(
            workspace.run, workspace.landing, workspace.tables, *models
        ),
        batches,
    )
    enriched_df = ingest.enriched_table(spark, workspace.tables).read()
    return enriched_df.drop("review", "rating", "review_date", "source")


STREAM_ENRICH_REVIEWS_SQL = f"""
    WITH scored AS {sql.with_margin("raw_reviews", "ingest_seq", "review")}
    SELECT ingest_seq, review_id, bank, {sql.label("margin")} AS sentiment_label,
           {sql.confidence("margin")} AS sentiment_score, theme AS identified_theme
    FROM {sql.with_theme("scored", "ingest_seq", "review")}"""


def stream_attach_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed model service logits to streamed reviews and derive sentiment labels."""
    workspace = _StreamReplay(spark, data_dir, "raw_reviews")
    logits_dir = workspace.output("logits.parquet")
    replay(
        lambda: ingest.attach_logits(
            workspace.run, workspace.landing, logits_dir, workspace.tables
        ),
        workspace.waves(),
        _build_stage_batches(
            workspace.table("review_logits"), "request_id", logits_dir
        ),
    )
    return ingest.attached_table(spark, workspace.tables).read()


STREAM_ATTACH_LOGITS_SQL = f"""
    SELECT request_id, review_id, ingest_seq, bank, rating,
           {sql.label("margin")} AS sentiment_label, {sql.confidence("margin")} AS sentiment_score
    FROM (SELECT DISTINCT request_id, review_id, {sql.LOGIT_MARGIN} AS margin FROM review_logits)
    JOIN (SELECT DISTINCT ON (review_id) * FROM raw_reviews ORDER BY ingest_seq) USING (review_id)
    WHERE margin IS NOT NULL"""


def stream_load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load themed reviews incrementally and return the resulting fact table."""
    workspace = _StreamReplay(spark, data_dir, "themed_reviews")
    warehouse = workspace.stored_warehouse()
    batches = workspace.waves()
    replay(
        lambda: ingest.load_reviews(workspace.run, workspace.landing, warehouse),
        batches,
    )
    return warehouse.reviews.read().drop("created_at")


STREAM_LOAD_FACTS_SQL = f"SELECT * EXCLUDE (is_new) FROM ({LOAD_REVIEW_FACTS_SQL})"


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily label counts and average rating per bank, updated for late-arriving reviews."""
    workspace = _StreamReplay(spark, data_dir, "scored_reviews")
    batches = workspace.waves()
    replay(
        lambda: monitors.daily_sentiment(
            workspace.run, workspace.landing, workspace.tables
        ),
        batches,
    )
    return monitors.daily_sentiment_table(spark, workspace.tables).read()


STREAM_DAILY_SENTIMENT_SQL = f"""
    SELECT bank, review_date, count(*) AS n_reviews,
           {sql.count_labels("POSITIVE", "NEUTRAL", "NEGATIVE")},
           {sql.ratio(f"sum({sql.VALID_STARS})", f"count({sql.VALID_STARS})", 3, 2)} AS avg_rating
    FROM scored_reviews WHERE bank IS NOT NULL AND review_date IS NOT NULL
    GROUP BY bank, review_date"""


def stream_negative_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a spike flag and the top theme for each bank and day with negative reviews."""
    workspace = _StreamReplay(spark, data_dir, "scored_reviews")
    model_df = workspace.table("saved_themes")
    batches = workspace.waves()
    replay(
        lambda: monitors.monitor_negative_spikes(
            workspace.run, workspace.landing, workspace.tables, model_df
        ),
        batches,
    )
    return monitors.alerts_table(spark, workspace.tables).read()


STREAM_NEGATIVE_SPIKES_SQL = f"""
    WITH days AS (
        SELECT bank, review_date, sum(n)::BIGINT AS n_negative,
               first(theme ORDER BY n DESC, theme) AS top_theme
        FROM (SELECT bank, review_date, theme, count(*) AS n
              FROM {sql.with_theme("scored_reviews", "ingest_seq", "review")}
              WHERE sentiment_label = 'NEGATIVE' AND bank IS NOT NULL AND review_date IS NOT NULL
              GROUP BY ALL)
        GROUP BY ALL)
    SELECT d.bank, d.review_date, d.n_negative, coalesce(sum(p.n_negative), 0)::BIGINT AS n_prior,
           d.n_negative >= 5 AND 7 * d.n_negative >= 3 * n_prior AS is_spike, d.top_theme
    FROM days d LEFT JOIN days p
      ON p.bank = d.bank AND d.review_date - p.review_date BETWEEN 1 AND 7
    GROUP BY d.bank, d.review_date, d.n_negative, d.top_theme"""


def stream_bank_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scored reviews and return each bank's 50 most frequent terms with their IDF."""
    workspace = _StreamReplay(spark, data_dir, "scored_reviews")
    lexicon = workspace.lexicon()
    batches = workspace.waves()
    replay(
        lambda: monitors.maintain_bank_vocabulary(
            workspace.run, workspace.landing, workspace.tables, lexicon
        ),
        batches,
    )
    return monitors.vocabulary_table(spark, workspace.tables).read()


STREAM_BANK_VOCABULARY_SQL = TERM_VOCABULARY_SQL
