"""Streaming jobs that ingest review pages, then clean, score and load the reviews.

Jobs that deduplicate reviews keep only a recency key or a count per ID in the state store. Full
rows bypass the aggregation and are matched with its output in each micro-batch, so review text
never enters the state and the cost of a batch depends on its size, not on the history.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from starsift import schemas
from starsift.functions.sentiment import logit_margin
from starsift.models.sentiment import SentimentModel
from starsift.operators import cleaning, feeds, loading
from starsift.operators.feeds import Locale
from starsift.operators.joins import lookup_join
from starsift.operators.ordering import last_per_key
from starsift.operators.sentiment import label_logits, score_reviews
from starsift.operators.tagging import ThemeMatcher
from starsift.plans.warehouse import get_rejected_rows
from starsift.schemas import DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP, record
from starsift.sources import files, pages
from starsift.sources.stages import write_stage
from starsift.sources.table import Table
from starsift.sources.warehouse import Warehouse
from starsift.streaming.runtime import ChainedQuery, StreamRun

CURRENT_REVIEWS = record(
    bank=STRING,
    review_id=STRING,
    review=STRING,
    rating=INT,
    review_date=DATE,
    page_id=LONG,
    fetched_at=TIMESTAMP,
)
ENRICHED = record(
    *schemas.RAW,
    sentiment_label=STRING,
    sentiment_score=DOUBLE,
    identified_theme=STRING,
)
ATTACHED = record(
    request_id=LONG,
    review_id=STRING,
    ingest_seq=LONG,
    bank=STRING,
    rating=INT,
    sentiment_label=STRING,
    sentiment_score=DOUBLE,
)
_FIRST_COPIES = record(review_id=STRING, ingest_seq=LONG, bank=STRING, rating=INT)
_IDS = record(review_id=STRING, generation=INT)


def current_reviews_table(spark: SparkSession, folder: str) -> Table:
    return Table(
        spark, f"{folder}/current_reviews", CURRENT_REVIEWS, ["bank", "review_id"]
    )


def bad_lines_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/bad_lines", pages.BAD_LINES)


def cleaned_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/cleaned", schemas.CLEANED)


def enriched_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/enriched", ENRICHED)


def attached_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/attached", ATTACHED)


def _union_duplicate_counts(
    df: DataFrame, ids_df: DataFrame, *scope: str, cached: bool = True
) -> DataFrame:
    """Union `df` with the running count, `n_seen`, of each ID that a batch adds to `ids_df`.

    Only duplicate IDs get a count. Unless batches are `cached`, these few rows are repartitioned;
    otherwise the tasks that update the state would also need memory to sort for `_newcomers`.
    """
    id_counts = ids_df.groupBy("review_id", *scope).agg(count("*").alias("n_seen"))
    duplicate_counts = id_counts.filter(col("n_seen") > 1)
    if not cached:
        duplicate_counts = duplicate_counts.repartition(*duplicate_counts.columns)
    return df.unionByName(duplicate_counts, allowMissingColumns=True)


def _newcomers(batch: DataFrame) -> DataFrame:
    """Return the first row of each previously unseen ID in a `_union_duplicate_counts` batch."""
    first_row = min_by(struct(*batch.drop("n_seen").columns), "ingest_seq").alias(
        "first"
    )
    is_new = (count("ingest_seq") == coalesce(F.max("n_seen"), lit(1))).alias("is_new")
    return (
        batch.groupBy("review_id")
        .agg(first_row, is_new)
        .filter("is_new")
        .select("first.*")
    )


def collect_pages(
    run: StreamRun,
    pages_dir: str,
    output_dir: str,
    registry: DataFrame,
    locale: Locale = Locale(),
) -> StreamingQuery:
    """Upsert the latest version of each review. Late-arriving pages never overwrite newer data.

    Malformed lines are appended to a separate table without failing the stream.
    """
    table = current_reviews_table(run.spark, output_dir)
    key_cols = ["app_id", "review_id"]
    validated = run.read_pages(pages_dir)
    has_id = isnotnull("review_id")
    latest_stamps = (
        feeds.explode_page_records(
            feeds.filter_by_locale(pages.select_valid_pages(validated), locale)
        )
        .filter(has_id)
        .groupBy(*key_cols)
        .agg(F.max(feeds.recency_order()).alias("stamp"))
    )
    # Each branch of a stream reads and parses every line, so records and bad lines share a branch.
    passthrough = (
        feeds.explode_page_records(
            pages.select_pages_and_faults(validated), pages.FAULT_COLUMNS
        )
        .filter((feeds.is_in_locale(locale) & has_id) | isnotnull("fault"))
        .withColumn("stamp", feeds.recency_order())
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        if not (bad_lines := pages.bad_lines(batch)).isEmpty():
            bad_lines_table(run.spark, output_dir).append(bad_lines, tag)
        # Ties on `stamp` favour the full record, so an aggregate row only displaces stale records.
        valid = batch.filter(isnull("fault"))
        is_record = isnotnull("page_id")
        latest = last_per_key(valid, key_cols, ["stamp", is_record]).filter(is_record)
        table.upsert(
            lookup_join(latest, registry.select("app_id", "bank"), ["app_id"]), tag
        )

    return run.start_stateful(
        passthrough.unionByName(latest_stamps, allowMissingColumns=True), process_batch
    )


def clean_reviews(run: StreamRun, raw_dir: str, output_dir: str) -> StreamingQuery:
    """Clean incoming reviews and deduplicate them by ID, however late a duplicate arrives.

    The first batch containing an ID determines which row is kept. When files arrive in ingest_seq
    order, the result matches the batch job.
    """
    table = cleaned_table(run.spark, output_dir)
    raw = cleaning.nullify_missing_values(run.read_stage(raw_dir, schemas.RAW))

    def process_batch(batch: DataFrame, tag: str) -> None:
        table.append(cleaning.tidy(_newcomers(batch)), tag)

    return run.start_stateful(
        _union_duplicate_counts(raw, raw, cached=False), process_batch, only_into=table
    )


def enrich_reviews(
    run: StreamRun,
    raw_dir: str,
    output_dir: str,
    model: SentimentModel,
    theme_model: DataFrame,
) -> StreamingQuery:
    """Score the sentiment and tag the theme of each incoming review."""
    table = enriched_table(run.spark, output_dir)
    matcher = ThemeMatcher(theme_model)

    def process_batch(batch: DataFrame, tag: str) -> None:
        table.append(matcher.tag(score_reviews(batch, model)), tag)

    return run.start(run.read_stage(raw_dir, schemas.RAW), process_batch)


def attach_logits(
    run: StreamRun, raw_dir: str, logits_dir: str, output_dir: str, n_salts: int = 4
) -> ChainedQuery:
    """Join model service outputs to the first occurrence of each review, in any arrival order.

    The first query deduplicates and stages the reviews. The second joins them to the outputs in a
    stream-stream join that keeps both sides in state indefinitely. The join key is salted with
    `n_salts` values, a number that is fixed by the first run.
    """
    table = attached_table(run.spark, output_dir)
    staging_dir = f"{output_dir}/first_copies.parquet"
    if not files.exists(run.spark, staging_dir):
        files.mark_finished(run.spark, staging_dir)
    raw = run.read_stage(raw_dir, schemas.RAW).select(_FIRST_COPIES.names)
    raw = raw.dropna(subset="review_id")
    outputs = run.read_stage(logits_dir, schemas.LOGITS).filter(
        isnotnull("review_id") & logit_margin(col("logits")).isNotNull()
    )

    def stage_new_reviews(batch: DataFrame, tag: str) -> None:
        write_stage(_newcomers(batch), staging_dir, _FIRST_COPIES, "append")

    dedup_run = replace(run, checkpoint_dir=f"{run.checkpoint_dir}/first_copies")
    upstream_query = dedup_run.start_stateful(
        _union_duplicate_counts(raw, raw), stage_new_reviews
    )
    if not run.interval:
        upstream_query.awaitTermination()

    salt = pmod(F.hash("request_id"), lit(n_salts))
    all_salts = lit([*range(n_salts)])
    reviews = run.read_stage(staging_dir, _FIRST_COPIES).withColumn(
        "lane", explode(all_salts)
    )
    joined = outputs.withColumn("lane", salt).join(reviews, ["review_id", "lane"])
    # Drop duplicate outputs, as well as duplicate matches from reviews that a replay staged twice.
    labelled = label_logits(joined.dropDuplicates(["request_id"]))
    return ChainedQuery(
        upstream_query, run.start_stateful(labelled, table.append, "append")
    )


def load_reviews(
    run: StreamRun, themed_dir: str, warehouse: Warehouse
) -> StreamingQuery:
    """Load incoming themed reviews into the fact table, tracking all stored IDs in state.

    The bank dimension and facts written by other jobs are read on each start. IDs are counted per
    table generation, so those removed by a reset can be reloaded. Other jobs must not write to the
    warehouse while the stream runs; a concurrent reset fails it with an error.
    """
    facts, generation = warehouse.reviews, warehouse.reviews.generation()
    validated = loading.validate_rows(
        run.read_stage(themed_dir, schemas.THEMED), warehouse.banks.read()
    )
    valid_ids = validated.filter(loading.is_valid()).select(
        "review_id", lit(generation)
    )
    is_replay = run.stopped_in_batch()

    def process_batch(batch: DataFrame, tag: str) -> None:
        nonlocal is_replay
        if facts.generation() != generation:
            raise RuntimeError(f"{warehouse.folder} was reset; start the stream again")
        is_count, tag = isnotnull("n_seen"), f"{tag}-{generation}"
        warehouse.quarantine.append(get_rejected_rows(batch.filter(~is_count)), tag)
        is_current_count = is_count & (col("generation") == generation)
        new_facts = loading.deduplicate_to_facts(
            _newcomers(batch.filter(is_current_count | loading.is_valid()))
        )
        if is_replay:
            # A replayed batch reuses its original input, which lacks the IDs stored since then.
            new_facts, is_replay = (
                loading.exclude_stored_ids(new_facts, facts.read(), facts.n_buckets()),
                False,
            )
        facts.append(new_facts, tag)

    all_ids = _stream_stored_ids(run, facts, generation).union(valid_ids)
    return run.start_stateful(
        _union_duplicate_counts(validated, all_ids, "generation"), process_batch
    )


def _stream_stored_ids(run: StreamRun, facts: Table, generation: int) -> DataFrame:
    """Stream the fact table's IDs. Each start stages those written since the previous start."""
    staging_dir, versions_dir = (
        f"{run.checkpoint_dir}/{name}" for name in ("ids.parquet", "id_versions")
    )
    staged_version = max(map(int, files.children(run.spark, versions_dir)), default=-1)
    current_version = facts.version()
    if current_version > staged_version:
        new_rows = facts.written_since(staged_version).withColumn(
            "generation", lit(generation)
        )
        write_stage(new_rows, staging_dir, _IDS, "append")
        files.mark_finished(run.spark, f"{versions_dir}/{current_version}")
    return replace(run, max_files=None).read_stage(staging_dir, _IDS)
