"""Streaming aggregations over scored reviews: daily sentiment, complaint spikes and vocabulary.

None uses a watermark, because a review arriving months late must still update its day's metrics.
Only counts are retained between batches, and each batch writes only the aggregates it changed.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    sequence,
    struct,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from starsift import schemas
from starsift.functions.ratios import exact_mean
from starsift.functions.sentiment import LABELS, NEGATIVE, label_counts
from starsift.functions.values import valid_rating_or_null
from starsift.operators import tfidf
from starsift.operators.keywords import filter_non_null_bank
from starsift.operators.lexicon import Lexicon
from starsift.operators.quality import count_by
from starsift.operators.sentiment import filter_segments
from starsift.operators.tagging import ThemeMatcher
from starsift.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, STRING, record
from starsift.sources import files
from starsift.sources.stages import write_stage
from starsift.sources.table import Table
from starsift.streaming.runtime import ChainedQuery, StreamRun

# A spike is a day with at least this many complaints, and this many times the prior days' mean.
SPIKE_MIN_COMPLAINTS = 5
SPIKE_FACTOR = 3
PRIOR_DAYS = 7

_COUNTS = ("n_occurrences", "n_reviews")
_DAY = record(bank=STRING, review_date=DATE)
_TERM = record(bank=STRING, term=STRING)
DAILY_SENTIMENT = record(
    *_DAY,
    n_reviews=LONG,
    n_positive=LONG,
    n_neutral=LONG,
    n_negative=LONG,
    avg_rating=DecimalType(3, 2),
)
DAILY_COMPLAINTS = record(*_DAY, identified_theme=STRING, n_reviews=LONG)
ALERTS = record(
    *_DAY, n_negative=LONG, n_prior=LONG, is_spike=BOOLEAN, top_theme=STRING
)
TERM_COUNTS = record(*_TERM, n_occurrences=LONG, n_reviews=LONG)
VOCABULARY = record(
    *_TERM, term_rank=INT, n_occurrences=LONG, n_reviews=LONG, idf=DOUBLE
)


def daily_sentiment_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/daily_sentiment", DAILY_SENTIMENT, _DAY.names)


def alerts_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/alerts", ALERTS, _DAY.names)


def term_counts_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/term_counts", TERM_COUNTS, _TERM.names)


def vocabulary_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/vocabulary", VOCABULARY, ["bank", "term_rank"])


def daily_sentiment(run: StreamRun, scored_dir: str, output_dir: str) -> StreamingQuery:
    """Maintain sentiment label counts and the average rating per bank and day."""
    avg_rating = exact_mean(valid_rating_or_null(col("rating")), "decimal(3,2)").alias(
        "avg_rating"
    )
    daily_metrics = (
        run.read_stage(scored_dir, schemas.SCORED)
        .dropna(subset=_DAY.names)
        .groupBy(*_DAY.names)
        .agg(count("*").alias("n_reviews"), *label_counts(*LABELS), avg_rating)
    )
    return run.start_stateful(
        daily_metrics, daily_sentiment_table(run.spark, output_dir).upsert
    )


def _sum_complaints_by_theme(complaints: DataFrame) -> DataFrame:
    by_theme = complaints.groupBy(*_DAY.names, "identified_theme")
    return by_theme.agg(F.sum("n_reviews").alias("n_reviews"))


def compute_spike_alerts(complaints: DataFrame) -> DataFrame:
    """Roll up partial bank/day/theme counts to daily totals, prior-week totals and spike flags."""
    top_theme = min_by(
        "identified_theme", struct(-col("n_reviews"), "identified_theme")
    )
    window = Window.partitionBy("bank").orderBy(unix_date("review_date"))
    n_prior = coalesce(
        F.sum("n_negative").over(window.rangeBetween(-PRIOR_DAYS, -1)), lit(0)
    )
    n_negative = col("n_negative")
    meets_spike_factor = PRIOR_DAYS * n_negative >= SPIKE_FACTOR * col("n_prior")
    return (
        _sum_complaints_by_theme(complaints)
        .groupBy(*_DAY.names)
        .agg(F.sum("n_reviews").alias("n_negative"), top_theme.alias("top_theme"))
        .withColumn("n_prior", n_prior)
        .withColumn(
            "is_spike", (n_negative >= SPIKE_MIN_COMPLAINTS) & meets_spike_factor
        )
    )


def monitor_negative_spikes(
    run: StreamRun,
    scored_dir: str,
    output_dir: str,
    theme_model: DataFrame,
    fold_every: int = 16,
) -> StreamingQuery:
    """Maintain an alert table of each bank's daily complaint spikes and their top themes.

    Each batch appends partial counts to a table, from which the affected days are recomputed. A
    late review therefore updates its own day and the following week. The table is compacted once
    it has `fold_every` parts, so it grows with the number of days rather than batches.
    """
    complaints = Table(run.spark, f"{output_dir}/daily_complaints", DAILY_COMPLAINTS)
    alerts = alerts_table(run.spark, output_dir)
    matcher = ThemeMatcher(theme_model)

    def expand_dates(new_counts: DataFrame, lookback_days: int) -> DataFrame:
        dates = sequence(
            date_sub("review_date", lookback_days), date_add("review_date", PRIOR_DAYS)
        )
        return new_counts.select("bank", explode(dates).alias("review_date")).distinct()

    def process_batch(batch: DataFrame, tag: str) -> None:
        counts = count_by(matcher.tag(batch), *_DAY.names, "identified_theme")
        new_counts = complaints.append(counts, tag)
        history = complaints.read().join(
            expand_dates(new_counts, PRIOR_DAYS), _DAY.names, "left_semi"
        )
        updates = compute_spike_alerts(history).join(
            expand_dates(new_counts, 0), _DAY.names, "left_semi"
        )
        alerts.upsert(updates, tag)
        if complaints.n_parts() >= fold_every:
            complaints.replace(_sum_complaints_by_theme(complaints.read()))

    negative = filter_segments(run.read_stage(scored_dir, schemas.SCORED), [NEGATIVE])
    return run.start(
        negative.select(*_DAY.names, "review").dropna(subset="review_date"),
        process_batch,
    )


def maintain_bank_vocabulary(
    run: StreamRun,
    scored_dir: str,
    output_dir: str,
    lexicon: Lexicon,
    size: int = tfidf.VOCABULARY_SIZE,
) -> ChainedQuery:
    """Maintain each bank's term counts, vocabulary and IDF without rereading old reviews.

    The first query counts terms per batch, where a lexicon of any size can be applied. The second
    sums these counts in a stateful aggregation, updating only the terms in the batch. Counts never
    decrease, so a bank's new top terms come from its previous top terms and those just counted.
    """
    counts = term_counts_table(run.spark, output_dir)
    vocabulary = vocabulary_table(run.spark, output_dir)
    increments_dir = f"{output_dir}/term_increments"

    def stage_term_counts(batch: DataFrame, tag: str) -> None:
        # The directory is committed atomically, so a replayed batch is never staged twice.
        if not files.exists(
            run.spark, batch_dir := f"{increments_dir}/batch-{tag}.parquet"
        ):
            increments = tfidf.term_counts(lexicon.with_surface_terms(batch), ["bank"])
            write_stage(increments, batch_dir, TERM_COUNTS)

    def process_batch(totals: DataFrame, tag: str) -> None:
        counts.upsert(totals.filter(isnotnull("term")), tag)
        top_terms = tfidf.select_most_frequent_terms(totals, ["bank"], size).select(
            *TERM_COUNTS.names
        )
        banks = totals.filter(isnull("term")).select("bank")
        existing_terms = (
            vocabulary.read()
            .join(banks, "bank", "left_semi")
            .select(*TERM_COUNTS.names)
        )
        latest_counts = (F.max(name).alias(name) for name in _COUNTS)
        candidates = (
            top_terms.union(existing_terms).groupBy(*_TERM.names).agg(*latest_counts)
        )
        vocabulary.upsert(tfidf.vocabulary(candidates, ["bank"], size), tag)

    reviews = filter_non_null_bank(run.read_stage(scored_dir, schemas.SCORED)).select(
        "bank", "review"
    )
    counting_run = replace(run, checkpoint_dir=f"{run.checkpoint_dir}/counting")
    files.mark_finished(run.spark, increments_dir)
    upstream_query = counting_run.start(reviews, stage_term_counts)
    if not run.interval:
        upstream_query.awaitTermination()
    increments = replace(run, max_files=None).read_stages(
        increments_dir, "batch-*.parquet", TERM_COUNTS
    )
    totals = increments.groupBy(*_TERM.names).agg(
        *(F.sum(name).alias(name) for name in _COUNTS)
    )
    return ChainedQuery(upstream_query, run.start_stateful(totals, process_batch))
