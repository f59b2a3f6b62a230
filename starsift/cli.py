"""Command-line interface with one subcommand per job. See `python -m starsift --help`."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift import schemas
from starsift.functions.sentiment import NEUTRAL_THRESHOLD
from starsift.models.sentiment import SentimentModel, TokenWeightModel
from starsift.models.transformer import MODEL_FILE, load_transformer
from starsift.operators.feeds import REVIEWS_PER_APP, Locale
from starsift.operators.lexicon import Lexicon
from starsift.operators.quality import MIN_REVIEWS_PER_BANK
from starsift.operators.themes import N_THEMES
from starsift.plans import (
    clean,
    collect,
    end_to_end,
    publish,
    score,
    themes,
    training,
    warehouse,
)
from starsift.plans.result import JobResult
from starsift.plans.sql import CHECKS, run_sql
from starsift.plans.update import update_from_pages
from starsift.queries.catalog import QUERIES
from starsift.session import session_builder
from starsift.sources import files
from starsift.sources.database import Database
from starsift.sources.review_files import parse_folder
from starsift.sources.stages import (
    read_editable_table,
    read_stage,
    spread,
    write_report,
)
from starsift.sources.warehouse import Warehouse
from starsift.streaming import ingest, monitors
from starsift.streaming.runtime import ChainedQuery, StreamRun

Command = Callable[[SparkSession, Namespace], JobResult | StreamingQuery | ChainedQuery]

# An option without a default is required.
_OPTIONS = {
    "pages": {"help": "folder of landed store pages (JSON lines)"},
    "files": {"help": "folder of review CSV files"},
    "raw": {"help": "raw stage"},
    "cleaned": {"help": "cleaned stage"},
    "scored": {"help": "scored stage"},
    "themed": {"help": "themed stage"},
    "logits": {"help": "stage of a model service's outputs"},
    "warehouse": {"help": "folder of the star schema"},
    "quarantine": {"help": "folder for refused input"},
    "output": {"help": "folder for the result"},
    "run-folder": {"help": "folder for this run's stages; give the same one to resume"},
    "snapshot": {"help": "folder of <table>.parquet"},
    "registry": {"help": "the apps to follow (Parquet or CSV)"},
    "lexicon": {"help": "stop words and lemmas (Parquet or CSV)"},
    "sentiment-model": {
        "help": "token weights, or a folder with model.onnx and tokenizer.json"
    },
    "theme-model": {"help": "theme model (Parquet)"},
    "connection": {
        "help": "local JSON file with the JDBC url and properties such as user"
    },
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "name": {
        "help": "one of the queries below",
        "choices": sorted(QUERIES),
        "metavar": "NAME",
    },
    "bank": {"help": "the bank's name, exactly as in its reviews"},
    "held-out-from": {
        "help": "first day kept out of training",
        "type": date.fromisoformat,
    },
    "lang": {"help": "store language", "default": Locale().lang},
    "country": {"help": "store country", "default": Locale().country},
    "target": {"help": "reviews per app", "type": int, "default": REVIEWS_PER_APP},
    "min-per-bank": {
        "help": "warn below this",
        "type": int,
        "default": MIN_REVIEWS_PER_BANK,
    },
    "neutral-below": {
        "help": "confidence for a verdict",
        "type": float,
        "default": NEUTRAL_THRESHOLD,
    },
    "themes": {"help": "number of themes", "type": int, "default": N_THEMES},
    "lemmas": {
        "help": "lemmatise",
        "action": argparse.BooleanOptionalAction,
        "default": True,
    },
    "strict": {
        "help": "stop at an invalid row",
        "action": "store_true",
        "default": False,
    },
    "interval": {
        "help": "such as '1 minute'; without it, catch up and stop",
        "default": None,
    },
    "max-files": {"help": "most files in one batch", "type": int, "default": None},
    "bad-lines": {
        "help": "folder for lines that are no pages (RAW-bad-lines)",
        "default": None,
    },
    "statement": {
        "help": "a query; may be given again",
        "action": "append",
        "default": None,
    },
    "database": {"help": "catalog database in which to name the tables"},
    "reports": {
        "help": "also write the reports to this folder, in full",
        "default": None,
    },
}
_STREAM_OPTIONS = "checkpoint interval max-files"
_COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def _register_command(name: str, options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options.split()
        return handler

    return register


def _read_registry(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_editable_table(spark, args.registry, schemas.REGISTRY)


def _read_lexicon(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_editable_table(spark, args.lexicon, schemas.LEXICON)


def _load_sentiment_model(spark: SparkSession, args: Namespace) -> SentimentModel:
    if MODEL_FILE in files.children(spark, args.sentiment_model):
        return load_transformer(spark, args.sentiment_model)
    return TokenWeightModel.load(spark, args.sentiment_model)


def _load_theme_model(spark: SparkSession, args: Namespace) -> DataFrame:
    return themes.load_theme_model(spark, args.theme_model)


def _stored(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse.existing(spark, args.warehouse)


def _read_star_schema(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    existing_warehouse = _stored(spark, args)
    return existing_warehouse.reviews.read(), existing_warehouse.banks.read()


def _create_stream_run(spark: SparkSession, args: Namespace) -> StreamRun:
    return StreamRun(spark, args.checkpoint, args.interval, args.max_files)


@_register_command(
    "collect", "pages raw registry lang country target bad-lines reports"
)
def _collect(spark, args):
    """Overwrite the raw stage with the latest reviews for each registered app."""
    collect_args = (
        _read_registry(spark, args),
        Locale(args.lang, args.country),
        args.target,
    )
    return collect.collect_reviews(
        spark, args.pages, args.raw, *collect_args, args.bad_lines
    )


@_register_command("append", "pages raw registry lang country bad-lines reports")
def _append(spark, args):
    """Append new reviews to the raw stage."""
    registry = _read_registry(spark, args)
    locale = Locale(args.lang, args.country)
    return collect.append_new_reviews(
        spark, args.pages, args.raw, registry, locale, args.bad_lines
    )


@_register_command("audit-files", "files output reports")
def _audit_files(spark, args):
    """Report corrupt, incorrectly encoded, empty, malformed or duplicate CSV files."""
    return collect.audit_files(spark, args.files, args.output)


@_register_command("import", "files raw quarantine reports")
def _import(spark, args):
    """Overwrite the raw stage with records from external CSV files."""
    return collect.import_files(spark, args.files, args.raw, args.quarantine)


@_register_command("import-scored", "files scored quarantine reports")
def _import_scored(spark, args):
    """Overwrite the scored stage with records from externally scored CSV files."""
    parsed_chunks = parse_folder(spark, args.files)
    return collect.import_scored_files(parsed_chunks, args.scored, args.quarantine)


@_register_command("count-ids", "raw output")
def _count_ids(spark, args):
    """Update the approximate distinct review count with a raw batch."""
    return collect.count_distinct_ids(
        read_stage(spark, args.raw, schemas.RAW), args.output
    )


@_register_command("clean", "raw cleaned min-per-bank reports")
def _clean(spark, args):
    """Drop duplicate and incomplete reviews, and report on data quality."""
    return clean.clean_reviews(spark, args.raw, args.cleaned, args.min_per_bank)


@_register_command("score", "cleaned scored sentiment-model neutral-below reports")
def _score(spark, args):
    """Assign a sentiment label and confidence score to each review."""
    model = _load_sentiment_model(spark, args)
    return score.score_sentiment(
        spark, args.cleaned, args.scored, model, args.neutral_below
    )


@_register_command("train", "scored sentiment-model held-out-from reports")
def _train(spark, args):
    """Train a sentiment model on labelled reviews and evaluate it on a time-based holdout."""
    scored_df = spread(read_stage(spark, args.scored, schemas.SCORED))
    return training.train_sentiment_model(
        scored_df, args.sentiment_model, args.held_out_from
    )


@_register_command("lexicon", "scored lexicon")
def _draft_lexicon(spark, args):
    """Draft a lexicon from English stop words and plurals found in the reviews."""
    return themes.draft_lexicon(spark, args.scored, args.lexicon)


@_register_command("themes", "scored themed theme-model lexicon themes lemmas reports")
def _discover_themes(spark, args):
    """Discover themes, save them as a model and tag every review."""
    paths = (args.scored, args.themed, args.theme_model)
    lexicon = _read_lexicon(spark, args)
    return themes.discover_and_assign_themes(
        spark, *paths, lexicon, args.themes, args.lemmas
    )


@_register_command("tag", "scored themed theme-model reports")
def _tag(spark, args):
    """Tag every review using a saved theme model."""
    scored_df = read_stage(spark, args.scored, schemas.SCORED)
    return themes.assign_themes(scored_df, args.theme_model, args.themed)


@_register_command("insights", "scored output lexicon")
def _write_insights(spark, args):
    """Write each bank's keywords, likes, complaints and themes."""
    return themes.bank_insight_report(
        spark, args.scored, args.output, _read_lexicon(spark, args)
    )


@_register_command("analyze-bank", "scored bank output lexicon reports")
def _analyze_bank(spark, args):
    """Write one bank's ranked keywords, likes, complaints and themes."""
    return themes.analyze_bank(
        spark, args.scored, args.bank, args.output, _read_lexicon(spark, args)
    )


@_register_command("analyze-files", "files output lexicon reports")
def _analyze_files(spark, args):
    """Write the themes, result file and insights for externally scored CSV files."""
    parsed_chunks = parse_folder(spark, args.files)
    return themes.analyze_scored_files(
        parsed_chunks, args.output, _read_lexicon(spark, args)
    )


@_register_command("export", "themed output")
def _export(spark, args):
    """Export the themed reviews using the six-column result schema."""
    return themes.export_results(
        read_stage(spark, args.themed, schemas.THEMED), args.output
    )


@_register_command("reset", "warehouse registry")
def _reset(spark, args):
    """Truncate the warehouse and seed the bank dimension."""
    return warehouse.reset(
        Warehouse(spark, args.warehouse), _read_registry(spark, args)
    )


@_register_command("refresh", "warehouse themed registry reports")
def _refresh(spark, args):
    """Rebuild the warehouse from the themed stage and verify it."""
    return warehouse.refresh(
        Warehouse(spark, args.warehouse), args.themed, _read_registry(spark, args)
    )


@_register_command("load-banks", "warehouse registry")
def _load_banks(spark, args):
    """Add newly registered banks to the dimension table."""
    return warehouse.load_banks(_stored(spark, args), _read_registry(spark, args))


@_register_command("validate", "warehouse themed")
def _validate(spark, args):
    """Validate a batch without loading it, quarantining rows that would not be inserted."""
    batch_df = read_stage(spark, args.themed, schemas.THEMED)
    return warehouse.validate(_stored(spark, args), batch_df)


@_register_command("preview-load", "warehouse themed reports")
def _preview_load(spark, args):
    """Count the rows per bank that loading a batch would insert, skip or reject."""
    batch_df = read_stage(spark, args.themed, schemas.THEMED)
    return warehouse.preview_load(_stored(spark, args), batch_df)


@_register_command("load", "warehouse themed strict reports")
def _load(spark, args):
    """Insert a batch's new reviews into the fact table."""
    batch_df = read_stage(spark, args.themed, schemas.THEMED)
    return warehouse.load_facts(_stored(spark, args), batch_df, args.strict)


@_register_command("load-files", "warehouse files quarantine reports")
def _load_files(spark, args):
    """Insert reviews from CSV files with varying schemas."""
    existing_warehouse = _stored(spark, args)
    return warehouse.load_files(
        existing_warehouse, parse_folder(spark, args.files), args.quarantine
    )


@_register_command(
    "update",
    "warehouse pages registry sentiment-model theme-model lang country reports",
)
def _update(spark, args):
    """Add new banks, and clean, score, tag and load new reviews from landed pages."""
    models = _load_sentiment_model(spark, args), _load_theme_model(spark, args)
    registry = _read_registry(spark, args)
    locale = Locale(args.lang, args.country)
    return update_from_pages(
        _stored(spark, args), args.pages, registry, *models, locale
    )


@_register_command("upsert", "warehouse themed reports")
def _upsert(spark, args):
    """Upsert a batch of reviews into the fact table."""
    batch_df = read_stage(spark, args.themed, schemas.THEMED)
    return warehouse.upsert_facts(_stored(spark, args), batch_df)


@_register_command("backfill", "warehouse raw reports")
def _backfill(spark, args):
    """Backfill missing ratings and dates from the raw stage."""
    return warehouse.backfill(
        _stored(spark, args), read_stage(spark, args.raw, schemas.RAW)
    )


@_register_command("rescore", "warehouse sentiment-model reports")
def _rescore(spark, args):
    """Score stored reviews with missing sentiment."""
    return warehouse.rescore(_stored(spark, args), _load_sentiment_model(spark, args))


@_register_command("retheme", "warehouse theme-model reports")
def _retheme(spark, args):
    """Retag stored reviews using a different theme model."""
    return warehouse.retheme(_stored(spark, args), _load_theme_model(spark, args))


@_register_command("predict-ratings", "warehouse output held-out-from reports")
def _predict_ratings(spark, args):
    """Write ratings predicted from text for stored reviews that have no rating."""
    facts_df = _stored(spark, args).reviews.read()
    result = training.predict_missing_ratings(facts_df, args.held_out_from)
    return JobResult(write_report(result.rows, args.output), result.reports)


@_register_command("verify", "warehouse reports")
def _verify(spark, args):
    """Run the six verification checks."""
    checks = warehouse.verify(_stored(spark, args))
    return JobResult(checks, {"checks": checks})


@_register_command("sql", "warehouse statement reports")
def _sql(spark, args):
    """Run SQL queries on the banks, reviews and quarantine tables; defaults to five checks."""
    statements = {
        f"statement_{n}": sql for n, sql in enumerate(args.statement or [], 1)
    }
    return run_sql(_stored(spark, args), statements or CHECKS)


@_register_command("attach", "warehouse database")
def _attach(spark, args):
    """Register the warehouse tables as views in a database for tools sharing Spark's metastore."""
    _stored(spark, args).attach(args.database)
    return JobResult(
        spark.sql(f"SHOW VIEWS IN {args.database}").filter("NOT isTemporary")
    )


@_register_command("compact", "warehouse reports")
def _compact(spark, args):
    """Compact all changes into the fact table and list the obsolete directories."""
    return warehouse.compact(_stored(spark, args))


@_register_command("summarize", "warehouse output")
def _summarize(spark, args):
    """Write dashboard aggregates by bank, sentiment and theme."""
    return warehouse.summarize(*_read_star_schema(spark, args), args.output)


@_register_command("publish", "warehouse connection quarantine reports")
def _publish(spark, args):
    """Publish the star schema to a relational database, overwriting both tables."""
    properties = json.loads(Path(args.connection).read_text())
    database = Database(spark, properties.pop("url"), properties)
    return publish.publish(*_read_star_schema(spark, args), database, args.quarantine)


@_register_command(
    "run",
    "raw run-folder warehouse registry sentiment-model lexicon themes lemmas reports",
)
def _run(spark, args):
    """Run the clean, score, theme and load stages as one resumable job."""
    models = _load_sentiment_model(spark, args), Lexicon(
        _read_lexicon(spark, args), args.lemmas
    )
    storage_args = Warehouse(spark, args.warehouse), args.raw, args.run_folder
    return end_to_end.run_all_stages(
        *storage_args, *models, _read_registry(spark, args), args.themes
    )


@_register_command("query", "name snapshot reports")
def _query(spark, args):
    """Run a predefined query on a snapshot."""
    result_df = QUERIES[args.name](spark, args.snapshot)
    return JobResult(result_df, {args.name: result_df})


@_register_command(
    "stream-pages", f"pages output registry lang country {_STREAM_OPTIONS}"
)
def _stream_pages(spark, args):
    """Maintain the latest version of each review as pages arrive."""
    registry = _read_registry(spark, args)
    locale = Locale(args.lang, args.country)
    return ingest.collect_pages(
        _create_stream_run(spark, args), args.pages, args.output, registry, locale
    )


@_register_command("stream-clean", f"raw output {_STREAM_OPTIONS}")
def _stream_clean(spark, args):
    """Clean reviews as they arrive."""
    return ingest.clean_reviews(_create_stream_run(spark, args), args.raw, args.output)


@_register_command(
    "stream-enrich", f"raw output sentiment-model theme-model {_STREAM_OPTIONS}"
)
def _stream_enrich(spark, args):
    """Score and tag reviews as they arrive."""
    models = _load_sentiment_model(spark, args), _load_theme_model(spark, args)
    return ingest.enrich_reviews(
        _create_stream_run(spark, args), args.raw, args.output, *models
    )


@_register_command("stream-logits", f"raw logits output {_STREAM_OPTIONS}")
def _stream_logits(spark, args):
    """Join the review stream with a model service's stream of logits."""
    return ingest.attach_logits(
        _create_stream_run(spark, args), args.raw, args.logits, args.output
    )


@_register_command("stream-load", f"themed warehouse {_STREAM_OPTIONS}")
def _stream_load(spark, args):
    """Load themed reviews into the fact table as they arrive."""
    return ingest.load_reviews(
        _create_stream_run(spark, args), args.themed, _stored(spark, args)
    )


@_register_command("stream-daily", f"scored output {_STREAM_OPTIONS}")
def _stream_daily(spark, args):
    """Maintain daily sentiment aggregates for each bank."""
    return monitors.daily_sentiment(
        _create_stream_run(spark, args), args.scored, args.output
    )


@_register_command("stream-spikes", f"scored output theme-model {_STREAM_OPTIONS}")
def _stream_spikes(spark, args):
    """Detect daily spikes in negative reviews for each bank."""
    model = _load_theme_model(spark, args)
    return monitors.monitor_negative_spikes(
        _create_stream_run(spark, args), args.scored, args.output, model
    )


@_register_command("stream-vocabulary", f"scored output lexicon {_STREAM_OPTIONS}")
def _stream_vocabulary(spark, args):
    """Update each bank's vocabulary as reviews arrive."""
    lexicon = Lexicon(_read_lexicon(spark, args))
    return monitors.maintain_bank_vocabulary(
        _create_stream_run(spark, args), args.scored, args.output, lexicon
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starsift",
        description="Review analytics on Spark. A stage named *.parquet is Parquet, any other CSV.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, reports=None)
        for option in options:
            settings = _OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in settings, **settings
            )
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of each report."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        result = args.run(session_builder().getOrCreate(), args)
    except (FileNotFoundError, FileExistsError) as exc:
        parser.error(str(exc))
    if not isinstance(result, JobResult):
        result.awaitTermination()
        return
    if args.reports:
        result = result.save_reports(args.reports)
    for title, report in (result.reports or {"result": result.rows}).items():
        print(title)
        report.show(truncate=60)
