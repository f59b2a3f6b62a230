"""Tests for streaming jobs with late data, arbitrary batch boundaries and mid-batch failures."""

import os
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from starsift import schemas
from starsift.operators.lexicon import Lexicon
from starsift.plans import warehouse as jobs
from starsift.queries import streams
from starsift.queries.catalog import QUERIES, get_reference_sql
from starsift.queries.workspace import Workspace
from starsift.sources.catalog_table import CatalogTable
from starsift.sources.pages import append_pages
from starsift.sources.stages import read_stage, write_stage
from starsift.sources.table import Table
from starsift.sources.warehouse import Warehouse
from starsift.streaming import ingest, monitors
from starsift.streaming.replay import replay
from starsift.streaming.runtime import StreamRun
from tests.compare import assert_matches_sql
from tests.helpers import collect_column, make_df, registry


@pytest.fixture
def run(spark, tmp_path):
    return StreamRun(spark, str(tmp_path / "checkpoint"))


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "tables")


@pytest.fixture
def land(spark, folders):
    def append_rows(schema, *rows, folder=folders[0]):
        write_stage(make_df(spark, schema, rows).coalesce(1), folder, schema, "append")

    return append_rows


@pytest.mark.parametrize(
    ("name", "last_table"),
    [
        ("stream_collect_pages", "current_reviews"),
        ("stream_clean_reviews", "cleaned"),
        ("stream_enrich_reviews", "enriched"),
        ("stream_attach_logits", "attached"),
        ("stream_load_facts", "reviews"),
        ("stream_daily_sentiment", "daily_sentiment"),
        ("stream_negative_spikes", "alerts"),
        ("stream_bank_vocabulary", "vocabulary"),
    ],
)
def test_replayed_batches_are_written_exactly_once(
    spark, snapshots, monkeypatch, stop_before_commit, name, last_table
):
    original_start = StreamRun.start
    pending_failures = []

    def start_with_failure(self, stream, process_batch, *mode):
        def process_then_fail(batch_df, tag):
            process_batch(batch_df, tag)
            assert not (pending_failures and pending_failures.pop())

        return original_start(self, stream, process_then_fail, *mode)

    def replay_with_failures(start, *sources):
        replay(start, *(batches[:1] for batches in sources))
        stop_before_commit(f"/{last_table}/")
        with pytest.raises(StreamingQueryException, match="Stop"):
            replay(start, *(batches[1:2] for batches in sources))
        pending_failures.append(True)
        with pytest.raises(StreamingQueryException, match="AssertionError"):
            start().awaitTermination()
        replay(start, *(batches[2:] for batches in sources))

    monkeypatch.setattr(StreamRun, "start", start_with_failure)
    monkeypatch.setattr(streams, "replay", replay_with_failures)
    snapshot_dir = snapshots["awkward"]
    assert_matches_sql(
        QUERIES[name](spark, snapshot_dir), get_reference_sql(name), snapshot_dir
    )


def test_late_page_does_not_overwrite_newer_record(spark, run, folders):
    apps_df = make_df(spark, schemas.REGISTRY, [{"bank": "Alder", "app_id": "alder"}])
    for day in (2, 3, 1):
        page = {"page_id": day, "app_id": "alder", "lang": "en", "country": "us"}
        page["fetched_at"] = datetime(2025, 1, day)
        page["reviews"] = [{"review_id": "a", "score": day}]
        append_pages(make_df(spark, schemas.PAGES, [page]), folders[0])
        ingest.collect_pages(run, *folders, apps_df).awaitTermination()
    assert collect_column(
        ingest.current_reviews_table(spark, folders[1]).read(), "rating", "bank"
    ) == [3]


def test_out_of_order_duplicate_id_is_written_once(spark, run, folders, land):
    for ingest_seq in (5, 1):
        land(
            schemas.RAW,
            {"ingest_seq": ingest_seq, "review_id": "a", "review": "ok", "rating": 4},
        )
        ingest.clean_reviews(run, *folders).awaitTermination()
    assert collect_column(
        read_stage(spark, f"{folders[1]}/cleaned", schemas.CLEANED), "ingest_seq"
    ) == [5]


def test_cleaning_skips_caching_and_counts_only_duplicates(
    spark, run, folders, land, monkeypatch
):
    original_fn, cache_flags = ingest._newcomers, []
    monkeypatch.setattr(
        ingest,
        "_newcomers",
        lambda df: cache_flags.append(df.is_cached) or original_fn(df),
    )
    land(
        schemas.RAW,
        *({"review_id": key, "review": "ok", "rating": 4} for key in "abcb"),
    )
    ingest.clean_reviews(run, *folders).awaitTermination()
    assert cache_flags == [False]
    raw_df = read_stage(spark, folders[0], schemas.RAW)
    counts_df = ingest._union_duplicate_counts(raw_df, raw_df, cached=False).dropna(
        subset="n_seen"
    )
    assert counts_df.select("review_id", "n_seen").collect() == [("b", 2)]


def test_cleaning_handles_duplicate_and_missing_ids_across_batches(
    spark, run, folders, land
):
    batches = [
        [
            (2, "twice", "late"),
            (1, "twice", "a"),
            (3, "N/A", "b"),
            (4, "no text", None),
        ],
        [],
        [(5, None, "late"), (6, "no text", "late"), (7, "copy", " "), (7, "copy", " ")],
        [
            (8, "twice", "late"),
            (9, "copy", "late"),
            (10, "once", "c"),
            (None, "no place", "d"),
        ],
    ]
    columns = ("ingest_seq", "review_id", "review")
    for batch in batches:
        land(schemas.RAW, *(dict(zip(columns, row), rating=4) for row in batch))
        ingest.clean_reviews(run, *folders).awaitTermination()
    actual = sorted(
        ingest.cleaned_table(spark, folders[1]).read().select(*columns).collect()
    )
    assert actual == [
        (1, "twice", "a"),
        (3, None, "b"),
        (7, "copy", ""),
        (10, "once", "c"),
    ]


def test_late_complaints_retract_spike_alert(spark, run, folders, land):
    def get_spike_flags_after(day, count):
        complaint = dict(
            bank="Alder", sentiment_label="NEGATIVE", review_date=date(2025, 1, day)
        )
        land(schemas.SCORED, *[complaint] * count)
        empty_model_df = make_df(spark, schemas.THEME_MODEL)
        monitors.monitor_negative_spikes(
            run, *folders, empty_model_df
        ).awaitTermination()
        return collect_column(
            monitors.alerts_table(spark, folders[1]).read(), "is_spike", "review_date"
        )

    assert get_spike_flags_after(9, 5) == [True]
    assert get_spike_flags_after(1, 12) == [True, True]
    assert get_spike_flags_after(2, 12) == [True, True, False]
    assert get_spike_flags_after(2, 2) == [True, True, False]
    # Six complaints is exactly three times the prior week's average of two per day.
    assert get_spike_flags_after(9, 1) == [True, True, True]


def test_interrupted_compaction_preserves_complaint_counts(
    spark, tmp_path, folders, land, stop_before_commit
):
    run = StreamRun(spark, str(tmp_path / "checkpoint"), max_files=1)
    complaint = dict(
        bank="Alder", sentiment_label="NEGATIVE", review_date=date(2025, 1, 1)
    )
    for count in (1, 2, 4):
        land(schemas.SCORED, *[complaint] * count)
    empty_model_df = make_df(spark, schemas.THEME_MODEL)
    stop_before_commit("-replace")
    with pytest.raises(StreamingQueryException, match="Stop"):
        monitors.monitor_negative_spikes(
            run, *folders, empty_model_df, fold_every=2
        ).awaitTermination()
    monitors.monitor_negative_spikes(
        run, *folders, empty_model_df, fold_every=2
    ).awaitTermination()
    counts = Table(spark, f"{folders[1]}/daily_complaints", monitors.DAILY_COMPLAINTS)
    assert counts.n_parts() == 1 and collect_column(
        counts.read(), "n_reviews", "bank"
    ) == [7]
    assert collect_column(
        monitors.alerts_table(spark, folders[1]).read(), "n_negative", "bank"
    ) == [7]


def test_new_top_term_includes_counts_from_earlier_batches(
    spark, tmp_path, folders, land
):
    run = StreamRun(
        spark, str(tmp_path / "checkpoint"), interval="100 milliseconds", max_files=1
    )
    for batch in (["fee", "fee", "slow"], ["slow", "slow", None]):
        land(schemas.SCORED, *({"bank": "Alder", "review": review} for review in batch))
    query = monitors.maintain_bank_vocabulary(
        run, *folders, Lexicon(make_df(spark, schemas.LEXICON)), size=1
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    [top_term] = monitors.vocabulary_table(spark, folders[1]).read().collect()
    assert top_term[:5] == ("Alder", "slow", 1, 3, 3)
    counts_df = monitors.term_counts_table(spark, folders[1]).read()
    assert collect_column(counts_df, "n_reviews", "term") == [2, 3]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stop_words_are_removed_regardless_of_length(spark, run, folders, land):
    lexicon_df = make_df(
        spark, schemas.LEXICON, [{"word": "z" * 1001, "keyword_stop": True}]
    )
    land(schemas.SCORED, {"bank": "Alder", "review": f"slow {'z' * 1001} app"})
    monitors.maintain_bank_vocabulary(
        run, *folders, Lexicon(lexicon_df)
    ).awaitTermination()
    vocabulary_df = monitors.vocabulary_table(spark, folders[1]).read()
    assert collect_column(vocabulary_df, "term", "term") == ["app", "slow", "slow app"]


def test_restart_deduplicates_against_facts_from_other_jobs(
    spark, snapshots, run, folders, land
):
    warehouse = Workspace(spark, snapshots["awkward"]).stored_warehouse()
    for review_id in ("first", "second"):
        warehouse.reviews.append(
            make_df(spark, schemas.FACTS, [{"review_id": review_id}])
        )
        land(
            schemas.THEMED, {"review_id": review_id, "review": "again", "bank": "Alder"}
        )
        ingest.load_reviews(run, folders[0], warehouse).awaitTermination()
    assert warehouse.reviews.read().filter("review_text = 'again'").isEmpty()


class TestLoadingAfterOtherJobs:
    @pytest.fixture
    def warehouse(self, spark, tmp_path):
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        jobs.reset(warehouse, registry(spark, "Alder"))
        return warehouse

    @pytest.fixture
    def load(self, run, folders, land, warehouse):
        """Land reviews passed as `id=text`, resume the stream and return the sorted fact rows."""

        def resume(**texts: str) -> list[tuple]:
            if texts:
                land(schemas.THEMED, *self.reviews(**texts))
            ingest.load_reviews(run, folders[0], warehouse).awaitTermination()
            return sorted(
                warehouse.reviews.read().select("review_id", "review_text").collect()
            )

        return resume

    @staticmethod
    def reviews(**texts: str) -> list[dict]:
        return [
            dict(review_id=key, review=text, bank="Alder")
            for key, text in texts.items()
        ]

    def test_deduplicates_against_current_table_state(
        self, spark, tmp_path, land, warehouse, load
    ):
        assert load(a="1", b="1") == [("a", "1"), ("b", "1")]
        jobs.reset(warehouse, registry(spark, "Alder"))
        assert load(a="2") == [("a", "2")]
        land(schemas.THEMED, *self.reviews(c="batch"), folder=str(tmp_path / "themed"))
        jobs.refresh(warehouse, str(tmp_path / "themed"), registry(spark, "Alder"))
        assert load(a="3", c="3") == [("a", "3"), ("c", "batch")]
        jobs.compact(warehouse)
        assert load(a="4", b="4") == [("a", "3"), ("b", "4"), ("c", "batch")]

    def test_replay_skips_ids_loaded_since_failure(
        self, spark, warehouse, load, stop_before_commit
    ):
        stop_before_commit("/reviews/")
        with pytest.raises(StreamingQueryException, match="Stop"):
            load(a="stream", b="stream")
        jobs.load_facts(
            warehouse, make_df(spark, schemas.THEMED, self.reviews(a="batch"))
        )
        assert load() == [("a", "batch"), ("b", "stream")]

    def test_reset_fails_running_stream(
        self, spark, run, folders, land, warehouse, load
    ):
        load(a="1")
        query = ingest.load_reviews(
            replace(run, interval="1 second"), folders[0], warehouse
        )
        query.processAllAvailable()
        jobs.reset(warehouse, registry(spark, "Alder"))
        land(schemas.THEMED, *self.reviews(a="2"))
        with pytest.raises(StreamingQueryException, match="was reset"):
            query.awaitTermination(60)
        assert load() == [("a", "2")]


class TestThirtyBatches:
    """A micro-batch must not read or rewrite the output of earlier batches."""

    N_BATCHES = 30

    @pytest.fixture
    def run(self, spark, tmp_path):
        return StreamRun(spark, str(tmp_path / "checkpoint"), max_files=1, partitions=1)

    @pytest.fixture
    def table_reads(self, monkeypatch) -> set[Table]:
        tables = set()

        def track_reads(read):
            return lambda table, *options: tables.add(table) or read(table, *options)

        for table_cls in (CatalogTable, Table):
            monkeypatch.setattr(table_cls, "read", track_reads(table_cls.read))
        return tables

    def land_all(self, folder: Path, schema, make_batch_rows) -> str:
        folder.mkdir()
        for n in range(self.N_BATCHES):
            arrow_table = pa.Table.from_pylist(
                make_batch_rows(n), to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, folder / f"{n}")
            os.utime(folder / f"{n}", (n, n))
        return str(folder)

    @staticmethod
    def assert_even_writes(table_path: str) -> None:
        commits = sorted(Path(table_path).glob("*-append-*"))
        sizes = [
            sum(file.stat().st_size for file in commit.iterdir()) for commit in commits
        ]
        assert len(sizes) >= 30 and max(sizes[20:]) <= 1.1 * max(sizes[:10])

    def test_load_reviews_is_incremental(self, spark, run, tmp_path, table_reads):
        def make_reviews(n: int) -> list[dict]:
            id_bank_pairs = [
                (f"new {n:02}", "Alder"),
                ("new 00", "Alder"),
                ("r0", "Alder"),
                ("x", "Other"),
            ]
            return [
                dict(ingest_seq=ingest_seq, review_id=review_id, review="", bank=bank)
                for ingest_seq, (review_id, bank) in enumerate(id_bank_pairs, 4 * n)
            ]

        landing_dir = self.land_all(
            tmp_path / "themed.parquet", schemas.THEMED, make_reviews
        )
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        warehouse.banks.replace(
            make_df(spark, schemas.BANKS, [{"bank_id": 1, "bank_name": "Alder"}])
        )
        warehouse.reviews.replace(make_df(spark, schemas.FACTS, [{"review_id": "r0"}]))
        ingest.load_reviews(run, landing_dir, warehouse).awaitTermination()
        assert table_reads == {warehouse.banks}
        assert (
            warehouse.reviews.read().count(),
            warehouse.quarantine.read().count(),
        ) == (31, 30)
        for name in ("reviews", "quarantine"):
            self.assert_even_writes(f"{warehouse.folder}/{name}")

    def test_attach_logits_is_incremental_as_backlog_grows(
        self, spark, run, tmp_path, table_reads
    ):
        def make_logits(n: int) -> list[dict]:
            request_ids = range(3 * n, 3 * n + 3)
            return [
                dict(request_id=i, review_id=f"{i:02}", logits=[0.0, 1.0])
                for i in request_ids
            ]

        def make_reviews(n: int) -> list[dict]:
            return [dict(ingest_seq=n, review_id=f"{n:02}")]

        raw_dir = self.land_all(tmp_path / "raw.parquet", schemas.RAW, make_reviews)
        logits_dir = self.land_all(
            tmp_path / "logits.parquet", schemas.LOGITS, make_logits
        )
        ingest.attach_logits(run, raw_dir, logits_dir, str(tmp_path)).awaitTermination()
        assert not table_reads
        matched_df = ingest.attached_table(spark, str(tmp_path)).read()
        assert collect_column(matched_df, "request_id") == list(range(self.N_BATCHES))
        self.assert_even_writes(f"{tmp_path}/attached")
