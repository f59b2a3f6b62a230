"""Tests for stages, landed pages, CSV folders, tables and the shared checkpoint directory."""

import csv
import gzip
import io
import itertools
from hashlib import sha256
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error, regexp_extract

from starsift import schemas, scratch, settings
from starsift.functions.values import MISSING_MARKERS
from starsift.sources import files, review_files
from starsift.sources.pages import select_valid_pages, append_pages, screen_folder
from starsift.sources.snapshot import read_table
from starsift.sources.stages import (
    write_and_reload_stage,
    read_editable_table,
    read_stage,
    write_stage,
)
from starsift.sources.table import Table
from starsift.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.helpers import Stop, collect_column, texts

KEY_VALUE_SCHEMA = schemas.record(key=schemas.STRING, value=schemas.STRING)


def test_csv_stage_round_trips_special_characters(spark, tmp_path):
    alphabet = '",\\\n\r \t#a\0\N{BYTE ORDER MARK}'
    strings = [
        "".join(s)
        for size in range(5)
        for s in itertools.product(alphabet, repeat=size)
    ]
    rows = [(None, "x"), ("x", None), *zip(strings, strings)]
    reloaded_df = write_and_reload_stage(
        spark.createDataFrame(rows, KEY_VALUE_SCHEMA), str(tmp_path), KEY_VALUE_SCHEMA
    )
    assert_same_rows(reloaded_df.collect(), rows)


@pytest.mark.parametrize("name", ["stage", "stage.parquet"])
def test_overwrite_replaces_entire_stage(spark, tmp_path, name):
    path = str(tmp_path / name)
    write_stage(texts(spark, "abcdef").repartition(3), path, schemas.SCORED)
    assert collect_column(
        write_and_reload_stage(texts(spark, "z"), path, schemas.SCORED), "review"
    ) == ["z"]


@pytest.mark.parametrize("name", ["stage", "stage.parquet"])
def test_failed_write_preserves_stage_and_removes_temp_output(spark, tmp_path, name):
    path = str(tmp_path / name)
    failing_col = raise_error("made up for the test").cast("string")
    write_stage(texts(spark, "ab"), path, schemas.SCORED)
    with pytest.raises(Exception, match="made up"):
        write_stage(
            texts(spark, "z").withColumn("review", failing_col), path, schemas.SCORED
        )
    assert collect_column(read_stage(spark, path, schemas.SCORED), "review") == [
        "a",
        "b",
    ]
    assert [entry.name for entry in tmp_path.iterdir()] == [name]

    write_stage(texts(spark, "z"), path, schemas.SCORED)
    (backup_dir,) = (tmp_path / files.REPLACED).iterdir()
    assert collect_column(
        read_stage(spark, str(backup_dir), schemas.SCORED), "review"
    ) == ["a", "b"]


class TestStoppedReplacement:
    @pytest.fixture
    def path(self, spark, tmp_path) -> str:
        write_stage(texts(spark, ["old"]), str(tmp_path / "stage (1)"), schemas.SCORED)
        return str(tmp_path / "stage (1)")

    @pytest.fixture
    def replace_until(self, spark, monkeypatch, path):
        """Interrupt a stage overwrite after `moves` moves. If `killed`, cleanup is skipped too."""

        def interrupt_overwrite(moves: int, killed: bool = True) -> None:
            allowed_moves = iter([files._move] * moves)
            with monkeypatch.context() as patch, pytest.raises(Stop):
                patch.setattr(
                    files, "_move", lambda *args: next(allowed_moves, raise_stop)(*args)
                )
                if killed:
                    patch.setattr(files, "_remove", raise_stop)
                write_stage(texts(spark, ["new"]), path, schemas.SCORED)

        def raise_stop(*_) -> None:
            raise Stop

        return interrupt_overwrite

    @staticmethod
    def reviews(spark, path: str) -> list[str]:
        return collect_column(
            read_stage(spark, path, schemas.SCORED), "review", "review"
        )

    @pytest.mark.parametrize("killed", [False, True])
    @pytest.mark.parametrize(("moves", "expected"), [(0, "old"), (1, "new")])
    def test_next_read_recovers_stage(
        self, spark, path, replace_until, moves, killed, expected
    ):
        replace_until(moves, killed)
        assert files.exists(spark, path) == (moves == 0)
        assert self.reviews(spark, path) == [expected]

    def test_next_append_adds_to_new_stage(self, spark, path, replace_until):
        replace_until(1)
        write_stage(texts(spark, ["added"]), path, schemas.SCORED, "append")
        assert self.reviews(spark, path) == ["added", "new"]

    def test_next_overwrite_backs_up_both_versions(
        self, spark, tmp_path, path, replace_until
    ):
        replace_until(1)
        write_stage(texts(spark, ["newest"]), path, schemas.SCORED)
        stages = [*map(str, sorted((tmp_path / files.REPLACED).iterdir())), path]
        assert [self.reviews(spark, stage) for stage in stages] == [
            ["old"],
            ["new"],
            ["newest"],
        ]

    def test_orphaned_temp_output_is_not_recovered(
        self, spark, tmp_path, path, replace_until
    ):
        replace_until(0)
        Path(path).rename(tmp_path / "archived")
        with pytest.raises(FileNotFoundError):
            self.reviews(spark, path)

    def test_concurrent_reader_can_complete_overwrite(self, spark, path, monkeypatch):
        original_move, observed = files._move, []

        def move_then_read(session, source: str, target: str) -> None:
            original_move(session, source, target)
            if files.REPLACED in target:
                observed.extend(self.reviews(spark, path))

        monkeypatch.setattr(files, "_move", move_then_read)
        write_stage(texts(spark, ["new"]), path, schemas.SCORED)
        assert observed == self.reviews(spark, path) == ["new"]


@pytest.mark.parametrize(
    "left_behind", ["", "_temporary", f"part-00000-{'0' * 36}-c000.csv"]
)
def test_read_rejects_incomplete_stage(spark, tmp_path, left_behind):
    (tmp_path / left_behind).touch()
    with pytest.raises(FileNotFoundError, match="unfinished"):
        read_stage(spark, str(tmp_path), KEY_VALUE_SCHEMA)


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_stage(texts(spark, "a"), str(tmp_path / target), schemas.SCORED)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_write_does_not_overwrite_its_own_input(spark, tmp_path):
    path = str(tmp_path / "my stage")
    stage_df = write_and_reload_stage(texts(spark, "a"), path, schemas.SCORED)
    with pytest.raises(FileExistsError, match="also the input"):
        write_stage(stage_df.filter("review != ''"), f"{path}/", schemas.SCORED)
    for _ in range(2):
        assert collect_column(
            write_and_reload_stage(stage_df, path.removesuffix("e"), schemas.SCORED),
            "review",
        ) == ["a"]


def test_reads_csv_exported_from_spreadsheet(spark, tmp_path):
    (tmp_path / "edited.csv").write_bytes(
        "key,value\r\na,1\r\nb,\r\n".encode("utf-8-sig")
    )
    rows = read_editable_table(
        spark, str(tmp_path / "edited.csv"), KEY_VALUE_SCHEMA
    ).collect()
    assert rows == [("a", "1"), ("b", None)]


def test_read_rejects_stage_with_mismatched_header(spark, tmp_path):
    (tmp_path / "part.csv").write_text("value,key\n1,2\n")
    with pytest.raises(Exception, match="header"):
        read_stage(spark, str(tmp_path), KEY_VALUE_SCHEMA).collect()


def test_missing_input_raises_file_not_found(spark, tmp_path):
    readers = (screen_folder, review_files.parse_folder, Warehouse.existing)
    for read in (
        *readers,
        lambda session, path: read_stage(session, path, KEY_VALUE_SCHEMA),
    ):
        with pytest.raises(FileNotFoundError, match="absent"):
            read(spark, str(tmp_path / "absent"))


def test_folder_without_csv_files_raises_file_not_found(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("no reviews here")
    with pytest.raises(FileNotFoundError, match="No .* files"):
        review_files.parse_folder(spark, str(tmp_path))


@pytest.mark.parametrize("snapshot", ["sample", "awkward"])
def test_parsing_matches_stdlib_csv_reader(rows_of, table_rows, snapshot):
    columns = ("review_id", "review", "bank", "source")
    expected = []
    for file in table_rows("review_files", snapshot):
        text = io.StringIO(file.body.removeprefix("\N{BYTE ORDER MARK}"), newline="")
        header, *records = list(filter(None, csv.reader(text))) or [[]]
        if file.body.count('"') % 2 == 0 and all(
            len(r) <= len(header) for r in records
        ):
            for index, record in enumerate(records):
                fields = {
                    k: v for k, v in zip(header, record) if v not in MISSING_MARKERS
                }
                expected.append((file.file_id, index, *map(fields.get, columns)))
    rows = rows_of("read_review_files", snapshot)
    assert_same_rows(
        [(*row[:2], *(row[name] for name in columns)) for row in rows], expected
    )


def test_pages_round_trip_through_landing_folder(spark, snapshots, tmp_path):
    pages_df = read_table(spark, snapshots["awkward"], "review_pages")
    append_pages(pages_df, str(tmp_path))
    assert_same_rows(
        select_valid_pages(screen_folder(spark, str(tmp_path))).collect(),
        pages_df.collect(),
    )


@pytest.mark.parametrize("block_bytes", [2**20, 600])
def test_parse_folder_matches_parse_bodies(
    spark, snapshots, configure, tmp_path, block_bytes
):
    files_df = read_table(spark, snapshots["awkward"], "review_files")
    expected_df = review_files.parse_bodies(files_df)
    for file in files_df.collect():
        (tmp_path / f"file {file.file_id}.csv").write_bytes(file.body.encode())
    configure(
        {
            settings.FILE_BLOCK_BYTES: block_bytes,
            "spark.sql.files.maxPartitionBytes": 700,
        }
    )
    file_id = regexp_extract("file_id", r"%20(\d+)\.csv$", 1).cast("bigint")
    parsed_df = review_files.parse_folder(spark, str(tmp_path)).withColumn(
        "file_id", file_id
    )
    views = (
        review_files.rejected_files,
        review_files.files_without_bank,
        review_files.load_rows,
    )
    for view in (*views, review_files.typed_reviews):
        expected_rows = view(expected_df).drop("file_name").collect()
        assert expected_rows
        assert_same_rows(view(parsed_df).drop("file_name").collect(), expected_rows)


@pytest.mark.parametrize("block_bytes", [2**20, 10])
def test_every_folder_entry_is_read_or_reported(
    spark, configure, tmp_path, block_bytes
):
    configure({settings.FILE_BLOCK_BYTES: block_bytes})
    valid_names = "a 1.csv", "B.CSV", "d.csv.gz"
    valid_files = {name: f"bank\r\n{name}".encode("utf-8-sig") for name in valid_names}
    skipped_files = dict.fromkeys(["_c.csv", "notes.txt", "_SUCCESS"], b"bank\nx")
    for name, body in (valid_files | skipped_files).items():
        (tmp_path / name).write_bytes(
            gzip.compress(body) if name.endswith(".gz") else body
        )
    (tmp_path / "older").mkdir()
    parsed_df = review_files.parse_folder(spark, str(tmp_path))
    loaded_df = review_files.load_rows(parsed_df, ids_by_content=True).select(
        "bank_name", "review_id"
    )
    expected_ids = {
        name: f"review_{sha256(body).hexdigest()}_0"
        for name, body in valid_files.items()
    }
    assert dict(loaded_df.collect()) == expected_ids
    reasons = dict(
        review_files.rejected_files(parsed_df).select("file_name", "fault").collect()
    )
    assert reasons == {
        "_c.csv": "hidden_name",
        "notes.txt": "not_csv",
        "older": "subfolder",
    }


def test_rejects_oversized_record_caused_by_stray_quotes(spark, configure):
    configure({settings.FILE_BLOCK_BYTES: 20, settings.MAX_RECORD_BYTES: 100})
    # Synthetic test file, intentionally malformed.
    body = 'bank\n5"\n' + "Alder\n" * 50 + '6"\n'
    files_df = spark.createDataFrame([(1, "stray", body)], schemas.FILES)
    rejected_df = review_files.rejected_files(review_files.parse_bodies(files_df))
    assert rejected_df.collect() == [(1, "stray", "oversized_record")]


def test_reports_malformed_files_with_rejection_reason(spark):
    # Synthetic test files, intentionally malformed.
    bodies = dict(
        cut='bank\n"Ald', wide="bank\nAlder\nAlder,", short="review,bank\nok", void=""
    )
    rows = [(n, *file) for n, file in enumerate(bodies.items())]
    files_df = spark.createDataFrame(rows, schemas.FILES)
    rejected_df = review_files.rejected_files(review_files.parse_bodies(files_df))
    assert collect_column(rejected_df, "file_name", "file_id") == [
        "cut",
        "wide",
        "void",
    ]
    assert collect_column(rejected_df, "fault", "file_id") == [
        "open_quote",
        "long_record",
        "empty",
    ]


class TestTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return Table(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["key"])

    @pytest.fixture
    def pairs(self, spark):
        return lambda **values: spark.createDataFrame(
            list(values.items()), KEY_VALUE_SCHEMA
        ).coalesce(1)

    def test_last_write_wins_with_snapshot_isolation(self, table, pairs):
        table.replace(pairs(a="1", b="1"))
        snapshot_df = table.read()
        table.upsert(pairs(b="2", c="2"))
        table.append(pairs(d="3"))
        table.upsert(pairs(c=None, d="4"))
        assert sorted(table.read().collect()) == [
            ("a", "1"),
            ("b", "2"),
            ("c", None),
            ("d", "4"),
        ]
        assert collect_column(table.read(flag_newest="new"), "new", "key") == [
            False,
            False,
            True,
            True,
        ]
        assert sorted(snapshot_df.collect()) == [("a", "1"), ("b", "1")]

    @pytest.mark.parametrize("write", [Table.replace, Table.append, Table.upsert])
    def test_failed_write_leaves_table_unchanged(
        self, table, pairs, stop_before_commit, write
    ):
        table.replace(pairs(a="1"))
        stop_before_commit("table")
        with pytest.raises(Stop):
            write(table, pairs(b="2"), "batch-1")
        assert table.read().collect() == [("a", "1")]
        write(table, pairs(b="2"), "batch-1")
        assert table.read().collect().count(("b", "2")) == 1

    def test_tagged_write_is_idempotent_across_compaction(self, table, pairs):
        table.append(pairs(a="1"), "batch-1")
        table.compact()
        assert table.append(pairs(a="again"), "batch-1").collect() == [("a", "1")]
        assert table.read().collect() == [("a", "1")]

    def test_repeated_upserts_are_compacted_without_deleting_files(
        self, table, pairs, tmp_path
    ):
        for n in range(8):
            table.upsert(pairs(a=str(n)))
        assert table.read().collect() == [("a", "7")]
        assert len(table.superseded_folders()) == 8
        assert len(list((tmp_path / "table").iterdir())) == 9

    def test_drop_and_create(self, table, pairs):
        table.append(pairs(a="1"))
        table.drop()
        assert not table.exists() and table.read().isEmpty()
        table.create()
        assert (
            table.exists()
            and table.read().isEmpty()
            and table.read().schema == KEY_VALUE_SCHEMA
        )


def test_listing_preserves_special_characters_in_file_names(spark, tmp_path):
    assert files.children(spark, str(tmp_path)) == []
    names = sorted(["1 a, b", "2%20", "_c", "line\nbreak", "é#?[x]"])
    for name in names:
        (tmp_path / name).touch()
    assert files.children(spark, str(tmp_path)) == names
    assert files.children(spark, str(tmp_path), "[0-9]*") == ["1 a, b", "2%20"]
    assert files.children(spark, str(tmp_path / "_c")) == ["_c"]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        scratch.get_checkpoint_dir(spark)
    )
    assert scratch.new_scratch_path(spark, "x") != scratch.new_scratch_path(spark, "x")


def test_work_area_cleans_up_tables_on_error(spark):
    with pytest.raises(Stop), scratch.work_area(spark, "x") as area:
        (data_file,) = area.table(spark.range(3, numPartitions=1)).inputFiles()
        assert files.exists(spark, data_file)
        raise Stop
    assert not files.exists(spark, data_file)


class TestSharedFolder:
    @staticmethod
    def choose(
        master: str, configured_dir: str | None, current_dir: str | None
    ) -> tuple[str, list[str]]:
        """Return a stub session's resolved checkpoint directory and its setCheckpointDir calls."""
        calls = []
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: current_dir,
            setCheckpointDir=calls.append,
        )
        session = SimpleNamespace(
            sparkContext=context, conf={scratch.CHECKPOINT_DIR_KEY: configured_dir}
        )
        return scratch.get_checkpoint_dir(session), calls

    def test_configured_checkpoint_dir_takes_precedence(self):
        shared_dir = "hdfs:///shared/"
        assert self.choose("yarn", shared_dir, "hdfs://name:8020/shared/1") == (
            shared_dir,
            [],
        )
        assert self.choose("yarn", shared_dir, "file:/elsewhere/1") == (
            shared_dir,
            [shared_dir],
        )

    def test_checkpoint_dir_is_optional_only_in_local_mode(self):
        checkpoint_dir, calls = self.choose("local[2]", None, None)
        assert calls == [checkpoint_dir]
        with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_KEY):
            self.choose("yarn", None, None)
