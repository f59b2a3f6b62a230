"""Tests for malformed lines in landing directories. All input lines are synthetic."""

import gzip
import json
from codecs import BOM_UTF8
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import StreamingQueryException

from starsift import schemas, settings
from starsift.plans import collect
from starsift.plans.update import update_from_pages
from starsift.queries.workspace import Workspace
from starsift.sources import pages
from starsift.sources.stages import read_stage
from starsift.sources.table import load_latest
from starsift.streaming import ingest
from starsift.streaming.runtime import StreamRun
from tests.compare import assert_same_rows
from tests.helpers import collect_column, registry


def page(page_id: int, **changes) -> str:
    record = {"review_id": f"id {page_id}", "content": "fine", "score": 5}
    fields = {"app_id": "alder", "lang": "en", "country": "us", "reviews": [record]}
    return json.dumps({"page_id": page_id, **fields, **changes}, ensure_ascii=False)


LINES_BY_FAULT = {
    None: [
        page(1),
        "{}",
        f" \t{page(2)} ",
        page(3, reviews=None, lang=None),
        page(4, reviews=[None, {}, {"content": None}]),
        page(5, unknown={"content": 1}, corrupt=2, items=[3]),
        page(
            6,
            next_token='"}]}\\\N{LINE SEPARATOR}\x85😀',
            fetched_at="2025-01-02T03:04:05",
        ),
    ],
    "not_json": [
        "",
        "null",
        "17",
        "<html>Too many requests</html>",
        page(1)[:-1],
        page(1)[:60],
        f"{page(1)} and more",
        f"{page(1)}{page(2)}",
        f"{page(1)},{page(2)}",
        f"{page(1)},{page(2)}]}}",
        f"[{page(1)}]",
        page(1).replace('"', "'"),
        page(1, unknown=float("nan")),
        "[" * 5000,
    ],
    "wrong_type": [
        page("1"),
        page(1.5),
        page(1, page_no=2**40),
        page(1, app_id=7),
        page(1, lang=["en"]),
        page(1, fetched_at="yesterday"),
        page(1, reviews="unavailable"),
        page(1, reviews={"content": "fine"}),
        page(1, reviews=["fine"]),
        page(1, reviews=[{"score": 5}, {"score": "five"}]),
        page(1, reviews=[{"content": "fine"}, {"content": {"text": "fine"}}]),
        page(1, reviews=[{"review_id": True}]),
    ],
}


def test_each_line_is_validated_independently(spark, tmp_path):
    expected = [
        (line, fault) for fault, lines in LINES_BY_FAULT.items() for line in lines
    ]
    content = "".join(f"{line}\n{page(9)}\r\n" for line, _ in expected)
    (tmp_path / "a.json").write_bytes(
        content.encode() + page(1, lang="é").encode("latin-1")
    )
    expected += [(page(9), None)] * len(expected)
    expected += [(page(1, lang="\N{REPLACEMENT CHARACTER}"), "bad_encoding")]

    validated = pages.screen_folder(spark, str(tmp_path))
    bad_lines = pages.bad_lines(validated).select("line", "fault").collect()
    assert set(bad_lines) == {(line, fault) for line, fault in expected if fault}
    valid_pages = pages.select_valid_pages(validated)
    parsed = (json.loads(line) for line, fault in expected if not fault)
    expected_pages = [
        (fields.get("page_id"), fields.get("next_token")) for fields in parsed
    ]
    assert_same_rows(
        [(row.page_id, row.next_token) for row in valid_pages.collect()], expected_pages
    )
    assert (
        valid_pages._jdf.queryExecution().executedPlan().toString().count("from_json")
        == 1
    )


EXPECTED_BAD_LINES = [
    ("Error on page 2", "not_json", 2),
    ("Error on page 2", "not_json", 2),
    (page(3)[:-1], "not_json", 3),
    (page(4, reviews="unavailable"), "wrong_type", 4),
    ("timeout", "not_json", None),
]


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    lines = [page(1), *(line for line, *_ in EXPECTED_BAD_LINES), page(5)]
    (tmp_path / "landing" / "a.json").write_text("\n".join(lines))
    return tmp_path / "landing"


def assert_quarantined_once(quarantine, landing: Path) -> None:
    assert_same_rows(quarantine.drop("file").collect(), EXPECTED_BAD_LINES)
    assert {Path.from_uri(row.file) for row in quarantine.collect()} == {
        landing / "a.json"
    }


def test_collection_quarantines_bad_lines_and_is_idempotent(
    spark, tmp_path, landing, caplog
):
    raw_dir = str(tmp_path / "raw")
    apps = registry(spark, "Alder")
    for job in (
        collect.collect_reviews,
        collect.collect_reviews,
        collect.append_new_reviews,
    ):
        reports = job(spark, str(landing), raw_dir, apps).reports
        assert collect_column(read_stage(spark, raw_dir, schemas.RAW), "review_id") == [
            "id 1",
            "id 5",
        ]
        assert_quarantined_once(load_latest(spark, f"{raw_dir}-bad-lines"), landing)
        assert reports["lines"].collect() == [(2, 5)]
        assert dict(reports["lost_pages"].collect()) == {2: 2, 3: 1, 4: 1, None: 1}
    assert "5 lines" in caplog.text


def test_all_invalid_input_writes_quarantine_but_no_raw_stage(spark, tmp_path, landing):
    (landing / "a.json").write_text("\n".join(line for line, *_ in EXPECTED_BAD_LINES))
    paths = (str(landing), str(tmp_path / "raw"))
    quarantine_dir = str(tmp_path / "refused")
    collect.collect_reviews(
        spark, *paths, registry(spark, "Alder"), quarantine_dir=quarantine_dir
    )
    assert not (tmp_path / "raw").exists()
    assert_quarantined_once(load_latest(spark, quarantine_dir), landing)


def test_warehouse_update_loads_valid_pages_and_quarantines_bad_lines(
    spark, snapshots, landing
):
    workspace = Workspace(spark, snapshots["awkward"])
    warehouse = workspace.stored_warehouse()
    apps = registry(spark, "Alder")
    models = workspace.sentiment_model(), workspace.table("saved_themes")
    added = update_from_pages(warehouse, str(landing), apps, *models).rows
    assert collect_column(added, "review_id", "review_id") == ["id 1", "id 5"]
    assert_quarantined_once(
        load_latest(spark, f"{warehouse.folder}/bad_lines"), landing
    )


def test_stream_quarantines_bad_lines_exactly_once_across_restart(
    spark, tmp_path, landing, stop_before_commit
):
    run = StreamRun(spark, str(tmp_path / "checkpoint"))
    output = str(tmp_path / "tables")

    def run_stream() -> None:
        ingest.collect_pages(
            run, str(landing), output, registry(spark, "Alder")
        ).awaitTermination()

    stop_before_commit("/current_reviews/")
    with pytest.raises(StreamingQueryException, match="Stop"):
        run_stream()
    (landing / "b.json").write_text(page(6))
    run_stream()
    current = ingest.current_reviews_table(spark, output).read()
    assert collect_column(current, "page_id", "page_id") == [1, 5, 6]
    assert_quarantined_once(ingest.bad_lines_table(spark, output).read(), landing)


def test_stream_detects_bad_lines_without_an_extra_scan(spark, tmp_path, landing):
    run = StreamRun(spark, str(tmp_path / "checkpoint"))
    output = str(tmp_path / "tables")
    query = ingest.collect_pages(run, str(landing), output, registry(spark, "Alder"))
    query.awaitTermination()
    n_lines = len((landing / "a.json").read_text().splitlines())
    assert sum(batch.numInputRows for batch in query.recentProgress) == 2 * n_lines
    assert_quarantined_once(ingest.bad_lines_table(spark, output).read(), landing)


def test_stream_distinguishes_edge_case_pages_from_bad_lines(spark, tmp_path, landing):
    duplicate_reviews = [
        None,
        {},
        {"review_id": "a"},
        {"review_id": "a", "content": "lower down"},
    ]
    valid_lines = [
        *[page(1, reviews=duplicate_reviews)] * 2,
        page(2, reviews=[{"review_id": "", "content": ""}, {"content": "no id"}]),
        page(3, reviews=[]),
        page(4, reviews=None),
        page(5, reviews=duplicate_reviews, lang="fr"),
        page(6, reviews=duplicate_reviews, country=None),
        page(7, app_id=None),
        page(None),
        "{}",
    ]
    # These invalid pages are newer and have parseable records, but must not insert or update reviews.
    bad_lines = [
        page(8, reviews=duplicate_reviews, page_no="x"),
        page(9, lang="fr", page_no="x"),
    ]
    latin1_line = page(10, reviews=duplicate_reviews, next_token="é").encode("latin-1")
    (landing / "a.json").write_bytes(
        "\n".join([*valid_lines, *bad_lines, "", ""]).encode() + latin1_line
    )
    run = StreamRun(spark, str(tmp_path / "checkpoint"))
    output = str(tmp_path / "tables")
    ingest.collect_pages(
        run, str(landing), output, registry(spark, "Alder")
    ).awaitTermination()

    current = ingest.current_reviews_table(spark, output).read()
    actual = current.select("review_id", "review", "page_id").collect()
    assert_same_rows(actual, [("a", None, 1), ("", "", 2)])
    assert_same_rows(
        ingest.bad_lines_table(spark, output).read().drop("file").collect(),
        [
            (bad_lines[0], "wrong_type", 8),
            (bad_lines[1], "wrong_type", 9),
            ("", "not_json", None),
            (latin1_line.decode(errors="replace"), "bad_encoding", 10),
        ],
    )


RECOVERED_PAGE_IDS = [1, 2, 3, 4, 6, *range(100, 12_000)]
CORRUPT_ARCHIVE_FAULTS = [
    ("cut off.json.gz", "unreadable", 5),
    ("no-archive.json.gz", "unreadable", None),
]


@pytest.fixture
def archives(tmp_path) -> Path:
    archive_dir = tmp_path / "archives"
    archive_dir.mkdir()
    gzip_members = BOM_UTF8 + f"{page(1)}\r\n{page(2)}\n".encode(), page(3).encode()
    contents = {
        "sound.json.gz": b"".join(map(gzip.compress, gzip_members)),
        "large.json.gz": gzip.compress(
            "\n".join(map(page, range(100, 12_000))).encode()
        ),
        "cut off.json.gz": gzip.compress(f"{page(4)}\n{page(5)}\n".encode(), 0)[:-40],
        "no-archive.json.gz": page(7).encode(),
        "nothing.json.gz": gzip.compress(b""),
        "plain.json": page(6).encode(),
    }
    for name, content in contents.items():
        (archive_dir / name).write_bytes(content)
    return archive_dir


def faults_by_file(quarantine) -> list[tuple]:
    return sorted(
        (Path(unquote(r.file)).name, r.fault, r.page_id) for r in quarantine.collect()
    )


def test_corrupt_archive_yields_complete_lines_and_a_quarantine_record(
    spark, tmp_path, archives, remote
):
    recovered = collect.read_valid_pages(
        spark, f"{remote}/{archives.name}", str(tmp_path / "refused")
    )
    assert collect_column(recovered.rows, "page_id", "page_id") == RECOVERED_PAGE_IDS
    assert (
        faults_by_file(load_latest(spark, str(tmp_path / "refused")))
        == CORRUPT_ARCHIVE_FAULTS
    )


def test_oversized_line_in_archive_is_flagged_unreadable(spark, tmp_path, configure):
    configure({settings.MAX_RECORD_BYTES: 1000})
    (tmp_path / "a.json.gz").write_bytes(
        gzip.compress(f"{page(1)}\n{'x' * 2**23}".encode())
    )
    validated = pages.screen_folder(spark, str(tmp_path))
    assert collect_column(
        pages.select_valid_pages(validated), "page_id", "page_id"
    ) == [1]
    assert faults_by_file(pages.bad_lines(validated)) == [
        ("a.json.gz", "unreadable", None)
    ]


def test_stream_continues_after_corrupt_archive(spark, tmp_path, archives):
    run = StreamRun(spark, str(tmp_path / "checkpoint"))
    output = str(tmp_path / "tables")
    ingest.collect_pages(
        run, str(archives), output, registry(spark, "Alder")
    ).awaitTermination()
    current = ingest.current_reviews_table(spark, output).read()
    assert collect_column(current, "page_id", "page_id") == RECOVERED_PAGE_IDS
    assert (
        faults_by_file(ingest.bad_lines_table(spark, output).read())
        == CORRUPT_ARCHIVE_FAULTS
    )
