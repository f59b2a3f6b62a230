"""Tests for raw input files: byte-exact reads, strict decoding and per-file audit status.

All files are synthetic, and many are deliberately corrupted.
"""

import csv
import gzip
import io
import random
import zlib
from codecs import BOM_UTF8
from hashlib import sha256
from pathlib import Path

import pytest

from starsift import settings
from starsift.plans import collect
from starsift.plans import warehouse as jobs
from starsift.queries.workspace import Workspace
from starsift.sources import raw_files, review_files
from tests.compare import assert_same_rows
from tests.helpers import group_rows

SMALL_BLOCK_CONF = {
    settings.FILE_BLOCK_BYTES: 100,
    "spark.sql.files.maxPartitionBytes": 5000,
    "spark.sql.files.openCostInBytes": 1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


@pytest.fixture(params=[{}, SMALL_BLOCK_CONF], ids=["whole", "in pieces"])
def any_size(request, configure):
    configure(request.param)


def write_files(folder: Path, contents: dict[str, bytes]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    return str(folder)


def truncate_to_half(content: bytes) -> bytes:
    return content[: len(content) // 2]


def test_blocks_reassemble_to_original_bytes(spark, tmp_path, remote, any_size):
    rng = random.Random(1)
    bodies = [
        b"\n",
        b"\r",
        b"x",
        b"\n" * 300,
        BOM_UTF8 * 2,
        rng.randbytes(12_000),
        b"y" * 11_000,
    ]
    variants = [
        bom + body + eol
        for body in bodies
        for bom in (b"", BOM_UTF8)
        for eol in (b"", b"\n")
    ]
    plain = {f"{n} é#%20.txt": content for n, content in enumerate(variants)}
    gzipped = {f"{name}.gz": gzip.compress(content) for name, content in plain.items()}
    gzipped["members.gz"] = gzip.compress(b"one\ntw") + gzip.compress(b"o") + bytes(20)
    gzipped["nothing.gz"] = gzip.compress(b"")
    write_files(tmp_path, plain | gzipped)
    expected = plain | {
        name: gzip.decompress(content) for name, content in gzipped.items()
    }

    blocks = raw_files.read_blocks(spark, remote)
    by_file = group_rows(blocks.orderBy("block").collect(), "file_name")
    assert {
        name: b"".join(row.content for row in rows) for name, rows in by_file.items()
    } == expected
    assert all(
        row.content.endswith(b"\n") for rows in by_file.values() for row in rows[:-1]
    )
    hashes = {
        by_file[name][0].file_id: sha256(body).hexdigest()
        for name, body in expected.items()
    }
    assert dict(raw_files.compute_file_digests(blocks).collect()) == hashes


def test_splits_highly_compressed_files_and_rejects_oversized_lines(
    spark, tmp_path, configure
):
    configure({settings.MAX_RECORD_BYTES: 100_000})
    oversized = b"a\n" + bytes(5_000_000) + b"\nb\n"
    contents = {"lines.gz": b"the same line\n" * 1_000_000, "endless.gz": oversized}
    gzipped = {name: gzip.compress(content) for name, content in contents.items()}
    blocks = raw_files.read_blocks(
        spark, write_files(tmp_path, {**gzipped, "endless": oversized})
    )
    sizes = blocks.selectExpr("file_name", "length(content) AS n", "fault").collect()
    assert {row.file_name for row in sizes if row.fault} == {"endless", "endless.gz"}
    assert (
        sum(row.n for row in sizes) == 14_000_000
        and max(row.n for row in sizes) < 2**20 + 14
    )


def reference_file_result(
    name: str, raw_bytes: bytes
) -> tuple[str, int | None, bytes | None]:
    """Return a file's status, record count and content (if loadable) using the standard library."""
    try:
        content = (
            gzip.decompress(raw_bytes or b"?") if name.endswith(".gz") else raw_bytes
        )
        text = content.decode("utf-8-sig")
    except (OSError, EOFError, zlib.error):
        return "unreadable", None, None
    except UnicodeDecodeError:
        return "bad_encoding", None, None
    if text.count('"') % 2:
        return "open_quote", None, None
    header, *records = list(
        filter(None, csv.reader(io.StringIO(text, newline="")))
    ) or [None]
    if not header or any(len(record) > len(header) for record in records):
        return "long_record" if header else "empty", None, None
    if set(header).isdisjoint(["bank", "bank_name", "source_bank"]):
        return "no_bank", len(records), None
    return "ok", len(records), content


def damaged_files() -> dict[str, bytes]:
    valid = (
        "bank,review\n" + "".join(f"Alder,café {n * n}\n" for n in range(400))
    ).encode()
    gzipped = gzip.compress(valid)
    return {
        "100.csv": valid,
        "99.csv.gz": gzipped,
        "again.CSV": valid,
        "marked.csv": BOM_UTF8 + valid,
        "same size.csv": valid.replace(b"144", b"441"),
        "cut.csv.gz": truncate_to_half(gzipped),
        "no trailer.csv.gz": gzipped[:-1],
        "wrong sum.csv.gz": gzipped[:-8] + bytes(4) + gzipped[-4:],
        "junk after.csv.gz": gzipped + b"junk",
        "not packed.csv.gz": valid,
        "cut latin.csv.gz": truncate_to_half(
            gzip.compress(valid.decode().encode("latin-1"))
        ),
        "zero.csv.gz": b"",
        "late latin.csv": valid + 'Alder,"café'.encode("latin-1"),
        "surrogate.csv": b"bank\n\xed\xa0\x80",
        "overlong.csv": b"bank\n\xc0\xaf",
        "half a letter.csv": b"bank\ncaf\xc3",
        "wide.csv": valid.decode().encode("utf-16"),
        "replacement.csv": "bank\n\N{REPLACEMENT CHARACTER}".encode(),
        "zero.csv": b"",
        "only a mark.csv": BOM_UTF8,
        "only line ends.csv": b"\r\n" * 500,
        "nothing inside.csv.gz": gzip.compress(b""),
    }


def test_audit_statuses_match_stdlib_reference(spark, table_rows, tmp_path, any_size):
    contents = {}
    for file in sorted(table_rows("review_files", "awkward")):
        body = file.body.encode()
        is_gzipped = file.file_id % 3 == 0
        name = f"{file.file_id}.csv" + ".gz" * is_gzipped
        contents[name] = gzip.compress(body) if is_gzipped else body
    contents |= sorted(damaged_files().items(), key=lambda file: file[0] != "99.csv.gz")
    expected, originals = [], {}
    for name, raw_bytes in contents.items():
        status, n_records, content = reference_file_result(name, raw_bytes)
        original = originals.setdefault(content, name) if content else name
        expected.append(
            (name, status, n_records, None if original == name else original)
        )

    folder = write_files(tmp_path / "files", contents)
    result = collect.audit_files(spark, folder, str(tmp_path / "verdicts"))
    audit_rows = spark.read.parquet(str(tmp_path / "verdicts")).collect()
    assert_same_rows([row[1:] for row in audit_rows], expected)
    assert all(
        Path.from_uri(row.path) == Path(folder, row.file_name) for row in audit_rows
    )
    for status, n_files, n_records, _ in result.reports["statuses"].collect():
        record_counts = [row[2] or 0 for row in expected if row[1] == status]
        assert (n_files, n_records or 0) == (len(record_counts), sum(record_counts))


def test_audit_reports_unloadable_entries_without_skipping_valid_files(spark, tmp_path):
    names = ["a.csv", "_b.csv", "c.txt", "spoilt.csv", "_SUCCESS"]
    folder = write_files(tmp_path / "files", dict.fromkeys(names, b"bank\nAlder"))
    for subfolder in ("day=1", "d.csv"):
        write_files(tmp_path / "files" / subfolder, {"a.csv": b"bank\nBirch\nCedar"})
    # A stale checksum makes the read fail at the file system level.
    Path(folder, ".spoilt.csv.crc").write_bytes(b"crc\0\0\0\2\0" + bytes(4))
    rows = collect.audit_files(spark, folder, str(tmp_path / "verdicts")).rows.collect()
    assert sorted(row[1:4] for row in rows) == [
        ("_b.csv", "hidden_name", None),
        ("a.csv", "ok", 1),
        ("c.txt", "not_csv", None),
        ("d.csv", "subfolder", None),
        ("day=1", "subfolder", None),
        ("spoilt.csv", "unreadable", None),
    ]


def test_audit_returns_no_rows_for_empty_folder_and_raises_for_missing_folder(
    spark, tmp_path
):
    output = str(tmp_path / "verdicts")
    assert collect.audit_files(
        spark, write_files(tmp_path / "files", {}), output
    ).rows.isEmpty()
    with pytest.raises(FileNotFoundError, match="absent"):
        collect.audit_files(spark, str(tmp_path / "absent"), output)


def test_load_quarantines_invalid_files_and_ingests_valid_files(
    spark, snapshots, tmp_path, remote
):
    large = BOM_UTF8 + b"bank,review\r\n" + f"Alder,{'café ' * 100}\r\n".encode() * 2500
    valid = {"large.csv": large, "small.csv": b"bank\nBirch"}
    invalid = {
        "cut.csv.gz": truncate_to_half(gzip.compress(large)),
        "latin.csv": large + "Alder,café".encode("latin-1"),
        "void.csv": b"",
    }
    write_files(
        tmp_path, {**valid, **invalid, "packed copy.csv.gz": gzip.compress(large)}
    )
    workspace = Workspace(spark, snapshots["awkward"])
    parsed = review_files.parse_folder(spark, remote)
    loaded = jobs.load_files(
        workspace.stored_warehouse(), parsed, workspace.output("refused")
    )

    rejected = dict(
        loaded.reports["rejected_files"].select("file_name", "fault").collect()
    )
    assert rejected == dict(zip(invalid, ["unreadable", "bad_encoding", "empty"]))
    sizes = zip(valid.values(), [2500, 1])
    ids = {
        f"review_{sha256(body).hexdigest()}_{row}"
        for body, n in sizes
        for row in range(n)
    }
    assert {row.review_id for row in loaded.rows.collect()} == ids
    assert loaded.reports["load_counts"].first().n_duplicate == 2500
    plan = (
        review_files.typed_reviews(parsed)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "MapInArrow" not in plan
