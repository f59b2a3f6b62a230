"""End-to-end tests that run CLI commands in the order a user would."""

import json
from hashlib import sha256

import pytest

from starsift import cli, schemas
from starsift.queries.workspace import Workspace
from starsift.sources.stages import read_stage, write_stage
from starsift.sources.warehouse import Warehouse


@pytest.fixture
def run(spark, snapshots, tmp_path, capsys):
    """Return a CLI runner that fills in required options with consistent default paths."""
    workspace = Workspace(spark, snapshots["awkward"])
    paths = {
        "pages": workspace.landed_pages(),
        "snapshot": snapshots["awkward"],
        "registry": workspace.table_path("bank_apps"),
        "lexicon": workspace.table_path("lexicon"),
        "sentiment-model": workspace.table_path("sentiment_weights"),
        "logits": workspace.output("logits.parquet"),
    }
    write_stage(workspace.table("review_logits"), paths["logits"], schemas.LOGITS)

    def run_command(name: str, *args: str) -> str:
        paths["checkpoint"] = str(tmp_path / "checkpoints" / name)
        paths["output"] = str(tmp_path / "output" / name)
        required = [
            o for o in cli._COMMANDS[name][1] if "default" not in cli._OPTIONS[o]
        ]
        defaults = [
            f"--{o}={paths.get(o, tmp_path / o)}"
            for o in required
            if f"--{o}" not in args
        ]
        cli.main([name, *defaults, *args])
        return capsys.readouterr().out

    return run_command


def test_imports_and_loads_external_csv_files(spark, run, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.csv").write_text(
        "review,bank\nfine,Alder\nlost,Nowhere\nslow,Birch\n"
    )
    (tmp_path / "files" / "b.csv").write_text(
        "date,review\r\n2024-05-06 07:08,late\r\n"
    )
    assert "no_bank" in run("audit-files")
    run("import")
    raw = read_stage(spark, str(tmp_path / "raw"), schemas.RAW)
    assert sorted(raw.select("ingest_seq", "review", "review_date").collect()) == [
        (1, "fine", None),
        (2, "lost", None),
        (3, "slow", None),
        (4, "late", "2024-05-06"),
    ]
    run("reset")
    assert "b.csv" in run("load-files")
    facts = Warehouse(spark, str(tmp_path / "warehouse")).reviews.read()
    digest = sha256((tmp_path / "files" / "a.csv").read_bytes()).hexdigest()
    assert sorted(
        facts.select("review_id", "sentiment_label", "identified_theme").collect()
    ) == [
        (f"review_{digest}_0", "NEUTRAL", "Other"),
        (f"review_{digest}_2", "NEUTRAL", "Other"),
    ]

    scored_csv = "bank,review,review_id,sentiment_score,sentiment_label\nAlder,slow app,r1,0.9,NEGATIVE"
    (tmp_path / "files" / "c.csv").write_text(scored_csv)
    assert "missing_columns" in run("import-scored")
    assert "slow app" in run("analyze-bank", "--bank", "Alder")
    assert "slow app" in run("analyze-files")


def test_missing_input_exits_with_error_message(run, capsys):
    with pytest.raises(SystemExit):
        run("clean")
    assert "Input not found" in capsys.readouterr().err
