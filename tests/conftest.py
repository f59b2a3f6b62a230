"""Shared pytest fixtures, including the local Spark session and test snapshots."""

import os
import uuid
from functools import cache

import pytest

from starsift import settings
from starsift.queries.catalog import QUERIES
from starsift.session import session_builder
from starsift.sources import files
from starsift.sources.snapshot import read_table
from tests import awkward
from tests.helpers import Stop

TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = session_builder("starsift-tests").master(f"local[*,{TASK_ATTEMPTS}]")
    options = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    options["spark.sql.warehouse.dir"] = str(tmp_path_factory.mktemp("catalog"))
    session = builder.config(map=options).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark configuration for the duration of one test."""
    original_conf = {}

    def set_options(options: dict) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_options
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def beyond_limits(configure):
    """Force large-table code paths on small data: no broadcast, no inlining, and skew handling."""
    configure(
        {
            settings.MAX_BROADCAST_BYTES: 0,
            settings.MAX_INLINE_ENTRIES: 0,
            settings.HOT_KEY_ROWS: 4,
            settings.FILE_BLOCK_BYTES: 40,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.optimizer.windowGroupLimitThreshold": 1,
        }
    )


@pytest.fixture(scope="session")
def snapshots(tmp_path_factory) -> dict[str, str]:
    """Return the snapshot directories for sample data, generated edge cases and empty tables."""
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "awkward": awkward.write_snapshot(
            tmp_path_factory.mktemp("awkward"), awkward.tables()
        ),
        "empty": awkward.write_snapshot(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session")
def rows_of(spark, snapshots):
    """Return a function that collects a query's result on a snapshot, cached across tests."""
    return cache(
        lambda query, snapshot: QUERIES[query](spark, snapshots[snapshot]).collect()
    )


@pytest.fixture(scope="session")
def table_rows(spark, snapshots):
    """Return a function that collects a snapshot table's rows, cached across tests."""
    return cache(
        lambda table, snapshot: read_table(spark, snapshots[snapshot], table).collect()
    )


@pytest.fixture
def checkpointed(spark, monkeypatch) -> list:
    """Record every DataFrame checkpointed during the test."""
    checkpointed_dfs = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(df.select("*"))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return checkpointed_dfs


@pytest.fixture
def remote(spark, tmp_path) -> str:
    """Return a ViewFs URI for `tmp_path` that only Spark's own readers can open."""
    host = f"test-{uuid.uuid4().hex}"
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{host}.link./data", tmp_path.as_uri())
    return f"viewfs://{host}/data"


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Fail the next commit to a path containing the given substring, after its data is written."""
    original_commit = files.mark_finished
    fail_patterns = []

    def commit_or_fail(session, folder: str) -> None:
        if fail_patterns and fail_patterns[0] in folder:
            fail_patterns.clear()
            raise Stop(folder)
        original_commit(session, folder)

    monkeypatch.setattr(files, "mark_finished", commit_or_fail)
    return fail_patterns.append
