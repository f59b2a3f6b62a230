"""A Parquet table with atomic commits.

Overwriting Parquet in place loses rows if the job fails midway. Here each change is a regular Spark
write to a new numbered subfolder, and becomes visible only once that folder has a commit marker.
Write cost scales with the size of the change, not of the table. Assumes a single writer at a time.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.types import StructType

from starsift.functions.expressions import fingerprint
from starsift.operators.joins import prefiltered_anti_join
from starsift.operators.ordering import last_per_key
from starsift.sources import files

_KINDS = REPLACE, COMPACT, APPEND, UPSERT, DROP = (
    "replace compact append upsert drop".split()
)
FULL_VERSIONS = (REPLACE, COMPACT)

_CHANGE_DIR_PATTERN = re.compile(rf"\d{{8}}-({'|'.join(_KINDS)})")
_UPSERTS_BETWEEN_CHECKS = 8


class Change(NamedTuple):
    """A table change, stored in a subfolder named like 00000003-append-TAG."""

    folder: str
    name: str
    number: str
    kind: str
    tag: str | None = None


def _changes(spark: SparkSession, path: str) -> list[Change]:
    """List all changes, including uncommitted ones, oldest first."""
    names = filter(_CHANGE_DIR_PATTERN.match, files.children(spark, path, "[0-9]*"))
    return [Change(f"{path}/{name}", name, *name.split("-", 2)) for name in names]


def _current(spark: SparkSession, path: str) -> list[Change]:
    """List the committed changes since the table was last rewritten or dropped, oldest first."""
    active_changes = []
    for change in reversed(_changes(spark, path)):
        if files.is_finished(spark, change.folder):
            if change.kind != DROP:
                active_changes.append(change)
            if change.kind in (*FULL_VERSIONS, DROP):
                break
    return active_changes[::-1]


class Table:
    """A versioned, fixed-schema table in one folder. `key` lists the non-null upsert key columns.

    Tagged writes are idempotent: writing with an already committed tag is a no-op, so streaming
    micro-batches can be replayed safely. Every write returns its rows as read back from storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = list(key)

    def exists(self) -> bool:
        return bool(self._current())

    def read(self, flag_newest: str | None = None) -> DataFrame:
        """Read the current snapshot. Later changes do not affect the returned DataFrame.

        `flag_newest` names an extra boolean column that flags rows written by the latest commit.
        After a compaction, all rows are flagged.
        """
        active_changes = self._current()
        if not active_changes:
            return self._no_rows().withColumns(
                {flag_newest: lit(False)} if flag_newest else {}
            )

        def scan_changes(*kinds: str) -> DataFrame:
            folders = [
                change.folder for change in active_changes if change.kind in kinds
            ]
            if not folders:
                return self._no_rows().withColumn("_change", lit(""))
            relative_path = substring_index("_metadata.file_path", "/", -2)
            return self._scan(folders).withColumn(
                "_change", substring_index(relative_path, "-", 1)
            )

        df = scan_changes(*FULL_VERSIONS, APPEND)
        if n_upserts := sum(change.kind == UPSERT for change in active_changes):
            upserts_df = scan_changes(UPSERT)
            latest_df = (
                last_per_key(upserts_df, self._key, ["_change"])
                if n_upserts > 1
                else upserts_df
            )
            df = latest_df.unionByName(prefiltered_anti_join(df, upserts_df, self._key))
        if flag_newest:
            df = df.withColumn(flag_newest, col("_change") == active_changes[-1].number)
        return df.drop("_change")

    def version(self) -> int:
        """Return the version, which increases with each write, or 0 if the table does not exist."""
        return max((int(change.number) for change in self._current()), default=0)

    def generation(self) -> int:
        """Return the version of the last drop or replace (which may remove keys), or 0 if none."""
        resets = (c for c in reversed(self._changes()) if c.kind in (REPLACE, DROP))
        committed_resets = (
            c for c in resets if files.is_finished(self._spark, c.folder)
        )
        return next((int(change.number) for change in committed_resets), 0)

    def n_parts(self) -> int:
        """Return the number of folders that a read must scan."""
        return len(self._current())

    def has_tag(self, tag: str) -> bool:
        """Return whether the tag is committed, so a repeat write would not evaluate its input."""
        tagged_changes = (change for change in self._changes() if change.tag == tag)
        return any(
            files.is_finished(self._spark, change.folder) for change in tagged_changes
        )

    def written_since(self, version: int = 0) -> DataFrame:
        """Return the rows written after `version`, including those since replaced by an upsert."""
        newer_changes = (c for c in self._current() if int(c.number) > version)
        return self._scan([change.folder for change in newer_changes])

    def create(self) -> None:
        """Create an empty table, replacing any existing data."""
        self.replace(self._no_rows())

    def drop(self) -> None:
        """Drop the table if it exists."""
        if self.exists():
            self._commit(self._next_folder(self._changes(), DROP, None))

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        return self._write(df, REPLACE, tag)

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append rows. In a keyed table, their keys must not already exist."""
        return self._write(df, APPEND, tag)

    def upsert(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Upsert rows, one per key. Periodically compact if upserts reach half the table's size."""
        written_df = self._write(df, UPSERT, tag)
        active_changes = self._current()
        n_upserts = sum(change.kind == UPSERT for change in active_changes)
        if n_upserts % _UPSERTS_BETWEEN_CHECKS == 0 and self._is_mostly_upserts(
            active_changes
        ):
            self.compact()
        return written_df

    def compact(self) -> None:
        """Rewrite the table into one folder, committing only if the written rows match."""
        self._write(self.read(), COMPACT, None, verify=True)

    def superseded_folders(self) -> list[str]:
        """List folders that the table no longer reads. Cleanup is left to the table's owner."""
        active_changes = self._current()
        oldest_active_version = active_changes[0].number if active_changes else ""
        changes = self._changes()
        return [
            change.folder for change in changes if change.number < oldest_active_version
        ]

    def _write(
        self, df: DataFrame, kind: str, tag: str | None, verify=False
    ) -> DataFrame:
        changes = self._changes()
        for change in changes:
            if (
                tag
                and change.tag == tag
                and files.is_finished(self._spark, change.folder)
            ):
                return self._scan([change.folder])
        folder = self._next_folder(changes, kind, tag)
        df = df.select(*self._schema.names).to(self._schema)
        self._store(df, folder, kind)
        written_df = self._scan([folder])
        if (
            verify
            and written_df.agg(fingerprint()).first() != df.agg(fingerprint()).first()
        ):
            raise OSError(
                f"{folder} does not read back as it was written, and stays unused"
            )
        self._commit(folder)
        return written_df

    def _store(self, df: DataFrame, folder: str, kind: str) -> None:
        df.write.parquet(folder)

    def _commit(self, folder: str) -> None:
        files.mark_finished(self._spark, folder)

    def _next_folder(self, changes: list[Change], kind: str, tag: str | None) -> str:
        next_version = int(changes[-1].number) + 1 if changes else 1
        return f"{self._path}/{next_version:08d}-{kind}" + (f"-{tag}" if tag else "")

    def _changes(self) -> list[Change]:
        return _changes(self._spark, self._path)

    def _current(self) -> list[Change]:
        return _current(self._spark, self._path)

    def _is_mostly_upserts(self, active_changes: list[Change]) -> bool:
        upserts = [change for change in active_changes if change.kind == UPSERT]
        return bool(upserts) and 2 * self._bytes(upserts) >= self._bytes(active_changes)

    def _bytes(self, changes: list[Change]) -> int:
        return sum(files.size(self._spark, change.folder) for change in changes)

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(*folders) if folders else self._no_rows()

    def _no_rows(self) -> DataFrame:
        return self._spark.createDataFrame([], self._schema).limit(0)


def save_version(df: DataFrame, folder: str) -> DataFrame:
    """Save a model or fault report as the folder's latest version, retaining earlier versions."""
    return Table(df.sparkSession, folder, df.schema).replace(df)


def load_latest(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Load the latest version saved in a folder, falling back to plain Parquet at the path."""
    version_folders = [
        change.folder for change in _current(spark, files.require_path(spark, path))
    ]
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*(version_folders or [path]))
