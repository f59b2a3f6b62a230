"""A table registered in the Spark catalog to support SQL access and bucketed joins.

Each change directory is a partition of an external Parquet table. The directories are the source
of truth, so the catalog need not outlive the session: entries are recreated on demand without
scanning any rows. With a metastore, entries persist and are visible to every tool that shares it.
"""

import uuid
from collections.abc import Iterable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starsift import settings
from starsift.sources import files
from starsift.sources.table import FULL_VERSIONS, UPSERT, Change, Table

_BUCKETS = "_BUCKETS"
_BUCKET_GROWTH = 4


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogTable(Table):
    """A catalog-registered table, optionally bucketed by key.

    With `bucketed`, all rows and changes for a key share a bucket ID. Reading the current rows then
    needs no shuffle, regardless of upsert size, and neither does joining them by key to a batch
    that has been repartitioned into `n_buckets` partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        bucketed: bool = False,
    ):
        super().__init__(spark, files.qualify_path(spark, path), schema, key)
        self._bucketed = bucketed
        database = spark.conf.get(settings.CATALOG_DATABASE, "default")
        self._view = (
            f"{database}.starsift_{sha256(self._path.encode()).hexdigest()[:24]}"
        )

    def read(self, flag_newest: str | None = None) -> DataFrame:
        current_changes = self._current()
        if not self._buckets_of(current_changes):
            return super().read(flag_newest)
        df = self._spark.sql(self._current_rows(current_changes))
        if flag_newest:
            df = df.withColumn(flag_newest, col("_change") == current_changes[-1].name)
        return df.drop("_change")

    def n_buckets(self) -> int | None:
        """Return the bucket count, or None if the table is not bucketed."""
        changes = reversed(self._changes())
        return self._buckets_of(
            c for c in changes if files.is_finished(self._spark, c.folder)
        )

    def view(self) -> str:
        """Register a view of the current rows and return its name. Later writes refresh it."""
        null_columns = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self._schema
        )
        query = f"SELECT {', '.join(null_columns)} LIMIT 0"
        if current_changes := self._current():
            query = f"SELECT {', '.join(self._schema.names)} FROM ({self._current_rows(current_changes)})"
        ddl_command = (
            "ALTER" if self._spark.catalog.tableExists(self._view) else "CREATE"
        )
        self._spark.sql(f"{ddl_command} VIEW {self._view} AS {query}")
        return self._view

    def tidy(self) -> None:
        """Compact the table if it consists mostly of upserts or exceeds its bucket capacity."""
        current_changes = self._current()
        max_bucket_bytes = _BUCKET_GROWTH * self._bucket_bytes()
        capacity = max_bucket_bytes * (self._buckets_of(current_changes) or 0)
        if (
            self._bucketed and self._bytes(current_changes) > capacity
        ) or self._is_mostly_upserts(current_changes):
            self.compact()

    def _bucket_bytes(self) -> int:
        return settings.limit(self._spark, settings.BUCKET_BYTES)

    def _buckets_of(self, changes: Iterable[Change]) -> int | None:
        """Read the first change's bucket count, if any. All current changes share this count."""
        marker_path = next((f"{change.folder}/{_BUCKETS}" for change in changes), None)
        has_marker = marker_path and files.exists(self._spark, marker_path)
        return int(files.read_bytes(self._spark, marker_path)) if has_marker else None

    def _buckets_for(self, kind: str) -> int | None:
        """Choose the bucket count for a write.

        Incremental changes reuse the table's count. A new full version gets at least one bucket
        per shuffle partition, capped at Spark's maximum.
        """
        if kind not in FULL_VERSIONS and (
            (n_buckets := self.n_buckets()) or self.exists()
        ):
            return n_buckets
        buckets_by_size = self._bytes(self._current()) // self._bucket_bytes()
        max_buckets = int(
            self._spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        return min(
            max(buckets_by_size, settings.shuffle_partitions(self._spark)), max_buckets
        )

    def _store(self, df: DataFrame, folder: str, kind: str) -> None:
        if not (n_buckets := self._bucketed and self._buckets_for(kind)):
            return super()._store(df, folder, kind)
        # Bucketed writes require a named table. It is external, so dropping it keeps the files.
        staging_table = f"{self._view}_{uuid.uuid4().hex}"
        writer = df.repartition(n_buckets, *self._key).write.bucketBy(
            n_buckets, self._key
        )
        writer.sortBy(self._key).saveAsTable(staging_table, "parquet", path=folder)
        self._spark.sql(f"DROP TABLE {staging_table}")
        files.write_bytes(self._spark, f"{folder}/{_BUCKETS}", str(n_buckets).encode())

    def _commit(self, folder: str) -> None:
        super()._commit(folder)
        if self._spark.catalog.tableExists(self._view):
            self.view()

    def _current_rows(self, current_changes: list[Change]) -> str:
        """Build a query for rows not superseded by a later upsert, including their `_change`."""
        table = self._register(current_changes)

        def build_select_sql(changes: list[Change]) -> str:
            names = ", ".join(_quote_sql_string(change.name) for change in changes)
            return f"SELECT * FROM {table} WHERE _change IN ({names})"

        if not (
            upserts := [change for change in current_changes if change.kind == UPSERT]
        ):
            return build_select_sql(current_changes)
        join_condition = " AND ".join(
            f"older.{name} = newer.{name}" for name in self._key
        )
        return f"""
            SELECT * FROM ({build_select_sql(current_changes)}) older LEFT ANTI JOIN ({build_select_sql(upserts)}) newer
            ON {join_condition} AND older._change < newer._change"""

    def _register(self, current_changes: list[Change]) -> str:
        """Register the changes as partitions of an external table and return the table name."""
        n_buckets = self._buckets_of(current_changes)
        key_columns = ", ".join(self._key)
        table = f"{self._view}_changes_{n_buckets or 0}"
        bucket_clause = f"CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {n_buckets} BUCKETS"
        self._spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table} ({self._schema.toDDL()}, _change STRING)
            USING parquet PARTITIONED BY (_change) {bucket_clause if n_buckets else ""}
            LOCATION {_quote_sql_string(self._path)}""")
        partition_specs = (
            f"PARTITION (_change = {_quote_sql_string(change.name)}) LOCATION {_quote_sql_string(change.folder)}"
            for change in current_changes
        )
        self._spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
        return table
