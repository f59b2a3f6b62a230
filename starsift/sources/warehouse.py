"""Star schema with a bank dimension, a review fact table and a quarantine for rejected rows."""

from pyspark.sql import SparkSession

from starsift import schemas
from starsift.sources.catalog_table import CatalogTable


class Warehouse:
    """The three warehouse tables in one directory. The fact table is bucketed by review ID."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.banks = CatalogTable(spark, f"{folder}/banks", schemas.BANKS, ["bank_id"])
        self.reviews = CatalogTable(
            spark, f"{folder}/reviews", schemas.FACTS, ["review_id"], bucketed=True
        )
        self.quarantine = CatalogTable(
            spark, f"{folder}/quarantine", schemas.QUARANTINE
        )

    @classmethod
    def existing(cls, spark: SparkSession, folder: str) -> "Warehouse":
        """Open an existing warehouse. Raise if missing, so a wrong path is not read as empty."""
        warehouse = cls(spark, folder)
        if not (warehouse.banks.exists() and warehouse.reviews.exists()):
            raise FileNotFoundError(
                f"No warehouse at {folder}; reset or refresh it first"
            )
        return warehouse

    def attach(self, database: str | None = None) -> None:
        """Register the SQL views `banks`, `reviews` and `quarantine` without reading any rows.

        The views are temporary, or persistent in `database` if given. They reflect every write
        made through the same catalog. After an external write they return stale data until the
        warehouse is attached again.
        """
        prefix = f"VIEW {database}." if database else "TEMPORARY VIEW "
        if database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        tables = {
            "banks": self.banks,
            "reviews": self.reviews,
            "quarantine": self.quarantine,
        }
        for name, table in tables.items():
            self.spark.sql(
                f"CREATE OR REPLACE {prefix}{name} AS SELECT * FROM {table.view()}"
            )
