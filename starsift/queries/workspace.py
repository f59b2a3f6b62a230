"""Input tables and output paths for a single query."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starsift.models.sentiment import TokenWeightModel
from starsift.operators.lexicon import Lexicon
from starsift.operators.tagging import ThemeMatcher
from starsift.plans.result import JobResult
from starsift.scratch import new_scratch_path
from starsift.sources import snapshot
from starsift.sources.pages import append_pages
from starsift.sources.review_files import parse_bodies
from starsift.sources.stages import spread
from starsift.sources.warehouse import Warehouse


class Workspace:
    """A read-only input snapshot paired with a new scratch directory for output."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    def table(self, name: str) -> DataFrame:
        return snapshot.read_table(self._spark, self._data_dir, name)

    def table_path(self, name: str) -> str:
        return snapshot.table_path(self._data_dir, name)

    def corpus(self) -> DataFrame:
        """Return the scored reviews, partitioned across cores for text processing."""
        return spread(self.table("scored_reviews"))

    def files(self) -> DataFrame:
        """Parse the input CSV files."""
        return parse_bodies(spread(self.table("review_files")))

    def lexicon(self) -> Lexicon:
        return Lexicon(self.table("lexicon"))

    def sentiment_model(self) -> TokenWeightModel:
        return TokenWeightModel(self.table("sentiment_weights"))

    def matcher(self) -> ThemeMatcher:
        return ThemeMatcher(self.table("saved_themes"))

    def output(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def landed_pages(self) -> str:
        """Write the snapshot's pages to a landing directory as JSON and return its path."""
        append_pages(self.table("review_pages"), self.output("pages"))
        return self.output("pages")

    def empty_warehouse(self) -> Warehouse:
        return Warehouse(self._spark, self.output("warehouse"))

    def stored_warehouse(self) -> Warehouse:
        """Create a working copy of the snapshot's star schema."""
        warehouse = self.empty_warehouse()
        warehouse.banks.replace(self.table("stored_banks"))
        warehouse.reviews.replace(self.table("stored_reviews"))
        return warehouse

    def report(self, result: JobResult) -> JobResult:
        """Write a job's reports."""
        return result.save_reports(self.output("reports"))

    @cached_property
    def _folder(self) -> str:
        return new_scratch_path(self._spark, "starsift")
