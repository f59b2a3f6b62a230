"""Read tables from a snapshot, a folder that stores each project table as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.sources.stages import read_stage

TABLES = {
    "bank_apps": schemas.REGISTRY,
    "review_pages": schemas.PAGES,
    "review_files": schemas.FILES,
    "raw_reviews": schemas.RAW,
    "review_logits": schemas.LOGITS,
    "scored_reviews": schemas.SCORED,
    "themed_reviews": schemas.THEMED,
    "stored_banks": schemas.BANKS,
    "stored_reviews": schemas.FACTS,
    "fact_changes": schemas.FACT_CHANGES,
    "lexicon": schemas.LEXICON,
    "sentiment_weights": schemas.TOKEN_WEIGHTS,
    "saved_themes": schemas.THEME_MODEL,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stage(spark, table_path(data_dir, name), TABLES[name])
