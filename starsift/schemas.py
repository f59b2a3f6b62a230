"""Schema definitions for the stages, tables and models that jobs read."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
STORED_SCORE_TYPE = DecimalType(5, 4)


def record(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `base_fields` followed by `columns` as nullable fields."""
    return StructType(
        [*base_fields, *(StructField(*column) for column in columns.items())]
    )


REGISTRY = record(bank=STRING, app_id=STRING, app_name=STRING, registry_pos=LONG)
PAGES = record(
    page_id=LONG,
    crawl_id=LONG,
    app_id=STRING,
    lang=STRING,
    country=STRING,
    page_no=INT,
    fetched_at=TIMESTAMP,
    next_token=STRING,
    reviews=ArrayType(
        record(review_id=STRING, content=STRING, score=INT, posted_at=TIMESTAMP)
    ),
)
FILES = record(file_id=LONG, file_name=STRING, body=STRING)
LOGITS = record(
    request_id=LONG, review_id=STRING, scored_at=TIMESTAMP, logits=ArrayType(DOUBLE)
)

# In every stage, ingest_seq is unique and reflects ingestion order.
_REVIEW = record(ingest_seq=LONG, review_id=STRING, review=STRING, rating=INT)
_SENTIMENT = record(sentiment_label=STRING, sentiment_score=DOUBLE)
RAW = record(*_REVIEW, review_date=STRING, bank=STRING, source=STRING)
CLEANED = record(*_REVIEW, review_date=DATE, bank=STRING, source=STRING)
SCORED = record(*CLEANED, *_SENTIMENT)
THEMED = record(
    *(field for field in SCORED if field.name != "source"), identified_theme=STRING
)

BANKS = record(bank_id=LONG, bank_name=STRING, app_name=STRING, created_at=TIMESTAMP)
FACTS = record(
    review_id=STRING,
    bank_id=LONG,
    review_text=STRING,
    rating=INT,
    review_date=DATE,
    sentiment_label=STRING,
    sentiment_score=STORED_SCORE_TYPE,
    identified_theme=STRING,
    source=STRING,
    created_at=TIMESTAMP,
)
FACT_CHANGES = record(*record(change_seq=LONG), *FACTS)

# file_id and row_index are only populated for rows that came from input CSV files.
QUARANTINE = record(
    *THEMED, violations=ArrayType(STRING), file_id=STRING, row_index=LONG
)

LEXICON = record(word=STRING, basic_stop=BOOLEAN, keyword_stop=BOOLEAN, lemma=STRING)
TOKEN_WEIGHTS = record(token=STRING, negative_weight=DOUBLE, positive_weight=DOUBLE)
THEME_MODEL = record(theme_rank=LONG, theme=STRING, keywords=ArrayType(STRING))
