"""Convert themed reviews to fact rows that satisfy the star schema's constraints.

Parquet does not enforce key, check or length constraints, so they are validated before writing.
Pass the fact table's bucket count as `n_buckets` to avoid shuffling the stored facts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    localtimestamp,
    size,
    struct,
    when,
)

from starsift import schemas
from starsift.functions.expressions import digest, true_condition_names
from starsift.functions.values import is_valid_rating
from starsift.operators.feeds import STORE
from starsift.operators.joins import repartition_to_buckets, lookup_join, salted_join
from starsift.operators.ordering import (
    first_per_key,
    last_per_key,
    get_next_sequence_number,
    number_rows,
)

# Maximum length, in characters, of each bounded text column in the star schema.
MAX_LENGTH = {
    "bank_name": 50,
    "app_name": 100,
    "review_id": 100,
    "sentiment_label": 10,
    "identified_theme": 100,
    "source": 50,
}
UNKNOWN_BANK = "unknown_bank"

_PRESERVED_ON_UPDATE = ("source", "created_at")


def exceeds_max_length(column: str) -> Column:
    return length(column) > MAX_LENGTH[column]


def generate_review_id(*position: Column) -> Column:
    """Generate an id for a row that lacks one, based on its position in the batch."""
    return concat_ws("_", lit("review"), *position)


def build_violation_checks(text_col: str) -> dict[str, Column]:
    """Map each row-level constraint name to a condition that is true when it is violated."""
    score = col("sentiment_score")
    return {
        "null_id": isnull("review_id"),
        "null_text": isnull(text_col),
        "long_id": exceeds_max_length("review_id"),
        "long_label": exceeds_max_length("sentiment_label"),
        "long_theme": exceeds_max_length("identified_theme"),
        "bad_rating": ~is_valid_rating(col("rating")),
        "bad_score": score.isNotNull()
        & score.try_cast(schemas.STORED_SCORE_TYPE).isNull(),
    }


def is_valid() -> Column:
    return size("violations") == 0


def new_banks(registry: DataFrame, banks: DataFrame) -> DataFrame:
    """Build dimension rows for banks not yet stored, assigning the next ids in registry order."""
    renamed = registry.withColumnRenamed("bank", "bank_name")
    missing = renamed.join(banks.select("bank_name"), "bank_name", "left_anti")
    first_id = get_next_sequence_number(banks, "bank_id")
    numbered = number_rows(missing, ["registry_pos", "bank_name"], "bank_id", first_id)
    return numbered.withColumn("created_at", localtimestamp()).select(
        *schemas.BANKS.names
    )


def with_generated_ids(batch: DataFrame) -> DataFrame:
    """Set review_id to review_0, review_1 and so on, in ingest_seq order."""
    numbered = number_rows(batch, ["ingest_seq"], "review_id", start=0)
    return numbered.withColumn("review_id", generate_review_id(col("review_id")))


def resolve_banks(batch: DataFrame, banks: DataFrame) -> DataFrame:
    """Look up bank_id by exact bank name; null if the bank is not in the dimension."""
    bank_ids = banks.select(col("bank_name").alias("bank"), "bank_id")
    return lookup_join(batch, bank_ids, ["bank"], "left")


def unknown_banks(resolved: DataFrame) -> DataFrame:
    """Count rows for each bank name that has no matching bank_id."""
    return (
        resolved.filter(isnull("bank_id"))
        .groupBy("bank")
        .agg(count("*").alias("n_rows"))
    )


def validate_rows(batch: DataFrame, banks: DataFrame) -> DataFrame:
    """Add bank_id and `violations`, the names of the row-level checks that each row fails."""
    checks = {**build_violation_checks("review"), UNKNOWN_BANK: isnull("bank_id")}
    return resolve_banks(batch, banks).withColumn(
        "violations", true_condition_names(checks)
    )


def _to_candidate_facts(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Project valid rows onto the fact table's columns, retaining ingest_seq."""
    return validated.filter(is_valid()).select(
        "ingest_seq",
        "review_id",
        "bank_id",
        "rating",
        "review_date",
        "sentiment_label",
        "identified_theme",
        col("review").alias("review_text"),
        col("sentiment_score")
        .try_cast(schemas.STORED_SCORE_TYPE)
        .alias("sentiment_score"),
        *extra_cols,
    )


def _with_audit_columns(facts: DataFrame, *extra_cols: str) -> DataFrame:
    audit_cols = {"source": lit(STORE), "created_at": localtimestamp()}
    return facts.withColumns(audit_cols).select(*schemas.FACTS.names, *extra_cols)


def deduplicate_to_facts(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the first valid row per review_id as a fact, including any `extra_cols`."""
    deduplicated = first_per_key(
        _to_candidate_facts(validated, *extra_cols), ["review_id"], ["ingest_seq"]
    )
    return _with_audit_columns(deduplicated, *extra_cols)


def get_facts_to_insert(
    validated: DataFrame,
    stored: DataFrame,
    *extra_cols: str,
    n_buckets: int | None = None
) -> DataFrame:
    """Return the facts to insert: the first valid row for each review_id not already stored."""
    return exclude_stored_ids(
        deduplicate_to_facts(validated, *extra_cols), stored, n_buckets
    )


def _mark_stored(df: DataFrame, stored: DataFrame, n_buckets: int | None) -> DataFrame:
    """Add `_stored`: true if a stored fact has the row's review_id, else null."""
    # Spark would push a semi or anti join below the repartition and shuffle the facts too.
    stored_ids = stored.select("review_id", lit(True).alias("_stored"))
    return repartition_to_buckets(df, "review_id", n_buckets).join(
        stored_ids, "review_id", "left"
    )


def exclude_stored_ids(
    deduplicated: DataFrame, stored: DataFrame, n_buckets: int | None = None
) -> DataFrame:
    """Drop rows whose review_id is already stored. Expects one row per review_id."""
    marked = _mark_stored(deduplicated, stored, n_buckets)
    return marked.filter(isnull("_stored")).select(*deduplicated.columns)


def get_facts_to_upsert(
    validated: DataFrame, stored: DataFrame, n_buckets: int | None = None
) -> DataFrame:
    """Return the latest valid fact per review_id, with `outcome` 'inserted' or 'updated'.

    Updates preserve source and created_at. Unchanged rows are excluded by comparing digests, so
    stored text is never sorted or shuffled.
    """
    latest = _with_audit_columns(
        last_per_key(_to_candidate_facts(validated), ["review_id"], ["ingest_seq"])
    )
    row_digest = digest(
        *(
            n
            for n in schemas.FACTS.names
            if n not in ("review_id", *_PRESERVED_ON_UPDATE)
        )
    )
    existing = stored.select(
        "review_id",
        row_digest.alias("old_values"),
        struct(*_PRESERVED_ON_UPDATE).alias("kept"),
    )
    is_new = isnull("kept")
    preserved_cols = {
        n: when(is_new, col(n)).otherwise(col("kept")[n]) for n in _PRESERVED_ON_UPDATE
    }
    return (
        repartition_to_buckets(latest, "review_id", n_buckets)
        .join(existing, "review_id", "left")
        .filter(~row_digest.eqNullSafe(col("old_values")))
        .withColumns(
            {**preserved_cols, "outcome": when(is_new, "inserted").otherwise("updated")}
        )
        .drop("old_values", "kept")
    )


def with_key_conflicts(
    validated: DataFrame, stored: DataFrame, n_buckets: int | None = None
) -> DataFrame:
    """Append the cross-row key conflicts 'repeated_id' and 'stored_id' to `violations`."""
    per_id = validated.groupBy("review_id").agg(
        F.min("ingest_seq").alias("first_seq"), count("*").alias("copies")
    )
    conflicting_ids = _mark_stored(per_id, stored, n_buckets).filter(
        "copies > 1 OR _stored"
    )
    conflicts = true_condition_names(
        {
            "repeated_id": col("ingest_seq") > col("first_seq"),
            "stored_id": col("_stored"),
        }
    )
    return (
        salted_join(validated, conflicting_ids, ["review_id"], "left")
        .withColumn("violations", concat("violations", conflicts))
        .select(*validated.columns)
    )


def load_outcomes(
    validated: DataFrame, stored: DataFrame, n_buckets: int | None = None
) -> DataFrame:
    """Count each bank's rows by expected load outcome. Every row has exactly one outcome."""
    bank_keys = ["bank", "bank_id"]
    per_id = (
        validated.filter(is_valid())
        .groupBy("review_id", *bank_keys)
        .agg(count("*").alias("copies"), F.min("ingest_seq").alias("ingest_seq"))
    )
    already_stored = _mark_stored(per_id, stored, n_buckets).filter("_stored")
    inserted = exclude_stored_ids(
        first_per_key(per_id, ["review_id"], ["ingest_seq"]), stored, n_buckets
    )

    is_valid_row = col("sound")
    is_known_bank = isnotnull("bank_id")
    n_stored = coalesce(F.sum("copies"), lit(0))
    n_inserted = count("ingest_seq")
    return (
        validated.select(*bank_keys, is_valid().alias("sound"))
        .unionByName(
            already_stored.select(*bank_keys, "copies"), allowMissingColumns=True
        )
        .unionByName(
            inserted.select(*bank_keys, "ingest_seq"), allowMissingColumns=True
        )
        .groupBy(*bank_keys)
        .agg(
            count(is_valid_row).alias("n_rows"),
            count_if(~is_known_bank).alias("n_unknown_bank"),
            count_if(is_known_bank & ~is_valid_row).alias("n_invalid"),
            n_stored.alias("n_already_stored"),
            (count_if(is_valid_row) - n_stored - n_inserted).alias("n_repeated"),
            n_inserted.alias("n_inserted"),
        )
    )


def validate_stored_banks(banks: DataFrame) -> DataFrame:
    """Add `violations`, the database constraints that each stored bank would violate."""
    checks = {
        "long_bank_name": exceeds_max_length("bank_name"),
        "long_app_name": exceeds_max_length("app_name"),
    }
    return banks.withColumn("violations", true_condition_names(checks))


def validate_stored_facts(facts: DataFrame, banks: DataFrame) -> DataFrame:
    """Add each stored fact's constraint `violations`, including the foreign key to `banks`."""
    known_banks = banks.select("bank_id", lit(True).alias("known"))
    checks = {
        **build_violation_checks("review_text"),
        "long_source": exceeds_max_length("source"),
        UNKNOWN_BANK: isnotnull("bank_id") & isnull("known"),
    }
    joined = lookup_join(facts, known_banks, ["bank_id"], "left")
    return joined.select(
        *facts.columns, true_condition_names(checks).alias("violations")
    )
