"""Join strategies with size-checked broadcasts and salting for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from starsift import settings
from starsift.scratch import materialize

_SALTS_PER_PARTITION = 4
_BYTES_PER_BROADCAST_WORD = 64


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's measured uncompressed size is within the broadcast limit."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return size_bytes <= settings.limit(df.sparkSession, settings.MAX_BROADCAST_BYTES)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, broadcasting `lookup` if it fits the broadcast limit.

    Falls back to a salted join, or to a plain join if `df` is streaming.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    if df.isStreaming:
        return df.join(lookup, list(keys), how)
    return salted_join(df, lookup, keys, how)


def repartition_to_buckets(
    batch: DataFrame, key: str, n_buckets: int | None
) -> DataFrame:
    """Repartition a batch to match a bucketed table, so their join shuffles only the batch.

    By default, Spark shuffles whichever side has fewer partitions.
    """
    return batch.repartition(n_buckets, key) if n_buckets else batch


def _mark_possible_matches(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `_may_match` from a bitmap of the batch's key hashes, sized to the broadcast limit."""
    max_bytes = settings.limit(batch.sparkSession, settings.MAX_BROADCAST_BYTES)
    n_words = max(1, max_bytes // _BYTES_PER_BROADCAST_WORD)
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(n_words)).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = batch.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    joined = history.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    may_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined.select(*history.columns, may_match.alias("_may_match"))


def prefilter(history: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Filter a large table before joining it to a batch, keeping every row that may match.

    `history` is scanned but not shuffled. The false positive rate grows with the batch's key count:
    with the default limit, it is 1.5% for a million keys and 14% for ten million.
    """
    return (
        _mark_possible_matches(history, batch, keys)
        .filter("_may_match")
        .drop("_may_match")
    )


def prefiltered_anti_join(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an anti join that shuffles at most the `history` rows that pass `prefilter`."""
    if history.isEmpty():
        # There is nothing to remove, so skip the scan that measures the batch.
        return history
    batch_keys = batch.select(*keys)
    if fits_broadcast(batch_keys):
        return history.join(broadcast(batch_keys), list(keys), "left_anti")
    marked = _mark_possible_matches(history, batch, keys)
    false_positives = marked.filter("_may_match").join(
        batch_keys, list(keys), "left_anti"
    )
    return false_positives.unionByName(marked.filter("NOT _may_match")).drop(
        "_may_match"
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left shuffle join, salting the hot keys of `df` to reduce skew.

    Only `lookup` rows with hot keys are replicated. A key outside the n most frequent has under 1/n
    of the rows, so the broadcast list of hot keys is bounded by the number of partitions. The salt
    is a hash of the row's values, so retries are deterministic; `df` should therefore include an id.
    """
    spark = df.sparkSession
    max_salts = _SALTS_PER_PARTITION * settings.shuffle_partitions(spark)
    rows_per_salt = settings.limit(spark, settings.HOT_KEY_ROWS)
    key_hash = xxhash64(*keys)
    n_salts = least(ceil(col("count") / rows_per_salt), lit(max_salts))
    key_counts = (
        df.groupBy(key_hash.alias("_key")).count().filter(col("count") > rows_per_salt)
    )
    top_keys = key_counts.orderBy(desc("count")).limit(max_salts)
    hot_keys = materialize(top_keys.select("_key", n_salts.alias("_salts")))
    if hot_keys.isEmpty():
        return df.join(lookup, list(keys), how)

    def with_salt_count(side: DataFrame) -> DataFrame:
        joined = side.withColumn("_key", key_hash).join(
            broadcast(hot_keys), "_key", "left"
        )
        return joined.drop("_key").fillna({"_salts": 1})

    hashable_cols = (name for name, dtype in df.dtypes if "map<" not in dtype)
    row_salt = pmod(xxhash64(*hashable_cols), "_salts")
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    salted = with_salt_count(df).withColumn("_salt", row_salt).drop("_salts")
    replicated = with_salt_count(lookup).withColumn("_salt", all_salts).drop("_salts")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
