"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    md5,
    regexp_count,
    struct,
    unhex,
    xxhash64,
)

from starsift.llm.arrays import iter_text_slices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def assign_fold(id_col: str = "doc_id", n_folds: int = 5) -> Column:
    """Assign a deterministic fold: the CRC-32 of the id cast to string, modulo `n_folds`."""
    return crc32(col(id_col).cast("string")) % n_folds


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, one slice of complete texts at a time."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_slices(texts))

    return arrow_udf(map_slices, return_type)(text)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model with its class, which may not be installed on executors."""
    return spark.sparkContext.broadcast(_PickledWithCode(model))


class _PickledWithCode:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def attach(
    df: DataFrame, results_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of `results_df` onto `df`, replacing same-named columns.

    `join_keys` maps each key column of `results_df` to an expression over `df`. The join is
    null-safe, and unmatched rows get nulls.
    """
    result_cols = [name for name in results_df.columns if name not in join_keys]
    passthrough_cols = [name for name in df.columns if name.lower() not in result_cols]
    join_key = struct(*(value.alias(name) for name, value in join_keys.items()))
    left_df = df.select(join_key.alias("key"), struct("*").alias("row"))
    right_df = results_df.select(
        struct(*join_keys).alias("key"), struct(*result_cols).alias("result")
    )
    passthrough_exprs = [col("row")[name].alias(name) for name in passthrough_cols]
    return left_df.join(right_df, "key", "left").select(*passthrough_exprs, "result.*")


def row_key() -> Column:
    """Return a surrogate key that distinguishes documents even with duplicate or null ids.

    Only rows with the same id and text share a key.
    """
    return unhex(md5(concat_ws(":", col("doc_id").cast("string"), xxhash64("text"))))
