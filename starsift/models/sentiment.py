"""Binary sentiment models. Any model that maps a text to two logits can score reviews."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    pandas_udf,
)

from starsift import schemas
from starsift.functions.text import letter_runs
from starsift.operators.dictionary import Dictionary
from starsift.sources.table import load_latest, save_version

# The transformer input length includes two special tokens for the start and end of the sequence.
MAX_SEQUENCE_LENGTH = 128
MAX_TEXT_TOKENS = MAX_SEQUENCE_LENGTH - 2
BATCH_SIZE = 32

_SAVED_MODEL_SCHEMA = schemas.record(
    *schemas.TOKEN_WEIGHTS, max_tokens=schemas.INT, bias=schemas.DOUBLE
)

PredictFn = Callable[[list[str]], np.ndarray]


class SentimentModel(Protocol):
    def with_logits(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add `logits` as [negative, positive] for `text_col`, treating null text as empty."""


@dataclass(frozen=True)
class TokenWeightModel:
    """A linear model over rows of (token, negative_weight, positive_weight), run in the JVM.

    Each text is truncated to `max_tokens` tokens; None disables truncation.
    """

    weights: DataFrame
    max_tokens: int | None = MAX_TEXT_TOKENS
    bias: float = 0.0

    @cached_property
    def _margins(self) -> Dictionary:
        margin = col("positive_weight") - col("negative_weight")
        return Dictionary(self.weights.select("token", margin))

    def with_logits(self, df: DataFrame, text_col: str) -> DataFrame:
        tokens = letter_runs(col(text_col))
        if self.max_tokens is not None:
            tokens = F.slice(tokens, 1, self.max_tokens)
        weighted = self._margins.translate(df, tokens, "logits", lambda _: lit(0.0))
        margin = aggregate("logits", lit(float(self.bias)), lambda acc, x: acc + x)
        # Only the difference between the logits matters, so the negative logit is fixed at zero.
        return weighted.withColumn("logits", array(lit(0.0), margin))

    def save(self, path: str) -> None:
        """Save the weights, plus one null-token row that stores the model settings."""
        spark = self.weights.sparkSession
        settings = spark.range(1, numPartitions=1).select(
            lit(self.max_tokens).cast("int").alias("max_tokens"),
            lit(float(self.bias)).alias("bias"),
        )
        save_version(self.weights.unionByName(settings, allowMissingColumns=True), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TokenWeightModel":
        """Load a saved model, or a plain Parquet table of weights with the default settings."""
        df = load_latest(spark, path, _SAVED_MODEL_SCHEMA)
        settings = df.filter(isnull("token")).select("max_tokens", "bias").first() or ()
        weights = df.filter(isnotnull("token")).select(*schemas.TOKEN_WEIGHTS.names)
        return cls(weights, *settings)


@dataclass(frozen=True)
class BatchModel:
    """Runs a Python model in a pandas UDF. `load` builds the predict function once per worker."""

    load: Callable[[], PredictFn]
    batch_size: int = BATCH_SIZE

    def with_logits(self, df: DataFrame, text_col: str) -> DataFrame:
        load, batch_size = self.load, self.batch_size
        # Workers reuse broadcast values across tasks, so this list acts as a per-worker cache.
        model_cache = df.sparkSession.sparkContext.broadcast([])

        @pandas_udf("array<double>")
        def predict_logits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            if not model_cache.value:
                model_cache.value.append(load())
            (predict,) = model_cache.value
            for texts in batches:
                yield pd.Series(
                    list(_predict_in_batches(predict, texts, batch_size)), dtype=object
                )

        return df.withColumn("logits", predict_logits(coalesce(text_col, lit(""))))


def _predict_in_batches(
    predict: PredictFn, texts: pd.Series, batch_size: int
) -> np.ndarray:
    """Score each distinct text once, batching texts of similar length to minimise padding."""
    codes, unique_texts = pd.factorize(texts)
    sorted_indices = np.argsort([len(text) for text in unique_texts], kind="stable")
    logits = np.empty((len(unique_texts), 2))
    for start in range(0, len(unique_texts), batch_size):
        batch = sorted_indices[start : start + batch_size]
        output = np.asarray(predict(unique_texts[batch].tolist()))
        if output.shape != (len(batch), 2):
            raise ValueError(
                f"Expected two logits for each of {len(batch)} texts: {output.shape}"
            )
        logits[batch] = output
    return logits[codes]
