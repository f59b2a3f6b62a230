"""Detect customer edits between consecutive versions of a review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lag,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    when,
)

from starsift import settings
from starsift.functions.expressions import count_up_to
from starsift.functions.text import strip_text
from starsift.operators.cleaning import is_complete
from starsift.operators.joins import lookup_join
from starsift.operators.ordering import last_per_key
from starsift.scratch import materialize

_SLICES_PER_PARTITION = 4
_PROBES_PER_SLICE = 64


def review_edits(raw: DataFrame) -> DataFrame:
    """Return rows whose text or rating differs from the previous row with the same review id.

    To handle skew, the history of a hot key is split into slices that are processed in parallel.
    """
    versions = raw.filter((col("review_id") != "") & is_complete()).select(
        "ingest_seq",
        "review_id",
        "bank",
        "rating",
        strip_text(col("review")).alias("review"),
    )
    split_points = _compute_skew_split_points(versions, raw.count())
    max_splits = split_points.agg(F.max(size("cuts"))).first()[0]
    if max_splits is None:
        return _detect_edits_within_slices(versions.withColumn("slice", lit(0))).drop(
            "slice"
        )

    slice_index = count_up_to(col("cuts"), col("ingest_seq"), max_splits) + 1
    sliced = (
        lookup_join(versions, split_points, ["review_id"], "left")
        .withColumn("slice", when(col("cuts").isNull(), 0).otherwise(slice_index))
        .drop("cuts")
    )
    edits = materialize(
        _detect_edits_within_slices(
            sliced.unionByName(_replicate_boundary_rows(sliced))
        )
    )
    return _renumber_across_slices(edits).drop("slice")


def _compute_skew_split_points(versions: DataFrame, n_rows: int) -> DataFrame:
    """Compute split points for ids with too many rows for one task, a few per partition in total.

    Split points come from a random sample. They affect only load balancing, not the result.
    """
    spark = versions.sparkSession
    n_slices = _SLICES_PER_PARTITION * settings.shuffle_partitions(spark)
    rows_per_slice = max(
        n_rows // n_slices, settings.limit(spark, settings.HOT_KEY_ROWS)
    )
    step = min(_PROBES_PER_SLICE, rows_per_slice)
    sampled = versions.select("review_id", "ingest_seq").sample(
        step / rows_per_slice, seed=0
    )
    row_num = row_number().over(Window.partitionBy("review_id").orderBy("ingest_seq"))
    return materialize(
        sampled.withColumn("place", row_num)
        .filter(col("place") % step == 0)
        .groupBy("review_id")
        .agg(sort_array(collect_list("ingest_seq")).alias("cuts"))
    )


def _replicate_boundary_rows(sliced: DataFrame) -> DataFrame:
    """Copy each slice's last row into the next slice so that `lag` works across the boundary."""
    last_rows = last_per_key(
        sliced.filter("slice > 0"), ["review_id", "slice"], ["ingest_seq"]
    )
    next_slice = lead("slice").over(Window.partitionBy("review_id").orderBy("slice"))
    return last_rows.withColumn("slice", next_slice).dropna(subset="slice")


def _detect_edits_within_slices(sliced: DataFrame) -> DataFrame:
    window = Window.partitionBy("review_id", "slice").orderBy("ingest_seq")
    change_cols = {
        "previous_seq": lag("ingest_seq").over(window),
        "old_rating": lag("rating").over(window),
        "new_rating": col("rating"),
        "text_changed": lag("review").over(window) != col("review"),
    }
    edit_no = row_number().over(window).cast("bigint").alias("edit_no")
    return (
        sliced.withColumns(change_cols)
        .filter("text_changed OR old_rating != new_rating")
        .select("ingest_seq", "review_id", "bank", edit_no, *change_cols, "slice")
    )


def _renumber_across_slices(edits: DataFrame) -> DataFrame:
    running_total = F.sum("count").over(
        Window.partitionBy("review_id").orderBy("slice")
    )
    offsets = (
        edits.filter("slice > 0")
        .groupBy("review_id", "slice")
        .count()
        .select("review_id", "slice", (running_total - col("count")).alias("earlier"))
    )
    return (
        lookup_join(edits, materialize(offsets), ["review_id", "slice"], "left")
        .withColumn("edit_no", col("edit_no") + coalesce("earlier", lit(0)))
        .select(*edits.columns)
    )
