"""Validate submitted files so that invalid ones can be requested again before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    min_by,
    size,
    struct,
    substring_index,
    when,
)

from starsift.operators.joins import lookup_join
from starsift.scratch import materialize
from starsift.sources import raw_files, review_files

OK = "ok"
NO_BANK = "no_bank"


def verdicts(blocks: DataFrame) -> DataFrame:
    """Return each file's `status`, `n_records` and, for duplicates, the original's name (`copy_of`).

    The status is the file's `fault` if set, `NO_BANK` if its header has no bank column, else `OK`.
    `n_records` is null for files with a fault, and only `OK` files are checked for duplicates.
    Among files with identical uncompressed content, the first by name is the original; integer
    names sort first, in numeric order.
    """
    is_valid = isnull("fault")
    status = coalesce(
        "fault", when(review_files.has_bank_header(), OK).otherwise(NO_BANK)
    )
    audit_results = materialize(
        review_files.parse_blocks(blocks)
        .groupBy("file_id", "file_name", status.alias("status"))
        .agg(F.sum(when(is_valid, size("records"))).alias("n_records"))
    )
    loadable = audit_results.filter(col("status") == OK).select("file_id", "file_name")
    return audit_results.join(
        _find_duplicate_files(blocks, loadable), "file_id", "left"
    )


def _name_order() -> Column:
    number = substring_index("file_name", ".", 1).try_cast("long")
    return struct(number.isNull(), number, "file_name")


def _find_duplicate_files(blocks: DataFrame, files: DataFrame) -> DataFrame:
    """Map each duplicate file to its original in `copy_of`. Files of unique size are not hashed."""
    file_sizes = blocks.groupBy("file_id").agg(F.sum(length("content")).alias("size"))
    file_sizes = materialize(file_sizes.join(files, "file_id"))
    duplicate_sizes = (
        file_sizes.groupBy("size").count().filter("count > 1").select("size")
    )
    candidates = materialize(
        lookup_join(file_sizes, duplicate_sizes, ["size"]).select("file_id")
    )
    digests = raw_files.compute_file_digests(
        lookup_join(blocks, candidates, ["file_id"])
    )
    digests = materialize(digests.join(files, "file_id"))

    original = min_by("file_name", _name_order()).alias("copy_of")
    groups = (
        digests.groupBy("digest").agg(original, count("*").alias("n")).filter("n > 1")
    )
    duplicates = lookup_join(digests, groups, ["digest"])
    return duplicates.filter("file_name != copy_of").select("file_id", "copy_of")


def count_by_status(audit_results: DataFrame) -> DataFrame:
    """Count the files, records and duplicates per status in the output of `verdicts`."""
    return audit_results.groupBy("status").agg(
        count("*").alias("n_files"),
        F.sum("n_records").alias("n_records"),
        count("copy_of").alias("n_copies"),
    )
