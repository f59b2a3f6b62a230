"""Read and write stages, the intermediate datasets that pass reviews between jobs.

A stage whose name ends in `.parquet` uses Parquet, which is faster. Any other stage uses UTF-8 CSV
with a header and quotes escaped by doubling, which is lossless and readable by other tools.
"""

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from starsift.sources import files
from starsift.sources.table import Table

_STAGE_FILE_PREFIXES = ("part-", ".part-", "_", "._")
_SPARK_OUTPUT_PATTERN = re.compile(r"_temporary|part-\d+-[0-9a-f-]{36}[-.]c\d+\..*")

# Text processing is CPU-intensive, so keep row groups small enough to split a file across tasks.
_ROW_GROUP_BYTES = 8 * 2**20

# An explicit line separator stops Spark from normalizing line breaks inside quoted fields.
_CSV = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}

# Multiline CSV is not splittable, so keep each file small.
_CSV_WRITE = {
    **_CSV,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 500_000,
}
_CSV_READ = {**_CSV, "multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}

# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them
# when `nullValue` is non-empty, so use a sentinel made of Unicode noncharacters.
_KEEP_EMPTY_TEXT = {"nullValue": "".join(map(chr, (0xFFFF, 0xFDD0, 0xFFFF)))}


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_format(path: str, keep_empty_text: bool = True) -> tuple[str, dict]:
    """Return the file format and reader options for a stage."""
    if _is_parquet(path):
        return "parquet", {}
    return "csv", {**_CSV_READ, **(_KEEP_EMPTY_TEXT if keep_empty_text else {})}


def read_stage(
    spark: SparkSession, path: str, schema: StructType, keep_empty_text: bool = True
) -> DataFrame:
    """Read a stage. Fail if it is missing or incomplete, or has an invalid header or record.

    The path may also be a table that a stream appends to. If `keep_empty_text` is false, empty CSV
    strings are read as null, as in most other tools.
    """
    if (table := Table(spark, files.require_path(spark, path), schema)).exists():
        return table.read()
    _check_finished(spark, path)
    file_format, options = read_format(path, keep_empty_text)
    return spark.read.load(path, file_format, schema, **options)


def read_editable_table(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a manually edited table, such as the registry, accepting any CSV line endings."""
    file_format, options = read_format(path, keep_empty_text=False)
    options.pop("lineSep", None)
    return spark.read.load(
        files.require_path(spark, path), file_format, schema, **options
    )


def _check_finished(spark: SparkSession, path: str) -> None:
    """Require a success marker for Spark output and empty folders, but not for external files."""
    names = files.children(spark, path)
    has_marker = any(marker in names for marker in files.MARKERS)
    is_single_file = names == [path.rpartition("/")[2]]
    if not (has_marker or is_single_file) and (
        not names or any(map(_SPARK_OUTPUT_PATTERN.match, names))
    ):
        raise FileNotFoundError(
            f"{path} is unfinished: it has no {' or '.join(files.MARKERS)}"
        )


def _check_replaceable(rows: DataFrame, path: str) -> None:
    names = files.children(rows.sparkSession, path)
    if unexpected_files := [
        name for name in names if not name.startswith(_STAGE_FILE_PREFIXES)
    ]:
        raise FileExistsError(
            f"Refusing to replace {path}, as {unexpected_files[0]} is no stage file"
        )
    if names and files.contains_any_file(rows.sparkSession, path, rows.inputFiles()):
        raise FileExistsError(f"Refusing to replace {path}, as it is also the input")


def _build_writer(rows: DataFrame, as_parquet: bool) -> DataFrameWriter:
    if as_parquet:
        return rows.write.format("parquet").option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
    return rows.write.format("csv").options(**_CSV_WRITE)


def _replace(rows: DataFrame, path: str, as_parquet: bool) -> None:
    _check_replaceable(rows, path)
    with files.replacing(rows.sparkSession, path) as temp_path:
        _build_writer(rows, as_parquet).save(temp_path)


def write_stage(
    rows: DataFrame, path: str, schema: StructType, mode: str = "overwrite"
) -> None:
    """Overwrite or append to a stage, writing only the columns in `schema`.

    An overwrite refuses to replace non-stage files or its own input, and keeps the existing stage
    until the new one is fully written.
    """
    rows = rows.select(*schema.names)
    if mode == "overwrite":
        _replace(rows, path, _is_parquet(path))
    else:
        files.recover_folder(rows.sparkSession, path)
        _build_writer(rows, _is_parquet(path)).save(path, mode=mode)
        files.mark_finished(rows.sparkSession, path)


def write_report(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder with plain Parquet that any tool can read, and return the written data."""
    _replace(rows, path, as_parquet=True)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_and_reload_stage(rows: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Overwrite a stage and read it back, so that downstream steps do not recompute it."""
    write_stage(rows, path, schema)
    return read_stage(rows.sparkSession, path, schema)


def spread(df: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores for text processing. Return large ones as is."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
