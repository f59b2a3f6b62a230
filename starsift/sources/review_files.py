"""Parse and validate external CSV files, which may have different headers or be malformed.

Parsing returns `pieces`: chunks of consecutive records from one file, each with the file's
`header`, the chunk's `first_row` index and the file's `fault`, if any. A small file is one chunk,
parsed where it is read. A large file is split into line-aligned blocks and parsed in parallel.

A file's fault code is the first of these that applies:

- `subfolder`, `not_csv`, `hidden_name`: it is not a `.csv` or `.csv.gz` file that Spark would open.
- `unreadable`: it cannot be fully read and decompressed.
- `bad_encoding`: it is not valid UTF-8.
- `empty`: there is no header.
- `open_quote`: the number of double quotes is odd.
- `oversized_record`: a quoted span is too large for one task, e.g. between two stray quotes.
- `long_record`: a record has more fields than the header.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Callable
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_max,
    array_position,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    every,
    get,
    greatest,
    is_valid_utf8,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    nullif,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from starsift import settings
from starsift.functions import delimited
from starsift.functions.sentiment import NEUTRAL
from starsift.functions.values import (
    missing_as_null,
    parse_day,
    parse_number,
    parse_rating,
)
from starsift.operators.feeds import STORE
from starsift.operators.joins import lookup_join
from starsift.operators.loading import generate_review_id
from starsift.operators.tagging import NO_THEME
from starsift.scratch import materialize
from starsift.sources import files, raw_files

# Accepted header aliases for each column of a load file, in order of preference.
BANK_HEADERS = ("bank", "bank_name", "source_bank")
TEXT_HEADERS = ("review", "review_text")
DATE_HEADERS = ("date", "review_date")
UNSCORED_CONFIDENCE = 0.5

# Required columns for externally scored files.
SCORED_HEADERS = ("review_id", "review", "bank", "sentiment_label", "sentiment_score")

LINEAGE_COLUMNS = ("file_id", "row_index")

_FILE_COLUMNS = ["file_id", "file_name"]
_CSV_GLOB = "{*.[cC][sS][vV],*.[cC][sS][vV].gz}"
_CSV_NAME = re.compile(r"(?s).*\.(?i:csv)(\.gz)?")
_HIDDEN_FILE_PATTERN = re.compile(r"(?s)\..*|_[^=]*")
_EMPTY = "empty"


def parse_bodies(bodies_df: DataFrame) -> DataFrame:
    """Parse rows of (file_id, file_name, body) into record chunks."""
    block_bytes = settings.limit(bodies_df.sparkSession, settings.FILE_BLOCK_BYTES)
    body = coalesce("body", lit(""))
    is_single_block = (octet_length(body) <= block_bytes) | ~is_valid_utf8(body)
    block_texts = when(is_single_block, array(body)).otherwise(
        delimited.split_line_blocks(body, block_bytes)
    )
    blocks_df = bodies_df.select(
        *_FILE_COLUMNS,
        posexplode(block_texts.cast("array<binary>")).alias("block", "content"),
        is_single_block.alias("is_whole"),
        lit(None).cast("string").alias("fault"),
    )
    return parse_blocks(blocks_df)


def parse_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a folder's contents into record chunks. Raise if it contains no CSV files."""
    if not files.children(spark, files.require_path(spark, folder), _CSV_GLOB):
        raise FileNotFoundError(f"No CSV files in {folder}")
    return parse_blocks(read_csv_blocks(spark, folder))


def read_csv_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's `.csv` and `.csv.gz` files as `raw_files` blocks. A file's id is its URI.

    Entries that yield no blocks are added with a fault code, so nothing is silently skipped. Only
    those entries are inspected individually.
    """
    names = [n for n in files.children(spark, folder) if n not in files.MARKERS]
    blocks_df = raw_files.read_blocks(spark, folder, _CSV_GLOB)
    base_dir = folder if files.is_folder(spark, folder) else f"{folder}/.."

    def classify_fault(name: str) -> str:
        if files.is_folder(spark, path := f"{base_dir}/{name}"):
            return "subfolder"
        if not _CSV_NAME.fullmatch(name):
            return "not_csv"
        if _HIDDEN_FILE_PATTERN.fullmatch(name):
            return "hidden_name"
        is_uncompressed = files.exists(spark, path) and not name.endswith(
            raw_files.GZIP_SUFFIX
        )
        is_empty = is_uncompressed and files.size(spark, path) in (0, len(BOM_UTF8))
        return _EMPTY if is_empty else raw_files.UNREADABLE

    listing_df = spark.createDataFrame(
        pa.table({"file_name": pa.array(names, pa.string())})
    )
    skipped_df = listing_df.subtract(blocks_df.select("file_name"))
    base_uri = files.full_uri(spark, base_dir)
    fault_rows = [
        (f"{base_uri}/{quote(n)}", n, [0], b"", True, classify_fault(n))
        for (n,) in skipped_df.collect()
    ]
    return (
        blocks_df.union(spark.createDataFrame(fault_rows, blocks_df.schema))
        if fault_rows
        else blocks_df
    )


def parse_blocks(blocks_df: DataFrame) -> DataFrame:
    """Parse `raw_files` blocks into record chunks."""
    chunks_df = _parse_single_block_files(blocks_df.filter("is_whole"))
    multi_block_df = blocks_df.filter("NOT is_whole")
    return (
        chunks_df
        if multi_block_df.isEmpty()
        else chunks_df.unionByName(_parse_multi_block_files(multi_block_df))
    )


def _concat_in_order(text: Column, order_col: str) -> Column:
    parts = sort_array(collect_list(struct(order_col, text.alias("part"))))
    return array_join(parts["part"], "")


def _max_field_count(records_col: str) -> Column:
    return array_max(transform(records_col, size))


def _to_chunks(parsed_df: DataFrame) -> DataFrame:
    """Build chunks from `records`, their offset `before`, and file `header`, `widest`, `fault`."""
    field_count_fault = when(col("widest") > size("header"), "long_record")
    fault = coalesce("fault", when(isnull("header"), _EMPTY), field_count_fault)
    data_records = F.slice("records", 2, size("records"))
    return parsed_df.select(
        *_FILE_COLUMNS,
        "digest",
        "header",
        fault.alias("fault"),
        greatest(col("before") - 1, lit(0)).cast("bigint").alias("first_row"),
        when(col("before") == 0, data_records)
        .otherwise(col("records"))
        .alias("records"),
    )


def _content_as_text() -> Column:
    return col("content").cast("string")


def _detect_parse_fault(is_utf8: Column, quote_count: Column) -> Column:
    return when(~is_utf8, "bad_encoding").when(quote_count % 2 == 1, "open_quote")


def _split_valid_records(text: Column) -> Column:
    return when(isnull("fault"), delimited.split_records(text))


def _parse_single_block_files(blocks_df: DataFrame) -> DataFrame:
    text = _content_as_text()
    fault = coalesce(
        "fault", _detect_parse_fault(is_valid_utf8(text), delimited.quote_count(text))
    )
    layout_cols = {
        "header": get("records", 0),
        "widest": _max_field_count("records"),
        "before": lit(0),
    }
    validated_df = blocks_df.withColumns(
        {"fault": fault, "digest": sha2("content", 256)}
    )
    parsed_df = validated_df.withColumn(
        "records", _split_valid_records(delimited.strip_byte_order_mark(text))
    )
    return materialize(_to_chunks(parsed_df.withColumns(layout_cols)))


def _find_chunk_boundaries(blocks_df: DataFrame) -> DataFrame:
    """Assign each block a chunk number and flag whether it starts inside quotes or starts a chunk.

    A block starts inside quotes if an odd number of them precede it. It still starts a chunk after
    the open record ends, unless that record spans the whole block. Only block stats are shuffled.
    """
    file_window = Window.partitionBy("file_id")
    running_window = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    max_record_bytes = settings.limit(blocks_df.sparkSession, settings.MAX_RECORD_BYTES)
    fault = _detect_parse_fault(
        every("is_utf8").over(file_window), F.sum("quotes").over(file_window)
    )
    fault = fault.when(
        F.max("bytes").over(file_window) > max_record_bytes, "oversized_record"
    )
    block_stats_df = blocks_df.select(
        "file_id",
        "block",
        is_valid_utf8(_content_as_text()).alias("is_utf8"),
        delimited.quote_count(_content_as_text()).alias("quotes"),
        (delimited.rest_of_record(_content_as_text()) != "").alias("would_end_record"),
        length("content").alias("bytes"),
    )
    return (
        block_stats_df.withColumn(
            "inside", (F.sum("quotes").over(running_window) - col("quotes")) % 2 == 1
        )
        .withColumn("begins_piece", ~col("inside") | col("would_end_record"))
        .withColumn("piece", count_if("begins_piece").over(running_window))
        .withColumn(
            "bytes", F.sum("bytes").over(Window.partitionBy("file_id", "piece"))
        )
        .select(
            "file_id", "block", "inside", "begins_piece", "piece", fault.alias("fault")
        )
    )


def _reassemble_records(blocks_df: DataFrame) -> DataFrame:
    """Build each chunk's `text`, shuffling only the continuations of records that span blocks."""
    annotated_df = lookup_join(
        blocks_df.drop("fault"),
        materialize(_find_chunk_boundaries(blocks_df)),
        ["file_id", "block"],
    )
    text = _content_as_text()
    starts_in_quotes = col("inside")
    starts_chunk = col("begins_piece")
    continuation = when(starts_chunk, delimited.rest_of_record(text)).otherwise(text)
    continuations_df = (
        annotated_df.filter(starts_in_quotes & isnull("fault"))
        .groupBy("file_id", (col("piece") - starts_chunk.cast("int")).alias("piece"))
        .agg(_concat_in_order(continuation, "block").alias("ending"))
    )
    chunk_prefix = (
        when(starts_in_quotes, substr(text, length(continuation) + 1))
        .when(col("piece") == 1, delimited.strip_byte_order_mark(text))
        .otherwise(text)
    )
    joined_df = lookup_join(
        annotated_df.filter(starts_chunk),
        materialize(continuations_df),
        ["file_id", "piece"],
        "left",
    )
    return joined_df.select(
        *_FILE_COLUMNS,
        "piece",
        "fault",
        concat_ws("", chunk_prefix, "ending").alias("text"),
    )


def _parse_multi_block_files(blocks_df: DataFrame) -> DataFrame:
    """Parse multi-block files chunk by chunk, then join the file's layout onto each chunk."""
    file_window = Window.partitionBy("file_id")
    parsed_df = _reassemble_records(blocks_df).withColumn(
        "records", _split_valid_records(col("text"))
    )
    chunks_df = materialize(parsed_df.drop("text"))
    first_record = get("records", 0)
    chunk_stats_df = chunks_df.select(
        "file_id",
        "piece",
        first_record.alias("first"),
        _max_field_count("records").alias("width"),
        array_size("records").alias("count"),
    )
    nonempty_chunk_index = when(col("count") > 0, col("piece"))
    layout_df = chunk_stats_df.select(
        "file_id",
        "piece",
        min_by("first", nonempty_chunk_index).over(file_window).alias("header"),
        F.max("width").over(file_window).alias("widest"),
        (F.sum("count").over(file_window.orderBy("piece")) - col("count")).alias(
            "before"
        ),
    )
    return _to_chunks(
        chunks_df.join(
            _with_digests(materialize(layout_df), blocks_df), ["file_id", "piece"]
        )
    )


def _with_digests(layout_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Add a `digest` for files with no `review_id` column, computed only if a query selects it."""
    files_without_ids_df = layout_df.filter(
        ~array_contains("header", "review_id")
    ).select("file_id")
    blocks_to_hash_df = lookup_join(
        blocks_df, materialize(files_without_ids_df.distinct()), ["file_id"]
    )
    # Aggregating proves the join key is unique, so Spark can eliminate the join when it is unused.
    digests_df = (
        raw_files.compute_file_digests(blocks_to_hash_df)
        .groupBy("file_id")
        .agg(F.max("digest").alias("digest"))
    )
    return layout_df.join(digests_df, "file_id", "left")


def rejected_files(pieces: DataFrame) -> DataFrame:
    """Return the files that are rejected entirely, with their fault codes."""
    return pieces.filter(isnotnull("fault")).select(*_FILE_COLUMNS, "fault").distinct()


def has_bank_header() -> Column:
    return arrays_overlap("header", lit(list(BANK_HEADERS)))


def files_without_bank(pieces: DataFrame) -> DataFrame:
    """Return otherwise valid files that cannot be loaded because they have no bank column."""
    return (
        pieces.filter(isnull("fault") & ~has_bank_header())
        .select(*_FILE_COLUMNS, "header")
        .distinct()
    )


def _extract_records(pieces: DataFrame, **column_aliases: tuple[str, ...]) -> DataFrame:
    """Explode valid files into one row per record, with the requested columns as strings.

    Each column is read from the first of its aliases found in the file's header; `has_<column>`
    indicates whether any was found.
    """

    def find_column_index(aliases: tuple[str, ...]) -> Column:
        positions = (nullif(array_position("header", name), lit(0)) for name in aliases)
        return coalesce(*positions).cast("int") - 1

    index_cols = (
        find_column_index(aliases).alias(name)
        for name, aliases in column_aliases.items()
    )
    valid_df = pieces.filter(isnull("fault"))
    indexed_df = valid_df.select(
        "file_id", "digest", "first_row", "records", *index_cols
    )
    return indexed_df.select("*", posexplode("records").alias("row", "fields")).select(
        "file_id",
        "digest",
        (col("first_row") + col("row")).alias("row_index"),
        *(missing_as_null(get("fields", name)).alias(name) for name in column_aliases),
        *(isnotnull(name).alias(f"has_{name}") for name in column_aliases),
    )


def typed_reviews(pieces: DataFrame, *extra: str) -> DataFrame:
    """Return records cast to the raw stage's schema, plus any `extra` columns as strings.

    Columns missing from a file are null.
    """
    source_columns = ("review_id", "review", "rating", "bank", "source", *extra)
    return _extract_records(
        pieces, review_date=("date",), **{name: (name,) for name in source_columns}
    ).select(
        *LINEAGE_COLUMNS,
        "review_id",
        "review",
        parse_rating(col("rating")).alias("rating"),
        parse_day(col("review_date")).alias("review_date"),
        "bank",
        "source",
        *extra,
    )


def flag_missing_columns(
    pieces: DataFrame, required_columns: tuple[str, ...]
) -> DataFrame:
    """Flag otherwise valid files that lack required columns with a fault listing those columns."""
    missing_columns = array_except(
        lit(list(required_columns)), coalesce("header", array())
    )
    fault = when(
        size(missing_columns) > 0,
        concat_ws(" ", lit("missing_columns:"), missing_columns),
    )
    return pieces.withColumn("fault", coalesce("fault", fault))


def scored_reviews(pieces: DataFrame) -> DataFrame:
    """Return records in the scored stage's schema, keeping the source labels and scores."""
    reviews_df = typed_reviews(pieces, "sentiment_label", "sentiment_score")
    return reviews_df.withColumn(
        "sentiment_score", parse_number(col("sentiment_score"))
    )


def load_rows(pieces: DataFrame, ids_by_content: bool = False) -> DataFrame:
    """Map records from files that have a bank column to the fact table's columns.

    Defaults apply only to missing columns, never to missing values. The default id is built from
    the row index and, with `ids_by_content`, the file's SHA-256.
    """
    id_cols = map(col, ["digest", "row_index"] if ids_by_content else ["row_index"])
    source_columns = (
        "review_id",
        "rating",
        "sentiment_label",
        "sentiment_score",
        "identified_theme",
    )
    records_df = _extract_records(
        pieces.filter(has_bank_header()),
        bank_name=BANK_HEADERS,
        review_text=TEXT_HEADERS,
        review_date=DATE_HEADERS,
        **{name: (name,) for name in source_columns},
    )

    def resolve_column(
        name: str, default=None, parse: Callable[[Column], Column] | None = None
    ) -> Column:
        value = parse(col(name)) if parse else col(name)
        return when(col(f"has_{name}"), value).otherwise(default).alias(name)

    return records_df.select(
        "file_id",
        "row_index",
        resolve_column("review_id", generate_review_id(*id_cols)),
        "bank_name",
        resolve_column("review_text", ""),
        resolve_column("rating", parse=parse_rating),
        resolve_column("review_date", parse=parse_day),
        resolve_column("sentiment_label", NEUTRAL),
        resolve_column("sentiment_score", UNSCORED_CONFIDENCE, parse_number),
        resolve_column("identified_theme", NO_THEME),
        lit(STORE).alias("source"),
    )
