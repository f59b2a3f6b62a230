"""Read and validate store API responses, landed as JSON Lines with one page per line.

The crawler also writes error messages and truncated responses, so each line is validated
independently. An invalid line yields no records, even if it is partly parseable. Fault codes:

- `unreadable`: the gzip archive is truncated or corrupt at this line. Earlier lines are validated
  as usual, but without checksum verification. Later lines are lost, so fetch the file again.
- `bad_encoding`: the line is not valid UTF-8.
- `not_json`: the line is not exactly one complete JSON object.
- `wrong_type`: a value does not match its field's type. Nulls and unknown fields are allowed.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    from_json,
    get,
    inline_outer,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    regexp_extract,
    schema_of_variant,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from starsift import schemas
from starsift.sources import files, raw_files

BAD_LINES = schemas.record(
    file=schemas.STRING, line=schemas.STRING, fault=schemas.STRING, page_id=schemas.LONG
)
FAULT_COLUMNS = ("file", "line", "fault")
WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_PAGE_ID_PATTERN = r'\bpage(?:_id"\s*:\s*| )(-?\d+)'


def _strings_to_variants(data_type: DataType) -> DataType:
    """Recursively replace string types with variants, as Spark coerces any JSON value to string."""
    if isinstance(data_type, StructType):
        return schemas.record(
            **{field.name: _strings_to_variants(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_to_variants(data_type.elementType))
    return VariantType() if data_type == schemas.STRING else data_type


def _has_string_type_mismatch(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return reduce(
            or_,
            (_has_string_type_mismatch(value[f.name], f.dataType) for f in data_type),
        )
    if isinstance(data_type, ArrayType):
        return exists(
            value,
            lambda element: _has_string_type_mismatch(element, data_type.elementType),
        )
    if data_type == schemas.STRING:
        return ~schema_of_variant(value).isin("STRING", "VOID")
    return lit(False)


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `raw_files.read_lines` rows (batch or stream) into `file`, `line`, `page`, `fault`."""
    # Spark's parser ignores anything after the first JSON value. To detect trailing content, wrap
    # the line in an array with a hash sentinel it cannot forge, which must parse second and last.
    line, sentinel = col("line"), xxhash64("line")
    wrapped_json = concat(
        lit('{"items":['), line, lit(',{"page_id":'), sentinel, lit("}]}")
    )
    items_type = ArrayType(_strings_to_variants(schemas.PAGES))
    parsed = from_json(
        wrapped_json,
        schemas.record(items=items_type, corrupt=schemas.STRING),
        _STRICT_JSON_OPTIONS,
    )

    page = get("items", 0)
    has_sentinel = get("items", 1)["page_id"] == sentinel
    is_single_object = (size("items") == 2) & has_sentinel & page.isNotNull()
    fault = (
        when(col("breaks_off"), raw_files.UNREADABLE)
        .when(~is_valid_utf8(line), "bad_encoding")
        .when(~is_single_object.eqNullSafe(True), "not_json")
        .when(
            isnotnull("corrupt") | _has_string_type_mismatch(page, schemas.PAGES),
            "wrong_type",
        )
    )
    # The generator blocks predicate pushdown, so each line is parsed only once.
    parsed_df = lines_df.select("*", inline_outer(array(parsed)))
    return parsed_df.select(
        "file", "line", page.cast(schemas.PAGES).alias("page"), fault.alias("fault")
    )


def screen_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Run `validate_lines` on the files currently in a folder. Raise if the folder is missing."""
    return validate_lines(
        raw_files.read_lines(spark.read, files.require_path(spark, folder))
    )


def select_valid_pages(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(isnull("fault")).select("page.*")


def select_pages_and_faults(validated_df: DataFrame) -> DataFrame:
    """Return one row per line, populating the page columns if valid or `FAULT_COLUMNS` if not."""
    is_valid = isnull("fault")
    page = when(is_valid, col("page")).alias("page")
    fault_cols = (when(~is_valid, col(name)).alias(name) for name in FAULT_COLUMNS)
    return validated_df.select(page, *fault_cols).select("page.*", *FAULT_COLUMNS)


def bad_lines(validated_df: DataFrame) -> DataFrame:
    """Return invalid lines as `BAD_LINES` rows, with the `page_id` to refetch where available."""
    line = make_valid_utf8("line")
    page_id = (
        regexp_extract(line, _PAGE_ID_PATTERN, 1).try_cast("long").alias("page_id")
    )
    return validated_df.filter(isnotnull("fault")).select(
        "file", line.alias("line"), "fault", page_id
    )


def append_pages(pages_df: DataFrame, folder: str) -> None:
    """Append pages to a landing folder as JSON Lines."""
    pages_df.select(*schemas.PAGES.names).write.options(**WRITE_OPTIONS).json(
        folder, "append"
    )
