"""Expressions that parse a column of CSV text into records and fields.

Spark's CSV reader applies one header to all files and cannot identify which file is malformed.
These expressions parse each file independently. The regexes use possessive quantifiers, so matching
takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_END_OF_RECORD_PATTERN = r'\A[^"]*+"(?:[^"\n]++|"[^"]*+")*+(?:\n|\z)'
_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def quote_count(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit('"')))


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def _fields(record: Column) -> Column:
    terminated_record = concat(record, lit(","))
    return transform(
        regexp_extract_all(terminated_record, lit(_FIELD_PATTERN), 1), _unquote
    )


def split_records(text: Column) -> Column:
    """Parse CSV text with balanced quotes into an array of records, each an array of fields.

    Lines end in LF or CRLF, empty lines are skipped and whitespace is preserved.
    """
    return transform(regexp_extract_all(text, lit(_RECORD_PATTERN), 0), _fields)


def rest_of_record(text: Column) -> Column:
    """Return the rest of the record for text starting inside a quoted field; '' if unterminated."""
    return regexp_extract(text, _END_OF_RECORD_PATTERN, 0)


def split_line_blocks(text: Column, block_size: int) -> Column:
    """Split text at line boundaries into blocks of about `block_size` characters."""
    return regexp_extract_all(text, lit(rf"(?s).{{1,{block_size}}}+[^\n]*+\n?"), 0)
