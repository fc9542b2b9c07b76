"""Expressions for parsing CSV text stored in a column.

Spark's ``from_csv`` parses one record at a time and does not expose its field count. Validating
incoming files needs each record's position and actual field count, so these expressions split
the text directly. The dialect is RFC 4180 with LF or CRLF line endings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED}|"|\r(?!\n))++'
_FIELD_AND_COMMA = rf"({_QUOTED}|[^,]*+),"


def split_records(content: Column) -> Column:
    """Split file content into raw records, preserving order and skipping empty lines."""
    return regexp_extract_all(content, lit(_RECORD), 0)


def first_record(content: Column) -> Column:
    """Return the first record of a file, or null if it has none."""
    return regexp_substr(content, lit(_RECORD))


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them, leaving the values otherwise unchanged."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1)
    unquoted = transform(raw_fields, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def field_at(fields: Column, index: int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or out of range."""
    return nullif(get(fields, index), lit(""))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)
