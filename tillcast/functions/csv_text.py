"""Expressions for parsing and serializing single lines of RFC 4180 CSV.

Spark's CSV parser silently repairs malformed quoting and requires one schema for
all files. These expressions detect malformed lines and support any number of fields.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def split_line(line: Column) -> Column:
    """Parse a CSV line into an array of values, or null if the quoting is malformed."""
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        transform(fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    unquoted = substring(field, lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def join_line(columns: Iterable[str]) -> Column:
    """Serialize columns to a minimally quoted CSV line, leaving nulls and empty strings blank."""

    def quote_if_needed(value: Column) -> Column:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike(r'[,"\r\n]'), quoted).otherwise(value)

    values = array(*(col(name).cast("string") for name in columns))
    return array_join(transform(values, quote_if_needed), ",", null_replacement="")
