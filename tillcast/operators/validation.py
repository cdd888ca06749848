"""Validate raw string rows and split them into typed rows and validation errors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, when

from tillcast.functions.field_types import get_validation_error, fits, cast_field
from tillcast.schemas import Field


def all_fields_valid(fields: Sequence[Field]) -> Column:
    """Return a predicate that is true when every field in a row passes validation."""
    return expr(" AND ".join(map(fits, fields)))


def field_errors(fields: Sequence[Field]) -> Column:
    """Return an array with the ``field``, ``reason`` and ``raw_value`` of each error in a row."""
    error_structs = ", ".join(
        f"struct('{field.name}' AS field, {get_validation_error(field)} AS reason, "
        f"{field.name} AS raw_value)"
        for field in fields
    )
    return expr(
        f"filter(array({error_structs}), finding -> finding.reason IS NOT NULL)"
    )


def cast_valid_rows(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Filter to valid rows and cast their fields to the declared types."""
    casts = {field.name: expr(cast_field(field)) for field in fields}
    return df.filter(all_fields_valid(fields)).withColumns(casts)


def get_valid_messages(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return messages with no read or validation errors, cast to the declared types."""
    return cast_valid_rows(messages.filter("error IS NULL").drop("error"), fields)


def get_message_errors(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per error in each malformed message.

    An unreadable message yields only its read error, since its field values are meaningless.
    """
    has_read_error = col("error").isNotNull()
    read_error = expr(
        "array(struct('error' AS field, 'read_error' AS reason, error AS raw_value))"
    )
    errors = when(has_read_error, read_error).otherwise(field_errors(fields))
    return messages.filter(has_read_error | ~all_fields_valid(fields)).select(
        "message_id", inline(errors)
    )
