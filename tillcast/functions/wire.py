"""Encode and decode the topic message wire format using built-in Spark expressions.

A payload is a zero magic byte, a 4-byte big-endian schema id, and an Avro record
whose fields are all ``["null", "string"]``. Spark's Avro functions require an extra
package and accept invalid UTF-8, so this specific record layout is handled here,
without leaving the JVM.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    char,
    coalesce,
    concat,
    conv,
    is_valid_utf8,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    struct,
    substr,
    substring,
    transform,
    try_validate_utf8,
    unhex,
    when,
)

_MAGIC_BYTE = b"\x00"
_HEADER_BYTES = 5
# Zigzag-encoded union branch index that prefixes each field.
_NULL_BRANCH = b"\x00"
_STRING_BRANCH = b"\x02"
_MAX_VARINT_BYTES = 10

# Match a null or an ASCII string with a one-byte length prefix, which covers nearly all fields.
_SHORT_ASCII_PATTERN = "|".join(
    rf"\x{2 * length:02x}[\x00-\x7f]{{{length}}}" for length in range(64)
)
_SIMPLE_FIELD_PATTERN = rf"\G(?:\x00|\x02(?:{_SHORT_ASCII_PATTERN}))"


def encode_payload(schema_id: int, values: Iterable[Column]) -> Column:
    """Encode string field values as a binary message payload."""

    def append_field(payload: Column, value: Column) -> Column:
        length = _to_varint(octet_length(value).cast("long") * 2)
        encoded = concat(lit(_STRING_BRANCH), length, value.cast("binary"))
        return concat(payload, coalesce(encoded, lit(_NULL_BRANCH)))

    header = _MAGIC_BYTE + schema_id.to_bytes(4, "big")
    return aggregate(array(*values), lit(header), append_field)


def extract_schema_id(payload: Column) -> Column:
    """Return the schema id from the payload header, or null if the header or body is missing."""
    is_framed = (octet_length(payload) > _HEADER_BYTES) & (
        substring(payload, 1, 1) == _MAGIC_BYTE
    )
    return when(is_framed, _from_hex(F.hex(substring(payload, 2, 4))))


def decode_values(payload: Column, field_count: Column) -> Column:
    """Decode the first ``field_count`` values of a payload, or return null if any fails.

    Payloads containing only nulls and short ASCII strings are split with a single regex,
    which is many times faster than parsing the length prefixes field by field.
    """

    def extract_values(fields: Column) -> Column:
        values = transform(
            F.slice(fields, 1, field_count),
            lambda field: when(field != "\0", substr(field, lit(3))),
        )
        return when(size(fields) >= field_count, values)

    body = substr(payload, lit(_HEADER_BYTES + 1)).cast("string")
    fast_path = _evaluate_once(
        regexp_extract_all(body, lit(_SIMPLE_FIELD_PATTERN), 0), extract_values
    )
    return coalesce(fast_path, _decode_length_prefixed_fields(payload, field_count))


def utf8_or_null(value: Column) -> Column:
    return try_validate_utf8(value.cast("string"))


def _decode_length_prefixed_fields(payload: Column, field_count: Column) -> Column:
    def make_state(position: Column, values: Column) -> Column:
        return struct(position.alias("position"), values.alias("values"))

    def read_field(state: Column, _: Column) -> Column:
        body_start = state["position"] + 1
        values = state["values"]

        def read_string(span: Column) -> Column:
            text = substring(payload, span["start"], span["length"]).cast("string")
            next_state = make_state(
                span["start"] + span["length"], array_append(values, text)
            )
            return when(is_valid_utf8(text), next_state)

        branch = substring(payload, state["position"], lit(1))
        state_after_null = make_state(
            body_start, array_append(values, lit(None).cast("string"))
        )
        return when(branch == _NULL_BRANCH, state_after_null).when(
            branch == _STRING_BRANCH,
            _evaluate_once(_locate_string(payload, body_start), read_string),
        )

    initial_state = make_state(lit(_HEADER_BYTES + 1), array().cast("array<string>"))
    return aggregate(array_repeat(lit(0), field_count), initial_state, read_field)[
        "values"
    ]


def _locate_string(payload: Column, position: Column) -> Column:
    """Return the span of the string whose length prefix is at ``position``, or null if invalid."""

    def parse_span(varint_hex: Column) -> Column:
        varint_size = (F.length(varint_hex) / 2).cast("int")
        # Use doubles to avoid overflow; they are exact for any length that fits in a payload.
        zigzag = aggregate(
            sequence(varint_size - 1, lit(0)),
            lit(0.0),
            lambda acc, i: acc * 128
            + _from_hex(substring(varint_hex, i * 2 + 1, 2)) % 128,
        )

        def validate_span(encoded_length: Column) -> Column:
            start = position + varint_size
            length = encoded_length / 2
            is_valid = (encoded_length % 2 == 0) & (
                start + length <= octet_length(payload) + 1
            )
            return when(
                is_valid,
                struct(start.alias("start"), length.cast("int").alias("length")),
            )

        return when(varint_hex != "", _evaluate_once(zigzag, validate_span))

    lookahead_hex = F.hex(substring(payload, position, lit(_MAX_VARINT_BYTES)))
    return _evaluate_once(
        regexp_extract(lookahead_hex, "^(?:[89A-F].)*+[0-7].", 0), parse_span
    )


def _to_varint(number: Column) -> Column:
    """Encode a number below 2**35 as a varint: 7-bit groups, least significant first."""

    def encode_byte(shift: int) -> Column:
        remaining = shiftright(number, shift)
        value = when(remaining < 128, remaining).otherwise(remaining % 128 + 128)
        encoded = unhex(F.hex(value))
        return when(remaining > 0, encoded).otherwise(lit(b"")) if shift else encoded

    return when(number < 128, char(number).cast("binary")).otherwise(
        concat(*(encode_byte(shift) for shift in range(0, 35, 7)))
    )


def _from_hex(digits: Column) -> Column:
    return conv(digits, 16, 10).cast("long")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``; Spark has no subexpression elimination in lambdas."""
    return transform(array(value), func)[0]
