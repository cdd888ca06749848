"""Spark SQL expressions for strictly validating and casting string fields.

Spark's built-in casts are too permissive for ingestion: they accept ``2025-03-10 x`` as
a date and ``1e3`` or ``NaN`` as numbers. Each value is therefore first validated against
the pattern for its declared type.
"""

from tillcast.schemas import Field

# Accepted boolean strings (case-insensitive).
TRUE_STRINGS = ("t", "true", "y", "yes", "on", "1")
FALSE_STRINGS = ("f", "false", "n", "no", "off", "0")

# Accepted number and date patterns; leading and trailing spaces are ignored.
_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]++",
    "double": "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def cast_field(field: Field) -> str:
    """Return SQL casting a valid field to its declared type. Nulls and empty strings yield null."""
    value_expr = f"nullif({field.name}, '')"
    if field.type == "string":
        return value_expr
    if field.type == "boolean":
        return _matches_pattern(value_expr, _case_insensitive_pattern(TRUE_STRINGS))
    return f"try_cast(trim({value_expr}) AS {field.type})"


def fits(field: Field) -> str:
    """Return a SQL predicate validating the field's type and constraints. It never yields null."""
    if field.type == "string":
        predicate = (
            f"length({field.name}) <= {field.max_length}"
            if field.max_length
            else "true"
        )
    elif field.type == "boolean":
        predicate = _matches_pattern(
            field.name, _case_insensitive_pattern(TRUE_STRINGS + FALSE_STRINGS)
        )
    else:
        predicate = f"{_matches_pattern(field.name, _TYPE_PATTERNS[field.type])} AND isnotnull({cast_field(field)})"
    return f"if({_is_empty(field)}, {not field.required}, {predicate})"


def get_validation_error(field: Field) -> str:
    """Return SQL that yields the field's validation error code, or null if it is valid."""
    error_code = "too_long" if field.type == "string" else f"bad_{field.type}"
    return f"if({fits(field)}, NULL, if({_is_empty(field)}, 'missing', '{error_code}'))"


def _is_empty(field: Field) -> str:
    return f"coalesce({field.name}, '') = ''"


def _matches_pattern(value_expr: str, pattern: str) -> str:
    return rf"{value_expr} RLIKE r'\A *+{pattern} *+\z'"


def _case_insensitive_pattern(alternatives: tuple[str, ...]) -> str:
    return f"(?i:{'|'.join(alternatives)})"
