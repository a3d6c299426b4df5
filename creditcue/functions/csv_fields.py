"""Strict parsing of one CSV line and its fields.

``from_csv`` repairs malformed quoting and requires a fixed schema. Neither suits the source files:
malformed lines must be detected, and the columns vary between files.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from creditcue.functions.months import MONTH_PATTERN
from creditcue.functions.text import matches_fully, strip_space

# An RFC 4180 field, quoted or unquoted. Possessive quantifiers keep matching linear on any input.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    has_valid_quoting = matches_fully(line, f"(?:{_FIELD})(?:,(?:{_FIELD}))*+")
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_id(field: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, or return null if invalid."""
    return when(matches_fully(field, "[0-9]{1,18}"), field.try_cast("bigint"))


def parse_index(field: Column) -> Column:
    """Remove whitespace and parse 1 to 9 ASCII digits as an int, or return null if invalid."""
    digits = strip_space(field)
    return when(matches_fully(digits, "[0-9]{1,9}"), digits.try_cast("int"))


def parse_period(field: Column) -> Column:
    """Return the field if it is a valid ``YYYY-MM`` month, otherwise null."""
    return when(matches_fully(field, MONTH_PATTERN), field)


def parse_date(field: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` string, or return null if it is not a valid calendar date."""
    return when(
        matches_fully(field, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        field.try_cast("date"),
    )
