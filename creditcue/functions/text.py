"""Normalisation of categorical codes and numbers stored as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substring,
    translate,
    when,
)

# Unicode whitespace (highest code point U+3000), plus the four ASCII separator control characters.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_NUMBER = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
# Captures the sign, integer part without leading zeros, and fraction without trailing zeros.
_NUMBER_PARTS = r"\A(-?)0*([1-9][0-9]*|0)(?:\.0+|(\.[0-9]*[1-9])0*)?\z"


def matches_fully(text: Column, pattern: str) -> Column:
    """True where all of ``text`` matches ``pattern``; an extra trailing newline is rejected."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip_space(text: Column | str) -> Column:
    """Remove all whitespace from ``text``, including internal whitespace."""
    text = (col(text) if isinstance(text, str) else text).cast("string")
    # Fast path: most codes are visible ASCII, and the regex check is cheaper than ``translate``.
    return when(text.rlike("[^!-~]"), translate(text, _WHITE_SPACE, "")).otherwise(text)


def to_number(text: Column | str) -> Column:
    """Parse a plain decimal, ignoring whitespace. Placeholders like ``NA`` and ``?`` become null.

    A cast alone would also accept ``NaN``, ``1e3`` and ``4d``.
    """
    text = (col(text) if isinstance(text, str) else text).cast("string")
    stripped = translate(text, _WHITE_SPACE, "")
    # ``regexp_substr`` is equivalent, but evaluates its input twice.
    number = get(regexp_extract_all(stripped, lit(_NUMBER), 0), 0)
    # Fast path: most values are digits with leading spaces, which can be cast directly.
    return when(matches_fully(text, " *[0-9]+"), text).otherwise(number).cast("double")


def shorten_number(text: Column) -> Column:
    """Normalise numeric strings so that ``01`` and ``1.0`` become ``1``; other text is unchanged.

    Uses string operations to avoid floating-point precision loss on long codes.
    """
    return regexp_replace(regexp_replace(text, _NUMBER_PARTS, "$1$2$3"), r"\A-0\z", "0")


def recode(code: Column, mapping: dict[str, str]) -> Column:
    """Replace codes according to ``mapping``, leaving unmapped codes unchanged."""
    result = code
    for old, new in mapping.items():
        result = when(code == old, new).otherwise(result)
    return result


def indicator_name(column_name: Column, category: Column) -> Column:
    """Build a deterministic name for a category's indicator column.

    Spark column names are case-insensitive and treat dots specially, so only short uppercase codes
    are used verbatim (``gender_F``). Other categories get an alphanumeric prefix for readability
    and a hash suffix to avoid collisions (``gender_f_252f10c83610``).
    """
    prefix = substring(regexp_replace(category, "[^A-Za-z0-9]", ""), 1, 16)
    digest = substring(sha2(category, 256), 1, 12)
    suffix = when(~matches_fully(category, "[A-Z0-9]{1,16}"), digest)
    return concat_ws("_", column_name, prefix, suffix)
