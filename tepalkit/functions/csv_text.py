"""Strict validation of individual CSV lines.

Spark's CSV reader tolerates misplaced quotes and skips blank lines, so it cannot report why a line
is malformed. Here a field is either double-quoted, in which case it may contain commas and escaped
(doubled) quotes, or contains no quotes. The regexes use possessive quantifiers, so matching takes
linear time and constant stack space regardless of line length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
DECIMAL = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
NUMBER_FIELD = rf'(?:"(?:{DECIMAL})?+"|(?:{DECIMAL})?+)'


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_decimal(field: Column) -> Column:
    """Check for a number with optional sign, decimal point, exponent and space padding. Rejects NaN and Infinity."""
    return _full_match(field, DECIMAL)


def has_point_or_exponent(field: Column) -> Column:
    return field.contains(".") | field.contains("e") | field.contains("E")


def is_well_formed(line: Column, field_count: int | None = None) -> Column:
    """Check that the line is correctly quoted and has ``field_count`` fields, if specified."""
    quantifier = "*" if field_count is None else f"{{{field_count - 1}}}"
    return _full_match(line, f"{FIELD}(?:,{FIELD}){quantifier}+")


def is_record(line: Column, numbers: int) -> Column:
    """Check that the line has ``numbers`` decimal or empty fields followed by one text field."""
    return _full_match(line, f"(?:{NUMBER_FIELD},){{{numbers}}}+{FIELD}")


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into field values, returning null if it is empty or malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD}),"), 1
    )
    return (
        F.when(line == "", None)
        .when(~line.contains('"'), F.split(line, ","))
        .when(is_well_formed(line), F.transform(raw_fields, unquoted))
    )
