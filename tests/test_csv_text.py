"""Test the CSV expressions exhaustively on short lines against a character-by-character reference parser."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from tepalkit.functions import csv_text
from tepalkit.runtime import local_frame
from tests.support import to_tuples


def generate_all_strings(spark, alphabet, max_length):
    texts = (
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    )
    return local_frame(spark, zip(texts), "text string")


def parse_fields(line):
    """Parse a CSV line into field values, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields


def is_parsable(text, target_type):
    try:
        target_type(text)
    except ValueError:
        return False
    return True


def test_line_parsing_matches_reference_parser(spark):
    line = F.col("text")
    exprs = (
        csv_text.split_fields(line),
        csv_text.is_well_formed(line, 2),
        csv_text.is_record(line, numbers=1),
    )
    for text, fields, has_two_fields, is_record in to_tuples(
        generate_all_strings(spark, '",1 ', 7).select(line, *exprs)
    ):
        expected = parse_fields(text) if text else None
        assert fields == expected, text
        assert has_two_fields == (len(expected or []) == 2), text
        assert is_record == (
            has_two_fields and (expected[0] == "" or is_parsable(expected[0], float))
        ), text


def test_numeric_detection_matches_python_parsing(spark):
    field = F.col("text")
    exprs = csv_text.is_decimal(field), csv_text.has_point_or_exponent(field)
    for text, is_decimal, is_fractional in to_tuples(
        generate_all_strings(spark, "1.eE+- ", 5).select(field, *exprs)
    ):
        assert is_decimal == is_parsable(text, float), text
        assert (is_decimal and not is_fractional) == is_parsable(text, int), text
