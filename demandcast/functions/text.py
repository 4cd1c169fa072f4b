"""Cleaning and parsing of manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A CSV field is an optional quoted part, then anything up to a comma or line end. The possessive
# quantifiers keep the JVM's regex engine from recursing, so fields and records can be of any length.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD = rf"{_CSV_FIELD}(?:,{_CSV_FIELD})*+"


def clean_label(text: Column) -> Column:
    """Replace each run of characters other than ASCII letters and digits with one space, without trimming."""
    return F.regexp_replace(text, "[^a-zA-Z0-9]+", " ")


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format, returning null for invalid input."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_code(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits, optionally padded with spaces, as a bigint, returning null for invalid input."""
    return F.when(text.rlike(r"\A *+[0-9]{1,18} *+\z"), F.trim(text).try_cast("bigint"))


def split_csv_records(content: Column) -> Column:
    """Split CSV file content into records, preserving quotes and dropping the byte order mark and empty lines."""
    body = F.regexp_replace(content, r"\A﻿", "")
    return F.array_remove(F.regexp_extract_all(body, F.lit(_CSV_RECORD), 0), "")


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into a variable-length array of fields, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CSV_FIELD}),"), 1
    )


def csv_unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape its doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
