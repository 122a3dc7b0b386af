"""Expressions for parsing and formatting CSV text in a string column.

Spark's CSV source applies one column order to every file in a scan. These expressions allow each
file to be parsed using its own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote is special only at the start of a field. Possessive quantifiers prevent a stack overflow
# in the regex engine on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"


def split_csv_records(text: Column) -> Column:
    """Split CSV text with LF or CRLF line endings into non-empty records."""
    records = F.regexp_extract_all(
        text, F.lit(rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"), 1
    )
    return F.array_remove(records, "")


def parse_csv_fields(record: Column) -> Column:
    """Parse a CSV record into an array of unquoted field values."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def format_csv_field(value: Column) -> Column:
    """Format a value as a CSV field, quoting it if needed. Nulls become empty strings."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(field, r'^"((?:[^"]++|"")*+)"', "$1")
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
