"""Strict parsing and formatting of exported text lines.

Spark's casts and CSV reader are too permissive: they accept `NaN`, `1d` or a line with a missing
field. Each value is therefore validated against a regex first. The patterns use possessive
quantifiers, which keep matching linear and avoid stack overflows on lines of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_FIELD = r"\N"

_INTEGER = r"-?[0-9]++"
_DECIMAL = r"-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_JSON_SPACE = r"[ \t\r\n]*+"
_JSON_NUMBER = (
    rf"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+{_JSON_SPACE}"
)
_JSON_NUMBERS = rf"(?:{_JSON_NUMBER}(?:,{_JSON_SPACE}{_JSON_NUMBER})*+)?"
_NUMBER_LIST = rf"{_JSON_SPACE}\[{_JSON_SPACE}{_JSON_NUMBERS}\]{_JSON_SPACE}"
_IN_QUOTES = r'(?:[^"]++|"")*+'
_CSV_FIELD = rf'(?:"{_IN_QUOTES}"|(?!"))[^,]*+'


def trim_line(line: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and carriage returns."""
    return F.btrim(line, F.lit(" \t\r"))


def tab_fields(line: Column | str, max_fields: int) -> Column:
    """Split the trimmed line into at most `max_fields` fields; the last keeps any extra tabs."""
    return F.split(trim_line(line), "\t", max_fields)


def csv_fields(line: Column | str) -> Column:
    """Split the trimmed CSV line into unquoted fields; return null for an unterminated quote."""
    terminated_line = F.concat(trim_line(line), F.lit(","))
    fields = F.regexp_extract_all(terminated_line, F.lit(f"({_CSV_FIELD}),"), 1)
    return F.when(~terminated_line.contains('"'), F.split(trim_line(line), ",")).when(
        _full_match(terminated_line, f"(?:{_CSV_FIELD},)++"),
        F.transform(fields, _unquote),
    )


def parse_field(text: Column, data_type: str) -> Column:
    """Strictly parse `text` as the DDL type `data_type`; return null if it is invalid."""
    if data_type == "string":
        return text
    if data_type == "array<double>":
        return parse_number_list(text)
    pattern = {"int": _INTEGER, "bigint": _INTEGER, "double": _DECIMAL}[data_type]
    return F.when(_full_match(text, pattern), text.try_cast(data_type))


def parse_number_list(text: Column) -> Column:
    """Parse a JSON array of numbers as `array<double>`; return null for any other input."""
    return F.when(_full_match(text, _NUMBER_LIST), F.from_json(text, "array<double>"))


def format_number_list(numbers: Column) -> Column:
    """Format an array as `[1.5,0.0]`, with enough precision for the doubles to round-trip."""
    return F.concat(
        F.lit("["), F.array_join(numbers.cast("array<string>"), ","), F.lit("]")
    )


def tab_field(value: Column) -> Column:
    """Format a value as a TSV field.

    The format has no quoting, so tabs and line breaks are percent-encoded, as they would be in the
    URLs that page ids come from.
    """
    text = value.cast("string")
    for separator in "\t\n\r":
        text = F.replace(text, F.lit(separator), F.lit(f"%{ord(separator):02X}"))
    return F.coalesce(text, F.lit(NULL_FIELD))


def escape_page_id(page_id: Column) -> Column:
    """Escape tabs and line breaks in a page id without introducing collisions.

    Each becomes `#` followed by its hex code. Ids never contain `#`, since it ends a URL path.
    """
    for separator in "\t\n\r":
        page_id = F.replace(page_id, F.lit(separator), F.lit(f"#{ord(separator):02X}"))
    return page_id


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_IN_QUOTES})"(.*)'
    content = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(content, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)
