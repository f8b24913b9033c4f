"""Parse the lines of a text export into typed records using a declared schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.functions.text import csv_fields, parse_field, tab_fields, trim_line

# The schema of each export: field names and types, in column order.
SAMPLE_FIELDS = {
    "page_type": "int",
    "page_id": "string",
    "mean_value": "double",
    "n": "bigint",
    "sd": "double",
    "samples": "array<double>",
}
STATS_FIELDS = {
    "page_type": "int",
    "page_id": "string",
    "mean_value": "double",
    "n": "bigint",
    "n_positive": "bigint",
    "sd": "double",
}
LIST_FIELDS = {"id": "string", "numbers": "array<double>"}
REPORT_FIELDS = {
    "page_type": "int",
    "page_id": "string",
    "mean_value": "double",
    "n": "bigint",
    "sd": "double",
    "boot_median": "double",
    "ci_low": "double",
    "ci_high": "double",
}


@dataclass(frozen=True)
class ParsedLines:
    """Parsed `records` (`line_id` and the typed fields) and `rejected` lines (`line_id`, `line`).

    A field that cannot be parsed as its declared type is null; that alone does not reject the line.
    """

    records: DataFrame
    rejected: DataFrame


def parse_tsv(lines: DataFrame, schema: Mapping[str, str]) -> ParsedLines:
    """Parse tab-separated lines without header or quoting, rejecting those with too few fields."""
    tokenized = _with_fields(lines, tab_fields("line", len(schema)))
    is_complete = F.size("_fields") == len(schema)
    rejected = tokenized.filter(~is_complete)
    return ParsedLines(
        _cast_fields(tokenized.filter(is_complete), schema), rejected.drop("_fields")
    )


def parse_csv(lines: DataFrame, schema: Mapping[str, str]) -> ParsedLines:
    """Parse CSV exports, which may be concatenated and contain repeated headers.

    A valid record has exactly the declared fields, a first field of the declared type and no
    unclosed quote. Headers and empty lines are skipped; all other lines are rejected.
    """
    tokenized = _with_fields(lines, csv_fields("line"))
    first_field = parse_field(F.get("_fields", 0), next(iter(schema.values())))
    is_record = first_field.isNotNull() & (F.size("_fields") == len(schema))
    is_header = F.col("_fields").eqNullSafe(F.lit(list(schema)))
    rejected = tokenized.filter(~is_record & ~is_header & (trim_line("line") != ""))
    return ParsedLines(
        _cast_fields(tokenized.filter(is_record), schema), rejected.drop("_fields")
    )


def _with_fields(lines: DataFrame, fields: Column) -> DataFrame:
    # Wrap the split in `explode` so it runs once; a projection would be inlined into each filter.
    return lines.withColumn("_fields", F.explode(F.array(fields)))


def _cast_fields(tokenized: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    typed_cols = (
        parse_field(F.get("_fields", index), data_type).alias(name)
        for index, (name, data_type) in enumerate(schema.items())
    )
    return tokenized.select("line_id", *typed_cols)
