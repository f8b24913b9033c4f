"""Readers that load text exports as numbered lines or as CSV columns selected by header name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageworth import filesystem
from pageworth.functions.text import parse_field
from pageworth.operators.lookups import look_up
from pageworth.runtime import materialize, task_count

LINE_SCHEMA = "line_id bigint, line string"

# Exports below this size are repartitioned, as the scan has too few tasks for the per-line work.
SMALL_EXPORT_BYTES = 2**30
_BYTES_PER_TASK = 2**22


def read_lines(
    spark: SparkSession, location: str, table: str, numbered: bool = True
) -> DataFrame:
    """Read an export into `line_id` and `line` columns.

    Reads `<table>.parquet` if it exists under `location`. Otherwise `location` is read as a text
    file or a directory of text files. Numbering text lines requires materializing a copy, so their
    `line_id` is null unless `numbered` is true.
    """
    path = filesystem.join(location, f"{table}.parquet")
    if filesystem.exists(spark, path):
        lines = spark.read.schema(LINE_SCHEMA).parquet(path)
    elif numbered:
        path = location
        lines = read_text_lines(spark, location)
    else:
        raw_df = spark.read.text(str(location), lineSep="\n")
        return raw_df.selectExpr("bigint(NULL) AS line_id", "value AS line")
    size_bytes = filesystem.size_in_bytes(spark, path)
    if size_bytes >= SMALL_EXPORT_BYTES:
        return lines
    return lines.repartition(task_count(spark, size_bytes / _BYTES_PER_TASK), "line_id")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines of any length and number them from 1 across files, in file name order.

    Avoids a global sort of the lines by sorting only one row per file split to compute its offset.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = materialize(
        spark.read.text(str(path), lineSep="\n").selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "monotonically_increasing_id() AS position",
            "value AS line",
        )
    )
    splits = lines.groupBy(split_keys).agg(
        F.count("*").alias("size"), F.max("position").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy(split_keys)) - F.col("last")
    offsets = materialize(splits.select(*split_keys, offset.alias("shift")))
    return look_up(lines, offsets, split_keys).selectExpr(
        "position + shift AS line_id", "line"
    )


def read_named_columns(
    spark: SparkSession, path: str, fields: Mapping[str, str], names: Sequence[str]
) -> DataFrame:
    """Read the CSV columns listed in `names`, renaming and casting them to match `fields`.

    The files may contain extra columns, in any order, but must all have the same header. Values
    that cannot be parsed as the field's type become null.
    """
    if len(names) != len(fields):
        raise ValueError(f"name one column for each of {', '.join(fields)}")
    raw_df = spark.read.csv(str(path), header=True, escape='"', enforceSchema=False)
    return raw_df.select(
        *(
            parse_field(
                F.coalesce(raw_df[f"`{source_col}`"], F.lit("")), data_type
            ).alias(target_col)
            for source_col, (target_col, data_type) in zip(names, fields.items())
        )
    )
