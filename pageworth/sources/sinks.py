"""Writers for exporting results.

Writers fail if the output directory exists, unless asked to overwrite previous output.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pageworth import filesystem
from pageworth.functions.text import format_number_list, tab_field

_SPARK_FILE_PATTERN = re.compile(r"\.?(part-.*|_SUCCESS|_temporary)(\.crc)?")


def write_tsv(df: DataFrame, path: str, replace: bool = False) -> None:
    r"""Write TSV with no header or quoting, serializing nulls as `\N` and arrays as `[a,b]`."""
    columns = [
        (
            format_number_list(df[field.name])
            if isinstance(field.dataType, ArrayType)
            else df[field.name]
        )
        for field in df.schema
    ]
    lines = df.select(F.concat_ws("\t", *map(tab_field, columns)))
    lines.write.mode(_save_mode(df, path, replace)).text(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header in each file, preserving whitespace and doubling embedded quotes."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the Parquet partitions present in `df` (dynamic partition overwrite).

    New files are not visible until all tasks have succeeded.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(path)


def _save_mode(df: DataFrame, path: str, replace: bool) -> str:
    """Return the save mode, allowing overwrite only if `path` contains nothing but Spark output."""
    if not replace:
        return "errorifexists"
    for file_path in filesystem.find(df.sparkSession, path, "*"):
        if not _SPARK_FILE_PATTERN.fullmatch(file_path.rsplit("/", 1)[-1]):
            raise FileExistsError(
                f"not replacing {path}: {file_path} is not part of a result"
            )
    return "overwrite"
