"""Detect which log partitions have changed since a previous run, using only file metadata.

A log partitioned by day has one partition per day; any other log is treated as a single partition.
A partition's version is a hash of its file names, sizes and modification times.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Collection, Mapping
from datetime import date
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth import filesystem
from pageworth.config import Period

# Sentinel partition name for an unpartitioned log. Daily partitions are named by their ISO date.
UNPARTITIONED = "whole"

_DAY_FOLDER = re.compile(
    r"/day=(\d{4}-\d\d-\d\d|__HIVE_DEFAULT_PARTITION__)(?:/\w+=[^/]*)*$"
)


def partition_versions(df: DataFrame, period: Period | None = None) -> dict[str, str]:
    """Return the version of each log partition read by `df`, or an empty dict if not file-based.

    If `period` is given, days outside it are skipped without listing their directories.
    """
    files_by_dir = defaultdict(list)
    file_metadata = defaultdict(list)
    for path in filesystem.input_files(df):
        directory, name = unquote(path).rsplit("/", 1)
        files_by_dir[directory].append(name)
    partitions = {directory: _partition_name(directory) for directory in files_by_dir}
    if UNPARTITIONED not in partitions.values():
        start, end = (
            (period.first_day, period.last_day) if period else (date.min, date.max)
        )
        partitions = {
            dir_path: day
            for dir_path, day in partitions.items()
            if str(start) <= day <= str(end)
        }
    for directory, partition in partitions.items():
        file_stats = filesystem.sizes_and_times(df.sparkSession, directory)
        file_metadata[partition] += [
            (name, file_stats.get(name)) for name in files_by_dir[directory]
        ]
    if UNPARTITIONED in file_metadata:
        return {UNPARTITIONED: digest(sorted(file_metadata.items()))}
    return {day: digest(day, files) for day, files in file_metadata.items()}


def partition_predicate(names: Collection[str]) -> Column:
    """Build a partition-pruning predicate for rows in these partitions with a non-null `day`."""
    if UNPARTITIONED in names:
        return F.col("day").isNotNull()
    return F.col("day").isin([F.lit(name).try_cast("date") for name in sorted(names)])


def version_of_day(versions: Mapping[str, str]) -> Column:
    """Return a column that maps each row's `day` to its partition version."""
    if UNPARTITIONED in versions:
        return F.lit(versions[UNPARTITIONED])
    return F.create_map(*map(F.lit, chain(*versions.items())))[
        F.col("day").cast("string")
    ]


def digest(*values: object) -> str:
    """Return a short hash of the `repr` of plain values, safe to use as a directory name."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def _partition_name(directory: str) -> str:
    day_match = _DAY_FOLDER.search(directory)
    return day_match[1] if day_match else UNPARTITIONED
