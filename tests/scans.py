"""Track which files Spark actions scan by inspecting their physical plans."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

_LOG_FILE_PATTERN = re.compile(r"/(\w+)\.parquet/(?:day=([\d-]+)/)?[^/]+$")


@contextmanager
def log_scans() -> Iterator[Counter]:
    """Count scans per log and day for enclosed writes and collects, after partition pruning."""
    scans: Counter[tuple[str, str | None]] = Counter()
    original_collect = DataFrame.collect
    original_write = DataFrameWriter.parquet

    def record_scans(df: DataFrame) -> None:
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.getClass().getSimpleName() == "FileSourceScanExec":
                matches = map(_LOG_FILE_PATTERN.search, _iter_scanned_files(leaf))
                scans.update({match.groups() for match in matches if match})

    def record_and_collect(df):
        record_scans(df)
        return original_collect(df)

    def record_and_write(writer, *args, **kwargs):
        record_scans(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "collect", record_and_collect)
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield scans


def _iter_scanned_files(scan) -> Iterator[str]:
    files = scan.selectedPartitions().toPartitionArray()
    return (file.toPath().toString() for file in files)
