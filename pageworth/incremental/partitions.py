"""The partitions of stored tables. Their number is bounded by the settings alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pageworth.config import Settings
from pageworth.functions.times import midnight
from pageworth.sources.tables import StoredTable

# With more parts, a file per task and part would be too small.
MAX_PARTS_IN_PLACE = 32


def hash_bucket_expr(columns: Sequence[str], settings: Settings) -> str:
    return f"pmod(xxhash64({', '.join(columns)}), {settings.store_buckets:d})"


def by_day(day: str, settings: Settings) -> str:
    """The number of the run of `store_days` days that holds a date."""
    return by_time(f"unix_date({day}) * 86400L", settings)


def by_time(seconds: str, settings: Settings) -> str:
    """The same for epoch seconds. Times outside the period count with its first or last day."""
    first = midnight(settings.period.first_day)
    last = midnight(settings.period.last_day)
    within = f"least(greatest({seconds}, {first}L), {last}L) - {first}L"
    return f"({within}) DIV {settings.store_days * 86_400:d}"


def prepare_bulk_load(
    table: StoredTable, rows: DataFrame, settings: Settings
) -> DataFrame:
    """Spare a table's first step, which holds most of its rows, the shuffle before the write.

    The `rows` must lie in tasks of a fair size, as they do after a scan or an aggregation.
    """
    spans = (
        settings.period.last_day - settings.period.first_day
    ).days // settings.store_days + 1
    if table.steps() or spans * settings.store_buckets > MAX_PARTS_IN_PLACE:
        return rows
    return table.in_place(rows)
