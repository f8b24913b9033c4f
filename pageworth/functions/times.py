"""Conversions between log timestamps and epoch seconds, independent of the session time zone."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_BEFORE_EPOCH = 62_135_596_800
_LONG_MAX = 2**63 - 1


def epoch_seconds(event_time: Column, tz: str) -> Column:
    """Convert a log timestamp to epoch seconds, rounding down; return null if it is invalid.

    Timezone-aware timestamps are absolute instants. Other values are wall-clock times in `tz`.
    """
    ts_ntz = event_time.try_cast("timestamp_ntz")
    offset = _fixed_offset(tz)
    if offset is None:
        ts_ntz = F.convert_timezone(F.lit(tz), F.lit("UTC"), ts_ntz)
        offset = 0
    # The cast truncates toward zero, so measure from year 1 to make it always round down.
    elapsed = (ts_ntz - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("bigint")
    instant = F.when(
        _is_zoned(event_time), F.unix_seconds(event_time.try_cast("timestamp_ltz"))
    )
    return instant.otherwise(elapsed - (_SECONDS_BEFORE_EPOCH + offset))


def local_date(seconds: Column, tz: str) -> Column:
    """Convert epoch seconds to a calendar date in `tz`."""
    utc = (
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + F.expr("INTERVAL 1 SECOND") * seconds
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc).cast("date")


def days_late(partition_date: Column, event_time: Column, tz: str) -> Column:
    """Return the days from the event date to its partition date; 0 if not late or unknown."""
    zoned_date = F.when(
        _is_zoned(event_time), local_date(epoch_seconds(event_time, tz), tz)
    )
    return F.greatest(
        F.datediff(partition_date, zoned_date.otherwise(event_time.cast("date"))),
        F.lit(0),
    )


def round_down(seconds: Column, step: int) -> Column:
    """Round `seconds` down to a multiple of `step`."""
    return seconds - F.pmod(seconds, F.lit(step))


def clamp(seconds: Column, earliest: int, latest: int) -> Column:
    return F.least(F.greatest(seconds, F.lit(earliest)), F.lit(latest))


def midnight(day: date) -> int:
    """Return the start of `day` in UTC as epoch seconds."""
    return (day - date(1970, 1, 1)).days * 86_400


def add_seconds(seconds: Column, delta: Column) -> Column:
    """Return `seconds + delta`, saturating on long overflow so a corrupt row cannot fail the job."""
    limit = F.when(delta > 0, _LONG_MAX).when(delta < 0, -_LONG_MAX)
    return F.coalesce(F.try_add(seconds, delta), F.when(seconds.isNotNull(), limit))


def _is_zoned(event_time: Column) -> Column:
    """Check for a timezone-aware type. Spark resolves this at planning time, at no per-row cost."""
    return F.typeof(event_time) == "timestamp"


def _fixed_offset(tz: str) -> int | None:
    """Return seconds east of UTC for a fixed offset (no per-row lookup needed), otherwise None."""
    match = re.fullmatch(r"([+-])(\d\d):(\d\d)", tz)
    if not match:
        return None
    seconds = int(match[2]) * 3600 + int(match[3]) * 60
    return seconds if match[1] == "+" else -seconds
