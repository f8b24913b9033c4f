"""Detect hot users (skewed keys too large for one task) and choose their time slice granularity.

Users are identified only by a hash bucket of their id, so the data collected and broadcast is
bounded by the number of buckets regardless of log size. A regular user who shares a bucket with a
hot user is also sliced, which adds a little overhead but does not affect results.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pageworth.config import Settings
from pageworth.functions.times import clamp, midnight
from pageworth.operators import layouts
from pageworth.operators.cleaning import PAGE_KEYS
from pageworth.operators.layouts import (
    Layout,
    HotSeconds,
    TimeSlices,
    WholeHistories,
    user_bucket,
)
from pageworth.runtime import among, materialize, scratch_scope, union_all

# Each of a user's events is compared with each of their visits, so a visit counts as many events.
VISIT_LOAD = 100
# Load aggregation levels: a user's full history, outlier timestamps, then ever finer time buckets.
SPANS = ("history", "stray", "era", "slice", "second")

_SAMPLED_ROWS_AT_LIMIT = 1000
_SAMPLED_PAGES_PER_PART = 32
_MIN_PART_LOAD = 250

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Activity:
    """A table where each row adds `load` to the user in column `user` at epoch second `time`."""

    rows: DataFrame
    user: str
    time: Column
    load: int = 1

    def timed(self, *keys: str) -> DataFrame:
        """Select `keys`, `user_id`, `time` and `load` for rows with a non-null time."""
        user = F.col(self.user).alias("user_id")
        load = F.lit(self.load).alias("load")
        df = self.rows.select(*keys, user, self.time.alias("time"), load)
        clamped_time = clamp(F.col("time"), midnight(date.min), midnight(date.max))
        return df.filter("time IS NOT NULL").withColumn("time", clamped_time)


def to_activity(cleaned_df: DataFrame) -> Activity:
    """Build an `Activity` from classified views, priced clicks or counted visits."""
    if "event_time" in cleaned_df.columns:
        return Activity(cleaned_df, "user_id", F.col("event_time"))
    return Activity(cleaned_df, "user_id", F.col("visit_start"), VISIT_LOAD)


def explode_spans(
    df: DataFrame, outlier_sql: str, spans: Sequence[str] = SPANS
) -> DataFrame:
    """Emit each row once per `span` that contains it, along with the span's `start`.

    `outlier_sql` is a predicate that matches outlier timestamps.
    """
    start_exprs = {
        "history": "0L",
        "stray": f"if({outlier_sql}, 0L, NULL)",
        "era": f"time - pmod(time, {layouts.ERA_S})",
        "slice": f"time - pmod(time, {layouts.SLICE_S})",
        "second": "time",
    }
    stack_args = ", ".join(f"'{span}', {start_exprs[span]}" for span in spans)
    stack_expr = f"stack({len(spans)}, {stack_args}) AS (span, start)"
    exploded_df = df.selectExpr(
        "*", stack_expr, "time AS first_time", "time AS last_time"
    )
    return exploded_df.filter("start IS NOT NULL")


def aggregate_loads(loads: DataFrame, *keys: str) -> DataFrame:
    """Aggregate loads to one row per user, span and any additional `keys`."""
    return loads.groupBy(*keys, "user_id", "span", "start").agg(
        F.expr("sum(load) AS load"),
        F.expr("min(first_time) AS first_time"),
        F.expr("max(last_time) AS last_time"),
    )


def estimate_loads(activities: Sequence[Activity], settings: Settings) -> DataFrame:
    """Sample the rows, scale their loads up to the full dataset and apply `explode_spans`."""
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / max(settings.max_user_rows, 1))
    samples = (replace(a, rows=a.rows.sample(fraction, seed=0)) for a in activities)
    sampled_df = union_all(*(sample.timed() for sample in samples))
    earliest, latest = layouts.plausible_time_range(settings.period)
    scaled_df = sampled_df.withColumn("load", F.col("load") / fraction)
    return explode_spans(scaled_df, f"time NOT BETWEEN {earliest} AND {latest}")


def choose_layout(loads: DataFrame, settings: Settings) -> Layout:
    """Return `WholeHistories` if every user fits in one task, else `TimeSlices` for the hot users.

    The per-span `loads` may be estimates. They only determine the layout; every row is processed
    either way.
    """
    overloads = _find_overloads(loads, settings)
    if not overloads.hot:
        return WholeHistories()
    logger.info("slicing hot users by time: %d buckets", len(overloads.hot))
    hot_seconds = None
    if overloads.piles:
        hot_seconds = HotSeconds(
            tuple(overloads.piles), parts=_parts_for(overloads.tallest_pile, settings)
        )
    return TimeSlices(
        settings.period,
        bursts=tuple(overloads.bursts),
        bursting=tuple(overloads.bursting),
        merge_copies=bool(hot_seconds),
        hot=tuple(overloads.hot),
        stray_times=tuple(overloads.stray_times),
        busy_eras=tuple(overloads.busy_eras),
        piles=hot_seconds,
    )


@scratch_scope()
def with_page_parts(
    layout: Layout,
    views: DataFrame | None,
    settings: Settings,
    order: tuple[str, ...] = PAGE_KEYS,
) -> Layout:
    """Choose the page boundaries used to range-partition hot seconds.

    No data is read if there are no hot seconds. If `order` has columns beyond the page keys, the
    views of a single page can be split too.
    """
    has_hot_seconds = isinstance(layout, TimeSlices) and layout.piles
    if not has_hot_seconds or views is None or "page_type" not in views.columns:
        return layout
    burst_user_views = views.filter(
        among(user_bucket(layouts.BURST_BUCKETS), layout.bursting)
    )
    hot_second_views = burst_user_views.filter(
        among("event_time", layout.piles.seconds)
    )
    pages = materialize(
        hot_second_views.filter("page_type IS NOT NULL").select(*order).distinct()
    )
    step = _SAMPLED_PAGES_PER_PART
    sample = pages.orderBy(F.xxhash64(*order)).take(
        step * _parts_for(pages.count(), settings)
    )
    boundaries = tuple(sorted(map(tuple, sample))[step::step])
    return replace(layout, piles=replace(layout.piles, pages=boundaries, order=order))


def _parts_for(load: float, settings: Settings) -> int:
    load_per_part = max(settings.max_user_rows / 2, _MIN_PART_LOAD)
    return min(math.ceil(load / load_per_part), layouts.MAX_PARTS)


def _find_overloads(loads: DataFrame, settings: Settings) -> Row:
    """Collect the user buckets and spans whose load exceeds `max_user_rows`, for `TimeSlices`."""

    def if_span(span: str, value: str) -> str:
        return f"if(span = '{span}', {value}, NULL)"

    outlier_range = f"array(min({if_span('stray', 'first_time')}), max({if_span('stray', 'last_time')}))"
    return (
        aggregate_loads(loads)
        .filter(f"load > {settings.max_user_rows:d}")
        .selectExpr(
            f"collect_set({user_bucket(layouts.USER_BUCKETS)}) AS hot",
            f"array_compact({outlier_range}) AS stray_times",
            f"collect_set({if_span('era', 'start')}) AS busy_eras",
            f"collect_set({if_span('slice', 'start')}) AS bursts",
            f"collect_set({if_span('slice', user_bucket(layouts.BURST_BUCKETS))}) AS bursting",
            f"collect_set({if_span('second', 'start')}) AS piles",
            f"max({if_span('second', 'load')}) AS tallest_pile",
        )
        .first()
    )
