"""Partitioning strategies for distributing user events across tasks.

Almost all of the analysis runs within a single user's history, so for regular users the cheapest
layout is one shuffle by user. A crawler or shared cookie can account for a large share of the log
and cause skew, so the histories of such hot users are split into time slices. Both layouts expose
the same operations, read each log once and produce the same results; `hot_users` chooses between
them.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.config import Period
from pageworth.functions.times import clamp, midnight, round_down
from pageworth.operators.cleaning import PAGE_KEYS
from pageworth.operators.sequences import Sequences
from pageworth.runtime import among, shared_shuffle, task_count
from pageworth.sources.literals import literal_rows

Aggregate = Callable[[str], Column]

SLICE_S = 300
ERA_S = SLICE_S * 2**12
# Maximum number of sub-partitions per second, applied separately to views and to other rows.
MAX_PARTS = 512

USER_BUCKETS = 2**20
BURST_BUCKETS = 2**12
# A longer list of buckets would slow down query planning, so it is broadcast-joined instead.
MAX_BUCKETS_IN_FILTER = 1000

# Sentinel `time_slice` for users who are not hot.
UNSLICED = -(2**62)
# Timestamps further than this outside the period's partition dates are treated as clock errors.
PERIOD_MARGIN = timedelta(days=7)

_SLICE_START = f"floor(time_slice / {2 * MAX_PARTS})"
_COPIES_PER_TASK = 100_000


def user_bucket(num_buckets: int) -> str:
    """Return SQL for the hash bucket of `user_id`. `num_buckets` must be a power of two."""
    return f"(xxhash64(user_id) & {num_buckets - 1})"


class Layout(ABC):
    """A partitioning strategy for rows that have a `user_id` and an `event_time`."""

    keys: tuple[str, ...]

    @abstractmethod
    def place(self, rows: DataFrame, **aggs: Aggregate) -> DataFrame:
        """Partition `rows` by `keys` and add `copies`, the number of input rows each represents.

        A layout may collapse rows that match on all columns except those in `aggs`, which are then
        aggregated. Callers must retain the `keys` columns for the other layout operations.
        """

    @abstractmethod
    def unfold(self, rows: DataFrame) -> DataFrame:
        """Repeat each row returned by `place` according to its `copies` count."""

    @abstractmethod
    def sequences(
        self, within: Sequence[str], order: Sequence[str], descending: bool = False
    ) -> Sequences:
        """Group the output of `place` by user and `within`, sorted by `event_time` then `order`."""

    @abstractmethod
    def spread(self, intervals: DataFrame, start: Column, end: Column) -> DataFrame:
        """Replicate each interval with the `keys` of every partition where it could match a row."""

    def join_intervals(
        self,
        rows: DataFrame,
        intervals: DataFrame,
        start: Column,
        end: Column,
        condition: Column | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Range-join rows from `place` to their user's intervals on `start <= event_time < end`.

        `how` is `inner`, `left`, `left_anti` or `right`. A right join keeps every interval, but
        may emit several unmatched rows for it, even if it also has matches.
        """
        intervals = self.spread(intervals, start, end)
        key_aliases = {key: f"_other_{key}" for key in self.keys}
        if how == "right":
            rows = rows.withColumnsRenamed(key_aliases)
        else:
            intervals = intervals.withColumnsRenamed(key_aliases)
        time = F.col("event_time")
        join_expr = F.expr(
            " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
        )
        join_expr &= (time >= start) & (time < end)
        if condition is not None:
            join_expr &= condition
        # Use a sort-merge join: both sides grow with the logs, and rows are already partitioned.
        return rows.join(intervals.hint("merge"), join_expr, how).drop(
            *key_aliases.values()
        )


@dataclass(frozen=True)
class WholeHistories(Layout):
    """Layout that keeps all of a user's rows in one partition."""

    keys = ("user_id",)

    def place(self, rows: DataFrame, **aggs: Aggregate) -> DataFrame:
        return rows.repartition(*self.keys).withColumn("copies", F.expr("1L"))

    def unfold(self, rows: DataFrame) -> DataFrame:
        return rows

    def sequences(
        self, within: Sequence[str], order: Sequence[str], descending: bool = False
    ) -> Sequences:
        return Sequences(["user_id", *within], ["event_time", *order], descending)

    def spread(self, intervals: DataFrame, start: Column, end: Column) -> DataFrame:
        return intervals


@dataclass(frozen=True)
class HotSeconds:
    """The `seconds` in which a single user has too many distinct rows for one task.

    Their views are range-partitioned at the boundaries in `pages`, which are values of the `order`
    columns. Other rows are hashed into `parts` buckets, numbered after the view ranges.
    """

    seconds: tuple[int, ...]
    pages: tuple[tuple, ...] = ()
    parts: int = 1
    order: tuple[str, ...] = PAGE_KEYS

    @property
    def count(self) -> int:
        return len(self.pages) + 1 + self.parts

    def part_of(self, columns: Sequence[str]) -> Column:
        bucket = len(self.pages) + 1 + F.pmod(F.xxhash64(*columns), F.lit(self.parts))
        if "page_type" not in columns:
            return bucket
        return F.when(F.isnull("page_type"), bucket).otherwise(
            self._search(0, len(self.pages))
        )

    def _search(self, low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        boundary = (
            F.lit(value).alias(name) for name, value in zip(self.order, self.pages[mid])
        )
        lower_half = F.when(
            F.struct(*self.order) < F.struct(*boundary), self._search(low, mid)
        )
        return lower_half.otherwise(self._search(mid + 1, high))


@dataclass(frozen=True)
class TimeSlices(Layout):
    """Layout that splits hot users' rows into `SLICE_S`-second slices and leaves others unsliced.

    Attributes:
        period: timestamps far outside this period are clamped to the outermost slices. This bounds
            the number of slices even with invalid timestamps or durations.
        bursts: start times of the slices that are split further, into single seconds.
        bursting: hash buckets (out of `BURST_BUCKETS`) of the users that `bursts` applies to.
            `None` means all hot users.
        merge_copies: collapse duplicate rows into counts before the shuffle, since slicing cannot
            separate them.
        hot: hash buckets (out of `USER_BUCKETS`) of the hot users. `None` means all users.
        stray_times: outlier timestamps to extend the sliced range to when too many rows fall
            outside the period. Slices in the extended range (eras) are `ERA_S` seconds long.
        busy_eras: start times of the eras that are split into regular slices.
        piles: hot seconds within bursts, which are split into sub-partitions.
    """

    period: Period
    bursts: tuple[int, ...] = ()
    bursting: tuple[int, ...] | None = None
    merge_copies: bool = False
    hot: tuple[int, ...] | None = None
    stray_times: tuple[int, ...] = ()
    busy_eras: tuple[int, ...] = ()
    piles: HotSeconds | None = None

    keys = ("user_id", "time_slice")

    def place(self, rows: DataFrame, **aggs: Aggregate) -> DataFrame:
        if self.merge_copies:
            rows = rows.groupBy(
                *(name for name in rows.columns if name not in aggs)
            ).agg(
                *(agg_fn(name).alias(name) for name, agg_fn in aggs.items()),
                F.expr("count(*) AS copies"),
            )
        else:
            rows = rows.withColumn("copies", F.expr("1L"))
        time = self._clamp(F.col("event_time"))
        part = F.lit(0)
        if self.piles:
            part = F.when(self._is_pile, self.piles.part_of(rows.columns)).otherwise(
                part
            )
        rows = self._for_hot_users(rows, "time_slice", round_down(time, self._longest))
        for is_split, _, step in self._cuts:
            subslice = F.when(is_split, round_down(time, step)).otherwise(
                F.col("time_slice")
            )
            rows = rows.withColumn("time_slice", subslice)
        return self._shuffled(rows.withColumn("_part", part))

    def unfold(self, rows: DataFrame) -> DataFrame:
        if not self.merge_copies:
            return rows
        batches = F.expr(f"sequence(copies, 1, -{_COPIES_PER_TASK})")
        repeats = F.expr(f"sequence(1, least(_remaining, {_COPIES_PER_TASK}))")
        return (
            rows.withColumn("_remaining", F.explode(batches))
            .repartition(task_count(rows.sparkSession), *self.keys, "_remaining")
            .withColumn("_repeat", F.explode(repeats))
            .drop("_remaining", "_repeat")
        )

    def sequences(
        self, within: Sequence[str], order: Sequence[str], descending: bool = False
    ) -> Sequences:
        return Sequences(
            ["user_id", *within],
            ["event_time", *order],
            descending,
            slice="time_slice",
            partitioned_by=self.keys,
            sliced=f"time_slice != {UNSLICED}",
            tied_slices=_SLICE_START if self.piles and not order else None,
        )

    def spread(self, intervals: DataFrame, start: Column, end: Column) -> DataFrame:
        first = self._clamp(start)
        last = self._clamp(end)
        slice_start = F.col("time_slice")
        # An empty interval matches no rows, but gets one slice so that a right join preserves it.
        last = F.when(start < end, last).otherwise(first)
        slices = F.sequence(
            round_down(first, self._longest), last, F.lit(self._longest)
        )
        sliced_df = self._for_hot_users(intervals, "time_slice", slices)
        sliced_df = sliced_df.withColumn("time_slice", F.explode_outer("time_slice"))
        for is_split, length, step in self._cuts:
            bounds = F.greatest(round_down(first, step), slice_start), F.least(
                last, slice_start + (length - 1)
            )
            subslices = F.when(is_split, F.sequence(*bounds, F.lit(step))).otherwise(
                F.array(slice_start)
            )
            sliced_df = sliced_df.withColumn("time_slice", F.explode(subslices))
        part = F.lit(0)
        if self.piles:
            last_part = F.when(self._is_pile, self.piles.count - 1).otherwise(0)
            part = F.explode(F.sequence(part, last_part))
        return self._shuffled(sliced_df.withColumn("_part", part))

    def _shuffled(self, rows: DataFrame) -> DataFrame:
        """Encode the slice start and sub-partition as one sortable id, then shuffle by `keys`."""
        slice_id = F.expr(f"coalesce(time_slice * {2 * MAX_PARTS} + _part, {UNSLICED})")
        return shared_shuffle(
            rows.withColumn("time_slice", slice_id).drop("_part"), self.keys
        )

    def _for_hot_users(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add a column that is `value` for hot users and null for all others."""
        if self.hot is None:
            return rows.withColumn(name, value)
        bucket = user_bucket(USER_BUCKETS)
        if len(self.hot) <= MAX_BUCKETS_IN_FILTER:
            return rows.withColumn(name, F.when(among(bucket, self.hot), value))
        hot_buckets = literal_rows(
            rows.sparkSession, list(zip(self.hot)), "_bucket bigint"
        )
        joined_df = rows.join(
            F.broadcast(hot_buckets), F.expr(f"{bucket} = _bucket"), "left"
        )
        return joined_df.withColumn(name, F.when(F.isnotnull("_bucket"), value)).drop(
            "_bucket"
        )

    @property
    def _longest(self) -> int:
        return ERA_S if self.stray_times else SLICE_S

    @property
    def _cuts(self) -> list[tuple[Column, int, int]]:
        """Split rules as (predicate, slice length, sub-slice length), from coarse to fine."""
        splits = []
        if self.stray_times:
            earliest, latest = plausible_time_range(self.period)
            era_starts = {
                *range(earliest - earliest % ERA_S, latest + 1, ERA_S),
                *self.busy_eras,
            }
            splits.append((among("time_slice", era_starts), ERA_S, SLICE_S))
        if self.bursts:
            splits.append(
                (among("time_slice", self.bursts) & self._is_bursting, SLICE_S, 1)
            )
        return splits

    @property
    def _is_pile(self) -> Column:
        return among("time_slice", self.piles.seconds) & self._is_bursting

    @property
    def _is_bursting(self) -> Column:
        if self.bursting is None:
            return F.lit(True)
        return among(user_bucket(BURST_BUCKETS), self.bursting)

    def _clamp(self, time: Column) -> Column:
        bounds = [*plausible_time_range(self.period), *self.stray_times]
        return clamp(time, min(bounds), max(bounds))


def plausible_time_range(period: Period) -> tuple[int, int]:
    """Return the epoch-second bounds expected for the period's rows, barring clock errors."""
    return midnight(period.first_day - PERIOD_MARGIN), midnight(
        period.last_day + PERIOD_MARGIN
    )
