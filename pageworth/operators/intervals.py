"""Sessionization, merging and overlap detection for per-user time intervals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth.functions.times import add_seconds
from pageworth.operators.clickstream import Cohort
from pageworth.operators.layouts import Aggregate, Layout
from pageworth.operators.sequences import Sequences, agg_preceding, agg_cumulative


def chain_intervals(layout: Layout, df: DataFrame, **aggs: Aggregate) -> DataFrame:
    """Transitively merge each user's intervals that overlap by at least one second.

    `df` must be partitioned by `layout.place` and hold non-empty, half-open intervals
    `[event_time, end_time)`. This is a gaps-and-islands pass with no self-join: in start order, an
    interval begins a new group if all earlier ones have ended. The result has `user_id`,
    `event_time`, `end_time` and the aggregates in `aggs`.

    A time-sliced user's intervals are first merged within each slice. The merged intervals all
    start in different seconds, so there are few enough for a final merge in one task.
    """
    merged_df = _chain_within_groups(df, layout.keys, aggs)
    if len(layout.keys) > 1:
        merged_df = _chain_within_groups(merged_df, ["user_id"], aggs)
    return merged_df


def sessionize(
    layout: Layout, df: DataFrame, gap_s: int, **aggs: Aggregate
) -> DataFrame:
    """Group each user's activity into sessions with inactivity gaps of at most `gap_s` seconds.

    `df` must be partitioned by `layout.place`. Each row spans `event_time` to `last_time`, so it
    can be a single event or an existing session. The result has `user_id`, `first_time`,
    `last_time` and the aggregates in `aggs`.
    """
    padded_df = df.withColumn("end_time", F.col("last_time") + (gap_s + 1))
    return chain_intervals(layout, padded_df, last_time=F.max, **aggs).select(
        "user_id", F.col("event_time").alias("first_time"), "last_time", *aggs
    )


def merge_visits(cohort: Cohort) -> DataFrame:
    """Merge overlapping visits, keeping the smallest id and counting the visits in `members`."""
    visits = cohort.visits.filter("visit_end > visit_start").selectExpr(
        "user_id", "visit_start AS event_time", "visit_end AS end_time", "visit_id"
    )
    partitioned_df = cohort.layout.place(visits, end_time=F.max, visit_id=F.min)
    return chain_intervals(
        cohort.layout, partitioned_df, visit_id=F.min, copies=F.sum
    ).selectExpr(
        "visit_id",
        "user_id",
        "event_time AS visit_start",
        "try_subtract(end_time, event_time) AS visit_duration",
        "copies AS members",
    )


def visit_overlaps(cohort: Cohort) -> DataFrame:
    """Return pairs of a user's visits that could match the same view, with the overlap in seconds.

    Two windows overlap if and only if one starts inside the other, so each window start is treated
    as an event and range-joined to the windows that contain it. When many start in the same second,
    the layout distributes them across tasks and replicates the windows to each.
    """
    # Shift windows by the grace period so they begin at the visit start, as the layout expects.
    grace_s = cohort.settings.view_grace_s
    window_end = add_seconds(F.col("visit_end"), F.lit(grace_s))
    windows = cohort.visits.withColumn("closes", window_end).filter(
        "visit_start < closes"
    )
    window_starts = windows.selectExpr(
        "user_id",
        "visit_start AS event_time",
        "visit_id AS later_id",
        "visit_end AS later_end",
    )
    pairs = cohort.layout.join_intervals(
        cohort.layout.place(window_starts),
        windows,
        F.col("visit_start"),
        F.col("closes"),
        F.expr("event_time > visit_start OR later_id > visit_id"),
    )
    overlap_expr = "try_subtract(least(visit_end, later_end), event_time)"
    return pairs.selectExpr(
        "least(visit_id, later_id) AS visit_id",
        "greatest(visit_id, later_id) AS other_visit_id",
        "user_id",
        f"try_add({overlap_expr}, {grace_s:d}) AS view_overlap_s",
        f"greatest({overlap_expr}, 0) AS click_overlap_s",
    )


def _chain_within_groups(
    intervals: DataFrame, keys: Sequence[str], aggs: Mapping[str, Aggregate]
) -> DataFrame:
    sequences = Sequences(keys, ["event_time"])
    df = sequences.fold(intervals, reached=agg_preceding(F.max, "end_time"))
    group_start_expr = "if(reached IS NULL OR reached <= event_time, event_time, NULL)"
    df = sequences.fold(df, chain_start=agg_cumulative(F.max, group_start_expr))
    return df.groupBy(*keys, F.col("chain_start").alias("event_time")).agg(
        F.max("end_time").alias("end_time"),
        *(agg_fn(name).alias(name) for name, agg_fn in aggs.items()),
    )
