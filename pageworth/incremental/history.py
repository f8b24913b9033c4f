"""Store the cleaned rows ingested so far and find those that new rows can affect.

A new row at time `t` only affects the same user's activity from `t` onward: visits that end after
`t`, and whether the next view is a reload. Recomputing those visits requires the user's events
since the earliest one opened, plus the preceding view, which can be arbitrarily old. An index by
user and day provides this without rescanning older events. Older index days are skipped too: each
index row stores the last view before its day, and a separate table holds each user's latest view
to populate that field for new rows. Events and the index are partitioned by date range and user
bucket, so the lookback for a late-arriving row stays within its own bucket.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageworth import filesystem
from pageworth.config import Settings
from pageworth.functions.times import add_seconds
from pageworth.incremental.partitions import (
    prepare_bulk_load,
    hash_bucket_expr,
    by_time,
)
from pageworth.operators.attribution import VIEW_POSITION
from pageworth.operators.cleaning import PAGE_KEYS, VIEW
from pageworth.operators.clickstream import Clickstream, clean_logs
from pageworth.operators.lookups import join_few, look_up_few, prefilter_by_keys
from pageworth.operators.timeline import IS_VIEW
from pageworth.runtime import materialize, scratch_scope, union_all
from pageworth.sources.logs import Logs
from pageworth.sources.tables import TablePartition, StoredTable

_VIEW_COLUMNS = ("user_id", "event_time", *PAGE_KEYS)
_VISIT_COLUMNS = (
    "visit_id",
    "user_id",
    "day",
    "visit_start",
    "visit_duration",
    "visit_end",
)
_IS_VISIT = "event = 'visit'"
_VIEW_TYPE = "struct<event_time: bigint, page_type: int, page_id: string>"

_HISTORY_SCHEMA = {
    "event": "string",
    "user_id": "string",
    "event_time": "bigint",
    "request": "string",
    "page_type": "int",
    "page_id": "string",
    "price": "double",
    "visit_id": "bigint",
    "day": "date",
    "visit_start": "bigint",
    "visit_duration": "bigint",
    "visit_end": "bigint",
}
_INDEX_SCHEMA = {
    "user_id": "string",
    "day_number": "bigint",
    "step": "bigint",
    "first_time": "bigint",
    "first_opening": "bigint",
    "first_visit_day": "date",
    "last_view": _VIEW_TYPE,
    "view_before": _VIEW_TYPE,
}


def to_history_rows(
    logs: Logs, settings: Settings, with_requests: bool = False
) -> DataFrame:
    """Clean raw batch or streaming logs and convert them to the `History` schema.

    A visit's end time is used as its `event_time`.
    """
    views, clicks, visits = clean_logs(logs, settings)
    event_dfs = []
    if views is not None:
        request_expr = "request" if with_requests else "string(NULL) AS request"
        event_dfs.append(
            views.selectExpr(*_VIEW_COLUMNS, request_expr, f"'{VIEW}' AS event")
        )
    if clicks is not None:
        event_dfs.append(clicks)
    if visits is not None:
        ended_visits = visits.filter("visit_end IS NOT NULL")
        event_dfs.append(
            ended_visits.selectExpr("*", "'visit' AS event", "visit_end AS event_time")
        )
    rows = union_all(*event_dfs)
    missing_columns = [name for name in _HISTORY_SCHEMA if name not in rows.columns]
    return rows.withColumns(
        {name: F.lit(None).cast(_HISTORY_SCHEMA[name]) for name in missing_columns}
    )


@dataclass(frozen=True)
class RecomputeScope:
    """The data that must be recomputed for a step.

    Attributes:
        clickstream: visits that may have changed, with all the events they depend on. A user's
            earliest view may be included only for reload detection; if so, it has no `request`.
        users: `user_id` and `needed_from`, the time from which all of that user's events are
            included. `None` in the first step, when nothing is stored yet.
        first_time, first_visit_day: lower bounds on the affected events and visits. Filtering on
            these lets a scan skip the older files of a stored table.
    """

    clickstream: Clickstream
    users: DataFrame | None = None
    first_time: int | None = None
    first_visit_day: date | None = None


class History:
    """All rows ingested so far, stored under `path`."""

    def __init__(self, spark: SparkSession, path: str, settings: Settings) -> None:
        self.settings = settings
        make_table = partial(
            StoredTable, spark, bucket=hash_bucket_expr(["user_id"], settings)
        )
        index_span_expr = by_time("day_number * 86400", settings)
        self.index = make_table(
            filesystem.join(path, "index"), _INDEX_SCHEMA, span=index_span_expr
        )
        self.last_views = make_table(
            filesystem.join(path, "last_views"),
            {"user_id": "string", "view": _VIEW_TYPE},
            ["user_id"],
        )
        self.rows = make_table(
            filesystem.join(path, "rows"),
            _HISTORY_SCHEMA,
            snapshot_every=None,
            sorted_by="event_time",
            span=by_time("event_time", settings),
        )

    def affected_by(self, step: int) -> RecomputeScope:
        """Return the recompute scope for `step`, which must be indexed unless it is the first."""
        if step == self.rows.steps()[0]:
            return RecomputeScope(self._clickstream(self.rows.read(step)))

        users = materialize(self._reach(step))
        lower_bounds = users.agg(
            F.min("first_step"), F.min("needed_from"), F.min("first_visit_day")
        )
        first_step, first_time, first_day = lower_bounds.first()
        steps = [] if first_step is None else self.rows.steps()
        partitions = self.rows.parts_from(
            users.selectExpr("user_id", "needed_from AS event_time")
        )
        recent_rows = self.rows.changes(
            *(s for s in steps if first_step <= s <= step), parts=partitions
        )
        recent_rows = recent_rows.filter(F.col("event_time") >= F.lit(first_time))
        required_rows = (
            look_up_few(
                recent_rows,
                users.select("user_id", "since", "needed_from"),
                ["user_id"],
            )
            .filter(f"event_time >= if({_IS_VISIT}, since, needed_from)")
            .select(*_HISTORY_SCHEMA)
        )
        preceding_views = users.filter("last_view IS NOT NULL").selectExpr(
            "user_id", "last_view.*", f"'{VIEW}' AS event"
        )
        clickstream = self._clickstream(
            materialize(union_all(required_rows, preceding_views))
        )
        return RecomputeScope(clickstream, users, first_time, first_day)

    def not_taken_in(self, rows: DataFrame) -> DataFrame:
        """Return the rows from `to_history_rows` that have not been ingested yet.

        Uses a multiset difference, so an extra copy of a stored row counts as new. Only the
        partitions and time range that could contain a match are scanned.
        """
        incoming = materialize(rows.select(*_HISTORY_SCHEMA))
        min_time, max_time = incoming.agg(
            F.min("event_time"), F.max("event_time")
        ).first()
        stored = self.rows.read(parts=self.rows.parts_of(incoming))
        stored = stored.filter(
            F.col("event_time").between(F.lit(min_time), F.lit(max_time))
        )
        return incoming.exceptAll(
            prefilter_by_keys(stored, incoming, ["user_id", "event_time"]).select(
                *_HISTORY_SCHEMA
            )
        )

    @scratch_scope()
    def index_days(self, step: int) -> None:
        """Index the rows of `step` by user and day, which is all that `affected_by` needs."""
        if step not in self.index.steps():
            index_rows = self._index_rows(step).withColumn("step", F.lit(step))
            self.index.write(
                step, prepare_bulk_load(self.index, index_rows, self.settings)
            )

    def add_to_index(self, step: int) -> None:
        """Index the rows of `step` and record each user's latest view."""
        self.index_days(step)
        by_user = (
            self.index.changes(step).filter("last_view IS NOT NULL").groupBy("user_id")
        )
        latest_views = by_user.agg(F.max("last_view").alias("view"))
        self.last_views.write(
            step, prepare_bulk_load(self.last_views, latest_views, self.settings)
        )

    def indexed_steps(self) -> list[int]:
        return self.last_views.steps()

    def _index_rows(self, step: int) -> DataFrame:
        """Build an index row per user for each day with new rows and each later day with a view.

        This ensures that, for any day, one of the user's index rows from that day onward has the
        correct `view_before` for that day.
        """
        opening_time = add_seconds(
            F.col("visit_start"), F.lit(-self.settings.view_grace_s)
        )
        rows = self.rows.changes(step).withColumns(
            {"view": F.expr(VIEW_POSITION), "opens": opening_time}
        )
        if self.index.steps():
            rows = union_all(rows, self._neighbouring_views(step))
        day_number = F.expr(
            "coalesce(event_time, view.event_time) DIV 86400 AS day_number"
        )
        cumulative_window = Window.partitionBy("user_id").orderBy("day_number")
        preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            rows.groupBy("user_id", day_number)
            .agg(
                F.expr("min(event_time) AS first_time"),
                F.expr("min(opens) AS first_opening"),
                F.expr("min(day) AS first_visit_day"),
                F.expr("max(view) AS last_view"),
            )
            .withColumn("view_before", F.max("last_view").over(preceding_window))
            .withColumn("new_days", F.count("first_time").over(cumulative_window))
            .filter("new_days > 0")
        )

    def _neighbouring_views(self, step: int) -> DataFrame:
        """Return each affected user's last stored `view` before the new rows and per day since."""
        start_times = (
            self.rows.changes(step)
            .groupBy("user_id")
            .agg(F.expr("min(event_time) AS since"))
        )
        start_times = materialize(start_times)
        partitions = self.rows.parts(step)
        index_rows = self._days_from(start_times, "since", partitions, step)
        latest_views = self.last_views.read(
            parts={TablePartition(0, p.bucket) for p in partitions}
        )
        return union_all(
            index_rows.selectExpr(
                "user_id", "explode(array(last_view, view_before)) AS view"
            ).dropna(),
            join_few(latest_views, start_times, ["user_id"], "left_semi"),
        )

    def _reach(self, step: int) -> DataFrame:
        """Compute the lookback bounds for each user with new rows.

        `since` is the time of the earliest new row. `needed_from` covers its whole day, so the
        index can supply the preceding `last_view`. No required event was ingested before
        `first_step`.
        """
        start_times = (
            self.index.changes(step)
            .groupBy("user_id")
            .agg(F.expr("min(first_time) AS since"))
        )
        users = materialize(
            self._days_from(
                materialize(start_times), "since", self.index.parts(step), step
            )
            .groupBy("user_id", "since")
            .agg(
                F.expr("least(since, min(first_opening)) AS opening"),
                F.expr("min(first_visit_day) AS first_day"),
            )
        )
        partitions = self.index.parts_of(
            users.selectExpr("user_id", "opening DIV 86400 AS day_number")
        )
        is_before_opening_day = "view_before.event_time DIV 86400 < opening DIV 86400"
        return (
            self._days_from(users, "opening", partitions, step)
            .groupBy("user_id", "since", F.col("first_day").alias("first_visit_day"))
            .agg(
                F.expr("min(first_time) AS needed_from"),
                F.expr("min(step) AS first_step"),
                F.expr(
                    f"max(if({is_before_opening_day}, view_before, NULL)) AS last_view"
                ),
            )
        )

    def _days_from(
        self,
        users: DataFrame,
        time_col: str,
        partitions: set[TablePartition],
        step: int,
    ) -> DataFrame:
        """Read the index rows for materialized `users` from the day of `time_col` onward.

        The times in `time_col` must fall within `partitions`.
        """
        index_rows = self.index.read(step, self.index.parts_onward(partitions))
        return join_few(index_rows, users, ["user_id"]).filter(
            f"day_number >= {time_col} DIV 86400"
        )

    def _clickstream(self, rows: DataFrame) -> Clickstream:
        clicks = rows.filter(f"NOT ({IS_VIEW} OR {_IS_VISIT})")
        return Clickstream.from_cleaned(
            self.settings,
            views=rows.filter(IS_VIEW).select(*_VIEW_COLUMNS, "request"),
            clicks=clicks.select("event", "user_id", "event_time", "price"),
            visits=rows.filter(_IS_VISIT).select(*_VISIT_COLUMNS),
        )
