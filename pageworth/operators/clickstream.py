"""A container for the cleaned logs, used as the input to every job's per-user transformations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth.config import DEFAULTS, Settings
from pageworth.operators.cleaning import classify_views, clean_visits, price_clicks
from pageworth.operators.hot_users import (
    to_activity,
    choose_layout,
    estimate_loads,
    with_page_parts,
)
from pageworth.operators.kept_logs import CachedLog, refresh_cached_logs
from pageworth.operators.layouts import Layout
from pageworth.operators.load_profile import LoadProfile
from pageworth.operators.lookups import prefilter_by_keys
from pageworth.runtime import run_concurrently, union_all
from pageworth.sources.logs import ALL_LOGS, CLICK_LOGS, Logs, read_logs


@dataclass(frozen=True)
class Cohort:
    """Classified views, priced clicks and valid visits for a set of users, with a partition layout.

    A field is `None` if its log was not read.
    """

    views: DataFrame | None
    clicks: DataFrame | None
    visits: DataFrame | None
    settings: Settings
    layout: Layout


@dataclass(frozen=True)
class Clickstream(Cohort):
    """The cohort of a site's users, with a partition layout suited to their activity levels.

    The `layout` is chosen from the logs' `LoadProfile`, with a narrow scan of any unprofiled days.
    It never affects results, so the layout of an earlier clickstream can be passed in instead.
    """

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        location: str,
        settings: Settings = DEFAULTS,
        log_names: Sequence[str] = ALL_LOGS,
        layout: Layout | None = None,
        site: str | None = None,
    ) -> Clickstream:
        """Read and clean the named logs at `location`, reusing days cached in `settings.stages`."""
        raw_logs = read_logs(spark, location, log_names, settings, site)
        if not settings.stages:
            return cls.from_logs(raw_logs, settings, layout, location)
        return cls.from_kept(
            refresh_cached_logs(raw_logs, location, settings, site), settings, layout
        )

    @classmethod
    def from_kept(
        cls,
        cached_logs: Mapping[str, CachedLog],
        settings: Settings,
        layout: Layout | None = None,
    ) -> Clickstream:
        """Build a clickstream from the result of `refresh_cached_logs`."""
        if layout:
            return cls(*_read_cached_logs(cached_logs), settings, layout)
        loads = union_all(*(log.loads() for log in cached_logs.values()))
        return cls.from_cleaned(settings, *_read_cached_logs(cached_logs), loads)

    @classmethod
    def from_logs(
        cls,
        logs: Logs,
        settings: Settings = DEFAULTS,
        layout: Layout | None = None,
        location: str | None = None,
    ) -> Clickstream:
        """Clean raw logs from any source. If given, `location` is checked for a load profile."""
        if layout:
            return cls(*clean_logs(logs, settings), settings, layout)
        spark = next(iter(logs.values())).sparkSession
        layout, (views, clicks, visits) = run_concurrently(
            spark,
            lambda: choose_layout(
                LoadProfile(spark, location, settings).loads(logs), settings
            ),
            lambda: clean_logs(logs, settings),
        )
        return cls(
            views, clicks, visits, settings, with_page_parts(layout, views, settings)
        )

    @classmethod
    def from_cleaned(
        cls,
        settings: Settings,
        views: DataFrame | None = None,
        clicks: DataFrame | None = None,
        visits: DataFrame | None = None,
        loads: DataFrame | None = None,
    ) -> Clickstream:
        """Wrap already cleaned DataFrames. If `loads` is omitted, it is estimated by sampling."""
        activities = [
            to_activity(df) for df in (views, clicks, visits) if df is not None
        ]
        loads = estimate_loads(activities, settings) if loads is None else loads
        layout = with_page_parts(choose_layout(loads, settings), views, settings)
        return cls(views, clicks, visits, settings, layout)

    def narrowed_to(self, users_df: DataFrame) -> Clickstream:
        """Prefilter to the users in the materialized `users_df` if cheap; other users may remain."""
        dfs = (self.views, self.clicks, self.visits)
        filtered_dfs = (
            None if df is None else prefilter_by_keys(df, users_df, ["user_id"])
            for df in dfs
        )
        return Clickstream(*filtered_dfs, self.settings, self.layout)

    def per_user(self, transform: Callable[[Cohort], DataFrame]) -> DataFrame:
        """Apply `transform`. Each output row must depend on the rows of only one user."""
        return transform(self)


def clean_logs(logs: Logs, settings: Settings) -> tuple[DataFrame | None, ...]:
    """Clean batch or streaming logs into (views, clicks, visits), with `None` for a missing log."""
    views = clicks = visits = None
    if "page_views" in logs:
        views = classify_views(logs["page_views"], settings)
    if "cpc_clicks" in logs:
        clicks = price_clicks(logs["cpc_clicks"], logs["cpa_clicks"], settings)
    if "visits" in logs:
        visits = clean_visits(logs["visits"], settings)
    return views, clicks, visits


def read_cleaned(
    spark: SparkSession,
    location: str,
    settings: Settings,
    log_names: Sequence[str] = ALL_LOGS,
) -> tuple[DataFrame | None, ...]:
    """Read views, clicks and visits like `Clickstream.read`, but without choosing a layout."""
    raw_logs = read_logs(spark, location, log_names, settings)
    if not settings.stages:
        return clean_logs(raw_logs, settings)
    return _read_cached_logs(refresh_cached_logs(raw_logs, location, settings))


def _read_cached_logs(
    cached_logs: Mapping[str, CachedLog],
) -> tuple[DataFrame | None, ...]:
    log_dfs = {name: cached_log.rows() for name, cached_log in cached_logs.items()}
    clicks = None
    if "cpc_clicks" in log_dfs:
        clicks = union_all(*(log_dfs[name] for name in CLICK_LOGS)).drop("day")
    return log_dfs.get("page_views"), clicks, log_dfs.get("visits")
