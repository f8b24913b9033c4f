"""Analysis parameters, grouped into frozen dataclasses that jobs take as a single argument."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date, timedelta
from pathlib import Path


@dataclass(frozen=True)
class PageRule:
    """URL rule for a page type. `pattern` matches the start of the path; group 1 is the page id."""

    page_type: int
    name: str
    pattern: str


# The site's URL patterns. The first matching rule wins.
PAGE_RULES = (
    PageRule(1, "product", r"/product.*/([0-9]+)"),
    PageRule(2, "category listing", r"/catalog/([0-9]+)/list"),
    PageRule(3, "category", r"/catalog/([0-9]+)"),
    PageRule(4, "offer", r"/offer/(.*)"),
    PageRule(5, "collection", r"/collections/(.*)"),
    PageRule(6, "brand", r"/brands/(.*)"),
    PageRule(7, "article", r"/articles/(.*)"),
)


def page_rules_file(path: str) -> tuple[PageRule, ...]:
    """Load custom page rules from a JSON list of objects with `page_type`, `name` and `pattern`."""
    try:
        return tuple(PageRule(**rule) for rule in json.loads(Path(path).read_bytes()))
    except (OSError, TypeError) as exc:
        raise ValueError(f"no page rules in {path}: {exc}") from exc


@dataclass(frozen=True)
class Period:
    """Inclusive range of log dates to analyze.

    Events are usually read for one more day than visits, so that a visit spanning midnight on the
    last day can still be joined to its views and clicks.
    """

    first_day: date = date(2016, 10, 31)
    last_event_day: date = date(2016, 12, 2)
    last_visit_day: date = date(2016, 12, 1)

    def __post_init__(self) -> None:
        if self.first_day > min(self.last_event_day, self.last_visit_day):
            raise ValueError(f"the period ends before it starts: {self}")

    @classmethod
    def single_day(cls, day: date) -> Period:
        return cls(day, day, day)

    @property
    def last_day(self) -> date:
        return max(self.last_event_day, self.last_visit_day)

    @property
    def second_half(self) -> date:
        """Start date of the second half of the visit date range."""
        num_days = (self.last_visit_day - self.first_day).days + 1
        return self.first_day + timedelta(days=num_days // 2)


@dataclass(frozen=True)
class Pricing:
    """Rates for converting logged amounts to roubles.

    A pay-per-click price is logged in 1/`cpc_scale` of a billing unit worth `cpc_rate` roubles.
    `cpa_rate` is the estimated fraction of add-to-cart clicks that convert and earn a commission.
    """

    cpc_rate: float = 30.0
    cpc_scale: float = 100.0
    cpa_rate: float = 0.05


@dataclass(frozen=True)
class Resampling:
    """Percentile bootstrap settings: `replicates` resamples and a `1 - alpha` confidence interval.

    Each resample has `sample_size` draws, if set. Otherwise it matches the original sample size,
    optionally capped at `max_draws`. Intervals are not rescaled to account for the cap.
    """

    replicates: int = 1000
    alpha: float = 0.05
    max_draws: int | None = None
    sample_size: int | None = None
    seed: int = 1234

    def __post_init__(self) -> None:
        if not 0 < self.alpha < 1:
            raise ValueError(f"alpha must lie between 0 and 1, not {self.alpha}")
        for name in ("replicates", "max_draws", "sample_size"):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")


@dataclass(frozen=True)
class Precision:
    """A mean is reliable if a relative error of `percent` percent has a p-value below `cutoff`."""

    percent: float = 10.0
    cutoff: float = 0.05

    def __post_init__(self) -> None:
        if self.percent <= 0:
            raise ValueError(f"percent must be above 0, not {self.percent}")
        if not 0 < self.cutoff < 1:
            raise ValueError(f"cutoff must lie between 0 and 1, not {self.cutoff}")


@dataclass(frozen=True)
class Settings:
    """Top-level analysis configuration.

    Attributes:
        source_tz: time zone of the logs' wall-clock `eventtime`, as an offset or a zone name.
        zoned_times: how to interpret a timezone-aware `eventtime`: as an absolute "instant", or as
            a "wall_clock" time in `source_tz` that was labelled as UTC without conversion.
        ok_status: HTTP status of a successful page load.
        hour: if set, only include page views from this hourly partition of each day.
        view_grace_s: grace period, in seconds, for assigning views to a visit before it starts. The
            visit tracker tends to record a visit shortly after the server logs its first request.
        session_gap_s: maximum inactivity gap within a session, for gap-based sessionization.
        min_visits, min_value: a page is reported only if its visit count and value exceed these.
        max_user_rows: skew threshold; users with more rows are split across tasks by time. This
            only affects partitioning, never the result.
        profile: directory containing the logs' load profile, if not the log directory itself.
        stages: directory where jobs cache cleaned logs and derived tables for later jobs. Cached
            tables are reused only while the source logs and relevant settings are unchanged.
        store_days, store_buckets: stored tables are partitioned by `store_days`-day range and into
            `store_buckets` user or page hash buckets. For large sites, use one day and more buckets.
    """

    period: Period = Period()
    source_tz: str = "+03:00"
    zoned_times: str = "instant"
    page_rules: tuple[PageRule, ...] = PAGE_RULES
    ok_status: str = "200"
    hour: int | None = None
    pricing: Pricing = Pricing()
    view_grace_s: int = 60
    session_gap_s: int = 1800
    min_visits: int = 1000
    min_value: float = 0.0
    resampling: Resampling = Resampling()
    precision: Precision = Precision()
    max_user_rows: int = 100_000
    profile: str | None = None
    stages: str | None = None
    store_days: int = 7
    store_buckets: int = 4

    def __post_init__(self) -> None:
        for name in ("view_grace_s", "session_gap_s", "max_user_rows"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")
        if not self.page_rules:
            raise ValueError("at least one page rule is needed")
        if self.zoned_times not in ("instant", "wall_clock"):
            raise ValueError(
                f"zoned_times must be instant or wall_clock, not {self.zoned_times}"
            )
        if min(self.store_days, self.store_buckets) < 1:
            raise ValueError("store_days and store_buckets must be at least 1")


DEFAULTS = Settings()

# The published report caps each resample at 50,000 draws, giving conservative (wider) intervals.
# Jobs that reproduce its figures default to these settings.
REPORT_DEFAULTS = Settings(resampling=Resampling(max_draws=50_000))
