"""Tests that cached cleaned logs are reused across jobs and rebuilt only where inputs change."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from pageworth import Clickstream, Period, Pricing, Settings, filesystem
from pageworth.cli import main
from pageworth.config import PAGE_RULES
from pageworth.operators.attribution import visit_values
from pageworth.operators.clickstream import read_cleaned
from pageworth.plans import (
    audits,
    breakdowns,
    coverage,
    journeys,
    maintenance,
    reports,
    stages,
)
from pageworth.runtime import run_concurrently
from pageworth.sources.logs import ALL_LOGS, CLICK_LOGS, EVENT_LOGS
from tests.compare import (
    assert_matches_reference,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.made_up import DAY_S, cpa, cpc, date_at_offset, view, visit, write_logs
from tests.scans import log_scans


def deliver(logs_dir: Path, day_offset: int, user: str, logs=ALL_LOGS) -> str:
    """Append one visit's rows to day-partitioned logs, `day_offset` days after 2016-11-20."""
    start = day_offset * DAY_S
    rows_by_log = {
        "visits": [visit(100 * day_offset + ord(user), user, start, 60)],
        "page_views": [
            view(user, start, "/offer/a"),
            view(user, start + 9, "/catalog/5", hour=13),
        ],
        "cpc_clicks": [cpc(user, start + 5, 10)],
        "cpa_clicks": [cpa(user, start + 20, 1000)],
    }
    batch_dir = Path(
        write_logs(logs_dir.with_name(f"inbox-{day_offset}-{user}"), rows_by_log)
    )
    for log in logs:
        partition_dir = logs_dir / f"{log}.parquet" / f"day={date_at_offset(start)}"
        shutil.copytree(batch_dir / f"{log}.parquet", partition_dir, dirs_exist_ok=True)
    return str(logs_dir)


def days(first: int, last: int) -> Period:
    return Period(date(2016, 11, first), date(2016, 11, last), date(2016, 11, last))


def get_timeline_scans(spark, source: str, settings: Settings) -> set:
    """Return the (log, day) pairs scanned for a timeline, asserting it matches an uncached run."""
    with log_scans() as scans:
        timeline = stages.visit_timeline(spark, source, settings).collect()
    assert_same_rows(
        timeline, stages.visit_timeline(spark, source, replace(settings, stages=None))
    )
    assert set(scans.values()) <= {1}
    return set(scans)


@pytest.fixture(scope="module")
def kept(spark, messy_site, tmp_path_factory) -> Settings:
    cache_dir = str(tmp_path_factory.mktemp("stages") / "kept [logs]")
    assert main(["keep_cleaned_logs", messy_site, "--store", cache_dir]) == 0
    return Settings(stages=cache_dir)


@pytest.mark.parametrize(
    "job",
    [
        stages.classified_views,
        stages.priced_clicks,
        stages.counted_visits,
        stages.visit_timeline,
        reports.hour_slice_page_stats,
        reports.page_value_trace,
        breakdowns.grace_sensitivity,
        journeys.visit_funnel,
        audits.heavy_users,
        coverage.visits_without_views,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_match_reference_without_scanning_raw_logs(spark, messy_site, kept, job):
    with log_scans() as scans:
        result_df = job(spark, messy_site, settings=kept)
        assert result_df.collect()
    assert not scans
    assert_matches_reference(result_df, messy_site, job.__name__)


def test_visit_values_do_not_read_or_parse_request_column(spark, messy_site, kept):
    values = Clickstream.read(spark, messy_site, replace(kept, max_user_rows=10))
    values = values.per_user(visit_values)
    plan = values._jdf.queryExecution().executedPlan().toString()
    assert "request" not in plan and "regexp" not in plan
    assert_matches_reference(values, messy_site, "visit_page_values")


def test_only_new_and_changed_days_are_cleaned(spark, tmp_path):
    logs_dir = tmp_path / "logs"
    settings = Settings(days(20, 21), stages=str(tmp_path / "stages"))
    for day in range(3):
        source = deliver(logs_dir, day, "a")
    expected_scans = {(log, f"2016-11-{day}") for log in ALL_LOGS for day in (20, 21)}
    assert get_timeline_scans(spark, source, settings) == expected_scans

    shifted = replace(settings, period=days(21, 22))
    assert get_timeline_scans(spark, source, shifted) == {
        (log, "2016-11-22") for log in ALL_LOGS
    }

    late_logs = ("visits", "cpc_clicks")
    deliver(logs_dir, 1, "b", late_logs)
    assert get_timeline_scans(spark, source, shifted) == {
        (log, "2016-11-21") for log in late_logs
    }
    assert not get_timeline_scans(spark, source, replace(settings, period=days(1, 30)))
    assert not get_timeline_scans(spark, source, replace(settings, period=days(1, 2)))


def test_setting_change_invalidates_only_affected_logs(spark, tmp_path):
    source = deliver(tmp_path / "logs", 0, "a")
    settings = Settings(stages=str(tmp_path / "stages"))
    for overrides, expected_logs in (
        ({"hour": 13}, ALL_LOGS),
        ({"view_grace_s": 0}, ()),
        ({"pricing": Pricing(cpc_rate=60)}, CLICK_LOGS),
        ({"page_rules": PAGE_RULES[:3]}, ["page_views"]),
        ({"ok_status": "304"}, ["page_views"]),
        ({"source_tz": "+04:00"}, EVENT_LOGS),
    ):
        scans = get_timeline_scans(spark, source, replace(settings, **overrides))
        assert {log for log, _ in scans} == set(expected_logs), overrides


def test_unpartitioned_log_is_cached_per_period_and_site(spark, messy_site, kept):
    wider = replace(
        kept, period=Period(date(2016, 10, 1), date(2016, 12, 9), date(2016, 12, 9))
    )
    baseline = collect_sorted_rows(stages.counted_visits(spark, messy_site, kept))
    for settings, site in ((wider, None), (kept, "outlet")):
        actual, expected = (
            collect_sorted_rows(
                Clickstream.read(
                    spark, messy_site, config, ["visits"], site=site
                ).visits
            )
            for config in (settings, replace(settings, stages=None))
        )
        assert baseline != actual == expected


def test_cached_load_stats_detect_hot_user_without_scanning(spark, tmp_path):
    hot_views = [view("crawler", 3 * i, f"/offer/{i % 7}") for i in range(12_000)]
    other_views = [view(f"user{i}", i, "/offer/a") for i in range(2000)]
    source = write_logs(tmp_path / "logs", {"page_views": hot_views + other_views})
    cache_dir = tmp_path / "kept"
    settings = Settings(stages=str(cache_dir), max_user_rows=10_000)
    read_cleaned(spark, source, settings)
    for part_file in cache_dir.glob("cleaned/*/*/*/rows/*/part-*"):
        part_file.write_text("corrupted on purpose, so that reading it would fail")
    with log_scans() as scans:
        assert len(Clickstream.read(spark, source, settings).layout.hot) == 1
    assert not scans


def test_uncommitted_output_of_interrupted_job_is_ignored(spark, tmp_path, monkeypatch):
    source = deliver(tmp_path / "logs", 0, "a")
    cache_dir = tmp_path / "stages"
    settings = Settings(stages=str(cache_dir))
    original_make_folder = filesystem.make_folder

    def fail_before_commit(spark, path):
        if path.endswith("/finished"):
            raise InterruptedError
        original_make_folder(spark, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "make_folder", fail_before_commit)
        read_cleaned(spark, source, settings)
    part_files = list(cache_dir.rglob("part-*"))
    for part_file in part_files:
        part_file.write_text(
            "corrupted on purpose, as if the job had been stopped while writing"
        )
    assert part_files and len(get_timeline_scans(spark, source, settings)) == len(
        ALL_LOGS
    )


def test_stale_cache_entries_are_listed_and_any_entry_is_safe_to_delete(
    spark, tmp_path
):
    logs_dir = tmp_path / "logs"
    cache_dir = str(tmp_path / "stages")
    source = deliver(logs_dir, 0, "a")
    settings = Settings(stages=cache_dir)
    assert maintenance.list_kept_stages(spark, source, cache_dir).collect() == []
    baseline = collect_sorted_rows(stages.visit_page_values(spark, source, settings))
    deliver(logs_dir, 0, "b", ["cpc_clicks"])
    stages.visit_page_values(spark, source, settings)

    entries = maintenance.list_kept_stages(spark, source, cache_dir).collect()
    stale_stages = [row.stage for row in entries if not row.in_use]
    assert stale_stages == ["cleaned/cpc_clicks", "visit_values"]
    assert len(entries) == 7 and all(row.bytes for row in entries)

    for row in entries:
        if not row.in_use or row.stage in ("cleaned/visits", "visit_values"):
            shutil.rmtree(row.folder.removeprefix("file:"))
    with log_scans() as scans:
        assert (
            collect_sorted_rows(stages.visit_page_values(spark, source, settings))
            == baseline
        )
    assert set(scans) == {("visits", "2016-11-20")}


def test_concurrent_jobs_do_not_duplicate_rows(spark, messy_site, tmp_path):
    def run_job():
        return stages.priced_clicks(spark, messy_site, Settings(stages=str(tmp_path)))

    for result_df in (*run_concurrently(spark, run_job, run_job), run_job()):
        assert_matches_reference(result_df, messy_site, "priced_clicks")
