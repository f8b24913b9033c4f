"""Test that jobs read materialized stages instead of raw logs, unless stale or partially written."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from pageworth import Settings, filesystem
from pageworth.config import PAGE_RULES, Period, Precision, Pricing, Resampling
from pageworth.plans import (
    journeys,
    maintenance,
    reports,
    stages,
)
from pageworth.runtime import run_concurrently
from tests.compare import (
    assert_matches_reference,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.made_up import DAY_S, cpc, view, visit, write_logs


def make_single_visit_logs(visit_id: int, start: int, price: float) -> dict:
    user_id = f"user{visit_id}"
    return {
        "visits": [visit(visit_id, user_id, start, 60)],
        "page_views": [view(user_id, start - 5, "/offer/a")],
        "cpc_clicks": [cpc(user_id, start + 5, price)],
    }


def attempts(stages_dir: Path) -> int:
    return len(list(stages_dir.glob("visit_values/*/*/rows")))


def test_visit_level_jobs_reuse_visit_summaries_stage(spark, messy_site, tmp_path):
    settings = Settings(stages=str(tmp_path))
    for job in (journeys.visit_summary, journeys.landing_page_values):
        result_df = job(spark, messy_site, settings)
        assert {Path(file).parts[-5] for file in result_df.inputFiles()} == {
            "visit_summaries"
        }
        assert_matches_reference(result_df, messy_site, job.__name__)
    assert len(list(tmp_path.glob("visit_summaries/*/*/rows"))) == 1


def test_only_settings_that_affect_values_invalidate_stages(spark, tmp_path):
    site = write_logs(tmp_path / "logs", make_single_visit_logs(1, 0, 10))
    stages_dir = tmp_path / "stages"
    staged_settings = Settings(stages=str(stages_dir))
    baseline_rows = collect_sorted_rows(
        reports.page_stats(spark, site, staged_settings)
    )
    strict_settings = replace(
        staged_settings,
        min_visits=5,
        precision=Precision(1),
        resampling=Resampling(seed=1),
    )
    assert (
        collect_sorted_rows(reports.page_stats(spark, site, strict_settings))
        == baseline_rows
        and attempts(stages_dir) == 1
    )

    for overrides in (
        {"pricing": Pricing(cpc_rate=60)},
        {"view_grace_s": 0},
        {"page_rules": PAGE_RULES[:3]},
        {"period": Period.single_day(date(2016, 11, 21))},
    ):
        changed_rows = collect_sorted_rows(
            reports.page_stats(spark, site, replace(staged_settings, **overrides))
        )
        assert (
            baseline_rows
            != changed_rows
            == collect_sorted_rows(
                reports.page_stats(spark, site, Settings(**overrides))
            )
        )


def test_only_new_files_within_period_invalidate_stages(spark, tmp_path):
    site = tmp_path / "logs"
    stages_dir = tmp_path / "stages"

    def ingest_and_get_stats(
        visit_id: int, start: int, price: float, day: str
    ) -> list[tuple]:
        landing_dir = Path(
            write_logs(
                tmp_path / f"inbox{visit_id}",
                make_single_visit_logs(visit_id, start, price),
            )
        )
        for log_dir in landing_dir.iterdir():
            shutil.copytree(
                log_dir, site / log_dir.name / f"day={day}", dirs_exist_ok=True
            )
        stats_df = reports.page_stats(
            spark, str(site), Settings(stages=str(stages_dir))
        )
        return collect_sorted_rows(stats_df.select("n", "mean_value"))

    assert ingest_and_get_stats(1, 0, 10, "2016-11-20") == [(1, 3.0)]
    assert (
        ingest_and_get_stats(2, 30 * DAY_S, 99, "2016-12-20") == [(1, 3.0)]
        and attempts(stages_dir) == 1
    )
    assert (
        ingest_and_get_stats(3, 100, 30, "2016-11-20") == [(2, 6.0)]
        and attempts(stages_dir) == 2
    )


def test_partial_output_from_interrupted_job_is_ignored(spark, tmp_path, monkeypatch):
    site = write_logs(tmp_path / "logs", make_single_visit_logs(1, 0, 10))
    stages_dir = tmp_path / "stages"

    def raise_interrupted(*_):
        raise InterruptedError

    maintenance.keep_cleaned_logs(spark, site, str(stages_dir))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "make_folder", raise_interrupted)
        maintenance.keep_stages(spark, site, str(stages_dir))
    for part_file in (stages_dir / "visit_values").rglob("part-*"):
        part_file.write_text(
            "corrupted on purpose, as if the job had been stopped while writing"
        )
    stats_df = reports.page_stats(spark, site, Settings(stages=str(stages_dir)))
    assert (
        collect_sorted_rows(stats_df) == [(4, "a", 3.0, 1, 1, None)]
        and attempts(stages_dir) == 2
    )


def test_concurrent_jobs_do_not_duplicate_rows(spark, messy_site, tmp_path):
    def get_staged_values():
        return stages.visit_page_values(
            spark, messy_site, Settings(stages=str(tmp_path))
        )

    expected = collect_sorted_rows(stages.visit_page_values(spark, messy_site))
    for result_df in (
        *run_concurrently(spark, get_staged_values, get_staged_values),
        get_staged_values(),
    ):
        assert_same_rows(result_df, expected)


def test_catalog_tables_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="catalog"):
        maintenance.keep_stages(spark, "catalog:shop", str(tmp_path))
