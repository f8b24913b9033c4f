"""Tests that jobs with eagerly evaluated steps handle empty input."""

import pytest

from pageworth.plans import (
    audits,
    breakdowns,
    journeys,
    maintenance,
    models,
    previews,
    reports,
    scorecards,
    uncertainty,
)
from pageworth.streaming import jobs as streams
from tests.made_up import write_logs


@pytest.mark.parametrize(
    "job",
    [
        reports.page_value_report,
        reports.export_page_samples,
        journeys.frequent_page_paths,
        journeys.return_visit_values,
        audits.cleaning_audit,
        audits.heavy_users,
        maintenance.load_logs_by_day,
        maintenance.late_row_backfill,
        maintenance.busy_users,
        maintenance.keep_cleaned_logs,
        maintenance.keep_stages,
        scorecards.page_scorecard,
        breakdowns.best_page_set,
        uncertainty.support_calibration,
        models.markov_page_values,
        models.page_type_removal_effect,
        models.page_type_revenue_regression,
        models.visit_propensity_model,
        models.click_fraud_model,
        previews.approx_frequent_pages,
        streams.stream_view_ingest,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_logs_produce_empty_result(spark, tmp_path, job):
    assert job(spark, write_logs(tmp_path, {})).collect() == []
