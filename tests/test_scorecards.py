"""Tests for the scorecard, which combines three jobs, including hand-computed verdicts."""

import pytest

from pageworth import Resampling, Settings
from pageworth.operators.bootstrap import INTERVAL
from pageworth.operators.verdicts import with_verdict
from pageworth.plans import maintenance, scorecards
from pageworth.sources.literals import literal_rows
from pageworth.sources.logs import ALL_LOGS
from tests.compare import collect_sorted_rows
from tests.scans import log_scans

STATS_SCHEMA = "page_id string, mean_value double, n long, sd double"


def test_each_profiled_log_is_scanned_once(spark, messy_site, tmp_path):
    settings = Settings(
        min_visits=3, resampling=Resampling(replicates=50), profile=str(tmp_path)
    )
    maintenance.profile_logs(spark, messy_site, settings=settings)
    with log_scans() as scans:
        scorecard_df = scorecards.page_scorecard(spark, messy_site, settings=settings)
        assert scorecard_df.filter("ci_low < ci_high").collect()
    assert scans == {(log, None): 1 for log in ALL_LOGS}


def test_fails_on_existing_output_before_reading_logs(spark, tmp_path):
    (tmp_path / "reliable_pages").mkdir()
    with pytest.raises(FileExistsError):
        scorecards.page_scorecard(spark, str(tmp_path / "no logs"), str(tmp_path))


def test_computes_verdicts_and_visits_needed_for_trusted_status(spark):
    pages = [
        ("steady", 10.0, 1001, 10.0),
        ("at the limit", 10.0, 1000, 10.0),
        ("constant", 5.0, 2, 0.0),
        ("wild", 1.0, 2000, 10.0),
        ("rare", 10.0, 5, 10.0),
        ("single", 10.0, 1, None),
        ("barren", 0.0, 5000, 0.0),
        ("refunded", -1.0, 5000, 1.0),
    ]
    verdicts_df = with_verdict(literal_rows(spark, pages, STATS_SCHEMA))
    assert collect_sorted_rows(
        verdicts_df.select("page_id", "verdict", "missing_visits")
    ) == [
        ("at the limit", "thin", 1),
        ("barren", "below_minimum", None),
        ("constant", "thin", 999),
        ("rare", "unknown", 996),
        ("refunded", "below_minimum", None),
        ("single", "unknown", None),
        ("steady", "trusted", 0),
        ("wild", "imprecise", 36_418),
    ]

    for shortfall, expected_trusted in ((0, 4), (1, 0)):
        adjusted_df = verdicts_df.filter("missing_visits > 0").selectExpr(
            "mean_value", "sd", f"n + missing_visits - {shortfall} AS n"
        )
        assert (
            with_verdict(adjusted_df).filter("verdict = 'trusted'").count()
            == expected_trusted
        )
