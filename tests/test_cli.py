"""Tests for the command-line interface."""

import json

import pytest

from pageworth.cli import discover_jobs, main
from tests.compare import collect_sorted_rows
from tests.made_up import DAY_S, cpc, view, visit, write_logs


def test_report_respects_date_range(spark, tmp_path, capsys):
    starts = [0, 100, DAY_S]
    logs = {
        "visits": [visit(start, f"u{start}", start, 60) for start in starts],
        "page_views": [view(f"u{start}", start, "/offer/a") for start in starts],
        "cpc_clicks": [cpc(f"u{start}", start, 10) for start in starts],
    }
    site = write_logs(tmp_path / "logs", logs)
    date_options = (
        "--first-day 2016-11-20 --last-event-day 2016-11-21 --last-visit-day 2016-11-20"
    )
    options = f"--output {tmp_path} {date_options} --min-visits 1 --replicates 20 --max-draws none"
    assert main(["page_value_report", site, *options.split()]) == 0
    report_text = "".join(
        part.read_text() for part in (tmp_path / "report").glob("part-*")
    )
    assert report_text == "4\ta\t3.0\t2\t0.0\t3.0\t3.0\t3.0\n"
    assert "boot_median" in capsys.readouterr().out


def test_parses_list_options_and_saves_output(spark, messy_site, tmp_path):
    output_dir = str(tmp_path / "saved")
    assert (
        main(
            [
                "grace_sensitivity",
                messy_site,
                "--graces",
                "5",
                "9",
                "--save",
                output_dir,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_dir).select("grace_s").distinct()
    ) == [(5,), (9,)]


def test_loads_custom_page_rules_from_file(spark, tmp_path, capsys):
    site = write_logs(
        tmp_path, {"page_views": [view("u", 0, "/p/9"), view("u", 1, "/offer/a")]}
    )
    rules_path = tmp_path / "rules.json"
    output_dir = str(tmp_path / "saved")
    command = [
        "classified_views",
        site,
        "--page-rules",
        str(rules_path),
        "--save",
        output_dir,
    ]
    with pytest.raises(SystemExit):
        main(command)
    assert "rules.json" in capsys.readouterr().err

    rules_path.write_text(
        json.dumps([{"page_type": 8, "name": "post", "pattern": "/p/([0-9]+)"}])
    )
    assert main(command) == 0
    assert collect_sorted_rows(
        spark.read.parquet(output_dir).select("page_type", "page_id")
    ) == [(8, "9")]


@pytest.mark.parametrize(
    ("options", "complaint"),
    [([], "page_views.parquet"), (["--alpha", "2"], "alpha must lie")],
)
def test_invalid_input_prints_error_message(
    spark, tmp_path, capsys, options, complaint
):
    assert main(["classified_views", str(tmp_path), *options]) == 1
    assert complaint in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_job_help_shows_description_and_options(capsys):
    with pytest.raises(SystemExit):
        main(["page_value_report", "--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    assert "with a bootstrap interval" in help_text
    assert (
        "--replicates REPLICATES resamples per bootstrap (default: 1000)" in help_text
    )
    assert "most draws per resample, or none (default: 50000)" in help_text
