"""Tests for reading and writing text formats. Malformed lines are intentional, synthetic data."""

import csv
import json
import random
from pathlib import Path

import pytest

from pageworth import Precision, Settings
from pageworth.plans import exports, reports, uncertainty
from pageworth.sources.lines import read_text_lines
from pageworth.sources.literals import literal_rows
from pageworth.sources.sinks import write_tsv
from tests.compare import (
    assert_matches_reference,
    assert_same_rows,
    collect_sorted_rows,
    run_reference_sql,
)
from tests.made_up import cpc, view, visit, write_lines, write_logs

LOW_MIN_VISITS_SETTINGS = Settings(min_visits=3)


def read_output_lines(output_dir: Path) -> list[str]:
    return sorted(
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text().splitlines()
    )


def read_rejected_ids(spark, output_dir: Path) -> list[int]:
    return sorted(
        row.line_id
        for row in spark.read.parquet(str(output_dir / "rejected")).collect()
    )


def test_parses_sample_lines_and_rejects_malformed(spark, tmp_path):
    lines = [
        " 1\t007\t1.5\t3\t.5\t[1, -2.5E-1 ,0]\r",
        '+1\t"a\t7.\t\\N\tNaN\t[]',
        "2147483648\t\t1e3\t1.0\t1d\t[1,2",
        "1\tb\t 1\t-4\t\t[1,\t2]",
        "1\tshort\t1\t1\t1",
        "1\tcut\t1\t1\t1\t",
        "",
    ]
    input_dir = write_lines(tmp_path, "sample_lines", lines)
    parsed_df = exports.read_sample_file(spark, input_dir, str(tmp_path / "out"))
    assert_same_rows(
        parsed_df,
        [
            (1, "007", 1.5, 3, 0.5, [1.0, -0.25, 0.0]),
            (None, '"a', 7.0, None, None, []),
            (None, "", 1000.0, None, None, None),
            (1, "b", None, -4, None, [1.0, 2.0]),
        ],
    )
    assert read_rejected_ids(spark, tmp_path / "out") == [5, 6, 7]


def test_list_parser_accepts_only_numeric_json_arrays(spark, tmp_path):
    def get_expected_length(text: str) -> int | None:
        try:
            parsed = json.loads(text, parse_constant=str)
        except ValueError:
            return None
        is_numeric_array = isinstance(parsed, list) and all(
            type(item) in (int, float) for item in parsed
        )
        return len(parsed) if is_numeric_array else None

    rng = random.Random(2)
    items = ["1", "-0", "2.5", " 3 ", "1e5", "1E-2"] * 4 + [
        "",
        "01",
        ".5",
        "7.",
        "+1",
        "1 2",
        "-",
    ]
    items += ["NaN", "Infinity", "null", '"1"', "true", "[1]", "1e"]
    suffixes = ["]"] * 8 + ["", "]]", "] x"]
    texts = [
        "[" + ",".join(rng.choices(items, k=rng.randrange(4))) + rng.choice(suffixes)
        for _ in range(600)
    ]
    texts += ["1", "{}", f"[{','.join(['12.5'] * 300_000)}]"]
    lines = [f"{i:04d}\t{text}" for i, text in enumerate(texts)] + ["no tab", "7\t "]
    lengths = exports.list_lengths(spark, write_lines(tmp_path, "list_lines", lines))
    assert collect_sorted_rows(lengths) == [
        (f"{i:04d}", get_expected_length(text), "demo") for i, text in enumerate(texts)
    ]


def test_parses_stats_lines_and_rejects_malformed(spark, tmp_path):
    lines = [
        "page_type,page_id,mean_value,n,n_positive,sd\r",
        ' 1,"a,""b""",-1.5,"3",NA,"1,5" ',
        '"2", 007 ,NULL,,9223372036854775808,NaN',
        '3,5" disk,1e2,1,1,',
        " \t",
        '1,"open,1,1,1,1',
        "1,a,1,1,1,1,seventh",
        "1,a,1,1,1",
        "x,a,1,1,1,1",
        '"page_type","page_id","mean_value","n","n_positive","sd"',
    ]
    input_dir = write_lines(tmp_path, "stat_lines", lines)
    assert_same_rows(
        exports.read_stats_export(spark, input_dir, str(tmp_path / "out")),
        [
            (2, 1, 'a,"b"', -1.5, 3, None, None),
            (3, 2, " 007 ", None, None, None, None),
            (4, 3, '5" disk', 100.0, 1, 1, None),
        ],
    )
    assert read_rejected_ids(spark, tmp_path / "out") == [6, 7, 8, 9]


def test_quoting_matches_csv_module(spark, tmp_path):
    rng = random.Random(4)
    lines = ["1," + "".join(rng.choices('a ,""', k=6)) + ",1,1,1,1" for _ in range(900)]
    input_dir = write_lines(tmp_path, "stat_lines", lines)
    csv_rows = [next(csv.reader([line + ",end"])) for line in lines]
    expected = [(i, row[1]) for i, row in enumerate(csv_rows, 1) if row[6:] == ["end"]]
    parsed_df = exports.read_stats_export(spark, input_dir)
    assert_same_rows(parsed_df.select("line_id", "page_id"), expected)
    assert_matches_reference(parsed_df, input_dir, "read_stats_export")


def test_text_lines_are_numbered_in_order_across_files_and_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"line {i}\rstill" if i % 9 else "" for i in range(400)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:30]) + "\n")
    (tmp_path / "b.txt").write_text("\n".join(lines[30:]))
    assert sorted(read_text_lines(spark, str(tmp_path)).collect()) == list(
        enumerate(lines, 1)
    )


def test_bootstrap_sample_file_preserves_summary_fields(spark, tmp_path):
    source = tmp_path / "samples.tsv"
    source.write_text(
        "1\t007\t9.90\t35\t\\N\t[4,4]\n" * 2 + "x\t\t\t\t\t[4,n/a]\nshort\n"
    )
    exports.bootstrap_sample_file(spark, str(source), str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out" / "report") == [
        *["1\t007\t9.90\t35\t\\N\t4.0\t4.0\t4.0"] * 2,
        "x\t\t\t\t\t\\N\t\\N\t\\N",
    ]
    assert read_rejected_ids(spark, tmp_path / "out") == [4]


def test_bootstraps_single_literal_line(spark):
    (row,) = exports.bootstrap_line(spark, "1\t42\t0.5\t2\t0.7\t[0,1]").collect()
    assert row == (1, "1", "42", "0.5", "2", "0.7", 0.5, 0.0, 1.0)


def test_list_lengths_reads_and_writes_tsv(spark, tmp_path):
    (tmp_path / "lists.tsv").write_text("007\t[1, 2.5]\n8\t[1,\n")
    exports.list_lengths(
        spark, str(tmp_path / "lists.tsv"), str(tmp_path), tag="checked"
    )
    assert read_output_lines(tmp_path / "lengths") == [
        "007\t2\tchecked",
        "8\t\\N\tchecked",
    ]


def test_exported_samples_round_trip(spark, messy_site, tmp_path):
    exported = collect_sorted_rows(
        reports.export_page_samples(
            spark, messy_site, str(tmp_path), LOW_MIN_VISITS_SETTINGS
        )
    )
    assert exported == collect_sorted_rows(
        exports.read_sample_file(spark, str(tmp_path / "samples"))
    )
    values = run_reference_sql(messy_site, "visit_page_values").to_pandas()
    values_by_page = values.groupby(["page_type", "page_id"]).visit_value
    assert len(exported) > 5
    for *page, _, _, _, samples in exported:
        assert samples == pytest.approx(sorted(values_by_page.get_group(tuple(page))))


@pytest.mark.parametrize("part_size", [1, 4])
def test_small_part_size_preserves_values_and_order(
    spark, messy_site, monkeypatch, part_size
):
    values = run_reference_sql(messy_site, "visit_page_values").to_pandas()
    values_by_page = values.groupby(["page_type", "page_id"]).visit_value
    monkeypatch.setattr(reports, "SAMPLES_PER_PART", part_size)
    exported = reports.export_page_samples(
        spark, messy_site, settings=LOW_MIN_VISITS_SETTINGS
    ).collect()
    assert len(exported) > 5
    for row in exported:
        assert row.samples == pytest.approx(sorted(values_by_page.get_group(row[:2])))
    assert collect_sorted_rows(
        reports.page_sample_parts(spark, messy_site, part_size, LOW_MIN_VISITS_SETTINGS)
    ) == collect_sorted_rows(
        (*row[:2], start // part_size, row.samples[start : start + part_size])
        for row in exported
        for start in range(0, row.n, part_size)
    )


def test_ids_with_tabs_round_trip_without_collisions(spark, tmp_path):
    ids = ["a\tb", "a%09b", "a b"]
    logs = {
        "visits": [visit(1, "u", 0, 60)],
        "page_views": [
            view("u", time, f"/offer/{page_id}") for time, page_id in enumerate(ids)
        ],
        "cpc_clicks": [cpc("u", 9, 10)],
    }
    site = write_logs(tmp_path / "logs", logs)
    output_dir = str(tmp_path / "out")
    exported_df = reports.export_page_samples(
        spark, site, output_dir, Settings(min_visits=0)
    )
    reloaded_df = exports.read_sample_file(spark, f"{output_dir}/samples")
    assert {row.page_id for row in reloaded_df.collect()} == {"a#09b", "a%09b", "a b"}
    assert {row.page_id for row in exported_df.collect()} == set(ids)
    assert collect_sorted_rows(
        exports.read_page_samples(spark, output_dir)
    ) == collect_sorted_rows(exported_df)


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (reports.page_diagnostics, "page_stats"),
        (reports.export_page_samples, "samples"),
        (uncertainty.page_precision_screen, "reliable_pages"),
        (exports.reliable_pages, "reliable_pages"),
    ],
)
def test_rejects_existing_output_before_reading_input(spark, tmp_path, job, folder):
    (tmp_path / folder).mkdir()
    with pytest.raises(FileExistsError, match=folder):
        job(spark, str(tmp_path / "no such input"), str(tmp_path))


def test_exported_stats_round_trip_and_support_precision_screening(
    spark, messy_site, tmp_path
):
    stats = collect_sorted_rows(
        reports.page_diagnostics(spark, messy_site, str(tmp_path))
    )
    export_dir = str(tmp_path / "page_stats")
    assert (
        collect_sorted_rows(
            exports.read_stats_export(spark, export_dir).drop("line_id")
        )
        == stats
    )

    lenient_settings = Settings(precision=Precision(percent=60))
    reliable_rows = exports.reliable_pages(
        spark, export_dir, str(tmp_path), lenient_settings
    ).collect()
    csv_rows = [
        (row["page_id"], float(row["p_value"]))
        for part in (tmp_path / "reliable_pages").glob("part-*")
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert csv_rows and sorted(csv_rows) == sorted(
        (row.page_id, row.p_value) for row in reliable_rows
    )


def test_reliable_pages_maps_external_columns_by_header(spark, tmp_path):
    source = tmp_path / "export.csv"
    source.write_text(
        "t.sd,kind,id,values,average,visits,earning\n"
        '1,1,007,"[9,11]",10,16,16\n2,1,vague,[],10,16,16\n0,4,,[],NA,3,0\nNA,4,once,[],5,1,1\n'
    )
    column_names = ["kind", "id", "average", "visits", "earning", "t.sd"]
    assert_same_rows(
        exports.reliable_pages(spark, str(source), columns=column_names),
        [(1, "007", 10.0, 16, 16, 1.0, 0.0011593), (4, "", None, 3, 0, 0.0, 0.0)],
        tolerance=1e-4,
    )
    with pytest.raises(ValueError, match="one column for each"):
        exports.reliable_pages(spark, str(source), columns=column_names[:3])


def test_rerun_overwrites_report(spark, messy_site, tmp_path):
    write_tsv(
        literal_rows(spark, [("stale",)], "line string"), str(tmp_path / "report")
    )
    report = collect_sorted_rows(
        reports.page_value_report(
            spark, messy_site, str(tmp_path), LOW_MIN_VISITS_SETTINGS
        )
    )
    reloaded_df = exports.read_report_file(
        spark, str(tmp_path / "report"), str(tmp_path)
    )
    assert report and collect_sorted_rows(reloaded_df) == report
    assert read_rejected_ids(spark, tmp_path) == []


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_tsv(spark.range(1), str(tmp_path), replace=True)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_write_tsv_escapes_delimiters(spark, tmp_path):
    write_tsv(
        literal_rows(spark, [("a\tb\r\n", None)], "id string, n int"),
        str(tmp_path / "out"),
    )
    assert read_output_lines(tmp_path / "out") == ["a%09b%0D%0A\t\\N"]
