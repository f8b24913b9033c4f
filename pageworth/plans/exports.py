"""Jobs that read text exports instead of the raw logs.

Their `location` is a text file, a folder of text files, or a folder containing the export as a
table of lines: `sample_lines.parquet`, `stat_lines.parquet` or `list_lines.parquet`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth import filesystem
from pageworth.config import DEFAULTS, REPORT_DEFAULTS, Settings
from pageworth.operators.bootstrap import with_array_interval
from pageworth.operators.cleaning import PAGE_KEYS
from pageworth.operators.lookups import broadcast_if_small
from pageworth.operators.records import (
    LIST_FIELDS,
    REPORT_FIELDS,
    SAMPLE_FIELDS,
    STATS_FIELDS,
    ParsedLines,
    parse_csv,
    parse_tsv,
)
from pageworth.operators.significance import with_precision_test, with_q_values
from pageworth.runtime import run_concurrently, materialize, output_folder
from pageworth.sources.lines import (
    LINE_SCHEMA,
    read_lines,
    read_named_columns,
    read_text_lines,
)
from pageworth.sources.literals import literal_rows
from pageworth.sources.sinks import write_csv, write_tsv

# Read the summary fields as strings so they pass through the bootstrap job unchanged.
_RAW_SAMPLE_FIELDS = {
    **dict.fromkeys(SAMPLE_FIELDS, "string"),
    "samples": "array<double>",
}


def read_sample_file(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Parse exported page samples. Lines with too few fields are written to `output/rejected`.

    Each tab-separated line contains a page, its summary statistics and a bracketed list of its visit
    values. Fields that cannot be cast to their type become null; nothing is recomputed.
    """
    parsed = parse_tsv(read_lines(spark, location, "sample_lines"), SAMPLE_FIELDS)
    _write_rejected(parsed, output)
    return parsed.records.drop("line_id")


def read_page_samples(spark: SparkSession, location: str) -> DataFrame:
    """Read the output of `export_page_samples` from `location` and restore the original page ids."""
    samples = read_sample_file(spark, filesystem.join(location, "samples"))
    id_mapping = spark.read.parquet(filesystem.join(location, "page_ids")).toDF(
        "page_id", "true_id"
    )
    joined = samples.join(broadcast_if_small(id_mapping), "page_id", "left")
    return joined.withColumn("page_id", F.coalesce("true_id", "page_id")).select(
        samples.columns
    )


def bootstrap_sample_file(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    settings: Settings = REPORT_DEFAULTS,
) -> DataFrame:
    """Turn each exported line of page samples into a report line with a bootstrap interval.

    The report lines go to `output/report`, and lines with too few fields to `output/rejected`.
    """
    folder = output_folder(spark, output, "report")
    parsed = parse_tsv(read_lines(spark, location, "sample_lines"), _RAW_SAMPLE_FIELDS)
    intervals = with_array_interval(parsed.records, "samples", settings.resampling)
    report, _ = run_concurrently(
        spark, partial(materialize, intervals), partial(_write_rejected, parsed, output)
    )
    write_tsv(report.drop("line_id"), folder)
    return report


def bootstrap_line(
    spark: SparkSession, line: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the bootstrap interval for a single literal sample line, as a cluster smoke test."""
    lines = literal_rows(spark, [(1, line)], LINE_SCHEMA)
    records = parse_tsv(lines, _RAW_SAMPLE_FIELDS).records
    return with_array_interval(records, "samples", settings.resampling)


def read_report_file(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Parse a report into typed rows. Lines with too few fields are written to `output/rejected`."""
    parsed = parse_tsv(read_text_lines(spark, location), REPORT_FIELDS)
    _write_rejected(parsed, output)
    return parsed.records.drop("line_id")


def list_lengths(
    spark: SparkSession, location: str, output: str | None = None, tag: str = "demo"
) -> DataFrame:
    """Return the length of each line's list of numbers, or null if the list is malformed.

    The result is also written to `output/lengths` as TSV.
    """
    lines = read_lines(spark, location, "list_lines", numbered=False)
    records = parse_tsv(lines, LIST_FIELDS).records
    lengths = records.select(
        "id", F.array_size("numbers").alias("length"), F.lit(tag).alias("tag")
    )
    write_tsv(lengths, output_folder(spark, output, "lengths"))
    return lengths


def read_stats_export(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Parse CSV exports of page statistics. Malformed lines are written to `output/rejected`.

    Several exports may be concatenated into one file, so headers are skipped wherever they occur.
    Missing or malformed numeric values become null.
    """
    parsed = _parse_stats(spark, location)
    _write_rejected(parsed, output)
    return parsed.records


def precision_test(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a t statistic and p-value for the precision of each exported page's mean.

    `t` is `percent` of the mean, measured in standard errors. The smaller `p_value` is, the less
    likely an estimation error of that size. Pages with zero variance get a p-value of 0.
    """
    tested = with_precision_test(
        _parse_stats(spark, location).records, settings.precision
    )
    return tested.select("line_id", *PAGE_KEYS, "t", "p_value")


def reliable_pages(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return the exported pages that pass the precision test.

    The result is also written to `output/reliable_pages` as CSV. For CSV input from another tool,
    `columns` lists the header names that map to page_type, page_id, mean_value, n, n_positive and sd.
    """
    folder = output_folder(spark, output, "reliable_pages")
    if columns:
        stats = read_named_columns(spark, location, STATS_FIELDS, columns)
    else:
        stats = _parse_stats(spark, location, numbered=False).records
    tested = with_precision_test(stats, settings.precision)
    reliable = materialize(tested.filter("reliable").select(*STATS_FIELDS, "p_value"))
    write_csv(reliable, folder)
    return reliable


def reliable_pages_fdr(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the precision test with a false discovery rate (FDR) correction for multiple testing.

    With a million pages, many pass an uncorrected test by chance. A page is `reliable` here only if
    its Benjamini-Hochberg `q_value` is below the cutoff.
    """
    tested = (
        precision_test(spark, location, settings)
        .filter("p_value IS NOT NULL")
        .drop("t")
    )
    is_reliable = (F.col("q_value") < settings.precision.cutoff).alias("reliable")
    return with_q_values(tested).select(
        "line_id", *PAGE_KEYS, "p_value", "q_value", is_reliable
    )


def _parse_stats(
    spark: SparkSession, location: str, numbered: bool = True
) -> ParsedLines:
    return parse_csv(read_lines(spark, location, "stat_lines", numbered), STATS_FIELDS)


def _write_rejected(parsed: ParsedLines, output: str | None) -> None:
    parsed.rejected.write.parquet(
        output_folder(parsed.rejected.sparkSession, output, "rejected")
    )
