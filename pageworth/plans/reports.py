"""The page value report and diagnostic jobs for validating it manually."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth.config import DEFAULTS, REPORT_DEFAULTS, Period, Settings
from pageworth.functions.text import escape_page_id
from pageworth.incremental.chain import StageChain
from pageworth.operators import bootstrap
from pageworth.operators.attribution import with_downstream_revenue
from pageworth.operators.cleaning import PAGE_KEYS
from pageworth.operators.clickstream import Clickstream, Cohort
from pageworth.operators.statistics import (
    sample_parts,
    stats_with_times,
    value_stats,
    filter_supported_pages,
)
from pageworth.operators.timeline import TIMELINE_COLUMNS, page_timeline
from pageworth.plans.stages import visit_page_values
from pageworth.runtime import (
    run_concurrently,
    materialize,
    materialize_result,
    output_folder,
)
from pageworth.sources.sinks import write_csv, write_tsv

# Defaults for the diagnostic jobs.
CHECK_PAGE_ID = "7340215"
CHECK_DAY = date(2016, 11, 20)
TRIAL_HOUR = 4

SAMPLES_PER_PART = 100_000

_SUMMARY_COLUMNS = (*PAGE_KEYS, "mean_value", "n", "sd")


def page_value_report(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    settings: Settings = REPORT_DEFAULTS,
) -> DataFrame:
    """Each well-supported page's later revenue per visit, with a bootstrap interval.

    A page is reported if its visits `n` exceed `min_visits` and its `mean_value` exceeds
    `min_value`. `boot_median` is the middle of its resampled means, and `ci_low` and `ci_high`
    enclose all but `alpha` of them.

    The rows also go to `output/report` as tab-separated lines, replacing an earlier report. They
    are computed first, so a run that fails on its input leaves the earlier report alone.
    """

    def build_report() -> DataFrame:
        values_df, pages_df = reported_pages(spark, location, settings)
        replicates_df = bootstrap.replicate_means(
            values_df,
            PAGE_KEYS,
            "visit_id",
            "visit_value",
            settings.resampling,
            sizes=pages_df,
        )
        intervals_df = bootstrap.percentile_interval(
            replicates_df, PAGE_KEYS, settings.resampling
        )
        return pages_df.join(intervals_df, list(PAGE_KEYS)).select(
            *_SUMMARY_COLUMNS, *bootstrap.INTERVAL
        )

    report_df = materialize_result(spark, build_report)
    write_tsv(
        report_df, output_folder(spark, output, "report", new=False), replace=True
    )
    return report_df


def reported_pages(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Materialize all visit values and the supported pages with their sample sizes (`units`)."""
    values_df = visit_page_values(spark, location, settings)
    values_df = materialize(values_df.select(*PAGE_KEYS, "visit_id", "visit_value"))
    pages_df = filter_supported_pages(value_stats(values_df), settings)
    return values_df, materialize(pages_df.selectExpr(*_SUMMARY_COLUMNS, "n AS units"))


def page_stats(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each page's mean value, total and converting visits, and `sd`, without exporting."""
    return StageChain(spark, location, settings).page_stats()


def page_diagnostics(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return statistics for every page, regardless of visit count.

    `mean_value` and `sd` describe the page's `n` visit values, of which `n_positive` are positive.
    A value based on few converting visits is unreliable.

    Also writes the rows to `output/page_stats` as CSV, the input format of `reliable_pages`.
    """
    stats_path = output_folder(spark, output, "page_stats")
    stats_df = materialize(page_stats(spark, location, settings))
    write_csv(stats_df, stats_path)
    return stats_df


def page_lifetimes(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return page statistics with the first and last contributing view times, in epoch seconds.

    The timestamps help identify new and retired pages, and logs parsed in the wrong time zone.
    """
    return stats_with_times(Clickstream.read(spark, location, settings))


def supported_pages(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the report's pages and values, skipping the expensive bootstrap intervals."""
    return filter_supported_pages(
        page_stats(spark, location, settings), settings
    ).select(*_SUMMARY_COLUMNS)


def hour_slice_page_stats(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute page statistics from one hour of each day's access log, as a trial run.

    Clicks and visits are not filtered by hour, so a view is still credited with all later clicks in
    its visit.
    """
    hour = TRIAL_HOUR if settings.hour is None else settings.hour
    return page_stats(spark, location, replace(settings, hour=hour))


def page_sample_parts(
    spark: SparkSession,
    location: str,
    part_size: int = SAMPLES_PER_PART,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each supported page's visit values in ascending order, in chunks of bounded size.

    Concatenating a page's `samples` in `part` order gives all its values, whatever its visit count.
    """
    return sample_parts(*reported_pages(spark, location, settings), part_size)


def export_page_samples(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export each supported page with all of its visit values, for use outside Spark.

    Writes the returned rows to `output/samples` in the input format of `bootstrap_sample_file`: one
    line per page, concatenating the chunks from `page_sample_parts`. Spark limits a row to 2 GB, so
    a page with hundreds of millions of visits is only available in chunks.

    The few ids that the format cannot represent are replaced by aliases, with the mapping written
    to `output/page_ids`. `read_page_samples` reads both directories back.
    """

    def build_samples() -> DataFrame:
        values_df, pages_df = reported_pages(spark, location, settings)
        concat_expr = F.expr(
            "flatten(sort_array(collect_list(struct(part, samples))).samples) samples"
        )
        merged_df = (
            sample_parts(values_df, pages_df, SAMPLES_PER_PART)
            .groupBy(*PAGE_KEYS)
            .agg(concat_expr)
        )
        return pages_df.select(*_SUMMARY_COLUMNS).join(merged_df, list(PAGE_KEYS))

    samples_path, ids_path = (
        output_folder(spark, output, name) for name in ("samples", "page_ids")
    )
    samples_df = materialize_result(spark, build_samples)
    escaped_id = escape_page_id(F.col("page_id"))
    aliases_df = (
        samples_df.select(escaped_id.alias("alias"), "page_id")
        .filter("alias != page_id")
        .distinct()
    )
    run_concurrently(
        spark,
        lambda: write_tsv(samples_df.withColumn("page_id", escaped_id), samples_path),
        lambda: aliases_df.write.parquet(ids_path),
    )
    return samples_df


def visit_drilldown(
    spark: SparkSession,
    location: str,
    day: date = CHECK_DAY,
    page_id: str = CHECK_PAGE_ID,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return a globally sorted event timeline of the visits on `day` that viewed `page_id`.

    Views are filtered to the page before reloads are deduplicated. This is cheap, but if a user
    leaves the page and returns, only the first view appears. Use `page_value_trace` to see the
    exact views used by the report.
    """
    day_settings = replace(settings, period=Period.single_day(day))
    clickstream = Clickstream.read(spark, location, day_settings)
    page_clickstream = replace(
        clickstream, views=clickstream.views.filter(F.col("page_id") == str(page_id))
    )

    def build_timeline(cohort: Cohort) -> DataFrame:
        return cohort.layout.unfold(page_timeline(cohort, page_id, with_requests=True))

    timeline_df = page_clickstream.per_user(build_timeline).select(*TIMELINE_COLUMNS)
    return timeline_df.orderBy("visit_start", "visit_id", "event_time")


def page_value_trace(
    spark: SparkSession,
    location: str,
    page_id: str = CHECK_PAGE_ID,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the exact views and clicks that contribute to the reported value of `page_id`.

    `downstream_revenue` is null for clicks. Averaging it over the views in each visit, then across
    visits, gives the page's value.

    Users who viewed the page are identified first. Unless that set is very large, only their rows
    are shuffled.
    """

    def build_trace(cohort: Cohort) -> DataFrame:
        timeline_df = page_timeline(cohort, page_id)
        attributed_df = with_downstream_revenue(
            cohort, timeline_df, downstream_revenue="amount"
        )
        return cohort.layout.unfold(attributed_df)

    clickstream = Clickstream.read(spark, location, settings)
    views_df = clickstream.views.filter(F.col("page_id") == str(page_id))
    if not settings.stages:
        # This substring filter is pushed down to the scan, so most requests skip the URL rules.
        views_df = views_df.filter(F.col("request").contains(str(page_id)))
    viewers_df = materialize(views_df.select("user_id").distinct())
    trace_df = clickstream.narrowed_to(viewers_df).per_user(build_trace)
    return trace_df.select(
        "visit_id",
        "user_id",
        "event",
        "event_time",
        "price",
        *PAGE_KEYS,
        "downstream_revenue",
    )
