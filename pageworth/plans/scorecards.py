"""The report, diagnostics and precision check, computed in a single pass over the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageworth.config import DEFAULTS, REPORT_DEFAULTS, Settings
from pageworth.operators import bootstrap
from pageworth.operators.cleaning import PAGE_KEYS
from pageworth.operators.lookups import broadcast_if_small
from pageworth.operators.records import REPORT_FIELDS, STATS_FIELDS
from pageworth.operators.statistics import value_stats
from pageworth.operators.verdicts import with_verdict
from pageworth.plans.reports import page_stats
from pageworth.plans.stages import visit_page_values
from pageworth.runtime import (
    run_concurrently,
    materialize,
    materialize_result,
    output_folder,
)
from pageworth.sources.sinks import write_csv, write_tsv


def page_verdicts(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify whether each page's value is usable under the support and precision rules.

    The rules often disagree. A page is `trusted` if it is `supported` and `reliable`, `imprecise`
    if only supported, and `thin` if only reliable, which can happen with a few equal visit values.
    Otherwise it is `unknown`. A page whose value does not exceed `min_value` is `below_minimum`.
    """
    return with_verdict(page_stats(spark, location, settings), settings)


def page_scorecard(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    settings: Settings = REPORT_DEFAULTS,
) -> DataFrame:
    """Compute page verdicts and confidence intervals in one pass, and write three jobs' outputs.

    Returns the rows of `page_verdicts` plus the report's interval, which is null for pages that are
    not `supported`.

    Writes `report`, `page_stats` and `reliable_pages` under `output`, in the same formats as
    `page_value_report`, `page_diagnostics` and `reliable_pages`. All three derive from the same
    visit values, so they are consistent even if the logs grow during the run. All rows are
    materialized before any write starts.
    """

    def build_scorecard() -> DataFrame:
        values_df = visit_page_values(spark, location, settings)
        values_df = materialize(values_df.select(*PAGE_KEYS, "visit_id", "visit_value"))
        verdicts_df = materialize(with_verdict(value_stats(values_df), settings))
        sizes_df = materialize(
            verdicts_df.filter("supported").selectExpr(*PAGE_KEYS, "n AS units")
        )
        replicates_df = bootstrap.replicate_means(
            values_df,
            PAGE_KEYS,
            "visit_id",
            "visit_value",
            settings.resampling,
            sizes=sizes_df,
        )
        intervals_df = bootstrap.percentile_interval(
            replicates_df, PAGE_KEYS, settings.resampling
        )
        return verdicts_df.join(
            broadcast_if_small(materialize(intervals_df)), list(PAGE_KEYS), "left"
        )

    output_names = ("report", "page_stats", "reliable_pages")
    report_path, stats_path, reliable_path = (
        output_folder(spark, output, name) for name in output_names
    )
    scorecard_df = materialize_result(spark, build_scorecard)
    run_concurrently(
        spark,
        lambda: write_tsv(
            scorecard_df.filter("supported").select(*REPORT_FIELDS), report_path
        ),
        lambda: write_csv(scorecard_df.select(*STATS_FIELDS), stats_path),
        lambda: write_csv(
            scorecard_df.filter("reliable").select(*STATS_FIELDS, "p_value"),
            reliable_path,
        ),
    )
    return scorecard_df
