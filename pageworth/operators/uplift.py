"""Estimate each page's incremental revenue using coarsened exact matching.

A page's raw value is confounded by who reaches it and when. To adjust for this, the first view of
a page in a visit is compared with first views in the same stratum (`situation`) from visits that
never saw the page. Strata use only pre-exposure covariates, so none of the page's own effect is
controlled away.

A simpler design matches whole visits. The controls for an exposed visit are unexposed visits with
the same landing page type and as many views as the exposed visit has of other pages.

Both estimates are causal only to the extent that the covariates capture why users chose the page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageworth.operators.attribution import VIEW_POSITION, credited_views
from pageworth.operators.cleaning import PAGE_KEYS
from pageworth.operators.clickstream import Cohort
from pageworth.operators.lookups import broadcast_if_small, find_hot_keys, look_up
from pageworth.operators.sequences import agg_preceding
from pageworth.operators.timeline import IS_VIEW, visit_events
from pageworth.runtime import materialize, task_count

# Amounts smaller than this are treated as floating-point error.
EPSILON = 1e-6

# Each first view contributes to several sums, and a task keeps all of its sums in memory.
_VIEWS_PER_TASK = 250_000
_TOTALS_COLUMNS = ("situation", "seen_n", "seen_total")

# The first six views of a visit each get their own depth bucket. Later buckets double in width.
_SITUATION_SQL = """named_struct(
    'depth', if(step >= 6, 3 + floor(log2(step + 2.5)), coalesce(step, 0)),
    'landed_on', first_view.page_type,
    'came_from', last_view.page_type,
    'has_clicked', coalesce(first_click < event_time, false),
    'quarter_of_day', pmod(visit_start, 86400) DIV 21600
)"""


def exposures(cohort: Cohort) -> DataFrame:
    """Return the first view's `situation` and downstream revenue (`outcome`) per visit and page."""
    timeline = cohort.layout.sequences(["visit_id"], PAGE_KEYS).fold(
        visit_events(cohort),
        step=agg_preceding(F.sum, f"if({IS_VIEW}, 1L, 0L)"),
        first_view=agg_preceding(F.min, VIEW_POSITION),
        last_view=agg_preceding(F.max, VIEW_POSITION),
        first_click=agg_preceding(F.min, f"if({IS_VIEW}, NULL, event_time)"),
    )
    views = credited_views(cohort, timeline)
    first_view_sql = f"min(struct(event_time, {_SITUATION_SQL} AS situation, downstream_revenue AS outcome))"
    return (
        views.groupBy("visit_id", "user_id", *PAGE_KEYS)
        .agg(F.expr(first_view_sql).alias("view"))
        .select("visit_id", *PAGE_KEYS, "view.situation", "view.outcome")
    )


def matched_uplift(exposures_df: DataFrame) -> DataFrame:
    """Estimate each page's average treatment effect on exposed visits, with its standard error.

    A page's controls in a stratum are all of the stratum's rows minus those from visits that saw
    the page. Each view is therefore joined only to its visit's few per-stratum totals, which avoids
    a self-join to the visit's other pages.

    Visits in a stratum with no controls are excluded from `matched_visits`, and a page with no
    matched visits has null estimates. The standard error uses each stratum's pooled variance, so
    it is also defined for low-traffic pages.
    """
    exposures_df = materialize(exposures_df)
    strata = exposures_df.groupBy(F.col("situation").alias("described")).agg(
        F.expr("count(*) AS all_n"),
        F.expr("sum(outcome) AS all_total"),
        F.expr("var_samp(outcome) AS variance"),
    )
    strata = materialize(
        strata.withColumn("situation", F.monotonically_increasing_id())
    )
    views_with_stratum_id = look_up(
        exposures_df.filter("visit_id IS NOT NULL").withColumnRenamed(
            "situation", "described"
        ),
        strata.select("described", "situation"),
        ["described"],
    )
    return (
        _aggregate_cells(
            _with_visit_totals(views_with_stratum_id, exposures_df), exposures_df
        )
        .join(broadcast_if_small(strata.drop("described")), "situation")
        .withColumn("others", F.expr("nullif(all_n - seen_n, 0)"))
        .groupBy(*PAGE_KEYS)
        .agg(
            F.expr("sum(n) AS visits"),
            F.expr("sum(n) FILTER (WHERE others > 0) AS matched"),
            F.expr("sum(total) FILTER (WHERE others > 0) AS observed"),
            F.expr("sum(n * (all_total - seen_total) / others) AS baseline"),
            F.expr("sum(variance * n * (1 + n / others)) AS noise"),
        )
        .selectExpr(
            *PAGE_KEYS,
            "visits",
            "coalesce(matched, 0) AS matched_visits",
            "observed / matched AS observed_value",
            "baseline / matched AS baseline_value",
            "(observed - baseline) / matched AS uplift",
            "sqrt(noise) / matched AS standard_error",
        )
    )


def _with_visit_totals(views: DataFrame, exposures_df: DataFrame) -> DataFrame:
    """Add each visit's per-stratum `totals` to `views`, whose rows come from `exposures_df`.

    Regular visits are aggregated with a window in a single task. Very long visits (hot keys) are
    salted across tasks and pre-aggregated.
    """
    hot_keys = find_hot_keys(exposures_df, ["visit_id"])
    hot_visit_totals = materialize(
        views.join(hot_keys, "visit_id", "left_semi")
        .groupBy("visit_id", "situation")
        .agg(F.expr("count(*) AS seen_n"), F.expr("sum(outcome) AS seen_total"))
        .groupBy("visit_id")
        .agg(F.collect_list(F.struct(*_TOTALS_COLUMNS)).alias("whole"))
    )
    window = Window.partitionBy("visit_id", "salt").orderBy("situation")
    stratum_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    visit_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stratum_cols = {
        "seen_n": F.count("*").over(stratum_window),
        "seen_total": F.sum("outcome").over(stratum_window),
        "leads": ~F.lag("situation").over(window).eqNullSafe(F.col("situation")),
    }
    totals = F.collect_list(F.when(F.col("leads"), F.struct(*_TOTALS_COLUMNS))).over(
        visit_window
    )
    return (
        _with_salt(views, hot_keys, ["visit_id"], PAGE_KEYS)
        .withColumns(stratum_cols)
        .withColumn("totals", totals)
        .join(broadcast_if_small(hot_visit_totals), "visit_id", "left")
        .selectExpr(
            "visit_id",
            *PAGE_KEYS,
            "situation",
            "outcome",
            "coalesce(whole, totals) AS totals",
        )
    )


def _aggregate_cells(views: DataFrame, exposures_df: DataFrame) -> DataFrame:
    """Aggregate each page's own views and its visits' totals, per stratum the page was seen in.

    Most (page, stratum) pairs from a page's visits are rare and unused. To avoid shuffling them,
    views are repartitioned by page with the totals as flat arrays, and only then exploded.
    """
    num_partitions = task_count(
        exposures_df.sparkSession, exposures_df.count() / _VIEWS_PER_TASK
    )
    array_exprs = (f"totals.{name} AS {name}" for name in _TOTALS_COLUMNS)
    return (
        _with_salt(
            views, find_hot_keys(exposures_df, PAGE_KEYS), PAGE_KEYS, ["visit_id"]
        )
        .selectExpr(*PAGE_KEYS, "salt", "situation AS own", "outcome", *array_exprs)
        .repartition(num_partitions, *PAGE_KEYS, "salt")
        .select(
            *PAGE_KEYS,
            "salt",
            "own",
            "outcome",
            F.inline(F.arrays_zip(*_TOTALS_COLUMNS)),
        )
        .groupBy(*PAGE_KEYS, "salt", "situation")
        .agg(
            F.expr("count_if(situation = own) AS n"),
            F.expr("sum(outcome) FILTER (WHERE situation = own) AS total"),
            F.expr("sum(seen_n) AS seen_n"),
            F.expr("sum(seen_total) AS seen_total"),
        )
        # Keep salted rows: a hot page's own views in this stratum may be in another partition.
        .filter("n > 0 OR salt IS NOT NULL")
        .repartition(*PAGE_KEYS)
        .groupBy(*PAGE_KEYS, "situation")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n", "total", "seen_n", "seen_total")
            )
        )
        .filter("n > 0")
    )


def _with_salt(
    df: DataFrame,
    hot_keys: DataFrame,
    join_keys: Sequence[str],
    hash_cols: Sequence[str],
) -> DataFrame:
    """Add a `salt` that splits hot keys by a hash of `hash_cols`; null for all other keys."""
    salt = F.pmod(F.xxhash64(*hash_cols), F.col("_salts"))
    return (
        df.join(hot_keys, list(join_keys), "left")
        .withColumn("salt", salt)
        .drop("_salts")
    )


def visit_pages(cohort: Cohort) -> DataFrame:
    """Return view counts per visit and page, plus a null-page row with the visit's revenue."""
    grouped_events = visit_events(cohort).groupBy("visit_id", "user_id", *PAGE_KEYS)
    return grouped_events.agg(
        F.expr(f"count_if({IS_VIEW}) AS own_views"),
        F.expr("min(event_time) AS event_time"),
        F.expr("sum(amount) AS amount"),
    ).drop("user_id")


def visit_matched_uplift(pages: DataFrame) -> DataFrame:
    """Estimate visit-level revenue uplift and its standard error for each page in `visit_pages`.

    The controls in a stratum are all of its visits minus those that saw the page, so their mean is
    derived from two totals without a self-join. The standard error combines the variance of the
    page's own visits with that of the control mean, using the stratum variance as a proxy for the
    variance of a single visit.
    """
    pages = materialize(pages)
    stratum_keys = ["landing_type", "views"]
    landing_sql = "min(if(own_views > 0, struct(event_time, page_type), NULL))"
    visits = materialize(
        pages.groupBy("visit_id").agg(
            F.expr("sum(own_views) AS views"),
            F.expr("coalesce(sum(amount), 0D) AS revenue"),
            F.expr(f"{landing_sql}.page_type AS landing_type"),
        )
    )
    strata = visits.groupBy(*stratum_keys).agg(
        F.expr("count(*) AS all_n"),
        F.expr("sum(revenue) AS all_total"),
        F.expr("coalesce(var_samp(revenue), 0) AS variance"),
    )
    unpivot_sql = "stack(2, true, views - own_views, false, views) AS (compared, views)"
    cells = (
        look_up(pages.filter("own_views > 0"), visits, ["visit_id"])
        .selectExpr(*PAGE_KEYS, "landing_type", "revenue", unpivot_sql)
        .groupBy(*PAGE_KEYS, *stratum_keys)
        .agg(
            F.expr("count_if(compared) AS n"),
            F.expr("sum(if(compared, revenue, 0)) AS total"),
            F.expr("var_pop(revenue) FILTER (WHERE compared) AS own_variance"),
            F.expr("count_if(NOT compared) AS seen_n"),
            F.expr("sum(if(compared, 0, revenue)) AS seen_total"),
        )
        .filter("n > 0")
    )
    estimates = {
        "observed_value": "observed / matched",
        "baseline_value": "baseline / matched",
        "uplift": "(observed - baseline) / matched",
        "standard_error": "sqrt(noise) / nullif(matched, 1)",
    }
    return (
        look_up(cells, materialize(strata), stratum_keys, "left")
        .withColumn("others", F.expr("nullif(all_n - seen_n, 0)"))
        .groupBy(*PAGE_KEYS)
        .agg(
            F.expr("sum(n) AS visits"),
            F.expr("sum(n) FILTER (WHERE others > 0) AS matched"),
            F.expr("sum(total) FILTER (WHERE others > 0) AS observed"),
            F.expr("sum(n * (all_total - seen_total) / others) AS baseline"),
            F.expr(
                "sum(n * own_variance + variance * (1 + n * (n / others))) AS noise"
            ),
        )
        .selectExpr(
            *PAGE_KEYS,
            "visits",
            "coalesce(matched, 0) AS matched_visits",
            *(
                f"if(abs({sql}) < {EPSILON}, 0D, {sql}) AS {name}"
                for name, sql in estimates.items()
            ),
        )
    )
