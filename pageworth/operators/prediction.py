"""Conversion scoring for visits and fraud scoring for clicks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.config import Settings
from pageworth.functions.times import epoch_seconds
from pageworth.operators.cleaning import event_time, validation_rules
from pageworth.operators.clickstream import Clickstream, Cohort
from pageworth.operators.lookups import look_up
from pageworth.operators.regression import Feature, Scorecard
from pageworth.runtime import run_concurrently, materialize

FOLDS = 5

# Smoothing prior: at this many visits, a landing page's own rate and its type's have equal weight.
PRIOR_VISITS = 20


def score_visits(
    visits: DataFrame, first_scored_day: date, settings: Settings
) -> DataFrame:
    """Train a conversion model on visits before `first_scored_day` and `score` the rest.

    `visits` are visit summaries with a landing page. Features use only what is known at the first
    view: the page type, the time of day, and the page's and user's history in the training set.
    """
    is_training = F.col("day") < F.lit(first_scored_day)
    visits = materialize(
        visits.select(
            "visit_id",
            "user_id",
            "visit_start",
            "landing_type",
            "landing_id",
            F.expr("revenue > 0 AS earned"),
            F.when(
                is_training, F.expr(f"int(pmod(xxhash64(visit_id), {FOLDS}))")
            ).alias("fold"),
        )
    )
    visits = _with_out_of_fold_counts(
        visits,
        kind=["landing_type"],
        page=["landing_type", "landing_id"],
        user=["user_id"],
    )
    type_rate = "((kind_hits + 0.5D) / (kind_visits + 1))"
    page_rate = (
        f"((page_hits + {PRIOR_VISITS} * {type_rate}) / (page_visits + {PRIOR_VISITS}))"
    )
    page_types = [rule.page_type for rule in settings.page_rules]
    features = [
        Feature(
            F.array_position(F.lit(page_types), F.col("landing_type")) - 1,
            len(page_types),
        ),
        Feature(F.expr(f"floor(2 * ln({page_rate} / (1 - {page_rate}))) + 8"), 12),
        Feature(F.expr("pmod(visit_start, 86400) DIV 14400"), 6),
        Feature(F.expr("least(user_visits, 1) + least(user_hits, 1)"), 3),
    ]
    model = Scorecard.fit(visits.filter("fold IS NOT NULL"), features, "earned")
    return visits.filter("fold IS NULL").select(
        "visit_id", "earned", model.probability().alias("score")
    )


def score_clicks(
    cpc_clicks: DataFrame,
    first_scored_day: date,
    settings: Settings,
    loads: DataFrame | None = None,
) -> DataFrame:
    """Train a fraud model on clicks before `first_scored_day` and `score` the remaining cases.

    A case groups a user's clicks in one second. Fraud appears as double clicks and bursts, so the
    features are the time gaps to adjacent cases, the click count and whether the price repeats.
    """
    rules = validation_rules("cpc_clicks", settings)
    clicks = cpc_clicks.filter(
        rules["out_of_range"] & rules["no_user"] & rules["no_time"]
    ).select(
        F.col("cookie").alias("user_id"),
        event_time(settings),
        "price",
        (~rules["fraud"]).alias("flagged"),
    )
    clickstream = Clickstream.from_cleaned(settings, clicks=clicks, loads=loads)
    cases = materialize(clickstream.per_user(_build_click_cases))
    gap_before = F.expr("event_time - last_time")
    gap_after = F.expr("next_time - event_time")
    features = [
        _time_gap_feature(gap_before),
        _time_gap_feature(gap_after),
        _time_gap_feature(F.least(gap_before, gap_after)),
        Feature(F.expr("clicks - 1"), 3),
        Feature(F.expr("int(price <=> last_price) + 2 * int(price <=> next_price)"), 4),
    ]
    is_scored = F.col("event_time") >= epoch_seconds(
        F.lit(first_scored_day), settings.source_tz
    )
    model = Scorecard.fit(cases.filter(~is_scored), features, "flagged")
    return cases.filter(is_scored).select(
        "user_id", "event_time", "flagged", model.probability().alias("score")
    )


def _with_out_of_fold_counts(
    visits: DataFrame, **groupings: Sequence[str]
) -> DataFrame:
    """Add `<name>_visits` and `<name>_hits`: training visit and conversion counts per grouping.

    Counts for a training visit exclude its own fold to prevent target leakage.
    """

    def out_of_fold_counts(condition: str) -> Column:
        count_exprs = (
            f"count_if(fold != {fold} AND {condition})" for fold in range(FOLDS + 1)
        )
        return F.expr(f"array({', '.join(count_exprs)})")

    training = visits.filter("fold IS NOT NULL")
    count_dfs = [
        training.groupBy(*keys).agg(
            out_of_fold_counts("true").alias(f"{name}_visits"),
            out_of_fold_counts("earned").alias(f"{name}_hits"),
        )
        for name, keys in groupings.items()
    ]
    materialized = run_concurrently(
        visits.sparkSession, *(partial(materialize, df) for df in count_dfs)
    )
    for keys, group_counts in zip(groupings.values(), materialized):
        visits = look_up(visits, group_counts, keys, "left")
    count_cols = [
        f"{name}_{measure}" for name in groupings for measure in ("visits", "hits")
    ]
    return visits.withColumns(
        {
            name: F.expr(f"coalesce({name}[coalesce(fold, {FOLDS})], 0)")
            for name in count_cols
        }
    )


def _build_click_cases(cohort: Cohort) -> DataFrame:
    """Aggregate clicks by user and second, adding the previous and next case's time and price."""
    layout = cohort.layout
    cases = (
        layout.place(cohort.clicks, price=F.max, flagged=F.max)
        .groupBy(*layout.keys, "event_time")
        .agg(
            F.expr("sum(copies) AS clicks"),
            F.expr("max(price) AS price"),
            F.expr("any(flagged) AS flagged"),
        )
    )
    cases = layout.sequences([], []).previous(
        cases, last_time="event_time", last_price="price"
    )
    reverse_order = layout.sequences([], [], descending=True)
    return reverse_order.previous(cases, next_time="event_time", next_price="price")


def _time_gap_feature(seconds: Column) -> Feature:
    return Feature(F.floor(F.log2(seconds)), 7)
