"""Page-to-page transitions within visits, and Markov chains fitted to them."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth.operators import linear_system
from pageworth.operators.attribution import credited_views, with_earlier_views
from pageworth.operators.cleaning import PAGE_KEYS
from pageworth.operators.clickstream import Clickstream, Cohort
from pageworth.operators.lookups import look_up
from pageworth.operators.sequences import agg_preceding, agg_overall
from pageworth.operators.timeline import IS_VIEW, visit_events
from pageworth.runtime import materialize

ORIGIN_KEYS = ("from_type", "from_id")
DESTINATION_KEYS = ("to_type", "to_id")
TRANSITION_KEYS = (*ORIGIN_KEYS, *DESTINATION_KEYS)


def moves(cohort: Cohort) -> DataFrame:
    """Pair each view with the next view's page and revenue, which are null at the end of a visit."""
    reverse_order = cohort.layout.sequences(["visit_id"], PAGE_KEYS, descending=True)
    return reverse_order.previous(
        credited_views(cohort),
        to_type="page_type",
        to_id="page_id",
        revenue="downstream_revenue",
    ).selectExpr(
        "page_type AS from_type", "page_id AS from_id", "to_type", "to_id", "revenue"
    )


def transitions(clickstream: Clickstream) -> DataFrame:
    """Build the transition graph, with each edge's share of all views of its source page."""
    edges = materialize(
        clickstream.per_user(moves)
        .groupBy(*TRANSITION_KEYS)
        .agg(F.expr("count(*) AS moves"), F.expr("avg(revenue) AS mean_downstream"))
    )
    view_counts = materialize(
        edges.groupBy(*ORIGIN_KEYS).agg(F.expr("sum(moves) AS views"))
    )
    return look_up(
        edges.filter("to_type IS NOT NULL"), view_counts, ORIGIN_KEYS
    ).selectExpr(*TRANSITION_KEYS, "moves", "moves / views AS share", "mean_downstream")


def markov_values(clickstream: Clickstream) -> DataFrame:
    """Compute each page's direct revenue per view and its expected value under the Markov chain."""
    edges = materialize(
        clickstream.per_user(_transitions_and_rewards)
        .groupBy(*TRANSITION_KEYS)
        .agg(F.expr("sum(moves) AS moves"), F.expr("sum(amount) AS revenue"))
    )
    pages = materialize(
        edges.groupBy(*ORIGIN_KEYS)
        .agg(
            F.expr("sum(moves) AS views"),
            F.expr("coalesce(sum(revenue), 0D) / sum(moves) AS constant"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    targets = pages.selectExpr(
        "from_type AS to_type", "from_id AS to_id", "node AS target"
    )
    transition_probs = look_up(
        look_up(edges, pages, ORIGIN_KEYS), targets, DESTINATION_KEYS
    ).selectExpr("node AS source", "target", "moves / views AS weight")
    solution = linear_system.solve(pages.select("node", "constant"), transition_probs)
    return pages.join(solution, "node").selectExpr(
        "from_type AS page_type",
        "from_id AS page_id",
        "views",
        "constant AS direct_value",
        "value AS expected_value",
    )


def type_steps(cohort: Cohort) -> DataFrame:
    """Return each view's `page_type` and `next_type`; a visit's last view has `paid` instead."""
    views = cohort.layout.sequences(["visit_id"], ["page_type"], descending=True).fold(
        credited_views(cohort),
        following=agg_preceding(F.min, "struct(event_time, page_type)"),
        opening=agg_overall(F.min, "struct(event_time, downstream_revenue)"),
    )
    return views.selectExpr(
        "page_type",
        "following.page_type AS next_type",
        "if(following IS NULL, opening.downstream_revenue > 0, NULL) AS paid",
    )


def conversion_probabilities(
    step_counts: Mapping[tuple[int, int | None, bool | None], int],
) -> tuple[float, dict[int, float]]:
    """Return the conversion probability overall and with each page type removed.

    Paths that reach a removed type do not convert. `step_counts` maps each distinct row of
    `type_steps` to its count and must not be empty.
    """
    types = sorted({page_type for page_type, _, _ in step_counts})
    transition_counts = np.zeros((len(types), len(types)))
    views = np.zeros(len(types))
    conversions = np.zeros(len(types))
    for (page_type, next_type, is_paid), count in step_counts.items():
        state = types.index(page_type)
        views[state] += count
        if next_type is not None:
            transition_counts[state, types.index(next_type)] += count
        elif is_paid:
            conversions[state] += count
    starts = views - transition_counts.sum(axis=0)

    def probability_without(page_type: int) -> float:
        mask = np.not_equal(types, page_type)
        absorption_probs = np.linalg.solve(
            np.diag(views[mask]) - transition_counts[np.ix_(mask, mask)],
            conversions[mask],
        )
        return float(starts[mask] @ absorption_probs / starts.sum())

    return float(conversions.sum() / starts.sum()), {
        t: probability_without(t) for t in types
    }


def _transitions_and_rewards(cohort: Cohort) -> DataFrame:
    """Emit one transition per view and attribute each click's `amount` to the last page viewed."""
    timeline = with_earlier_views(cohort, visit_events(cohort))
    reverse_order = cohort.layout.sequences(
        ["visit_id", "event"], PAGE_KEYS, descending=True
    )
    return (
        reverse_order.previous(timeline, to_type="page_type", to_id="page_id")
        .selectExpr(
            "coalesce(page_type, last_view.page_type) AS from_type",
            "coalesce(page_id, last_view.page_id) AS from_id",
            "to_type",
            "to_id",
            f"if({IS_VIEW}, 1L, 0L) AS moves",
            "amount",
        )
        .filter("from_type IS NOT NULL")
    )
