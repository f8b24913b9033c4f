"""Greedy maximum coverage: select a small set of pages that together precede the most revenue.

Each visit counts once, with the maximum downstream revenue of any selected page in it. The
objective is therefore submodular: a page's marginal gain can only decrease as others are selected,
and the greedy set achieves at least 63% of the optimal coverage
(Nemhauser, Wolsey and Fisher, 1978).

Earlier gains are also upper bounds on later ones, which allows lazy evaluation (Minoux, 1978). The
full set of pages is ranked only occasionally. In between, each step scans a much smaller shortlist
table without a join, and its best page is accepted if it beats the upper bound for all other pages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth.operators.attribution import credited_views
from pageworth.operators.cleaning import PAGE_KEYS
from pageworth.operators.clickstream import Cohort
from pageworth.operators.lookups import look_up
from pageworth.runtime import materialize, scratch_scope
from pageworth.sources.literals import literal_rows

# Gains up to `MIN_GAIN` count as zero. Gains within the relative `TIE_TOLERANCE` count as tied.
MIN_GAIN = 1e-6
TIE_TOLERANCE = 1e-9
# Number of top candidates to shortlist. Limits rows collected to the driver; does not affect results.
SHORTLIST_SIZE = 256

_RESULT_SCHEMA = (
    "step int, page_type int, page_id string, gain double, own_cover double, total_cover double, "
    "share double"
)


class _Candidate(NamedTuple):
    page_type: int
    page_id: str
    gain: float
    own_cover: float


def page_covers(cohort: Cohort) -> DataFrame:
    """Compute `cover`, the maximum downstream revenue per visit and page, where it is positive."""
    views_df = credited_views(cohort).filter("downstream_revenue > 0")
    grouped = views_df.groupBy("visit_id", "user_id", *PAGE_KEYS)
    return grouped.agg(F.expr("max(downstream_revenue) AS cover")).drop("user_id")


@scratch_scope()
def greedy_cover(covers: DataFrame, steps: int) -> DataFrame:
    """Greedily select up to `steps` pages by largest marginal `gain`, breaking ties by page key.

    `own_cover` is the page's standalone coverage, `total_cover` is the cumulative coverage after
    adding it, and `share` is `total_cover` as a fraction of the coverage of all pages.
    """
    covers, selected = materialize(covers), []
    while len(selected) < steps:
        with scratch_scope():
            batch = list(
                islice(_select_greedy_batch(covers, selected), steps - len(selected))
            )
        if not batch:
            break
        selected += batch

    visit_max_df = covers.groupBy("visit_id").agg(F.max("cover").alias("cover"))
    (max_coverage,) = visit_max_df.agg(F.sum("cover")).first()
    running_totals = zip(selected, accumulate(page.gain for page in selected))
    rows = [
        (step, *page, total, total / max_coverage)
        for step, (page, total) in enumerate(running_totals, 1)
    ]
    return literal_rows(covers.sparkSession, rows, _RESULT_SCHEMA)


def _select_greedy_batch(
    covers: DataFrame, selected: Sequence[_Candidate]
) -> Iterator[_Candidate]:
    """Yield the next greedy selections while the shortlist is guaranteed to contain the best page.

    Yields at least one page if any gain exceeds `MIN_GAIN`.
    """
    gains_df = materialize(_compute_marginal_gains(covers, selected))
    shortlist = [
        _Candidate(*row)
        for row in gains_df.orderBy(F.desc("gain"), *PAGE_KEYS).take(SHORTLIST_SIZE + 1)
    ]
    if not shortlist or shortlist[0].gain <= MIN_GAIN:
        return
    tied_df = gains_df.filter(F.col("gain") >= shortlist[0].gain * (1 - TIE_TOLERANCE))
    best_page = _Candidate(*tied_df.orderBy(*PAGE_KEYS).first())
    yield best_page

    max_excluded_gain = shortlist.pop().gain if len(shortlist) > SHORTLIST_SIZE else 0.0
    pages = [
        *selected,
        best_page,
        *(candidate for candidate in shortlist if candidate != best_page),
    ]
    visits = _with_page_number(covers, pages).groupBy("visit_id")
    visits = materialize(
        visits.agg(F.expr("collect_list(struct(number, cover)) AS pages"))
    )
    selected_indices = list(range(len(selected) + 1))
    while True:
        current_gains = _compute_shortlist_gains(visits, selected_indices)
        max_gain = max(current_gains.values(), default=0.0)
        if max_gain <= MIN_GAIN or max_gain * (1 - TIE_TOLERANCE) <= max_excluded_gain:
            return
        tied_indices = (
            index
            for index, gain in current_gains.items()
            if gain >= max_gain * (1 - TIE_TOLERANCE)
        )
        selected_indices.append(min(tied_indices, key=pages.__getitem__))
        yield pages[selected_indices[-1]]._replace(
            gain=current_gains[selected_indices[-1]]
        )


def _compute_marginal_gains(
    covers: DataFrame, selected: Sequence[_Candidate]
) -> DataFrame:
    gain_expr = "cover"
    if selected:
        covered_df = (
            _with_page_number(covers, selected)
            .groupBy("visit_id")
            .agg(F.expr("max(cover) AS covered"))
        )
        covers = look_up(covers, materialize(covered_df), ["visit_id"], "left")
        gain_expr = "greatest(cover - coalesce(covered, 0), 0)"
    return covers.groupBy(*PAGE_KEYS).agg(
        F.expr(f"sum({gain_expr}) gain"), F.expr("sum(cover) own_cover")
    )


def _compute_shortlist_gains(
    visits: DataFrame, selected_indices: Sequence[int]
) -> dict[int, float]:
    is_selected = f"page.number IN ({', '.join(map(str, selected_indices))})"
    covered_expr = f"coalesce(array_max(filter(pages, page -> {is_selected}).cover), 0)"
    return dict(
        visits.selectExpr("pages", f"{covered_expr} AS covered")
        .selectExpr("covered", "inline(pages)")
        .filter("cover > covered")
        .groupBy("number")
        .agg(F.expr("sum(cover - covered)"))
        .collect()
    )


def _with_page_number(covers: DataFrame, pages: Sequence[_Candidate]) -> DataFrame:
    """Filter `covers` to `pages`, adding each page's list index as `number`."""
    rows = [(page.page_type, page.page_id, index) for index, page in enumerate(pages)]
    lookup_df = literal_rows(
        covers.sparkSession, rows, "page_type int, page_id string, number int"
    )
    return covers.join(F.broadcast(lookup_df), list(PAGE_KEYS))
