"""Mine frequent routes: contiguous page sequences of any length shared by many visits.

Every contiguous subsequence of a frequent route is also frequent (the Apriori property). Each
iteration therefore starts from the occurrences of frequent routes of one length and finds all
frequent routes up to twice as long. The iteration count is logarithmic in the length of the longest
route, and each iteration processes fewer rows.

A longer route is identified by its prefix and suffix routes (Karp, Miller and Rosenberg, 1972),
each represented by a 128-bit hash. This keeps rows at a fixed size, and a route's path string is
built only once, after it meets the minimum support.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pageworth.operators.attribution import credited_views
from pageworth.operators.cleaning import PAGE_KEYS
from pageworth.operators.clickstream import Cohort
from pageworth.operators.lookups import look_up
from pageworth.operators.sequences import agg_preceding
from pageworth.runtime import (
    IterationCheckpointer,
    materialize,
    materialize_result,
    union_all,
)

# Long visits are partitioned into overlapping chunks (stretches) of this many views.
STRETCH_VIEWS = 4096


def numbered_views(cohort: Cohort) -> DataFrame:
    """Return each view with its zero-based `position` in the visit, `page` string and `revenue`."""
    visit_sequences = cohort.layout.sequences(["visit_id"], PAGE_KEYS)
    return visit_sequences.fold(
        credited_views(cohort), position=agg_preceding(F.sum, "1L")
    ).selectExpr(
        "visit_id",
        "user_id",
        "coalesce(position, 0) AS position",
        "concat(page_type, ':', page_id) AS page",
        "downstream_revenue AS revenue",
    )


def mine_frequent_routes(views: DataFrame, min_visits: int) -> DataFrame:
    """Return every route of two or more pages that occurs in at least `min_visits` visits.

    `views` is the materialized output of `numbered_views`. The result has columns `path`, `length`,
    `visits`, `users` and `mean_downstream`, the mean revenue of the view that first completes the
    route in each visit.
    """
    spark = views.sparkSession
    route_dfs = []
    length = 1
    checkpointer = IterationCheckpointer(spark)
    occurrences = views.withColumn("name", _route_hash("page")).drop("page")
    frequent_pages = views.groupBy("page").count().filter(F.col("count") >= min_visits)
    known_routes = materialize(
        frequent_pages.select(
            _route_hash("page").alias("name"), F.col("page").alias("path")
        )
    )
    while not (route_dfs and known_routes.isEmpty()):
        occurrences = checkpointer.advance(
            look_up, occurrences, known_routes.select("name"), ["name"]
        )
        build_extended_routes = partial(
            _extend_routes, occurrences, known_routes, length, min_visits
        )
        route_dfs.append(materialize_result(spark, build_extended_routes))
        occurrences = _join_adjacent_occurrences(occurrences, length)
        length = 2 * length
        known_routes = (
            route_dfs[-1].filter(F.col("length") == length).select("name", "path")
        )
    return union_all(*route_dfs).drop("name")


def _extend_routes(
    occurrences: DataFrame, known: DataFrame, length: int, least: int
) -> DataFrame:
    """Return the frequent routes that extend the `known` routes by up to `length` pages.

    Each occurrence holds a route's hash (`name`) and the `position` and `revenue` of its last view.
    Only the first occurrence of a route in each stretch is shuffled.
    """
    next_occurrences = F.collect_list(F.struct("position", "name", "revenue"))
    frequent_routes = materialize(
        _with_lookahead(
            occurrences,
            length,
            next_occurrences.over(_stretch_window().rowsBetween(1, length)),
        )
        .selectExpr("*", "posexplode(ahead) AS (skipped, last)")
        .filter("last.position = position + skipped + 1")
        .withColumns({"head": F.col("name"), "tail": F.col("last.name")})
        .groupBy("head", "tail", "skipped", "user_id", "visit_id")
        .agg(F.expr("min_by(last.revenue, position) AS revenue"))
        .groupBy("head", "tail", "skipped")
        .agg(
            F.expr("count(*) AS visits"),
            F.expr("count(DISTINCT user_id) AS users"),
            F.expr("avg(revenue) AS mean_downstream"),
        )
        .filter(F.col("visits") >= least)
    )
    for join_key in ("head", "tail"):
        frequent_routes = look_up(
            frequent_routes, known.toDF(join_key, f"{join_key}_path"), [join_key]
        )
    # "#" is a safe delimiter: it starts a URL fragment, so page IDs never contain it.
    return frequent_routes.select(
        _route_hash("head", "tail").alias("name"),
        F.expr(
            "concat(head_path, '#', substring_index(tail_path, '#', -1 - skipped)) AS path"
        ),
        F.expr(f"{length} + skipped + 1 AS length"),
        *("visits", "users", "mean_downstream"),
    )


def _join_adjacent_occurrences(occurrences: DataFrame, length: int) -> DataFrame:
    """Merge adjacent pairs of occurrences when all overlapping occurrences between them exist."""
    adjacent_occurrence = F.lead(F.struct("position", "name", "revenue"), length).over(
        _stretch_window()
    )
    return (
        _with_lookahead(occurrences, length, adjacent_occurrence)
        .filter(f"ahead.position = position + {length}")
        .withColumn("name", _route_hash("name", "ahead.name"))
        .select("visit_id", "user_id", "ahead.position", "ahead.revenue", "name")
    )


def _with_lookahead(
    occurrences: DataFrame, length: int, lookahead_expr: Column
) -> DataFrame:
    """Add an `ahead` column from an expression over the next `length` rows of `_stretch_window`."""
    stretch_size = max(STRETCH_VIEWS, length)
    stretch_ids_sql = f"sequence(greatest(position - {length}, 0) DIV {stretch_size}, position DIV {stretch_size})"
    return (
        occurrences.withColumn("stretch", F.explode(F.expr(stretch_ids_sql)))
        .withColumn("ahead", lookahead_expr)
        .filter(f"stretch = position DIV {stretch_size}")
    )


def _stretch_window() -> WindowSpec:
    return Window.partitionBy("visit_id", "stretch").orderBy("position")


def _route_hash(*parts: str) -> Column:
    return F.struct(
        *(F.xxhash64(F.lit(half), *parts).alias(half) for half in ("high", "low"))
    )
