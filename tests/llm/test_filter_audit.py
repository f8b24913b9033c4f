"""Tests for the filter order audit, checked against applying each order to each document."""

import math
import random
from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pageworth.llm import definitions, queries
from pageworth.llm.decision_diagram import Diagram, permutation_swaps
from pageworth.llm.filter_audit import (
    CrossDocumentFilter,
    audit_cheapest_order,
    audit_filters,
    audit_orders,
)
from pageworth.sources.literals import literal_rows
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, assert_matches_sql, with_extra_columns

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
DUPLICATE_FILTER = CrossDocumentFilter.REPEATED_TEXT


def brute_force(
    outcomes: list[tuple[str, set[str], bool]], names: list[str]
) -> list[tuple]:
    """Compute the expected audit from one (group, failed filters, is_good) tuple per document."""
    rows, shapley = [], Counter()
    for group in {group for group, _, _ in outcomes}:
        group_docs = [
            (failed, is_good)
            for doc_group, failed, is_good in outcomes
            if doc_group == group
        ]
        for order in permutations(names):
            remaining = group_docs
            for step, name in enumerate(order, 1):
                removed = [is_good for failed, is_good in remaining if name in failed]
                remaining = [
                    (failed, is_good)
                    for failed, is_good in remaining
                    if name not in failed
                ]
                already_removed = sum(name in failed for failed, _ in group_docs) - len(
                    removed
                )
                exclusive_failures = sum(failed == {name} for failed, _ in group_docs)
                shapley[group, name] += len(removed)
                metrics = (
                    len(remaining),
                    len(removed),
                    already_removed,
                    exclusive_failures,
                )
                rows.append(
                    (group, ">".join(order), step, name, *metrics, sum(removed))
                )
    return [(*row[:-1], shapley[row[0], row[3]], row[-1]) for row in rows]


@pytest.mark.parametrize("count", range(1, 7))
def test_adjacent_swaps_generate_each_permutation_once(count):
    order = list(range(count))
    seen = [tuple(order)]
    for i in permutation_swaps(count):
        order[i], order[i + 1] = order[i + 1], order[i]
        seen.append(tuple(order))
    assert sorted(seen) == list(permutations(range(count)))


@given(
    st.dictionaries(st.integers(0, 31), st.tuples(st.integers(0, 3)), min_size=1),
    st.lists(st.integers(0, 3)),
)
def test_swapped_diagram_matches_rebuilt_diagram(counts, swaps):
    diagram = Diagram(5, counts)
    for i in swaps:
        diagram.swap(i)

    def permute_bits(mask):
        return sum(
            (mask >> bit & 1) << level for level, bit in enumerate(diagram.order)
        )

    rebuilt = Diagram(5, {permute_bits(mask): count for mask, count in counts.items()})
    assert [step[1:] for step in diagram.steps()] == [
        step[1:] for step in rebuilt.steps()
    ]
    assert len(diagram) == len(rebuilt)


def test_deduplicates_equal_subdiagrams():
    assert len(Diagram(8, {0: (5,)})) == 1 + 2 * 8
    assert len(Diagram(60, {2**59: (5,)})) == 1 + 2 * 60


@given(
    st.dictionaries(st.integers(0, 31), st.tuples(st.integers(0, 2)), min_size=1),
    st.permutations(range(5)),
)
def test_counts_failures_by_number_of_failed_filters_in_any_order(counts, order):
    expected = {bit: [0] * 5 for bit in range(5)}
    for mask, (count,) in counts.items():
        for bit in (bit for bit in range(5) if mask >> bit & 1):
            expected[bit][mask.bit_count() - 1] += count
    diagram = Diagram(5, counts)
    diagram.reorder(order)
    assert diagram.order == order and diagram.fails_by_company() == expected


@given(
    st.dictionaries(st.integers(0, 31), st.tuples(st.integers(0, 9)), min_size=1),
    st.lists(st.integers(0, 4), min_size=5, max_size=5),
    st.permutations(range(5)),
)
def test_cheapest_order_minimizes_cost_with_lexicographic_tie_break(
    counts, costs, initial_order
):
    def total_cost(order):
        prefix_masks = (sum(2**bit for bit in order[:step]) for step in range(5))
        input_counts = (
            sum(n for mask, (n,) in counts.items() if not mask & prefix)
            for prefix in prefix_masks
        )
        return sum(costs[bit] * n_docs for bit, n_docs in zip(order, input_counts))

    diagram = Diagram(5, counts)
    diagram.reorder(initial_order)
    assert tuple(diagram.cheapest_order(costs)) == min(
        permutations(range(5)), key=total_cost
    )


def test_disjoint_equal_cost_filters_run_most_selective_first():
    diagram = Diagram(18, {0: (100,), **{2**bit: (bit + 1,) for bit in range(18)}})
    assert diagram.cheapest_order([1] * 18) == list(reversed(range(18)))


def test_computes_cheapest_order_per_group(spark):
    texts = (
        [("x", "a")] * 6 + [("y", "a"), (None, "a")] + [("y", None)] * 5 + [("xy", "")]
    )
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    docs = with_extra_columns(
        literal_rows(spark, [*rows, rows[0], (None, "x", "a")], DOCUMENT_SCHEMA), "cost"
    )
    filters = {letter: F.col("text").contains(letter) for letter in "xy"}
    costs = {"x": 1, "y": 2.5}
    assert collect_sorted_rows(audit_cheapest_order(docs, filters, costs)) == [
        ("", "y>x", 1, "y", 0, 6, 0, 5, 15.0),
        ("", "y>x", 2, "x", 0, 0, 1, 0, 0.0),
        ("a", "x>y", 1, "x", 2, 6, 0, 6, 8.0),
        ("a", "x>y", 2, "y", 1, 1, 0, 1, 5.0),
    ]
    assert audit_cheapest_order(docs.limit(0), filters, costs).collect() == []
    for invalid_costs in ({"x": 1}, {"x": 1, "y": -1}, {"x": 1, "y": math.nan}):
        with pytest.raises(ValueError, match="finite cost"):
            audit_cheapest_order(docs, filters, invalid_costs)


def test_explicit_orders_of_many_filters_match_brute_force(spark):
    rng = random.Random(2)
    letters = "abcdefghijklmnopq"
    texts = [
        None,
        "",
        *("".join(rng.sample(letters, rng.randrange(6))) for _ in range(400)),
    ]
    rows = [
        (doc_id, rng.choice(texts), rng.choice(["a", "a", None]))
        for doc_id in range(600)
    ]
    first_id_by_text = {text or "": doc_id for doc_id, text, _ in reversed(rows)}
    outcomes = [
        (
            source or "",
            {*(text or ""), *"Z" * (first_id_by_text[text or ""] < doc_id)},
            doc_id % 3 == 0,
        )
        for doc_id, text, source in rows
    ]
    orders = [letters + "Z", "".join(rng.sample(letters + "Z", 18)), "qZa"]
    expected = []
    for group in ("a", ""):
        group_docs = [
            (failed, is_good)
            for doc_group, failed, is_good in outcomes
            if doc_group == group
        ]
        for order in orders:
            remaining = group_docs
            for step, name in enumerate(order, 1):
                removed = [is_good for failed, is_good in remaining if name in failed]
                remaining = [
                    (failed, is_good)
                    for failed, is_good in remaining
                    if name not in failed
                ]
                shares = [1 / len(failed) for failed, _ in group_docs if name in failed]
                metrics = (
                    len(remaining),
                    len(removed),
                    len(shares) - len(removed),
                    shares.count(1),
                )
                expected.append(
                    (group, order, step, name, *metrics, sum(shares), sum(removed))
                )

    docs = literal_rows(spark, rows, DOCUMENT_SCHEMA)
    filters = {letter: F.col("text").contains(letter) for letter in letters} | {
        "Z": DUPLICATE_FILTER
    }
    options = {
        "labels": docs,
        "losses": {"good": F.col("doc_id") % 3 == 0},
        "separator": "",
    }
    assert_same_rows(audit_orders(docs, filters, [*orders, "qZa"], **options), expected)
    default_order_audit = audit_orders(docs, filters, **options)
    assert_same_rows(
        default_order_audit, [row for row in expected if row[1] == orders[0]]
    )
    assert audit_orders(docs.limit(0), filters).collect() == []


def test_all_orders_match_brute_force_with_edge_cases_and_hot_key(spark, large_tables):
    rng = random.Random(1)
    long_text = "o" * 2_000_000
    texts = [
        *EDGE_CASE_TEXTS,
        long_text + "a",
        long_text + "b",
        *["copied"] * 8,
        *map(str, range(12)),
    ]
    rows = [
        (doc_id, rng.choice(texts), rng.choice(["a", "a", "b", "", None]))
        for doc_id in range(90)
    ]
    rng.shuffle(rows)
    label_rows = [
        (rng.choice([None, *range(120)]), rng.choice([0, 1, None])) for _ in range(150)
    ]

    def get_failed_filters(doc_id, text):
        is_duplicate = any(
            other_id < doc_id and (other_text or "") == (text or "")
            for other_id, other_text, _ in rows
        )
        checks = {"short": text is not None and len(text) < 7, "o": "o" in (text or "")}
        return {
            name
            for name, fails in {
                **checks,
                "odd": doc_id % 2,
                "copy": is_duplicate,
            }.items()
            if fails
        }

    filters = {
        "short": F.length("text") < 7,
        "copy": DUPLICATE_FILTER,
        "o": F.col("text").contains("o"),
        "odd": F.col("doc_id") % 2 == 1,
    }
    audit = audit_filters(
        literal_rows(spark, rows, DOCUMENT_SCHEMA).repartition(5),
        filters,
        labels=literal_rows(spark, label_rows, "doc_id long, quality int"),
        losses={"good": F.col("quality") == 1},
    )
    outcomes = [
        (source or "", get_failed_filters(doc_id, text), (doc_id, 1) in label_rows)
        for doc_id, text, source in rows
    ]
    assert collect_sorted_rows(audit) == collect_sorted_rows(
        brute_force(outcomes, list(filters))
    )


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    rows = [(None, "x", "a"), (1, "x", "a"), (1, "x", "a"), (2, "x", "b")]
    docs = with_extra_columns(
        literal_rows(spark, rows, DOCUMENT_SCHEMA), "part", "mask", "digest", "counts"
    )
    labels = with_extra_columns(
        literal_rows(spark, [(2,), (2,)], "doc_id long"), "counts", "text"
    )
    options = {"labels": labels, "losses": {"lost": F.col("counts") == "mine"}}
    assert collect_sorted_rows(
        audit_filters(docs, {"E": DUPLICATE_FILTER}, **options)
    ) == [
        ("a", "E", 1, "E", 1, 0, 0, 0, 0, 0),
        ("b", "E", 1, "E", 0, 1, 0, 1, 1, 1),
    ]
    user_column_audit = audit_filters(
        docs, {"M": F.col("mask") == "mine"}, part=F.length("part")
    )
    assert collect_sorted_rows(user_column_audit) == [("4", "M", 1, "M", 0, 2, 0, 2, 2)]
    unlabelled = audit_filters(
        docs, {"E": DUPLICATE_FILTER}, **{**options, "labels": labels.limit(0)}
    )
    assert collect_sorted_rows(unlabelled.select("removed", "lost")) == [(0, 0), (1, 0)]
    assert (
        audit_filters(docs.limit(0), {"E": DUPLICATE_FILTER}, **options).collect() == []
    )


def test_rejects_invalid_arguments(spark):
    docs = literal_rows(spark, [], DOCUMENT_SCHEMA)
    for options in (
        {"filters": {}},
        {"filters": dict.fromkeys("ABCDEFGHI", DUPLICATE_FILTER)},
        {"filters": {"E": DUPLICATE_FILTER}, "losses": {"lost": F.lit(True)}},
        {
            "filters": {"E": DUPLICATE_FILTER},
            "labels": docs,
            "losses": {"Kept": F.lit(True)},
        },
    ):
        with pytest.raises(ValueError):
            audit_filters(docs, **options)
    for order in ("", "EE", "EX"):
        with pytest.raises(ValueError, match="each once"):
            audit_orders(docs, {"E": DUPLICATE_FILTER}, [order])


def test_query_matches_reference_sql_and_scans_text_once(spark, site, stored_tables):
    audit = queries.filter_interactions(spark, site)
    assert_matches_sql(audit, site, definitions.FILTER_INTERACTIONS)
    assert sum(plan.count("text:string") for plan, _ in stored_tables) == 1
    single_order_audit = audit.filter("filter_order = 'ABCDE'")
    total_removed, total_shapley = (
        single_order_audit.groupBy().sum("removed", "shapley").first()
    )
    assert total_shapley == math.factorial(5) * total_removed > 0
