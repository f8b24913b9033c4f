"""Audit how many documents each filter would remove, for every possible filter order.

Each text is read once and reduced to a bitmask of failed filters and a digest. Spark aggregates the
masks into a histogram per corpus part, with at most one entry per mask regardless of the part's
size. A task then builds a decision diagram from the histogram and uses it to evaluate all orders,
selected orders or the cheapest order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from enum import Enum
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pageworth.llm.columns import text_or_empty
from pageworth.llm.corpus import Corpus
from pageworth.llm.decision_diagram import Diagram, FilterStep
from pageworth.operators.lookups import broadcast_if_small
from pageworth.runtime import materialize, materialize_result, task_count, union_all

# One more filter would produce over three million rows per part.
MAX_FILTERS = 8
# With selected orders, the limit is a part's histogram: up to 262,144 entries, held by one task.
MAX_ORDERED_FILTERS = 18

_COLUMNS = {
    **{"part": "string", "filter_order": "string", "step": "int32", "filter": "string"},
    **dict.fromkeys(("kept", "removed", "redundant", "unique_fails"), "int64"),
}


class CrossDocumentFilter(Enum):
    """Failure conditions that cannot be written as a row-level expression."""

    REPEATED_TEXT = "a document with a smaller id has the same text, in whichever part"


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column | CrossDocumentFilter],
    part: Column | str = "source",
    labels: DataFrame | None = None,
    losses: Mapping[str, Column] | None = None,
    separator: str = ">",
) -> DataFrame:
    """Count the documents that each filter removes, for every permutation of `filters`.

    Returns one row per `part`, `filter_order` and `step` (1-based), with these document counts:
        kept, removed: documents remaining after the step, and documents removed by it.
        redundant: documents that fail the step's `filter` but were removed by an earlier step.
        unique_fails: documents that fail only this filter.
        shapley: the filter's removals summed over all orders. Dividing by the number of orders
            gives its Shapley value, i.e. its fair share of all removals.

    Args:
        filters: failure conditions by filter name. A null result counts as a pass. All are
            evaluated on the input, so a text is a duplicate even if its first copy is removed.
        labels, losses: a DataFrame with `doc_id`, and named conditions on it. Each condition adds
            a column of that name counting the removed documents that have a matching label.
        separator: the delimiter between filter names in `filter_order`.

    A null part or text is treated as empty, and texts are compared by SHA-256 without truncation.
    Duplicate labels count once, and labels that match no document are ignored. Missing and
    duplicate document ids are handled as described in `Corpus`, other columns are ignored, and
    empty input returns no rows.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"between 1 and {MAX_FILTERS} filters can be audited in every order"
        )
    build_rows = partial(_rows_for_all_orders, names=list(filters), separator=separator)
    return _audit(
        docs,
        filters,
        part,
        labels,
        dict(losses or {}),
        build_rows,
        {"shapley": "int64"},
    )


def audit_orders(
    docs: DataFrame,
    filters: Mapping[str, Column | CrossDocumentFilter],
    orders: Sequence[Sequence[str]] = (),
    part: Column | str = "source",
    labels: DataFrame | None = None,
    losses: Mapping[str, Column] | None = None,
    separator: str = ">",
) -> DataFrame:
    """Audit only the given `orders`, which allows more filters than `audit_filters`.

    Defaults to the order of `filters`. An order may omit filters to show what would be kept without
    them, and duplicate orders are reported once. `unique_fails` still considers all `filters`. So
    does `fair_share`, which replaces `shapley` and holds the filter's mean removals over all
    possible orders. It is computed from the diagram without enumerating those orders.

    All other arguments and edge cases are handled as in `audit_filters`.
    """
    if not 1 <= len(filters) <= MAX_ORDERED_FILTERS:
        raise ValueError(f"between 1 and {MAX_ORDERED_FILTERS} filters can be audited")
    names = list(filters)
    orders = sorted(set(map(tuple, orders or [names])))
    for order in orders:
        if not order or len(filters.keys() & order) < len(order):
            raise ValueError(
                f"an order names some of the filters, each once, unlike {order}"
            )
    build_rows = partial(
        _rows_for_orders, orders=orders, names=names, separator=separator
    )
    return _audit(
        docs,
        filters,
        part,
        labels,
        dict(losses or {}),
        build_rows,
        {"fair_share": "double"},
    )


def audit_cheapest_order(
    docs: DataFrame,
    filters: Mapping[str, Column | CrossDocumentFilter],
    costs: Mapping[str, float],
    part: Column | str = "source",
    labels: DataFrame | None = None,
    losses: Mapping[str, Column] | None = None,
    separator: str = ">",
) -> DataFrame:
    """Audit only the lowest-cost filter order for each part.

    `costs` gives each filter's per-document cost, in any unit. The `cost` column replaces `shapley`
    and is that cost times the number of documents that reach the step. The chosen order minimizes
    the total cost, however the filters overlap. Ties are broken by the order of `filters`. To get a
    single order for the whole corpus, pass a constant as `part`.

    All other arguments and edge cases are handled as in `audit_filters`.
    """
    if not 1 <= len(filters) <= MAX_ORDERED_FILTERS:
        raise ValueError(f"between 1 and {MAX_ORDERED_FILTERS} filters can be audited")
    if costs.keys() != filters.keys() or not all(
        0 <= cost < math.inf for cost in costs.values()
    ):
        raise ValueError("each filter needs a finite cost that is not negative")
    names = list(filters)
    filter_costs = [costs[name] for name in names]
    build_rows = partial(
        _rows_for_cheapest_order, costs=filter_costs, names=names, separator=separator
    )
    return _audit(
        docs, filters, part, labels, dict(losses or {}), build_rows, {"cost": "double"}
    )


def _audit(
    docs: DataFrame,
    filters: Mapping[str, Column | CrossDocumentFilter],
    part: Column | str,
    labels: DataFrame | None,
    losses: Mapping[str, Column],
    rows_of: Callable[[Diagram], Iterator[tuple]],
    metric_schema: Mapping[str, str],
) -> DataFrame:
    """Apply `rows_of` to each part's diagram. Outputs `_COLUMNS`, the metric and the losses."""
    if losses and labels is None:
        raise ValueError("losses are counted by labels, and none are given")
    if conflicts := {*_COLUMNS, *metric_schema} & {*map(str.lower, losses)}:
        raise ValueError(f"the audit has its own column {min(conflicts)}")

    def build_histograms() -> DataFrame:
        doc_masks = _with_counts(
            _compute_failure_masks(Corpus(docs).docs, filters, part), labels, losses
        )
        return _build_mask_histograms(
            doc_masks, _duplicate_filter_mask(filters), 1 + len(losses)
        )

    schema = pa.schema({**_COLUMNS, **metric_schema, **dict.fromkeys(losses, "int64")})
    audit_partition = partial(
        _audit_batches, filters=len(filters), rows_of=rows_of, schema=schema
    )
    return (
        materialize_result(docs.sparkSession, build_histograms)
        .repartition(task_count(docs.sparkSession), "part")
        .mapInArrow(audit_partition, from_arrow_schema(schema))
    )


def _duplicate_filter_mask(filters: Mapping[str, Column | CrossDocumentFilter]) -> int:
    rules = enumerate(filters.values())
    return sum(
        2**bit for bit, rule in rules if rule is CrossDocumentFilter.REPEATED_TEXT
    )


def _compute_failure_masks(
    docs: DataFrame,
    filters: Mapping[str, Column | CrossDocumentFilter],
    part: Column | str,
) -> DataFrame:
    """Return each document's `part`, `digest` and `mask` of failed row-level filters."""
    bits = [
        rule.eqNullSafe(True).cast("int") * 2**bit
        for bit, rule in enumerate(filters.values())
        if isinstance(rule, Column)
    ]
    part = F.col(part) if isinstance(part, str) else part
    return docs.select(
        "doc_id",
        text_or_empty(part.cast("string")).alias("part"),
        sum(bits, F.lit(0)).alias("mask"),
        F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
    )


def _with_counts(
    doc_masks: DataFrame, labels: DataFrame | None, losses: Mapping[str, Column]
) -> DataFrame:
    """Add `counts`: each document's contribution to the document count and to each loss."""
    doc_count = F.array(F.lit(1))
    if not losses:
        return doc_masks.withColumn("counts", doc_count)
    loss_flags = F.array(
        *(
            F.max(condition.eqNullSafe(True).cast("int"))
            for condition in losses.values()
        )
    )
    doc_losses = broadcast_if_small(
        materialize(labels.groupBy("doc_id").agg(loss_flags.alias("counts")))
    )
    counts = F.concat(doc_count, F.coalesce("counts", F.lit([0] * len(losses))))
    return doc_masks.join(doc_losses, "doc_id", "left").withColumn("counts", counts)


def _build_mask_histograms(
    doc_masks: DataFrame, duplicate_bits: int, width: int
) -> DataFrame:
    """Build each part's `histogram`: a map from mask to summed `counts`.

    Every document is first counted as a duplicate, then the counts are corrected for the first
    occurrence of each text. This needs an aggregation but no join, so the copies of a text are
    never shuffled into a single task.
    """
    entries = doc_masks.withColumn("sign", F.lit(1))
    if duplicate_bits:
        doc_masks = materialize(doc_masks, drop_shuffles=True)
        first_doc = F.min(F.struct("doc_id", "part", "mask", "counts")).alias("first")
        originals = doc_masks.groupBy("digest").agg(first_doc).select("first.*")
        duplicate_mask = f"mask | {duplicate_bits:d}"
        entries = union_all(
            doc_masks.selectExpr(
                "part", "counts", f"{duplicate_mask} AS mask", "1 AS sign"
            ),
            originals.selectExpr(
                "part",
                "counts",
                f"stack(2, {duplicate_mask}, -1, mask, 1) AS (mask, sign)",
            ),
        )
    totals = F.array(*(F.expr(f"sum(sign * counts[{i}])") for i in range(width)))
    return (
        entries.groupBy("part", "mask")
        .agg(totals.alias("counts"))
        .groupBy("part")
        .agg(
            F.expr("map_from_entries(collect_list(struct(mask, counts))) AS histogram")
        )
    )


def _audit_batches(
    batches: Iterator[pa.RecordBatch],
    filters: int,
    rows_of: Callable[[Diagram], Iterator[tuple]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, histogram in zip(batch["part"].to_pylist(), batch["histogram"]):
            counts = {mask: tuple(totals) for mask, totals in histogram.as_py()}
            rows = [(part, *row) for row in rows_of(Diagram(filters, counts))]
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def _rows_for_all_orders(
    diagram: Diagram, names: Sequence[str], separator: str
) -> Iterator[tuple]:
    failures = diagram.fails_by_company()
    n_orders = math.factorial(len(names))
    shapley = {
        i: _total_removals_across_orders(n_orders, counts)
        for i, counts in failures.items()
    }
    for steps in diagram.steps_of_every_order():
        yield from _build_step_rows(steps, failures, shapley, names, separator)


def _rows_for_orders(
    diagram: Diagram,
    orders: Sequence[Sequence[str]],
    names: Sequence[str],
    separator: str,
) -> Iterator[tuple]:
    failures = diagram.fails_by_company()
    n_orders = math.factorial(len(names))
    shares = {
        i: _total_removals_across_orders(n_orders, counts) / n_orders
        for i, counts in failures.items()
    }
    for order in orders:
        diagram.reorder([names.index(name) for name in order])
        yield from _build_step_rows(
            diagram.steps()[: len(order)], failures, shares, names, separator
        )


def _rows_for_cheapest_order(
    diagram: Diagram, costs: Sequence[float], names: Sequence[str], separator: str
) -> Iterator[tuple]:
    diagram.reorder(diagram.cheapest_order(costs))
    steps = diagram.steps()
    step_costs = {
        i: float(costs[i]) * (kept[0] + removed[0]) for i, kept, removed in steps
    }
    return _build_step_rows(
        steps, diagram.fails_by_company(), step_costs, names, separator
    )


def _total_removals_across_orders(
    n_orders: int, counts_by_n_failed: Sequence[int]
) -> int:
    """Sum a filter's removals. Each filter that a document fails removes it equally often."""
    return sum(
        n_orders // n_failed * count
        for n_failed, count in enumerate(counts_by_n_failed, 1)
    )


def _build_step_rows(
    steps: Sequence[FilterStep],
    failures: Mapping[int, Sequence[int]],
    metrics: Mapping[int, float],
    names: Sequence[str],
    separator: str,
) -> Iterator[tuple]:
    order = separator.join(names[step.filter] for step in steps)
    for step_number, (i, (kept, *_), (removed, *loss_counts)) in enumerate(steps, 1):
        stats = kept, removed, sum(failures[i]) - removed, failures[i][0], metrics[i]
        yield order, step_number, names[i], *stats, *loss_counts
