"""A decision diagram of document filter failures, with support for variable reordering.

See Bryant, "Graph-Based Algorithms for Boolean Function Manipulation" (1986), and for the swap
Rudell, "Dynamic Variable Ordering for Ordered Binary Decision Diagrams" (1993).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import cycle
from operator import add
from typing import NamedTuple

import numpy as np

Counts = tuple[int, ...]

# Sentinel for all paths with no documents. Every bit is set, so both branches map back to it.
_UNUSED_PATH = -1


class Node(NamedTuple):
    """The `counts` summed over all paths from this node, and its child indices in the next level."""

    counts: Counts
    passed: int = -1
    failed: int = -1


class FilterStep(NamedTuple):
    """Counts kept and removed by one filter, among documents that passed all earlier filters."""

    filter: int
    kept: Counts
    removed: Counts


class Diagram:
    """One level per filter, plus a terminal level of counts. Equal subdiagrams are deduplicated.

    Attributes:
        order: the filter that each level tests, from the root down.
    """

    def __init__(self, filters: int, counts: Mapping[int, Counts]) -> None:
        """Build the diagram from `counts`, keyed by bitmask. Bit i is set if filter i fails.

        Build time scales with the number of observed masks, not the number of possible masks.
        """
        zero_counts, paths = (0,) * len(next(iter(counts.values()))), _mask_prefixes(
            counts, filters
        )
        level, indices = _deduplicate_nodes(
            Node(counts.get(path, zero_counts)) for path in paths
        )
        self.order = list(range(filters))
        self._levels = [level]
        for bit in reversed(range(filters)):
            path_index = dict(zip(paths, indices))
            paths = _mask_prefixes(counts, bit)
            child_paths = ((path, path | 2**bit) for path in paths)
            child_pairs = (
                [path_index.get(path, path_index.get(_UNUSED_PATH)) for path in pair]
                for pair in child_paths
            )
            level, indices = _build_parent_nodes(child_pairs, level)
            self._levels.insert(0, level)

    def __len__(self) -> int:
        return sum(map(len, self._levels))

    def swap(self, depth: int) -> None:
        """Swap the filters at levels `depth` and `depth + 1`. No other level changes."""
        upper, lower, children = self._levels[depth : depth + 3]
        branches = []
        for node in upper:
            passed = lower[node.passed]
            failed = lower[node.failed]
            branches += [(passed.passed, failed.passed), (passed.failed, failed.failed)]
        lower, indices = _build_parent_nodes(branches, children)
        upper = list(
            map(Node, (node.counts for node in upper), indices[::2], indices[1::2])
        )
        self._levels[depth : depth + 2] = upper, lower
        self.order[depth : depth + 2] = self.order[depth + 1], self.order[depth]

    def reorder(self, order: Sequence[int]) -> None:
        """Move the filters in `order` to the top levels, in that order, using adjacent swaps."""
        for target_depth, filter_id in enumerate(order):
            for depth in reversed(range(target_depth, self.order.index(filter_id))):
                self.swap(depth)

    def fails_by_company(self) -> dict[int, list[int]]:
        """For each filter, count its failing documents by how many other filters they also fail.

        Each node tracks its incoming paths and the documents below it, both by failure count.
        These are convolved at each level's failing branches, which avoids enumerating paths.
        """
        doc_counts = np.array([node.counts[:1] for node in self._levels[-1]], np.int64)
        branches = []
        for level in reversed(self._levels[:-1]):
            passed, failed = np.array([node[1:] for node in level]).T
            branches.insert(0, (passed, failed, doc_counts))
            doc_counts = _extend_failure_counts(
                doc_counts[passed]
            ) + _extend_failure_counts(doc_counts[failed], failing=True)
        path_counts = np.ones((1, 1), np.int64)
        histograms = {}
        for filter_id, (passed, failed, doc_counts) in zip(self.order, branches):
            joint_counts = path_counts.T @ doc_counts[failed]
            histogram = np.zeros(len(self.order), np.int64)
            np.add.at(
                histogram, np.indices(joint_counts.shape).sum(axis=0), joint_counts
            )
            histograms[filter_id] = histogram.tolist()
            next_path_counts = np.zeros(
                (len(doc_counts), path_counts.shape[1] + 1), np.int64
            )
            np.add.at(next_path_counts, passed, _extend_failure_counts(path_counts))
            np.add.at(
                next_path_counts,
                failed,
                _extend_failure_counts(path_counts, failing=True),
            )
            path_counts = next_path_counts
        return histograms

    def passing(self) -> np.ndarray:
        """Return the number of documents that pass each subset of filters, indexed by bitmask.

        A filter in the subset contributes only its passing branch; other filters contribute both.
        """
        doc_counts = np.array([node.counts[:1] for node in self._levels[-1]], np.int64)
        masks = np.zeros(1, np.int64)
        for filter_id, level in reversed(list(zip(self.order, self._levels))):
            passed, failed = np.array([node[1:] for node in level]).T
            doc_counts = np.hstack(
                [doc_counts[passed] + doc_counts[failed], doc_counts[passed]]
            )
            masks = np.append(masks, masks | 2**filter_id)
        return doc_counts[0, np.argsort(masks)]

    def cheapest_order(self, costs: Sequence[float]) -> list[int]:
        """Return the lowest-cost filter order, given each filter's cost per input document.

        The remaining cost depends only on the set of filters already applied, so subsets are solved
        by dynamic programming, largest first (Held and Karp, 1962). Ties go to the lowest index.
        """
        pass_counts = self.passing()
        n_filters = len(self.order)
        sizes = np.bitwise_count(np.arange(len(pass_counts)))
        remaining_cost = np.where(sizes == n_filters, 0, np.inf)
        best_next = np.zeros(len(pass_counts), np.int8)
        for size in reversed(range(n_filters)):
            subsets = np.flatnonzero(sizes == size)
            for filter_id, cost in enumerate(map(float, costs)):
                applied = subsets[subsets & 2**filter_id == 0]
                totals = (
                    cost * pass_counts[applied] + remaining_cost[applied | 2**filter_id]
                )
                is_cheaper = totals < remaining_cost[applied]
                remaining_cost[applied[is_cheaper]], best_next[applied[is_cheaper]] = (
                    totals[is_cheaper],
                    filter_id,
                )
        order: list[int] = []
        for _ in range(n_filters):
            order.append(int(best_next[sum(2**filter_id for filter_id in order)]))
        return order

    def steps(self) -> list[FilterStep]:
        """Return each filter's kept and removed counts by following the all-pass path."""
        (node,), steps = self._levels[0], []
        for filter_id, level in zip(self.order, self._levels[1:]):
            node, removed = level[node.passed], level[node.failed]
            steps.append(FilterStep(filter_id, node.counts, removed.counts))
        return steps

    def steps_of_every_order(self) -> Iterator[list[FilterStep]]:
        yield self.steps()
        for depth in permutation_swaps(len(self.order)):
            self.swap(depth)
            yield self.steps()


def permutation_swaps(count: int) -> Iterator[int]:
    """Yield the left indices of adjacent swaps that visit each permutation of `count` items once.

    The last item sweeps back and forth, and the others advance by one swap between sweeps
    (Johnson, 1963).
    """
    if count < 2:
        return
    yield from reversed(range(count - 1))
    for index, is_first in zip(permutation_swaps(count - 1), cycle([True, False])):
        yield index + is_first
        yield from range(count - 1) if is_first else reversed(range(count - 1))


def _mask_prefixes(masks: Iterable[int], depth: int) -> list[int]:
    """Return the distinct low `depth` bits of `masks`, plus `_UNUSED_PATH` if any never occur."""
    prefixes = sorted({mask % 2**depth for mask in masks})
    return prefixes if len(prefixes) == 2 ** depth else [*prefixes, _UNUSED_PATH]


def _extend_failure_counts(histograms: np.ndarray, failing: bool = False) -> np.ndarray:
    """Extend failure-count histograms by one filter, shifting them up one bin if `failing`."""
    return np.pad(histograms, ((0, 0), (1, 0) if failing else (0, 1)))


def _build_parent_nodes(
    child_pairs: Iterable[Sequence[int]], children: list[Node]
) -> tuple[list[Node], list[int]]:
    return _deduplicate_nodes(
        Node(
            tuple(map(add, children[passed].counts, children[failed].counts)),
            passed,
            failed,
        )
        for passed, failed in child_pairs
    )


def _deduplicate_nodes(nodes: Iterable[Node]) -> tuple[list[Node], list[int]]:
    """Return the distinct nodes and the index of each input node in that list."""
    node_index: dict[Node, int] = {}
    indices = [node_index.setdefault(node, len(node_index)) for node in nodes]
    return list(node_index), indices
