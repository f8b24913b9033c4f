"""Solve `value = constant + weights @ value` over a graph that is too large for one machine.

Plain fixed-point iteration needs one shuffle per step of the longest walk, and crawlers produce
walks with thousands of steps. Two exact optimisations reduce that to a few dozen shuffles:

* Chains of single-successor nodes, which include most low-traffic pages, are contracted by pointer
  jumping. The number of joins is logarithmic in the chain length.
* Every few steps, reduced rank extrapolation (Eddy, 1979) combines the latest iterates to minimise
  the residual. This avoids the slow convergence caused by long loops. It needs only a small Gram
  matrix, which is computed in a single aggregation.
"""

from __future__ import annotations

import logging
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth.operators.lookups import look_up
from pageworth.runtime import (
    IterationCheckpointer,
    materialize,
    materialize_result,
    union_all,
)

STEPS_PER_CYCLE = 8
MAX_EDGES_PER_TASK = 1_000_000

_MAX_JUMP_PASSES = 20

logger = logging.getLogger(__name__)


def solve(
    nodes: DataFrame,
    edges: DataFrame,
    tolerance: float = 1e-7,
    max_cycles: int = 200,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Solve the linear system and return `node` and `value` for every node.

    Args:
        nodes: `node` and `constant`, one row per node.
        edges: `source`, `target` and a positive `weight`. Each node's outgoing weights must sum to
            at most 1, and every node must be able to reach a node where they sum to less than 1.
        tolerance: upper bound on the norm of the residuals, each relative to its node's value.
    """
    spark = nodes.sparkSession
    checkpointer = IterationCheckpointer(nodes.sparkSession)
    raw_terms = union_all(
        edges, nodes.selectExpr("node AS source", "node AS target", "constant")
    )
    terms = materialize_result(
        spark, lambda: _normalise(_contract_chains(materialize(raw_terms)))
    )
    terms = _salt_hubs(terms, max_edges_per_task)
    salt_cols = ["salts"] if "salt" in terms.columns else []
    values = terms.filter("source = target").selectExpr(
        "source", *salt_cols, "constant AS x0"
    )
    for cycle in range(1, max_cycles + 1):
        iterates = checkpointer.advance(_run_cycle, terms, values)
        weights, residual = _fit_extrapolation_weights(iterates)
        logger.info("cycle %d leaves a residual of %.3g", cycle, residual)
        weighted_sum = " + ".join(
            f"{w!r}D * x{step}" for step, w in enumerate(weights, start=1)
        )
        values = iterates.selectExpr("source", *salt_cols, f"{weighted_sum} AS x0")
        if residual <= tolerance:
            return values.selectExpr("source AS node", "x0 AS value")
    raise RuntimeError(
        f"no convergence in {max_cycles} cycles; the residual is {residual:.3g}"
    )


def _contract_chains(terms: DataFrame) -> DataFrame:
    """Redirect each edge entering a chain to the chain's end, accumulating the constants."""
    diagonal = "(1 - coalesce(sum(weight) FILTER (WHERE source = target), 0))"
    links = materialize(
        terms.groupBy("source")
        .agg(
            F.expr("count_if(source != target) AS successors"),
            F.expr("coalesce(max(nullif(target, source)), source) AS target"),
            F.expr(f"sum(if(source != target, weight, 0)) / {diagonal} AS weight"),
            F.expr(f"sum(constant) / {diagonal} AS constant"),
        )
        .filter("successors <= 1")
    )
    # Each pass quadruples the jump length. In a chain the jumps reach the end; in a closed
    # loop their weight decays until it no longer slows convergence.
    checkpointer = IterationCheckpointer(terms.sparkSession)
    for _ in range(_MAX_JUMP_PASSES):
        links = checkpointer.advance(reduce, _substitute_links, [links] * 4)
        if links.filter("jumped AND weight > 0.5").isEmpty():
            break
    return _substitute_links(terms, links)


def _substitute_links(terms: DataFrame, links: DataFrame) -> DataFrame:
    """Substitute each node's equation from `links` into every edge that targets that node."""
    next_hops = links.selectExpr(
        "source AS target", "target AS beyond", "weight AS factor", "constant AS gain"
    )
    return (
        look_up(terms, next_hops, ["target"], "left")
        .withColumn("jumped", F.expr("weight > 0 AND beyond IS NOT NULL"))
        .selectExpr(
            "source",
            "if(jumped, beyond, target) AS target",
            "if(jumped, weight * factor, weight) AS weight",
            "coalesce(constant, 0) + if(jumped, weight * gain, 0) AS constant",
            "jumped",
        )
    )


def _normalise(terms: DataFrame) -> DataFrame:
    """Aggregate to one row per edge, with each node's total constant on its self-loop row."""
    stack_expr = "stack(2, target, weight, 0D, source, 0D, constant) AS (target, weight, constant)"
    return (
        terms.selectExpr("source", stack_expr)
        .groupBy("source", "target")
        .agg(F.expr("sum(weight) AS weight"), F.expr("sum(constant) AS constant"))
    )


def _salt_hubs(terms: DataFrame, max_edges: int) -> DataFrame:
    """Add a `salt` that spreads edges into high in-degree nodes across `salts` tasks, if needed."""
    num_salts = F.expr(f"ceil(count(*) / {max_edges}) AS salts")
    hubs = terms.groupBy("target").agg(num_salts).filter("salts > 1")
    if hubs.isEmpty():
        return terms
    salted_df = look_up(terms, materialize(hubs), ["target"], "left").fillna(
        {"salts": 1}
    )
    return materialize(
        salted_df.withColumn("salt", F.expr("pmod(xxhash64(source), salts)"))
    )


def _run_cycle(terms: DataFrame, values: DataFrame) -> DataFrame:
    for step in range(STEPS_PER_CYCLE):
        values = _run_step(terms, values, step)
    return values


def _run_step(terms: DataFrame, values: DataFrame, step: int) -> DataFrame:
    """Add Jacobi iterate `step + 1`, carrying earlier iterates through each node's self-loop."""
    passthrough_cols = [
        name for name in values.columns if name not in ("source", "magnitude")
    ]
    values, join_keys = values.withColumnRenamed("source", "target"), ["target"]
    if "salt" in terms.columns:
        values = values.withColumn("salt", F.expr("explode(sequence(0, salts - 1))"))
        terms = terms.drop("salts")
        join_keys = ["target", "salt"]
    term = f"if(source = target, constant, weight * x{step})"
    agg_exprs = [
        *(
            f"max(if(source = target, {name}, NULL)) AS {name}"
            for name in passthrough_cols
        ),
        f"sum({term}) / (1 - sum(if(source = target, weight, 0))) AS x{step + 1}",
        f"sum(abs({term})) AS magnitude",
    ]
    return terms.join(values, join_keys).groupBy("source").agg(*map(F.expr, agg_exprs))


def _fit_extrapolation_weights(iterates: DataFrame) -> tuple[list[float], float]:
    """Return the iterate weights (summing to 1) that minimise the residual, and that residual."""
    steps = range(STEPS_PER_CYCLE)
    scale = f"greatest(magnitude, {', '.join(f'abs(x{step})' for step in steps)})"
    deltas = (
        iterates.withColumn("scale", F.expr(scale))
        .filter("scale > 0 AND scale < double('inf')")
        .selectExpr(*(f"(x{step + 1} - x{step}) / scale AS d{step}" for step in steps))
    )
    pairs = list(combinations_with_replacement(steps, 2))
    sums = deltas.selectExpr(
        *(f"coalesce(sum(d{i} * d{j}), 0D)" for i, j in pairs)
    ).first()
    gram_matrix = np.zeros((STEPS_PER_CYCLE, STEPS_PER_CYCLE))
    for (i, j), total in zip(pairs, sums):
        gram_matrix[i, j] = gram_matrix[j, i] = total

    norms = np.sqrt(np.diag(gram_matrix))
    if not norms.all():
        return np.eye(STEPS_PER_CYCLE)[-1].tolist(), float(norms[-1])
    cosines = gram_matrix / np.outer(norms, norms) + 1e-14 * np.eye(STEPS_PER_CYCLE)
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    weights /= weights.sum()
    return weights.tolist(), float(np.sqrt(abs(weights @ gram_matrix @ weights)))
